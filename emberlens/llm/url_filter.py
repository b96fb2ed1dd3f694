"""URL filter: block and allow rules first, then logistic regression on hashed character n-grams.

The regression learns from a small table of labelled URLs. Both fitting and
judging run as column expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm.texts import put, read

#: Rules as (verdict, host, path): one fits its host with all subdomains, and the paths that begin with its own.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: Characters of an n-gram, and the buckets that n-grams are hashed to.
GRAM, BUCKETS = 4, 1 << 16
#: Hosts to learn from: unwanted ones (gambling, drugs, adult, advertising, spam, money) and ordinary ones, some with the same words.
UNWANTED = """
online-casino best-casino casino-royal casino-club mega-casino vegas-slots slots-online free-slots slot-machines lucky-slots poker-bets
poker-room play-poker sports-bets bets-online betting-tips best-bets live-betting roulette-win big-win jackpot-win win-money bingo-jackpot
lotto-win blackjack-online buy-pills pills-shop pills-online diet-pills cheap-viagra viagra-online buy-viagra cialis-online buy-cialis
cheap-meds meds-online xanax-pills steroids-shop adult-video xxx-adult adult-chat adult-dating adults-only porn-tube free-porn porn-videos
sex-cams live-sex sexy-girls hot-girls nude-cams webcam-girls xxx-movies escort-girls ads-server click-track track-ads ad-tracker
ads-network pop-ads banner-ads click-ads tracking-pixel link-farm free-spam spam-links spam-mail seo-spam backlink-farm cheap-loans
payday-loans quick-loans fast-cash easy-money free-money get-rich replica-watches cheap-replica viagra-shop viagra-sale generic-viagra
viagra-pills viagra-pharmacy pill-store xxx-store slots-casino slots-palace slots-bonus royal-slots mega-slots slots-club
pokerstars pokergames betway betfair sportsbet betonline netbet mybets casino888 casinoroom jackpotcity youporn pornzone pornsite
hdporn porntube xporn sexvideos sexchat freesex sextube xxxvideos camgirls onlinepharmacy pharmarx cheapmeds cashloans loanshark
roulette-table roulette-online live-roulette cialis-pharmacy generic-cialis order-cialis xxx-tube hot-xxx xxx-girls
""".split()
WANTED = """
library university museum weather news blog docs forum recipes gardening history science theatre cycling music travel health archive
research school the-times city-council national-park train-station tennis photos letters radio stories teaching engineering nation
thinking reading northern weekend shoreline another mother instant book-store music-store farm-shop dairy-farm farmers-market race-track
kings-college free-library best-practice online-courses video-archive window-cleaning winter-sports sports-club adult-education
cheap-flights chat-history hotel-rooms link-list tradition father brother nothing other-things thirteen leather lighthouse station
hospital football-club art-gallery software mathematics kitchen furniture bakery-shop post-office local-history bicycle-repair
wikipedia github mozilla apache python debian kernel nature sciencemag reuters guardian nytimes lemonde spiegel elpais bbc cnn npr
amazon ebay google microsoft apple youtube reddit medium wordpress blogspot tumblr flickr imdb goodreads tripadvisor booking airbnb
harvard stanford oxford cambridge berkeley sorbonne nasa noaa who unesco europa parliament ministry census treasury service
linkedin twitter instagram pinterest dropbox slideshare researchgate springer elsevier jstor britannica merriam dictionary translate
betterhomes alphabet diabetes tibet cassini casserole essex sussex middlesex sextant analysis analog canals pillow pillars caterpillar
adsorption loads roads threads downloads heads slotted specialist socialism winter windows twin spammer-report
""".split()
#: Paths to learn from; an unwanted one makes a URL unwanted on any host.
UNWANTED_PATHS = """
/casino/ /casino/bonus /online-casino.html /best/casino-games /slots/free-spins /slots.html /poker/play-now /play/poker-room /bets/sports
/sports-bets/today /betting/odds.html /roulette /jackpot/win-big /buy-viagra /viagra/order.html /pills/cheap /diet-pills/ /cialis-online.html
/adult/videos /porn/free /free-porn.html /xxx/movies /sex-cams/live /live/sex /escorts/girls /ads/click /adclick/track /banner-ads/pop
/payday-loans /cheap-loans/apply /free-money/ /replica-watches /spam/links
""".split()
WANTED_PATHS = """
/ /en/12.html /de/345/ /fr/67 /es/8901 /en/2345 /de/678.html /fr/9012/ /es/34.html /about /contact.html /news/2021/05/ /wiki/history
/products/garden-tools /images/logo.png /blog/first-steps /sports/results /books/online /docs/install/linux /recipes/soup.html
/events/summer-fair /shop/books /video/lecture-3 /play/hamlet /links.html /downloads/free-fonts /live/weather /order/status
/2020/report.pdf /questions/11227809/why-is-it-slow /abs/1706.03762 /user/repo/issues/12 /government/publications /index.php /search
/article/how-to-bake-bread /pub/archive/2019/12/ /static/css/main.css /profile/jane-smith /press-release/annual-results /p/5f3a9c
""".split()


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both are empty if it is null or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule that fits, as a struct of verdict and rule, or null; of equal ones the first."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, own, start in sorted(reversed(rules), key=lambda r: len(r[1] + r[2])):
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(own + start).alias("rule"))).otherwise(found)
    return found


def character_grams(host: Column, path: Column) -> Column:
    """The n-grams of host and path, marked by the part that they come from."""
    grams = lambda mark, text: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text) + 3 - GRAM, F.lit(1))), lambda i: F.concat(F.lit(mark), F.substring(F.concat(F.lit("^"), text, F.lit("$")), i, F.lit(GRAM)))
    )
    return F.concat(grams("host ", host), grams("path ", path))


def unknown_hosts() -> list[str]:
    """Names that say nothing, made of syllables: most hosts are like this, and ordinary."""
    syllables = [a + b for a in "bdfgklmnprstvz" for b in ("a", "e", "i", "o", "u", "an", "er", "il", "or", "us")]
    return ["".join(syllables[(7 * i + 31 * j * j + i * j) % len(syllables)] for j in range(2 + i % 3)) for i in range(400)]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The table to learn from: ``url`` and ``unwanted`` (1 or 0).

    Both kinds have the same subdomains and endings, so that these tell
    nothing. Most of the table is ordinary, as most URLs are: only what is
    known from unwanted URLs raises a score.
    """
    subs, ends = ("", "www.", "m.", "blog.", "www."), ("com", "example", "org", "net", "com", "co.uk", "io", "de", "gov", "fr", "edu", "es", "info")
    some = lambda paths, at, n: [paths[(n * at + k) % len(paths)] for k in range(n)]
    groups = ((1.0, UNWANTED, WANTED_PATHS, 7), (0.0, WANTED, WANTED_PATHS, 12), (0.0, unknown_hosts(), WANTED_PATHS, 5), (1.0, WANTED, UNWANTED_PATHS, 2))
    rows = []
    for label, names, paths, n in groups:
        for at, name in enumerate(names):
            for k, path in enumerate(some(paths, at, n)):
                rows.append((f"http://{subs[k % len(subs)]}{name}.{ends[(at + k) % len(ends)]}{path}", label))
    return spark.createDataFrame(rows, "url string, unwanted double")


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """Hashing of n-grams and a logistic regression on them, fitted on a small table with ``url`` and ``unwanted``."""
    rows = labelled.select("unwanted", character_grams(*url_parts(F.col("url"))).alias("_grams"))
    hashing = HashingTF(inputCol="_grams", outputCol="_hashed", numFeatures=BUCKETS, binary=True)
    regression = LogisticRegression(featuresCol="_hashed", labelCol="unwanted", probabilityCol="_chance", rawPredictionCol="_raw", predictionCol="_predicted", regParam=0.003, standardization=False, maxIter=50)
    return Pipeline(stages=[hashing, regression]).fit(rows)


def judge_urls(pages: DataFrame, model: PipelineModel, url: str = "url", rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` (of being unwanted, 0 to 1) and ``verdict`` to each page.

    The longest rule that fits decides; ``rule`` is null where none does, and a
    score over one half then blocks. A URL without a host, such as null, has an
    empty path too and is allowed. Columns of these names are replaced.
    """
    host, path = url_parts(F.col(url))
    df = pages.withColumns({"_host": host, "_path": path})
    df = df.withColumns({"_rule": longest_rule(F.col("_host"), F.col("_path"), rules), "_grams": character_grams(F.col("_host"), F.col("_path"))})
    df = model.transform(df).withColumn("_score", F.get(vector_to_array("_chance"), 1))
    verdict = F.coalesce(F.col("_rule.verdict"), F.when((F.col("_score") > 0.5) & (F.col("_host") != ""), "block").otherwise("allow"))
    cols = {"host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_rule.rule"), "score": F.col("_score"), "verdict": verdict}
    return put(df, cols).drop("_host", "_path", "_rule", "_grams", "_hashed", "_raw", "_chance", "_predicted", "_score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    judged = judge_urls(read(spark, folder, "pages").select("page_id", "url"), fit_url_model(labelled_urls(spark)))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
