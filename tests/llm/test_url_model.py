"""The URL model on hosts and paths that it didn't learn from, and odd URLs."""

import pytest

from emberlens.llm import url_filter

ORDINARY = """
https://github.com/apache/spark/pull/51234 https://arxiv.org/abs/2005.14165 https://stackoverflow.com/questions/231767/what-does-yield-do
https://www.gov.uk/browse/driving https://en.wikipedia.org/wiki/Thessaloniki https://www.bbc.co.uk/news/science-environment-56837908
https://docs.oracle.com/javase/tutorial/ https://www.theatlantic.com/ideas/archive/2021/ https://news.ycombinator.com/item?id=1
https://www.ikea.com/se/sv/cat/soffor-fu003/ https://www.mayoclinic.org/diseases-conditions/ https://www.ft.com/content/abc
https://www.zeit.de/kultur/2021-05/film https://www.marmiton.org/recettes/ https://openreview.net/forum?id=x https://www.rfc-editor.org/rfc/rfc2616
https://crates.io/crates/serde https://www.metmuseum.org/art/collection http://myfamilytree.info/smith/ https://www.lego.com/en-us/themes
https://www.chess.com/openings https://www.allotment-garden.org/vegetable/ https://kubernetes.io/docs/concepts/ https://www.swimming.org/masters/
https://hockeyclub.se/matches https://www.nhm.ac.uk/discover.html https://www.royalsociety.org/grants/ https://www.patternlibrary.com/knitting/scarf
https://petrovic-roofing.net/prices https://www.unicef.org/reports
""".split()
# Made-up sites of the kinds that the filter is meant for.
UNWANTED = """
http://goldencasino.com/ http://www.casinoplanet.net/join http://poker-world.org/tables http://bestpokersite.com/ http://sportsbets24.com/live
http://megaslots777.com/ http://www.porncity.com/new http://porn-city.example/ http://freexxxclips.net/ http://sexcams4u.com/girls
http://viagra4less.com/ http://buycialisnow.net/order http://www.cheap-pills-rx.com/ http://adult-friend.net/chat http://paydayloans-now.com/
http://ads-delivery.net/track http://jackpotwinners.com/ http://www.roulettepro.com/ http://spamlinks.biz/ http://university.com/free-porn/videos
""".split()


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.fit_url_model(url_filter.labelled_urls(spark))


def test_held_out_urls(spark, model):
    rows = [(u, "allow") for u in ORDINARY] + [(u, "block") for u in UNWANTED]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "url string, wanted string"), model, rules=()).collect()
    for verdict in ("allow", "block"):
        wrong = [(r.url, round(r.score, 2)) for r in found if r.wanted == verdict != r.verdict]
        assert len(wrong) <= 0.1 * sum(r.wanted == verdict for r in found), wrong


def test_odd_urls(spark, model):
    rows = [(None,), ("",), ("casino",), ("casino://",), ("http://" + "long-name." * 20_000 + "org/" + "x" * 100_000,), ("http://é字.example/\U0001f600",)]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "url string"), model, rules=()).collect()
    assert [r.verdict for r in found[:4]] == ["allow"] * 4 and [r.host for r in found[:4]] == [""] * 4
    assert len(found) == 6 and found[4].path == "/" + "x" * 100_000
    assert url_filter.judge_urls(spark.createDataFrame([], "url string"), model).collect() == []
