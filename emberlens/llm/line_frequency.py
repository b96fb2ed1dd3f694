"""Quality rules: frequent lines of a host, and statistics of repetition in a text.

Lines that occur in many documents of one host are boilerplate. They are
removed, and a document that consists mostly of them is rejected. All of it
runs as column expressions, joins and groupings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm.lines import BLANK, BLANKS, with_lines, without_lines
from emberlens.llm.texts import put, read, row_key

#: A line is boilerplate if it occurs in more than this share of its host's distinct texts, and in more texts than this number.
MAX_SHARE, MAX_DOCUMENTS = 0.05, 5
#: Share of a document's characters that must remain without boilerplate.
MIN_REMAINING = 0.3
#: Fewest words, and highest percentage of words in repeated three-word windows.
MIN_WORDS, MAX_REPEATED = 50, 50
SYMBOLS = "[#*$%&|<>]"


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of words, their characters, symbols, repeated lines and repeated words to each document.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    twice or more in the text. A null text counts as an empty one. Columns of
    the names added are replaced.
    """
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{BLANK}+"))
    df = docs.withColumn("_words", words)
    starts = F.sequence(F.lit(0), F.array_size("_words") - 3)
    df = df.withColumn("_windows", F.when(F.array_size("_words") > 3, F.transform(starts, lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))))
    # Most texts repeat few windows or none: only then their positions are sorted by window.
    repeats = F.array_size(F.array_distinct("_windows")) < F.array_size("_windows")
    df = df.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, i: F.coalesce(x.h == F.get("_sorted", i).h, F.lit(False))
    places = F.sort_array(F.transform(F.filter("_sorted", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x.i))
    covered = F.aggregate(places, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")), lambda a, p: F.struct(p.alias("last"), (a.n + F.least(F.lit(3), p - a.last)).alias("n")), lambda a: a.n)
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    df = df.withColumn("_lines", lines)
    counts = {
        "n_words": F.array_size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)),
        "n_dup_lines": F.coalesce(F.array_size("_lines") - F.array_size(F.array_distinct("_lines")), F.lit(0)),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    # As rows of a generator, the counts are computed once; a filter on them can't pull their expressions apart.
    one = F.inline(F.array(F.struct(*[c.cast("long").alias(f"_{n}") for n, c in counts.items()])))
    df = df.select(*[df[f"`{c}`"] for c in df.columns if c not in ("_words", "_windows", "_sorted", "_lines")], one)
    return put(df, {n: F.col(f"_{n}") for n in counts}).drop(*[f"_{n}" for n in counts])


def normalised(line: Column) -> Column:
    """A line in lower case, without white space at its ends and with one sign for each number."""
    return F.regexp_replace(F.btrim(F.lower(line), F.lit(BLANKS)), "[0-9]+", "0")


def frequent_lines(docs: DataFrame, doc_id: str = "doc_id", host: str = "source", text: str = "text", max_documents: int = MAX_DOCUMENTS, max_share: float = MAX_SHARE) -> DataFrame:
    """Boilerplate lines: ``row`` (a key of id, text and host), ``pos`` and the line's ``chars``.

    The limit grows with the host, so a line is judged alike however much of the
    host is at hand; ``max_documents`` only spares lines of small hosts.
    Copies of a text count as one document of their host, so that a document
    isn't mistaken for boilerplate because it was delivered often. The document
    with the smallest id among those that share a line keeps it, so that no line
    is lost to the corpus.
    """
    lines = with_lines(docs, doc_id, text, host).select("row", "id", F.col(host).alias("host"), "copy", "pos", F.length("line").alias("chars"), normalised(F.col("line")).alias("line"))
    lines = lines.where("line <> ''").withColumn("line", F.xxhash64("line"))
    copies = lines.groupBy("host", "line", "copy").agg(F.min(F.struct("id", "row")).alias("first"))
    shared = copies.groupBy("host", "line").agg(F.count("*").alias("n"), F.min("first").alias("first")).where(F.col("n") > max_documents)
    hosts = docs.where(F.col(text).isNotNull()).groupBy(F.col(host).alias("of")).agg(F.count_distinct(F.xxhash64(text)).alias("texts"))
    frequent = shared.join(hosts, F.col("host").eqNullSafe(F.col("of"))).where(F.col("n") > max_share * F.col("texts")).select("host", "line", "first")
    same = F.col("l.host").eqNullSafe(F.col("f.host")) & (F.col("l.line") == F.col("f.line"))
    return lines.alias("l").join(frequent.alias("f"), same).where("l.row <> f.first.row").select("l.row", "l.pos", "l.chars")


def judge_documents(
    docs: DataFrame, doc_id: str = "doc_id", host: str = "source", text: str = "text", max_documents: int = MAX_DOCUMENTS, min_remaining: float = MIN_REMAINING, max_share: float = MAX_SHARE
) -> DataFrame:
    """Judge each document by its repetition and by its host's boilerplate.

    Adds the statistics, ``base_failed``, ``remaining`` (share of characters
    outside boilerplate), ``cleaned`` (the text without it) and ``kept``.

    A document fails the base rules with too few words or too many repeated
    ones. It is kept if it passes them and enough of it remains. Null and empty
    texts have no words and fail. Documents with a null host form one host.
    """
    boilerplate = frequent_lines(docs, doc_id, host, text, max_documents, max_share).groupBy("row").agg(F.sum("chars").alias("_boilerplate"), F.sort_array(F.collect_set("pos")).alias("_removed"))
    judged = text_statistics(docs, text).withColumns({"_row": row_key(doc_id, text, host), "_chars": F.length(text)})
    judged = judged.join(boilerplate.withColumnRenamed("row", "_row"), "_row", "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    remaining = F.when(F.col("_chars") > 0, 1 - F.coalesce("_boilerplate", F.lit(0)) / F.col("_chars")).otherwise(0.0)
    cleaned = without_lines(F.split(text, "\n"), F.coalesce("_removed", F.array().cast("array<int>")))
    judged = put(judged, {"base_failed": failed, "remaining": remaining, "cleaned": cleaned}).drop("_row", "_chars", "_boilerplate", "_removed")
    return put(judged, {"kept": ~F.col("base_failed") & (F.col("remaining") >= min_remaining)})


def apply_quality_rules(
    docs: DataFrame, doc_id: str = "doc_id", host: str = "source", text: str = "text", max_documents: int = MAX_DOCUMENTS, min_remaining: float = MIN_REMAINING, max_share: float = MAX_SHARE
) -> DataFrame:
    """The documents that are kept, without their boilerplate lines and with their own columns."""
    judged = judge_documents(docs.withColumn("_docs", F.struct(*docs.columns)), doc_id, host, text, max_documents, min_remaining, max_share).where("kept")
    return judged.select(*[F.col("cleaned").alias(c) if c == text else F.col(f"_docs.`{c}`").alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    judged = judge_documents(read(spark, folder, "documents").select("doc_id", "source", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "remaining")
