"""Taking lines out of texts with column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.llm.texts import put, row_key

#: White space that separates words, for trimming and as a character class.
BLANKS, BLANK = " \t\n\x0b\f\r", r"[ \t-\r]"


def with_lines(docs: DataFrame, doc_id: str, text: str, *more: str) -> DataFrame:
    """Each line of each text, with ``row`` (a key of the document), its ``id``, ``copy`` (a hash of the text), the columns ``more`` and ``pos``."""
    base = docs.select(row_key(doc_id, text, *more).alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("copy"), *more, F.split(text, "\n").alias("lines"))
    return base.select("row", "id", "copy", *more, F.posexplode("lines").alias("pos", "line"))


def without_lines(lines: Column, removed: Column) -> Column:
    """Join the lines at positions not in ``removed``, a sorted array without repeats.

    Takes the runs of lines between the removed positions, so the work is
    linear however many lines there are.
    """
    stops = F.concat(F.array(F.lit(-1)), removed, F.array(F.array_size(lines)))
    runs = F.transform(F.sequence(F.lit(1), F.array_size(removed) + 1), lambda i: F.slice(lines, F.get(stops, i - 1) + 2, F.get(stops, i) - F.get(stops, i - 1) - 1))
    return F.array_join(F.flatten(runs), "\n")


def remove_lines(docs: DataFrame, removed: DataFrame, doc_id: str, text: str, *more: str) -> DataFrame:
    """Take out the lines that ``removed`` lists (columns ``row`` and ``pos``); other texts stay as they are.

    Adds ``n_removed``, the number of lines taken out.
    """
    by_row = removed.groupBy("row").agg(F.sort_array(F.collect_set("pos")).alias("_removed")).withColumnRenamed("row", "_row")
    joined = docs.withColumn("_row", row_key(doc_id, text, *more)).join(by_row, "_row", "left").withColumn("_lines", F.split(text, "\n"))
    cut = F.when(F.col("_removed").isNotNull(), without_lines(F.col("_lines"), F.col("_removed"))).otherwise(F.col(text))
    cleaned = joined.withColumn(text, cut)
    return put(cleaned, {"n_removed": F.coalesce(F.array_size("_removed"), F.lit(0)).cast("long")}).drop("_row", "_lines", "_removed")
