"""Line deduplication over overlapping windows of three lines.

Every three consecutive lines of a text are hashed; a text of fewer lines is one
window. A window that occurs more than once in the corpus stays where it occurs
first; the lines that its later occurrences cover, merged over all windows of a
text, are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm.lines import BLANKS, remove_lines
from emberlens.llm.texts import read, row_key

#: Lines of a window.
WINDOW = 3


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Lines covered by later occurrences of a window: ``row`` (a key of id and text) and ``pos``."""
    rows = docs.select(row_key(doc_id, text).alias("row"), F.col(doc_id).alias("id"), F.transform(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS))).alias("lines"))
    rows = rows.where("lines is not null").withColumn("size", F.least(F.array_size("lines"), F.lit(window)))
    starts = F.sequence(F.lit(0), F.array_size("lines") - F.col("size"))
    part = lambda i: F.slice("lines", i + 1, F.col("size"))
    hashes = F.transform(starts, lambda i: F.when(F.array_max(part(i)) != "", F.xxhash64(part(i))))
    windows = rows.select("row", "id", "size", F.posexplode(hashes).alias("pos", "hash")).where("hash is not null")
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "row", "pos")
    first = windows.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("hash", "first")
    overlaps_first = (F.col("row") == F.col("first.row")) & (F.col("pos") < F.col("first.pos") + window)
    later = windows.join(first, "hash").where(~overlaps_first)
    return later.select("row", F.explode(F.sequence("pos", F.col("pos") + F.col("size") - 1)).alias("pos"))


def remove_repeated_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove later occurrences of windows of lines from the texts and add ``n_removed``, the lines taken out.

    Lines are compared without white space at their ends. The occurrence in the
    document with the smallest id, then at the lowest position, stays; null ids
    come last. A text of fewer lines than a window is a repetition if an earlier
    text has just the same lines. Windows of blank lines only and null texts are
    left alone. A text of which every line is a repetition becomes empty. Rows
    that agree in id and text count as the same document and are treated alike.
    """
    return remove_lines(docs, repeated_lines(docs, doc_id, text, window), doc_id, text)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text after line deduplication and the number of lines removed."""
    return remove_repeated_windows(read(spark, folder, "documents").select("doc_id", "text"))
