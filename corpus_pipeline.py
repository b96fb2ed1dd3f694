"""Turns raw documents into token ids: quality rules, deduplication, decontamination, encoding.

Each stage works on all that the stage before it kept. Its result is written to
the folder that ``spark.checkpoint.dir`` names and read back, so that a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm import byte_bpe, decontamination, line_frequency, line_windows, simhash
from emberlens.llm.texts import new_folder, read


def aside(docs: DataFrame) -> DataFrame:
    """Id and text, with all other columns in one, where an operator can't replace them."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]).alias("_rest"))


def restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Undo ``aside`` and leave out what an operator added."""
    return docs.select(*[c if c in ("doc_id", "text") else F.col(f"_rest.`{c}`").alias(c) for c in columns])


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, without their host's boilerplate lines."""
    return line_frequency.apply_quality_rules(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of three lines and more, and whole shorter texts, that an earlier document has already."""
    return restored(line_windows.remove_repeated_windows(aside(docs)), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a passage of a benchmark item."""
    found = decontamination.find_passages(aside(docs), read(spark, sf_dir, "benchmark"))
    return restored(found.where("n_hit = 0"), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every remaining document."""
    return byte_bpe.encode_texts(docs.select("doc_id", "text"), byte_bpe.ranks_file()).select("doc_id", "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_poor_documents),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = new_folder(spark)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
