"""Jobs that materialise the cleaned call tables for later analyses.

Analyses read the raw text log by default. A data team running many of them
materialises the typed, deduplicated and corrected tables once, partitioned
by year so that year filters prune whole folders, and writes each new
version to a new path (a Spark job cannot overwrite the path it reads).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from emberlens.operators.dedup import merge_corrections
from emberlens.plans.base import typed_calls
from emberlens.plans.drops import stored_export_lines
from emberlens.plans.operations import (
    CORRECTED_COLUMNS,
    current_calls,
    typed_corrections,
)

PARTITION_COLUMN = "year"


def _write(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.hint("rebalance", PARTITION_COLUMN).write.mode(mode).partitionBy(PARTITION_COLUMN).parquet(path)


def store_typed_calls(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the typed call table, every raw row kept, partitioned by year."""
    _write(typed_calls(spark, tables_dir), path)


def store_current_calls(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the deduplicated call table (one current row per call and unit)."""
    _write(current_calls(spark, tables_dir), path)


def apply_corrections(
    spark: SparkSession, table_path: str, tables_dir: str, new_path: str
) -> DataFrame:
    """Upsert and delete the correction feed into a stored call table.

    Reads the stored table at ``table_path``, applies the feed of
    ``tables_dir`` and writes the corrected table to ``new_path``. Applying
    the same feed again to the result gives the same table.
    """
    stored = spark.read.parquet(table_path)
    merged = merge_corrections(
        stored,
        typed_corrections(spark, tables_dir),
        keys=["call_number", "unit_id"],
        value_cols=CORRECTED_COLUMNS,
        order_cols=["changed_at", "update_id"],
    )
    _write(merged, new_path)
    return spark.read.parquet(new_path)


def store_export_files(
    spark: SparkSession, tables_dir: str, calls_path: str, quarantine_path: str
) -> None:
    """Append the accepted export rows and the rejected lines to their tables.

    Lines that an earlier run has stored already are left out, so a rerun adds
    nothing.
    """
    accepted, rejected = stored_export_lines(spark, tables_dir)
    for new, path in ((accepted, calls_path), (rejected, quarantine_path)):
        try:
            seen = spark.read.parquet(path).select("file_name", "line_no")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            new = new.join(seen, ["file_name", "line_no"], "left_anti")
        if path == calls_path:
            _write(new, path, mode="append")
        else:
            new.write.mode("append").parquet(path)
