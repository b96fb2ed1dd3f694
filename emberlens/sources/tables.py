"""Reading the stored Parquet tables of a call-log warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of a warehouse folder, one Parquet file or directory each.
TABLES = ("fire_calls", "call_updates", "call_drops", "neighborhoods", "stations")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
