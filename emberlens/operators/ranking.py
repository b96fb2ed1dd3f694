"""Ranking aggregated tables and taking their top rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by_count(
    counts: DataFrame,
    key: str,
    rank_col: str,
    count_col: str = "n_calls",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Number rows 1..n by count descending, ties by key ascending, NULL last.

    Meant for aggregated tables, whose size is bounded by the number of
    distinct keys rather than by the number of calls.
    """
    w = Window.orderBy(F.desc(count_col), F.asc_nulls_last(key))
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(F.desc(count_col), F.asc_nulls_last(key))
    return counts.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_by_count(
    counts: DataFrame, key: str, rank_col: str, k: int, count_col: str = "n_calls"
) -> DataFrame:
    """The k largest groups, ranked; a bounded top-k instead of a full sort."""
    top = counts.orderBy(F.desc(count_col), F.asc_nulls_last(key)).limit(k)
    return rank_by_count(top, key, rank_col, count_col)


def first_rows(df: DataFrame, n: int, order: list[Column], position_col: str = "position") -> DataFrame:
    """The first n rows in a repeatable order, numbered from 1."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def keep_top_values(df: DataFrame, ranking: DataFrame, key: str, rank_col: str, k: int) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among the k best of a global ranking.

    The ranking is cut to k rows before the semi join, so the broadcast
    side is bounded by k whatever the size of the data.
    """
    top = ranking.where(F.col(rank_col) <= k).select(key)
    return df.join(F.broadcast(top), key, "left_semi")
