"""Fixed-width count tables: a conditional count per chosen value, then long form.

A pivot over a short, known list of values is expressed as one aggregation
with a conditional sum per value. That is a single shuffle, needs no job to
discover the values, and keeps groups that have none of the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_columns(value_col: str, values: list[str], count_col: str, prefix: str = "v") -> list[Column]:
    """One conditional sum of counts per value, named ``{prefix}{i}`` by position."""
    return [
        F.sum(F.when(F.col(value_col) == F.lit(v), F.col(count_col)).otherwise(0)).alias(f"{prefix}{i}")
        for i, v in enumerate(values)
    ]


def to_long(
    wide: DataFrame,
    keys: list[str],
    values: list[str],
    value_name: str,
    rank_name: str,
    count_name: str = "n_calls",
    prefix: str = "v",
) -> DataFrame:
    """Unpivot ``{prefix}{i}`` count columns to rows ``(rank, value, count)``."""
    cells = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias(rank_name),
                F.lit(v).alias(value_name),
                F.col(f"{prefix}{i}").cast("bigint").alias(count_name),
            )
            for i, v in enumerate(values)
        ]
    )
    if not values:
        cells = F.array().cast(
            f"array<struct<{rank_name}:int,{value_name}:string,{count_name}:bigint>>"
        )
    return wide.select(*keys, F.inline(cells))
