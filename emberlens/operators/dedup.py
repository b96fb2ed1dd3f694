"""Keeping the current row per key and applying a correction feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first row in ``order`` (which sorts newest first).

    Written as ``row_number() == 1`` so Spark plans a partial group limit
    before the shuffle: each map task forwards only its best row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merge_corrections(
    table: DataFrame,
    corrections: DataFrame,
    keys: list[str],
    value_cols: list[str],
    order_cols: list[str],
    op_col: str = "op",
    changed_col: str = "changed_at",
    id_col: str = "update_id",
) -> DataFrame:
    """Apply updates (``U``) and deletes (``D``) to a table keyed by ``keys``.

    ``corrections`` must hold one row per correction (copies removed) with
    a normalised op and already-typed new values in ``value_cols``, NULL
    meaning unchanged. Per key,
    corrections apply in ``order_cols`` order; an update replaces each
    non-null new value, a delete removes the row and ends the key's history.
    The net effect per key is one aggregated row: whether a delete exists,
    and for each column the newest non-null value, so the merge is a single
    aggregation plus one left join, and applying it twice gives the same
    table. Corrections for keys absent from ``table`` have no effect.

    The result has the table's columns plus ``last_changed_at``.
    """
    ordering = F.struct(*[F.col(c) for c in order_cols])
    is_u, is_d = F.col(op_col) == "U", F.col(op_col) == "D"
    first_delete = F.min(F.when(is_d, ordering)).alias("_first_delete")
    per_key = corrections.where(is_u | is_d).groupBy(*keys).agg(
        first_delete,
        *[
            F.max_by(F.col(c), F.when(is_u & F.col(c).isNotNull(), ordering)).alias(f"_new_{c}")
            for c in value_cols
        ],
        *[
            F.max(F.when(is_u & F.col(c).isNotNull(), ordering)).alias(f"_at_{c}")
            for c in value_cols
        ],
        F.max(F.col(changed_col)).alias("_last_changed"),
    )
    merged = table.join(per_key, keys, "left")
    out_cols = []
    for c in table.columns:
        if c in value_cols:
            out_cols.append(
                F.when(F.col(f"_at_{c}").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            )
        elif c != "last_changed_at":
            out_cols.append(F.col(c))
    last = F.col("_last_changed")
    if "last_changed_at" in table.columns:
        last = F.greatest(F.col("_last_changed"), F.col("last_changed_at"))
    return merged.where(F.col("_first_delete").isNull()).select(
        *out_cols, last.alias("last_changed_at")
    )
