"""Gap- and window-based operators over time-ordered calls.

Hot keys (one address or place with a large share of all calls) must not
funnel their rows into one sorting task. The operators here first aggregate
calls into fixed time buckets per key; a window then runs over the buckets,
whose number per key is bounded by the time span, not by the call volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions_by_gap(
    df: DataFrame, keys: list[str], ts_col: str, gap_s: int
) -> DataFrame:
    """Group rows per key into sessions split by quiet gaps of over ``gap_s``.

    Rows falling in one ``gap_s``-second bucket are less than ``gap_s``
    apart, so each non-empty bucket lies inside one session. Buckets are
    aggregated first (map-side combine absorbs skew), then a window over the
    buckets of a key starts a new session wherever the previous bucket's
    last call is more than ``gap_s`` before the bucket's first call.

    Returns ``keys``, ``session_start``, ``session_end``, ``n_rows``.
    """
    secs = F.unix_seconds(F.col(ts_col))
    buckets = (
        df.select(*keys, F.col(ts_col).alias("_ts"), F.floor(secs / gap_s).alias("_b"))
        .groupBy(*keys, "_b")
        .agg(F.min("_ts").alias("_first"), F.max("_ts").alias("_last"), F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy(*keys).orderBy("_b")
    prev_last = F.lag("_last").over(w)
    gap = F.unix_seconds(F.col("_first")) - F.unix_seconds(prev_last)
    starts = buckets.withColumn(
        "_new", F.when(prev_last.isNull() | (gap > gap_s), 1).otherwise(0)
    )
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    numbered = starts.withColumn("_sid", F.sum("_new").over(running))
    return numbered.groupBy(*keys, "_sid").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_n").alias("n_rows"),
    ).drop("_sid")


def count_close_followers(
    df: DataFrame, keys: list[str], ts_col: str, within_s: int
) -> DataFrame:
    """Per key, rows and rows at most ``within_s`` seconds after their predecessor.

    A row's immediate predecessor is within ``within_s`` exactly when some
    earlier row is, so the count needs no row-level ordering: every row but
    the first of a ``within_s``-second bucket qualifies, and the first
    qualifies when the previous bucket's last row is close enough.

    Returns ``keys``, ``n_rows``, ``n_follow``.
    """
    secs = F.unix_seconds(F.col(ts_col))
    buckets = (
        df.select(*keys, secs.alias("_s"), F.floor(secs / within_s).alias("_b"))
        .groupBy(*keys, "_b")
        .agg(F.min("_s").alias("_first"), F.max("_s").alias("_last"), F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy(*keys).orderBy("_b")
    prev_b, prev_last = F.lag("_b").over(w), F.lag("_last").over(w)
    first_follows = (
        prev_b.isNotNull() & (prev_b == F.col("_b") - 1) & (F.col("_first") - prev_last <= within_s)
    )
    per_bucket = buckets.select(
        *keys,
        F.col("_n"),
        (F.col("_n") - 1 + F.when(first_follows, 1).otherwise(0)).alias("_f"),
    )
    return per_bucket.groupBy(*keys).agg(
        F.sum("_n").alias("n_rows"), F.sum("_f").alias("n_follow")
    )


def day_number(c) -> F.Column:
    """Days since 1970-01-01 of a date column, for range windows over dates."""
    return F.unix_date(c if not isinstance(c, str) else F.col(c))
