"""Loading and checking the raw call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.functions.parsing import (
    is_blank,
    parse_bigint,
    parse_date,
    parse_float32,
    parse_timestamp,
)
from emberlens.operators.ranking import first_rows
from emberlens.plans.base import TYPED_SELECT_SQL, typed_calls, with_typed
from emberlens.session import stored
from emberlens.sources.tables import read_table

# Name under which the typed call table is exposed to SQL.
TYPED_VIEW = "fire_calls_typed"


def call_log_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the raw call log and store it as the typed call table.

    One output row per raw row; repeated rows and rows with unparseable
    values stay, with NULL where a value does not parse.
    """
    return stored(typed_calls(spark, tables_dir), "typed_calls")


CALL_LOG_LOAD_SQL = with_typed() + "SELECT * FROM typed"


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw call log before any filter, repeats counted."""
    raw = read_table(spark, tables_dir, "fire_calls")
    return raw.agg(F.count(F.lit(1)).alias("n_rows"))


ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM fire_calls"


def calls_sql_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the typed calls as a SQL view and query it by SQL."""
    typed_calls(spark, tables_dir).createOrReplaceTempView(TYPED_VIEW)
    return spark.sql(
        f"SELECT call_number, call_type, neighborhood, received_ts FROM {TYPED_VIEW}"
    )


CALLS_SQL_VIEW_SQL = with_typed() + (
    "SELECT call_number, call_type, neighborhood, received_ts FROM typed"
)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n typed calls in a repeatable order, for a quick look."""
    order = [
        F.asc_nulls_last(c)
        for c in ("received_ts", "call_number", "unit_id", "loaded_at", "call_final_disposition")
    ]
    cols = ["call_number", "unit_id", "call_type", "received_ts", "neighborhood", "loaded_at"]
    typed = typed_calls(spark, tables_dir).select(*cols, "call_final_disposition")
    return first_rows(typed, n, order).select("position", *cols)


PREVIEW_ROWS_SQL = with_typed() + """
SELECT CAST(row_number() OVER (ORDER BY received_ts NULLS LAST, call_number NULLS LAST,
         unit_id NULLS LAST, loaded_at NULLS LAST, call_final_disposition NULLS LAST) AS INTEGER) AS position,
       call_number, unit_id, call_type, received_ts, neighborhood, loaded_at
FROM typed
ORDER BY position LIMIT 20"""


# Raw columns checked by the validity report, with the rule that types each.
_VALIDITY_RULES = {
    "call_number": parse_bigint,
    "call_date": parse_date,
    "received_dttm": parse_timestamp,
    "dispatch_dttm": parse_timestamp,
    "on_scene_dttm": parse_timestamp,
    "x": parse_float32,
    "y": parse_float32,
}


def field_validity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, blank, invalid and valid counts per typed raw column.

    All columns are checked in one pass: a single aggregation with a
    conditional count per column and outcome, then unpivoted to rows.
    """
    raw = read_table(spark, tables_dir, "fire_calls")
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name, rule in _VALIDITY_RULES.items():
        c = F.col(name)
        blank = c.isNotNull() & is_blank(c)
        invalid = c.isNotNull() & ~is_blank(c) & rule(c).isNull()
        aggs += [
            F.count_if(c.isNull()).alias(f"{name}__null"),
            F.count_if(blank).alias(f"{name}__blank"),
            F.count_if(invalid).alias(f"{name}__invalid"),
        ]
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col("n_rows").alias("n_rows"),
                F.col(f"{name}__null").alias("n_null"),
                F.col(f"{name}__blank").alias("n_blank"),
                F.col(f"{name}__invalid").alias("n_invalid"),
                (
                    F.col("n_rows")
                    - F.col(f"{name}__null")
                    - F.col(f"{name}__blank")
                    - F.col(f"{name}__invalid")
                ).alias("n_valid"),
            )
            for name in _VALIDITY_RULES
        ]
    )
    return wide.select(F.inline(rows))


def _validity_sql() -> str:
    typed_of = {
        "call_number": "call_number",
        "call_date": "call_date",
        "received_dttm": "received_ts",
        "dispatch_dttm": "dispatch_ts",
        "on_scene_dttm": "on_scene_ts",
        "x": "x",
        "y": "y",
    }
    both = (
        f"both_t AS (SELECT {TYPED_SELECT_SQL},\n    "
        + ", ".join(f"fire_calls.{r} AS raw_{r}" for r in typed_of)
        + "\n  FROM fire_calls)"
    )
    parts = [
        f"""SELECT '{raw}' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE raw_{raw} IS NULL) AS n_null,
  count(*) FILTER (WHERE raw_{raw} IS NOT NULL AND regexp_full_match(raw_{raw}, '\\s*')) AS n_blank,
  count(*) FILTER (WHERE raw_{raw} IS NOT NULL AND NOT regexp_full_match(raw_{raw}, '\\s*')
                   AND {typed} IS NULL) AS n_invalid,
  count(*) FILTER (WHERE {typed} IS NOT NULL) AS n_valid
FROM both_t"""
        for raw, typed in typed_of.items()
    ]
    return "WITH " + both + "\n" + "\nUNION ALL\n".join(parts)


FIELD_VALIDITY_REPORT_SQL = _validity_sql()


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late rows reach the log, per year of the call, in whole seconds."""
    typed = typed_calls(spark, tables_dir).where(F.col("received_ts").isNotNull())
    lag = F.unix_seconds(F.col("loaded_at")) - F.unix_seconds(F.col("received_ts"))
    return (
        typed.select("year", lag.alias("lag_s"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("lag_s") > 86_400).alias("n_late_1d"),
            F.count_if(F.col("lag_s") > 2_592_000).alias("n_late_30d"),
            (F.max("lag_s") / F.lit(86_400.0)).alias("max_lag_days"),
        )
    )


LATE_ARRIVAL_REPORT_SQL = with_typed() + """
SELECT year, count(*) AS n_rows,
  count(*) FILTER (WHERE epoch(loaded_at) - epoch(received_ts) > 86400) AS n_late_1d,
  count(*) FILTER (WHERE epoch(loaded_at) - epoch(received_ts) > 2592000) AS n_late_30d,
  max(epoch(loaded_at) - epoch(received_ts)) / 86400.0 AS max_lag_days
FROM typed WHERE received_ts IS NOT NULL GROUP BY year"""


# Numeric columns of the typed table that the profile summarises.
PROFILE_COLUMNS = ["call_number", "x", "y", "year", "month", "hour"]


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per numeric column.

    One pass over the typed table; the mean of the 64-bit call numbers is
    summed exactly in decimal before dividing.
    """
    typed = typed_calls(spark, tables_dir)
    aggs = []
    for c in PROFILE_COLUMNS:
        v = F.col(c)
        exact_sum = F.sum(v.cast("decimal(38,0)")) if c == "call_number" else F.sum(v.cast("double"))
        aggs += [
            F.count(v).alias(f"{c}__n"),
            exact_sum.alias(f"{c}__sum"),
            F.stddev_samp(v.cast("double")).alias(f"{c}__sd"),
            F.min(v).cast("double").alias(f"{c}__min"),
            F.max(v).cast("double").alias(f"{c}__max"),
        ]
    wide = typed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").alias("n"),
                F.when(
                    F.col(f"{c}__n") > 0,
                    (F.col(f"{c}__sum") / F.col(f"{c}__n")).cast("double"),
                ).alias("mean"),
                F.col(f"{c}__sd").alias("stddev"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
            )
            for c in PROFILE_COLUMNS
        ]
    )
    return wide.select(F.inline(rows))


COLUMN_PROFILE_SQL = with_typed() + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean,
  stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value
FROM typed"""
    for c in PROFILE_COLUMNS
)
