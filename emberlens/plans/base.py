"""The typed call table and the non-medical subset that most jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlens.operators.filters import non_medical
from emberlens.operators.typing import type_calls
from emberlens.sources.tables import read_table


def typed_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw call log typed: parsed times, calendar parts, numbers, coordinates."""
    return type_calls(read_table(spark, tables_dir, "fire_calls"))


def non_medical_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed calls with a known, non-medical call type."""
    return non_medical(typed_calls(spark, tables_dir))


# DuckDB statement of the typing rules, as a common table expression named
# ``typed`` over the raw ``fire_calls`` view. Used to test the Spark plans.
TIMESTAMP_SQL = (
    "CASE WHEN regexp_full_match({c}, "
    "'[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]') "
    "THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END"
)
COORD_SQL = (
    "CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(TRY_CAST({c} AS FLOAT) AS DOUBLE) END"
)
TYPED_SELECT_SQL = f"""
    CASE WHEN regexp_full_match(call_number, '[+-]?[0-9]+') THEN TRY_CAST(call_number AS BIGINT) END AS call_number,
    unit_id, incident_number, call_type, call_type_group,
    CASE WHEN regexp_full_match(call_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
         THEN CAST(try_strptime(call_date, '%m/%d/%Y') AS DATE) END AS call_date,
    {TIMESTAMP_SQL.format(c="received_dttm")} AS received_ts,
    {TIMESTAMP_SQL.format(c="dispatch_dttm")} AS dispatch_ts,
    {TIMESTAMP_SQL.format(c="on_scene_dttm")} AS on_scene_ts,
    call_final_disposition, priority, unit_type, address, zipcode, battalion, station_area, neighborhood,
    {COORD_SQL.format(c="x")} AS x,
    {COORD_SQL.format(c="y")} AS y,
    CAST(year({TIMESTAMP_SQL.format(c="received_dttm")}) AS INTEGER) AS year,
    CAST(month({TIMESTAMP_SQL.format(c="received_dttm")}) AS INTEGER) AS month,
    CAST(hour({TIMESTAMP_SQL.format(c="received_dttm")}) AS INTEGER) AS hour,
    CAST(loaded_at AS TIMESTAMP) AS loaded_at"""
TYPED_CALLS_SQL = f"typed AS (SELECT {TYPED_SELECT_SQL}\n  FROM fire_calls)"

NON_MEDICAL_SQL = (
    "nm AS (SELECT * FROM typed WHERE call_type IS NOT NULL AND call_type <> 'Medical Incident')"
)

# Latest delivery per call and unit, in DuckDB (see operations.call_log_dedup).
_TIE_BREAK = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in (
        "incident_number", "call_type", "call_type_group", "call_date", "received_ts",
        "dispatch_ts", "on_scene_ts", "priority", "unit_type", "address", "zipcode",
        "battalion", "station_area", "neighborhood", "x", "y", "year", "month", "hour",
    )
)
DEDUP_SQL = f"""dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY call_number, unit_id
              ORDER BY loaded_at DESC, call_final_disposition DESC NULLS LAST, {_TIE_BREAK}) AS rn
    FROM typed WHERE call_number IS NOT NULL) WHERE rn = 1
)"""


def with_typed(*ctes: str) -> str:
    """``WITH typed AS (...), <ctes>`` prefix for a DuckDB statement."""
    return "WITH " + ",\n".join((TYPED_CALLS_SQL,) + ctes) + "\n"
