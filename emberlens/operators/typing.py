"""Typing the raw call log: one projection from text fields to typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.functions.parsing import (
    parse_bigint,
    parse_date,
    parse_float32,
    parse_timestamp,
)

# Column order of the typed call table.
TYPED_COLUMNS = [
    "call_number",
    "unit_id",
    "incident_number",
    "call_type",
    "call_type_group",
    "call_date",
    "received_ts",
    "dispatch_ts",
    "on_scene_ts",
    "call_final_disposition",
    "priority",
    "unit_type",
    "address",
    "zipcode",
    "battalion",
    "station_area",
    "neighborhood",
    "x",
    "y",
    "year",
    "month",
    "hour",
    "loaded_at",
]

# Text columns copied as they are, without trimming or case changes.
TEXT_COLUMNS = [
    "unit_id",
    "incident_number",
    "call_type",
    "call_type_group",
    "call_final_disposition",
    "priority",
    "unit_type",
    "address",
    "zipcode",
    "battalion",
    "station_area",
    "neighborhood",
]


def typed_expressions(raw_names: set[str]) -> dict:
    """Typed column expressions over the raw text columns that are present.

    A raw column missing from the input gives NULL of the right type, so the
    same rules serve the stored log and CSV files with fewer columns.
    """

    def raw(name):
        return F.col(name) if name in raw_names else F.lit(None).cast("string")

    received = parse_timestamp(raw("received_dttm"))
    exprs = {
        "call_number": parse_bigint(raw("call_number")),
        "call_date": parse_date(raw("call_date")),
        "received_ts": received,
        "dispatch_ts": parse_timestamp(raw("dispatch_dttm")),
        "on_scene_ts": parse_timestamp(raw("on_scene_dttm")),
        "x": parse_float32(raw("x")),
        "y": parse_float32(raw("y")),
        "year": F.year(received),
        "month": F.month(received),
        "hour": F.hour(received),
    }
    for name in TEXT_COLUMNS:
        exprs[name] = raw(name)
    if "loaded_at" in raw_names:
        exprs["loaded_at"] = F.col("loaded_at").cast("timestamp")
    else:
        exprs["loaded_at"] = F.lit(None).cast("timestamp")
    return exprs


def type_calls(raw: DataFrame) -> DataFrame:
    """The typed call table: one row per raw row, repeats and bad values kept.

    A single projection, so Catalyst prunes unused raw columns at the scan
    and fuses the parsing with whatever follows.
    """
    exprs = typed_expressions(set(raw.columns))
    return raw.select(*[exprs[c].alias(c) for c in TYPED_COLUMNS])
