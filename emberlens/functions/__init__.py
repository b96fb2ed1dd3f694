"""Column expressions shared by the jobs: parsing rules and distances."""

from emberlens.functions.parsing import (
    DATE_FORMAT,
    TIMESTAMP_FORMAT,
    is_blank,
    parse_bigint,
    parse_date,
    parse_float32,
    parse_timestamp,
)
from emberlens.functions.geo import EARTH_RADIUS_KM, haversine_km

__all__ = [
    "DATE_FORMAT",
    "TIMESTAMP_FORMAT",
    "EARTH_RADIUS_KM",
    "haversine_km",
    "is_blank",
    "parse_bigint",
    "parse_date",
    "parse_float32",
    "parse_timestamp",
]
