"""Row filters that define the analysis subsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The call type that the exploratory breakdowns leave out.
MEDICAL_TYPE = "Medical Incident"
# The text some exports use for a missing call-type group.
NULL_TEXT = "null"
# Latitude band drawn by the city maps.
MAP_Y_MIN, MAP_Y_MAX = 37.67, 37.85


def non_medical(df: DataFrame, medical_type: str = MEDICAL_TYPE) -> DataFrame:
    """Calls with a known type other than the medical one (exact text)."""
    return df.where(F.col("call_type").isNotNull() & (F.col("call_type") != medical_type))


def is_labelled() -> Column:
    """A call-type group that is neither NULL nor the text ``null``."""
    g = F.col("call_type_group")
    return g.isNotNull() & (g != NULL_TEXT)


def labelled(df: DataFrame) -> DataFrame:
    """Calls whose group can serve as a class label."""
    return df.where(is_labelled())


def in_map_band(y: Column, y_min: float = MAP_Y_MIN, y_max: float = MAP_Y_MAX) -> Column:
    """Inside the map's latitude band, bounds included; NULL is outside."""
    return y.isNotNull() & y.between(y_min, y_max)


def with_types(df: DataFrame, types: list[str]) -> DataFrame:
    """Calls whose type is one of ``types`` (exact text)."""
    return df.where(F.col("call_type").isin(types))


def in_years(df: DataFrame, years: list[int]) -> DataFrame:
    """Calls received in one of ``years``; integer comparison on the derived year."""
    return df.where(F.col("year").isin([int(y) for y in years]))


def without_year(df: DataFrame, year: int | None) -> DataFrame:
    """Calls with a known year other than ``year`` (None keeps every known year)."""
    known = df.where(F.col("year").isNotNull())
    return known if year is None else known.where(F.col("year") != int(year))


def on_dates(df: DataFrame, dates: list) -> DataFrame:
    """Calls whose call date is one of ``dates`` (``datetime.date`` values)."""
    return df.where(F.col("call_date").isin([F.lit(d) for d in dates]))


def in_areas(df: DataFrame, areas: list[str]) -> DataFrame:
    """Calls in one of the named neighborhoods (exact text, case and spaces count)."""
    return df.where(F.col("neighborhood").isin(areas))


def fill_missing(df: DataFrame, cols: list[str], value: float = 0.0) -> DataFrame:
    """Replace NULL and NaN in numeric columns; other columns are untouched."""
    return df.withColumns(
        {c: F.when(F.col(c).isNull() | F.isnan(F.col(c)), F.lit(value)).otherwise(F.col(c)) for c in cols}
    )
