"""Parsing rules that turn the exported text fields into typed values.

All rules are built-in Spark expressions, so they run inside whole-stage
code generation, and all of them return NULL instead of failing on a bad
value, which keeps ANSI mode usable on dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts of the exported date and date-time text (12-hour clock with AM/PM).
TIMESTAMP_FORMAT = "MM/dd/yyyy hh:mm:ss a"
DATE_FORMAT = "MM/dd/yyyy"

# Integer text: an optional sign and decimal digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Decimal text: digits with an optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Empty or only white space.
BLANK_PATTERN = r"^\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_bigint(c) -> Column:
    """Integer text to a 64-bit integer; NULL when not an integer or out of range."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_float32(c) -> Column:
    """Decimal text rounded to the nearest single-precision float, held as double.

    Rounding to float first keeps the location identity of the exported data:
    texts with different precision that name the same float are one point.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("float").cast("double"))


def parse_timestamp(c, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Wall-clock date-time text to a timestamp; NULL for impossible values."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_date(c, fmt: str = DATE_FORMAT) -> Column:
    """Date text to a date; NULL for impossible dates such as 30 February."""
    return F.call_function("try_to_date", _col(c), F.lit(fmt))


def is_blank(c) -> Column:
    """True for a non-null value that is empty or only white space."""
    return _col(c).rlike(BLANK_PATTERN)

