"""Typing rules on a handful of hand-made raw rows, including bad values."""

import datetime as dt

from emberlens.operators.filters import non_medical
from emberlens.operators.typing import TYPED_COLUMNS, type_calls

RAW_COLUMNS = [
    "call_number",
    "call_type",
    "call_type_group",
    "call_date",
    "received_dttm",
    "neighborhood",
    "x",
    "y",
]

# Made-up rows covering midnight, noon, a daylight-saving gap, impossible
# dates, a number beyond 32 bits and junk text.
EDGE_ROWS = [
    ("1", "Alarms", "Alarm", "12/15/2015", "12/15/2015 12:05:00 AM", "Mission", "-122.5", "37.75"),
    ("1", "Alarms", "Alarm", "12/15/2015", "12/15/2015 12:05:00 AM", "Mission", "-122.5", "37.75"),
    ("2", "Structure Fire", "Fire", "12/15/2015", "12/15/2015 12:05:00 PM", "Mission", "-122.5", "37.75"),
    ("3", "Medical Incident", "Life Threatening", "07/01/2019", "07/01/2019 11:59:59 PM", "Tenderloin", "-122.25", "37.875"),
    ("4", "Outside Fire", None, "07/01/2019", "07/02/2019 01:00:00 AM", "Tenderloin", "-122.25", "37.875"),
    ("5", None, "Non Life Threatening", "07/01/2020", "07/01/2020 09:00:00 AM", "Tenderloin", "-122.25", "37.75"),
    ("6", "Structure Fire", "null", "03/08/2020", "03/08/2020 02:30:00 AM", None, None, None),
    ("7", "Vehicle Fire", "Fire", "02/30/2020", "02/30/2020 01:00:00 AM", "Mission", "-122.400001", "37.75"),
    ("3000000000", "Gas Leak (Natural and LP Gases)", "Alarm", "07/01/2020", "07/01/2020 05:00:00 PM",
     "Financial District/South Beach", "-122.400002", "37.75"),
    ("x", "Alarms", "Alarm", "07/01/2020", "bad", "Mission", "x", "37.75"),
]


def _raw(spark):
    return spark.createDataFrame(EDGE_ROWS, ", ".join(f"{c} string" for c in RAW_COLUMNS))


def test_columns_and_row_count(spark):
    typed = type_calls(_raw(spark))
    assert typed.columns == TYPED_COLUMNS
    assert typed.count() == len(EDGE_ROWS)


def test_hours_call_numbers_and_dates(spark):
    rows = type_calls(_raw(spark)).collect()
    assert [r["hour"] for r in rows] == [0, 0, 12, 23, 1, 9, 2, None, 17, None]
    assert [r["call_number"] for r in rows][-2:] == [3000000000, None]
    assert rows[7]["call_date"] is None
    assert rows[0]["call_date"] == dt.date(2015, 12, 15)
    assert rows[4]["received_ts"] == dt.datetime(2019, 7, 2, 1, 0)
    assert rows[-1]["x"] is None and rows[-1]["y"] == rows[0]["y"]


def test_single_precision_location_identity(spark):
    rows = type_calls(_raw(spark)).collect()
    # -122.400001 and -122.400002 name the same single-precision float.
    assert rows[7]["x"] == rows[8]["x"]
    points = {(r["x"], r["y"]) for r in non_medical(type_calls(_raw(spark))).collect()}
    assert len(points) == 5


def test_junk_numbers(spark):
    df = spark.createDataFrame(
        [(v,) for v in ["12e3", "N/A", "", "0O1234", "+5", "-7", "9223372036854775808", "1.5"]],
        "call_number string",
    )
    got = [r["call_number"] for r in type_calls(df).collect()]
    assert got == [None, None, None, None, 5, -7, None, None]


def test_bad_times(spark):
    texts = [
        "02/30/2020 01:00:00 AM",
        "13/01/2019 10:00:00 AM",
        "07/01/2019 25:00:00 PM",
        "2020-07-01T10:00:00",
        "  ",
        "07/04/2021 12:00:00 PM",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "received_dttm string")
    got = [r["received_ts"] for r in type_calls(df).collect()]
    assert got == [None] * 5 + [dt.datetime(2021, 7, 4, 12, 0)]
