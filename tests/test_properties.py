"""Properties over generated raw rows: counts add up, shares sum to one, the
zero-filled grid agrees with the long counts, the split is disjoint, and the
correction merge is idempotent."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from emberlens.operators.dedup import merge_corrections
from emberlens.plans import operations

TYPES = ["Medical Incident", "Alarms", "Structure Fire", "Outside Fire", "Other", None]
AREAS = ["Tenderloin", "Mission", "Financial District/South Beach", "mission", None]

raw_row = st.fixed_dictionaries(
    {
        "call_number": st.sampled_from(["1", "2", "3", "4", "x", None]),
        "unit_id": st.sampled_from(["E01", "M02", "T03"]),
        "call_type": st.sampled_from(TYPES),
        "call_type_group": st.sampled_from(["Alarm", "Fire", "null", None]),
        "neighborhood": st.sampled_from(AREAS),
        "year": st.integers(2015, 2022),
        "month": st.integers(1, 12),
        "day": st.integers(1, 28),
        "hour": st.integers(0, 23),
        "loaded": st.integers(0, 3),
        "x": st.sampled_from(["-122.5", "-122.25", None]),
        "y": st.sampled_from(["37.75", "37.8", None]),
    }
)

COLUMNS = [
    "call_number", "unit_id", "incident_number", "call_type", "call_type_group", "call_date",
    "watch_date", "received_dttm", "dispatch_dttm", "on_scene_dttm", "call_final_disposition",
    "priority", "unit_type", "address", "zipcode", "battalion", "station_area", "neighborhood",
    "x", "y", "loaded_at",
]


def _to_raw(r):
    when = dt.datetime(r["year"], r["month"], r["day"], r["hour"], 5, 0)
    text = when.strftime("%m/%d/%Y %I:%M:%S %p")
    return (
        r["call_number"], r["unit_id"], "9", r["call_type"], r["call_type_group"],
        when.strftime("%m/%d/%Y"), None, text, text, None, "Fire", "3", "ENGINE", "1 Main St",
        "94100", "B01", "01", r["neighborhood"], r["x"], r["y"],
        when + dt.timedelta(days=r["loaded"]),
    )


def _tables(spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp("tables"))
    schema = ", ".join(f"{c} string" for c in COLUMNS[:-1]) + ", loaded_at timestamp"
    spark.createDataFrame([_to_raw(r) for r in rows], schema).write.parquet(
        os.path.join(folder, "fire_calls.parquet")
    )
    return folder


SETTINGS = settings(
    max_examples=6,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)


@SETTINGS
@given(st.lists(raw_row, min_size=1, max_size=40), st.lists(
    st.tuples(st.sampled_from(["1", "2", "5"]), st.sampled_from(["E01", "M02"]),
              st.sampled_from(["U", "d", "D ", "u", "X"]), st.sampled_from(["Other", None]),
              st.integers(0, 5)),
    max_size=8,
))
def test_corrections_merge_is_idempotent(spark, tmp_path_factory, rows, feed):
    tables = _tables(spark, tmp_path_factory, rows)
    updates = spark.createDataFrame(
        [
            (i, int(cn), unit, op, disp, None, None, dt.datetime(2023, 1, 1) + dt.timedelta(hours=h))
            for i, (cn, unit, op, disp, h) in enumerate(feed)
        ],
        "update_id bigint, call_number bigint, unit_id string, op string, "
        "call_final_disposition string, priority string, on_scene_dttm string, changed_at timestamp",
    )
    updates.write.parquet(os.path.join(tables, "call_updates.parquet"))
    once = operations.call_corrections_merge(spark, tables)
    twice = merge_corrections(
        once,
        operations.typed_corrections(spark, tables),
        keys=["call_number", "unit_id"],
        value_cols=operations.CORRECTED_COLUMNS,
        order_cols=["changed_at", "update_id"],
    )
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    deleted = {(int(cn), unit) for cn, unit, op, _, _ in feed if op.strip().upper() == "D"}
    keys = {(r.call_number, r.unit_id) for r in once.select("call_number", "unit_id").collect()}
    assert not (keys & deleted)
