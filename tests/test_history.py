"""The call table's history against the table computed from what was known at a moment."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from emberlens.plans import history, operations
from tests.compare import assert_same


def test_history_matches_duckdb(spark, sf001):
    assert_same(history.call_table_history(spark, sf001), sf001, history.CALL_TABLE_HISTORY_SQL)


@pytest.mark.parametrize("moment", [None, "middle", datetime(1990, 1, 1)])
def test_table_as_of_a_moment(spark, odd, tmp_path, moment):
    calls, updates = (spark.read.parquet(os.path.join(odd, f"{t}.parquet")) for t in ("fire_calls", "call_updates"))
    if moment == "middle":
        times = updates.select(F.unix_seconds(F.col("changed_at").cast("timestamp")).alias("t"))
        moment = datetime.fromtimestamp(times.approxQuantile("t", [0.5], 0.0)[0])
    states = history.call_table_history(spark, odd)
    if moment is None:
        got, folder = states.where("valid_to is null").drop("valid_from", "valid_to"), odd
    else:
        got, folder = history.calls_as_of(states, moment), str(tmp_path)
        calls.where(F.col("loaded_at").cast("timestamp") <= F.lit(moment)).write.parquet(f"{folder}/fire_calls.parquet")
        updates.where(F.col("changed_at").cast("timestamp") <= F.lit(moment)).write.parquet(f"{folder}/call_updates.parquet")
    want = operations.call_corrections_merge(spark, folder)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_periods_never_overlap(spark, odd):
    states = history.call_table_history(spark, odd)
    assert states.where("valid_to <= valid_from").count() == 0
    both = states.alias("a").join(states.alias("b"), ["call_number", "unit_id"])
    clash = "a.valid_from < b.valid_from and (a.valid_to is null or a.valid_to > b.valid_from)"
    assert both.where(clash).count() == 0
    assert states.count() == states.select("call_number", "unit_id", "valid_from").distinct().count()
