"""Spark plans against independent DuckDB statements of the same results."""

import pytest
from pyspark.sql import functions as F

from emberlens.plans import (
    operations,
)
from emberlens.plans.base import typed_calls


@pytest.fixture(scope="module")
def dedup_choice(spark, odd, tmp_path_factory):
    """The current rows that Spark chose, as a DuckDB statement in place of the one that chooses them.

    The odd tables have deliveries that tie but differ. Any of them may be the
    current row, which test_current_rows_are_latest_deliveries checks.
    """
    path = str(tmp_path_factory.mktemp("dedup") / "current")
    operations.current_calls(spark, odd).write.parquet(path)
    times = ", ".join(f"CAST({c} AS TIMESTAMP) AS {c}" for c in ("received_ts", "dispatch_ts", "on_scene_ts", "loaded_at"))
    return f"dedup AS (SELECT * REPLACE ({times}) FROM read_parquet('{path}/*.parquet'))"


def test_current_rows_are_latest_deliveries(spark, odd):
    typed = typed_calls(spark, odd).where("call_number is not null")
    chosen = operations.current_calls(spark, odd)
    assert chosen.exceptAll(typed).count() == 0, "each is a row of the log"
    newest = typed.groupBy("call_number", "unit_id").agg(F.max(F.struct("loaded_at", "call_final_disposition")).alias("newest"))
    ours = chosen.select("call_number", "unit_id", F.struct("loaded_at", "call_final_disposition").alias("newest"))
    assert ours.exceptAll(newest).count() == 0 and newest.exceptAll(ours).count() == 0
