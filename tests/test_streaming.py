"""Streaming jobs: final results equal batch results, and stopping then
resuming neither loses nor repeats rows."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from emberlens.operators.typing import type_calls
from emberlens.plans.base import typed_calls
from emberlens.streaming import calls as streams


def _land(spark, sf_dir, folder, n_files=6, first=0, last=None):
    """Write fire_calls into ``folder`` as files in loaded_at order, oldest first."""
    raw = spark.read.parquet(os.path.join(sf_dir, "fire_calls.parquet"))
    us = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    edges = [None] + raw.select(us.alias("t")).approxQuantile(
        "t", [i / n_files for i in range(1, n_files)], 0.0
    ) + [None]
    for i in range(first, n_files if last is None else last):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (us > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (us <= F.lit(edges[i + 1]))
        raw.where(cond).coalesce(1).write.mode("append").parquet(folder)


def _same_multiset(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.fixture()
def folders(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "out")


def test_incremental_load_resumes_without_loss_or_repeats(spark, sf0001, folders):
    landing, out = folders
    _land(spark, sf0001, landing, first=0, last=3)
    first = streams.incremental_load(spark, landing, out)
    n_first = first.count()
    _land(spark, sf0001, landing, first=3)
    final = streams.incremental_load(spark, landing, out)
    want = typed_calls(spark, sf0001).select(*streams.INCREMENTAL_COLUMNS)
    assert 0 < n_first < final.count()
    _same_multiset(final, want)


def test_dedup_stream_writes_each_distinct_row_once(spark, sf0001, folders):
    landing, out = folders
    _land(spark, sf0001, landing, first=0, last=2)
    streams.dedup_stream(spark, landing, out)
    _land(spark, sf0001, landing, first=2)
    final = streams.dedup_stream(spark, landing, out)
    typed = typed_calls(spark, sf0001)
    want = typed.dropDuplicates().select(*streams.DEDUP_OUTPUT_COLUMNS)
    _same_multiset(final, want)


def test_hourly_counts_and_late_rows(spark, sf0001, folders):
    landing, out = folders
    _land(spark, sf0001, landing, first=0, last=4)
    streams.hourly_type_counts_stream(spark, landing, out)
    _land(spark, sf0001, landing, first=4)
    counts, late = streams.hourly_type_counts_stream(spark, landing, out)
    typed = typed_calls(spark, sf0001).where(F.col("received_ts").isNotNull())
    start = F.date_trunc("hour", "received_ts")
    is_late = F.col("loaded_at") > start + F.expr("INTERVAL 25 HOURS")
    want = (
        typed.where(~is_late)
        .groupBy(start.alias("window_start"), "call_type")
        .agg(F.count(F.lit(1)).alias("n_calls"))
    )
    _same_multiset(counts, want)
    _same_multiset(late.select(*typed.columns), typed.where(is_late))


def test_hotspot_alerts_match_batch(spark, sf0001, folders):
    landing, out = folders
    _land(spark, sf0001, landing, first=0, last=3)
    streams.hotspot_alerts_stream(spark, landing, out)
    _land(spark, sf0001, landing, first=3)
    final, log = streams.hotspot_alerts_stream(spark, landing, out)
    want = streams.hotspot_alerts_batch(typed_calls(spark, sf0001))
    _same_multiset(final, want)
    _same_multiset(log, want.select("day", "x", "y", "first_alert_at"))
    numbered = streams.number_alerts(log).orderBy("alert_no").collect()
    assert [r["alert_no"] for r in numbered] == list(range(1, len(numbered) + 1))
    order = [(r["raised_at"], r["day"], r["x"], r["y"]) for r in numbered]
    assert order == sorted(order) and len({o[1:] for o in order}) == len(order)


def test_hotspot_batches_are_read_once(spark, sf0001, folders, monkeypatch):
    landing, out = folders
    _land(spark, sf0001, landing, n_files=2)
    run, queries = streams._run, []
    monkeypatch.setattr(streams, "_run", lambda *args: queries.append(run(*args)))
    streams.hotspot_alerts_stream(spark, landing, out)
    read = sum(progress["numInputRows"] for progress in queries[0].recentProgress)
    assert read == spark.read.parquet(landing).count()


def test_place_days_count_repeats_and_keep_the_first_arrivals(spark):
    day, at = date(2022, 7, 1), lambda hour: datetime(2022, 7, 1, hour)
    rows = [(day, 1.0, 2.0, at(h)) for h in (9, 5, 5, 7, 8)] + [(day, 0.0, 2.0, at(4)), (day, -0.0, 2.0, at(3))]
    rows = spark.createDataFrame(rows, "day date, x double, y double, loaded_at timestamp")
    found = {r["x"]: (r["n_calls"], r["first_arrivals"]) for r in streams._count_place_days(rows).collect()}
    assert found == {1.0: (5, [at(5), at(5), at(7)]), 0.0: (2, [at(3), at(4)])}
    assert streams._count_place_days(rows.limit(0)).count() == 0


def test_rows_landing_in_reverse_order_are_not_lost(spark, sf0001, folders):
    landing, out = folders
    for i in reversed(range(3)):
        _land(spark, sf0001, landing, n_files=3, first=i, last=i + 1)
        distinct = streams.dedup_stream(spark, landing, out + "/dedup")
        alerts, log = streams.hotspot_alerts_stream(spark, landing, out + "/alerts")
    typed = typed_calls(spark, sf0001)
    _same_multiset(distinct, typed.dropDuplicates().select(*streams.DEDUP_OUTPUT_COLUMNS))
    _same_multiset(alerts, streams.hotspot_alerts_batch(typed))
    assert log.count() == alerts.count()


def test_typing_is_shared_with_batch(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "fire_calls.parquet"))
    _same_multiset(type_calls(raw), typed_calls(spark, sf0001))


def test_compacted_hourly_counts_stay_exact(spark, sf0001, folders):
    landing, out = folders
    _land(spark, sf0001, landing, first=0, last=3)
    streams.hourly_type_counts_stream(spark, landing, out)
    first = streams.compact_hourly_counts(spark, out)
    assert streams.compact_hourly_counts(spark, out) == first
    _land(spark, sf0001, landing, first=3)
    counts, _ = streams.hourly_type_counts_stream(spark, landing, out)
    before = counts.collect()
    assert streams.compact_hourly_counts(spark, out) > first
    after = streams.hourly_counts_table(spark, out)
    typed = typed_calls(spark, sf0001).where(F.col("received_ts").isNotNull())
    start = F.date_trunc("hour", "received_ts")
    is_late = F.col("loaded_at") > start + F.expr("INTERVAL 25 HOURS")
    want = (
        typed.where(~is_late)
        .groupBy(start.alias("window_start"), "call_type")
        .agg(F.count(F.lit(1)).alias("n_calls"))
    )
    _same_multiset(after, want)
    from collections import Counter

    assert Counter(map(tuple, before)) == Counter(map(tuple, after.collect()))


def test_streams_on_odd_tables(spark, odd, folders):
    landing, out = folders
    _land(spark, odd, landing)
    final = streams.dedup_stream(spark, landing, out + "/dedup")
    typed = typed_calls(spark, odd)
    _same_multiset(final, typed.dropDuplicates().select(*streams.DEDUP_OUTPUT_COLUMNS))
    alerts, _ = streams.hotspot_alerts_stream(spark, landing, out + "/alerts")
    _same_multiset(alerts, streams.hotspot_alerts_batch(typed))
