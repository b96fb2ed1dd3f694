"""Small operators on hand-made rows."""

import datetime as dt

from emberlens.operators import filters, ranking
from emberlens.operators.timeline import count_close_followers, sessions_by_gap


def test_filters(spark):
    df = spark.createDataFrame(
        [("Alarms", 2019, "Mission", dt.date(2019, 7, 1)), ("Fire", 2020, "mission", dt.date(2020, 7, 1)),
         (None, None, None, None)],
        "call_type string, year int, neighborhood string, call_date date",
    )
    assert filters.with_types(df, ["Alarms"]).count() == 1
    assert filters.in_years(df, ["2019", 2020]).count() == 2
    assert filters.without_year(df, 2019).count() == 1
    assert filters.without_year(df, None).count() == 2
    assert filters.on_dates(df, [dt.date(2020, 7, 1)]).count() == 1
    assert filters.in_areas(df, ["Mission"]).count() == 1


def test_fill_missing_and_top_values(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, "b"), (float("nan"), "c")], "v double, k string")
    assert [r.v for r in filters.fill_missing(df, ["v"]).collect()] == [1.0, 0.0, 0.0]
    ranks = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, r int")
    assert {r.k for r in ranking.keep_top_values(df, ranks, "k", "r", 2).collect()} == {"a", "b"}


def test_sessions_against_row_by_row(spark):
    # Made-up arrival times at two places: gaps of exactly 1800 s stay in a session.
    base = dt.datetime(2020, 1, 1)
    offsets = {"p": [0, 1800, 3601, 3601, 9000, 10799], "q": [100]}
    rows = [(k, base + dt.timedelta(seconds=s)) for k, v in offsets.items() for s in v]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    got = sorted(
        (r.k, r.session_start, r.session_end, r.n_rows)
        for r in sessions_by_gap(df, ["k"], "ts", 1800).collect()
    )
    want = []
    for k, v in offsets.items():
        v = sorted(v)
        start = prev = v[0]
        n = 1
        for s in v[1:]:
            if s - prev > 1800:
                want.append((k, base + dt.timedelta(seconds=start), base + dt.timedelta(seconds=prev), n))
                start, n = s, 0
            n += 1
            prev = s
        want.append((k, base + dt.timedelta(seconds=start), base + dt.timedelta(seconds=prev), n))
    assert got == sorted(want)


def test_close_followers_against_row_by_row(spark):
    base = dt.datetime(2020, 1, 1)
    offsets = [0, 3600, 7201, 7201, 20000, 23600, 30000]
    df = spark.createDataFrame([("a", base + dt.timedelta(seconds=s)) for s in offsets], "k string, ts timestamp")
    r = count_close_followers(df, ["k"], "ts", 3600).collect()[0]
    v = sorted(offsets)
    want = sum(1 for a, b in zip(v, v[1:]) if b - a <= 3600)
    assert (r.n_rows, r.n_follow) == (len(v), want)
