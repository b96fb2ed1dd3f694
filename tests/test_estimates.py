"""Approximate jobs against exact brute-force answers, and plan-shape checks."""

import math

import numpy as np

from emberlens.plans import forecast, operations


def test_response_quantiles_within_rank_bounds(spark, sf001):
    got = operations.response_time_quantiles(spark, sf001).toPandas()
    dedup = operations.call_log_dedup(spark, sf001).toPandas()
    ok = dedup.dropna(subset=["neighborhood", "year", "received_ts", "on_scene_ts"])
    ok = ok[ok.on_scene_ts >= ok.received_ts]
    ok = ok.assign(m=(ok.on_scene_ts - ok.received_ts).dt.total_seconds() / 60.0)
    groups = dict(list(ok.groupby(["neighborhood", "year"])))
    assert len(groups) == len(got)

    def exact(vals, q):
        q = min(max(q, 0.0), 1.0)
        k = max(1, math.ceil(q * len(vals) - 1e-9))
        return vals[k - 1]

    for r in got.itertuples(index=False):
        vals = np.sort(groups[(r.neighborhood, r.year)].m.to_numpy())
        assert r.n_rows == len(vals)
        for q, v in ((0.5, r.p50_min), (0.9, r.p90_min)):
            assert exact(vals, q - 0.01) - 1e-9 <= v <= exact(vals, q + 0.01) + 1e-9


def test_forecast_shape(spark, sf001):
    fc = forecast.call_volume_forecast(spark, sf001).toPandas()
    assert (fc.n_calls_forecast >= 0).all()
    per_area = fc.groupby("neighborhood")
    assert (per_area.month.nunique() == 12).all()
    sums = per_area.n_calls_forecast.sum()
    totals = per_area.trend_total.first()
    assert np.allclose(sums, totals)
    assert fc.year.nunique() == 1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_row_uses_partial_group_limit(spark, sf001):
    text = _plan(operations.current_calls(spark, sf001))
    assert "WindowGroupLimit" in text


def test_workload_shuffles_only_what_it_needs(spark, sf001):
    text = _plan(operations.station_workload(spark, sf001))
    window = text[text.index("WindowGroupLimit") :]
    exchange = window[: window.index("Exchange hashpartitioning(call_number")] + window[window.index("Exchange hashpartitioning(call_number") :].split("\n")[1]
    assert "address" not in exchange and "zipcode" not in exchange
