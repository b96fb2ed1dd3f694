"""Breaks in a monthly series against all ways to cut it."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlens.plans import forecast, volume_breaks


def all_cuts(n, shortest, start=0):
    if n - start >= shortest:
        yield [(start, n)]
    for stop in range(start + shortest, n - shortest + 1):
        for rest in all_cuts(n, shortest, stop):
            yield [(start, stop), *rest]


@pytest.mark.parametrize("seed", range(6))
def test_segments_cost_least_of_all_cuts(seed):
    draw = np.random.default_rng(seed)
    values = draw.normal(0, 1 + seed, 26) + np.where(np.arange(26) > 12, 8.0, 0.0) + 0.3 * np.arange(26)
    noise = (np.diff(values) ** 2).sum() / (2 * 25)

    def cost(cut):
        lines = [np.polyfit(np.arange(a, b), values[a:b], 1) for a, b in cut]
        off = sum(((np.polyval(line, np.arange(a, b)) - values[a:b]) ** 2).sum() for line, (a, b) in zip(lines, cut, strict=True))
        return off + 3 * noise * np.log(26) * len(cut)

    best = min(all_cuts(26, 5), key=cost)
    assert volume_breaks.find_segments(values, shortest=5) == best


def test_steady_series_have_no_break():
    assert volume_breaks.find_segments(np.full(60, 7.0)) == [(0, 60)]
    assert volume_breaks.find_segments(3.0 * np.arange(60)) == [(0, 60)]
    jump = np.where(np.arange(60) < 30, 5.0, 50.0) + np.tile([0.0, 1.0], 30)
    assert volume_breaks.find_segments(jump) == [(0, 30), (30, 60)]


def test_segments_cover_every_month_once(spark, sf001):
    found = volume_breaks.call_volume_breaks(spark, sf001)
    months = found.select("neighborhood", F.explode(F.expr("sequence(first_month, last_month, interval 1 month)")).alias("month_start"))
    want = forecast.call_volume_decomposition(spark, sf001).where("seasonal is not null").select("neighborhood", "month_start")
    assert want.count() > 0 and months.exceptAll(want).count() == 0 and want.exceptAll(months).count() == 0
    assert found.where("(segment_no = 1) <> (jump is null)").count() == 0
