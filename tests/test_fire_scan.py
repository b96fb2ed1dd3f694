"""The space-time scan of fires against SQL, and its permutation test against known cases."""

import numpy as np
import pytest

from emberlens.plans import fire_scan
from tests.compare import assert_same


def test_windows_match_duckdb(spark, sf001):
    found = fire_scan.fire_space_time_scan(spark, sf001, shuffles=20)
    assert_same(found.drop("p_value"), sf001, fire_scan.FIRE_SPACE_TIME_SCAN_SQL)
    assert {round(21 * r["p_value"], 6) for r in found.collect()} <= set(range(1, 22))


@pytest.mark.parametrize("scale", [1, 10**9])
def test_shuffles_keep_the_sums_and_vary_as_expected(scale):
    by_area, by_month = np.array([5, 0, 20, 75]) * scale, np.array([10, 60, 0, 30]) * scale
    tables = np.array([fire_scan.shuffled(by_area, by_month, np.random.default_rng(i)) for i in range(2_000)])
    assert (tables >= 0).all() and (tables.sum(axis=2) == by_area).all() and (tables.sum(axis=1) == by_month).all()
    assert np.allclose(tables.mean(axis=0), np.outer(by_area, by_month / by_month.sum()), atol=0.25 * scale)
    n = by_area.sum()
    spread = 20 * scale * 0.6 * 0.4 * (n - 20 * scale) / (n - 1)
    assert np.isclose(tables[:, 2, 1].var(), spread, rtol=0.15)


def test_a_planted_outbreak_is_found_and_unlikely():
    draw = np.random.default_rng(1)
    counts = draw.poisson(2.0, (6, 40))
    counts[[0, 1], 10:13] += 9
    zones = fire_scan.zones_of(np.array([[0.0, 0.0], [0.01, 0.0], [0.03, 0.0], [0.06, 0.0], [0.1, 0.0], [0.15, 0.0]]))
    assert zones[0].tolist() == [0, 1, 2, 3, 4, 5]
    assert fire_scan.best_windows(counts, zones)[0][:3] == (2, 10, 3)
    score = fire_scan.best_windows(counts, zones)[0][5]
    chance = [max(s.max() for *_, s in fire_scan.window_scores(fire_scan.shuffled(counts.sum(axis=1), counts.sum(axis=0), np.random.default_rng(i)), zones)) for i in range(50)]
    assert max(chance) < score
