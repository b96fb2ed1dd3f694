"""Months in which a neighborhood's call volume changed suddenly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from emberlens.plans.forecast import call_volume_decomposition

#: Fewest months between two breaks.
SHORTEST = 12
#: What a further segment costs, in noise variances times the logarithm of the number of months.
PENALTY = 3.0


def fit_lines(values: np.ndarray, start: np.ndarray, stop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, slope and summed squared residuals of the line through ``values[start:stop]``, for each start."""
    place = np.arange(len(values), dtype=float)
    sums = [np.concatenate(([0.0], np.cumsum(v))) for v in (values, place * values, values**2)]
    total, weighted, squares = (s[stop] - s[start] for s in sums)
    n = (stop - start).astype(float)
    mean = total / n
    spread = n * (n**2 - 1) / 12
    shared = weighted - total * (start + stop - 1) / 2
    slope = shared / spread
    return mean, slope, np.maximum(squares - total * mean - shared * slope, 0.0)


def find_segments(values: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[tuple[int, int]]:
    """Cut a series into segments with a straight line each, at the least total cost.

    The cost is the squared distance from the lines plus a fixed price per
    segment; of equally good ways to cut, one with the fewest segments is taken.
    Each month's best last segment follows from those of the months before it.
    """
    n = len(values)
    values = values - values.mean()
    price = penalty * (np.diff(values) ** 2).sum() / (2 * (n - 1)) * np.log(n)
    equal = 1e-9 * (1.0 + (values**2).sum())
    cost, pieces, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0.0
    for stop in range(shortest, n + 1):
        start = np.flatnonzero(np.isfinite(cost[: stop - shortest + 1]))
        whole = cost[start] + fit_lines(values, start, stop)[2] + price
        good = np.flatnonzero(whole <= whole.min() + equal)
        best = good[np.lexsort((whole[good], pieces[start[good]]))[0]]
        cost[stop], pieces[stop], begin[stop] = whole[best], pieces[start[best]] + 1, start[best]
    segments, stop = [], n
    while stop:
        segments.append((int(begin[stop]), stop))
        stop = int(begin[stop])
    return segments[::-1]


def describe_segments(area: pd.DataFrame) -> pd.DataFrame:
    """One row for each segment of one neighborhood's months."""
    area = area.sort_values("month_start", ignore_index=True)
    calls = area["n_calls"].to_numpy(float)
    values = calls - area["seasonal"].to_numpy(float)
    rows, before = [], None
    for number, (start, stop) in enumerate(find_segments(values), 1):
        mean, slope, _ = (float(v[0]) for v in fit_lines(values, np.array([start]), stop))
        line = lambda month, mean=mean, slope=slope, middle=(start + stop - 1) / 2: mean + slope * (month - middle)
        jump = line(start) - before(start) if before else None
        rows.append((area["neighborhood"][0], number, area["month_start"][start], area["month_start"][stop - 1], calls[start:stop].mean(), jump))
        before = line
    return pd.DataFrame(rows, columns=["neighborhood", "segment_no", "first_month", "last_month", "mean_calls", "jump"])


def call_volume_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each neighborhood's months where its non-medical call volume jumped or turned.

    The season is taken out first, and steady growth is part of a segment's
    line, so neither counts as a break. ``jump`` is how far a segment starts
    above the line of the one before. A log of less than two years has no known
    season and gives no rows. A group holds one row a month, however many calls.
    """
    monthly = call_volume_decomposition(spark, tables_dir).where("seasonal is not null")
    schema = "neighborhood string, segment_no int, first_month date, last_month date, mean_calls double, jump double"
    return monthly.select("neighborhood", "month_start", "n_calls", "seasonal").groupBy("neighborhood").applyInPandas(describe_segments, schema)
