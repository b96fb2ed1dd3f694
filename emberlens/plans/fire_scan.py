"""Where and when were there unusually many fires? A space-time scan with a permutation test.

Fires are counted per neighborhood and month once. All that follows works on
that table, whose size depends on the neighborhoods and the years, not on the
number of fires.
"""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.functions.geo import EARTH_RADIUS_KM, nearest_point
from emberlens.plans.base import DEDUP_SQL, with_typed
from emberlens.plans.fire_patterns import located_fires
from emberlens.plans.spatial import haversine_sql
from emberlens.plans.station_planning import CITY_KM
from emberlens.sources.tables import read_table

# Most neighborhoods of a zone, most months of a period, and shuffles of the permutation test.
MOST_AREAS, MOST_MONTHS, SHUFFLES = 20, 12, 999
# Scores this close count as equal.
EQUAL = 1e-9
# Above so many fires a count is drawn from the normal distribution, which it then follows closely.
COUNTABLE = 1_000_000_000


def zones_of(centers: np.ndarray) -> np.ndarray:
    """For each neighborhood all of them, the nearest first; ``centers`` are in degrees and in order of name."""
    lon, lat = np.radians(centers).T
    half = lambda a: np.sin((a[:, None] - a) / 2) ** 2
    km = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(half(lat) + np.cos(lat)[:, None] * np.cos(lat) * half(lon))))
    np.fill_diagonal(km, -1)
    return np.argsort(km, axis=1, kind="stable")[:, :MOST_AREAS]


def window_scores(counts: np.ndarray, zones: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Scan a table of fires per neighborhood and month.

    Gives for each number of months the fires, the expected fires and the score
    of every window, by neighborhood, further neighborhoods and first month.
    """
    total, months = counts.sum(), counts.shape[1]
    sums = np.zeros((*zones.shape, months + 1))
    np.cumsum(np.cumsum(counts[zones], axis=1), axis=2, out=sums[:, :, 1:])
    period = np.concatenate(([0], np.cumsum(counts.sum(axis=0))))
    for length in range(1, min(MOST_MONTHS, months) + 1):
        c = sums[:, :, length:] - sums[:, :, :-length]
        e = sums[:, :, -1:] * ((period[length:] - period[:-length]) / max(total, 1))
        score = np.zeros_like(c)
        high = c > e
        inside, expected = c[high], e[high]
        rest = total - inside
        score[high] = inside * np.log(inside / expected) + rest * np.log(np.where(rest > 0, rest, 1) / np.where(rest > 0, total - expected, 1))
        yield length, c, e, score


def best_windows(counts: np.ndarray, zones: np.ndarray) -> list[tuple[int, int, int, int, float, float]]:
    """Each neighborhood's window of greatest score: areas, first month, months, fires, expected fires, score.

    Of equal ones the fewest areas count, then the earliest, then the shortest.
    """
    lengths = list(window_scores(counts, zones))
    best = []
    for area in range(len(zones)):
        top = max(score[area].max() for *_, score in lengths)
        equal = [(int(n), int(m), length, i) for i, (length, _, _, score) in enumerate(lengths) for n, m in zip(*np.nonzero(score[area] >= top - EQUAL), strict=True)]
        n, month, length, i = min(equal)
        best.append((n + 1, month, length, *(float(part[area, n, month]) for part in lengths[i][1:])))
    return best


def shuffled(by_area: np.ndarray, by_month: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Fires per neighborhood and month after all fires' months were shuffled among them.

    The table is drawn directly, from its sums: neighborhood by neighborhood,
    and month by month from the fires that are left.
    """
    left = by_month.copy()
    table = np.zeros((len(by_area), len(by_month)), np.int64)
    for area, wanted in enumerate(by_area.tolist()):
        if left.sum() < COUNTABLE:
            table[area] = draw.multivariate_hypergeometric(left, wanted, method="marginals")
        else:
            rest = int(left.sum())
            for month, here in enumerate(left.tolist()):
                share = here / max(rest, 1)
                spread = math.sqrt(wanted * share * (1 - share) * (rest - wanted) / max(rest - 1, 1))
                rest -= here
                table[area, month] = min(max(round(draw.normal(wanted * share, spread)), wanted - rest, 0), wanted, here)
                wanted -= int(table[area, month])
        left -= table[area]
    return table


def fire_space_time_scan(spark: SparkSession, tables_dir: str, shuffles: int = SHUFFLES) -> DataFrame:
    """Per neighborhood, the zone around it and the period with the most unusual number of fires.

    A window is compared with what its zone's and its period's totals lead one
    to expect. ``p_value`` is the chance that any window of the city scores as
    high when months are dealt to fires at random; each shuffle is a task of its own.
    """
    areas = read_table(spark, tables_dir, "neighborhoods").select("neighborhood", "center_x", "center_y").orderBy("neighborhood").collect()
    near = nearest_point(F.col("x"), F.col("y"), [tuple(a) for a in areas])
    fires = located_fires(spark, tables_dir).select(near.alias("near"), (F.year("received_ts") * 12 + F.month("received_ts") - 1).alias("month"))
    rows = fires.where(F.col("near.distance_km") <= CITY_KM).groupBy("near.name", "month").agg(F.count("*").alias("n")).collect()
    schema = "neighborhood string, n_areas int, first_month date, n_months int, n_fires bigint, expected double, score double, p_value double"
    if not rows:
        return spark.createDataFrame([], schema)

    names, first = [a["neighborhood"] for a in areas], min(r["month"] for r in rows)
    counts = np.zeros((len(names), max(r["month"] for r in rows) - first + 1), np.int64)
    for r in rows:
        counts[names.index(r["name"]), r["month"] - first] = r["n"]
    zones = zones_of(np.array([a[1:] for a in areas], float))
    sums = counts.sum(axis=1), counts.sum(axis=0)

    def greatest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [shuffled(*sums, np.random.default_rng(seed)) for seed in batch["id"].to_pylist()]
            yield pa.record_batch({"score": pa.array([max(s.max() for *_, s in window_scores(t, zones)) for t in tables], pa.float64())})

    tasks = max(1, min(shuffles, 4 * spark.sparkContext.defaultParallelism))
    chance = np.array([r["score"] for r in spark.range(0, shuffles, 1, tasks).mapInArrow(greatest, "score double").collect()])
    found = []
    for name, (n, month, length, fires, expected, score) in zip(names, best_windows(counts, zones), strict=True):
        year, of_year = divmod(first + month, 12)
        p = (1 + int((chance >= score - EQUAL).sum())) / (1 + shuffles)
        found.append((name, n, datetime.date(year, of_year + 1, 1), length, int(fires), expected, score, p))
    return spark.createDataFrame(found, schema)


# All but the p-value, which rests on random shuffles.
FIRE_SPACE_TIME_SCAN_SQL = with_typed(DEDUP_SQL) + f""",
r AS (SELECT *, row_number() OVER (PARTITION BY call_number ORDER BY unit_id NULLS LAST) AS nth FROM dedup),
f AS (SELECT call_number, x, y, date_trunc('month', received_ts) AS month FROM r WHERE nth = 1 AND x IS NOT NULL AND y IS NOT NULL
      AND received_ts IS NOT NULL AND call_type IN ('Structure Fire', 'Outside Fire', 'Vehicle Fire')),
a AS (SELECT call_number, month, arg_min(neighborhood, (km, neighborhood)) AS area FROM
      (SELECT f.*, n.neighborhood, {haversine_sql('f.x', 'f.y', 'n.center_x', 'n.center_y')} AS km FROM f, neighborhoods n) GROUP BY ALL HAVING min(km) <= 20),
m AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM a),
z AS (SELECT b.neighborhood, c.neighborhood AS area, row_number() OVER (PARTITION BY b.neighborhood
        ORDER BY b.neighborhood <> c.neighborhood, {haversine_sql('b.center_x', 'b.center_y', 'c.center_x', 'c.center_y')}, c.neighborhood) AS nth
      FROM neighborhoods b, neighborhoods c QUALIFY nth <= 20),
k AS (SELECT z.neighborhood, z.nth, m.month, count(a.call_number) AS n
      FROM z CROSS JOIN m LEFT JOIN a ON a.area = z.area AND a.month = m.month GROUP BY ALL),
q AS (SELECT neighborhood, nth AS n_areas, month, sum(n) OVER (PARTITION BY neighborhood, month ORDER BY nth) AS n FROM k),
s AS (SELECT neighborhood, n_areas, month, sum(n) OVER (PARTITION BY neighborhood, n_areas ORDER BY month) AS upto, n,
        sum(n) OVER (PARTITION BY neighborhood, n_areas) AS own FROM q),
p AS (SELECT m.month, count(a.call_number) AS n FROM m LEFT JOIN a USING (month) GROUP BY ALL),
t AS (SELECT month, n, sum(n) OVER (ORDER BY month) AS upto, sum(n) OVER () AS total FROM p),
w AS (SELECT s.neighborhood, s.n_areas, s.month AS first_month, d AS n_months, e.upto - s.upto + s.n AS c,
        s.own * (te.upto - ts.upto + ts.n) / ts.total AS e, ts.total AS g
      FROM s, generate_series(1, 12) l(d) JOIN s e ON e.neighborhood = s.neighborhood AND e.n_areas = s.n_areas AND e.month = s.month + to_months(CAST(d - 1 AS INTEGER))
      JOIN t ts ON ts.month = s.month JOIN t te ON te.month = e.month),
v AS (SELECT *, CASE WHEN c > e THEN c * ln(c / e) + CASE WHEN g > c THEN (g - c) * ln((g - c) / (g - e)) ELSE 0 END ELSE 0 END AS score FROM w),
x AS (SELECT *, max(score) OVER (PARTITION BY neighborhood) AS top FROM v)
SELECT neighborhood, CAST(n_areas AS INTEGER) AS n_areas, first_month, CAST(n_months AS INTEGER) AS n_months, CAST(c AS BIGINT) AS n_fires, e AS expected, score
FROM x WHERE score >= top - 1e-9 QUALIFY row_number() OVER (PARTITION BY neighborhood ORDER BY n_areas, first_month, n_months) = 1"""
