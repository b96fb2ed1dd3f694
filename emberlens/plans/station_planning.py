"""Does distance from a station cost time, and where would new stations help most?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlens.functions.geo import EARTH_RADIUS_KM, haversine_km, nearest_point
from emberlens.plans.base import DEDUP_SQL, NON_MEDICAL_SQL, with_typed
from emberlens.plans.operations import current_calls
from emberlens.plans.spatial import haversine_sql, station_coverage, station_points
from emberlens.session import stored
from emberlens.sources.tables import read_table

# Places further than this from every station lie outside the city.
CITY_KM = 20.0
BAND_M = 500
# Sites are the middles of map cells; so many cells make up one degree.
CELLS_PER_DEGREE = 200
# Sites whose saving is worked out again at once when a station was added.
SITES_AT_ONCE = 100


def new_station_benefit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighborhood centers ranked by the call-weighted kilometres that a station there would save.

    The centers are a small, fixed table and are evaluated as constants in each
    place's row; only centers that bring a place closer leave the row.
    """
    areas = read_table(spark, tables_dir, "neighborhoods").select("neighborhood", "center_x", "center_y")
    centers = [F.struct(*[F.lit(v).alias(n) for n, v in r.asDict().items()]) for r in areas.collect()]
    places = station_coverage(spark, tables_dir)
    saved = lambda c: F.col("distance_km") - haversine_km(F.col("x"), F.col("y"), c["center_x"], c["center_y"])
    sites = F.transform(F.array(*centers), lambda c: F.struct(c["neighborhood"].alias("neighborhood"), saved(c).alias("saved")))
    # As a filter on rows, Spark would apply the city limit before counting and measure distances for every call.
    nearer = F.when(F.col("distance_km") <= CITY_KM, F.filter(sites, lambda s: s["saved"] > 0))
    gains = places.select("n_calls", F.inline(nearer))
    gains = gains.groupBy("neighborhood").agg(
        F.count("*").alias("n_locations"), F.sum("n_calls").alias("n_calls"), F.sum(F.col("n_calls") * F.col("saved")).alias("saved_km")
    )
    benefit = areas.select("neighborhood").join(gains, "neighborhood", "left").fillna(0, ["n_locations", "n_calls", "saved_km"])
    rank = F.row_number().over(Window.orderBy(F.desc("saved_km"), "neighborhood"))
    return benefit.select(rank.cast("int").alias("site_rank"), "neighborhood", "n_locations", "n_calls", "saved_km")


NEW_STATION_BENEFIT_SQL = with_typed(NON_MEDICAL_SQL) + f""",
lc AS (SELECT x, y, count(*) AS n_calls FROM nm WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x, y),
d AS (SELECT lc.x, lc.y, lc.n_calls, min({haversine_sql('lc.x', 'lc.y', 's.station_x', 's.station_y')}) AS km
      FROM lc, stations s GROUP BY ALL HAVING km <= 20),
g AS (SELECT n.neighborhood, d.n_calls, d.km - {haversine_sql('d.x', 'd.y', 'n.center_x', 'n.center_y')} AS saved
      FROM d, neighborhoods n),
b AS (SELECT n.neighborhood, count(g.saved) AS n_locations, CAST(coalesce(sum(g.n_calls), 0) AS BIGINT) AS n_calls,
        coalesce(sum(g.n_calls * g.saved), 0.0) AS saved_km
      FROM neighborhoods n LEFT JOIN g ON g.neighborhood = n.neighborhood AND g.saved > 0 GROUP BY n.neighborhood)
SELECT CAST(row_number() OVER (ORDER BY saved_km DESC, neighborhood) AS INTEGER) AS site_rank, * FROM b"""


def response_time_by_station_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median response minutes of calls per 500-metre band of distance from the nearest station.

    The median keeps a count per distinct second, which map tasks add up first,
    so a band with most of the calls doesn't gather them in one task.
    """
    located = F.col("x").isNotNull() & F.col("y").isNotNull()
    place = F.min(F.when(located, F.struct(F.col("unit_id").isNull(), "unit_id", "x", "y"))).alias("place")
    calls = current_calls(spark, tables_dir).groupBy("call_number").agg(
        (F.unix_seconds(F.min("on_scene_ts")) - F.unix_seconds(F.min("received_ts"))).alias("response_s"), place
    )
    calls = calls.where((F.col("response_s") >= 0) & F.col("place").isNotNull()).select("response_s", "place.x", "place.y")
    km = nearest_point(F.col("x"), F.col("y"), station_points(spark, tables_dir)).distance_km
    banded = calls.select("response_s", (F.floor(km * 1000 / BAND_M) * BAND_M).cast("int").alias("from_m"))
    return banded.where("from_m is not null").groupBy("from_m").agg(
        F.count("*").alias("n_calls"), (F.median("response_s") / 60).alias("median_min")
    )


RESPONSE_TIME_BY_STATION_DISTANCE_SQL = with_typed(DEDUP_SQL) + f""",
c AS (SELECT call_number, epoch(min(on_scene_ts)) - epoch(min(received_ts)) AS response_s FROM dedup
      GROUP BY call_number HAVING response_s >= 0),
p AS (SELECT call_number, x, y FROM dedup WHERE x IS NOT NULL AND y IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY call_number ORDER BY unit_id NULLS LAST) = 1),
d AS (SELECT call_number, response_s, min({haversine_sql('p.x', 'p.y', 's.station_x', 's.station_y')}) AS km
      FROM c JOIN p USING (call_number), stations s GROUP BY ALL)
SELECT CAST(floor(km * 1000 / 500) * 500 AS INTEGER) AS from_m, count(*) AS n_calls, median(response_s) / 60 AS median_min
FROM d GROUP BY from_m"""


def served_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of non-medical calls in the city: ``x``, ``y``, ``n_calls`` and ``km`` to the nearest station."""
    places = station_coverage(spark, tables_dir).where(F.col("distance_km") <= CITY_KM)
    return places.select("x", "y", "n_calls", F.col("distance_km").alias("km"))


def nearer_sites(places: DataFrame) -> DataFrame:
    """Each place with every site nearer to it than its nearest station, and the distance ``site_km``.

    Sites are the middles of the cells that hold a place. A place looks for
    them only in the cells around it that its station's distance spans.
    """
    cell = lambda c: F.floor(F.col(c) * CELLS_PER_DEGREE).cast("int")
    sites = places.select(cell("x").alias("cell_x"), cell("y").alias("cell_y")).distinct()
    high = F.degrees(F.col("km") / EARTH_RADIUS_KM) * 1.001
    # A kilometre spans the most degrees of longitude where the area around the place is nearest to a pole.
    wide = high / F.cos(F.radians(F.least(F.abs("y") + high, F.lit(89.0))))
    span = lambda c, size: F.explode(F.sequence(F.floor((F.col(c) - size) * CELLS_PER_DEGREE).cast("int"), F.floor((F.col(c) + size) * CELLS_PER_DEGREE).cast("int")))
    around = places.select("*", span("x", wide).alias("cell_x")).select("*", span("y", high).alias("cell_y"))
    km = haversine_km(F.col("x"), F.col("y"), middle("cell_x"), middle("cell_y"))
    return around.join(sites, ["cell_x", "cell_y"]).withColumn("site_km", km).where("site_km < km")


def middle(cell: str) -> Column:
    return (F.col(cell) + 0.5) / CELLS_PER_DEGREE


def new_station_plan(spark: SparkSession, tables_dir: str, stations: int = 5) -> DataFrame:
    """New station sites, chosen one after another by the call-weighted kilometres that each still saves.

    A site never saves more after another station was added. So its last known
    saving is an upper bound, and only sites whose bound reaches the best
    saving found so far are worked out again. The driver holds one number for
    each map cell within ``CITY_KM`` of a station.
    """
    places = stored(served_places(spark, tables_dir), "places")
    pairs = stored(nearer_sites(places).repartition("cell_x", "cell_y").sortWithinPartitions("cell_x", "cell_y"), "nearer_sites")
    total = places.agg(F.sum("n_calls").alias("n"), F.sum(F.col("n_calls") * F.col("km")).alias("km")).first()
    plan: list[tuple] = []

    def savings(some: list[tuple[int, int]] | None = None) -> dict[tuple[int, int], tuple[float, int]]:
        """Saving and calls that gain for each site, or for ``some``, beside the stations planned so far."""
        asked = pairs if some is None else pairs.where(F.col("cell_x").isin([x for x, _ in some]) & F.struct("cell_x", "cell_y").isin([F.struct(F.lit(x), F.lit(y)) for x, y in some]))
        added = [haversine_km(F.col("x"), F.col("y"), F.lit(p[3]), F.lit(p[4])) for p in plan]
        gain = F.least("km", *added) - F.col("site_km") if added else F.col("km") - F.col("site_km")
        gains = asked.select("cell_x", "cell_y", "n_calls", gain.alias("gain")).where("gain > 0").groupBy("cell_x", "cell_y")
        gains = gains.agg(F.sum(F.col("n_calls") * F.col("gain")).alias("saved"), F.sum("n_calls").alias("n"))
        return dict.fromkeys(some or [], (0.0, 0)) | {(r["cell_x"], r["cell_y"]): (r["saved"], r["n"]) for r in gains.collect()}

    known = savings()
    fresh = set(known)
    while known and len(plan) < stations:
        ranked = sorted(known, key=lambda site: (-known[site][0], site))
        if (best := ranked[0]) not in fresh:
            again = [site for site in ranked if site not in fresh][:SITES_AT_ONCE]
            known |= savings(again)
            fresh |= set(again)
            continue
        saved, n = known.pop(best)
        if saved <= 0:
            break
        total_km = (plan[-1][8] if plan else total["km"]) - saved
        plan.append((len(plan) + 1, *best, *((c + 0.5) / CELLS_PER_DEGREE for c in best), n, saved, total_km / total["n"], total_km))
        fresh = set()
    return spark.createDataFrame([p[:8] for p in plan], "step int, cell_x int, cell_y int, site_x double, site_y double, n_calls bigint, saved_km double, mean_km double")


def _station_plan_sql(stations: int = 5) -> str:
    """All savings worked out anew for each step."""
    steps, tables = [], []
    for i in range(stations):
        km = haversine_sql("x", "y", "site_x", "site_y")
        steps.append(f"""
g{i} AS (SELECT cell_x, cell_y, site_x, site_y, sum(n_calls) AS n_calls, sum(n_calls * (km - {km})) AS saved_km
      FROM p{i}, s WHERE {km} < km GROUP BY ALL ORDER BY saved_km DESC, cell_x, cell_y LIMIT 1),
p{i + 1} AS MATERIALIZED (SELECT x, y, p{i}.n_calls, least(km, {km}) AS km FROM p{i}, g{i})""")
        tables.append(f"SELECT {i + 1} AS step, cell_x, cell_y, site_x, site_y, CAST(n_calls AS BIGINT) AS n_calls, saved_km, (SELECT sum(n_calls * km) / sum(n_calls) FROM p{i + 1}) AS mean_km FROM g{i}")
    return with_typed(NON_MEDICAL_SQL) + f""",
lc AS (SELECT x, y, count(*) AS n_calls FROM nm WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x, y),
p0 AS MATERIALIZED (SELECT lc.x, lc.y, lc.n_calls, min({haversine_sql('lc.x', 'lc.y', 's.station_x', 's.station_y')}) AS km
      FROM lc, stations s GROUP BY ALL HAVING km <= 20),
s AS MATERIALIZED (SELECT *, (cell_x + 0.5) / 200 AS site_x, (cell_y + 0.5) / 200 AS site_y
      FROM (SELECT DISTINCT CAST(floor(x * 200) AS INTEGER) AS cell_x, CAST(floor(y * 200) AS INTEGER) AS cell_y FROM p0)),""" + ",".join(steps) + " " + " UNION ALL ".join(tables)


NEW_STATION_PLAN_SQL = _station_plan_sql()
