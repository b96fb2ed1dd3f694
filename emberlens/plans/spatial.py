"""Where calls happen: location counts, fire-type clusters and station distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlens.functions.geo import nearest_point
from emberlens.ml.clustering import assign, fit_kmeans, silhouette
from emberlens.operators.filters import in_map_band
from emberlens.plans.base import NON_MEDICAL_SQL, non_medical_calls, with_typed
from emberlens.session import stored
from emberlens.sources.tables import read_table

# Fire-related call types the location clustering uses as features, with
# their count column names, in feature order.
FIRE_TYPES = [
    ("n_structure_fire", "Structure Fire"),
    ("n_alarms", "Alarms"),
    ("n_outside_fire", "Outside Fire"),
    ("n_vehicle_fire", "Vehicle Fire"),
    ("n_gas_leak", "Gas Leak (Natural and LP Gases)"),
]
FEATURE_COLS = [name for name, _ in FIRE_TYPES]
# Map plotting scale: one marker unit per hundred calls.
WEIGHT_DIVISOR = 100.0


def location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per exact (x, y) pair; pairs with a NULL coordinate are groups too."""
    nm = non_medical_calls(spark, tables_dir)
    return nm.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n_calls"))


LOCATION_COUNTS_SQL = with_typed(NON_MEDICAL_SQL) + (
    "SELECT x, y, count(*) AS n_calls FROM nm GROUP BY x, y"
)


def density_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location counts inside the map band, with a marker weight."""
    counts = location_counts(spark, tables_dir)
    inside = counts.where(F.col("x").isNotNull() & in_map_band(F.col("y")))
    return inside.withColumn("weight", F.col("n_calls") / F.lit(WEIGHT_DIVISOR))


DENSITY_MAP_SQL = with_typed(NON_MEDICAL_SQL) + """
SELECT x, y, count(*) AS n_calls, count(*) / 100.0 AS weight FROM nm
WHERE x IS NOT NULL AND y IS NOT NULL AND y BETWEEN 37.67 AND 37.85 GROUP BY x, y"""


def _location_features(spark, tables_dir) -> DataFrame:
    """Per located point: the five fire-type counts and the total call count."""
    nm = non_medical_calls(spark, tables_dir).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    counts = [F.count_if(F.col("call_type") == t).alias(n) for n, t in FIRE_TYPES]
    return nm.groupBy("x", "y").agg(*counts, F.count(F.lit(1)).alias("n_calls"))


def location_type_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location, counts of the five fire types (all-zero rows kept)."""
    return _location_features(spark, tables_dir).select("x", "y", *FEATURE_COLS)


LOCATION_TYPE_MATRIX_SQL = with_typed(NON_MEDICAL_SQL) + """
SELECT x, y,
  count(*) FILTER (WHERE call_type = 'Structure Fire') AS n_structure_fire,
  count(*) FILTER (WHERE call_type = 'Alarms') AS n_alarms,
  count(*) FILTER (WHERE call_type = 'Outside Fire') AS n_outside_fire,
  count(*) FILTER (WHERE call_type = 'Vehicle Fire') AS n_vehicle_fire,
  count(*) FILTER (WHERE call_type = 'Gas Leak (Natural and LP Gases)') AS n_gas_leak
FROM nm WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x, y"""


def _fit_fire_clusters(points: DataFrame, k: int, seed: int):
    return fit_kmeans(points, FEATURE_COLS, k=k, seed=seed, order_cols=["x", "y"])


def kmeans_centers(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Fire-type clusters of locations: centers and the locations each holds."""
    points = stored(_location_features(spark, tables_dir), "locations")
    fit = _fit_fire_clusters(points, k, seed)
    sizes = (
        assign(points, FEATURE_COLS, fit.centers)
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("n_locations"))
    )
    schema = T.StructType(
        [T.StructField("cluster", T.IntegerType())]
        + [T.StructField("c" + n[1:], T.DoubleType()) for n in FEATURE_COLS]
    )
    centers = spark.createDataFrame(
        [(i, *c) for i, c in enumerate(fit.centers)], schema
    )
    return centers.join(F.broadcast(sizes), "cluster").select(
        "cluster", *["c" + n[1:] for n in FEATURE_COLS], "n_locations"
    )


def kmeans_assign(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Every location with its five counts, nearest center and distance to it."""
    points = stored(_location_features(spark, tables_dir).select("x", "y", *FEATURE_COLS), "locations")
    fit = _fit_fire_clusters(points, k, seed)
    return assign(points, FEATURE_COLS, fit.centers).select(
        "x", "y", *FEATURE_COLS, "cluster", "distance"
    )


def fire_hotspot_clusters(
    spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 1
) -> DataFrame:
    """Store the map table of fire-type clusters with all non-medical calls per location.

    The clustering is fitted once over all located points; the map keeps
    those inside the band. Totals come from the same aggregation as the
    features, so no join back to the location counts is needed.
    """
    points = stored(_location_features(spark, tables_dir), "locations")
    fit = _fit_fire_clusters(points, k, seed)
    assigned = assign(points, FEATURE_COLS, fit.centers)
    hotspots = assigned.where(in_map_band(F.col("y"))).select(
        "x",
        "y",
        "cluster",
        "n_calls",
        (F.col("n_calls") / F.lit(WEIGHT_DIVISOR)).alias("weight"),
    )
    return stored(hotspots, "hotspot_map")


def kmeans_k_sweep(
    spark: SparkSession, tables_dir: str, k_values=range(2, 11), seed: int = 1
) -> DataFrame:
    """Cost and silhouette of the location clustering for each k, to choose k."""
    points = stored(_location_features(spark, tables_dir).select("x", "y", *FEATURE_COLS), "locations")
    rows = []
    for k in k_values:
        fit = _fit_fire_clusters(points, k, seed)
        rows.append(
            (int(k), len(fit.centers), fit.cost, silhouette(points, FEATURE_COLS, fit.centers), fit.n_iter)
        )
    return spark.createDataFrame(
        rows, "k int, n_clusters int, cost double, silhouette double, n_iter int"
    )


def station_points(spark: SparkSession, tables_dir: str) -> list[tuple[str, float, float]]:
    """Name, longitude and latitude of every station."""
    st = read_table(spark, tables_dir, "stations").select("station_area", "station_x", "station_y")
    rows = st.collect()
    return [(r["station_area"], float(r["station_x"]), float(r["station_y"])) for r in rows]


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each located call place with its nearest station and the distance to it.

    The station table is small and fixed; it is collected under a size
    check and evaluated as constants in each row's expression, which avoids
    pairing every place with every station through a join.
    """
    stations = station_points(spark, tables_dir)
    counts = location_counts(spark, tables_dir).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    best = nearest_point(F.col("x"), F.col("y"), stations)
    return counts.withColumn("_best", best).select(
        "x",
        "y",
        "n_calls",
        F.col("_best.name").alias("nearest_station"),
        F.col("_best.distance_km").alias("distance_km"),
    )


def haversine_sql(lon1, lat1, lon2, lat2) -> str:
    return (
        f"2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"
    )


STATION_COVERAGE_SQL = with_typed(NON_MEDICAL_SQL) + f""",
lc AS (SELECT x, y, count(*) AS n_calls FROM nm WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x, y),
d AS (SELECT lc.x, lc.y, lc.n_calls, s.station_area,
        {haversine_sql('lc.x', 'lc.y', 's.station_x', 's.station_y')} AS distance_km
      FROM lc, stations s)
SELECT x, y, n_calls, station_area AS nearest_station, distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY distance_km, station_area) = 1"""


def station_site_candidates(
    spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 1
) -> DataFrame:
    """Call-weighted k-means sites of located calls, with the nearest station."""
    points = (
        location_counts(spark, tables_dir)
        .where(F.col("x").isNotNull() & in_map_band(F.col("y")))
        .persist()
    )
    fit = fit_kmeans(points, ["x", "y"], k=k, seed=seed, weight_col="n_calls", order_cols=["x", "y"])
    weights = (
        assign(points, ["x", "y"], fit.centers)
        .groupBy("cluster")
        .agg(F.sum("n_calls").alias("n_calls"))
    )
    centers = spark.createDataFrame(
        [(i, c[0], c[1]) for i, c in enumerate(fit.centers)],
        "cluster int, center_x double, center_y double",
    )
    best = nearest_point(F.col("center_x"), F.col("center_y"), station_points(spark, tables_dir))
    return (
        centers.join(F.broadcast(weights), "cluster")
        .withColumn("_best", best)
        .select(
            "cluster",
            "center_x",
            "center_y",
            "n_calls",
            F.col("_best.name").alias("nearest_station"),
            F.col("_best.distance_km").alias("distance_km"),
        )
    )


__all__ = [
    "FIRE_TYPES",
    "area_cluster_mix",
    "density_map",
    "fire_hotspot_clusters",
    "kmeans_assign",
    "kmeans_centers",
    "kmeans_k_sweep",
    "location_counts",
    "location_type_matrix",
    "station_coverage",
    "station_site_candidates",
]


def area_cluster_mix(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Per neighborhood, its located non-medical calls and places by fire-type cluster.

    Shows planners which kind of problem place dominates each area. Calls
    are reduced to (area, place) counts before joining the place clusters,
    so the join is between two place-level tables.
    """
    points = stored(_location_features(spark, tables_dir), "locations")
    fit = _fit_fire_clusters(points, k, seed)
    clusters = assign(points, FEATURE_COLS, fit.centers).select("x", "y", "cluster")
    nm = non_medical_calls(spark, tables_dir).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    per_place = nm.groupBy("neighborhood", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    mix = (
        per_place.join(clusters, ["x", "y"])
        .groupBy("neighborhood", "cluster")
        .agg(F.count(F.lit(1)).alias("n_locations"), F.sum("n").alias("n_calls"))
    )
    share = F.col("n_calls") / F.sum("n_calls").over(Window.partitionBy("neighborhood"))
    return mix.withColumn("share", share).select(
        "neighborhood", "cluster", "n_locations", "n_calls", "share"
    )
