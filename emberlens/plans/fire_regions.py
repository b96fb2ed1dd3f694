"""Problem regions of any shape: fire places that lie densely together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlens.functions.geo import EARTH_RADIUS_KM, haversine_km
from emberlens.operators.components import connected_components
from emberlens.plans.fire_patterns import near_places
from emberlens.plans.spatial import FEATURE_COLS, location_type_matrix
from emberlens.session import stored

# Places up to this far apart are close, and a core place has so many close ones, itself included.
CLOSE_KM, CLOSE_PLACES = 0.15, 10


def dense_regions(places: DataFrame, close_km: float = CLOSE_KM, close_places: int = CLOSE_PLACES) -> DataFrame:
    """Group places (``x``, ``y``, ``n_calls``) by density; adds ``core`` and ``region``.

    Core places are put into cubes so small that all in one are close. So only
    cubes have to be connected, however many places a region has. A place that
    isn't core joins the nearest close core place, if there is one. Regions are
    numbered from the one with the most calls on.
    """
    places = stored(places.select("x", "y", "n_calls"), "fire_places")
    pairs = stored(near_places(places.select("x", "y"), close_km), "close_places")
    n_close = pairs.groupBy("x", "y").agg(F.count("*").alias("n_close"))
    lon, lat = F.radians("x"), F.radians("y")
    size = close_km * 0.999 / 3**0.5 / EARTH_RADIUS_KM
    cube = F.lit(0).cast("bigint")
    for side in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)):
        cube = cube * (1 << 21) + F.floor(side / size) + (1 << 20)
    core = stored(n_close.where(F.col("n_close") >= close_places).select("x", "y", cube.alias("cube")), "core_places")

    other = core.select(F.col("x").alias("other_x"), F.col("y").alias("other_y"), F.col("cube").alias("other"))
    to_core = pairs.join(other, ["other_x", "other_y"])
    links = to_core.join(core, ["x", "y"]).select(F.col("cube").alias("a"), F.col("other").alias("b"))
    roots = connected_components(links)
    km = haversine_km(F.col("x"), F.col("y"), F.col("other_x"), F.col("other_y"))
    nearest = to_core.groupBy("x", "y").agg(F.min(F.struct(km.alias("km"), "other_x", "other_y", "other"))["other"].alias("node"))
    own = core.select("x", "y", F.col("cube").alias("own"))
    joined = places.join(nearest, ["x", "y"], "left").join(own, ["x", "y"], "left").withColumn("node", F.coalesce("own", "node"))
    joined = joined.join(roots, "node", "left").select("x", "y", "n_calls", F.col("own").isNotNull().alias("core"), F.coalesce("root", "node").alias("root"))

    totals = joined.where("root is not null").groupBy("root").agg(F.sum("n_calls").alias("n"), F.min(F.struct("x", "y")).alias("corner"))
    numbers = totals.select("root", F.row_number().over(Window.orderBy(F.desc("n"), "corner")).alias("region"))
    return joined.join(numbers, "root", "left").select("x", "y", "n_calls", "core", "region")


def fire_place_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of fire-related calls with the dense region that each belongs to, if any."""
    n_calls = sum(F.col(c) for c in FEATURE_COLS)
    places = location_type_matrix(spark, tables_dir).select("x", "y", n_calls.alias("n_calls"))
    return dense_regions(places.where("n_calls > 0"))
