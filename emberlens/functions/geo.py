"""Distances between longitude/latitude points, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def nearest_point(
    lon: Column, lat: Column, points: list[tuple[str, float, float]]
) -> Column:
    """The nearest of a small, fixed set of named points, as a struct.

    ``points`` holds ``(name, lon, lat)`` triples that were collected under a
    size check. They become one literal array, and a higher-order function
    evaluates the distance to each, so the plan stays small however many
    points there are. The result has fields ``distance_km`` and ``name``;
    ties in distance go to the lower name because structs order field by
    field.
    """
    if not points:
        return F.lit(None).cast("struct<distance_km:double,name:string>")
    table = F.array(
        *[
            F.struct(F.lit(name).alias("name"), F.lit(float(px)).alias("px"), F.lit(float(py)).alias("py"))
            for name, px, py in points
        ]
    )
    return F.array_min(
        F.transform(
            table,
            lambda p: F.struct(
                haversine_km(lon, lat, p["px"], p["py"]).alias("distance_km"),
                p["name"].alias("name"),
            ),
        )
    )
