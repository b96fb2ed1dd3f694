"""K-means over aggregated points, with repeatable fits and exact assignment.

Spark ML fits the centers. The layout of the fit input is fixed (hash
partitioned on the point's coordinates into a number of partitions set by
the number of points, and sorted within partitions) so a seed gives the
same centers for any layout of the source files and any cluster settings. Clusters
are renumbered by their center vectors, and points are assigned with
plain column expressions against those centers, so assignments follow
exactly from the reported centers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class KMeansFit:
    """Centers in cluster-number order and whether the round limit stopped the fit."""

    centers: list[tuple[float, ...]]
    n_iter: int
    cost: float
    hit_round_limit: bool


# Points per partition of the fit input. The partition count follows from
# the number of points alone, so a seed gives the same centers on any
# cluster, whatever its shuffle settings.
POINTS_PER_PARTITION = 100_000


def _fit_input(
    points: DataFrame, feature_cols: list[str], order_cols: list[str], weight_col: str | None
) -> DataFrame:
    n_points = points.count()
    n_parts = max(1, -(-n_points // POINTS_PER_PARTITION))
    cols = [F.col(c).cast("double") for c in feature_cols]
    keep = list(dict.fromkeys(feature_cols + order_cols + ([weight_col] if weight_col else [])))
    laid_out = points.select(*keep).repartition(n_parts, *order_cols).sortWithinPartitions(*order_cols)
    out = laid_out.withColumn("features", array_to_vector(F.array(*cols)))
    if weight_col:
        out = out.withColumn(weight_col, F.col(weight_col).cast("double"))
    return out


def fit_kmeans(
    points: DataFrame,
    feature_cols: list[str],
    k: int,
    seed: int = 1,
    max_iter: int = 20,
    tol: float = 1e-4,
    order_cols: list[str] | None = None,
    weight_col: str | None = None,
) -> KMeansFit:
    """Fit Euclidean k-means and return centers sorted lexicographically."""
    data = _fit_input(points, feature_cols, order_cols or feature_cols, weight_col)
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features")
    if weight_col:
        km = km.setWeightCol(weight_col)
    model = km.fit(data)
    centers = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    summary = model.summary
    n_iter, cost = summary.numIter, summary.trainingCost
    if not weight_col:
        centers, n_iter = _settle(points, feature_cols, centers, n_iter, max_iter)
        squares = F.col("distance") * F.col("distance")
        cost = assign(points, feature_cols, centers).agg(F.sum(squares)).first()[0]
    return KMeansFit(
        centers=sorted(centers),
        n_iter=n_iter,
        cost=float(cost),
        hit_round_limit=n_iter >= max_iter,
    )


def _settle(points: DataFrame, feature_cols: list[str], centers, n_iter: int, max_iter: int):
    """Finish Lloyd rounds until the assignment no longer changes.

    The fit stops once centers move less than the tolerance; a point on a
    boundary can then still switch clusters against the final centers.
    Remaining rounds (within the same round limit) move each center to the
    mean of the points nearest to it until that is a fixed point, so every
    center is the mean of exactly the points assigned to it. Each round is
    one aggregation over the points, collecting k means.
    """
    while n_iter < max_iter:
        means = (
            assign(points, feature_cols, centers)
            .groupBy("cluster")
            .agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in feature_cols])
            .collect()
        )
        moved = list(centers)
        for r in means:
            moved[r["cluster"]] = tuple(float(r[c]) for c in feature_cols)
        if all(
            abs(a - b) <= 1e-12 * max(1.0, abs(a)) for old, new in zip(centers, moved) for a, b in zip(old, new)
        ):
            break
        centers = moved
        n_iter += 1
    return centers, n_iter


def nearest_center(feature_cols: list[str], centers: list[tuple[float, ...]]) -> Column:
    """Struct ``(distance, cluster)`` of the nearest center; ties to the lower cluster.

    The centers are one literal array; a higher-order function computes the
    Euclidean distance to each, so the expression stays small for any k.
    """
    point = F.array(*[F.col(c).cast("double") for c in feature_cols])
    table = F.array(*[F.array(*[F.lit(float(v)) for v in center]) for center in centers])

    def distance(center):
        squares = F.zip_with(point, center, lambda a, b: (a - b) * (a - b))
        return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v))

    return F.array_min(
        F.transform(
            table,
            lambda center, i: F.struct(distance(center).alias("distance"), i.alias("cluster")),
        )
    )


def assign(points: DataFrame, feature_cols: list[str], centers) -> DataFrame:
    """Add ``cluster`` and ``distance`` to every point."""
    best = nearest_center(feature_cols, centers)
    return points.withColumn("_best", best).withColumns(
        {"cluster": F.col("_best.cluster"), "distance": F.col("_best.distance")}
    ).drop("_best")


def silhouette(points: DataFrame, feature_cols: list[str], centers) -> float:
    """Squared-Euclidean silhouette of an assignment, computed by Spark ML."""
    assigned = assign(points, feature_cols, centers).withColumn(
        "features", array_to_vector(F.array(*[F.col(c).cast("double") for c in feature_cols]))
    )
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="cluster")
    if len(centers) < 2:
        return float("nan")
    return float(evaluator.evaluate(assigned.withColumn("cluster", F.col("cluster").cast("double"))))
