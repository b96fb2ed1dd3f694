"""Tree models that predict a call's group from where and when it came in."""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_DEPTH = 5
SEED = 42


def as_vectors(df: DataFrame) -> DataFrame:
    """Turn the ``features`` array into the vector column Spark ML expects."""
    return df.withColumn("features", array_to_vector(F.col("features")))


def decision_tree(seed: int = SEED, depth: int = MAX_DEPTH) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol="features", labelCol="label", maxDepth=depth, impurity="gini", seed=seed
    )


def random_forest(seed: int = SEED, n_trees: int = 20) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features", labelCol="label", maxDepth=MAX_DEPTH, numTrees=n_trees, seed=seed
    )


def boosted_trees(n_classes: int, seed: int = SEED, rounds: int = 20, step: float = 0.1):
    """Boosted trees on rows weighted by ``n_rows``; one model per class against the rest beyond two classes."""
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="label",
        maxDepth=MAX_DEPTH,
        maxIter=rounds,
        stepSize=step,
        seed=seed,
        weightCol="n_rows",
    )
    if n_classes <= 2:
        return gbt
    return OneVsRest(classifier=gbt, featuresCol="features", labelCol="label", weightCol="n_rows", parallelism=4)


# A tree splits a feature into at most this many bins (``maxBins``).
N_BINS = 32


def with_cells(df: DataFrame, bins) -> DataFrame:
    """Add the ``cell`` of each row: its features with longitude and latitude as bin numbers."""
    places = df.withColumns({"_x": F.col("features")[0], "_y": F.col("features")[1]})
    binned = bins.transform(places)
    cell = F.array("_x_bin", "_y_bin", F.col("features")[2], F.col("features")[3])
    return binned.withColumn("cell", cell).drop("_x", "_y", "_x_bin", "_y_bin")


def boosted_predictions(train: DataFrame, test: DataFrame, n_classes: int, rounds: int = 20) -> DataFrame:
    """Boosted trees fitted on ``train``; ``test`` with their ``prediction``.

    Boosting passes over its input hundreds of times. Trees see a feature only
    by its bin, so the rows are first counted per cell (bins of the place, hour
    and month) and class. All rows count, while the input of the passes has a
    bounded number of cells. Each cell of the test rows is scored once.
    """
    places = train.select(F.col("features")[0].alias("_x"), F.col("features")[1].alias("_y"))
    bins = QuantileDiscretizer(
        inputCols=["_x", "_y"], outputCols=["_x_bin", "_y_bin"], numBuckets=N_BINS, relativeError=0.001
    ).fit(places)
    counted = with_cells(train, bins).groupBy("cell", "label").agg(F.count("*").cast("double").alias("n_rows"))
    model = fit(boosted_trees(n_classes, rounds=rounds), counted.withColumnRenamed("cell", "features"))

    test = with_cells(test, bins)
    cells = test.select("cell").distinct().withColumn("features", F.col("cell"))
    scored = model.transform(as_vectors(cells)).select("cell", "prediction")
    return test.join(scored, "cell").drop("cell")


# Smallest share of the training rows a regression-tree child may hold.
MIN_LEAF_FRACTION = 0.02


def regression_tree(label_col: str = "label_code", seed: int = SEED) -> DecisionTreeRegressor:
    """Depth-5 squared-error tree on the numeric label code.

    The codes carry little ordinal signal, so small leaves fit noise and the
    tree can predict worse than the mean on new calls. Each child keeps at
    least ``MIN_LEAF_FRACTION`` of the training rows, a limit relative to
    the data size that holds at any scale.
    """
    return DecisionTreeRegressor(
        featuresCol="features",
        labelCol=label_col,
        maxDepth=MAX_DEPTH,
        seed=seed,
        minWeightFractionPerNode=MIN_LEAF_FRACTION,
    )


def fit(estimator, train: DataFrame):
    """Fit on a persisted copy of the training rows, released afterwards.

    Tree learners pass over their input several times; persisting the
    compact (features, label) rows avoids re-reading and re-typing the log.
    """
    cols = [c for c in ("features", "label", "label_code", "n_rows") if c in train.columns]
    data = as_vectors(train.select(*cols)).persist()
    try:
        return estimator.fit(data)
    finally:
        data.unpersist()
