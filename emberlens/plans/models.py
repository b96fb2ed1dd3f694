"""Classifying calls into their group from place and time, and scoring the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.ml import classification as clf
from emberlens.ml.features import (
    ScalingStats,
    extrema,
    feature_array,
    fit_scaling,
    keyed_split,
    label_table,
    name_of_class,
    plan_labels,
    scaled,
    split_hash,
)
from emberlens.operators.filters import labelled
from emberlens.plans.base import typed_calls, with_typed
from emberlens.plans.drops import call_csv_ingest
from emberlens.session import new_work_path, stored

ROW_ID = ["call_number", "unit_id", "received_ts"]
# Names of the compared classifiers, in report order.
MODEL_NAMES = ["decision_tree", "random_forest", "gradient_boosted_trees"]
# Stand-in rule used to check the accuracy report: night calls are the
# potentially life-threatening ones.
NIGHT_HOURS = [20, 21, 22, 23, 0, 1, 2, 3, 4]
NIGHT_CLASS = "Potentially Life-Threatening"
DAY_CLASS = "Non Life-threatening"


def label_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label codes of every call-type group value and whether it is kept."""
    labels = label_table(typed_calls(spark, tables_dir))
    return labels.select("call_type_group", "label_code", "kept", "n_rows")


LABEL_CODES_SQL = with_typed() + """
SELECT call_type_group, CAST(dense_rank() OVER (ORDER BY call_type_group NULLS FIRST) AS INTEGER) AS label_code,
  COALESCE(call_type_group IS NOT NULL AND call_type_group <> 'null', false) AS kept, count(*) AS n_rows
FROM typed GROUP BY call_type_group"""


def column_extrema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum of x, y and hour over labelled calls."""
    return extrema(labelled(typed_calls(spark, tables_dir)))


_LABELLED = "lab AS (SELECT * FROM typed WHERE call_type_group IS NOT NULL AND call_type_group <> 'null')"

COLUMN_EXTREMA_SQL = with_typed(_LABELLED) + """
SELECT min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max,
  min(hour) AS hour_min, max(hour) AS hour_max FROM lab"""


def scale_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled calls with x, y and hour scaled as ``(v - min) / max``."""
    calls = labelled(typed_calls(spark, tables_dir))
    stats = fit_scaling(calls)
    return calls.select(
        *ROW_ID,
        scaled("x", stats).alias("x_scaled"),
        scaled("y", stats).alias("y_scaled"),
        scaled("hour", stats).alias("hour_scaled"),
    )


def _scale_sql(c: str) -> str:
    return (
        f"CASE WHEN (SELECT max({c}) FROM lab) <> 0 THEN "
        f"({c} - (SELECT min({c}) FROM lab)) / (SELECT max({c}) FROM lab) + 0.0 END"
    )


SCALE_COLUMNS_SQL = with_typed(_LABELLED) + f"""
SELECT call_number, unit_id, received_ts, {_scale_sql('x')} AS x_scaled,
  {_scale_sql('y')} AS y_scaled, CAST({_scale_sql('hour')} AS DOUBLE) AS hour_scaled FROM lab"""


def model_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str], ScalingStats]:
    """Every labelled call with features, labels, hour and split side.

    Returns the rows, the class names in class-index order and the scaling
    statistics (fitted on all labelled calls).
    """
    typed = typed_calls(spark, tables_dir)
    plan = plan_labels(typed)
    rows = labelled(typed).select(
        *ROW_ID,
        "hour",
        feature_array(plan.stats).alias("features"),
        F.col("call_type_group").alias("label_name"),
        plan.label().alias("label"),
        plan.label_code().cast("int").alias("label_code"),
        keyed_split(F.col("call_number")).alias("split"),
    )
    return rows, plan.names, plan.stats


def model_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features, class label and label code for every labelled call."""
    rows, _, _ = model_rows(spark, tables_dir)
    return rows.select(*ROW_ID, "features", "label_name", "label", "label_code")


_CODES = """codes AS (SELECT call_type_group, CAST(dense_rank() OVER (ORDER BY call_type_group NULLS FIRST) AS INTEGER) AS label_code
  FROM (SELECT DISTINCT call_type_group FROM typed)),
cls AS (SELECT call_type_group, CAST(dense_rank() OVER (ORDER BY call_type_group) - 1 AS DOUBLE) AS label
  FROM (SELECT DISTINCT call_type_group FROM lab))"""

MODEL_FEATURE_TABLE_SQL = with_typed(_LABELLED, _CODES) + f"""
SELECT call_number, unit_id, received_ts,
  [COALESCE({_scale_sql('x')}, 0.0), COALESCE({_scale_sql('y')}, 0.0),
   COALESCE(CAST({_scale_sql('hour')} AS DOUBLE), 0.0), COALESCE(CAST(month AS DOUBLE), 0.0)] AS features,
  call_type_group AS label_name, cls.label, codes.label_code
FROM lab JOIN cls USING (call_type_group) JOIN codes USING (call_type_group)"""


def labelled_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled calls with a call number and their side of the split, without features."""
    rows = labelled(typed_calls(spark, tables_dir)).where(F.col("call_number").isNotNull())
    split = keyed_split(F.col("call_number")).alias("split")
    return rows.select(*ROW_ID, "hour", F.col("call_type_group").alias("label_name"), split)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side of the 70/30 keyed split for every labelled call with a call number."""
    return labelled_split(spark, tables_dir).select(*ROW_ID, "split")


TRAIN_TEST_SPLIT_SQL = with_typed(_LABELLED) + """
SELECT call_number, unit_id, received_ts,
  CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(call_number AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 70
       THEN 'train' ELSE 'test' END AS split
FROM lab WHERE call_number IS NOT NULL"""


def _split_rows(spark, tables_dir, store: bool = False):
    """Training rows, test rows and class names; ``store`` types the log once for jobs that read the rows often."""
    rows, names, _ = model_rows(spark, tables_dir)
    if store:
        rows = stored(rows.where(F.col("split").isNotNull()), "model_rows")
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    return train, test, names


def _predict_names(model, test: DataFrame, names: list[str]) -> DataFrame:
    return _named(model.transform(clf.as_vectors(test)), names)


def _named(scored: DataFrame, names: list[str]) -> DataFrame:
    return scored.select(
        *ROW_ID,
        "label_name",
        name_of_class(F.col("prediction"), names).alias("prediction_name"),
    )


def decision_tree_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Gini classification tree of depth 5; predictions for the test calls."""
    train, test, names = _split_rows(spark, tables_dir)
    model = clf.fit(clf.decision_tree(), train)
    return _predict_names(model, test, names)


def random_forest_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded forest of 20 depth-5 trees; predictions for the test calls."""
    train, test, names = _split_rows(spark, tables_dir)
    model = clf.fit(clf.random_forest(), train)
    return _predict_names(model, test, names)


def gbt_classify(spark: SparkSession, tables_dir: str, rounds: int = 20) -> DataFrame:
    """Boosted depth-5 trees, one-vs-rest over the classes; test predictions."""
    train, test, names = _split_rows(spark, tables_dir, store=True)
    return _named(clf.boosted_predictions(train, test, len(names), rounds), names)


def decision_tree_regress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A depth-5 regression tree on the numeric label code, for the test calls."""
    train, test, _ = _split_rows(spark, tables_dir)
    model = clf.fit(clf.regression_tree(), train)
    scored = model.transform(clf.as_vectors(test))
    return scored.select(*ROW_ID, "label_code", "prediction")


def accuracy_table(predictions: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Test rows, correct predictions and accuracy, optionally per group."""
    correct = F.count_if(F.col("prediction_name") == F.col("label_name"))
    aggs = [F.count(F.lit(1)).alias("n_rows"), correct.alias("n_correct")]
    agg = predictions.groupBy(*(group or [])).agg(*aggs)
    acc = F.when(F.col("n_rows") > 0, F.col("n_correct") / F.col("n_rows"))
    return agg.withColumn("accuracy", acc)


def prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy report on the test calls, exercised with a fixed night/day rule."""
    test = labelled_split(spark, tables_dir).where(F.col("split") == "test")
    rule = F.when(F.col("hour").isin(NIGHT_HOURS), NIGHT_CLASS).otherwise(DAY_CLASS)
    return accuracy_table(test.withColumn("prediction_name", rule))


PREDICTION_ACCURACY_SQL = with_typed(_LABELLED) + """,
t AS (SELECT * FROM lab WHERE call_number IS NOT NULL
      AND CAST(('0x' || substr(md5('42:' || CAST(call_number AS VARCHAR)), 1, 8)) AS BIGINT) % 100 >= 70)
SELECT count(*) AS n_rows,
  count(*) FILTER (WHERE call_type_group = CASE WHEN hour IN (20, 21, 22, 23, 0, 1, 2, 3, 4)
                   THEN 'Potentially Life-Threatening' ELSE 'Non Life-threatening' END) AS n_correct,
  CASE WHEN count(*) > 0 THEN n_correct / count(*) END AS accuracy
FROM t"""


def _three_model_predictions(spark, tables_dir, gbt_rounds: int) -> DataFrame:
    """Predictions of the three classifiers on one shared split, tagged by model.

    Each model writes its own prediction column, and the three columns are
    unpivoted into rows.
    """
    train, test, names = _split_rows(spark, tables_dir, store=True)
    data = clf.as_vectors(train.select("features", "label")).persist()
    try:
        models = [clf.decision_tree().fit(data), clf.random_forest().fit(data)]
    finally:
        data.unpersist()
    boosted = clf.boosted_predictions(train, test.select(*ROW_ID, "label_name", "features"), len(names), gbt_rounds)
    scored = clf.as_vectors(boosted.withColumnRenamed("prediction", "_p2"))
    for i, m in enumerate(models):
        m.setPredictionCol(f"_p{i}").setRawPredictionCol(f"_raw{i}").setProbabilityCol(f"_prob{i}")
        scored = m.transform(scored)
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("model"),
                name_of_class(F.col(f"_p{i}"), names).alias("prediction_name"),
            )
            for i, name in enumerate(MODEL_NAMES)
        ]
    )
    return scored.select(*ROW_ID, "label_name", F.inline(cells))


def call_group_model_comparison(
    spark: SparkSession, tables_dir: str, gbt_rounds: int = 20
) -> DataFrame:
    """Store the test accuracy of the three classifiers trained on the same rows."""
    preds = _three_model_predictions(spark, tables_dir, gbt_rounds)
    compared = accuracy_table(preds, ["model"]).select(
        "model", F.col("n_rows").alias("n_test"), "n_correct", "accuracy"
    )
    return stored(compared, "model_comparison")


def model_confusion_matrix(
    spark: SparkSession, tables_dir: str, gbt_rounds: int = 20
) -> DataFrame:
    """Per model, test calls by true and predicted group."""
    preds = _three_model_predictions(spark, tables_dir, gbt_rounds)
    return preds.groupBy("model", "label_name", "prediction_name").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def save_call_group_model(spark: SparkSession, tables_dir: str, model_dir: str) -> None:
    """Train the call-group tree on every labelled call and save it.

    The folder holds the tree, the scaling statistics of the training rows
    and the class names, everything needed to score new calls later.
    """
    rows, names, stats = model_rows(spark, tables_dir)
    model = clf.fit(clf.decision_tree(), rows)
    model.write().overwrite().save(f"{model_dir}/tree")
    spark.createDataFrame([stats.to_row()]).write.mode("overwrite").parquet(f"{model_dir}/scaling")
    spark.createDataFrame(list(enumerate(names)), "label int, name string").write.mode(
        "overwrite"
    ).parquet(f"{model_dir}/classes")


def load_call_group_model(spark: SparkSession, model_dir: str):
    """Load a saved call-group tree with its scaling statistics and class names."""
    from pyspark.ml.classification import DecisionTreeClassificationModel

    tree = DecisionTreeClassificationModel.load(f"{model_dir}/tree")
    stats = ScalingStats.from_row(spark.read.parquet(f"{model_dir}/scaling").collect()[0])
    classes = spark.read.parquet(f"{model_dir}/classes").collect()
    names = [r["name"] for r in sorted(classes, key=lambda r: r["label"])]
    return tree, stats, names


def score_calls(saved, calls: DataFrame) -> DataFrame:
    """Predict the call group of typed calls with a loaded model (no retraining)."""
    tree, stats, names = saved
    feats = calls.withColumn("features", feature_array(stats))
    scored = tree.transform(clf.as_vectors(feats))
    return scored.withColumn("prediction_name", name_of_class(F.col("prediction"), names)).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def call_group_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score newly ingested export lines with a saved call-group tree and store the scores."""

    model_dir = new_work_path(spark, "models")
    save_call_group_model(spark, tables_dir, model_dir)
    saved = load_call_group_model(spark, model_dir)
    scored = score_calls(saved, call_csv_ingest(spark, tables_dir))
    return stored(scored.select("file_name", "line_no", "prediction_name"), "call_scores")


# Names of the classifier features, in vector order.
FEATURE_NAMES = ["x_scaled", "y_scaled", "hour_scaled", "month"]


def call_group_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each place-and-time feature drives the tree and the forest.

    Both models are fitted on the shared training rows; their impurity-based
    importances (summing to 1 per model) show whether place or time decides
    a call's predicted group.
    """
    train, _, _ = _split_rows(spark, tables_dir)
    data = clf.as_vectors(train.select("features", "label")).persist()
    try:
        fitted = [
            ("decision_tree", clf.decision_tree().fit(data)),
            ("random_forest", clf.random_forest().fit(data)),
        ]
    finally:
        data.unpersist()
    rows = [
        (name, feature, float(model.featureImportances[i]))
        for name, model in fitted
        for i, feature in enumerate(FEATURE_NAMES)
    ]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


# Depths that the tuning tries, and the parts that take turns in testing them.
TUNED_DEPTHS, FOLDS = (2, 5, 8, 11), 3


def call_group_model_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose the depth of the call-group tree by cross-validation, refit it, save it and test it.

    All rows of a call are in one fold, so no tree is tested on a call that it
    has seen. The chosen tree is saved below the shared folder.
    """
    rows, _, _ = model_rows(spark, tables_dir)
    fold = (split_hash(F.col("call_number")) % FOLDS).cast("int").alias("fold")
    data = clf.as_vectors(stored(rows.where(F.col("split").isNotNull()).select("features", "label", "split", fold), "tuning_rows"))
    right = F.count_if(F.col("prediction") == F.col("label")).alias("n_correct")
    train, test = data.where("split = 'train'").persist(), data.where("split = 'test'")
    try:
        n_rows, results = train.count(), []
        for depth in TUNED_DEPTHS if n_rows else ():
            trees = [clf.decision_tree(depth=depth).fit(train.where(F.col("fold") != i)) for i in range(FOLDS)]
            tested = [tree.transform(train.where(F.col("fold") == i)).agg(right).first()[0] for i, tree in enumerate(trees)]
            results.append((sum(tested), -depth))
        best = -max(results)[1] if results else None
        if best:
            chosen = clf.decision_tree(depth=best).fit(train)
            chosen.save(new_work_path(spark, "models"))
            accuracy = chosen.transform(test).agg(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0]
    finally:
        train.unpersist()
    table = [(-d, n_rows, n, n / n_rows, -d == best, accuracy if -d == best else None) for n, d in results]
    return spark.createDataFrame(table, "max_depth int, n_rows bigint, n_correct bigint, accuracy double, chosen boolean, test_accuracy double")
