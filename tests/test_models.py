"""Laws of the fitted classifiers, the regressor and the saved-model scoring."""

import math
from collections import Counter

import pytest

from emberlens.ml import classification
from emberlens.plans import models


@pytest.fixture(scope="module")
def split_rows(spark, sf001):
    rows, names, _ = models.model_rows(spark, sf001)
    pdf = rows.select("split", "label_name", "label_code").toPandas()
    return pdf, names


def _majority_share(split_rows):
    pdf, _ = split_rows
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    top = Counter(train.label_name).most_common(1)[0][0]
    return (test.label_name == top).mean(), len(test)


@pytest.mark.parametrize(
    "plan", [models.decision_tree_classify, models.random_forest_classify, models.gbt_classify]
)
def test_classifier_beats_majority_rule(spark, sf001, split_rows, plan):
    preds = plan(spark, sf001).toPandas()
    base, n_test = _majority_share(split_rows)
    assert len(preds) == n_test >= 1000
    acc = (preds.prediction_name == preds.label_name).mean()
    assert acc >= base - 0.02
    assert set(preds.prediction_name) <= set(split_rows[1])
    assert list(preds.columns) == ["call_number", "unit_id", "received_ts", "label_name", "prediction_name"]


def test_regression_tree_beats_mean(spark, sf001, split_rows):
    pdf, _ = split_rows
    train = pdf[pdf.split == "train"]
    mean = train.label_code.mean()
    preds = models.decision_tree_regress(spark, sf001).toPandas()
    rmse = math.sqrt(((preds.prediction - preds.label_code) ** 2).mean())
    base = math.sqrt(((preds.label_code - mean) ** 2).mean())
    assert rmse <= base + 0.01
    assert preds.prediction.between(train.label_code.min(), train.label_code.max()).all()


def test_comparison_and_confusion_agree(spark, sf001):
    comp = {r["model"]: r for r in models.call_group_model_comparison(spark, sf001).collect()}
    assert set(comp) == set(models.MODEL_NAMES)
    assert len({r["n_test"] for r in comp.values()}) == 1
    conf = models.model_confusion_matrix(spark, sf001).toPandas()
    for name, r in comp.items():
        part = conf[conf.model == name]
        assert part.n_rows.sum() == r["n_test"]
        assert part[part.label_name == part.prediction_name].n_rows.sum() == r["n_correct"]
        assert math.isclose(r["accuracy"], r["n_correct"] / r["n_test"])


def test_keyed_split_keeps_calls_together(spark, sf001):
    split = models.train_test_split(spark, sf001)
    from pyspark.sql import functions as F

    sides = split.groupBy("call_number").agg(F.count_distinct("split").alias("n"))
    assert sides.where("n > 1").count() == 0
    share = split.where("split = 'train'").count() / split.count()
    assert 0.65 < share < 0.75


def test_feature_importances_sum_to_one(spark, sf001):
    imp = models.call_group_feature_importance(spark, sf001).toPandas()
    assert set(imp.feature) == set(models.FEATURE_NAMES)
    for _, part in imp.groupby("model"):
        assert abs(part.importance.sum() - 1.0) < 1e-6
        assert (part.importance >= 0).all()


def test_tuning_chooses_the_best_depth(spark, sf0001):
    rows = sorted(models.call_group_model_tuning(spark, sf0001).collect(), key=lambda r: r["max_depth"])
    assert [r["max_depth"] for r in rows] == list(models.TUNED_DEPTHS)
    train = models.train_test_split(spark, sf0001).where("split = 'train'").count()
    assert {r["n_rows"] for r in rows} == {train}
    best = max(rows, key=lambda r: (r["n_correct"], -r["max_depth"]))
    assert [r["chosen"] for r in rows] == [r is best for r in rows]
    assert [r["test_accuracy"] is not None for r in rows] == [r is best for r in rows]


def test_boosting_counts_every_row_but_reads_few_cells(spark, monkeypatch):
    rows = [([-i / 4000, i % 50 / 50, i % 3 / 2, 1.0], float(i % 3), i) for i in range(4000)]
    rows = spark.createDataFrame(rows * 5, "features array<double>, label double, row int")
    fit, seen = classification.fit, []
    monkeypatch.setattr(classification, "fit", lambda estimator, train: seen.append(train) or fit(estimator, train))
    found = classification.boosted_predictions(rows, rows, 3, rounds=2)
    assert found.count() == 20_000
    assert found.where("prediction = label").count() == 20_000
    counts = [r["n_rows"] for r in seen[0].collect()]
    assert sum(counts) == 20_000
    assert len(counts) <= 32 * 32 * 3
