"""Quality classifier: a sparse ensemble of rules over statistics of a text.

A random forest on labelled documents proposes rules: the conditions on the way
to each of its nodes. A logistic regression with a lasso penalty weighs them and
drops most. What remains is compiled into one Spark column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm.line_frequency import text_statistics
from emberlens.llm.texts import checkpoint, put, read, row_key

#: At most so many labelled documents are used for fitting.
SAMPLE = 20_000
TREES, DEPTH, PENALTY = 30, 3, 0.001
#: The least score of a document that is predicted to be good.
GOOD = 0.7
#: Statistics that rules may test, from the counts of a text.
FEATURES = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_words, 1)",
    "exclamations": "n_exclamations / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
}
Rule = tuple[tuple[int, str, float], ...]


@dataclass
class RuleModel:
    """An intercept and the rules with their weights; a rule lists (feature, ``<=`` or ``>``, limit)."""

    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self, features: list[Column]) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule, features), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule, features: list[Column]) -> Column:
    """Whether all conditions of a rule are true."""
    tests = [features[i] <= limit if sign == "<=" else features[i] > limit for i, sign, limit in rule]
    condition = tests[0]
    for test in tests[1:]:
        condition = condition & test
    return condition


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the array ``_features`` to each document."""
    kept = lambda signs: F.coalesce(F.length(F.regexp_replace(text, f"[^{signs}]+", "")), F.lit(0))
    signs = docs.withColumns({"n_exclamations": kept("!"), "n_capitals": kept("A-Z"), "n_digits": kept("0-9")})
    counts = text_statistics(signs, text)
    return counts.withColumn("_features", F.array(*[F.expr(e).cast("double") for e in FEATURES.values()]))


def tree_paths(forest: RandomForestClassificationModel) -> list[Rule]:
    """The distinct conditions that lead to the nodes of all trees."""
    rules, path = set(), []
    for line in forest.toDebugString.splitlines():
        if found := re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            level = len(found[1])
            path = [step for step in path if step[0] < level] + [(level, (int(found[3]), found[4], float(found[5])))]
            rules.add(tuple(sorted({condition for _, condition in path})))
        elif "Tree" in line:
            path = []
    return sorted(rules)


def fit_rules(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", sample: int = SAMPLE) -> RuleModel:
    """Fit the ensemble on at most ``sample`` labelled documents, picked by a hash of their id.

    Labels are 0 or 1; others, null ones and null ids are left out, and of
    several labels of one document the smallest counts. With labels of one kind
    only, the model is a constant near that label; without any it is one half.
    """
    known = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("_label")).where("_label in (0, 1) and _id is not null")
    known = known.groupBy("_id").agg(F.min("_label").alias("_label")).orderBy(row_key("_id"), "_id").limit(sample)
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(F.broadcast(known), "_id")
    rows = checkpoint(with_features(rows).select("_id", "_label", "_features").repartition(2, "_id"))  # few and small rows: each round of fitting should be short
    sizes = {r["_label"]: r["count"] for r in rows.groupBy("_label").count().collect()}
    if len(sizes) < 2:
        return RuleModel(math.log(99) * (1 if 1.0 in sizes else -1) if sizes else 0.0, [])
    forest = RandomForestClassifier(labelCol="_label", numTrees=TREES, maxDepth=DEPTH, seed=7, minInfoGain=1e-4)
    rules = tree_paths(forest.fit(rows.select("_label", array_to_vector("_features").alias("features"))))
    features = [F.get("_features", i) for i in range(len(FEATURES))]
    if not rules:
        return RuleModel(math.log(sizes[1.0] / sizes[0.0]), [])
    fires = array_to_vector(F.array(*[holds(rule, features).cast("double") for rule in rules]))
    fitted = LogisticRegression(labelCol="_label", elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=40, tol=1e-4).fit(rows.select("_label", fires.alias("features")))
    return RuleModel(float(fitted.intercept), [(rule, float(w)) for rule, w in zip(rules, fitted.coefficients, strict=True) if w])


def score_quality(docs: DataFrame, model: RuleModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: better) and ``predicted`` (1 from a score of ``GOOD`` on, else 0).

    Null and empty texts have all statistics 0 and are scored like any other.
    Columns of these names are replaced.
    """
    features = [F.get("_features", i) for i in range(len(FEATURES))]
    found = with_features(docs.select(F.struct(*docs.columns).alias("_docs"), F.col(text).alias("text"))).withColumn("_score", model.score(features))
    own = found.select(*[F.col(f"_docs.`{c}`").alias(c) for c in docs.columns], "_score")
    return put(own, {"score": F.col("_score"), "predicted": (F.col("_score") >= GOOD).cast("int")}).drop("_score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from labels of the three quarters that aren't held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = fit_rules(docs, read(spark, folder, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
