"""Nearest neighbours against a comparison of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from emberlens.llm import nearest


def by_hand(rows, asks, k):
    """The nearest of each query by exact comparison with all others."""
    good = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q, a in good.items():
        if asks(q):
            score = {i: nearest.cosines(a[None, :], b[None, :])[0] for i, b in good.items() if i != q and len(b) == len(a)}
            out[q] = sorted(score.items(), key=lambda s: (-s[1], s[0]))[:k]
    return out


def results(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_recall_and_exact_scores(spark):
    draw = np.random.default_rng(3)
    near = np.repeat(draw.standard_normal((40, 32)), 20, axis=0) + draw.normal(0, 0.05, (800, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([near, draw.standard_normal((1_200, 32))]))]
    found = results(nearest.find_nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 10 == 0))
    true = by_hand(rows, lambda i: i % 10 == 0, 5)
    assert found.keys() == true.keys() and all(len(v) == 5 for v in found.values())
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in true[q]}) / 5 for q in true]) >= 0.95
    vectors = dict(rows)
    assert all(abs(s - np.dot(vectors[q], vectors[i]) / np.linalg.norm(vectors[q]) / np.linalg.norm(vectors[i])) < 1e-12 for q in found for i, s in found[q])


def test_copies_and_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(30)] + [(i, [1.0, 2.0, 3.5]) for i in range(30, 40)] + [(40, [-1e-30, 0.0, 0.0]), (41, [1e30, 0.0, 0.0])]
    odd = [(50, None), (60, []), (70, [0.0] * 3), (80, [1.0, None, 1.0]), (90, [inf, 0.0, 0.0]), (100, [nan, 0.0, 0.0]), (110, [1.0, 2.0]), (None, [1.0, 1.0, 1.0])]
    df = spark.createDataFrame([(*r, "own") for r in rows + odd + rows[:3]], "vec_id bigint, embedding array<float>, Score string")
    found = results(nearest.find_nearest(df, F.col("vec_id") % 10 == 0))
    true = by_hand(rows, lambda i: i % 10 == 0, 5)
    assert {q: [i for i, _ in v] for q, v in found.items()} == {q: [i for i, _ in v] for q, v in true.items()}
    assert nearest.find_nearest(df.where("vec_id >= 50 or vec_id is null").where("vec_id <> 110"), F.lit(True)).collect() == []
    assert nearest.find_nearest(df.where("vec_id = 41"), F.lit(True)).collect() == []


def test_large_lists_are_split(spark, monkeypatch):
    monkeypatch.setattr(nearest, "VECTORS", 50)
    monkeypatch.setattr(nearest, "QUERIES", 20)
    draw = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.standard_normal((400, 4)))]
    found = results(nearest.find_nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.lit(True), lists=2))
    true = by_hand(rows, lambda i: True, 5)
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in true[q]}) / 5 for q in true]) >= 0.95
