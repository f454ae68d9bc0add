"""Held-out accuracy of the classifier, its gradients, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from skyledger.llm import quality_classifier as qc


def test_gradients_match_differences():
    draw = np.random.default_rng(0)
    passages, labels = np.array([1, 3, 2]), np.array([0.0, 1.0, 1.0])
    x = draw.normal(size=(6, 5))
    shapes = {"encode": (5, 4), "encode_bias": (4,), "value": (4, 4), "gate": (4, 4), "attend": (4,), "score": (4,), "score_bias": (1,)}
    w = {k: draw.normal(size=s) for k, s in shapes.items()}

    def loss():
        p = qc._forward(w, x, passages)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in qc._gradients(w, x, passages, labels).items():
        place = tuple(0 for _ in shapes[name])
        w[name][place] += 1e-5
        up = loss()
        w[name][place] -= 2e-5
        assert np.isclose((up - loss()) / 2e-5, gradient[place], atol=1e-6), name
        w[name][place] += 1e-5


def test_held_out_documents_are_told_apart(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = qc.is_held_out(F.col("doc_id"))
    model = qc.train(docs, labels.where(~held_out))
    scored = qc.score_texts(docs, model, ["doc_id"]).select("row.doc_id", "score").join(labels, "doc_id").where(held_out).collect()
    right = [(r.score >= 0.5) == (r.quality == 1) for r in scored]
    assert len(right) > 50 and np.mean(right) > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (None, "", "b"), (1, " \n", "c"), (2, "word " * 50_000, None)], "doc_id long, text string, score string")
    assert qc.train(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int")) is None
    model = qc.train(docs, spark.createDataFrame([(1, 1), (2, 0), (2, 0), (None, 1)], "doc_id long, quality int"), most_words=60_000)
    rows = qc.score_texts(docs, model, docs.columns).select("row.score", F.col("score").alias("p")).collect()
    assert len(rows) == 4 and all(0 <= r.p <= 1 for r in rows)
    assert len({r.p for r in rows if r.score in ("a", "b")}) == 1
    assert qc.score_texts(docs.limit(0), model, ["doc_id"]).collect() == []
