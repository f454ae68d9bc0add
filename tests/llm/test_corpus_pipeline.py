"""The stages of the corpus pipeline, each judged on what it was given."""

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = {}
    given = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        given = corpus_pipeline.cut_lineage(stage(spark, given, sf0001))
        assert given.columns == docs.columns
        kept[name] = {r.doc_id for r in given.select("doc_id").collect()}
    sizes = [docs.count(), *map(len, kept.values())]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.3 * sizes[0]
    bad = {r.doc_id for r in spark.read.parquet(f"{sf0001}/labels.parquet").where("quality = 0").collect()}
    assert len(bad & kept["quality classifier"]) <= 0.05 * len(bad)
    tokens = corpus_pipeline.STAGES[-1][1](spark, given, sf0001)
    assert tokens.columns == ["doc_id", "source", "tokens"] and tokens.count() == given.count()
