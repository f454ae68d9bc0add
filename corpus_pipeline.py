"""A training corpus from raw documents: filter, de-duplicate, mix and encode.

``run(spark, tables_dir)`` applies the stages in order to the documents table. Each
stage takes (spark, docs, tables_dir) and works on all that the one before kept,
which is written as Parquet and read again. All but the last return the columns of
documents; the last returns the encoded texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import exact_dedup, jaccard_join, piece_tokens, quality_classifier, source_mix
from skyledger.llm.queries import read, tokenizer_file
from skyledger.session import cut_lineage


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, trained on all labels, takes for good."""
    model = quality_classifier.train(docs, read(spark, tables_dir, "labels"))
    return quality_classifier.score_texts(docs, model, docs.columns).where("score >= 0.5").select("row.*")


def drop_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One of each group of documents that are equal but for white space."""
    return exact_dedup.drop_equal_texts(docs)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One of each group of documents that are connected by similar wording."""
    return jaccard_join.drop_similar_texts(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The part of each document that a mix by source weights takes, once for each pass."""
    return source_mix.mixed_texts(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, source and the piece ids of each text."""
    return piece_tokens.encode_texts(docs, tokenizer_file(), ["doc_id", "source"]).select("row.*", "tokens")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact duplicates", drop_equal_texts),
    ("near duplicates", drop_similar_texts),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded corpus made from the documents in ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
