"""The operators applied to a folder of tables, with their production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    exact_dedup,
    jaccard_join,
    main_text,
    minhash_join,
    piece_tokens,
    quality_classifier,
    quality_rules,
    secret_scan,
    source_audit,
    source_mix,
    substring_dedup,
    suffix_dedup,
    vector_codes,
)
from skyledger.llm.repeated_passages import sha256
from skyledger.session import cut_lineage


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def repeated_word_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document keeps when passages of 35 words found elsewhere are cut."""
    kept = substring_dedup.remove_repeated_passages(read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", sha256("text").alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes each document keeps when strings of 400 bytes found elsewhere are cut."""
    kept = suffix_dedup.remove_repeated_strings(read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", sha256("kept").alias("kept_sha256"))


def equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: its group of texts equal but for white space, and the row that stays."""
    return exact_dedup.equal_texts(read(spark, tables_dir, "documents"))


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: the group connected by a shingle similarity of 0.8 or more."""
    found = jaccard_join.similar_texts(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: text statistics and whether the quality rules keep it."""
    return quality_rules.judge(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: how many of its words a mix by source weights takes."""
    return source_mix.mix_sources(read(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learned from the labels of two thirds of the ids."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = quality_classifier.is_held_out(F.col("doc_id")).alias("held_out")
    model = quality_classifier.train(docs, labels.where(~held_out))
    scored = quality_classifier.score_texts(docs, model, ["doc_id"]).select("row.doc_id", "score")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def tokenizer_file(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of each document, and whether decoding them gives its text back."""
    rows = read(spark, tables_dir, "documents").select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"))
    encoded = piece_tokens.encode_texts(rows, tokenizer_file(), ["doc_id", "digest"]).select("row.*", "tokens")
    decoded = piece_tokens.decode_tokens(encoded, tokenizer_file(), encoded.columns).select("row.*", "text")
    return decoded.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", (F.xxhash64("text") == F.col("digest")).alias("restored"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: secrets of known forms, and strings too random to be text."""
    found = secret_scan.find_secrets(read(spark, tables_dir, "documents"))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    counts = [number(k).alias(f"n_{name}") for k, name in enumerate(secret_scan.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(secret_scan.listed("base"), 256).alias("base_sha256"), secret_scan.listed("spans").alias("spans"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each web page, without what surrounds it."""
    found = main_text.extract_main_text(read(spark, tables_dir, "pages"), ["page_id", "url"])
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each vector: its code of eight codebook entries, and what is lost by it."""
    coded, books = vector_codes.compress_vectors(read(spark, tables_dir, "embeddings"))
    coded = cut_lineage(coded.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error"), "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each source: how far its terms are from each other source's, and its most distinctive terms."""
    return source_audit.audit_sources(read(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: the group connected by a similarity of 0.85 or more in three-word shingles."""
    found = minhash_join.near_duplicates(read(spark, tables_dir, "documents"))
    kept = F.col("doc_id") == F.col("component_id")
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))
