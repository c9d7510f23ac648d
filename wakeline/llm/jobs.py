"""Predefined jobs that run the text operators on a directory of tables."""

import os
import warnings
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.evaluation import with_pushdown_barrier
from wakeline.llm.corpus import read_table
from wakeline.llm.decontamination import find_contamination
from wakeline.llm.language_id import LanguageProfiles, identify_languages
from wakeline.llm.lm_scoring import cross_entropy_difference
from wakeline.llm.near_duplicates import cluster_near_duplicates
from wakeline.llm.packing import pack_documents
from wakeline.llm.pii import replace_personal_data
from wakeline.llm.quality import classify_quality
from wakeline.llm.repeats import deduplicate_substrings
from wakeline.llm.secret_scan import (
    KNOWN_SHAPES,
    RANDOM,
    RandomnessModel,
    find_secrets,
    labelled_samples,
)

SECRET_CONFIG_KEY = "spark.wakeline.llm.surrogateSecret"
TOKENIZER_NAME = "word_bpe_49k.json"

_DEMO_SECRET = "for trials only"


def get_surrogate_secret(spark: SparkSession) -> bytes:
    """Return the session's secret for PII surrogates. Spark redacts this config key in its logs."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is unset, so surrogates use a public key",
            stacklevel=2,
        )
    return (secret or _DEMO_SECRET).encode()


def get_default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under ``$TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_NAME)


def score_against_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its similarity to those labelled high-quality and not toxic."""
    target = read_table(spark, data_dir, "labels").where(
        "quality = 1 AND NOT toxic <=> 1"
    )
    return cross_entropy_difference(read_table(spark, data_dir, "documents"), target)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    return deduplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different slot values."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def substitute_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_secret(spark)).select(
        "row.*", "n_replaced"
    )


def filter_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark likely high-quality documents as ``kept``, unless they are too short or repetitive."""
    classified_docs, _ = classify_quality(read_table(spark, data_dir, "documents"))
    base_failed_sql = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
    return classified_docs.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{base_failed_sql} AS base_failed",
        f"is_good AND NOT ({base_failed_sql}) AS kept",
        "p_good",
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding out a third of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(CAST(doc_id AS STRING)) % 3 <=> 1")
    predictions = identify_languages(docs, LanguageProfiles.fit(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credential spans in each document, with a count for each known format."""
    docs = read_table(spark, data_dir, "documents")
    findings = find_secrets(docs, RandomnessModel.fit(labelled_samples(docs)))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    known_spans = F.filter("spans", lambda span: span.kind != RANDOM.kind)
    return findings.withColumn("spans", with_pushdown_barrier(F.col("spans"))).select(
        "doc_id",
        *(count_spans(shape.kind).alias(f"n_{shape.kind}") for shape in KNOWN_SHAPES),
        F.sha2(serialize_spans(known_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences, splitting only those that exceed that length."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, tokenizer_file or get_default_tokenizer_path()).drop(
        "token_ids"
    )
