"""Corpus pipeline: quality filtering, exact and near deduplication, benchmark decontamination, then tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains `documents`, `labels` and `benchmark`. The filtering
stages return retained rows unchanged, preserving all columns regardless of name. Null text is treated as empty, long
texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.llm import bpe, decontamination, exact_dedup, jaccard_join, quality
from carestrata.llm.documents import read_table
from carestrata.llm.queries import build_quality_model, get_tokenizer_path
from carestrata.llm.staging import stage_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a text-only classifier trained on the labelled documents in `sf_dir`."""
    return quality.drop_low_quality(docs, build_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep one row per group, with the largest id (nulls last)."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (five-word shingle Jaccard >= 0.8), with the smallest id (nulls last)."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the whole item if it is shorter."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `token_ids` and `n_tokens` on every row."""
    return bpe.encode(docs, get_tokenizer_path()).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`.

    Each result is written as Parquet under `spark.checkpoint.dir`, read by the next stage, and then deleted.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, transform) = stages
        return stage_result(
            spark, lambda: transform(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
