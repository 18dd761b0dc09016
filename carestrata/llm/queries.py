"""Queries that run each corpus operator on a full table in a data directory. Each takes `(spark, data_dir)`.

The results are audit reports with one row per document, with texts and token ids reported as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.llm import (
    alignment,
    bpe,
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    line_dedup,
    quality,
    sharding,
    simhash,
    url_filter,
)
from carestrata.llm.documents import is_held_out, read_table, sanitized_text
from carestrata.operators.shape import project

NUM_SHARDS = 8
TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def get_tokenizer_path(tokenizer_dir: str | None = None, name: str = TOKENIZER) -> str:
    """Return the path to a tokenizer file. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def build_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.train_quality_model(read_table(spark, data_dir, "documents"), labels)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each document's exact-duplicate group and which document is retained."""
    groups = exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the held-out set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        docs, language_id.train_language_model(docs.filter(~is_held_out()))
    )
    return project(
        predictions,
        "doc_id",
        held_out=is_held_out(),
        lang_pred="lang_pred",
        score="lang_score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return project(
        decontamination.measure_contamination(docs, benchmark),
        "doc_id",
        "n_words",
        "n_hit",
        n_items=F.size("item_ids").cast("long"),
        items_sha256=F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ),
        contaminated="contaminated",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by row count and clustered by language, source and length."""
    docs = read_table(spark, data_dir, "documents")
    size = F.octet_length(sanitized_text()).cast("long") + 1
    checksum = F.crc32(sanitized_text())
    doc_metadata = project(
        docs, "doc_id", *sharding.DIMENSIONS, size=size, text_crc32=checksum
    )
    return project(
        sharding.assign_shards(doc_metadata, NUM_SHARDS, staged=True),
        "doc_id",
        "size",
        "text_crc32",
        law=F.lit("rows"),
        shard="shard",
        slot="slot",
        grown_shard=F.lit(None).cast("int"),
        curve_index="curve_index",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose four-word shingles have a Jaccard similarity of at least 0.85."""
    groups = jaccard_join.find_near_duplicates(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed, the matching rule, and the number of strict and soft term hits."""
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES
    )
    hit_counts = {
        "strict_hits": F.size("strict_terms"),
        "soft_hits": F.size("soft_terms"),
    }
    return project(
        classified, "page_id", "host", "path", "rule", "verdict", **hit_counts
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(), packed=True
    )
    return project(
        bpe.decode(encoded, get_tokenizer_path()),
        "doc_id",
        n_tokens=F.expr("length(token_ids) div 4"),
        ids_sha256=F.sha2("token_ids", 256),
        decoded_sha256=F.sha2("decoded", 256),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability that each document is high quality, and whether it meets the threshold."""
    scored = quality.score_quality(
        read_table(spark, data_dir, "documents"), build_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int")
    return project(
        scored, "doc_id", held_out=is_held_out(), score="score", predicted=predicted
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of boilerplate lines in each document, with a digest of the cleaned text."""
    cleaned = line_dedup.remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return project(
        cleaned, "doc_id", "n_lines", "n_dropped", kept_sha256=F.sha2("text", 256)
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how two tokenizers align on each document, and how common its token pairs are in the corpus."""
    tokenizer_paths = (get_tokenizer_path(name=name) for name in ALIGNED_TOKENIZERS)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    index = alignment.index_alignments(
        read_table(spark, data_dir, "documents"), *tokenizer_paths, groups=digest
    )
    return index.scores().withColumnRenamed("groups", "groups_sha256")


def fingerprint_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash of four-word shingles and its cluster, linking pairs within Hamming distance 4."""
    groups = simhash.find_simhash_duplicates(
        read_table(spark, data_dir, "documents"), width=4, max_distance=4
    )
    return project(
        groups,
        "doc_id",
        fingerprint=simhash.as_hex("fingerprint"),
        component_id="component_id",
    )
