"""A quality classifier based on supervised subword embeddings (Joulin, Grave, Bojanowski and Mikolov, EACL 2017).

Words and their character n-grams are hashed into an embedding table. A document is represented by the mean of its
feature embeddings, which a softmax layer maps to probabilities. Case and punctuation are preserved as quality signals.
A bag of features cannot capture repetition, so all features of a word that repeats earlier text are replaced with one
reserved feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestrata.llm.batches import (
    WHITESPACE,
    EncodedWords,
    split_text_batches,
    lengths_to_offsets,
    hash_character_ngrams,
    extend_hashes,
    list_sums,
    offsets_to_parent_indices,
    concat_ranges,
    split_words,
    hash_words,
)
from carestrata.llm.documents import document_key, unique_column_name, sanitized_text
from carestrata.operators.shape import project

THRESHOLD = 0.3
SAMPLE_ROWS = 10_000
SAMPLE_BYTES = 12 << 20

# Texts larger than the sample's byte budget divided by this value are sampled only after all shorter ones.
_OVERSIZED_ONE_IN = 32
_NUM_BUCKETS = 1 << 18
# Reserved feature id for repeated words, placed after the hash buckets.
_REPEAT_FEATURE = _NUM_BUCKETS
_LONGEST_NGRAM = 3
# The output layer gets a full-weight update at every step, so it uses this fraction of the embedding learning rate.
_OUTPUT_LEARNING_RATE = 0.005


@dataclass(frozen=True)
class QualityModel:
    """Classifier weights. `embeddings` has one row per feature; `output` and `bias` have one column per label (0, 1)."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    embedding_dim: int = 8,
    steps: int = 15_000,
    learning_rate: float = 10.0,
) -> QualityModel:
    """Train the classifier on the documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    The model is fitted on a deterministic random sample of whole texts, capped at `sample_rows` rows and `sample_bytes`
    bytes to bound the data collected to the driver. Null ids, other label values and documents with conflicting labels
    are excluded, and duplicate rows count once. Texts larger than 1/32 of `sample_bytes` only fill the remaining budget,
    shortest first, so a few of them cannot displace thousands of others. With no examples, every score is 0.5.
    """
    sample = training_sample(docs, labels, sample_rows, sample_bytes)
    bags = project(
        sample,
        "place",
        "label",
        bag=F.arrow_udf(_build_feature_bags, "array<binary>")("text"),
    ).collect()
    examples = [
        (
            np.frombuffer(features, np.int32),
            np.frombuffer(frequencies, np.float32),
            label,
        )
        for _, label, (features, frequencies) in sorted(bags)
    ]
    return _fit(examples, embedding_dim, steps, learning_rate)


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace `output_col` with the probability of label 1. Only `text` is read.

    Texts are never truncated. A text that is null or has no words maps to the zero vector, so its score depends only on
    the bias. Rows are scored independently with no shuffle, so identical texts get identical scores. Duplicate rows and
    other columns are preserved, and empty input returns no rows.
    """
    # Mean pooling and the output layer are both linear, so broadcast only each feature's log-odds weight.
    feature_weights = docs.sparkSession.sparkContext.broadcast(
        model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    )
    bias = float(model.bias[1] - model.bias[0])

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_text_batches(batches):
            yield pa.array(
                (
                    1
                    + np.tanh(
                        (_mean_feature_weights(texts, feature_weights.value) + bias) / 2
                    )
                )
                / 2
            )

    return docs.withColumn(output_col, score(sanitized_text()))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving all columns."""
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, score_col)
        .where(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample labelled documents and return their `text`, `label` and `place` (sample order).

    Documents are selected by key and size, so only the sampled texts are shuffled.
    """
    votes = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("vote"))
    )
    consistent_labels = project(
        votes.where(F.col("vote").isin(0, 1)), "doc_id", label=F.col("vote").cast("int")
    )
    sizes = project(
        docs, "doc_id", doc=document_key(), size=F.octet_length(sanitized_text())
    )
    candidates = (
        sizes.where(F.col("size") <= max_bytes)
        .distinct()
        .join(consistent_labels, "doc_id")
    )
    size_penalty = F.when(
        F.col("size") > max_bytes // _OVERSIZED_ONE_IN, F.col("size")
    ).otherwise(0)
    sort_keys = [size_penalty, F.xxhash64("doc"), "doc"]
    ranked = (
        candidates.orderBy(*sort_keys)
        .limit(max_rows)
        .withColumn("place", F.sum("size").over(Window.orderBy(*sort_keys)))
    )
    sampled = ranked.where(F.col("place") <= max_bytes).select("doc", "label", "place")
    return (
        project(docs, doc=document_key(), text=sanitized_text())
        .join(F.broadcast(sampled), "doc")
        .distinct()
        .drop("doc")
    )


def _extract_word_features(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and feature ids, first for whole words and then for character n-grams of each length."""
    mask = np.uint64(_NUM_BUCKETS - 1)
    yield np.arange(len(vocabulary)), (hash_words(vocabulary) & mask).astype(np.int32)
    for word_indices, hashes in hash_character_ngrams(vocabulary, _LONGEST_NGRAM):
        yield word_indices, (hashes & mask).astype(np.int32)


def _is_repeat(words: EncodedWords) -> np.ndarray:
    """Flag each word that equals the previous word or completes a bigram seen earlier in the same text."""
    text_indices = offsets_to_parent_indices(words.bounds).view(np.uint64)
    codes = words.codes.astype(np.uint64)
    bigram_hashes = extend_hashes(
        extend_hashes(codes[:-1] << np.uint64(32), codes[1:]), text_indices[:-1]
    )
    is_repeat = np.zeros(len(codes), bool)
    is_repeat[1:] = (text_indices[:-1] == text_indices[1:]) & (
        (codes[:-1] == codes[1:]) | pd.Index(bigram_hashes).duplicated()
    )
    return is_repeat


def _mean_feature_weights(texts: pa.Array, feature_weights: np.ndarray) -> np.ndarray:
    words = split_words(texts, WHITESPACE, lower=False)
    sums, counts = np.zeros((2, len(words.vocabulary)))
    for word_indices, features in _extract_word_features(words.vocabulary):
        sums += np.bincount(word_indices, feature_weights[features], len(sums))
        counts += np.bincount(word_indices, minlength=len(counts))
    counts = counts[words.codes]
    sums = np.where(
        _is_repeat(words), counts * feature_weights[_REPEAT_FEATURE], sums[words.codes]
    )
    return list_sums(sums, words.bounds) / np.maximum(
        list_sums(counts, words.bounds), 1
    )


def _build_feature_bags(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield each text's distinct feature ids and their relative frequencies as packed 32-bit arrays."""
    for texts in split_text_batches(batches):
        words = split_words(texts, WHITESPACE, lower=False)
        word_indices, features = map(
            np.concatenate, zip(*_extract_word_features(words.vocabulary))
        )
        features = features[np.argsort(word_indices, kind="stable")]
        lengths = np.bincount(word_indices)
        offsets = lengths_to_offsets(lengths)
        is_repeat = _is_repeat(words)
        bags = []
        for start, end in pairwise(words.bounds):
            codes = words.codes[start:end]
            text_features = features[concat_ranges(offsets[codes], lengths[codes])]
            text_features[np.repeat(is_repeat[start:end], lengths[codes])] = (
                _REPEAT_FEATURE
            )
            unique_features, counts = np.unique(text_features, return_counts=True)
            bags.append(
                [
                    unique_features.tobytes(),
                    (counts / max(len(text_features), 1)).astype(np.float32).tobytes(),
                ]
            )
        yield pa.array(bags)


def _fit(
    examples: list, embedding_dim: int, steps: int, learning_rate: float
) -> QualityModel:
    """Minimize cross-entropy with SGD, using one document per step and a learning rate that decays linearly to zero.

    Feature frequencies differ by orders of magnitude, so each embedding update is scaled by past gradients (AdaGrad).
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((_REPEAT_FEATURE + 1, embedding_dim), np.float32)
    output = rng.normal(size=(embedding_dim, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    squared_grad_sums = np.ones(len(embeddings), np.float32)
    for step, example_index in zip(range(steps), cycle(rng.permutation(len(examples)))):
        features, frequencies, label = examples[example_index]
        vectors = embeddings.take(features, axis=0)
        hidden = frequencies @ vectors
        logits = hidden @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1

        rate = learning_rate * (1 - step / steps)
        gradient = output @ error
        squared_grad_sums[features] += frequencies**2 * (gradient @ gradient)
        embeddings[features] = vectors - np.outer(
            rate * frequencies / np.sqrt(squared_grad_sums[features]), gradient
        )
        output -= rate * _OUTPUT_LEARNING_RATE * np.outer(hidden, error)
        bias -= rate * _OUTPUT_LEARNING_RATE * error
    return QualityModel(embeddings, output, bias)
