"""Language identification by word-first backoff (Jauhiainen, Lindén and Jauhiainen, VarDial 2016).

A word seen in any language during training is scored by its log frequency in each language. Out-of-vocabulary words
back off to progressively shorter character n-grams until one matches. A text's score is the mean over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.llm.batches import (
    EncodedWords,
    split_text_batches,
    hash_character_ngrams,
    list_sums,
    concat_ranges,
    segments,
    split_words,
    hash_words,
)
from carestrata.llm.documents import unique_column_name, sanitized_text
from carestrata.llm.staging import stage, with_cumulative_offset
from carestrata.operators.shape import project

UNDETERMINED = "und"
LONGEST_NGRAM = 4
SAMPLE_BYTES = 32 << 20

_ASCII_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
# Feature kind for whole words. All other kinds are n-gram lengths.
_WORD_FEATURE = 0
# Smoothing: a feature unseen in a language gets the lowest frequency of its kind, divided by this factor.
_UNSEEN_PENALTY = 10.0
# Added to each training row's text size, so that the byte budget also bounds the number of sampled rows.
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class LanguageModel:
    """Sparse feature-by-language matrix in CSR layout: entries `bounds[i]` to `bounds[i + 1]` belong to `features[i]`.

    An entry's gain is the log ratio of the feature's frequency in that language to the smoothed frequency used for
    languages with no entry. Languages are sorted by amount of training text, descending.
    """

    languages: list[str]
    features: np.ndarray
    bounds: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray


def train_language_model(
    docs: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> LanguageModel:
    """Train a model on the labelled rows selected by `sample_training_data`. Duplicate rows are each counted.

    The model keeps every word and n-gram in the sample, so the sample size bounds what is collected and broadcast.
    """
    labelled = sample_training_data(docs, sample_bytes)
    word_counts = labelled.mapInArrow(
        _count_words, "lang string, text string, uses long"
    )
    word_counts = word_counts.groupBy("lang", "text").agg(F.sum("uses").alias("uses"))
    features = word_counts.mapInArrow(
        _count_features, "lang string, kind int, feature long, uses long"
    )
    feature_counts = features.groupBy("lang", "kind", "feature").agg(
        F.sum("uses").alias("uses")
    )

    entries = feature_counts.toArrow().to_pandas().sort_values(["feature", "lang"])
    words_per_lang = (
        entries[entries["kind"] == _WORD_FEATURE].groupby("lang")["uses"].sum()
    )
    languages = sorted(
        words_per_lang.index, key=lambda lang: (-words_per_lang[lang], lang)
    )
    entries["frequency"] = entries["uses"] / entries.groupby(["lang", "kind"])[
        "uses"
    ].transform("sum")
    unseen_frequency = (
        entries.groupby("kind")["frequency"].transform("min") / _UNSEEN_PENALTY
    )
    hashes, starts = np.unique(entries["feature"].to_numpy(), return_index=True)
    return LanguageModel(
        languages,
        hashes,
        np.append(starts, len(entries)),
        pd.Index(languages).get_indexer(entries["lang"]).astype(np.int32),
        np.log((entries["frequency"] / unseen_frequency).to_numpy(np.float32)),
    )


def sample_training_data(docs: DataFrame, sample_bytes: int) -> DataFrame:
    """Return `lang` and the full `text` of labelled rows, sampling deterministically if they exceed `sample_bytes`.

    Small languages are included in full, and the others get equal quotas of the remaining budget. Texts are sampled
    until their language's quota is reached, skipping any text larger than the quota, so the sample never exceeds twice
    `sample_bytes`.
    """
    labelled = project(
        docs.where("lang IS NOT NULL"),
        lang=F.col("lang").cast("string"),
        text=sanitized_text(),
    )
    sample_key = F.xxhash64("lang", "text")
    size = F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)
    sizes = stage(
        labelled.groupBy("lang", sample_key.alias("draw")).agg(size.alias("size"))
    )
    lang_totals = sorted(
        total for _, total in sizes.groupBy("lang").agg(F.sum("size")).collect()
    )
    while lang_totals and lang_totals[0] * len(lang_totals) <= sample_bytes:
        sample_bytes -= lang_totals.pop(0)
    if not lang_totals:
        return labelled
    quota = sample_bytes // len(lang_totals)
    with_offsets = with_cumulative_offset(
        sizes.where(F.col("size") <= quota), ["draw"], F.col("size"), per=["lang"]
    )
    sampled_keys = with_offsets.where(F.col("offset") < quota).select("draw")
    return labelled.join(
        F.broadcast(sampled_keys), sample_key == F.col("draw"), "left_semi"
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and `lang_score` (its probability for an average word), based only on `text`.

    Texts are never truncated. The result is `und` with score 0 if the text is null or has no letters, or if the model
    is empty. Ties, such as for an unknown script, resolve to the language with the most training text.
    Duplicate rows and other columns are preserved, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _LanguageScorer(LanguageModel(**broadcast_model.value))
        return map(scorer.predict, split_text_batches(batches))

    pred = unique_column_name(docs, "prediction")
    predicted = docs.withColumn(pred, predict(sanitized_text()))
    return predicted.withColumns(
        {"lang_pred": F.col(pred)["lang"], "lang_score": F.col(pred)["score"]}
    ).drop(pred)


def _tokenize_words(texts: pa.Array) -> EncodedWords:
    """Tokenize texts into lowercase sequences of Unicode letters and marks."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]+", " "
    )
    return split_words(normalized, _ASCII_NON_LETTERS, lower=False)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for words in map(
                _tokenize_words,
                split_text_batches(
                    [batch["text"].filter(pc.equal(batch["lang"], lang))]
                ),
            ):
                counts = np.bincount(words.codes)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "text": words.vocabulary,
                        "uses": counts,
                    }
                )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert word counts to word and n-gram hash counts, which avoids extracting n-grams for every occurrence."""
    for _, words in segments(batches):
        word_features = np.arange(len(words)), hash_words(words["text"])
        for kind, (word_ids, hashes) in enumerate(
            [word_features, *hash_character_ngrams(words["text"], LONGEST_NGRAM)],
            _WORD_FEATURE,
        ):
            features = pa.table(words.select(["lang", "uses"]).take(word_ids))
            features = features.append_column(
                "feature", pa.array(hashes.view(np.int64))
            )
            sums = features.group_by(["lang", "feature"], use_threads=False).aggregate(
                [("uses", "sum")]
            )
            kinds = np.full(len(sums), kind, np.int32)
            columns = {
                "lang": sums["lang"],
                "kind": kinds,
                "feature": sums["feature"],
                "uses": sums["uses_sum"],
            }
            yield from pa.table(columns).to_batches()


class _LanguageScorer:
    def __init__(self, model: LanguageModel):
        self.model = model
        self.index = pd.Index(model.features)

    def predict(self, texts: pa.Array) -> pa.Array:
        languages = self.model.languages
        best = np.full(len(texts), len(languages))
        scores = np.zeros(len(texts))
        if languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            gains = self._text_gains(texts)[has_letter]
            best[has_letter] = gains.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                gains - gains.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array([*languages, UNDETERMINED]).take(best), scores], ["lang", "score"]
        )

    def _text_gains(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-language gain matrix. Each distinct word is scored once, as the mean over its features."""
        model, words = self.model, _tokenize_words(texts)
        word_ids, feature_ids = self._known_features(words.vocabulary)
        lengths = np.diff(model.bounds)[feature_ids]
        entries = concat_ranges(model.bounds[feature_ids], lengths)
        entry_words = np.repeat(word_ids, lengths)
        gains = model.entry_gains[entries] / np.bincount(word_ids)[entry_words]
        entry_languages = model.entry_languages[entries]
        columns = []
        for language in range(len(model.languages)):
            lang_mask = entry_languages == language
            word_gains = np.bincount(
                entry_words[lang_mask], gains[lang_mask], len(words.vocabulary)
            )
            columns.append(list_sums(word_gains[words.codes], words.bounds))
        return np.column_stack(columns) / np.maximum(np.diff(words.bounds), 1)[:, None]

    def _known_features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word and feature indices. Unknown words back off to their longest known n-grams."""
        matches = self.index.get_indexer(hash_words(words).view(np.int64))
        word_ids = [np.flatnonzero(matches >= 0)]
        feature_ids = [matches[matches >= 0]]
        oov_word_ids = np.flatnonzero(matches < 0)
        needs_backoff = np.ones(len(oov_word_ids), bool)
        for oov_indices, hashes in reversed(
            list(hash_character_ngrams(words.take(oov_word_ids), LONGEST_NGRAM))
        ):
            lookup_mask = needs_backoff[oov_indices]
            matches = self.index.get_indexer(hashes[lookup_mask].view(np.int64))
            resolved_indices = oov_indices[lookup_mask][matches >= 0]
            word_ids.append(oov_word_ids[resolved_indices])
            feature_ids.append(matches[matches >= 0])
            needs_backoff[resolved_indices] = False
        return np.concatenate(word_ids), np.concatenate(feature_ids)
