"""Tests for the language and quality models: held-out accuracy, training samples and edge cases."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carestrata.llm import quality, queries
from carestrata.llm.language_id import (
    identify_languages,
    train_language_model,
    sample_training_data,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_rows, collect, make_df

SENTENCES = [
    (
        "en",
        "the weather is warming and the children are playing with the other children in the garden",
    ),
    ("de", "die Zeitung und die Wohnung sind schön"),
    ("ru", "погода хорошая и дети играют"),
    (None, "unlabelled text teaches nothing"),
    ("fr", None),
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def labels(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


def test_language_id_is_accurate_on_held_out_docs_and_matches_reference_scorer(
    spark, corpus_dir, corpus
):
    rows = collect(queries.document_languages(spark, corpus_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: is_held_out(doc_id) for doc_id in corpus
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == corpus[row["doc_id"]]["lang"]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in rows)

    training_rows = [
        (row["lang"], row["text"])
        for doc_id, row in corpus.items()
        if not is_held_out(doc_id)
    ]
    languages, scores = zip(
        *brute_force.language_scores(
            training_rows, [corpus[row["doc_id"]]["text"] for row in rows]
        )
    )
    assert tuple(row["lang_pred"] for row in rows) == languages
    assert [row["score"] for row in rows] == pytest.approx(scores, abs=1e-5)


def test_language_id_uses_known_words_and_backs_off_to_shorter_ngrams(spark):
    model = train_language_model(make_df(spark, "lang string, text string", SENTENCES))
    assert model.languages == ["en", "de", "ru"]
    expected = [
        ("THE", "en"),
        ("die", "de"),
        ("Rechnung", "de"),
        ("staying", "en"),
        ("ö", "de"),
        ("«Игра»", "ru"),
        ("記", "en"),
        ("the " * 100_000 + "дети " * 300_000, "ru"),
        *((text, "und") for text in (None, None, "", "12 ½ ?! 😀 \u0301")),
    ]
    predictions_df = identify_languages(
        documents(spark, [(None, text) for text, _ in expected]), model
    )
    assert_rows(predictions_df.select("text", "lang_pred"), expected)
    assert_rows(
        predictions_df.filter("text IN ('記', '')").select("lang_score"),
        [(1 / 3,), (0.0,)],
    )
    assert_extra_columns_preserved(predictions_df)


def test_language_sample_respects_limit_keeps_rare_languages_and_may_be_empty(spark):
    common_rows = [(lang, f"{n:036}") for lang in ("en", "es") for n in range(200)]
    rows = [*common_rows, ("en", "long " * 9000), *[("de", "x" * 36)] * 2]
    sample_df = sample_training_data(
        make_df(spark, "lang string, text string", rows), 4200
    )
    assert_rows(sample_df.groupBy("lang").count(), [("en", 20), ("es", 20), ("de", 2)])
    empty_model = train_language_model(
        make_df(spark, "lang string, text string", SENTENCES[3:])
    )
    assert_rows(
        identify_languages(documents(spark, [(1, "text")]), empty_model).select(
            "lang_pred"
        ),
        [("und",)],
    )


def test_quality_model_is_accurate_on_held_out_docs(spark, corpus_dir, corpus):
    rows = collect(queries.quality_scores(spark, corpus_dir))
    label_by_id = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: is_held_out(doc_id) for doc_id in corpus
    }
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    for label in (0, 1):
        held_out = [
            row
            for row in rows
            if row["held_out"] and label_by_id.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) >= 0.9


@pytest.fixture(scope="module")
def training_docs(spark):
    """Return generated documents plus edge cases. Even IDs are clean; odd IDs have symbol noise or repeat one word."""
    transforms = [
        str,
        lambda text: text.replace(" ", "$$ "),
        str,
        lambda text: f"{text.split()[0]} " * 40,
    ]
    return documents(
        spark,
        [(n, transforms[n % 4](generate_text(n, 40))) for n in range(120)]
        + EDGE_CASE_DOCUMENTS,
    )


def test_quality_model_detects_noise_at_any_position_and_scores_edge_cases(
    spark, training_docs
):
    label_rows = [(n, 1 - n % 2) for n in range(120)] * 2 + [
        (None, 1),
        (9001, None),
        (9005, 0),
        (9005, 1),
        (9004, 7),
    ]
    model = quality.train_quality_model(training_docs, labels(spark, label_rows))
    unseen_texts = [
        generate_text(500, 40),
        generate_text(501, 40).replace(" ", "$$ "),
        "new " * 40,
        generate_text(502, 999) + " w1$$" * 200_000,
    ]
    filtered_df = quality.drop_low_quality(
        documents(spark, enumerate(unseen_texts)), model
    )
    assert_rows(filtered_df.select("doc_id"), [(0,)])
    assert_extra_columns_preserved(filtered_df)

    scored_df = quality.score_quality(documents(spark, EDGE_CASE_DOCUMENTS), model)
    assert scored_df.filter(F.col("score").between(0, 1)).count() == len(
        EDGE_CASE_DOCUMENTS
    )
    assert (
        scored_df.filter("doc_id IN (9001, 9002, 9003)")
        .select("score")
        .distinct()
        .count()
        == 1
    )


def test_quality_scores_match_reference_forward_pass_on_training_features(spark):
    rng = np.random.default_rng(2)
    texts = [
        generate_text(1, 300, vocabulary=9),
        *(text or "" for _, text in EDGE_CASE_DOCUMENTS),
    ]
    model = quality.QualityModel(
        *(
            rng.normal(size=shape)
            for shape in ((quality._REPEAT_FEATURE + 1, 4), (4, 2), 2)
        )
    )
    expected = []
    for features, weights in next(
        quality._build_feature_bags([pa.array(texts)])
    ).to_pylist():
        hidden = (
            np.frombuffer(weights, np.float32)
            @ model.embeddings[np.frombuffer(features, np.int32)]
        )
        exp_logits = np.exp(hidden @ model.output + model.bias)
        expected.append(exp_logits[1] / exp_logits.sum())
    scored_df = quality.score_quality(
        documents(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    assert [row["score"] for row in scored_df.collect()] == pytest.approx(
        expected, abs=1e-6
    )


def test_quality_sample_respects_limits_and_may_be_empty(spark, training_docs):
    labels_df = labels(spark, [(n, 1) for n in range(120)])
    assert quality.training_sample(training_docs, labels_df, 7, 10**6).count() == 7
    assert (
        0
        < sum(
            len(row["text"])
            for row in collect(
                quality.training_sample(training_docs, labels_df, 99, 1000)
            )
        )
        <= 1000
    )
    untrained_model = quality.train_quality_model(training_docs, labels(spark, []))
    assert_rows(
        quality.score_quality(training_docs, untrained_model)
        .select("score")
        .distinct(),
        [(0.5,)],
    )


def test_oversized_texts_use_only_the_remaining_sample_budget(spark):
    texts = [f"{n:010}" for n in range(100)] + [
        "x" * size for size in (1500, 1600, 2900, 3000, 3100, 5000)
    ]
    docs_df = documents(spark, enumerate(texts))
    labels_df = labels(spark, [(n, 1) for n in range(len(texts))])
    sample_df = quality.training_sample(docs_df, labels_df, 1000, 3200)
    assert_rows(
        sample_df.groupBy(F.length("text").alias("size")).count(),
        [(10, 100), (1500, 1)],
    )
