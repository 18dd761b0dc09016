from __future__ import annotations

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from carestrata.llm.queries import get_tokenizer_path
from carestrata.llm.staging import stage
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_rows, make_df


def test_each_stage_drops_exactly_the_expected_rows(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 120)) for n in range(40)]
    passage = generate_text(77, 15)
    edge_cases = [row for row in EDGE_CASE_DOCUMENTS if row[0] != 9004]
    drops_by_stage = {
        "quality_classifier": [
            (100 + n, generate_text(100 + n, 120).replace(" ", "$$ "))
            for n in range(20)
        ],
        "exact_dedup": [
            (-1, clean_rows[0][1].capitalize()),
            (9001, None),
            edge_cases[-1],
        ],
        "ngram_jaccard_join": [
            (201, apply_random_edits(clean_rows[1][1], 1, 1)),
            (None, f"{clean_rows[2][1]} w1"),
        ],
        "benchmark_decontamination": [(202, f"{generate_text(78, 600)} {passage}")],
        "bpe_encoding": [],
    }
    rows = [
        *clean_rows,
        *edge_cases[1:-1],
        *(row for stage_drops in drops_by_stage.values() for row in stage_drops),
    ]
    low_quality_ids = {doc_id for doc_id, _ in drops_by_stage["quality_classifier"]}
    tables = {
        "documents": documents(spark, rows).withColumn(
            "lang", F.lit(None).cast("string")
        ),
        "labels": make_df(
            spark,
            "doc_id long, quality int",
            [(doc_id, int(doc_id not in low_quality_ids)) for doc_id, _ in rows],
        ),
        "benchmark": make_df(spark, "item_id long, text string", [(1, passage)]),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    docs_df = tables["documents"]
    assert [name for name, _ in corpus_pipeline.STAGES] == list(drops_by_stage)
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == tables["documents"].columns
        docs_df = stage(transform(spark, docs_df, str(tmp_path)))
        for row in drops_by_stage[name]:
            rows.remove(row)
        assert_rows(docs_df.select("doc_id", "text"), rows)
    assert_extra_columns_preserved(docs_df, "token_ids")
    assert_rows(
        docs_df.filter("n_tokens = 0 OR n_tokens != size(token_ids)").select("doc_id"),
        [(9002,), (9003,)],
    )


def test_pipeline_does_not_truncate_long_texts(spark, tmp_path):
    long_text = generate_text(1, 150_000)
    passage = generate_text(77, 15)
    clean_rows = [(1, long_text), *((n, generate_text(n, 120)) for n in range(10, 30))]
    low_quality_rows = [
        (n, generate_text(n, 120).replace(" ", "$$ ")) for n in range(100, 120)
    ]
    rows = [
        *clean_rows,
        *low_quality_rows,
        (0, long_text),
        (2, apply_random_edits(long_text, 1, 50)),
        (3, f"{generate_text(3, 150_000)} {passage}"),
    ]
    tables = {
        "documents": ("doc_id long, text string", rows),
        "labels": (
            "doc_id long, quality int",
            [
                (doc_id, int(doc_id < 100))
                for doc_id, _ in clean_rows[1:] + low_quality_rows
            ],
        ),
        "benchmark": ("item_id long, text string", [(1, passage)]),
    }
    for name, table in tables.items():
        make_df(spark, *table).write.parquet(str(tmp_path / f"{name}.parquet"))

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in clean_rows
    ]
    assert_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "token_ids"),
        expected,
    )
