"""Test the corpus queries against their reference SQL and on empty tables."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from carestrata.llm import queries, sql
from tests.llm import brute_force
from tests.support import assert_rows

TABLES = ("documents", "labels", "benchmark", "pages")
SQL_STATEMENTS = {
    queries.exact_duplicates: sql.EXACT_DUPLICATES,
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
    queries.url_verdicts: sql.URL_VERDICTS,
    queries.repeated_lines: sql.REPEATED_LINES,
}
EXPECTED_SCHEMAS = {
    queries.exact_duplicates: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.benchmark_contamination: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    ),
    queries.document_shards: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int, "
        "curve_index bigint"
    ),
    queries.near_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.url_verdicts: (
        "page_id bigint, host string, path string, rule string, verdict string, strict_hits int, soft_hits int"
    ),
    queries.token_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.repeated_lines: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    queries.tokenizer_alignment: (
        "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
        "groups_sha256 string"
    ),
    queries.fingerprint_duplicates: "doc_id bigint, fingerprint string, component_id bigint",
    corpus_pipeline.run: (
        "doc_id bigint, text string, lang string, source string, n_chars bigint, token_ids array<int>, n_tokens bigint"
    ),
}


@pytest.mark.parametrize("query", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        sql_result = connection.sql(SQL_STATEMENTS[query])
        columns = sql_result.columns
        expected = sql_result.fetchall()
    result_df = query(spark, corpus_dir)
    assert result_df.columns == columns
    assert_rows(result_df, expected)


def test_near_duplicates_match_brute_force(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    expected = brute_force.jaccard_components(
        [(row["doc_id"], row["text"]) for row in docs], 4, 0.85
    )
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert_rows(queries.near_duplicates(spark, str(data_root / "sf0.001")), expected)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(
    spark, corpus_dir, tmp_path, query
):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{corpus_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    result_df = query(spark, str(tmp_path))
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
    assert_rows(result_df, [])
