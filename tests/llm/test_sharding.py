from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from itertools import product

import numpy as np
import pytest

from carestrata.llm import queries, sharding
from tests.brute_force.values import group_by
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
)
from tests.support import collect


def assert_balanced_and_contiguous(rows, num_shards):
    by_shard = group_by(rows, "shard")
    sizes = [len(by_shard[shard,]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(row["slot"] for row in group) == list(range(len(group)))
        for group in by_shard.values()
    )
    curve_indices = [
        row["curve_index"]
        for row in sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (4, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    points = np.array(list(product(range(1 << bits), repeat=axes)))
    curve_indices = sharding.hilbert_index(list(points.T), bits)
    assert sorted(curve_indices) == list(range(len(points)))
    assert (
        np.abs(np.diff(points[np.argsort(curve_indices)], axis=0)).sum(axis=1) == 1
    ).all()


def test_written_shards_have_narrow_ranges_in_every_dimension(spark, tmp_path):
    grid_df = spark.range(1024).selectExpr(
        "id AS doc_id", "format_string('s%02d', id % 32) AS x", "exp(id div 32) AS y"
    )
    sharding.write_shards(
        sharding.assign_shards(grid_df, 16, ["x", "y"]), str(tmp_path / "shards")
    )
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_balanced_and_contiguous(collect(shards_df), 16)
    ranges_df = sharding.compute_shard_ranges(shards_df, ["x", "y"])
    assert (
        ranges_df.filter("'s05' BETWEEN x.min AND x.max").count()
        == ranges_df.filter("y.min < 10").count()
        == 4
    )


@pytest.mark.parametrize(
    "rows",
    [
        EDGE_CASE_DOCUMENTS[:3],
        [(1, "x" * 1_000_000), *EDGE_CASE_DOCUMENTS, *[(2, "hot")] * 90],
    ],
)
def test_handles_edge_cases_ties_and_fewer_rows_than_shards(spark, rows):
    shards_df = sharding.assign_shards(documents(spark, rows), 8, ["doc_id", "value"])
    assert len(collect(shards_df)) == len(rows)
    assert_balanced_and_contiguous(collect(shards_df), 8)
    assert_extra_columns_preserved(shards_df, "shard")


def test_document_sizes_checksums_and_shard_order_match_reference(
    spark, corpus_dir, corpus
):
    rows = collect(queries.document_shards(spark, corpus_dir))
    assert_balanced_and_contiguous(rows, queries.NUM_SHARDS)
    texts = {doc_id: row["text"].encode() for doc_id, row in corpus.items()}
    actual = {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows}
    assert actual == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }

    def bucket_by_rank(column):
        values = sorted(row[column] for row in corpus.values())
        midranks = (
            (bisect_left(values, row[column]) + bisect_right(values, row[column])) // 2
            for row in corpus.values()
        )
        return np.array([midrank * 256 // len(values) for midrank in midranks])

    curve_indices = dict(
        zip(
            corpus,
            sharding.hilbert_index(list(map(bucket_by_rank, sharding.DIMENSIONS)), 8),
        )
    )
    expected_order = sorted(
        corpus,
        key=lambda doc_id: (
            curve_indices[doc_id],
            *map(corpus[doc_id].get, sharding.DIMENSIONS),
            doc_id,
        ),
    )
    assert [
        row["doc_id"]
        for row in sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    ] == expected_order
