"""Test SimHash fingerprints and their connected components against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carestrata.llm import pivot_tables, queries, simhash
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_rows, make_df, settings_of


def flip_random_bits(bits: int, rng: random.Random, count: int, among: int = 64) -> int:
    return bits ^ sum(1 << bit for bit in rng.sample(range(among), count))


def to_signed_int64(fingerprints) -> list[int]:
    return np.array(list(fingerprints), np.uint64).view(np.int64).tolist()


def test_fingerprint_duplicates_match_brute_force(spark, corpus_dir, corpus):
    expected = brute_force.simhash_components(
        [(doc_id, row["text"]) for doc_id, row in corpus.items()], 4, 4
    )
    assert len({component_id for *_, component_id in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )
    assert_rows(queries.fingerprint_duplicates(spark, corpus_dir), expected)


def test_handles_edge_cases_ties_and_long_text(spark):
    near_duplicates = [
        (100 + n, apply_random_edits(generate_text(1, 900), n, 2)) for n in range(60)
    ]
    tied_row = (1, "two shingles of five Words each")
    long_row = (2, "same " * 70_000 + generate_text(2, 69_000))
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *near_duplicates,
        tied_row,
        long_row,
        (3, "two\tSHINGLES of\r\nfive words  each "),
    ]
    result_df = simhash.find_simhash_duplicates(documents(spark, rows))
    expected = brute_force.simhash_components(rows, 5, 4)
    assert_rows(
        result_df.select("doc_id", simhash.as_hex("fingerprint"), "component_id"),
        expected,
    )
    blank_docs_df = result_df.filter("fingerprint = 0").select(
        "doc_id", "component_size", "kept"
    )
    assert_rows(blank_docs_df, [(9001, 3, True), (9002, 3, False), (9003, 3, False)])


def test_single_shingle_fingerprint_matches_xxhash64(spark):
    hashes_match = simhash.fingerprint(F.lit("A  b é")) == F.xxhash64(F.lit("a b é"))
    assert_rows(spark.range(1).select(hashes_match), [(True,)])


def test_deduplication_keeps_one_full_row_per_component(spark):
    rows = [
        (5, "a b"),
        (None, "A B"),
        (3, "a  b"),
        (3, "a  b"),
        (7, None),
        (8, ""),
        (None, "alone"),
    ]
    deduplicated_df = simhash.drop_simhash_duplicates(documents(spark, rows))
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, "a  b"), (7, None), (None, "alone")],
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_components_match_brute_force_with_skewed_cells(spark):
    """Cover a dense cluster, nearby outliers, a long chain and unrelated fingerprints with small pages and batches."""
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(40):
        chain.append(flip_random_bits(chain[-1], rng, 4))
    dense_cluster = [
        flip_random_bits(centre, rng, rng.randrange(4), among=12) for _ in range(200)
    ]
    outliers = [
        flip_random_bits(centre, rng, rng.randrange(5, 9), among=24) for _ in range(300)
    ]
    fingerprints = to_signed_int64(
        {*chain, *dense_cluster, *outliers, *(rng.getrandbits(64) for _ in range(100))}
    )
    component_ids = brute_force.find_component_ids(
        fingerprints, brute_force.find_hamming_pairs(fingerprints, 4)
    )
    expected = [
        (node, root)
        for node, root in zip(fingerprints, component_ids)
        if component_ids.count(root) > 1
    ]

    with settings_of(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}):
        labels_df = pivot_tables.find_hamming_components(
            make_df(spark, "fingerprint long", zip(fingerprints)), 4, page_size=12
        )
    assert_rows(
        labels_df.selectExpr("node", "min(node) OVER (PARTITION BY label)"), expected
    )


@settings(max_examples=60, deadline=None)
@given(st.randoms(use_true_random=True), st.integers(0, pivot_tables.MAX_RADIUS))
def test_pairs_are_pruned_iff_pivot_distances_differ_by_more_than_radius(rng, radius):
    centre = rng.getrandbits(64)
    fingerprints = [
        flip_random_bits(centre, rng, rng.randrange(9), among=20) for _ in range(40)
    ]
    cells = np.sort([rng.randrange(3) for _ in fingerprints])
    distances = pivot_tables.compute_pivot_distances(np.array(fingerprints, np.uint64))
    pair_batches = pivot_tables.find_candidate_pairs(cells, distances, radius)
    candidate_pairs = sorted(
        tuple(sorted(pair)) for batch in pair_batches for pair in zip(*batch)
    )
    same_cell_pairs = [
        (i, j) for i, j in combinations(range(40), 2) if cells[i] == cells[j]
    ]
    assert candidate_pairs == [
        (i, j)
        for i, j in same_cell_pairs
        if np.abs(distances[i] - distances[j]).max() <= radius
    ]
    edges = set(brute_force.find_hamming_pairs(fingerprints, radius)).intersection(
        same_cell_pairs
    )
    roots = pivot_tables.find_component_roots(
        cells, np.array(fingerprints, np.uint64), radius
    )
    assert roots.tolist() == brute_force.find_component_ids(range(40), edges)


def test_pivots_prune_almost_all_unrelated_pairs():
    distances = pivot_tables.compute_pivot_distances(
        np.random.default_rng(1).integers(0, 2**64, 1000, np.uint64)
    )
    assert (
        sum(
            len(left)
            for left, _ in pivot_tables.find_candidate_pairs(
                np.zeros(1000), distances, 4
            )
        )
        < 50
    )


@pytest.mark.parametrize("count", [0, 10**5, 10**7, 10**11])
def test_fingerprints_at_hamming_distance_four_share_a_cell(count):
    rng = random.Random(count)
    masks = [mask % 2**64 for mask in pivot_tables.build_cell_masks(count, 4)]
    assert all(
        any(not mask & bits for mask in masks)
        for bits in (flip_random_bits(0, rng, 4) for _ in range(3000))
    )
    assert len(masks) <= 70 and count < 200 * 2 ** min(
        mask.bit_count() for mask in masks
    )


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="one word"):
        simhash.fingerprint(F.lit(""), width=0)
    with pytest.raises(ValueError, match="distance"):
        pivot_tables.find_hamming_components(make_df(spark, "fingerprint long", []), 9)
