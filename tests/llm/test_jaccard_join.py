from __future__ import annotations

import random
import tracemalloc
from fractions import Fraction

import pyarrow as pa
import pytest

from carestrata.llm import (
    batches,
    jaccard_join,
    root_pairs,
    shingles,
    signature_trees,
    staging,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    words,
)
from tests.support import assert_rows, make_df


def make_templated_page(seed: int, pool_size: int = 12) -> str:
    """Build a page from ten paragraphs sampled from a shared pool."""
    return " ".join(
        generate_text(400 + n, 12)
        for n in random.Random(seed).sample(range(pool_size), 10)
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base_words = words(1, 200)
    template = generate_text(2, 80)
    long = generate_text(3, 30_000)
    threshold_words = [f"e{n}" for n in range(23)]
    texts = [
        *(apply_random_edits(generate_text(4, 150), n, n % 5) for n in range(40)),
        *(" ".join(base_words[start : start + 100]) for start in range(0, 100, 6)),
        *(f"{template} {generate_text(100 + n, n)}" for n in range(1, 25)),
        *(generate_text(200 + n, 30 + n, vocabulary=2) for n in range(15)),
        *(generate_text(300 + n, 60) for n in range(10)),
        *(
            text
            for n in range(25)
            for text in (
                make_templated_page(n),
                apply_random_edits(make_templated_page(n), n, n % 4),
            )
        ),
        *(long, apply_random_edits(long, 1, 300), long[: len(long) // 2]),
        # Sharing 17 of 20 four-word shingles exactly meets the 0.85 threshold; 16 falls below it.
        *(
            " ".join(threshold_words),
            " ".join(threshold_words[:20]),
            " ".join(threshold_words[4:]),
        ),
        *("short text", "SHORT \t text", "text short", "short", "Été", "été"),
    ]
    return [*enumerate(reversed(texts)), *EDGE_CASE_DOCUMENTS]


def test_components_match_brute_force(spark, rows):
    result = jaccard_join.find_near_duplicates(
        documents(spark, rows), width=4, threshold=0.85, page_sets=4
    )
    assert_rows(
        result.select("doc_id", "n_shingles", "component_id"),
        brute_force.jaccard_components(rows, 4, 0.85),
    )


def test_each_similar_pair_of_distinct_sets_is_listed_once(spark, rows):
    pairs, members = jaccard_join.find_similar_pairs(
        documents(spark, rows), page_sets=16
    )
    sets = [frozenset(brute_force.shingles(text, 5)) for _, text in rows]
    id_by_set = {
        shingle_set: doc_id
        for (doc_id, _), shingle_set in reversed(list(zip(rows, sets)))
        if shingle_set
    }
    ids = list(id_by_set.values())
    edges = brute_force.similar_rows(list(id_by_set), 0.8)
    assert_rows(
        pairs,
        [
            (*sorted((ids[i], ids[j])), float(similarity))
            for (i, j), similarity in edges.items()
        ],
    )
    assert_rows(
        members,
        [
            (doc_id, id_by_set.get(shingle_set, doc_id))
            for (doc_id, _), shingle_set in zip(rows, sets)
        ],
    )


def test_traversal_prunes_by_signature_and_size_and_scales_linearly_on_near_duplicates(
    spark,
):
    def make_tree_rows(first_id, count, tokens):
        return [
            (first_id + n, first_id, len(tokens), len(tokens), True, list(tokens))
            for n in range(count)
        ]

    duplicates = make_tree_rows(0, 16, range(100))
    unrelated = make_tree_rows(100, 2, range(100, 200))
    larger = make_tree_rows(200, 2, range(150))
    schema = "set long, tree long, size long, n_shared long, anchored boolean, shared array<long>"
    sets = make_df(spark, schema, duplicates + unrelated + larger)
    pages = signature_trees.build_pages(
        sets.drop("shared"), sets.select("set", "shared"), page_sets=2
    )
    roots = make_df(spark, "left_tree long, right_tree long", [(0, 100), (0, 200)])
    assert_rows(
        signature_trees.find_candidate_page_pairs(pages, roots, Fraction(4, 5), True),
        [(0, 0, 0, n) for n in range(1, 8)],
    )


def test_trees_sharing_rare_shingle_are_paired_only_if_potentially_similar(spark):
    rng = random.Random(1)
    originals = [
        [rng.getrandbits(63) for _ in range(size)] for size in range(20, 300, 3)
    ]
    sets = [
        {7, *tokens[: round(fraction * len(tokens))]}
        for tokens in originals
        for fraction in (1, 0.85)
    ]
    trees = [0 if n % 3 == 0 else n for n in range(len(sets))]
    members = make_df(
        spark,
        "set long, tree long, size long, n_shared long, keys array<long>, shared array<long>",
        [
            (n, trees[n], len(tokens), len(tokens), [7, 8], list(tokens))
            for n, tokens in enumerate(sets)
        ],
    )
    pairs = root_pairs.find_candidate_tree_pairs(
        members, Fraction(4, 5), group_tokens=9000
    )
    assert_rows(
        pairs.distinct(),
        {
            tuple(sorted((trees[i], trees[j])))
            for i, j in brute_force.similar_rows(sets, 0.8)
        },
    )


def test_original_has_higher_centrality_than_its_variants(spark):
    original = generate_text(6, 200)
    variants = [
        original[:600],
        f"{original} {generate_text(7, 20)}",
        *(apply_random_edits(original, n, 1) for n in range(20)),
    ]
    sets = shingles.build_reduced_sets(
        documents(spark, enumerate([original, *variants, generate_text(8, 200)])),
        5,
        Fraction(4, 5),
    )
    assert sets.orderBy("centrality", ascending=False).first()["doc"]["doc_id"] == 0
    assert_rows(
        sets.filter("size(rare) = 0").select("doc.doc_id"), [(len(variants) + 1,)]
    )


def test_keeps_one_row_per_component_and_all_texts_without_words(spark):
    text = generate_text(5, 200)
    rows = [
        (2, text),
        (2, text),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (4, None),
        (5, None),
        (6, "other"),
    ]
    deduped_df = jaccard_join.drop_near_duplicates(documents(spark, rows))
    assert_rows(deduped_df.select("doc_id"), [(2,), (4,), (5,), (6,)])
    assert_extra_columns_preserved(deduped_df)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join.find_near_duplicates(documents(spark, []), threshold=0)


def test_shingle_sets_are_read_in_small_batches_and_never_auto_broadcast(
    spark, monkeypatch, capsys
):
    def intercept_stage(df):
        if "keys" not in df.columns:
            return staging.stage(df)
        df.explain()
        assert "Broadcast" not in capsys.readouterr().out
        assert int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")) <= 8
        raise InterruptedError

    original_conf = spark.conf.getAll
    monkeypatch.setattr(jaccard_join, "stage", intercept_stage)
    with pytest.raises(InterruptedError):
        jaccard_join.find_near_duplicates(
            documents(
                spark,
                [
                    (n, apply_random_edits(generate_text(9, 300), n, 1))
                    for n in range(5)
                ],
            )
        )
    assert spark.conf.getAll.items() - original_conf.items() <= {
        (staging._CLEANUP_SETTING, "false")
    }


def test_shingling_peak_memory_is_small_multiple_of_text_size():
    texts = pa.array([generate_text(n, 1000) for n in range(7)] * 100)
    base_values = shingles.build_shingle_sets(texts[:7], 4)[0]
    tracemalloc.start()
    values, offsets = shingles.build_shingle_sets(texts, 4)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert values.tolist() == base_values.tolist() * 100 and offsets.tolist() == list(
        range(0, 997 * 701, 997)
    )
    assert peak < 5 * texts.nbytes


@pytest.mark.parametrize("count, sizes", [(0, []), (1, [1]), (10, [4, 4, 2])])
def test_rebatching_combines_small_batches_without_losing_rows(count, sizes):
    input_batches = (
        pa.record_batch({"n": [n], "text": ["a" * (batches.BATCH_BYTES // 4)]})
        for n in range(count)
    )
    actual = [
        batch["n"].to_pylist() for batch in batches.rebatch_by_text_size(input_batches)
    ]
    assert list(map(len, actual)) == sizes and sum(actual, []) == list(range(count))
