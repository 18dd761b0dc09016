"""Test the alignment index against a reference that runs both tokenizers on whole texts and counts in plain Python."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carestrata.llm import alignment, bitmaps, queries, token_pairs
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text, sha256
from tests.support import assert_rows, collect

FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u180e\u2003\u2028\u3000.,;'-_7aBé記😀\u0301�",
    "  ",
    "'s",
    "the",
    " of",
]
SPECIAL = ["<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>"]
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *enumerate(
        [
            " ",
            "\n",
            "end ",
            " ".join(SPECIAL),
            "no ▁ spelling here",
            "x" * 5000,
            generate_text(1, 40_000),
        ]
    ),
    *((100 + n, "the same words again " * n) for n in range(70)),
]


@pytest.fixture(scope="module")
def files():
    return [
        queries.get_tokenizer_path(name=name) for name in queries.ALIGNED_TOKENIZERS
    ]


@pytest.fixture(scope="module")
def aligner(files):
    return token_pairs.TokenAligner(token_pairs.Vocabularies.read(*files))


@pytest.fixture(scope="module")
def index(spark, files):
    return alignment.index_alignments(documents(spark, ROWS), *files, block_bytes=9000)


def test_query_matches_brute_force(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    scores = brute_force.alignment_scores(
        [(row["doc_id"], row["text"]) for row in docs]
    )
    expected = [(*counts, groups and sha256(groups)) for *counts, groups in scores]
    assert_rows(
        queries.tokenizer_alignment(spark, str(data_root / "sf0.001")), expected
    )


def test_scores_edge_cases_across_many_small_blocks(index):
    assert index.postings.select("block").distinct().count() > 5
    assert_rows(index.scores(), brute_force.alignment_scores(ROWS))


def test_pairs_count_documents_and_links_and_mark_all_ties_as_best(index):
    links = [brute_force.align_tokens(text)[3] for _, text in ROWS]
    doc_freq = Counter(pair for doc_links in links for pair in set(doc_links))
    occurrences = Counter(pair for doc_links in links for pair in doc_links)
    max_doc_freq = {}
    for (a_id, _), count in doc_freq.most_common():
        max_doc_freq.setdefault(a_id, count)
    expected = [
        (*pair, count, occurrences[pair], count == max_doc_freq[pair[0]])
        for pair, count in doc_freq.items()
    ]
    assert sum(row[-1] for row in expected) > len(max_doc_freq)
    assert_rows(index.pairs.drop("term"), expected)


def test_postings_list_documents_containing_pair(index):
    (pair,) = brute_force.align_tokens("same")[3]
    assert_rows(
        index.documents_with(*pair),
        [(-9006, 1), (-9006, 1), *((100 + n, n) for n in range(1, 70))],
    )


def test_parse_groups_returns_token_ids(index):
    parsed = index.documents.filter("doc_id IN (9001, 9004)").select(
        alignment.parse_groups("groups").alias("groups")
    )
    actual = sorted(
        [tuple(group.values()) for group in row["groups"]] for row in collect(parsed)
    )
    assert actual == [[], brute_force.align_tokens(dict(ROWS)[9004])[2]]


def test_handles_block_row_overflow_and_blocks_without_tokens(spark, files):
    count = bitmaps.BLOCK_ROWS + 100
    docs = spark.range(0, 2 * count, 1, 2).selectExpr(
        "string(id) AS doc_id", f"IF(id < {count}, 'a', NULL) AS text"
    )
    scores = alignment.index_alignments(docs, *files).scores()
    assert_rows(
        scores.groupBy("n_links", "n_best", "count_sum").count(),
        [(1, 1, count, count), (0, 0, 0, count)],
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(FRAGMENTS + SPECIAL)
        | st.text(max_size=2).filter(lambda text: "▁" not in text)
    )
)
def test_segment_alignment_matches_whole_text_alignment(aligner, fragments):
    text = "".join(fragments)
    segments, codes, _ = token_pairs.split_into_segments(pa.array([text]))
    actual = aligner.align(segments).take(codes).to_pydict()
    n_a, n_b, groups, links = brute_force.align_tokens(text)
    assert (sum(actual["n_a"]), sum(actual["n_b"]), sum(actual["n_groups"])) == (
        n_a,
        n_b,
        len(groups),
    )
    assert ";".join(actual["groups"]) == brute_force.serialize_groups(groups)
    assert [
        divmod(term, 1 << token_pairs.ID_BITS)
        for terms in actual["links"]
        for term in terms
    ] == links


@settings(max_examples=60, deadline=None)
@given(
    st.dictionaries(
        st.tuples(st.sampled_from([0, 1, 2**46]), st.integers(0, 2**16 - 1)),
        st.integers(1, 300),
    )
)
def test_merged_bitmaps_preserve_counts(counts):
    terms, rows = np.array(list(Counter(counts).elements()), np.int64).reshape(-1, 2).T
    parts = [
        bitmaps.build_bitmaps(terms[rows % 3 == part], rows[rows % 3 == part])
        for part in range(3)
    ]
    postings = pa.record_batch(bitmaps.to_postings(bitmaps.union_bitmaps(parts)))
    assert postings["term"].to_pylist() == sorted(set(terms))
    for i, posting in enumerate(postings.to_pylist()):
        expected = {
            row: count
            for (term, row), count in counts.items()
            if term == posting["term"]
        }
        (sums,) = bitmaps.weighted_sums(postings, [np.arange(len(postings)) == i])
        assert {row: sums[row] for row in np.flatnonzero(sums)} == expected
        assert (posting["n_documents"], posting["n_occurrences"]) == (
            len(expected),
            sum(expected.values()),
        )


def test_rejects_vocabulary_that_alters_text(files):
    with pytest.raises(ValueError, match="byte-level"):
        token_pairs.Vocabularies.read(queries.get_tokenizer_path(), files[1])
