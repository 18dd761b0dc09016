from __future__ import annotations

import pytest

from carestrata.llm import decontamination
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    words,
)
from tests.support import assert_rows, make_df

PASSAGE = words(1, 25)
BENCHMARK_ITEMS = [
    (2, " ".join(PASSAGE)),
    (2, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE[12:])),
    (3, "Same row, TWICE!"),
    (4, generate_text(2, 14, vocabulary=2)),
    (None, "without any"),
    (5, None),
    (6, "?!"),
    (7, "école"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id long, text string", items)


@pytest.mark.parametrize("slop", [0, 2])
def test_contamination_matches_brute_force(spark, slop):
    texts = [
        ", ".join(PASSAGE).upper(),
        " ".join(PASSAGE[:9]),
        " ".join(PASSAGE[9:18]),
        " ".join(PASSAGE[3:13] + ["gap"] + PASSAGE[14:]),
        " ".join([*PASSAGE[:4], "one", *PASSAGE[4:7], "two", *PASSAGE[7:10]]),
        " ".join(reversed(PASSAGE)),
        f"{generate_text(3, 900_000)} {' '.join(PASSAGE[:10])}",
        *(generate_text(n, 400, vocabulary=2) for n in range(5)),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    result = decontamination.measure_contamination(
        documents(spark, rows, partitions=1), benchmark(spark), slop=slop
    )
    expected = [
        (*row, row[2] > 0)
        for row in brute_force.measure_contamination(rows, BENCHMARK_ITEMS, slop=slop)
    ]
    assert_rows(result.drop("doc"), expected)


def test_window_repeated_within_and_across_items_is_searched_once(spark):
    prefix = generate_text(4, 12)
    items = [(-1, "0 " * 20_000), *((n, f"{prefix} number {n}") for n in range(10_000))]
    docs = documents(
        spark,
        [(1, "0 " * 100_000), (2, f"{prefix} number 7 and more"), (3, "0 number 7")],
    )
    result = decontamination.measure_contamination(docs, benchmark(spark, items))
    assert_rows(
        result.selectExpr("doc_id", "n_hit", "size(item_ids)"),
        [(1, 100_000, 1), (2, 14, 10_000), (3, 0, 0)],
    )


def test_persisted_index_is_searched_in_blocks_and_returns_word_spans(spark, warehouse):
    docs = documents(spark, [(1, "a b c d e f"), (2, "d e a b")])
    index = warehouse.overwrite("index", decontamination.build_index(docs))
    items = benchmark(spark, [(1, "b c d x"), (2, "d e")])
    spans = decontamination.find_matches(index, items, window=2, block_bytes=1)
    assert_rows(
        spans.select("doc.doc_id", "item_id", "start", "end"),
        [(1, 1, 1, 4), (1, 2, 3, 5), (2, 2, 0, 2)],
    )


def test_drops_only_contaminated_rows_and_none_for_empty_benchmark(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    clean_df = decontamination.drop_contaminated(
        docs, benchmark(spark, [(1, "without any"), (2, "this text")])
    )
    expected = [
        row
        for row in EDGE_CASE_DOCUMENTS
        if row[1] not in ("a text without any id", "one id with this text")
    ]
    assert_rows(clean_df.select("doc_id", "text"), expected)
    assert_extra_columns_preserved(clean_df)
    assert_rows(
        decontamination.drop_contaminated(docs, benchmark(spark, [])).select(
            "doc_id", "text"
        ),
        EDGE_CASE_DOCUMENTS,
    )
