from __future__ import annotations

from carestrata.llm import exact_dedup
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    lowered,
    sha256,
)
from tests.support import assert_rows, assert_same_rows, collect, settings_of


def test_duplicates_require_same_blocks_in_same_order(spark):
    a, b, block_bytes = "a" * 4096, "é" * 2048, 4096
    long = (a + b) * 15
    near_misses = [
        a,
        a + "a",
        a[1:],
        a + a,
        a + b,
        b + a,
        a + b + a,
        a + a + b,
        long,
        long + "!",
        long[:-1] + "è",
    ]
    case_variants = [
        a.upper(),
        (a + b).upper(),
        long.replace("a", "A"),
        "École",
        "école",
        "ÉCOLE",
    ]
    rows = [
        *enumerate(near_misses + case_variants + [a + b + a] * 300),
        *EDGE_CASE_DOCUMENTS,
    ]
    actual = collect(
        exact_dedup.find_exact_duplicates(
            documents(spark, rows), block_bytes=block_bytes
        )
    )

    columns = ["doc_id", "keep_id", "group_size"]
    assert_same_rows(
        columns,
        actual,
        [dict(zip(columns, row)) for row in brute_force.group_exact_duplicates(rows)],
    )
    digests = {sha256(lowered(text)) for _, text in rows}
    retained_digests = {
        tuple(row["doc"].values()): row["text_sha256"] for row in actual if row["kept"]
    }
    assert sorted(retained_digests.values()) == sorted(digests)
    assert len({row["identity"] for row in actual}) == len(digests)
    assert any(
        row["identity"] < 0 for row in actual
    ), "The mass of copies must take the path of frequent values."


def test_identical_rows_are_each_returned_and_counted(spark):
    long = "several blocks " * 5
    rows = (
        [(1, "short")] * 2
        + [(2, "SHORT")]
        + [(3, long)] * 3
        + [(None, long.upper())] * 2
    )
    result = exact_dedup.find_exact_duplicates(documents(spark, rows), block_bytes=32)
    expected = (
        [(1, 2, 3, False)] * 2
        + [(2, 2, 3, True)]
        + [(3, 3, 5, True)] * 3
        + [(None, 3, 5, False)] * 2
    )
    assert_rows(result.select("doc_id", "keep_id", "group_size", "kept"), expected)


def test_keeps_one_row_per_group_and_preserves_columns_with_one_extra_shuffle(
    spark, capsys
):
    rows = [
        (1, "Copy"),
        (2, "copy"),
        (2, "copy"),
        (None, "COPY"),
        (3, None),
        (4, ""),
        (None, "alone"),
    ]
    deduped_df = exact_dedup.drop_exact_duplicates(documents(spark, rows))
    assert_rows(
        deduped_df.select("doc_id", "text"), [(2, "copy"), (4, ""), (None, "alone")]
    )
    assert_extra_columns_preserved(deduped_df)
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df.explain()
    assert (
        capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 2
    ), "One for the texts and one for the verdicts."
