"""Test Merkle manifests against a pure-Python reference tree, and check which rows pass verification."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carestrata.llm import merkle
from tests.llm import brute_force
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    sha256,
)
from tests.support import assert_rows, collect, make_df, stopping_at

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
INTERNAL_COLUMN_NAMES = [
    *COLLIDING_COLUMNS,
    "tree",
    "position",
    "digest",
    "run",
    "before",
    "after",
    "proof",
    "root",
    "shown",
    "_salt",
]

# Sizes at and around sibling-group and level boundaries. The last two names sort differently in UTF-8 and UTF-16.
GROUP_SIZES = {
    None: 2,
    "": 1,
    "a": 16,
    "B": 17,
    "hot": 257,
    "\uffee": 15,
    "\U0001f600": 33,
}


def make_rows(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (n * 7919 % 10007 - 50, source, "en", n, f"Text {n}")
        for n, source in enumerate(sources)
    ]


def table(spark, rows):
    return (
        make_df(spark, SCHEMA, rows)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in INTERNAL_COLUMN_NAMES})
    )


def collect_proofs(manifest):
    rows = collect(manifest.proofs())
    proofs = (
        [(step["before"], step["after"]) for step in row.pop("proof")] for row in rows
    )
    return sorted(
        ((*row.values(), proof) for proof, row in zip(proofs, rows)), key=repr
    )


def expected_proofs(rows, arity=16):
    return sorted(
        (
            (row[0], *rest)
            for row, *rest in brute_force.build_merkle_entries(rows, arity)
        ),
        key=repr,
    )


@pytest.fixture(scope="module")
def odd_rows():
    edge_cases = [
        (doc_id, "odd", None, None, text) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    many_sources = {f"s{n}": 1 for n in range(9)}
    return [
        *make_rows(GROUP_SIZES | many_sources),
        *edge_cases,
        (9007, "odd", "", 0, generate_text(1, 400_000)),
        (None,) * 5,
    ]


@pytest.fixture(scope="module")
def manifest(spark, odd_rows):
    return merkle.build_manifest(table(spark, odd_rows))


def test_proofs_match_brute_force(manifest, odd_rows):
    assert collect_proofs(manifest) == expected_proofs(odd_rows)
    entries = list(brute_force.build_merkle_entries(odd_rows))
    assert manifest.root() == entries[0][3]
    assert_rows(
        manifest.subroots(), {(row[1], subroot) for row, _, subroot, *_ in entries}
    )


@pytest.mark.parametrize(
    ("sizes", "arity"),
    [({"one": 1}, 16), ({"one": 5}, 2), ({"a": 1, "b": 1, "c": 1}, 3)],
)
def test_proofs_for_single_group_or_single_row_groups(spark, sizes, arity):
    rows = make_rows(sizes)
    assert collect_proofs(
        merkle.build_manifest(table(spark, rows), arity=arity)
    ) == expected_proofs(rows, arity)


def test_leaf_digest_length_prefixes_fields(spark):
    rows = [
        (-1, None, "", 12, "é-"),
        (1, "ab", "c", None, None),
        (1, "a", "bc", None, None),
    ]
    serialized = ["2:-1-0:2:123:é-", "1:12:ab1:c--", "1:11:a2:bc--"]
    assert_rows(
        make_df(spark, SCHEMA, rows).select(merkle.leaf_digest()),
        [(sha256(text),) for text in serialized],
    )


def test_only_unchanged_rows_pass_verification(spark, manifest, odd_rows):
    entries = {
        row: rest
        for row, *rest in reversed(list(brute_force.build_merkle_entries(odd_rows)))
    }
    changes = zip(odd_rows[30:], range(1, 5), ("other", None, -1, "text"))
    altered = {
        (*row[:field], value, *row[field + 1 :]): row for row, field, value in changes
    }
    unknown_row = (777_777, "hot", "en", 1, "Text")

    expected = [(777_777, None, None, None, None, None, False)]
    for input_row in [*odd_rows, *altered]:
        leaf, subroot, root, proof = entries[altered.get(input_row, input_row)]
        computed_root = brute_force.compute_root_from_proof(
            brute_force.merkle_leaf(input_row), proof
        )
        expected.append(
            (
                input_row[0],
                leaf,
                subroot,
                root,
                len(proof),
                computed_root,
                input_row not in altered,
            )
        )
    assert_rows(
        manifest.verify(
            table(spark, [*odd_rows, *altered, unknown_row]), proof=F.size("proof")
        ),
        expected,
    )


def test_deleted_and_modified_rows_are_reported_missing(spark, manifest, odd_rows):
    deleted, modified, *rest = odd_rows
    missing = manifest.missing_from(table(spark, [(*modified[:-1], "other"), *rest]))
    assert_rows(
        missing, [(row[0], brute_force.merkle_leaf(row)) for row in (deleted, modified)]
    )


def test_persisted_manifest_reloads_unless_build_was_interrupted(spark, warehouse):
    docs = make_df(
        spark,
        "doc_id string, shard int, body string",
        [("b", 1, "x"), ("a", 1, "y"), ("c", None, "z")],
    )
    options = {"fields": ["doc_id", "body"], "group": "shard"}
    root = merkle.build_manifest(docs, warehouse, **options).root()
    assert root == sha256(
        sha256("1:c1:z") + sha256(sha256("1:a1:y") + sha256("1:b1:x"))
    )
    assert_rows(
        merkle.Manifest(warehouse).verify(docs).select("root", "verified"),
        [(root, True)] * 3,
    )
    with stopping_at("subroots"):
        merkle.build_manifest(docs.limit(1), warehouse, **options)
    with pytest.raises(FileNotFoundError):
        merkle.Manifest(warehouse)


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    manifest = merkle.build_manifest(table(spark, []))
    assert manifest.root() is None and collect_proofs(manifest) == []
    assert_rows(
        manifest.verify(table(spark, make_rows({"a": 1}))).select("verified"),
        [(False,)],
    )


def test_rejects_arity_below_two(spark):
    with pytest.raises(ValueError, match="two nodes"):
        merkle.build_manifest(table(spark, []), arity=1)


def test_diffs_releases_using_only_manifests(spark):
    def make_manifest(rows, fields=("doc_id", "source", "text")):
        return merkle.build_manifest(
            make_df(spark, "doc_id long, source string, text string", rows),
            fields=fields,
        )

    common_rows = [
        (1, "still", "one"),
        (2, "news", "two"),
        (None, "news", "no id"),
        (3, None, "twice"),
    ]
    old = make_manifest(
        [*common_rows, (4, "news", None), (5, "news", "moves"), (6, "", "goes")]
    )
    new = make_manifest(
        [
            *common_rows,
            (4, "news", ""),
            (5, "blog", "moves"),
            (7, "news", "comes"),
            (3, None, "twice"),
        ]
    )
    source_changes = [("news", 5, "removed"), ("blog", 5, "added")]
    other_changes = [
        (None, 3, "altered"),
        ("news", 4, "altered"),
        ("", 6, "removed"),
        ("news", 7, "added"),
    ]
    assert_rows(new.changes_since(old), source_changes + other_changes)
    assert_rows(new.changes_since(new), [])
    with pytest.raises(ValueError, match="different fields"):
        new.changes_since(make_manifest([], ["text"]))
