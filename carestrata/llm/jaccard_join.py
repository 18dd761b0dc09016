"""Exact Jaccard similarity self-join on word shingles, using dual traversal of signature trees.

A single tree over the corpus would prune nothing, because the OR of unrelated bitmaps is all ones, so the corpus is
partitioned into a forest. Identical sets are deduplicated. Each set is assigned to the tree of the most central set it
shares a rare shingle with, which groups near-duplicates and templated pages under selective signatures. Each tree is
traversed against itself and its neighbours (see `root_pairs`); only trees that share a rare shingle can contain a
similar pair (see `shingles`).

Words are split on ASCII whitespace, with A-Z lowercased. A text's set is its distinct shingles of `width` words,
compared by 64-bit hash. A shorter text is a single shingle. A text that is null or has no words matches nothing.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.llm.documents import drop_documents_and_deduplicate
from carestrata.llm.root_pairs import find_candidate_tree_pairs
from carestrata.llm.shingles import build_reduced_sets
from carestrata.llm.signature_trees import (
    MAX_SETS_PER_PAGE,
    build_pages,
    page_fill_fraction,
    reaches,
    find_similar_sets,
)
from carestrata.llm.staging import large_rows, releasing_shuffles, stage, stage_result
from carestrata.operators.components import component_labels
from carestrata.operators.lookup import lookup_join, salted_lookup_join
from carestrata.operators.shape import project

SHINGLE_WORDS = 5
THRESHOLD = 0.8


def find_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    page_sets: int = MAX_SETS_PER_PAGE,
) -> DataFrame:
    """Return `doc`, `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Two documents are connected if their similarity is at least `threshold`. `component_id` is the smallest ID in the
    connected component, and that document is `kept`; null IDs sort last, and `doc` breaks ties. Duplicate rows get the
    same result. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    `page_sets` only controls the size of each unit of work.
    """
    doc_sets, distinct_sets, edges = _similarity_join(
        docs, width, threshold, page_sets, spanning=True
    )
    with releasing_shuffles(docs.sparkSession):
        labels = component_labels(edges, "left", "right")
    labelled = lookup_join(distinct_sets, labels, {"node": "set"}).withColumn(
        "label", F.coalesce("label", "set")
    )
    representatives = labelled.groupBy("label").agg(F.min("first").alias("leader"))
    representative_by_digest = lookup_join(
        labelled.select("digest", "label"), representatives, ["label"], "inner"
    )
    canonical_doc = F.coalesce("leader.doc", "doc")
    return project(
        salted_lookup_join(
            doc_sets, representative_by_digest, ["digest"], spread_by=["row"]
        ),
        "doc",
        doc_id="doc.doc_id",
        n_shingles="size",
        component_id=canonical_doc["doc_id"],
        kept=F.col("doc") == canonical_doc,
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Deduplicate `docs` to the one row per component selected by `find_near_duplicates`, preserving all columns."""
    duplicates = stage_result(
        docs.sparkSession,
        lambda: find_near_duplicates(docs, width, threshold).filter("NOT kept"),
    )
    return drop_documents_and_deduplicate(docs, duplicates)


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    page_sets: int = MAX_SETS_PER_PAGE,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar set pairs (`left_id`, `right_id`, `jaccard`), and each row's `doc_id` and `class_id`.

    Documents with the same non-empty set form an equivalence class, identified by its smallest ID, and pairs are
    between distinct classes. A cluster of near-duplicates has a quadratic number of pairs; `find_near_duplicates`
    groups them without enumerating every pair.
    """
    doc_sets, distinct_sets, edges = _similarity_join(
        docs, width, threshold, page_sets, spanning=False
    )
    classes = project(
        distinct_sets, "set", "digest", "size", class_id="first.doc.doc_id"
    )
    for side in ("left", "right"):
        endpoints = project(
            classes, "set", **{f"{side}_id": "class_id", f"{side}_size": "size"}
        )
        edges = lookup_join(edges, endpoints, {"set": side}, "inner")
    pairs = project(
        edges,
        left_id=F.least("left_id", "right_id"),
        right_id=F.greatest("left_id", "right_id"),
        jaccard=F.expr("overlap / (left_size + right_size - overlap)"),
    )
    members = salted_lookup_join(
        doc_sets, classes.select("digest", "class_id"), ["digest"], spread_by=["row"]
    )
    return pairs, project(
        members, doc_id="doc.doc_id", class_id=F.coalesce("class_id", "doc.doc_id")
    )


def _similarity_join(
    docs: DataFrame, width: int, threshold: float, page_sets: int, spanning: bool
) -> tuple[DataFrame, ...]:
    """Return all rows with their shingle sets, the distinct candidate sets, and the edges between similar sets."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Needs shingles of at least one word, and a threshold above 0 and at most 1."
        )
    with large_rows(docs.sparkSession):
        return _staged_similarity_join(
            docs,
            width,
            Fraction(threshold).limit_denominator(10**9),
            page_sets,
            spanning,
        )


def _staged_similarity_join(
    docs: DataFrame, width: int, threshold: Fraction, page_sets: int, spanning: bool
) -> tuple[DataFrame, ...]:
    doc_sets = stage(
        build_reduced_sets(docs, width, threshold).withColumn(
            "n_shared", F.size("shared").cast("long")
        )
    )
    candidates = doc_sets.filter("n_shared > 0")
    sets = stage(
        candidates.groupBy("digest").agg(
            F.min("row").alias("set"),
            F.min(F.struct(F.isnull("doc.doc_id").alias("lacks_id"), "doc")).alias(
                "first"
            ),
            *(
                F.first(name).alias(name)
                for name in ("size", "n_shared", "centrality", "rare")
            ),
        )
    )
    members = stage(
        _build_tree_members(sets).join(project(candidates, "shared", set="row"), "set")
    )
    pages = build_pages(
        _with_anchor_flags(members, threshold, page_sets),
        members.select("set", "shared"),
        page_sets,
    )
    return (
        doc_sets,
        sets,
        stage(
            find_similar_sets(
                pages,
                find_candidate_tree_pairs(members, threshold),
                threshold,
                spanning,
            )
        ),
    )


def _build_tree_members(sets: DataFrame) -> DataFrame:
    """Assign a `tree` to each set that shares a rare shingle with another set, and collect those shingles as `keys`."""
    postings = sets.select(
        "set", "size", "n_shared", "centrality", F.explode("rare").alias("key")
    )
    pivots = postings.groupBy("key").agg(
        F.max(F.struct("centrality", "set")).alias("pivot"), F.count("*").alias("n")
    )
    pivots_by_set = lookup_join(
        postings, pivots.filter("n > 1"), ["key"], "inner"
    ).groupBy("set", "size", "n_shared")
    return pivots_by_set.agg(
        F.max("pivot")["set"].alias("tree"), F.collect_list("key").alias("keys")
    )


def _with_anchor_flags(
    members: DataFrame, threshold: Fraction, page_sets: int
) -> DataFrame:
    """Flag members of multi-page trees that are similar to the pivot. This only affects ordering and adds no edges."""
    large_trees = (
        members.groupBy("tree")
        .agg(F.sum(page_fill_fraction(page_sets)).alias("pages"))
        .filter("pages > 1")
    )
    large_trees = stage(large_trees.select("tree"))
    pivots = project(
        members, tree="set", pivot_size="size", pivot_shared="shared"
    ).join(large_trees, "tree")
    with_pivot = lookup_join(
        lookup_join(members, large_trees, ["tree"], "left_semi"),
        pivots,
        ["tree"],
        "inner",
    )
    overlap = F.size(F.array_intersect("shared", "pivot_shared")).cast("long")
    anchors = project(
        with_pivot,
        "set",
        anchored=reaches(overlap, F.col("size"), F.col("pivot_size"), threshold),
    )
    return stage(
        members.select("set", "tree", "size", "n_shared")
        .join(anchors, "set", "left")
        .fillna(False)
    )
