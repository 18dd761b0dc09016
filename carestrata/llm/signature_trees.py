"""Signature trees and dual-tree traversal for set similarity joins.

Each node stores the bitwise OR of its descendants' token bitmaps and their min and max set sizes. The bits shared by
two nodes give an upper bound on the overlap between any two of their sets, so a node pair that cannot reach the
similarity threshold is pruned along with all of its descendant pairs.

As in an on-disk index, trees are stored in pages of bounded size. Levels above the pages are DataFrames, traversed
with joins. Levels within a page are arrays, traversed in the task that processes the page pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.llm.batches import (
    to_list_array,
    chunk_by_weight,
    offsets_to_parent_indices,
)
from carestrata.llm.staging import stage, with_cumulative_offset
from carestrata.operators.lookup import lookup_join, salted_lookup_join
from carestrata.operators.shape import project

MAX_SETS_PER_PAGE = 256

# A page holds `MAX_SETS_PER_PAGE` sets of up to this many tokens, or fewer sets if they are larger.
_MIN_SET_WEIGHT = 1024
_FAN_OUT = 4
_BITMAP_WORDS = 128
_WORDS_PER_BATCH = 1 << 20

Numbers = TypeVar("Numbers", np.ndarray, Column)


class _Page(NamedTuple):
    ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    owners: np.ndarray


def build_pages(
    members: DataFrame, sets: DataFrame, page_sets: int = MAX_SETS_PER_PAGE
) -> DataFrame:
    """Split each tree into pages, numbered from 0 in `node`, and compute each page's signature.

    `members` has the columns `set`, `tree`, `size`, `n_shared` and `anchored`; `sets` has the `shared` tokens of each
    `set`. A tree is identified by its pivot set, and a member is anchored if it is known to be similar to the pivot.
    The pivot sorts first, followed by anchored and then unanchored members, each ordered by size.
    """
    sort_keys = [F.col("set") != F.col("tree"), ~F.col("anchored"), "size", "set"]
    with_offsets = with_cumulative_offset(
        members, sort_keys, _set_weight(), per=["tree"]
    )
    page_id = F.expr(f"offset div {page_sets * _MIN_SET_WEIGHT}").alias("node")
    pages = (
        with_offsets.join(sets, "set")
        .groupBy("tree", page_id)
        .agg(
            F.min("size").alias("least"),
            F.max("size").alias("most"),
            F.max("n_shared").alias("n_shared"),
            F.min("anchored").alias("anchored"),
            F.sort_array(F.collect_list(F.struct("size", "set", "shared"))).alias(
                "sets"
            ),
        )
    )
    signature = F.arrow_udf(
        _compute_page_signatures, "bitmap array<long>, clashes long"
    )("sets")
    return stage(
        pages.withColumn("signature", signature).select(*pages.columns, "signature.*")
    )


def page_fill_fraction(page_sets: int = MAX_SETS_PER_PAGE) -> Column:
    """Return the fraction of a page occupied by a set of `n_shared` tokens."""
    return _set_weight() / (page_sets * _MIN_SET_WEIGHT)


def _set_weight() -> Column:
    return F.greatest("n_shared", F.lit(_MIN_SET_WEIGHT))


def find_similar_sets(
    pages: DataFrame,
    root_pairs: DataFrame,
    threshold: Fraction,
    connectivity_only: bool,
) -> DataFrame:
    """Return similar sets (`left`, `right`, `overlap`) within each tree and across each `left_tree`/`right_tree` pair.

    With `connectivity_only`, the result preserves only the connected components, and overlaps are null. A tree's
    anchored sets are connected through its pivot and need no pairwise comparison, so a large cluster of near
    duplicates takes linear time.
    """
    pairs = stage(
        find_candidate_page_pairs(pages, root_pairs, threshold, connectivity_only)
    )
    left_sets, right_sets = (
        project(pages, "tree", "node", **{side: "sets"}) for side in ("left", "right")
    )
    salt_cols = pairs.columns
    with_left = stage(
        salted_lookup_join(
            pairs,
            left_sets,
            {"tree": "left_tree", "node": "left_node"},
            "inner",
            salt_cols,
        )
    )
    cross_page = salted_lookup_join(
        with_left,
        right_sets,
        {"tree": "right_tree", "node": "right_node"},
        "inner",
        salt_cols,
    )
    same_page = project(
        pages.filter(F.size("sets") > 1), left="sets", right=F.slice("sets", 1, 0)
    )

    def join_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                edges = _find_similar_pairs_in_pages(
                    _page_from_arrow(left),
                    _page_from_arrow(right) if len(right) else None,
                    threshold,
                )
                if len(edges[0]):
                    yield pa.record_batch(
                        _to_star_edges(*edges[:2]) if connectivity_only else edges,
                        ["left", "right", "overlap"],
                    )

    return same_page.union(cross_page.select("left", "right")).mapInArrow(
        join_pages, "left long, right long, overlap long"
    )


def reaches(
    overlap: Numbers, left_size: Numbers, right_size: Numbers, threshold: Fraction
) -> Numbers:
    """Return whether the Jaccard similarity meets the threshold, using exact integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (left_size + right_size - overlap) * threshold.numerator
    )


def _may_reach_threshold(
    max_overlap: Numbers,
    left: tuple[Numbers, Numbers],
    right: tuple[Numbers, Numbers],
    threshold: Fraction,
) -> Numbers:
    """Return whether two nodes, given as (min, max) set sizes, may contain a pair that meets the threshold."""
    (left_min, left_max), (right_min, right_max) = left, right
    return (
        (left_max * threshold.denominator >= right_min * threshold.numerator)
        & (right_max * threshold.denominator >= left_min * threshold.numerator)
        & reaches(max_overlap, left_min, right_min, threshold)
    )


def find_candidate_page_pairs(
    pages: DataFrame,
    root_pairs: DataFrame,
    threshold: Fraction,
    connectivity_only: bool,
) -> DataFrame:
    """Traverse down from the root pairs to find pairs of distinct pages that may contain similar sets."""
    levels = [pages.drop("sets")]
    max_page_id = pages.agg(F.max("node")).first()[0] or 0
    while _FAN_OUT ** (len(levels) - 1) <= max_page_id:
        levels.append(_build_parent_nodes(levels[-1]))

    left, right = F.col("left"), F.col("right")
    common_bit_counts = F.zip_with(
        left["bitmap"], right["bitmap"], lambda x, y: F.bit_count(x.bitwiseAND(y))
    )
    bitmap_bound = F.aggregate(
        common_bit_counts,
        F.least(left["clashes"], right["clashes"]),
        lambda acc, x: acc + x,
    )
    max_overlap = F.least(bitmap_bound, left["n_shared"], right["n_shared"])
    same_tree_filter = left["node"] <= right["node"]
    if connectivity_only:
        same_tree_filter &= (left["node"] == 0) | ~(
            left["anchored"] & right["anchored"]
        )
    is_candidate = (
        (left["tree"] != right["tree"]) | same_tree_filter
    ) & _may_reach_threshold(
        max_overlap,
        (left["least"], left["most"]),
        (right["least"], right["most"]),
        threshold,
    )

    self_pairs = project(pages.filter("node > 0"), left_tree="tree", right_tree="tree")
    pairs = (
        root_pairs.union(self_pairs)
        .distinct()
        .withColumns({"left_node": _first(), "right_node": _first()})
    )
    for nodes in reversed(levels):
        for side in ("left", "right"):
            children = project(
                nodes, "tree", parent=_parent_node_id(), **{side: F.struct("*")}
            )
            pairs = lookup_join(
                pairs,
                children,
                {"tree": f"{side}_tree", "parent": f"{side}_node"},
                "inner",
            )
        pair_keys = {
            f"{side}_{name}": f"{side}.{name}"
            for side in ("left", "right")
            for name in ("tree", "node")
        }
        pairs = project(pairs.filter(is_candidate), **pair_keys)
    return pairs.filter("left_tree != right_tree OR left_node != right_node")


def _first() -> Column:
    return F.lit(0).cast("long")


def _parent_node_id() -> Column:
    return F.expr(f"node div {_FAN_OUT}")


def _build_parent_nodes(nodes: DataFrame) -> DataFrame:
    def union_bitmaps(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda x, y: x.bitwiseOR(y))

    empty_bitmap = F.array_repeat(F.lit(0).cast("long"), _BITMAP_WORDS)
    return nodes.groupBy("tree", _parent_node_id().alias("node")).agg(
        *(F.min(name).alias(name) for name in ("least", "anchored")),
        *(F.max(name).alias(name) for name in ("most", "n_shared", "clashes")),
        F.aggregate(F.collect_list("bitmap"), empty_bitmap, union_bitmaps).alias(
            "bitmap"
        ),
    )


def _page_from_arrow(sets: pa.ListScalar) -> _Page:
    sizes, ids, shared = sets.values.flatten()
    return _Page(
        ids.to_numpy(),
        sizes.to_numpy(),
        shared.flatten().to_numpy(),
        offsets_to_parent_indices(shared.offsets.to_numpy()),
    )


def _build_bitmaps(
    set_indices: np.ndarray, bit_indices: np.ndarray, n_sets: int, n_words: int
) -> np.ndarray:
    bitmaps = np.zeros(n_sets * n_words, np.uint64)
    np.bitwise_or.at(
        bitmaps,
        set_indices * n_words + (bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    return bitmaps.reshape(n_sets, n_words)


def _compute_page_signatures(pages: pa.Array) -> pa.Array:
    """Compute each page's hashed token `bitmap` and `clashes`, the maximum number of hash collisions in any one set."""
    words = np.zeros((len(pages), _BITMAP_WORDS), np.uint64)
    max_collisions = np.zeros(len(pages), np.int64)
    for i, page in enumerate(map(_page_from_arrow, pages)):
        bitmaps = _build_bitmaps(
            page.owners,
            page.tokens % (64 * _BITMAP_WORDS),
            len(page.ids),
            _BITMAP_WORDS,
        )
        words[i] = np.bitwise_or.reduce(bitmaps)
        max_collisions[i] = (np.bincount(page.owners) - _bit_counts(bitmaps)).max()
    bitmap = to_list_array(
        words.ravel().view(np.int64), np.arange(len(pages) + 1) * _BITMAP_WORDS
    )
    return pa.StructArray.from_arrays([bitmap, max_collisions], ["bitmap", "clashes"])


def _bit_counts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _build_page_levels(
    page: _Page, tokens: np.ndarray, max_sets: int
) -> list[tuple[np.ndarray, ...]]:
    """Build a tree over up to `max_sets` sets and return each level's (bitmaps, min sizes, max sizes), root first."""
    bit_indices = np.searchsorted(tokens, page.tokens)
    is_known = tokens.take(bit_indices, mode="clip") == page.tokens
    levels = [
        (
            _build_bitmaps(
                page.owners[is_known],
                bit_indices[is_known],
                len(page.ids),
                len(tokens) // 64 + 1,
            ),
            page.sizes,
            page.sizes,
        )
    ]
    while _FAN_OUT ** (len(levels) - 1) < max_sets:
        starts = np.arange(0, len(levels[-1][0]), _FAN_OUT)
        reductions = zip((np.bitwise_or, np.minimum, np.maximum), levels[-1])
        levels.append(
            tuple(ufunc.reduceat(values, starts) for ufunc, values in reductions)
        )
    return levels[::-1]


def _find_similar_pairs_in_pages(
    left: _Page, right: _Page | None, threshold: Fraction
) -> list[np.ndarray]:
    """Return the ids and overlaps of similar sets across two pages, or within `left` if `right` is None.

    Every token that can contribute to an overlap gets its own bit, so the bound is exact at the leaf level.
    """
    tokens, counts = np.unique(left.tokens, return_counts=True)
    if is_self_join := right is None:
        right, tokens = left, tokens[counts > 1]
    else:
        tokens = np.intersect1d(
            tokens, np.unique_counts(right.tokens).values, assume_unique=True
        )
    if not len(tokens):
        return [np.empty(0, np.int64)] * 3

    max_sets = max(len(left.ids), len(right.ids))
    levels = zip(
        _build_page_levels(left, tokens, max_sets),
        _build_page_levels(right, tokens, max_sets),
    )
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    i = j = np.zeros(1, np.int64)
    for (left_bitmaps, left_min, left_max), (
        right_bitmaps,
        right_min,
        right_max,
    ) in levels:
        i = (_FAN_OUT * i[:, None] + left_child).ravel()
        j = (_FAN_OUT * j[:, None] + right_child).ravel()
        is_valid = (
            (i < len(left_bitmaps))
            & (j < len(right_bitmaps))
            & ((i <= j) | (not is_self_join))
        )
        i, j = i[is_valid], j[is_valid]
        overlap = np.empty(len(i), np.int64)
        for chunk in chunk_by_weight(
            np.full(len(i), left_bitmaps.shape[1]), _WORDS_PER_BATCH
        ):
            overlap[chunk] = _bit_counts(
                left_bitmaps[i[chunk]] & right_bitmaps[j[chunk]]
            )
        is_candidate = _may_reach_threshold(
            overlap, (left_min[i], left_max[i]), (right_min[j], right_max[j]), threshold
        )
        i = i[is_candidate]
        j = j[is_candidate]
        overlap = overlap[is_candidate]
    is_distinct = left.ids[i] != right.ids[j]
    return [left.ids[i][is_distinct], right.ids[j][is_distinct], overlap[is_distinct]]


def _to_star_edges(left: np.ndarray, right: np.ndarray) -> list:
    """Reduce each connected component to a star, with one edge from its minimum set id to each other set."""
    ids, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    labels = np.arange(len(ids))
    while (labels[endpoints[0]] != labels[endpoints[1]]).any():
        np.minimum.at(
            labels, endpoints.ravel(), np.tile(labels[endpoints].min(axis=0), 2)
        )
        labels = labels[labels]
    non_roots = np.flatnonzero(labels != np.arange(len(ids)))
    return [
        ids[labels[non_roots]],
        ids[non_roots],
        pa.nulls(len(non_roots), pa.int64()),
    ]
