"""Find candidate pairs of signature trees: those whose sets share a rare shingle and may meet the similarity threshold.

A shingle found in exactly two trees yields its pair directly. Sites assembled from common paragraphs produce shingles
found in many trees, and enumerating all of those pairs would take quadratic space. Their sets are compared within tasks
instead, as bitmaps of a few bits per token, and a task only emits tree pairs whose sets pass the bitmap filter.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.llm.batches import (
    lengths_to_offsets,
    chunk_by_weight,
    from_bytes,
    concat_ranges,
)
from carestrata.llm.signature_trees import reaches
from carestrata.llm.staging import stage
from carestrata.operators.lookup import lookup_join
from carestrata.operators.ranking import keep_first_per_key
from carestrata.operators.shape import project

# Sets that share a shingle are hashed into groups of about this many tokens, and each task compares two groups.
GROUP_TOKENS = 1 << 20

_MIN_TOKENS = 256
_WORDS_PER_CHUNK = 1 << 20


def find_candidate_tree_pairs(
    members: DataFrame, threshold: Fraction, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Return candidate (`left_tree`, `right_tree`) pairs, possibly with duplicates.

    `members` should be materialized, with each set's rare shingles in the `keys` column.
    """
    weight = F.greatest("size", F.lit(_MIN_TOKENS))
    postings = project(
        members, "set", "tree", weight=weight, key=F.explode(F.array_distinct("keys"))
    )
    tree_stats = postings.groupBy("key", "tree").agg(
        F.expr("sum(weight) weight"), F.expr("bit_xor(xxhash64(set)) sets")
    )
    key_stats = tree_stats.groupBy("key").agg(
        F.count("*").alias("trees"),
        F.min("tree").alias("left_tree"),
        F.max("tree").alias("right_tree"),
        F.bit_xor("sets").alias("sets"),
        F.max(F.struct("weight", "tree"))["tree"].alias("largest"),
        F.ceil(F.max("weight") / group_tokens).alias("largest_groups"),
        F.ceil((F.sum("weight") - F.max("weight")) / group_tokens).alias(
            "other_groups"
        ),
    )
    # Shingles from the same passage usually occur in the same sets, so deduplicate them to one representative key.
    key_stats = stage(
        keep_first_per_key(
            key_stats.filter("trees > 1"), ["sets", "left_tree", "right_tree"], ["key"]
        )
    )
    direct_pairs = key_stats.filter("trees = 2").select("left_tree", "right_tree")
    hot_keys = key_stats.filter("trees > 2")
    if hot_keys.isEmpty():
        return direct_pairs

    # Groups from a key's largest tree get negative IDs and do not need to be compared with each other.
    is_largest = F.col("tree") == F.col("largest")
    set_hash = F.xxhash64("set")
    group_id = F.when(is_largest, -1 - F.pmod(set_hash, "largest_groups")).otherwise(
        F.pmod(set_hash, "other_groups")
    )
    partner_ids = F.sequence(
        F.when(is_largest, 0).otherwise(-F.col("largest_groups")),
        F.col("other_groups") - 1,
    )
    assignments = project(
        lookup_join(postings, hot_keys, ["key"], "inner"),
        "set",
        "key",
        group=group_id,
        partner=F.explode(partner_ids),
    )
    tile_id = F.xxhash64(
        "key", F.least("group", "partner"), F.greatest("group", "partner")
    )
    tiled_members = members.join(
        assignments.groupBy("set").agg(F.collect_list(tile_id).alias("tiles")), "set"
    )
    signatures = project(
        tiled_members,
        "tree",
        "size",
        "n_shared",
        "tiles",
        bitmap=F.arrow_udf(_build_bitmap_signatures, "binary")("shared"),
    )
    tiles = signatures.withColumn("tiles", F.explode("tiles")).groupBy("tiles")
    return direct_pairs.union(
        tiles.applyInArrow(
            lambda tile: _filter_pairs_by_bitmap(tile, threshold),
            "left_tree long, right_tree long",
        )
    )


def _build_bitmap_signatures(sets: pa.Array) -> pa.Array:
    """Build a bitmap signature for each set, using two to four bits per token.

    Widths are powers of two, so a bitmap can be folded to any smaller width.
    """

    def build_bitmap(tokens: np.ndarray) -> bytes:
        bits = np.zeros(max(64, 2 << len(tokens).bit_length()), bool)
        bits[tokens % len(bits)] = True
        return np.packbits(bits).tobytes()

    return pa.array(
        [build_bitmap(tokens.values.to_numpy()) for tokens in sets], pa.binary()
    )


def _filter_pairs_by_bitmap(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the tree pairs in `tile` whose sets may meet the similarity threshold.

    Each bit that differs between two bitmaps implies a token outside the sets' intersection, which gives an upper
    bound on their overlap.
    """
    trees, sizes, n_shared = (
        tile[name].to_numpy() for name in ("tree", "size", "n_shared")
    )
    words, offsets = from_bytes(tile["bitmap"], "<u8")
    widths = np.diff(offsets)
    pairs = [np.empty((2, 0), np.int64)]
    unique_trees, counts = np.unique(trees, return_counts=True)
    for width in np.unique(widths):
        max_overlap = n_shared[widths == width].max()
        sets = np.flatnonzero(
            (widths >= width)
            & (sizes * threshold.numerator <= max_overlap * threshold.denominator)
        )
        blocks = words[concat_ranges(offsets[sets], widths[sets])].reshape(-1, width)
        folded = np.bitwise_or.reduceat(
            blocks, lengths_to_offsets(widths[sets] // width)[:-1]
        )
        # Every cross-tree pair includes a set outside the largest tree, so only those sets are used as probes.
        probes = np.flatnonzero(trees[sets] != unique_trees[counts.argmax()])
        for chunk in chunk_by_weight(
            np.full(len(probes), folded.size), _WORDS_PER_CHUNK
        ):
            left = sets[probes[chunk], None]
            hamming_distance = np.bitwise_count(
                folded[probes[chunk], None] ^ folded
            ).sum(axis=2, dtype=np.int64)
            overlap_bound = np.minimum(
                (n_shared[left] + n_shared[sets] - hamming_distance) // 2,
                np.minimum(n_shared[left], n_shared[sets]),
            )
            should_compare = (np.minimum(widths[left], widths[sets]) == width) & (
                trees[left] != trees[sets]
            )
            i, j = np.nonzero(
                should_compare
                & reaches(overlap_bound, sizes[left], sizes[sets], threshold)
            )
            pairs.append(
                np.unique(np.sort([trees[left[i, 0]], trees[sets[j]]], axis=0), axis=1)
            )
    return pa.table(list(np.hstack(pairs)), ["left_tree", "right_tree"])
