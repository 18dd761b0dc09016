"""Connected components of 64-bit fingerprints within a given Hamming distance, using pivot-based filtering.

A pivot table holds each fingerprint's distances to a fixed set of reference fingerprints. By the triangle inequality,
the difference between two fingerprints' distances to any pivot is a lower bound on their own distance (Micó, Oncina and
Vidal, 1994). A pair is pruned if any bound exceeds the radius, and only the remaining candidates are compared exactly.

A single table would still scan a fixed fraction of all pairs, so fingerprints are bucketed into *cells*, each with its
own table. With the bits split into blocks, two fingerprints within the radius differ in at most `radius` blocks. A cell
holds the fingerprints that match on one combination of all but `radius` blocks (Manku, Jain and Das Sarma, WWW 2007).
Bucketing only co-locates candidates and introduces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.llm.staging import releasing_shuffles, stage
from carestrata.operators.components import component_labels
from carestrata.operators.lookup import lookup_join, salted_lookup_join
from carestrata.operators.shape import project
from carestrata.session import shuffle_partitions

# Number of fingerprints compared at once. Larger cells are split into pages of about this size.
PAGE_SIZE = 1024
# The number of cells per fingerprint grows steeply with the radius.
MAX_RADIUS = 8

# Rows of a Walsh matrix. Any two differ in half their bits, so the pivot distances are uncorrelated.
PIVOTS = np.array(
    [sum((row & bit).bit_count() % 2 << bit for bit in range(64)) for row in range(32)],
    np.uint64,
)

# Upper bound on the average number of unrelated fingerprints that collide in a cell by chance.
_EXPECTED_RANDOM_NEIGHBOURS = 64


def build_cell_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return one bit mask per block combination, as signed longs. Larger inputs use more, smaller blocks."""
    num_blocks = radius + 1
    while num_fingerprints > _EXPECTED_RANDOM_NEIGHBOURS * 2 ** (
        64 * (num_blocks - radius) / num_blocks
    ):
        num_blocks += 1
    block_combinations = combinations(range(num_blocks), num_blocks - radius)
    masks = [
        sum(1 << bit for bit in range(64) if bit % num_blocks in blocks)
        for blocks in block_combinations
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_hamming_components(
    fingerprints: DataFrame, radius: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the `node` and component `label` of each `fingerprint` that has a neighbour within `radius`.

    The input must be materialized and deduplicated.

    A skewed cell, such as one with many near-duplicates, is first sorted and linked page by page. That usually merges
    most of it into one component, whose members need no further comparison with each other. Only the remaining rows
    are then compared with the whole cell, in tiles of two pages.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The distance must be from 0 to {MAX_RADIUS} bits.")
    spark = fingerprints.sparkSession
    masks = build_cell_masks(fingerprints.count(), radius)
    masked = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<long>")).alias("mask")
    )
    members = project(
        masked, "fingerprint", cell=F.xxhash64("mask", F.expr("fingerprint & mask"))
    )
    skewed_cells = stage(
        members.groupBy("cell")
        .count()
        .filter(F.col("count") > page_size)
        .select("cell")
    )
    with releasing_shuffles(spark):
        if skewed_cells.isEmpty():
            return component_labels(
                _link_within_cells(_repartition_by_cell(members), radius),
                "node",
                "root",
            )

        skewed_members = stage(
            lookup_join(members, skewed_cells, ["cell"], "left_semi")
        )
        range_partitioned = skewed_members.repartitionByRange(
            shuffle_partitions(spark), "cell", "fingerprint"
        )
        page = F.xxhash64("cell", F.floor(F.monotonically_increasing_id() / page_size))
        pages = range_partitioned.sortWithinPartitions(
            "cell", "fingerprint"
        ).withColumn("cell", page)
        non_skewed = _repartition_by_cell(
            lookup_join(members, skewed_cells, ["cell"], "left_anti")
        )
        labels = component_labels(
            _link_within_cells(non_skewed, radius).union(
                _link_within_cells(pages, radius)
            ),
            "node",
            "root",
        )
        extra_edges = stage(
            _link_within_cells(
                _repartition_by_cell(
                    _split_skewed_cells(skewed_members, labels, page_size)
                ),
                radius,
            )
        )
        return (
            labels
            if extra_edges.isEmpty()
            else component_labels(labels.union(extra_edges), "node", "label")
        )


def _repartition_by_cell(members: DataFrame) -> DataFrame:
    return members.repartition(
        shuffle_partitions(members.sparkSession), "cell"
    ).sortWithinPartitions("cell")


def _split_skewed_cells(
    skewed_members: DataFrame, labels: DataFrame, page_size: int
) -> DataFrame:
    """Split skewed cells into tiles that cover all pairs except those within a cell's largest component.

    The largest component gets negative page numbers, and all other members get non-negative ones.
    """
    labelled = lookup_join(skewed_members, labels, {"node": "fingerprint"})
    labelled = stage(labelled.withColumn("label", F.coalesce("label", "fingerprint")))
    page_counts = (
        labelled.groupBy("cell", "label")
        .count()
        .groupBy("cell")
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("largest"),
            F.ceil(F.max("count") / page_size).alias("settled"),
            F.ceil((F.sum("count") - F.max("count")) / page_size).alias("open"),
        )
    )
    joined = salted_lookup_join(
        labelled,
        page_counts.filter("open > 0"),
        ["cell"],
        "inner",
        spread_by=["fingerprint"],
    )
    is_largest = F.col("label") == F.col("largest")
    fingerprint_hash = F.xxhash64("fingerprint")
    page = F.when(is_largest, -1 - F.pmod(fingerprint_hash, "settled")).otherwise(
        F.pmod(fingerprint_hash, "open")
    )
    partner_pages = F.sequence(
        F.when(is_largest, 0).otherwise(-F.col("settled")), F.col("open") - 1
    )
    tile_id = F.xxhash64(
        "cell", F.least("page", "partner"), F.greatest("page", "partner")
    )
    paired = project(
        joined, "cell", "fingerprint", page=page, partner=F.explode(partner_pages)
    )
    return project(paired, "fingerprint", cell=tile_id)


def _link_within_cells(members: DataFrame, radius: int) -> DataFrame:
    """Return an edge from each `node` to its component's `root` within each cell. A cell's rows must be contiguous."""

    def link_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, fingerprints in _rebatch_by_cell(batches):
            roots = fingerprints[
                find_component_roots(cells, fingerprints.view(np.uint64), radius)
            ]
            yield pa.record_batch({"node": fingerprints, "root": roots}).filter(
                fingerprints != roots
            )

    return members.mapInArrow(link_cells, "node long, root long")


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield arrays of cells and fingerprints, buffering each batch's last cell in case it continues in the next."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        if (cell_ends := np.flatnonzero(buffer[0, 1:] != buffer[0, :-1])).size:
            complete_cells, buffer = np.hsplit(buffer, [cell_ends[-1] + 1])
            yield complete_cells
    if buffer.size:
        yield buffer


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return one row per fingerprint with its Hamming distance to each of `PIVOTS`."""
    return np.bitwise_count(fingerprints[:, None] ^ PIVOTS).view(np.int8)


def find_candidate_pairs(
    cells: np.ndarray, pivot_distances: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs in the same cell whose pivot distances all differ by at most `radius`.

    Rows are sorted by distance to the first pivot, so each is compared only with a short window of following rows.
    Each iteration pairs rows at a single offset, which keeps memory usage linear.
    """
    order = np.lexsort([pivot_distances[:, 0], cells])
    cells = cells[order]
    pivot_distances = pivot_distances[order]
    # Pack eight distances into each 64-bit word. The first word prunes most pairs.
    words = np.ascontiguousarray(pivot_distances.view(np.uint64).T)
    sort_keys = (
        np.cumsum(np.concatenate([[0], cells[1:] != cells[:-1]])) * 2 * 64
        + pivot_distances[:, 0]
    )
    window_sizes = np.searchsorted(sort_keys, sort_keys + radius, "right") - np.arange(
        len(sort_keys)
    )
    active_rows = np.arange(len(sort_keys))
    for offset in range(1, window_sizes.max()):
        left = active_rows = active_rows[window_sizes[active_rows] > offset]
        for word in words:
            diffs = np.abs(word[left].view(np.int8) - word[left + offset].view(np.int8))
            left = left[(diffs > radius).view(np.uint64) == 0]
        yield order[left], order[left + offset]


def find_component_roots(
    cells: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest row index in each row's component, using union-find on the verified pairs in its cell."""
    roots = np.arange(len(cells))
    for left, right in find_candidate_pairs(
        cells, compute_pivot_distances(fingerprints), radius
    ):
        is_match = np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius
        edges = np.stack([left[is_match], right[is_match]])
        while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
            np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
            while not np.array_equal(next_roots := roots[roots], roots):
                roots = next_roots
    return roots
