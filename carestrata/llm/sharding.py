"""Hilbert curve sharding, which lets readers skip files when filtering on any of several columns.

Each dimension is bucketed into cells of roughly equal row counts. Rows are sorted by the Hilbert index of their cells
and split into contiguous shards. Consecutive indices are always neighbouring cells, so a shard covers a narrow range of
every dimension. Shard boundaries are based on row position, so a heavily skewed value simply spans more shards.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.llm.staging import stage, with_cumulative_offset
from carestrata.operators.shape import project

DIMENSIONS = ("lang", "source", "n_chars")
CELL_BITS = 8


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    bits: int = CELL_BITS,
    staged: bool = False,
) -> DataFrame:
    """Add or replace `curve_index`, `shard` (zero-based) and `slot` (zero-based row number within the shard).

    Shard sizes differ by at most one row; with fewer rows than shards, some are empty. A dimension is a column of any
    orderable type, bucketed into `2**bits` cells with nulls first. Rows within a cell are ordered by their dimensions
    and then by `doc_id`, nulls first, and ties get adjacent positions. Text and other columns are passed through
    unchanged. Empty input returns no rows.

    Range partitioning scans its input twice. With `staged`, the rows and their curve indices are materialized first to
    avoid recomputing them. This is worthwhile for narrow rows, but not for rows that include the document text.
    """
    if num_shards < 1 or bits > 16 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "Needs at least one shard, at most 16 bits per dimension and 1 to 63 bits in all."
        )

    @F.arrow_udf("long")
    def curve_index(*cells: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([cell.to_numpy() for cell in cells], bits))

    bounds = {
        f"bounds_{n}": _compute_cell_bounds(docs, dimension, bits)
        for n, dimension in enumerate(dimensions)
    }
    cells = [
        _cell(F.col("row")[dimension], F.col(name), bits)
        for dimension, name in zip(dimensions, bounds)
    ]
    rows = project(docs, row=F.struct("*"), **bounds)
    # Use the input partition id as the final tiebreaker so that even duplicate rows can be split across partitions.
    rows = project(
        rows, "row", curve_index=curve_index(*cells), origin=F.spark_partition_id()
    )
    rows = stage(rows) if staged else rows
    sort_keys = [
        "curve_index",
        *(F.col("row")[name] for name in (*dimensions, "doc_id")),
        "origin",
    ]
    ranked = with_cumulative_offset(rows, sort_keys, F.lit(1)).withColumn(
        "shard", F.expr(f"int(offset * {num_shards} div total)")
    )
    slot = F.expr(f"offset - (shard * total + {num_shards - 1}) div {num_shards}")
    passthrough_cols = [
        name
        for name in docs.columns
        if name.lower() not in ("curve_index", "shard", "slot")
    ]
    return ranked.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        "curve_index",
        "shard",
        slot.alias("slot"),
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet under `path/shard=N`.

    `path` must not already exist. Each file covers a contiguous range of the curve.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def compute_shard_ranges(
    sharded_docs: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return each shard's `n_rows` and per-dimension `min` and `max`, which readers use to prune shards."""
    ranges = (
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    )
    return sharded_docs.groupBy("shard").agg(F.count("*").alias("n_rows"), *ranges)


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point, given one array per axis (Skilling, AIP Conf. Proc. 707, 2004)."""
    axes = [axis.astype(np.int64) for axis in cells]
    for bit in range(bits - 1, 0, -1):
        lower_bits = (1 << bit) - 1
        for axis in axes:
            is_bit_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & lower_bits)
            axes[0] ^= np.where(is_bit_set, lower_bits, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _compute_cell_bounds(docs: DataFrame, dimension: str, bits: int) -> Column:
    """Return a sorted array of the non-empty cells (at most `2**bits`), each with its minimum value.

    Each value is assigned to the cell containing its middle row, based on exact counts over all rows.
    """
    value_offsets = with_cumulative_offset(
        docs.groupBy(F.col(dimension).alias("value")).count(), ["value"], F.col("count")
    )
    cell = F.expr(f"(offset + count div 2) * {1 << bits} div total").alias("cell")
    lower_bounds = (
        value_offsets.filter("value IS NOT NULL")
        .groupBy(cell)
        .agg(F.min("value").alias("value"))
    )
    return stage(
        project(
            lower_bounds, bounds=F.sort_array(F.collect_list(F.struct("cell", "value")))
        )
    ).scalar()


def _cell(value: Column, bounds: Column, bits: int) -> Column:
    """Binary search for the last cell whose lower bound is at most `value`. Nulls map to cell 0."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step)["value"] <= value, index + step
        ).otherwise(index)

    steps = F.lit([1 << bit for bit in range(bits, -1, -1)])
    return F.coalesce(
        F.get(bounds, F.aggregate(steps, F.lit(-1), advance))["cell"], F.lit(0)
    )
