"""Forward-fill null values within each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestrata.operators.lookup import lookup_join
from carestrata.operators.shape import project

CHUNK_ROWS = 100_000


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    column: str,
    chunk_size: int = CHUNK_ROWS,
) -> DataFrame:
    """Fill nulls in `column` with the previous non-null value per key, ordered by the row number in `position_col`.

    Rows are chunked by position so that large keys are distributed across tasks. Only the last non-null value of each
    chunk is propagated to later chunks. `df` is read twice.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(position_col) / chunk_size))
    chunk_keys = [*keys, "_chunk"]
    last_values = chunked.groupBy(*chunk_keys).agg(
        F.max_by(column, F.when(F.isnotnull(column), F.col(position_col))).alias(
            "_last"
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = project(
        last_values,
        *chunk_keys,
        _carried=F.last("_last", ignorenulls=True).over(preceding_window),
    )

    fill_window = (
        Window.partitionBy(*chunk_keys)
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = chunked.withColumn(
        column, F.last(column, ignorenulls=True).over(fill_window)
    )
    filled = lookup_join(
        filled, carryover.filter("_carried IS NOT NULL"), chunk_keys, nulls_match=True
    )
    return filled.withColumn(column, F.coalesce(column, "_carried")).drop(
        "_chunk", "_carried"
    )
