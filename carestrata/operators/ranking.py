"""Select the top-ranked rows per key.

Spark plans a filter on `row_number` as a group limit that runs both before and after the shuffle. Each input
partition therefore sends at most `n` rows per key, and no task ever receives all the rows of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestrata.functions.text import ColumnOrName


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, sorted by `order_by` and ranked from 1 in `rank_col`. Null keys form a group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def keep_first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row when sorted by `order_by`."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the first `k` rows overall, ranked from 1. Only those rows go through the single-partition window."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )
