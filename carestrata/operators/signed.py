"""Represent table deltas as signed rows: positive for inserts, negative for deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGN = "sign"


def with_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumn(SIGN, F.lit(sign).cast("long"))


def negate_counts(df: DataFrame, counts: Sequence[str] = (SIGN,)) -> DataFrame:
    return df.withColumns({name: F.negative(name) for name in counts})


def consolidate_counts(df: DataFrame, counts: Sequence[str] = (SIGN,)) -> DataFrame:
    """Sum the `counts` columns, grouping by all other columns, and drop rows whose sums are all zero."""
    group_cols = [name for name in df.columns if name not in counts]
    sums = df.groupBy(*group_cols).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in counts)
    )
    return sums.filter(" OR ".join(f"{name} != 0" for name in counts)).select(
        *df.columns
    )


def compute_delta(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return the minimal signed delta that transforms `old` into `new`."""
    return consolidate_counts(with_sign(new, 1).unionByName(with_sign(old, -1)))
