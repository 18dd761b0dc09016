"""Array helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside lambdas, so an expression used there is otherwise
    re-evaluated for every element. Even a plain binary column is copied in full each time it is read.
    """
    return F.get(F.transform(F.array(value), func), 0)


def split_before(items: Column, is_block_start: Callable[[Column], Column]) -> Column:
    """Split an array before every item that satisfies `is_block_start`, in linear time.

    Returns `array<struct<start, items>>`, where `start` is the block's 1-based position in the input array.
    Items before the first match form their own block.
    """

    def build_blocks(array: Column) -> Column:
        starts = F.array_compact(
            F.transform(
                array, lambda item, i: F.when((i == 0) | is_block_start(item), i + 1)
            )
        )

        def build_block(all_starts: Column, start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(all_starts, i + 1), F.array_size(array) + 1)
            return F.struct(
                start.alias("start"), F.slice(array, start, end - start).alias("items")
            )

        return let(
            starts,
            lambda all_starts: F.transform(
                all_starts, lambda start, i: build_block(all_starts, start, i)
            ),
        )

    return let(items, build_blocks)
