"""Memoization of column expressions that are expensive to build."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

T = TypeVar("T")


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize a column-building function per SparkContext. Its arguments must be hashable.

    Every expression node costs several JVM calls, and the feed readers are replanned for each table in a job and
    each micro-batch in a stream. Columns are immutable and hold no data, so they are safe to share.
    """
    cached_build = lru_cache(maxsize=1024)(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args):
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
