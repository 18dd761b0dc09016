"""Skew-tolerant equi-joins that distribute hot keys across tasks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.functions.text import ColumnOrName, as_column
from carestrata.session import shuffle_partitions

Keys = Sequence[str] | Mapping[str, ColumnOrName]

# Hot keys are divided into splits, sized so that this many fill an average shuffle partition.
SPLITS_PER_PARTITION = 4


def _key_expressions(on: Keys) -> dict[str, ColumnOrName]:
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df`, which may be heavily skewed, to a lookup table with few rows per key.

    `on` lists shared column names, or maps each key column of `lookup_df` to an expression over `df` of the same
    type. The result has the columns of `df` and the non-key columns of `lookup_df`.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. A table that was just
    grouped or deduplicated on the join key does not: its partitioning is reused, so a single task processes the hot
    key. Adding a hash of the key to the join condition forces a separate shuffle on that side and provides a short,
    evenly distributed sort prefix. No broadcast hint is set; Spark broadcasts a side if its measured size is small.
    """
    keys = _key_expressions(on)
    key_aliases = {name: f"_key_{name}" for name in keys}
    conditions = [F.xxhash64(*keys.values()) == F.xxhash64(*key_aliases.values())]
    for name, left_key in keys.items():
        right_key = key_aliases[name]
        conditions.append(
            F.equal_null(left_key, right_key)
            if nulls_match
            else as_column(left_key) == F.col(right_key)
        )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str = "left",
    spread_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Run `lookup_join` with hot keys salted by row count. Materialize `df` first, as its rows and keys are counted.

    Adaptive query execution detects skew by compressed size, so it can miss near-identical rows that compress well.
    Here, each key larger than one split gets one salt per split, and its rows in `lookup_df` are replicated for each
    salt. A row's salt is derived from its input partition and its `spread_by` columns.

    The input totals `SPLITS_PER_PARTITION` splits per shuffle partition, which limits the number of hot keys.
    This bounds the size of the broadcast table of salt counts.
    """
    keys = _key_expressions(on)
    key_counts = df.groupBy(F.xxhash64(*keys.values()).alias("_hot_key")).count()
    num_splits = SPLITS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    split_size = df.count() // num_splits + 1
    hot_keys = key_counts.select(
        "_hot_key", F.ceil(F.col("count") / split_size).alias("_salts")
    ).filter("_salts > 1")

    def with_salt_count(side: DataFrame, key_cols: Iterable[ColumnOrName]) -> DataFrame:
        return side.join(
            F.broadcast(hot_keys), F.xxhash64(*key_cols) == F.col("_hot_key"), "left"
        ).drop("_hot_key")

    num_salts = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(
        F.xxhash64(F.lit(0), *spread_by) % num_salts + F.spark_partition_id(), num_salts
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted = (
        with_salt_count(df, keys.values()).withColumn("_salt", row_salt).drop("_salts")
    )
    replicated = (
        with_salt_count(lookup_df, keys).withColumn("_salt", all_salts).drop("_salts")
    )
    return lookup_join(salted, replicated, {**keys, "_salt": "_salt"}, how).drop(
        "_salt"
    )
