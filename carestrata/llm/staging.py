"""Staging of intermediate tables for shuffle-heavy corpus jobs, and distributed running totals."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestrata.functions.text import ColumnOrName
from carestrata.session import ARROW_BATCH_SETTING, using_settings
from carestrata.storage import scratch

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"

# By default these buffers are sized for hundreds or thousands of rows, and none of them can spill.
_LARGE_ROW_SETTINGS = {
    ARROW_BATCH_SETTING: "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
    "parquet.block.size": str(16 << 20),
}


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in this context instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


@contextmanager
def large_rows(spark: SparkSession) -> Iterator[None]:
    """Limit tasks in this context to buffering a few rows at a time, for tables with multi-megabyte rows.

    Such rows can be highly compressible, so broadcast joins are chosen from AQE runtime sizes rather than file sizes.
    """
    threshold = spark.conf.get(
        _AQE_BROADCAST_THRESHOLD_SETTING, None
    ) or spark.conf.get(_BROADCAST_THRESHOLD_SETTING)
    with using_settings(
        spark,
        _LARGE_ROW_SETTINGS
        | {
            _BROADCAST_THRESHOLD_SETTING: "-1",
            _AQE_BROADCAST_THRESHOLD_SETTING: threshold,
        },
    ):
        yield


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write rows under `spark.checkpoint.dir`, where they outlast any executor, and free the shuffles behind them."""
    with releasing_shuffles(df.sparkSession):
        return scratch.stage(df, partition_by)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `compute` and delete the intermediate tables it staged."""
    warehouse = scratch.create_scratch_warehouse(spark)
    with scratch.scratch_scope(spark):
        result = compute()
        with releasing_shuffles(spark):
            return warehouse.overwrite("result", result)


def with_cumulative_offset(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    weight: Column,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add `offset`, the cumulative weight of the preceding rows in the group, and `total`, the group's total weight.

    A plain window would process each group in a single task. Instead, rows are range-partitioned, each partition is
    summed independently, and only the partial sums are combined. The columns in `per` must not be null.
    """
    partitioned = stage(
        df.repartitionByRange(*per, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*per)
    preceding_sum = F.sum("_sum").over(group_window.orderBy("_range")) - F.col("_sum")
    partial_sums = partitioned.groupBy(*per, "_range").agg(F.sum(weight).alias("_sum"))
    start_offsets = partial_sums.select(
        *per,
        "_range",
        preceding_sum.alias("_start"),
        F.sum("_sum").over(group_window).alias("total"),
    )
    running_window = (
        Window.partitionBy(*per, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("_start") + F.sum(weight).over(running_window) - weight
    return (
        partitioned.join(start_offsets, [*per, "_range"])
        .withColumn("offset", offset)
        .drop("_range", "_start")
    )
