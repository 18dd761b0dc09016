"""Project, union and repartition DataFrames, and conform different feeds to a common schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from carestrata.functions.text import ColumnOrName


def project(rows: DataFrame, /, *kept: str, **derived: ColumnOrName) -> DataFrame:
    """Select the `kept` columns followed by the `derived` columns, each given as `name=column`."""
    return rows.select(*kept, *derived.values()).toDF(*kept, *derived)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `schema`, matching names case-insensitively. Missing columns become null."""
    existing_cols = {name.lower() for name in rows.columns}

    def build_cast_expr(field: StructField) -> str:
        value = f"`{field.name}`" if field.name.lower() in existing_cols else "NULL"
        return f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"

    return rows.selectExpr(*map(build_cast_expr, schema))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can skip scanning the other side of a join."""
    return conform_schema(spark.range(0).limit(0).select(), schema)


def cluster_by_range(rows: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort by `columns` so that each output file covers a narrow range, enabling data skipping."""
    return rows.repartitionByRange(*columns).sortWithinPartitions(*columns)


def repartition_small_scan(scan: DataFrame, max_splits: int = 8) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle. Larger scans are not shuffled.

    Spark sizes partitions by compressed bytes, which is far too coarse for text that is slow to parse.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    partitions = scan.rdd.getNumPartitions()
    return (
        scan.repartition(min(cores, max_splits * partitions))
        if 0 < 2 * partitions <= cores
        else scan
    )


def date_spine(rows: DataFrame, column: str) -> DataFrame:
    """Return a `date` column with one row per day from the minimum to the maximum of `column`, inclusive."""
    return rows.agg(F.sequence(F.min(column), F.max(column)).alias("days")).select(
        F.explode("days").alias("date")
    )
