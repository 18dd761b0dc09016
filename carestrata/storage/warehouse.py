"""A directory of Parquet tables, with write modes that are safe to retry after a failure."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carestrata.session import run_concurrently
from carestrata.storage.location import Location

Tables = dict[str, DataFrame]

# A row's batch, partition, key hash and landing file. `read` drops these columns.
INTERNAL_COLUMNS = BATCH, PART, SLOT, DELIVERY = "batch", "part", "slot", "delivery"

_VERSIONS_FOLDER = "_versions"
# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def format_batch_label(run_time: datetime) -> str:
    """Format a run time for use as a directory name."""
    return run_time.strftime("%Y%m%dT%H%M%S.%f")


class Warehouse:
    """Tables under one root directory. The first three write modes return the data read back from storage.

    Each table uses a single write mode:

    * `overwrite` for tables that can be rebuilt from their inputs: `<table>/`
    * `append` for logs: `<table>/batch=<label>/`
    * `publish` for tables that must stay readable while the next version is computed: `<table>/copy_0|1/`
    * `parts.BatchUpdate` for large tables updated in small batches: `<table>/part=<month or bucket>/`

    `options` are passed to the Parquet writer.
    """

    def __init__(
        self, spark: SparkSession, root: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self._options = options or {}

    def overwrite(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        return self._stored(self.root / table, df, partition_by)

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite a table without reading it back, which avoids a file listing."""
        self._write(self.root / table, df, partition_by)

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> Tables:
        """Overwrite several independent tables concurrently."""
        stored_dfs = run_concurrently(
            self.spark, [partial(self.overwrite, *table) for table in tables.items()]
        )
        return dict(zip(tables, stored_dfs))

    def append(
        self,
        table: str,
        df: DataFrame,
        batch: str | int,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append a batch idempotently: rewriting a batch replaces it, so a replay never duplicates rows."""
        return self._stored(self.root / table / f"{BATCH}={batch}", df, partition_by)

    def overwrite_partitions(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        writer = df.write.mode("overwrite").options(
            partitionOverwriteMode="dynamic", **self._options
        )
        writer.parquet((self.root / table).path, partitionBy=list(partition_by))

    def extend_partitions(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Append files to partitions. Not idempotent on its own; `parts.BatchUpdate` makes it safe to retry."""
        writer = df.write.mode("append").options(**self._options)
        writer.parquet((self.root / table).path, partitionBy=list(partition_by))

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a table with `df`, which may be derived from that same table.

        Spark cannot overwrite Parquet files it is reading, so the table alternates between two copies. The inactive
        copy is written, then a version marker makes it current; a failure before that leaves the table unchanged.
        """
        version = self._version(table) + 1
        stored_df = self._stored(self._copy(table, version), df)
        (self.root / table / _VERSIONS_FOLDER / str(version % 2)).write_note([version])
        return stored_df

    def published(self, table: str, like: DataFrame) -> DataFrame | None:
        """Read the published table with the schema of `like`, or return None before the first `publish`."""
        version = self._version(table)
        return (
            self.spark.read.schema(like.schema).parquet(self._copy(table, version).path)
            if version
            else None
        )

    def exists(self, table: str) -> bool:
        return (self.root / table).exists()

    def is_complete(self, table: str) -> bool:
        """Return whether a write to this table, or to `<table>/batch=<label>`, completed successfully."""
        return (self.root / table / "_SUCCESS").exists()

    def path(self, table: str) -> str:
        """Return the path to the table's current data, usable by any Parquet reader."""
        version = self._version(table)
        return (self._copy(table, version) if version else self.root / table).path

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table)).drop(*INTERNAL_COLUMNS)

    def read_all(self, tables: Iterable[str]) -> Tables:
        names = list(tables)
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, [partial(self.read, name) for name in names]
                ),
            )
        )

    def create_views(self, *tables: str) -> None:
        """Register each table as a temporary view of the same name for `spark.sql`."""
        for name, df in self.read_all(tables).items():
            df.createOrReplaceTempView(name)

    def read_batch(self, table: str, batch: str | int) -> DataFrame:
        return self.spark.read.parquet((self.root / table / f"{BATCH}={batch}").path)

    def _version(self, table: str) -> int:
        markers = self.root / table / _VERSIONS_FOLDER
        return max(
            (
                version
                for name in markers.names()
                for version in (markers / name).read_note()
            ),
            default=0,
        )

    def _copy(self, table: str, version: int) -> Location:
        return self.root / table / f"copy_{version % 2}"

    def _stored(
        self, folder: Location, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        self._write(folder, df, partition_by)
        return self.spark.read.schema(df.schema).parquet(folder.path)

    def _write(
        self, folder: Location, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        writer = df.write.mode("overwrite").options(
            partitionOverwriteMode="static", **self._options
        )
        writer.parquet(folder.path, partitionBy=list(partition_by) or None)
        if partition_by and not any("=" in name for name in folder.names()):
            # An empty partitioned write produces no data files, leaving later readers with no schema to infer.
            null_partition = folder / "/".join(
                f"{name}={_NULL_PARTITION}" for name in partition_by
            )
            df.drop(*partition_by).limit(0).write.parquet(null_partition.path)
