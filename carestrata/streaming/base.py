"""Shared streaming infrastructure: feed stream readers and the base class for micro-batch jobs."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carestrata.jobs.ledger import (
    LOADED,
    QUARANTINED,
    RELOADED,
    FileLedger,
    FolderLoadResult,
)
from carestrata.operators.shape import empty_dataframe, project, union_all
from carestrata.session import run_concurrently
from carestrata.sources.feeds import SCHEMAS, Feeds, table_path
from carestrata.sources.files import list_files
from carestrata.sources.folders import READERS, SUFFIXES, create_file_stream_reader
from carestrata.storage.location import Location
from carestrata.storage.parts import BatchUpdate, count_committed_updates
from carestrata.storage.scratch import scratch_scope, stage
from carestrata.storage.warehouse import Tables, Warehouse

QUARANTINE_TABLE = "unreadable_files"

Streams = Mapping[str, DataFrame]


class FeedIncrement(NamedTuple):
    """New feed table rows and their high-water mark: the number of the last update included."""

    tables: Tables
    reached: int


def read_table_streams(
    spark: SparkSession,
    folder: str,
    names: Iterable[str],
    files_per_batch: int | None = None,
) -> Streams:
    """Read feed tables as streams with their declared schemas. New data arrives as files in `<name>.parquet/`."""

    def read_stream(name: str) -> DataFrame:
        path = table_path(folder, name)
        if Location(spark, path).is_file():
            # The file source requires a directory or a glob, so pass a single file as a glob that matches only it.
            path = re.sub(r".\Z", r"[\g<0>]", path)
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return (
            create_file_stream_reader(spark)
            .schema(SCHEMAS[name])
            .options(**options)
            .parquet(path)
        )

    return {name: read_stream(name) for name in names}


class StreamJob(ABC):
    """Base class for jobs that stream the tables named in `feeds` and process each micro-batch as regular `Feeds`.

    All streams are unioned into one query, so a single checkpoint keeps their offsets consistent. Each batch is one
    `BatchUpdate`, which records the batch id; a batch replayed after a restart is completed but not applied twice.

    Args:
        warehouse: parent warehouse; the job stores its tables and checkpoint in the subdirectory given by `name`.
        fixed: source of static (non-streamed) tables, such as lookups.
        run_time: timestamp applied to rows; defaults to the current time at each batch.
        parts: see `BatchUpdate`.
    """

    name: str
    feeds: tuple[str, ...]

    def __init__(
        self,
        warehouse: Warehouse,
        fixed: Feeds | None = None,
        run_time: datetime | None = None,
        parts: int | None = None,
    ):
        self.warehouse = Warehouse(warehouse.spark, (warehouse.root / self.name).path)
        self._fixed = fixed
        self._run_time = run_time
        self._parts = parts

    @property
    def run_time(self) -> datetime:
        return self._run_time or datetime.now(timezone.utc)

    @abstractmethod
    def process(self, feeds: Feeds, update: BatchUpdate) -> None:
        """Compute the changes for one micro-batch."""

    def after_batch(self) -> None:
        """Hook called whenever all input so far has been committed."""

    def start(self, streams: Streams, interval: str | None = None) -> StreamingQuery:
        """Start a query over a subset of `feeds`. Trigger every `interval` if set, otherwise use `availableNow`."""
        feed_names = [name for name in self.feeds if name in streams]
        tagged_df = union_all(
            *(streams[name].withColumn("feed", F.lit(name)) for name in feed_names)
        )
        writer = tagged_df.writeStream.foreachBatch(partial(self._handle, feed_names))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint = (self.warehouse.root / "_checkpoint").path
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )

    def catch_up(self, streams: Streams | None = None, **folders: str) -> None:
        """Process all new input, blocking until done.

        `hl7_files` and `ccda_files` may be passed as landing directories. Files there are identified by name and
        content: a file that was only touched is skipped, and a corrected one is reloaded. The modification time is used
        as the load time. Unreadable files are recorded in the `unreadable_files` table and retried on every run.
        """
        if streams:
            self.start(streams).awaitTermination()
        if folders:
            with scratch_scope(self.warehouse.spark):
                self._load_folders(folders, self._update())
        self.after_batch()

    def follow(self, ingest_job: StreamJob) -> None:
        """Process, as one batch, the feed rows that `ingest_job` has stored since this job last consumed from it.

        Any number of jobs can consume from one ingestion job, even while it runs, without listing its older files. If
        its commit is in progress or was interrupted, the rows are deferred to a later call.
        """
        if not set(ingest_job.feeds) <= set(self.feeds):
            raise ValueError(
                f"{self.name} does not read what {ingest_job.name} stores."
            )
        with scratch_scope(self.warehouse.spark):
            update = self._update()
            if increment := ingest_job.arrivals_after(
                update.marks.get(ingest_job.name, 0)
            ):
                self._process(increment.tables, update)
                update.commit(**{ingest_job.name: increment.reached})
        self.after_batch()

    def arrivals_after(self, last_processed: int) -> FeedIncrement | None:
        """Return a staged copy of the rows added after update `last_processed`. Only for jobs that store raw feeds."""
        raise TypeError(f"{self.name} stores no feed table that could be followed.")

    def _update(self) -> BatchUpdate:
        return BatchUpdate(self.warehouse, "batches", self._parts)

    def _finished_updates(self) -> int | None:
        return count_committed_updates(self.warehouse, "batches")

    def _handle(
        self, feed_names: list[str], batch_df: DataFrame, batch_id: int
    ) -> None:
        with scratch_scope(self.warehouse.spark):
            update = self._update()
            if batch_id > update.marks.get("batch", -1):
                if len(feed_names) > 1:
                    # Spark exposes a micro-batch as one opaque scan, so filtering for one feed would scan them all.
                    batch_df = stage(batch_df, partition_by=["feed"])
                self._process(
                    {
                        name: batch_df.filter(F.col("feed") == name)
                        for name in feed_names
                    },
                    update,
                )
                update.commit(batch=batch_id)
        self.after_batch()

    def _load_folders(self, folders: Mapping[str, str], update: BatchUpdate) -> None:
        def load_feed(feed: str) -> FolderLoadResult:
            listing = list_files(self.warehouse.spark, folders[feed], SUFFIXES[feed])
            return FileLedger(f"loaded_{feed}", READERS[feed]).receive(
                update, listing, folders[feed], F.col("modified")
            )

        results = dict(
            zip(
                folders,
                run_concurrently(
                    self.warehouse.spark, [partial(load_feed, feed) for feed in folders]
                ),
            )
        )
        outcomes_df = union_all(
            *(
                result.outcomes.withColumn("feed", F.lit(feed))
                for feed, result in results.items()
            )
        )
        quarantined_df = outcomes_df.filter(F.col("action") == QUARANTINED)
        self.warehouse.write(
            QUARANTINE_TABLE, project(quarantined_df, "feed", "file_name", "reason")
        )
        tables = {
            feed: result.rows.select("name", "row.text", "load_ts").toDF(
                *SCHEMAS[feed].names
            )
            for feed, result in results.items()
            if result.totals[LOADED] or result.totals[RELOADED]
        }
        if tables or update.is_first:
            self._process(tables, update)
        update.commit()

    def _process(self, tables: Tables, update: BatchUpdate) -> None:
        spark = self.warehouse.spark
        empty_tables = {
            name: empty_dataframe(spark, SCHEMAS[name])
            for name in self.feeds
            if name not in tables
        }
        self.process(
            Feeds.from_frames(spark, tables | empty_tables, self._fixed), update
        )
