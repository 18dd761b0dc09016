"""Streaming job that incrementally updates the C-CDA domain tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.jobs.documents import (
    MANIFEST,
    STATUSES,
    STORED_PARTS,
    upsert_documents,
    build_manifest_rows,
    table_name,
)
from carestrata.operators.shape import union_all
from carestrata.sources import ccda
from carestrata.sources.feeds import Feeds
from carestrata.storage.parts import BatchUpdate
from carestrata.storage.scratch import stage, stage_with_counts, staged_file_number
from carestrata.storage.warehouse import PART, Warehouse
from carestrata.streaming.base import StreamJob, Streams


class DocumentStream(StreamJob):
    """Parses only new deliveries and logs every attempt in the manifest.

    The latest delivery per file name is kept, regardless of arrival order. Each batch looks up its file names in the
    delivery log, appends its rows, and rewrites only the partitions that contain rows from superseded files.

    Attributes:
        totals: counts by status of the deliveries processed since the latest `catch_up` or `follow` call began.
    """

    name = "stream_ccda_silver"
    feeds = ("ccda_files",)

    def __init__(self, warehouse: Warehouse, **options):
        super().__init__(warehouse, **options)
        self.totals: Counter[str] = Counter()

    def catch_up(self, streams: Streams | None = None, **folders: str) -> None:
        self.totals = Counter()
        super().catch_up(streams, **folders)

    def follow(self, ingest_job: StreamJob) -> None:
        self.totals = Counter()
        super().follow(ingest_job)

    def process(self, feeds: Feeds, update: BatchUpdate) -> None:
        conditions = (F.col("status") == status for status in STATUSES)
        parsed_df, counts = stage_with_counts(
            ccda.parse_documents(feeds["ccda_files"], STORED_PARTS), *conditions
        )
        partition = update.arrival_part(staged_file_number())
        upsert_documents(
            update,
            stage(ccda.get_latest_deliveries(parsed_df)),
            partition,
            by_load_time=True,
        )
        manifest_df = build_manifest_rows(parsed_df, self.run_time).withColumn(
            PART, update.arrival_part()
        )
        # Rebalance, since writing one file per parsing task would trigger manifest compaction in the next batch.
        update.table(MANIFEST, manifest_df.schema).change_at_commit(
            manifest_df.hint("rebalance", PART)
        )
        self.totals.update(dict(zip(STATUSES, counts)))

    def manifest(self) -> DataFrame:
        return self.warehouse.read(MANIFEST)

    def read(self, *parts: str) -> DataFrame:
        """Read the demographics table, or the union of one or more domain tables."""
        return union_all(*self.warehouse.read_all(map(table_name, parts)).values())
