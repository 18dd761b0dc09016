"""Exactly-once ingestion of new files from a feed table or a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carestrata.jobs import bronze
from carestrata.jobs.deliveries import (
    PARTITION_COLUMN,
    DeliveryLog,
    get_latest_hl7_files,
    collect_partitions,
    replace_files,
)
from carestrata.operators.ranking import keep_first_per_key
from carestrata.operators.shape import project, union_all
from carestrata.sources import ccda, hl7
from carestrata.sources.feeds import SCHEMAS, Feeds
from carestrata.storage.parts import BatchUpdate, rows_of_updates
from carestrata.storage.scratch import scratch_scope, stage, staged_file_number
from carestrata.storage.warehouse import PART, Warehouse
from carestrata.streaming.base import FeedIncrement, StreamJob

# The same log entries stored twice: by file name to find superseded files, and in arrival order to find new ones.
_DELIVERIES = "hl7_deliveries"
_ARRIVALS = "hl7_arrivals"
_INGEST_LOG_SCHEMA = (
    f"file_name string, load_ts timestamp_ntz, {PARTITION_COLUMN} string, update_no int"
)

# Each segment type's main value column and its timestamp column, if any.
_MAIN_COLUMNS = {
    "PID": ("last_name", "dob_ts_tz"),
    "EVN": ("event_type_code", "event_occurred_tz"),
    "AL1": ("reaction_list", "id_dt_tz"),
    "PV1": ("visit_number", "admit_dt_tz"),
    "IN1": ("plan_id_code", "notice_admission_dt_tz"),
    "GT1": ("guarantor_last_name", "guarantor_dob_tz"),
    "DG1": ("diagnosis_code", "diagnosis_dt_tz"),
    "ORC": ("placer_order_number", "transaction_dt_tz"),
    "OBR": ("usi_code", "observation_dt_tz"),
    "OBX": ("observation_value", "observation_dt_tz"),
    "NTE": ("comment",),
}


class Hl7Ingest(StreamJob):
    """Appends the lines of new HL7 files to `hl7_raw_lines`. Redelivering a file name replaces its earlier lines."""

    name = "stream_hl7_ingest"
    feeds = ("hl7_files",)
    table = "hl7_raw_lines"

    def process(self, feeds: Feeds, update: BatchUpdate) -> None:
        files_df = get_latest_hl7_files(stage(feeds["hl7_files"])).withColumn(
            PART, update.arrival_part(staged_file_number())
        )
        entries_df = files_df.select("filename", "load_ts", PART, F.lit(update.number))
        entries_df = entries_df.toDF(*StructType.fromDDL(_INGEST_LOG_SCHEMA).names)
        delivery_log = DeliveryLog(update, _DELIVERIES, entries_df)
        arrivals_df = delivery_log.up_to_date(entries_df).withColumn(
            PART, update.arrival_part()
        )
        update.table(_ARRIVALS, arrivals_df.schema).change_at_commit(arrivals_df)
        lines_df = hl7.raw_lines(delivery_log.up_to_date(files_df, "filename"), PART)
        replace_files(
            update, {self.table: (lines_df, "filename")}, delivery_log.replaced
        )

    def read(self) -> DataFrame:
        return self.warehouse.read(self.table)


class SegmentStream(Hl7Ingest):
    """Ingestion job that also maintains `hl7_lines` and the eleven segment tables, using only the stored raw lines.

    It tracks its own offset into the raw lines, so it can take over from `Hl7Ingest` at any time.

    Attributes:
        segments: the warehouse that stores these twelve tables.
    """

    def __init__(self, warehouse: Warehouse, **options):
        super().__init__(warehouse, **options)
        self.segments = Warehouse(
            warehouse.spark, (warehouse.root / "stream_hl7_segments").path
        )

    def overview(self) -> DataFrame:
        """Return the union of all eleven segment tables, with each row's identifiers, `main_value` and `event_ts`."""
        tables = self.segments.read_all(
            f"hl7_{segment.lower()}" for segment in _MAIN_COLUMNS
        ).values()
        id_cols = {
            name: name
            for name in ("filename", "file_row_number", "message_id", "patient_id")
        }
        return union_all(
            *(
                project(
                    df,
                    segment_type=F.lit(segment),
                    **id_cols,
                    **dict(zip(("main_value", "event_ts"), main_cols)),
                )
                for df, (segment, main_cols) in zip(tables, _MAIN_COLUMNS.items())
            )
        )

    def after_batch(self) -> None:
        ingest_update = self._update()
        update = BatchUpdate(self.segments, "batches", self._parts)
        last_processed = update.marks.get("ingested", 0)
        last_committed = ingest_update.number - 1
        if last_committed > last_processed:
            with scratch_scope(self.segments.spark):
                arrivals_df = rows_of_updates(
                    self.warehouse,
                    _ARRIVALS,
                    StructType.fromDDL(_INGEST_LOG_SCHEMA),
                    last_processed + 1,
                    last_committed,
                )
                files_df = stage(
                    keep_first_per_key(
                        arrivals_df, ["file_name"], [F.desc("update_no")]
                    ).drop("update_no")
                )
                if (
                    partitions := collect_partitions(files_df)
                ).parts or update.is_first:
                    raw_table = ingest_update.table(
                        self.table,
                        StructType.fromDDL(f"{hl7.RAW_LINES_SCHEMA}, {PART} string"),
                    )
                    self._cut_segments(
                        update,
                        files_df,
                        raw_table.added_since(last_processed, partitions),
                    )
                update.commit(ingested=last_committed)

    def _cut_segments(
        self, update: BatchUpdate, files_df: DataFrame, raw_lines: DataFrame
    ) -> None:
        messages_df = hl7.messages_from_lines(raw_lines, PART).hint("rebalance", PART)
        lines_df = stage(
            bronze.build_hl7_lines(messages_df), partition_by=["segment_group"]
        )
        tables = {
            bronze.HL7_LINES: lines_df,
            **bronze.build_segment_tables(lines_df, self.run_time, kept=[PART]),
        }
        delivery_log = DeliveryLog(update, _DELIVERIES, files_df, by_load_time=False)
        replace_files(
            update,
            {name: (df, "filename") for name, df in tables.items()},
            delivery_log.replaced,
        )


class DocumentIngest(StreamJob):
    """Appends each new XML delivery, unchanged and not yet validated, to `ccda_raw_documents`.

    Small files are compacted, which a file stream would take for new deliveries. Other jobs `follow` this one instead.
    """

    name = "stream_ccda_ingest"
    feeds = ("ccda_files",)
    table = "ccda_raw_documents"

    def process(self, feeds: Feeds, update: BatchUpdate) -> None:
        deliveries_df = ccda.deliveries(feeds["ccda_files"]).withColumn(
            PART, update.arrival_part(F.spark_partition_id())
        )
        update.table(self.table, deliveries_df.schema).change_at_commit(deliveries_df)

    def read(self) -> DataFrame:
        """Read the stored deliveries, which have the schema of the `ccda_files` feed."""
        return self.warehouse.read(self.table)

    def arrivals_after(self, last_processed: int) -> FeedIncrement | None:
        while (
            last_committed := self._finished_updates()
        ) is not None and last_committed > last_processed:
            df = stage(
                rows_of_updates(
                    self.warehouse,
                    self.table,
                    SCHEMAS["ccda_files"],
                    last_processed + 1,
                    last_committed,
                )
            )
            # Check for a concurrent commit: its compaction could have caused the read to miss a partition.
            if self._finished_updates() == last_committed:
                return FeedIncrement({"ccda_files": df}, last_committed)
        return None
