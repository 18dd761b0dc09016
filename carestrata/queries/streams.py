"""Queries that run each streaming job until it has processed all available data in its feed tables."""

from __future__ import annotations

from datetime import timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.jobs import restatements
from carestrata.operators.shape import project, union_all
from carestrata.queries import RUN_TIME
from carestrata.sources.ccda_paths import DOMAINS
from carestrata.sources.feeds import Feeds
from carestrata.storage.scratch import create_scratch_warehouse
from carestrata.streaming.base import StreamJob, read_table_streams
from carestrata.streaming.documents import DocumentStream
from carestrata.streaming.ingest import DocumentIngest, Hl7Ingest
from carestrata.streaming.measures import (
    DenominatorStream,
    EventStream,
    FollowupStream,
    ImmunizationStream,
    MedicationErrorStream,
)

Job = TypeVar("Job", bound=StreamJob)


def _run_until_caught_up(
    job_type: type[Job], spark: SparkSession, data_dir: str
) -> Job:
    job = job_type(
        create_scratch_warehouse(spark),
        fixed=Feeds.from_tables(spark, data_dir),
        run_time=RUN_TIME,
    )
    job.catch_up(read_table_streams(spark, data_dir, job.feeds))
    return job


def stream_hl7_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each HL7 file once and return the raw lines."""
    return _run_until_caught_up(Hl7Ingest, spark, data_dir).read()


def stream_ccda_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MD5 hash and byte size of every XML delivery in the bronze table."""
    bronze_df = _run_until_caught_up(DocumentIngest, spark, data_dir).read()
    return project(
        bronze_df,
        "file_name",
        "load_ts",
        doc_md5=F.md5("doc"),
        doc_bytes=F.octet_length("doc").cast("long"),
    )


def stream_ccda_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current rows per file in each streamed domain table."""
    entries_df = _run_until_caught_up(DocumentStream, spark, data_dir).read(*DOMAINS)
    counts_df = entries_df.groupBy(
        "file_name", "record_type", "patient_id", "document_id"
    ).agg(F.count("*").alias("row_count"))
    return counts_df.select(
        "file_name", "record_type", "row_count", "patient_id", "document_id"
    )


def stream_silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the streamed encounters, notifications and contacts into one event table."""
    job = _run_until_caught_up(EventStream, spark, data_dir)

    def read_events(label: str, table: str, event_ts: str, **columns: str) -> DataFrame:
        common_columns = {
            name: name for name in ("mpi_id", "encounter_id", "source_system")
        }
        return project(
            job.read(table),
            silver_table=F.lit(label),
            **common_columns,
            event_ts=event_ts,
            **columns,
        )

    return union_all(
        read_events(
            "encounter",
            "encounter_union",
            "admit_ts",
            end_ts="discharge_ts",
            event_type="encounter_class",
        ),
        read_events(
            "notification",
            "discharge_notifications",
            "notif_ts",
            event_type="notif_type",
        ),
        read_events(
            "contact",
            "post_discharge_contacts",
            "contact_ts",
            event_type="contact_type",
        ),
    )


def stream_followup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the follow-up stream and return the monthly measure."""
    return _run_until_caught_up(FollowupStream, spark, data_dir).read(
        "followup_monthly"
    )


def stream_med_error_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the medication error stream and return the monthly rates."""
    return _run_until_caught_up(MedicationErrorStream, spark, data_dir).read(
        "med_error_rates_monthly"
    )


def stream_immunization_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the immunization stream and return the coverage table."""
    return _run_until_caught_up(ImmunizationStream, spark, data_dir).read(
        "immunization_coverage"
    )


def stream_monthly_denominators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the denominator stream and return exact monthly member and admission counts."""
    return _run_until_caught_up(DenominatorStream, spark, data_dir).read(
        "monthly_denominators"
    )


def kpi_restatement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feeds in batches and return the log of restated months for three measures.

    Batches are split by load time: older history, the 30 days before `RUN_TIME`, and all later rows.
    """
    feeds = Feeds.from_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    lookback_start = RUN_TIME - timedelta(days=30)
    historical_batches = feeds.loaded_before(lookback_start), feeds.loaded_since(
        lookback_start
    ).loaded_before(RUN_TIME)
    for refresh_no, batch in enumerate(
        [*historical_batches, feeds.loaded_since(RUN_TIME)], 1
    ):
        restatements.apply_batch(batch, feeds, warehouse, refresh_no)
    return warehouse.read(restatements.RESTATEMENT_LOG_TABLE)
