"""Queries for follow-up within 48 hours of discharge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.jobs import master_data, measures
from carestrata.plans import followup, identity
from carestrata.queries import RUN_TIME
from carestrata.sources.parsed import ARRIVAL_COLUMN, Sources
from carestrata.storage.scratch import create_scratch_warehouse, stage, stage_all


def _load_silver_tables(spark: SparkSession, data_dir: str) -> followup.SilverTables:
    return measures.load_followup_silver(
        Sources.from_tables(spark, data_dir), create_scratch_warehouse(spark)
    )


def _stage_notifications_and_contacts(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return stage_all(
        discharge_notifications(spark, data_dir),
        post_discharge_contacts(spark, data_dir),
    )


def encounter_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all encounter records with timestamps, facility, provider and payer."""
    return followup.encounter_union(Sources.from_tables(spark, data_dir)).drop(
        ARRIVAL_COLUMN
    )


def discharge_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return HL7 discharge events and C-CDA plan-of-care items."""
    sources = Sources.from_tables(spark, data_dir).parsed_once(
        followup.NOTIFICATION_READS
    )
    return followup.discharge_notifications(sources).drop(ARRIVAL_COLUMN)


def post_discharge_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return care plans as timestamped contacts, with follow-up contacts flagged."""
    return followup.post_discharge_contacts(Sources.from_tables(spark, data_dir)).drop(
        ARRIVAL_COLUMN
    )


def readmit_48h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discharges followed by a readmission within 48 hours."""
    return followup.find_early_readmissions(stage(encounter_union(spark, data_dir)))


def followup_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each notification with the patient's next contact and flags for timely follow-up and early readmission."""
    return followup.flags_from_silver(_load_silver_tables(spark, data_dir))


def followup_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notifications from the last 30 days with their flags, newest first."""
    sources = Sources.from_tables(spark, data_dir).parsed_once(followup.READS)
    silver_tables = followup.SilverTables(
        *(
            plan(sources).drop(ARRIVAL_COLUMN)
            for plan in followup.SILVER_TABLES.values()
        )
    )
    return followup.build_recent_worklist(silver_tables, RUN_TIME)


def followup_first_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each notification to the patient's next contact. Unlike `followup_flags`, this needs no encounter data."""
    return followup.find_first_contacts(
        *_stage_notifications_and_contacts(spark, data_dir)
    )


def followup_any_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each notification to any patient's next contact, to reconcile with reports that omitted the patient key."""
    return followup.find_first_contacts(
        *_stage_notifications_and_contacts(spark, data_dir), keys=()
    )


def followup_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the follow-up job, and return the timely follow-up rate by month, provider, facility and payer."""
    return measures.build_followup(
        Sources.from_tables(spark, data_dir), create_scratch_warehouse(spark)
    )["followup_monthly"]


def followup_by_master_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `followup_monthly` with patients linked across feeds by the master patient index."""
    sources = Sources.from_tables(spark, data_dir).parsed_once(
        identity.READS, followup.READS
    )
    warehouse = create_scratch_warehouse(spark)
    patient_map_df = master_data.load_patient_map(sources, warehouse)
    return measures.build_followup(sources, warehouse, patient_map_df)[
        "followup_monthly"
    ]
