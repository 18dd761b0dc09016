"""Cross-measure reports: data quality checks, the monthly scorecard, and full refresh row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.jobs import measures
from carestrata.jobs.master_data import upsert_directory
from carestrata.jobs.quality import audit_coverage, audit_keys
from carestrata.jobs.refresh import full_refresh
from carestrata.plans import (
    adverse_events,
    allergies,
    directories,
    encounters,
    feed_quality,
    followup,
    immunization,
    medication_errors,
    quality,
    readmission,
)
from carestrata.plans.scorecard import monthly_scorecard
from carestrata.queries import RUN_TIME
from carestrata.session import run_concurrently
from carestrata.sources.parsed import ReadSpec, Sources
from carestrata.storage.scratch import create_scratch_warehouse, stage


def _load_parsed_sources(
    spark: SparkSession, data_dir: str, *extra_reads: ReadSpec
) -> Sources:
    """Parse the sources once for the medication error rules, whose reads also cover the allergy and facility tables."""
    return Sources.from_tables(spark, data_dir).parsed_once(
        medication_errors.READS, encounters.READS, *extra_reads
    )


def dq_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing allergy dates, facility names, and medication error encounters or context."""
    sources = _load_parsed_sources(spark, data_dir)
    errors_df, encounters_df = measures.build_errors(
        sources, create_scratch_warehouse(spark)
    )
    return quality.missing_values_report(
        allergies.silver_allergy_from_feeds(sources),
        directories.facility_crosswalk(sources),
        medication_errors.error_fact(
            errors_df, encounters.stays(encounters_df), RUN_TIME
        ),
    )


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts with distinct key counts in four main tables."""
    sources = _load_parsed_sources(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    tables, facilities_df = run_concurrently(
        spark,
        [
            lambda: measures.build_error_fact(sources, warehouse, RUN_TIME),
            lambda: upsert_directory(
                directories.FACILITIES, sources, warehouse, RUN_TIME
            ),
        ],
    )
    entry_key = (
        "file_name",
        "start_raw",
        "stop_raw",
        "description",
        "code_system",
        "code",
    )
    tables_to_audit = {
        "med_error_fact": (tables["med_error_fact"], ["error_id"]),
        "facility_crosswalk_upsert": (facilities_df, ["facility_name"]),
        "ccda_medications": (sources.document_rows("medications"), entry_key),
        "silver_encounters": (
            tables["silver_encounters"],
            ["source_system", "encounter_id"],
        ),
    }
    return audit_keys(tables_to_audit, warehouse)


def dq_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts, time ranges and recent volume per feed for encounters, adverse events and errors."""
    sources = _load_parsed_sources(spark, data_dir)
    errors_df, encounters_df = measures.build_errors(
        sources, create_scratch_warehouse(spark)
    )
    tables_to_profile = {
        "silver_encounters": (encounters_df, "admit_ts"),
        "ade_events": (
            adverse_events.ade_events(allergies.silver_allergy_from_feeds(sources)),
            "event_dt",
        ),
        # Skip the join to encounters: it changes neither the error count nor the timestamps.
        "med_error_fact": (errors_df, "incident_datetime"),
    }
    return quality.profile_feeds(tables_to_profile, RUN_TIME)


def dq_coverage_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that coverage ratios vary and do not exceed 1, and count those with small denominators."""
    immunizations_df = immunization.immunization_union(
        Sources.from_tables(spark, data_dir)
    )
    return audit_coverage(
        stage(immunization.coverage(immunizations_df)), create_scratch_warehouse(spark)
    )


def dq_ade_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dated drug allergy records to cross-check the adverse event marts."""
    return quality.drug_allergy_records(
        allergies.silver_allergy_from_feeds(Sources.from_tables(spark, data_dir))
    )


def dq_orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each clinical extract that reference a patient or encounter missing from the extracts."""
    return feed_quality.count_orphan_records(Sources.from_tables(spark, data_dir))


def dq_hl7_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count HL7 messages that are resent, malformed or missing a patient, by sending facility and message type."""
    return feed_quality.summarize_message_quality(Sources.from_tables(spark, data_dir))


def dq_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters that arrived after their month was reported, by feed and month."""
    return feed_quality.summarize_late_arrivals(
        encounters.silver_encounters(Sources.from_tables(spark, data_dir))
    )


def kpi_scorecard_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard of all five measures, with one row per month."""
    sources = _load_parsed_sources(spark, data_dir, followup.READS, immunization.READS)
    warehouse = create_scratch_warehouse(spark)

    def build_error_rates_and_readmissions() -> tuple[DataFrame, DataFrame]:
        errors_df, encounters_df = measures.build_errors(sources, warehouse)
        denominators_df = encounters.monthly_denominators(
            encounters.stays(encounters_df)
        )
        rates_df = medication_errors.monthly_rates(
            medication_errors.count_monthly_errors(errors_df), denominators_df
        )
        return rates_df, readmission.readmission_fact(encounters_df)

    def build_followup_flags() -> DataFrame:
        return stage(
            followup.flags_from_silver(
                measures.load_followup_silver(sources, warehouse)
            )
        )

    def build_ade_rates() -> DataFrame:
        events_df = adverse_events.ade_events(
            allergies.silver_allergy_from_feeds(sources)
        )
        return stage(
            adverse_events.monthly_rates(adverse_events.monthly_counts(events_df))
        )

    (error_rates_df, readmissions_df), followup_flags_df, ade_rates_df = (
        run_concurrently(
            spark,
            [build_error_rates_and_readmissions, build_followup_flags, build_ade_rates],
        )
    )
    return monthly_scorecard(
        readmissions_df,
        followup_flags_df,
        ade_rates_df,
        error_rates_df,
        immunization.read_base_immunizations(sources),
    )


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild an entire warehouse from the feeds and return the row counts of its main tables."""
    return full_refresh(
        spark, data_dir, create_scratch_warehouse(spark).root.path, RUN_TIME
    )
