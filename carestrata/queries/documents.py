"""C-CDA queries. Only the latest version of each document, identified by file name, is used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.jobs.documents import DocumentLoadResult, load_documents
from carestrata.operators.shape import project, union_all
from carestrata.queries import EARLIER_RUN_TIME, RUN_TIME
from carestrata.sources import ccda
from carestrata.sources.ccda_paths import DOMAINS
from carestrata.sources.feeds import Feeds
from carestrata.storage.scratch import create_scratch_warehouse, stage


def _load_documents(spark: SparkSession, data_dir: str, *parts: str) -> DataFrame:
    return ccda.parse_latest_documents(
        Feeds.from_tables(spark, data_dir)["ccda_files"], parts
    )


def _load_entries(spark: SparkSession, data_dir: str, *domains: str) -> DataFrame:
    entries_df = ccda.build_domain_table(
        _load_documents(spark, data_dir, *domains), *domains
    )
    return entries_df.drop(
        "patient_ids_all",
        "source_system",
        "load_ts",
        *(["record_type"] if len(domains) == 1 else []),
    )


def ccda_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the document load, and return its manifest: each file's status and row count per domain."""
    result = load_documents(
        Feeds.from_tables(spark, data_dir)["ccda_files"],
        create_scratch_warehouse(spark),
        RUN_TIME,
    )
    return result.manifest.drop("load_ts", "processed_at")


def ccda_reload_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents in two batches, and count each reloaded file's stored rows before and after the second."""
    feeds = Feeds.from_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    key_columns = ["file_name", "record_type"]

    def count_stored_rows(result: DocumentLoadResult, count_column: str) -> DataFrame:
        stored_df = union_all(
            *(result.tables[domain].select(*key_columns) for domain in DOMAINS)
        )
        return stored_df.groupBy(*key_columns).agg(F.count("*").alias(count_column))

    first_load = load_documents(
        feeds.loaded_before(EARLIER_RUN_TIME)["ccda_files"], warehouse, EARLIER_RUN_TIME
    )
    before_df = stage(count_stored_rows(first_load, "rows_before"))
    second_load = load_documents(
        feeds.loaded_since(EARLIER_RUN_TIME)["ccda_files"], warehouse, RUN_TIME
    )
    report_df = project(
        second_load.manifest, "file_name", record_type=F.explode(F.lit(list(DOMAINS)))
    )
    return (
        report_df.join(before_df, key_columns, "left")
        .join(count_stored_rows(second_load, "rows_after"), key_columns, "left")
        .fillna(0)
    )


def ccda_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's validation status and rejection reason, without loading any tables."""
    return _load_documents(spark, data_dir).select(
        "file_name", "load_ts", "status", "reason"
    )


def ccda_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's selected patient ID and document ID, plus all its patient IDs as JSON."""
    return ccda.identifiers(_load_documents(spark, data_dir))


def ccda_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sections of every document, with title and code."""
    return ccda.sections(_load_documents(spark, data_dir, ccda.SECTIONS))


def ccda_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient demographics and contact details from each document header."""
    demographics_df = ccda.demographics(
        _load_documents(spark, data_dir, ccda.DEMOGRAPHICS)
    )
    return demographics_df.drop("patient_id", "patient_id_extensions", "load_ts")


def ccda_narrative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each section's narrative table."""
    return ccda.extract_narrative_rows(
        _load_documents(spark, data_dir, ccda.NARRATIVES)
    )


def ccda_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medication entries."""
    return _load_entries(spark, data_dir, "medications")


def ccda_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lab results, vital signs and functional status entries, distinguished by `record_type`."""
    return _load_entries(spark, data_dir, *ccda.OBSERVATION_DOMAINS)


def ccda_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return problem list entries."""
    return _load_entries(spark, data_dir, "problems")


def ccda_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return procedure and surgery entries."""
    return _load_entries(spark, data_dir, "procedures")


def ccda_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter entries."""
    return _load_entries(spark, data_dir, "encounters")


def ccda_immunizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return immunization entries."""
    return _load_entries(spark, data_dir, "immunizations")


def ccda_allergies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allergies from structured entries, falling back to the narrative table."""
    return _load_entries(spark, data_dir, "allergies")


def ccda_plan_of_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plan-of-care items from structured entries, falling back to the narrative table or list."""
    return _load_entries(spark, data_dir, "plan_of_care")


def ccda_social_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return social history from structured entries, falling back to the narrative table or list."""
    return _load_entries(spark, data_dir, "social_history")
