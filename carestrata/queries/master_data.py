"""Queries for patients, the master patient index, and the provider, facility and payer crosswalks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.jobs import master_data
from carestrata.plans import directories, identity, matching
from carestrata.queries import EARLIER_RUN_TIME, RUN_TIME
from carestrata.sources.feeds import Feeds
from carestrata.sources.parsed import ARRIVAL_COLUMN, Sources
from carestrata.storage.scratch import create_scratch_warehouse


def _load_earlier_sources(spark: SparkSession, data_dir: str) -> Sources:
    return Sources(Feeds.from_tables(spark, data_dir).loaded_before(EARLIER_RUN_TIME))


def _directory_after_two_runs(
    spark: SparkSession, data_dir: str, directory: directories.Directory
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    master_data.upsert_directory(
        directory, _load_earlier_sources(spark, data_dir), warehouse, EARLIER_RUN_TIME
    )
    return master_data.upsert_directory(
        directory, Sources.from_tables(spark, data_dir), warehouse, RUN_TIME
    )


def silver_patient_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient records from all three feeds, cast to a common schema."""
    sources = Sources.from_tables(spark, data_dir)
    return master_data.load_patients(
        sources, create_scratch_warehouse(spark), RUN_TIME
    ).drop(ARRIVAL_COLUMN)


def silver_patient_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient after two merges. Missing values never overwrite existing ones."""
    warehouse = create_scratch_warehouse(spark)
    master_data.merge_patients(
        _load_earlier_sources(spark, data_dir), warehouse, EARLIER_RUN_TIME
    )
    return master_data.merge_patients(
        Sources.from_tables(spark, data_dir), warehouse, RUN_TIME
    )


def patient_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feed's patient IDs to a master ID by exact match on demographics."""
    return master_data.load_patient_map(
        Sources.from_tables(spark, data_dir), create_scratch_warehouse(spark)
    )


def patient_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master patient dimension after two upserts."""
    warehouse = create_scratch_warehouse(spark)
    master_data.upsert_patient_dim(_load_earlier_sources(spark, data_dir), warehouse)
    return master_data.upsert_patient_dim(
        Sources.from_tables(spark, data_dir), warehouse
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient identifier to a cluster of identifiers linked through shared ID lists."""
    return identity.build_identity_clusters(Sources.from_tables(spark, data_dir))


def patient_match_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match patients across feeds despite typos and missing values, and return match method and confidence."""
    return matching.patient_matches(Sources.from_tables(spark, data_dir))


def provider_crosswalk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider crosswalk after two upserts."""
    return _directory_after_two_runs(spark, data_dir, directories.PROVIDERS)


def facility_crosswalk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facility crosswalk after two upserts."""
    return _directory_after_two_runs(spark, data_dir, directories.FACILITIES)


def payer_crosswalk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payer crosswalk after two upserts."""
    return _directory_after_two_runs(spark, data_dir, directories.PAYERS)


def patient_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping encounters from all three feeds into stays for each master patient."""
    return master_data.load_stays(
        Sources.from_tables(spark, data_dir), create_scratch_warehouse(spark)
    )


def silver_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated results and vital signs from all feeds for each master patient."""
    return master_data.load_observations(
        Sources.from_tables(spark, data_dir), create_scratch_warehouse(spark)
    )
