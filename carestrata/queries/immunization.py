"""Immunization and vaccination coverage queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.jobs import measures
from carestrata.plans import immunization
from carestrata.sources.parsed import Sources
from carestrata.storage.scratch import create_scratch_warehouse, stage


def immunization_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all CSV and C-CDA immunizations, with CSV records enriched with patient and encounter details."""
    return measures.load_immunizations(
        Sources.from_tables(spark, data_dir), create_scratch_warehouse(spark)
    )


def dim_vaccine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed vaccine code with its clinical group and name."""
    return immunization.dim_vaccine(
        immunization.read_base_immunizations(Sources.from_tables(spark, data_dir))
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension spanning the earliest to the latest immunization."""
    return immunization.dim_date(
        immunization.read_base_immunizations(Sources.from_tables(spark, data_dir))
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities and states of immunized patients."""
    sources = Sources.from_tables(spark, data_dir)
    enriched_df = immunization.with_patient_details(
        immunization.read_csv_immunizations(sources), sources
    )
    return immunization.dim_location(
        immunization.union_ccda_immunizations(enriched_df, sources)
    )


def immunization_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return immunizations that have a date, enriched with vaccine group and name."""
    immunizations_df = immunization_union(spark, data_dir)
    return immunization.enrich_immunizations(
        immunizations_df, stage(immunization.dim_vaccine(immunizations_df))
    )


def immunization_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the immunization job, and return monthly and cumulative coverage per vaccine group and slice."""
    sources = Sources.from_tables(spark, data_dir)
    return measures.build_immunization(sources, create_scratch_warehouse(spark))[
        "immunization_coverage"
    ]
