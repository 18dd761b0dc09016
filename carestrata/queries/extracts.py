"""CSV extract queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.jobs import bronze, enrolment
from carestrata.operators.shape import union_all
from carestrata.queries import RUN_TIME
from carestrata.sources import extracts
from carestrata.sources.feeds import Feeds
from carestrata.sources.parsed import Sources
from carestrata.storage.scratch import create_scratch_warehouse


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feeds.from_tables(spark, data_dir)["csv_lines"]


def csv_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV bronze load, and return the parsed records for all 18 entities."""
    return bronze.load_csv(_lines(spark, data_dir), create_scratch_warehouse(spark))[
        bronze.CSV_RECORDS
    ].select("entity", *extracts.LINEAGE_COLUMNS, "field_count", "field_values")


def csv_checked_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the observations extract with schema validation, and return both valid and quarantined records."""
    lines_df = extracts.filter_entity_lines(_lines(spark, data_dir), "observations")
    tables = bronze.load_with_quarantine(
        lines_df,
        create_scratch_warehouse(spark),
        "observations",
        extracts.OBSERVATION_COLUMNS,
    )
    return union_all(*tables.values())


def allergy_extract_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the allergy extracts, mapping columns by header name to handle schema drift between files."""
    lines_df = extracts.filter_entity_lines(_lines(spark, data_dir), "allergies")
    return extracts.map_columns_by_header(lines_df, extracts.ALLERGY_HEADERS)


def payer_member_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return covered members and coverage duration by payer and month."""
    sources = Sources.from_tables(spark, data_dir)
    return enrolment.load_member_months(
        sources, create_scratch_warehouse(spark), RUN_TIME.date()
    )[enrolment.MEMBER_MONTHS]
