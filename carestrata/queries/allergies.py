"""Allergy and adverse drug event (ADE) queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.functions.text import or_default
from carestrata.jobs import allergy_mart, measures
from carestrata.operators.lookup import lookup_join
from carestrata.operators.shape import project
from carestrata.plans import adverse_events, allergies, identity
from carestrata.queries import EARLIER_RUN_TIME, RUN_TIME
from carestrata.sources.parsed import ARRIVAL_COLUMN, CCDA, Sources
from carestrata.storage.scratch import create_scratch_warehouse, stage


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return adverse_events.ade_events(
        allergies.silver_allergy_from_feeds(Sources.from_tables(spark, data_dir))
    )


def allergy_feeds_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allergy records from all three feeds, conformed to a common schema."""
    return allergies.conform_allergies(Sources.from_tables(spark, data_dir)).drop(
        ARRIVAL_COLUMN
    )


def allergy_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return HL7 and CSV allergies with normalized names, groups, categories and severities, before deduplication."""
    normalized_df = allergies.normalize_allergies(
        allergies.conform_allergies(Sources.from_tables(spark, data_dir))
    )
    return normalized_df.filter(F.col("source_system") != CCDA).drop(ARRIVAL_COLUMN)


def silver_allergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver table of normalized, deduplicated allergies, clustered by patient and time."""
    return measures.load_allergies(
        Sources.from_tables(spark, data_dir), create_scratch_warehouse(spark)
    )


def allergen_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each HL7 allergen code to its standard name."""
    sources = Sources.from_tables(spark, data_dir)
    return allergies.standardize_allergens(sources, sources.feeds["allergen_map"])


def allergy_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the allergen dimension and allergy fact tables, and return the fact table."""
    sources = Sources.from_tables(spark, data_dir)
    silver_df = allergies.silver_allergy_from_feeds(sources)
    star_tables = measures.build_allergy_star(
        silver_df, sources.feeds["allergen_map"], create_scratch_warehouse(spark)
    )
    return star_tables["fact_allergy_event"]


def allergy_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the persistent allergen mart twice, and return each allergen's surrogate key and fact count per run."""
    sources = Sources.from_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)

    def refresh_and_count(run_sources: Sources, count_column: str) -> DataFrame:
        mart = allergy_mart.refresh_mart(run_sources, warehouse)
        counts_df = (
            mart[allergy_mart.FACT_TABLE]
            .groupBy("allergen_sk")
            .agg(F.count("*").alias(count_column))
        )
        return mart[allergy_mart.DIMENSION_TABLE].join(counts_df, "allergen_sk", "left")

    before_df = stage(
        refresh_and_count(
            Sources(sources.feeds.loaded_before(EARLIER_RUN_TIME)), "facts_before"
        ).drop("is_active")
    )
    join_keys = before_df.drop("allergen_sk", "facts_before").columns
    before_df = before_df.withColumnRenamed("allergen_sk", "first_run_sk")
    joined_df = lookup_join(
        refresh_and_count(sources, "facts_after"),
        before_df,
        join_keys,
        nulls_match=True,
    )
    count_columns = {
        name: or_default(name, 0) for name in ("facts_before", "facts_after")
    }
    return project(
        joined_df,
        *join_keys,
        "allergen_sk",
        "first_run_sk",
        "is_active",
        **count_columns,
    )


def dim_allergen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allergens referenced by the allergy fact table."""
    sources = Sources.from_tables(spark, data_dir)
    fact_df = allergies.build_allergy_fact(
        allergies.silver_allergy_from_feeds(sources), sources.feeds["allergen_map"]
    )
    return allergies.build_allergen_dimension(fact_df)


def ade_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one adverse event per patient, day and agent, with drug-induced events flagged."""
    silver_df = allergies.silver_allergy_from_feeds(
        Sources.from_tables(spark, data_dir)
    )
    return measures.build_ade_events(silver_df, create_scratch_warehouse(spark))[
        "ade_events"
    ]


def ade_drug_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adverse events caused by drugs."""
    return adverse_events.drug_events(_events(spark, data_dir))


def ade_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the adverse event job, and return the monthly rate of distinct agents per 100 members."""
    sources = Sources.from_tables(spark, data_dir)
    return measures.build_adverse_events(
        sources, create_scratch_warehouse(spark), RUN_TIME
    )["ade_rate_monthly"]


def ade_rate_by_master_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly ADE rate with patients linked across feeds, so each person counts as one member."""
    sources = Sources.from_tables(spark, data_dir).parsed_once(
        identity.READS, allergies.READS
    )
    silver_df = allergies.silver_allergy_from_feeds(
        sources, identity.patient_crosswalk(sources)
    )
    return adverse_events.monthly_rates(
        adverse_events.monthly_counts(adverse_events.ade_events(silver_df))
    )


def ade_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's history of adverse drug events."""
    return adverse_events.patient_history(_events(spark, data_dir), RUN_TIME)


def ade_patient_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate adverse events by patient and month."""
    return adverse_events.patient_months(_events(spark, data_dir))


def ade_top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 drugs by adverse event count."""
    return adverse_events.top_agents(_events(spark, data_dir))


def ade_patient_top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's top five drugs by adverse event count."""
    return adverse_events.patient_top_agents(_events(spark, data_dir))


def ade_monthly_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly breakdown of adverse events by feed and by severity."""
    return adverse_events.monthly_mix(_events(spark, data_dir))


def ade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's ADE history, top drugs and the rates for their latest event's month, in report order."""
    events_df = stage(_events(spark, data_dir))
    return adverse_events.summary(
        adverse_events.patient_history(events_df, RUN_TIME),
        adverse_events.monthly_rates(adverse_events.monthly_counts(events_df)),
        adverse_events.patient_top_agents(events_df),
    )
