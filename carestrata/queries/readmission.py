"""Queries for encounters, encounter volume and 30-day readmissions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carestrata.jobs import master_data, measures, risk
from carestrata.plans import (
    encounters,
    identity,
    patients,
    readmission,
    readmission_risk,
)
from carestrata.queries import RUN_TIME
from carestrata.sources.parsed import Sources
from carestrata.storage.scratch import create_scratch_warehouse, stage

# The risk model is trained as of this cutoff, and scores discharges at or after it.
TRAINING_TIME = datetime(2024, 1, 1)


def _load_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return encounters.silver_encounters(Sources.from_tables(spark, data_dir))


def silver_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter records from all three feeds, with a normalized class and length of stay."""
    encounters_df = master_data.load_encounters(
        Sources.from_tables(spark, data_dir), create_scratch_warehouse(spark)
    )
    return encounters_df.select(*encounters.COLUMNS)


def readmission_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discharge with 30-day readmission flags and timing, by encounter class."""
    warehouse = create_scratch_warehouse(spark)
    encounters_df = master_data.load_encounters(
        Sources.from_tables(spark, data_dir), warehouse
    )
    return measures.build_readmission_fact(encounters_df, warehouse)


def readmission_by_visit_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy fact table for reconciliation: CSV visits with the same code share an ID and flags."""
    silver_df = encounters.silver_encounters(
        Sources.from_tables(spark, data_dir), csv_id_column="code"
    )
    return readmission.readmission_fact(
        stage(silver_df.select(*encounters.COLUMNS)), pool_by_encounter_id=True
    )


def readmission_patient_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient dimension for the readmission fact table, with reported gender and birth date keys."""
    sources = Sources.from_tables(spark, data_dir).parsed_once(
        patients.READS, encounters.READS
    )
    discharges_df = readmission.index_discharges(encounters.silver_encounters(sources))
    return measures.build_readmission_patient_dim(
        patients.silver_patients(sources),
        discharges_df,
        create_scratch_warehouse(spark),
    )


def readmission_by_master_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly readmissions with patients linked across feeds, alongside the unlinked count."""
    sources = Sources.from_tables(spark, data_dir).parsed_once(
        identity.READS, encounters.READS
    )
    linked_df = identity.with_master_id(
        encounters.silver_encounters(sources), identity.patient_crosswalk(sources)
    )
    projected_df = linked_df.select(
        "patient_id", "mpi_id", "admit_ts", "discharge_ts", "class_norm"
    )
    return readmission.readmission_by_master_id(stage(projected_df))


def readmission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the risk model on historical discharges, and score later ones whose outcome is known as of `RUN_TIME`."""
    examples_df = risk.stage_examples(Sources.from_tables(spark, data_dir))
    model = risk.train_model(
        examples_df, create_scratch_warehouse(spark), TRAINING_TIME
    )
    holdout_df = readmission_risk.filter_by_discharge_date(
        examples_df, TRAINING_TIME, risk.get_label_cutoff(RUN_TIME)
    )
    return readmission_risk.score(model, holdout_df)


def monthly_denominators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of members and admissions per month."""
    return encounters.monthly_denominators(
        encounters.stays(_load_encounters(spark, data_dir))
    )


def monthly_members_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of members and admissions per month, plus cumulative members."""
    return encounters.monthly_members_approx(
        encounters.stays(_load_encounters(spark, data_dir))
    )


def length_of_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of length of stay, by feed and encounter class."""
    return encounters.length_of_stay_quantiles(_load_encounters(spark, data_dir))
