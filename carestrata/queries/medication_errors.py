"""Medication error queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.jobs import measures
from carestrata.plans import encounters, medication_errors
from carestrata.queries import RUN_TIME
from carestrata.sources.parsed import Sources
from carestrata.storage.scratch import create_scratch_warehouse


def med_unified_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the inputs to the error rules: medications, allergies, diagnoses and encounters from all feeds."""
    input_specs = [
        medication_errors.INPUTS[name]
        for name in ("med_medications", "med_allergies", "med_diagnoses")
    ]
    sources = Sources.from_tables(spark, data_dir).parsed_once(
        encounters.READS, *(reads for _, reads in input_specs)
    )
    stays_df = encounters.stays(encounters.silver_encounters(sources))
    return medication_errors.union_inputs(
        *(plan(sources) for plan, _ in input_specs), stays_df
    )


def med_error_drug_allergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medications given to patients with a recorded allergy to them."""
    sources = Sources.from_tables(spark, data_dir)
    inputs = measures.load_error_inputs(
        sources, create_scratch_warehouse(spark), "med_medications", "med_allergies"
    )
    return medication_errors.detect_drug_allergy_errors(
        inputs["med_medications"], inputs["med_allergies"]
    )


def med_error_contraindication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medications contraindicated by any diagnosis in the patient's history, according to the rule table."""
    sources = Sources.from_tables(spark, data_dir)
    inputs = measures.load_error_inputs(
        sources, create_scratch_warehouse(spark), "med_medications", "med_diagnoses"
    )
    rules_df = sources.feeds["contraindication_rules"]
    return medication_errors.detect_contraindication_errors(
        inputs["med_medications"], inputs["med_diagnoses"], rules_df
    )


def med_error_order_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancelled HL7 orders with their patient and ordering provider."""
    sources = Sources.from_tables(spark, data_dir)
    cancelled_df = medication_errors.cancelled_requests(sources)
    orders_df = medication_errors.orders(sources)
    return medication_errors.detect_cancelled_order_errors(cancelled_df, orders_df)


def med_error_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors from all three rules, deduplicated and linked to an encounter."""
    sources = Sources.from_tables(spark, data_dir)
    return measures.build_error_fact(
        sources, create_scratch_warehouse(spark), RUN_TIME
    )["med_error_fact"]


def med_error_rates_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the medication-error job, and return monthly errors per 1,000 members and per 1,000 encounters."""
    sources = Sources.from_tables(spark, data_dir)
    return measures.build_medication_errors(
        sources, create_scratch_warehouse(spark), RUN_TIME
    )["med_error_rates_monthly"]
