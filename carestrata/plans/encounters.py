"""Encounters from all three feeds with timezone-naive timestamps, and the volume measures derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from carestrata.functions.text import classify, hash_key, patient_key, trim_to_null
from carestrata.functions.times import (
    DAY,
    MINUTE,
    parse_hl7_timestamp_ntz,
    parse_iso_timestamp_ntz,
    format_key_timestamp,
    truncate_to_month,
    ntz_to_epoch_seconds,
)
from carestrata.operators.shape import project, union_all
from carestrata.sources.parsed import ARRIVAL_COLUMN, CCDA, CSV, HL7, ReadSpec, Sources

READS = ReadSpec(segments=("PV1",), parts=("encounters",))

# The known encounter classes, with their abbreviations.
CLASSES = {
    "INPATIENT": ("I", "IP"),
    "OUTPATIENT": ("O", "OP"),
    "EMERGENCY": ("E", "ED"),
    "OBSERVATION": ("OBS",),
}
UNKNOWN_CLASS = "UNKNOWN"

COLUMNS = (
    "encounter_id",
    "patient_id",
    "admit_ts",
    "discharge_ts",
    "encounter_class",
    "preadmit_number",
    "facility_id",
    "source_system",
    "class_norm",
    "los_days",
)

# 2^15 registers give a standard error of 0.6% and use 16 KB per month.
SKETCH_SIZE_LOG2 = 15
# The relative rank error of a quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 2_000


def silver_encounters(sources: Sources, csv_id_column: str = "id") -> DataFrame:
    """Return one row per encounter record with `COLUMNS`, `source_patient_id` and `arrival`, preserving duplicates.

    For HL7, `patient_id` is the message's full id list and `source_patient_id` is the preferred id from that list.
    C-CDA encounters have no id or class, so they get a hash id and default to outpatient.
    """
    csv_df = project(
        sources.extract("encounters"),
        ARRIVAL_COLUMN,
        encounter_id=csv_id_column,
        patient_id="patient",
        source_patient_id="patient",
        admit_ts=parse_iso_timestamp_ntz("start_raw"),
        discharge_ts=parse_iso_timestamp_ntz("stop_raw"),
        encounter_class="encounterclass",
        source_system=F.lit(CSV),
    )
    pv1_columns = (
        "visit_number",
        "admit_dt_raw",
        "discharge_dt_raw",
        "patient_class",
        "preadmit_number",
        "loc_facility",
    )
    hl7_df = project(
        sources.segment("PV1", *pv1_columns),
        ARRIVAL_COLUMN,
        encounter_id="visit_number",
        patient_id="patient_id_list",
        source_patient_id="patient_id",
        admit_ts=parse_hl7_timestamp_ntz("admit_dt_raw"),
        discharge_ts=parse_hl7_timestamp_ntz("discharge_dt_raw"),
        encounter_class="patient_class",
        preadmit_number=trim_to_null("preadmit_number"),
        facility_id=trim_to_null("loc_facility"),
        source_system=F.lit(HL7),
    )
    ccda_df = project(
        sources.document_rows("encounters"),
        ARRIVAL_COLUMN,
        "patient_id",
        encounter_id=hash_key(
            "document_id", format_key_timestamp("start_iso"), separator="|"
        ),
        source_patient_id="patient_id",
        admit_ts="start_iso",
        discharge_ts="stop_iso",
        encounter_class=F.lit("OUTPATIENT"),
        source_system=F.lit(CCDA),
    )
    encounters_df = union_all(csv_df, hl7_df, ccda_df).withColumn(
        "encounter_class", F.upper(F.trim("encounter_class"))
    )
    source_class = F.col("encounter_class")
    los_minutes = F.floor(ntz_to_epoch_seconds("discharge_ts") / MINUTE) - F.floor(
        ntz_to_epoch_seconds("admit_ts") / MINUTE
    )
    derived_columns = {
        "class_norm": classify(
            [
                (source_class.isin(name, *abbreviations), name)
                for name, abbreviations in CLASSES.items()
            ],
            UNKNOWN_CLASS,
        ),
        "los_days": los_minutes / (DAY // MINUTE),
    }
    return encounters_df.withColumns(derived_columns).select(
        *COLUMNS, "source_patient_id", ARRIVAL_COLUMN
    )


def stays(encounters_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project `silver_encounters` to patient stays, with the encounter id as `term`. Missing ids become null."""
    return project(
        encounters_df,
        *extra_columns,
        patient_key=patient_key("patient_id"),
        term=trim_to_null("encounter_id"),
        start_dt="admit_ts",
        end_dt="discharge_ts",
    )


def _group_by_month(stays_df: DataFrame) -> GroupedData:
    return stays_df.filter("start_dt IS NOT NULL").groupBy(
        truncate_to_month("start_dt").alias("month_start")
    )


def monthly_denominators(stays_df: DataFrame) -> DataFrame:
    """Compute exact distinct counts of `members` and `admissions` from `stays`, per admission month."""
    return _group_by_month(stays_df).agg(
        F.count_distinct("patient_key").alias("members"),
        F.count_distinct("term").alias("admissions"),
    )


def monthly_members_approx(stays_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct counts from `stays` with HyperLogLog. Only sketches are shuffled."""
    sketches_df = _group_by_month(stays_df).agg(
        F.count("*").alias("encounter_rows"),
        F.hll_sketch_agg("patient_key", SKETCH_SIZE_LOG2).alias("member"),
        F.hll_sketch_agg("term", SKETCH_SIZE_LOG2).alias("admission"),
    )
    # An unpartitioned window is safe here because there is only one row per calendar month.
    running_window = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return project(
        sketches_df,
        "month_start",
        "encounter_rows",
        members_approx=F.hll_sketch_estimate("member"),
        members_to_date_approx=F.hll_sketch_estimate(
            F.hll_union_agg("member").over(running_window)
        ),
        admissions_approx=F.hll_sketch_estimate("admission"),
    )


def length_of_stay_quantiles(
    encounters_df: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute the count, maximum and approximate percentiles of non-negative lengths of stay, per feed and class."""
    estimates = F.percentile_approx(
        "los_days", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        encounters_df.filter("los_days >= 0")
        .groupBy("source_system", "class_norm")
        .agg(
            F.count("*").alias("stays"),
            F.max("los_days").alias("max_los_days"),
            *(
                estimates[i].alias(f"p{percentile}_los_days")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
