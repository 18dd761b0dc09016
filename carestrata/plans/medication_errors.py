"""Medication errors: three detection rules, encounter linkage, and monthly rates.

An `error_id` hashes the attributes that identify an error, excluding its date. Recurring errors are therefore
deduplicated to the latest occurrence, with a null timestamp treated as the latest.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestrata.functions.numbers import rate
from carestrata.functions.text import hash_key, or_default, patient_key, trim_to_null
from carestrata.functions.times import (
    parse_hl7_timestamp_ntz,
    parse_iso_timestamp_ntz,
    truncate_to_month,
    timestamp_ntz_literal,
)
from carestrata.operators.containment import join_on_substring
from carestrata.operators.lookup import lookup_join
from carestrata.operators.ranking import keep_first_per_key
from carestrata.operators.shape import project, union_all
from carestrata.operators.timeline import join_nearest_interval
from carestrata.sources.feeds import SCHEMAS
from carestrata.sources.parsed import ARRIVAL_COLUMN, HL7, ReadSpec, Sources

ENCOUNTER_PADDING = timedelta(hours=48)
HORIZON_START = datetime(2008, 1, 1)

# Clinical context columns, which default to 'UNKNOWN' when a rule does not populate them.
CONTEXT_COLUMNS = ("severity", "reaction", "ordering_provider_id")


def _label_columns(
    error_type: str, source_system: str, **extra_labels: str
) -> dict[str, Column]:
    labels = {"error_type": error_type, "source_system": source_system, **extra_labels}
    return {name: F.lit(value) for name, value in labels.items()}


def medications(sources: Sources) -> DataFrame:
    """Return prescriptions. `term` concatenates code and description so that a rule can match either."""
    term = trim_to_null(F.concat_ws(" ", "code", "description"))
    csv_df = sources.extract("medications")
    ccda_df = sources.document_rows("medications")
    return union_all(
        project(
            csv_df,
            ARRIVAL_COLUMN,
            patient_key=patient_key("patient"),
            term=term,
            start_dt=parse_iso_timestamp_ntz("start_raw"),
        ),
        project(
            ccda_df,
            ARRIVAL_COLUMN,
            patient_key=patient_key("patient_id"),
            term=term,
            start_dt="start_iso",
        ),
    )


def allergies(sources: Sources) -> DataFrame:
    """Return allergies with the allergen as `term`. Blank allergens are dropped, as they would match every drug."""
    csv_columns = {
        "term": "description",
        "reaction": "description1",
        "severity": "severity1",
    }
    al1_columns = {
        "term": "allergen_text",
        "reaction": "reaction_first",
        "severity": "severity_desc",
    }
    records_df = union_all(
        project(sources.extract("allergies"), ARRIVAL_COLUMN, "patient", **csv_columns),
        project(
            sources.segment("AL1", *al1_columns.values()),
            ARRIVAL_COLUMN,
            patient="patient_id_list",
            **al1_columns,
        ),
        project(
            sources.document_rows("allergies"),
            ARRIVAL_COLUMN,
            patient="patient_id",
            term="substance_desc",
        ),
    )
    trimmed_columns = {name: trim_to_null(name) for name in csv_columns}
    return project(
        records_df,
        ARRIVAL_COLUMN,
        patient_key=patient_key("patient"),
        **trimmed_columns,
    ).filter("term IS NOT NULL")


def diagnoses(sources: Sources) -> DataFrame:
    """Return diagnoses with their code as `term`."""
    records_df = union_all(
        project(sources.extract("conditions"), ARRIVAL_COLUMN, "patient", "code"),
        project(
            sources.segment("DG1", "diagnosis_code"),
            ARRIVAL_COLUMN,
            patient="patient_id_list",
            code="diagnosis_code",
        ),
        project(
            sources.document_rows("problems"),
            ARRIVAL_COLUMN,
            "code",
            patient="patient_id",
        ),
    )
    return project(
        records_df,
        ARRIVAL_COLUMN,
        patient_key=patient_key("patient"),
        term=trim_to_null("code"),
    )


def cancelled_requests(sources: Sources) -> DataFrame:
    """Return HL7 observation requests with result status X (cancelled)."""
    requests_df = sources.segment(
        "OBR", "placer_order_number", "observation_dt_raw", "result_status"
    )
    return project(
        requests_df.filter(F.col("result_status").isin("X", "x")),
        ARRIVAL_COLUMN,
        "placer_order_number",
        patient_key=hash_key("patient_id_list"),
        observed_at=parse_hl7_timestamp_ntz("observation_dt_raw"),
    )


def orders(sources: Sources) -> DataFrame:
    """Return HL7 order transactions that have a placer order number."""
    transactions_df = sources.segment(
        "ORC", "placer_order_number", "transaction_dt_raw", "ordering_provider_id"
    )
    return project(
        transactions_df.filter("placer_order_number != ''"),
        ARRIVAL_COLUMN,
        "placer_order_number",
        "ordering_provider_id",
        ordered_at=parse_hl7_timestamp_ntz("transaction_dt_raw"),
    )


# Rule inputs: table name -> (plan function, read spec).
INPUTS = {
    "med_medications": (medications, ReadSpec(parts=("medications",))),
    "med_allergies": (allergies, ReadSpec(segments=("AL1",), parts=("allergies",))),
    "med_diagnoses": (diagnoses, ReadSpec(segments=("DG1",), parts=("problems",))),
    "med_cancelled_requests": (cancelled_requests, ReadSpec(segments=("OBR",))),
    "med_orders": (orders, ReadSpec(segments=("ORC",))),
}
READS = sum((read_spec for _, read_spec in INPUTS.values()), ReadSpec())


def union_inputs(
    medications_df: DataFrame,
    allergies_df: DataFrame,
    diagnoses_df: DataFrame,
    stays_df: DataFrame,
) -> DataFrame:
    """Union the four patient-level inputs, tagging each row with its `input_name`."""
    inputs = {
        "medication": medications_df,
        "allergy": allergies_df,
        "diagnosis": diagnoses_df,
        "encounter": stays_df,
    }
    combined_df = union_all(
        *(df.withColumn("input_name", F.lit(name)) for name, df in inputs.items())
    )
    return combined_df.select(
        "input_name",
        "patient_key",
        "term",
        "reaction",
        "severity",
        "start_dt",
        "end_dt",
    )


def _match_prescriptions_to_terms(
    medications_df: DataFrame,
    patients_df: DataFrame,
    terms_df: DataFrame,
    term_column: str,
) -> DataFrame:
    """Return the latest start time and prescription count per patient, medication `term` and matching substring.

    Only patients in `patients_df` are included. Substring matching runs once on the distinct terms of each side, so the
    rules need only equi-joins and never cross join a patient's medications with their allergies or diagnoses.
    """
    medications_df = medications_df.dropna(subset=["patient_key", "term"])
    latest_start = F.when(F.count("start_dt") == F.count("*"), F.max("start_dt"))
    patient_medications_df = medications_df.groupBy("patient_key", "term").agg(
        F.count("*").alias("prescriptions"), latest_start.alias("incident_datetime")
    )
    at_risk_df = lookup_join(
        patient_medications_df,
        patients_df.select("patient_key").distinct(),
        ["patient_key"],
        "left_semi",
    )
    return join_on_substring(
        at_risk_df, "term", terms_df, term_column, texts=medications_df
    )


def detect_drug_allergy_errors(
    medications_df: DataFrame, allergies_df: DataFrame
) -> DataFrame:
    """Find medications whose term contains one of the patient's allergens, ignoring case and which was recorded first."""
    allergens_df = project(
        allergies_df.filter("patient_key IS NOT NULL"),
        "patient_key",
        "reaction",
        "severity",
        allergen=F.upper("term"),
        allergen_as_hashed=F.lower("term"),
    )
    candidates_df = _match_prescriptions_to_terms(
        medications_df.withColumn("term", F.upper("term")),
        allergens_df,
        allergens_df,
        "allergen",
    )
    allergen_counts_df = allergens_df.groupBy(*allergens_df.columns).agg(
        F.count("*").alias("records")
    )
    conflicts_df = lookup_join(
        candidates_df, allergen_counts_df, ["patient_key", "allergen"], "inner"
    ).withColumn(
        "error_id",
        hash_key("patient_key", "term", "allergen_as_hashed", "reaction", "severity"),
    )
    # Rows share an ID only if their hash inputs concatenate to the same string, so the window partitions are tiny.
    match_count = F.sum(F.col("prescriptions") * F.col("records")).over(
        Window.partitionBy("error_id")
    )
    order_by = [
        F.desc_nulls_first("incident_datetime"),
        F.asc_nulls_last("reaction"),
        F.asc_nulls_last("severity"),
    ]
    errors_df = keep_first_per_key(
        conflicts_df.withColumn("match_count", match_count), ["error_id"], order_by
    )
    return _select_error_columns(
        errors_df.withColumns(
            _label_columns(
                "MEDICATION", "UNIFIED", error_rule_code="DRUG_ALLERGY_CONFLICT"
            )
        ),
        "severity",
        "reaction",
        "source_system",
        "match_count",
    )


def build_rule_table(
    spark: SparkSession, pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a `contraindication_rules` table from (drug, diagnosis) pairs, numbered in input order."""
    rules = [
        (*pair, f"CONTRA_RULE_{number:03d}", None)
        for number, pair in enumerate(pairs, 1)
    ]
    return spark.createDataFrame(rules, SCHEMAS["contraindication_rules"])


def detect_contraindication_errors(
    medications_df: DataFrame, diagnoses_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Find medications whose term contains a rule's drug, for patients who ever had that rule's diagnosis.

    Drug matching is case-sensitive; diagnosis matching is not.
    `rules_df` can be any size and must have `drug_text_or_code`, `contra_dx_code` and `rule_id`.
    """
    rules_df = rules_df.filter(
        "trim(drug_text_or_code) != '' AND trim(contra_dx_code) != ''"
    )
    distinct_rules_df = rules_df.groupBy("drug_text_or_code", "contra_dx_code").agg(
        F.min("rule_id").alias("error_rule_code")
    )
    contra_codes_df = project(rules_df, lowered=F.lower("contra_dx_code")).distinct()
    history_df = (
        lookup_join(
            diagnoses_df.withColumn("lowered", F.lower("term")),
            contra_codes_df,
            ["lowered"],
            "left_semi",
        )
        .groupBy("patient_key", "lowered")
        .agg(F.min("term").alias("condition_code"))
    )
    candidates_df = _match_prescriptions_to_terms(
        medications_df, history_df, rules_df, "drug_text_or_code"
    )
    candidates_df = lookup_join(
        candidates_df, distinct_rules_df, ["drug_text_or_code"], "inner"
    )
    matched_df = lookup_join(
        candidates_df,
        history_df,
        {"patient_key": "patient_key", "lowered": F.lower("contra_dx_code")},
        "inner",
    )
    errors_df = keep_first_per_key(
        matched_df.withColumn(
            "error_id",
            hash_key("patient_key", F.upper("term"), "contra_dx_code", F.lit("CONTRA")),
        ),
        ["error_id"],
        [
            F.desc_nulls_first("incident_datetime"),
            F.asc_nulls_last("error_rule_code"),
            "condition_code",
        ],
    )
    return _select_error_columns(
        errors_df.withColumns(_label_columns("MEDICATION", "UNIFIED")),
        "condition_code",
        "source_system",
    )


def cancellation_id() -> Column:
    return hash_key("placer_order_number", F.lit("CANCELLED"))


def detect_cancelled_order_errors(
    cancelled_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Return one error per cancelled placer order number, using the request time or, if null, the order time.

    A request with a timestamp takes its provider from the last order to arrive; one without takes both time and provider
    from the latest order by `ordered_at`. Pre-aggregating to these two orders per number avoids join fan-out.
    """
    order_struct = F.struct("ordered_at", "ordering_provider_id")
    order_lookup_df = orders_df.groupBy("placer_order_number").agg(
        F.max_by(order_struct, ARRIVAL_COLUMN).alias("last_order"),
        F.max_by(
            order_struct, F.struct(F.isnull("ordered_at"), "ordered_at", ARRIVAL_COLUMN)
        ).alias("latest_order"),
    )
    requests_df = lookup_join(
        cancelled_df, order_lookup_df, ["placer_order_number"]
    ).withColumns(
        {
            "error_id": cancellation_id(),
            "incident_datetime": F.coalesce("observed_at", "latest_order.ordered_at"),
            "ordering_provider_id": F.nvl2("observed_at", "last_order", "latest_order")[
                "ordering_provider_id"
            ],
            **_label_columns("PROCEDURE", HL7, error_rule_code="ORDER_CANCELLED"),
        }
    )
    errors_df = keep_first_per_key(
        requests_df,
        ["error_id"],
        [F.desc_nulls_first("incident_datetime"), F.desc(ARRIVAL_COLUMN)],
    )
    return _select_error_columns(errors_df, "ordering_provider_id", "source_system")


def _select_error_columns(errors_df: DataFrame, *extra_columns: str) -> DataFrame:
    return errors_df.select(
        "error_id",
        "patient_key",
        "incident_datetime",
        "error_type",
        "error_rule_code",
        *extra_columns,
    )


def combine_errors(*error_dfs: DataFrame) -> DataFrame:
    """Union the rule outputs, deduplicate by `error_id` and fill missing context with 'UNKNOWN'."""
    order_by = [
        F.desc_nulls_first("incident_datetime"),
        F.asc_nulls_last("error_rule_code"),
    ]
    errors_df = keep_first_per_key(
        union_all(*error_dfs), ["error_id"], order_by
    ).fillna("UNKNOWN", list(CONTEXT_COLUMNS))
    return _select_error_columns(
        errors_df, *CONTEXT_COLUMNS, "condition_code", "source_system"
    )


def detect_errors(inputs: dict[str, DataFrame], rules_df: DataFrame) -> DataFrame:
    """Run the three detection rules on the `INPUTS` tables and combine the results."""
    return combine_errors(
        detect_drug_allergy_errors(inputs["med_medications"], inputs["med_allergies"]),
        detect_contraindication_errors(
            inputs["med_medications"], inputs["med_diagnoses"], rules_df
        ),
        detect_cancelled_order_errors(
            inputs["med_cancelled_requests"], inputs["med_orders"]
        ),
    )


def error_fact(
    errors_df: DataFrame,
    stays_df: DataFrame,
    run_time: datetime,
    horizon_start: datetime = HORIZON_START,
) -> DataFrame:
    """Link each `combine_errors` row to the patient's stay with the nearest start, among stays within 48 hours of it.

    `in_horizon` flags incidents between `horizon_start` and `run_time`; rows outside that range are kept.
    """
    intervals_df = stays_df.withColumnRenamed("term", "encounter_key")
    linked_df = join_nearest_interval(
        errors_df,
        intervals_df,
        ["patient_key"],
        "incident_datetime",
        "start_dt",
        "end_dt",
        "encounter_key",
        ENCOUNTER_PADDING,
    )
    in_horizon = F.col("incident_datetime").between(
        timestamp_ntz_literal(horizon_start), timestamp_ntz_literal(run_time)
    )
    detail_columns = errors_df.drop("error_id").columns
    return project(
        linked_df,
        "error_id",
        "encounter_key",
        *detail_columns,
        in_horizon=or_default(in_horizon, False),
    )


def count_monthly_errors(errors_df: DataFrame, *group_columns: str) -> DataFrame:
    """Count errors by incident month and `group_columns`. Undated errors are grouped under a null month."""
    month = truncate_to_month("incident_datetime").alias("month_start")
    return errors_df.groupBy(month, *group_columns).agg(
        F.count("*").alias("med_error_events")
    )


def monthly_rates(
    monthly_errors_df: DataFrame, denominators_df: DataFrame
) -> DataFrame:
    """Add rates per 1,000 members and encounters to `count_monthly_errors`; 0 if the denominator is zero or missing."""
    volumes_df = denominators_df.withColumnRenamed("admissions", "encounters")
    return monthly_errors_df.join(volumes_df, "month_start", "left").withColumns(
        {
            "med_errors_per_1000": or_default(
                rate("med_error_events", "members", per=1000), 0.0
            ),
            "med_errors_per_1000_encounters": or_default(
                rate("med_error_events", "encounters", per=1000), 0.0
            ),
        }
    )
