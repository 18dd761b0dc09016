"""Incremental updates of medication errors, their monthly rates and their links to encounters.

The rules have no lookback limit, so they need a patient's full history. That history is summarized as a *profile*: the
distinct allergies and diagnoses, plus the latest prescription per drug and month. Profiles yield the same errors as
the underlying records.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.functions.times import truncate_to_month
from carestrata.incremental.changes import apply_count_deltas, to_signed_counts
from carestrata.incremental.denominators import STAYS_TABLE, keep_denominators
from carestrata.operators.shape import project, union_all
from carestrata.operators.signed import SIGN, compute_delta
from carestrata.plans import medication_errors as plans
from carestrata.session import run_concurrently
from carestrata.sources.parsed import ARRIVAL_COLUMN, HL7, Sources
from carestrata.storage.parts import PartitionedTable, BatchUpdate
from carestrata.storage.scratch import stage
from carestrata.storage.warehouse import Tables

READS = plans.READS

_PATIENT, _ERROR = ["patient_key"], ["error_id"]


def inputs(sources: Sources) -> Tables:
    return {name: plan(sources) for name, (plan, _) in plans.INPUTS.items()}


def keep_rates(
    update: BatchUpdate,
    changes: Mapping[str, DataFrame],
    rules: DataFrame,
    fact_time: datetime | None = None,
) -> PartitionedTable:
    """Apply the signed `inputs` and stays to `med_error_rates_monthly` and the tables behind it.

    With a `fact_time`, which `in_horizon` is then as of, `med_error_fact` is kept too.
    """
    spark = update.warehouse.spark
    stays = changes[STAYS_TABLE]
    errors, denominators = run_concurrently(
        spark,
        [
            partial(_update_errors, update, changes, rules),
            partial(keep_denominators, update, stays),
        ],
    )
    fact_tasks = (
        [partial(_update_error_fact, update, errors, stays, fact_time)]
        if fact_time
        else []
    )
    return run_concurrently(
        spark,
        [partial(_update_monthly_rates, update, errors, denominators), *fact_tasks],
    )[0]


def _update_errors(
    update: BatchUpdate, changes: Mapping[str, DataFrame], rules: DataFrame
) -> PartitionedTable:
    """Update the `med_errors` counts, keyed by patient. Rules run only for changed profiles and order numbers."""
    tasks = [
        partial(task, update, changes) for task in (_update_profiles, _update_orders)
    ]
    (profiles, current_profiles), orders = run_concurrently(
        update.warehouse.spark, tasks
    )
    medications, allergies, diagnoses = (
        current_profiles.filter(F.col("input") == name)
        for name in ("med_medications", "med_allergies", "med_diagnoses")
    )
    changed_error_ids = orders.changed.select(*_ERROR)
    is_request = F.col("input") == "med_cancelled_requests"
    current_orders, previous_orders = orders.with_and_without_change()
    detected_errors = plans.combine_errors(
        plans.detect_drug_allergy_errors(medications, allergies),
        plans.detect_contraindication_errors(medications, diagnoses, rules),
        plans.detect_cancelled_order_errors(
            current_orders.filter(is_request), current_orders.filter(~is_request)
        ),
    )

    errors = update.table(
        "med_errors", detected_errors.schema, key=_PATIENT, counts=[SIGN]
    )
    rule_errors = errors.before(
        profiles.touched, profiles.changed.select(*_PATIENT)
    ).filter(F.col("source_system") != HL7)
    # A cancellation is stored under one of the patients who had requested its order.
    cancellation_errors = errors.before(
        errors.places_of(previous_orders.filter(is_request)), changed_error_ids
    )
    return errors.change(
        compute_delta(
            detected_errors, rule_errors.union(cancellation_errors).drop(SIGN)
        )
    )


def _update_monthly_rates(
    update: BatchUpdate, errors: PartitionedTable, denominators: PartitionedTable
) -> PartitionedTable:
    """`med_error_rates_monthly`, in the months that gained or lost an error, a member or an admission."""
    deltas = to_signed_counts(
        plans.count_monthly_errors(errors.changed, SIGN), "med_error_events"
    )
    partitions = denominators.touched | denominators.places_of(deltas)
    volumes = denominators.after(partitions)

    def compute_rates(df: DataFrame) -> DataFrame:
        counts = df.groupBy("month_start").agg(
            F.sum("med_error_events").alias("med_error_events")
        )
        return plans.monthly_rates(counts.filter("med_error_events > 0"), volumes)

    layout = {"month": F.col("month_start"), "identity": ["month_start"]}
    rates = update.table(
        "med_error_rates_monthly", compute_rates(deltas).schema, **layout
    )
    return apply_count_deltas(rates, partitions, deltas, compute_rates)


def _update_error_fact(
    update: BatchUpdate,
    errors: PartitionedTable,
    changed_stays: DataFrame,
    run_time: datetime,
) -> PartitionedTable:
    """Update `med_error_fact`, relinking changed errors and those in months overlapping the patient's changed stays.

    An error's `in_horizon` is as of the last batch that linked it.
    """
    valid_stays = changed_stays.dropna(subset=[*_PATIENT, "term"])
    spans = project(
        valid_stays,
        *_PATIENT,
        SIGN,
        month=truncate_to_month("start_dt"),
        last=truncate_to_month("end_dt"),
    ).filter("last > month")
    stays, long_stays = run_concurrently(
        update.warehouse.spark,
        [
            partial(
                update.change,
                STAYS_TABLE,
                valid_stays,
                key=_PATIENT,
                month=truncate_to_month("start_dt"),
                identity=[ARRIVAL_COLUMN],
            ),
            partial(
                update.change, "med_long_stays", spans, key=_PATIENT, counts=[SIGN]
            ),
        ],
    )
    errors_to_link = errors.changed.filter(f"{SIGN} > 0").drop(SIGN)
    if not update.is_first:
        month_range = F.struct(
            _padding_boundary_month("start_dt", -1).alias("low"),
            _padding_boundary_month("coalesce(end_dt, start_dt)", 1).alias("high"),
        )
        stay_ranges = stays.changed.groupBy(*_PATIENT).agg(
            F.collect_set(month_range).alias("reaches")
        )
        candidate_errors = errors.after(
            errors.places_like(stays.touched), stay_ranges.select(*_PATIENT)
        ).join(stay_ranges, _PATIENT)
        month = truncate_to_month("incident_datetime")
        affected_errors = candidate_errors.filter(
            F.exists(
                "reaches", lambda bounds: month.between(bounds["low"], bounds["high"])
            )
        )
        errors_to_link = stage(
            errors_to_link.union(
                affected_errors.select(*errors_to_link.columns)
            ).distinct()
        )

    boundary_month = F.explode(
        F.array(
            _padding_boundary_month("incident_datetime", -1),
            _padding_boundary_month("incident_datetime", 1),
        )
    )
    lookup_months = (
        project(errors_to_link, *_PATIENT, asked=boundary_month).dropna().distinct()
    )
    candidate_spans = long_stays.after(
        long_stays.places_like(stays.touched | errors.touched),
        lookup_months.select(*_PATIENT),
    )
    months_by_patient = lookup_months.groupBy(*_PATIENT).agg(
        F.collect_set("asked").alias("asked")
    )
    overlapping_spans = candidate_spans.join(months_by_patient, _PATIENT).filter(
        "exists(asked, one -> one BETWEEN month AND last)"
    )
    candidate_stays = stays.after(
        stays.places_of(
            lookup_months.union(overlapping_spans.select(*_PATIENT, "month")),
            F.col("asked"),
        )
    )

    recomputed = plans.error_fact(errors_to_link, candidate_stays, run_time)
    layout = {
        "key": _PATIENT,
        "month": truncate_to_month("incident_datetime"),
        "identity": _ERROR,
    }
    fact = update.table("med_error_fact", recomputed.schema, **layout)
    stale_errors = union_all(errors_to_link, errors.changed)
    return fact.change(
        compute_delta(
            recomputed,
            fact.before(fact.places_of(stale_errors), stale_errors.select(*_ERROR)),
        )
    )


def _padding_boundary_month(time: str, direction: int) -> Column:
    """Return the month of `time` shifted backward (-1) or forward (1) by the encounter padding."""
    return truncate_to_month(F.expr(time) + F.lit(direction * plans.ENCOUNTER_PADDING))


def _union_changes(changes: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        *(df.withColumn("input", F.lit(name)) for name, df in changes.items())
    )


def _update_profiles(
    update: BatchUpdate, changes: Mapping[str, DataFrame]
) -> tuple[PartitionedTable, DataFrame]:
    """Update the `med_profiles` counts. Return the table and the full profile of each affected patient."""
    valid_changes = {
        name: changes[name].dropna(subset=[*_PATIENT, "term"])
        for name in ("med_medications", "med_allergies", "med_diagnoses")
    }
    month = truncate_to_month("start_dt")
    medications = update.change(
        "med_medications",
        valid_changes["med_medications"],
        key=_PATIENT,
        month=month,
        identity=[ARRIVAL_COLUMN],
    )
    after, before = (
        df.groupBy(*_PATIENT, "term", month.alias("month")).agg(
            F.max("start_dt").alias("start_dt")
        )
        for df in medications.with_and_without_change("term")
    )
    deltas = _union_changes(
        valid_changes | {"med_medications": compute_delta(after, before)}
    ).drop(ARRIVAL_COLUMN, "month")
    profiles = update.change("med_profiles", deltas, key=_PATIENT, counts=[SIGN])
    current_profiles, _ = profiles.with_and_without_change()
    return profiles, (
        stage(current_profiles) if profiles.touched.parts else current_profiles
    )


def _update_orders(
    update: BatchUpdate, changes: Mapping[str, DataFrame]
) -> PartitionedTable:
    deltas = _union_changes(
        {name: changes[name] for name in ("med_cancelled_requests", "med_orders")}
    )
    keyed_deltas = deltas.withColumn("error_id", plans.cancellation_id())
    return update.change("med_orders", keyed_deltas, key=_ERROR, counts=[SIGN])
