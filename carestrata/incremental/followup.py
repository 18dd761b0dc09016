"""Incremental follow-up tables. Each batch recomputes only affected encounters and reads only the relevant months."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.functions.text import is_identified
from carestrata.functions.times import utc_month
from carestrata.incremental.changes import apply_count_deltas, to_signed_counts
from carestrata.operators.shape import project, union_all
from carestrata.operators.signed import SIGN, compute_delta, consolidate_counts
from carestrata.plans import followup
from carestrata.plans.followup import SilverTables
from carestrata.session import run_concurrently
from carestrata.sources.parsed import ARRIVAL_COLUMN, Sources
from carestrata.storage.parts import PartitionedTable, RowLocations, BatchUpdate
from carestrata.storage.scratch import stage
from carestrata.storage.warehouse import Tables

READS = followup.READS
MONTHLY_KEY = ("kpi_month", "provider_id", "facility_id", "payer_id")

# The timestamp column that determines each silver table's month partition.
_TIMESTAMP_COLUMNS = dict(
    zip(followup.SILVER_TABLES, ("admit_ts", "notif_ts", "contact_ts"))
)
_ENCOUNTER_KEY = ("mpi_id", "encounter_id")


class EventTables(NamedTuple):
    encounters: PartitionedTable
    notifications: PartitionedTable
    contacts: PartitionedTable


class _MonthIndexes(NamedTuple):
    """Month indexes for partition pruning: notifications and evidence by encounter, and activity by patient."""

    notified: PartitionedTable
    evidence: PartitionedTable
    patients: PartitionedTable

    def of_patients(self, places: RowLocations, rows: DataFrame) -> DataFrame:
        """Return the index entries for the patients in `rows`, given those rows' locations in a silver table."""
        return self.patients.after(
            self.patients.places_like(places), rows.select("mpi_id")
        )


def inputs(sources: Sources, patient_map: DataFrame | None = None) -> Tables:
    return {
        name: plan(sources, patient_map)
        for name, plan in followup.SILVER_TABLES.items()
    }


def update_events(update: BatchUpdate, changes: Mapping[str, DataFrame]) -> EventTables:
    """Apply the `inputs` deltas to the three silver tables."""

    def update_table(name: str) -> PartitionedTable:
        return update.change(
            name,
            changes[name],
            key=["mpi_id"],
            month=utc_month(_TIMESTAMP_COLUMNS[name]),
            identity=[ARRIVAL_COLUMN],
        )

    return EventTables(
        *run_concurrently(
            update.warehouse.spark,
            [partial(update_table, name) for name in _TIMESTAMP_COLUMNS],
        )
    )


def keep_monthly(
    update: BatchUpdate, changes: Mapping[str, DataFrame]
) -> PartitionedTable:
    """Run `update_events`, update `followup_flags`, then update `followup_monthly` from only the changed flags."""
    events = update_events(update, changes)
    flags = _update_flags(update, events, _update_month_indexes(update, events))
    counts = followup.monthly_counts(flags.changed, SIGN)
    deltas = to_signed_counts(
        counts, "disch_notif_cnt", "eligible_cnt", "followup_48h_cnt"
    )

    def aggregate_monthly(rows: DataFrame) -> DataFrame:
        return followup.compute_monthly_rates(rows).filter("disch_notif_cnt > 0")

    monthly = update.table(
        "followup_monthly",
        aggregate_monthly(deltas).schema,
        month=F.col("kpi_month"),
        identity=MONTHLY_KEY,
    )
    return apply_count_deltas(
        monthly, monthly.places_like(flags.touched), deltas, aggregate_monthly
    )


def _readmission_boundary_month(time: str, direction: int) -> Column:
    """Return the month of the readmission window boundary after (`direction=1`) or before (`direction=-1`) `time`."""
    return utc_month(
        F.expr(f"{time} + {direction} * INTERVAL {followup.WINDOW_HOURS + 2} HOURS")
    )


def _with_encounter_hash(encounters: DataFrame) -> DataFrame:
    """Add `encounter`, a 64-bit hash of the encounter key. A collision only causes extra months to be read."""
    return encounters.withColumn("encounter", F.xxhash64(*_ENCOUNTER_KEY))


def _build_index_entries(rows: DataFrame) -> DataFrame:
    """Build signed encounter-to-month index entries.

    Rows missing a patient or encounter ID are skipped: they never join, so their notifications need no later lookup.
    """
    identified = rows.filter(is_identified("mpi_id") & F.isnotnull("encounter_id"))
    return _with_encounter_hash(identified).select("encounter", "month", SIGN)


def _update_month_indexes(update: BatchUpdate, events: EventTables) -> _MonthIndexes:
    stays, notifications, contacts = (
        table.changed.withColumn("month", utc_month(_TIMESTAMP_COLUMNS[table.name]))
        for table in events
    )
    window_months = F.array_compact(
        F.array(
            utc_month("discharge_ts"), _readmission_boundary_month("discharge_ts", 1)
        )
    )
    evidence = stays.withColumn(
        "month", F.explode(F.array_union(F.array("month"), window_months))
    )
    discharges = project(
        stays,
        "mpi_id",
        SIGN,
        kind=F.lit("stay"),
        month=utc_month("discharge_ts"),
        begun="month",
    )
    patient_activity = union_all(
        discharges.filter("month IS NOT NULL AND NOT month <=> begun"),
        project(notifications, "mpi_id", SIGN, "month", kind=F.lit("notice")),
        project(contacts, "mpi_id", SIGN, "month", kind=F.lit("contact")),
    )
    index_specs = [
        ("notification_months", _build_index_entries(notifications), "encounter"),
        ("encounter_months", _build_index_entries(evidence), "encounter"),
        (
            "patient_months",
            patient_activity.filter(is_identified("mpi_id") & F.isnotnull("month")),
            "mpi_id",
        ),
    ]

    def update_index(name: str, rows: DataFrame, key: str) -> PartitionedTable:
        index = update.table(name, rows.schema, key=[key], counts=[SIGN])
        if not update.is_first:
            return index.change(rows)
        index.change_at_commit(consolidate_counts(rows))
        return index

    return _MonthIndexes(
        *run_concurrently(
            update.warehouse.spark,
            [partial(update_index, *spec) for spec in index_specs],
        )
    )


def _update_flags(
    update: BatchUpdate, events: EventTables, months: _MonthIndexes
) -> PartitionedTable:
    spark = update.warehouse.spark
    changed = SilverTables(*(table.changed.drop(SIGN) for table in events))
    layout = {
        "key": ["mpi_id"],
        "month": utc_month("notif_ts"),
        "identity": [*_ENCOUNTER_KEY, "notif_ts"],
    }
    if update.is_first:
        notified = changed._replace(
            encounters=stage(
                followup.get_notified_encounters(changed).select(
                    *followup.EVIDENCE_COLUMNS
                )
            )
        )
        first_contacts = followup.find_first_contacts(
            changed.notifications, changed.contacts
        )
        readmissions = followup.find_early_readmissions(
            notified.encounters, admissions=changed.encounters
        )
        flags = followup.with_attribution(
            followup.followup_flags(first_contacts, readmissions), notified
        )
        return update.change("followup_flags", flags, **layout)

    tasks = [
        partial(func, events, changed, months)
        for func in (_find_affected_by_visits, _find_affected_by_contacts)
    ]
    affected_by_visits, (affected_by_contacts, pending_locations) = run_concurrently(
        spark, tasks
    )
    keys, buckets = months.notified.locate(
        _with_encounter_hash(affected_by_visits.union(affected_by_contacts).distinct())
    )
    affected_keys = keys.select(*_ENCOUNTER_KEY)
    indexed_locations = _lookup_encounter_partitions(
        events.notifications, months.notified, keys, buckets
    )
    locations = events.notifications.touched | pending_locations | indexed_locations
    notifications, buckets = months.evidence.locate(
        _with_encounter_hash(events.notifications.after(locations, affected_keys))
    )

    def find_contacts() -> DataFrame:
        """Find first contacts, which can only be in the notification's month or the patient's next contact month."""
        activity = _with_activity_months(
            notifications, "notif_ts", months.of_patients(locations, notifications)
        )
        months_expr = "array_compact(array(month, array_min(filter(contact, other -> other > month))))"
        contacts = events.contacts.after(
            _get_patient_month_partitions(events.contacts, activity, months_expr),
            notifications.select("mpi_id"),
        )
        return stage(followup.find_first_contacts(notifications, contacts))

    def find_readmissions() -> tuple[SilverTables, DataFrame]:
        stays = events.encounters.after(
            _lookup_encounter_partitions(
                events.encounters, months.evidence, notifications, buckets
            )
        )
        silver = followup.select_flag_inputs(
            notifications,
            changed._replace(encounters=stays.select(*followup.EVIDENCE_COLUMNS)),
        )
        return silver, followup.find_early_readmissions(silver.encounters)

    first_contacts, (silver, readmissions) = run_concurrently(
        spark, [find_contacts, find_readmissions]
    )
    recomputed = followup.with_attribution(
        followup.followup_flags(first_contacts, readmissions), silver
    )
    flags = update.table("followup_flags", recomputed.schema, **layout)
    return flags.change(
        compute_delta(recomputed, flags.before(locations, affected_keys))
    )


def _lookup_encounter_partitions(
    table: PartitionedTable,
    index: PartitionedTable,
    encounters: DataFrame,
    buckets: RowLocations,
) -> RowLocations:
    """Look up the partitions of `table` for the given encounters, reading only the given `buckets` of `index`."""
    keys = encounters.select("mpi_id", "encounter").distinct()
    return table.places_of(
        keys.join(index.after(buckets, keys.select("encounter")), "encounter"),
        F.col("month"),
    )


def _get_patient_month_partitions(
    table: PartitionedTable, patients: DataFrame, months: str
) -> RowLocations:
    return table.places_of(
        patients.selectExpr("mpi_id", f"explode({months}) AS month"), F.col("month")
    )


def _find_affected_by_visits(
    events: EventTables, changed: SilverTables, months: _MonthIndexes
) -> DataFrame:
    """Return the encounters affected by changed visits.

    A stay that ended shortly before a changed admission is in one of two month partitions, unless it began earlier.
    Those longer stays are located through the patient index.
    """
    window_month = F.explode(
        F.array(utc_month("admit_ts"), _readmission_boundary_month("admit_ts", -1))
    )
    discharge_months = project(
        changed.encounters.filter("admit_ts IS NOT NULL"), "mpi_id", month=window_month
    ).distinct()
    patient_index = months.of_patients(events.encounters.touched, changed.encounters)
    long_stays = patient_index.filter("kind = 'stay'").join(
        discharge_months, ["mpi_id", "month"], "left_semi"
    )
    locations = events.encounters.places_of(
        discharge_months.union(long_stays.select("mpi_id", "begun")), F.col("month")
    )
    return followup.find_affected_by_visits(changed, events.encounters.after(locations))


def _find_affected_by_contacts(
    events: EventTables, changed: SilverTables, months: _MonthIndexes
) -> tuple[DataFrame, RowLocations]:
    """Return the encounters affected by changed contacts, and the locations of their notifications.

    Notifications before the patient's previous contact month are skipped because they already have a first contact.
    """
    if not events.contacts.touched.parts:
        return changed.contacts.select(*_ENCOUNTER_KEY), RowLocations()
    patient_index = months.of_patients(events.contacts.touched, changed.contacts)
    activity = _with_activity_months(changed.contacts, "contact_ts", patient_index)
    lookback = stage(
        activity.withColumn(
            "previous", F.expr("array_max(filter(contact, other -> other < month))")
        )
    )
    months_expr = (
        "filter(notice, other -> other BETWEEN coalesce(previous, other) AND month)"
    )
    pending_locations = _get_patient_month_partitions(
        events.notifications, lookback, months_expr
    )
    contacts = events.contacts.after(
        _get_patient_month_partitions(
            events.contacts, lookback, "array_compact(array(month, previous))"
        )
    )
    candidates = changed._replace(
        notifications=events.notifications.after(pending_locations), contacts=contacts
    )
    return (
        followup.find_affected_by_contacts(changed.contacts, candidates),
        pending_locations,
    )


def _with_activity_months(
    rows: DataFrame, time: str, patient_index: DataFrame
) -> DataFrame:
    """Return distinct patient and `month` pairs, with arrays of each patient's `contact` and `notice` months."""
    agg_exprs = (
        F.expr(f"collect_set(month) FILTER (WHERE kind = '{kind}') AS {kind}")
        for kind in ("contact", "notice")
    )
    patient_months = project(rows, "mpi_id", month=utc_month(time)).dropna().distinct()
    return patient_months.join(
        patient_index.groupBy("mpi_id").agg(*agg_exprs), "mpi_id"
    )
