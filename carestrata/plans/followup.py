"""Follow-up within 48 hours of a discharge notification.

Timestamps are UTC instants because notifications and contacts come from different systems. Durations count hour
boundaries crossed: 00:00 to 00:59 two days later is 48 hours, and 00:59 to 01:00 two days later is 49.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.functions.numbers import rate
from carestrata.functions.text import (
    classify,
    first_non_empty,
    is_identified,
    matches,
    or_default,
)
from carestrata.functions.times import (
    ntz_to_utc_timestamp,
    parse_iso_timestamp,
    format_key_timestamp,
    to_epoch_hours,
    utc_month,
    timestamp_ntz_literal,
)
from carestrata.operators.lookup import lookup_join
from carestrata.operators.ranking import keep_first_per_key
from carestrata.operators.shape import project, union_all
from carestrata.operators.timeline import events_in_next_hours, with_next_event_times
from carestrata.plans.identity import with_master_id
from carestrata.sources.parsed import (
    ARRIVAL_COLUMN,
    CCDA,
    CSV,
    HL7,
    ReadSpec,
    Sources,
    arrival,
)
from carestrata.storage.scratch import stage, stage_all

NOTIFICATION_READS = ReadSpec(segments=("EVN", "PV1"), parts=("plan_of_care",))
ENCOUNTER_READS = ReadSpec(segments=("PV1",), parts=("encounters",))
READS = NOTIFICATION_READS + ENCOUNTER_READS

WINDOW_HOURS = 48
DISCHARGE_EVENT = "A03"
FOLLOW_UP, OTHER = "FOLLOW_UP", "OTHER"

# Regex matched against the uppercased reason to classify a contact as follow-up.
FOLLOW_UP_REASONS = "PHONE|CALL|OUTREACH|FOLLOW[- ]?UP|APPT"

_ENCOUNTER_KEY = ("mpi_id", "encounter_id")
_ATTRIBUTION_COLUMNS = ("provider_id", "facility_id", "payer_id")
# Encounter columns that the flags depend on.
EVIDENCE_COLUMNS = (*_ENCOUNTER_KEY, "admit_ts", "discharge_ts", *_ATTRIBUTION_COLUMNS)


def _document_encounter_id() -> Column:
    return F.concat("code", F.lit(":"), format_key_timestamp("start_iso"))


def _key_by_master_id(records: DataFrame, patient_map: DataFrame | None) -> DataFrame:
    data_columns = records.drop("source_patient_id", ARRIVAL_COLUMN).columns
    return with_master_id(records, patient_map).select(
        "mpi_id", *data_columns, ARRIVAL_COLUMN
    )


def encounter_union(
    sources: Sources, patient_map: DataFrame | None = None
) -> DataFrame:
    """Return one row per encounter record, with its master ID, timestamps, facility, provider and payer."""
    csv_encounters = project(
        sources.extract("encounters"),
        ARRIVAL_COLUMN,
        source_patient_id="patient",
        encounter_id="id",
        source_system=F.lit(CSV),
        encounter_class="encounterclass",
        admit_ts=parse_iso_timestamp("start_raw"),
        discharge_ts=parse_iso_timestamp("stop_raw"),
        facility_id="organization",
        provider_id="provider",
        payer_id="payer",
    )
    pv1_mapping = {
        "encounter_id": "visit_number",
        "encounter_class": "patient_class",
        "admit_ts": "admit_dt_tz",
        "discharge_ts": "discharge_dt_tz",
        "facility_id": "loc_facility",
        "provider_id": "attending_id",
    }
    visits = sources.segment("PV1", *pv1_mapping.values())
    hl7_encounters = project(
        visits,
        ARRIVAL_COLUMN,
        source_patient_id="patient_id",
        source_system=F.lit(HL7),
        **pv1_mapping,
    )
    ccda_encounters = project(
        sources.document_rows("encounters"),
        ARRIVAL_COLUMN,
        source_patient_id="patient_id",
        encounter_id=_document_encounter_id(),
        source_system=F.lit(CCDA),
        admit_ts=ntz_to_utc_timestamp("start_iso"),
        discharge_ts=ntz_to_utc_timestamp("stop_iso"),
    )
    return _key_by_master_id(
        union_all(csv_encounters, hl7_encounters, ccda_encounters), patient_map
    )


def discharge_notifications(
    sources: Sources, patient_map: DataFrame | None = None
) -> DataFrame:
    """Union HL7 discharge events (one row per visit in the message) with all C-CDA plan-of-care items."""
    message_key = ["filename", "load_ts", "message_row"]
    events = sources.segment("EVN", "event_type_code", "event_occurred_tz")
    visits = sources.segment("PV1", "visit_number").select(*message_key, "visit_number")
    hl7_notifications = project(
        events.filter(F.col("event_type_code").endswith(DISCHARGE_EVENT)).join(
            visits, message_key
        ),
        source_patient_id="patient_id",
        encounter_id="visit_number",
        notif_ts="event_occurred_tz",
        source_system=F.lit(HL7),
        notif_type=F.lit("HL7_A03"),
        arrival=arrival(HL7, "filename", "message_row"),
    )
    ccda_notifications = project(
        sources.document_rows("plan_of_care"),
        ARRIVAL_COLUMN,
        source_patient_id="patient_id",
        encounter_id=_document_encounter_id(),
        notif_ts=ntz_to_utc_timestamp("start_iso"),
        source_system=F.lit(CCDA),
        notif_type=F.lit("CCDA_DISCHARGE_INST"),
    )
    return _key_by_master_id(
        union_all(hl7_notifications, ccda_notifications), patient_map
    )


def post_discharge_contacts(
    sources: Sources, patient_map: DataFrame | None = None, whole_reason: bool = True
) -> DataFrame:
    """Return one contact per care plan, timestamped at the plan's start.

    A partial match such as 'Phone call' counts as follow-up only with `whole_reason=False`.
    """
    reason = F.upper(first_non_empty("reasondescription", "description"))
    contacts = project(
        sources.extract("careplans"),
        ARRIVAL_COLUMN,
        source_patient_id="patient",
        encounter_id="encounter",
        contact_ts=parse_iso_timestamp("start_raw"),
        contact_type=F.when(
            matches(reason, FOLLOW_UP_REASONS, whole_reason), FOLLOW_UP
        ).otherwise(OTHER),
        source_system=F.lit(CSV),
    )
    return _key_by_master_id(contacts, patient_map)


class SilverTables(NamedTuple):
    """The three silver tables that the measure is computed from."""

    encounters: DataFrame
    notifications: DataFrame
    contacts: DataFrame


# Table names mapped to their plan functions, in `SilverTables` field order.
SILVER_TABLES = {
    "encounter_union": encounter_union,
    "discharge_notifications": discharge_notifications,
    "post_discharge_contacts": post_discharge_contacts,
}


def find_first_contacts(
    notifications: DataFrame,
    contacts: DataFrame,
    keys: Sequence[str] = ("mpi_id",),
    hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Find the first contact of any type at or after each distinct notification, and flag those within `hours`.

    Contacts are matched to notifications on `keys`. If `keys` is empty, any patient's contact matches, as in legacy
    reports.
    """
    if "mpi_id" in keys:
        contacts = contacts.filter(is_identified("mpi_id"))
    distinct_notifications = stage(
        notifications.select(*_ENCOUNTER_KEY, "notif_ts").distinct()
    )
    event_filters = {
        "first_contact_ts": F.lit(True),
        "first_follow_up_ts": F.col("contact_type") == FOLLOW_UP,
    }
    joined = with_next_event_times(
        distinct_notifications,
        contacts,
        keys,
        "notif_ts",
        "contact_ts",
        event_filters,
        inclusive=True,
    )
    type_rules = [
        (F.expr("first_follow_up_ts = first_contact_ts"), FOLLOW_UP),
        (F.isnotnull("first_contact_ts"), OTHER),
    ]
    hours_to_contact = to_epoch_hours("first_contact_ts") - to_epoch_hours("notif_ts")
    return project(
        joined,
        *distinct_notifications.columns,
        "first_contact_ts",
        first_contact_type=classify(type_rules),
        hours_to_contact=hours_to_contact,
        followup_48h_flag=F.when(hours_to_contact <= hours, 1).otherwise(0),
    )


def find_early_readmissions(
    encounters: DataFrame,
    hours: int = WINDOW_HOURS,
    admissions: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct discharges in `encounter_union` that were followed by a readmission within `hours`.

    To check a subset of discharges, pass the subset as `encounters` and the full table as `admissions`.
    """
    identified_encounters = encounters.filter(is_identified("mpi_id"))
    identified_admissions = (
        identified_encounters
        if admissions is None
        else admissions.filter(is_identified("mpi_id"))
    )
    discharges = project(
        identified_encounters,
        "mpi_id",
        prior_enc_id="encounter_id",
        discharge_ts="discharge_ts",
    )
    readmissions = events_in_next_hours(
        discharges,
        identified_admissions,
        ["mpi_id"],
        "discharge_ts",
        "admit_ts",
        "encounter_id",
        hours,
    )
    return project(
        readmissions,
        *discharges.columns,
        readmit_count="event_count",
        admit_ts="first_event_time",
        readmit_enc_id="first_event_label",
    ).distinct()


def followup_flags(first_contacts: DataFrame, readmissions: DataFrame) -> DataFrame:
    """Flag the rows from `find_first_contacts` whose encounter appears in `find_early_readmissions`."""
    readmission_flags = project(
        readmissions, "mpi_id", encounter_id="prior_enc_id", readmit_48h_flag=F.lit(1)
    ).distinct()
    flagged = lookup_join(first_contacts, readmission_flags, _ENCOUNTER_KEY)
    return flagged.withColumn("readmit_48h_flag", or_default("readmit_48h_flag", 0))


def flags_from_silver(silver: SilverTables) -> DataFrame:
    return followup_flags(
        find_first_contacts(silver.notifications, silver.contacts),
        find_early_readmissions(silver.encounters),
    )


def get_notified_encounters(silver: SilverTables) -> DataFrame:
    """Return the encounter records referenced by a notification for an identified patient."""
    encounter_keys = (
        silver.notifications.filter(is_identified("mpi_id"))
        .select(*_ENCOUNTER_KEY)
        .distinct()
    )
    return lookup_join(silver.encounters, encounter_keys, _ENCOUNTER_KEY, "left_semi")


def with_attribution(flags: DataFrame, silver: SilverTables) -> DataFrame:
    """Add each encounter's provider, facility and payer, taken from its record with the latest admission time."""
    order = [
        F.desc_nulls_last("admit_ts"),
        *map(F.asc_nulls_last, _ATTRIBUTION_COLUMNS),
    ]
    latest = keep_first_per_key(
        get_notified_encounters(silver), _ENCOUNTER_KEY, order
    ).select(*_ENCOUNTER_KEY, *_ATTRIBUTION_COLUMNS)
    return lookup_join(flags, latest, _ENCOUNTER_KEY)


def find_affected_encounters(changed: SilverTables, current: SilverTables) -> DataFrame:
    """Return the (`mpi_id`, `encounter_id`) keys whose flags may change after rows are inserted or deleted.

    This covers the changed encounters and notifications, discharges shortly before a changed admission, and
    notifications whose current or previous first contact changed. A patient's other flags are unaffected.
    The result may contain duplicates.
    """
    return find_affected_by_visits(changed, current.encounters).union(
        find_affected_by_contacts(changed.contacts, current)
    )


def find_affected_by_visits(changed: SilverTables, encounters: DataFrame) -> DataFrame:
    prior_discharges = _filter_to_adjacent_periods(
        encounters, "discharge_ts", changed.encounters, "admit_ts", step=-1
    )
    affected = changed.encounters, changed.notifications, prior_discharges
    return union_all(*(df.select(*_ENCOUNTER_KEY) for df in affected))


def find_affected_by_contacts(changed: DataFrame, current: SilverTables) -> DataFrame:
    contacts = union_all(
        _filter_to_patients(current.contacts, changed),
        changed.withColumn("is_changed", F.lit(True)),
    )
    event_filters = {"first": F.lit(True), "first_changed": F.col("is_changed")}
    notifications = _filter_to_patients(
        current.notifications.select(*_ENCOUNTER_KEY, "notif_ts"), changed
    )
    joined = with_next_event_times(
        notifications,
        contacts,
        ["mpi_id"],
        "notif_ts",
        "contact_ts",
        event_filters,
        inclusive=True,
    )
    return joined.filter("first = first_changed").select(*_ENCOUNTER_KEY)


def select_flag_inputs(notifications: DataFrame, current: SilverTables) -> SilverTables:
    """Return the given stored notifications with only the rows needed to compute their flags.

    These are their encounter records, admissions shortly after those encounters, and their patients' contacts. An
    encounter record may appear twice, which does not affect the flags.
    """
    encounter_keys = notifications.select(*_ENCOUNTER_KEY).distinct()
    index_encounters = stage(
        lookup_join(current.encounters, encounter_keys, _ENCOUNTER_KEY, "left_semi")
    )
    admissions = stage(
        _filter_to_adjacent_periods(
            current.encounters, "admit_ts", index_encounters, "discharge_ts", step=1
        )
    )
    return SilverTables(
        index_encounters.union(admissions),
        notifications,
        _filter_to_patients(current.contacts, notifications),
    )


def _filter_to_patients(rows: DataFrame, patients: DataFrame) -> DataFrame:
    return lookup_join(
        rows, patients.select("mpi_id").distinct(), ["mpi_id"], "left_semi"
    )


def _filter_to_adjacent_periods(
    rows: DataFrame, time: str, marks: DataFrame, reference_time: str, step: int
) -> DataFrame:
    """Keep rows in the same time bucket as one of the patient's reference events (`marks`), or offset by `step`.

    Buckets are wide enough that an early readmission falls in the same bucket as its discharge or the next one.
    """
    bucket, reference_bucket = (
        F.floor(to_epoch_hours(name) / (WINDOW_HOURS + 1))
        for name in (time, reference_time)
    )
    target_buckets = project(
        marks,
        "mpi_id",
        period=F.explode(F.array(reference_bucket, reference_bucket + step)),
    ).distinct()
    return lookup_join(
        rows, target_buckets, {"mpi_id": "mpi_id", "period": bucket}, "left_semi"
    )


def followup_monthly(attributed_flags: DataFrame) -> DataFrame:
    """Compute the measure by month, provider, facility and payer. Early readmissions are ineligible for follow-up."""
    return compute_monthly_rates(monthly_counts(attributed_flags))


def monthly_counts(attributed_flags: DataFrame, *within: str) -> DataFrame:
    eligible = F.col("readmit_48h_flag") == 0
    return attributed_flags.groupBy(
        utc_month("notif_ts").alias("kpi_month"), *_ATTRIBUTION_COLUMNS, *within
    ).agg(
        F.count("*").alias("disch_notif_cnt"),
        F.count_if(eligible).alias("eligible_cnt"),
        F.count_if(eligible & (F.col("followup_48h_flag") == 1)).alias(
            "followup_48h_cnt"
        ),
    )


def compute_monthly_rates(counts: DataFrame) -> DataFrame:
    """Compute the measure from `monthly_counts`, which may be partial aggregates over disjoint patient groups."""
    sums = (
        F.sum(name).alias(name)
        for name in ("disch_notif_cnt", "eligible_cnt", "followup_48h_cnt")
    )
    totals = counts.groupBy("kpi_month", *_ATTRIBUTION_COLUMNS).agg(*sums)
    return totals.withColumn(
        "followup_48h_pct", rate("followup_48h_cnt", "eligible_cnt", per=100)
    )


def build_recent_worklist(
    silver: SilverTables, run_time: datetime, days: int = 30
) -> DataFrame:
    """Return flags for notifications at or after `run_time` minus `days`, newest first.

    Only patients with such a notification are processed, using their full encounter and contact history. Each table
    is read once, and only those patients' rows are staged.
    """
    cutoff = ntz_to_utc_timestamp(
        timestamp_ntz_literal(run_time - timedelta(days=days))
    )
    recent = stage(silver.notifications.filter(F.col("notif_ts") >= cutoff))
    encounters, contacts = stage_all(
        _filter_to_patients(silver.encounters, recent),
        _filter_to_patients(silver.contacts, recent),
    )
    flags = flags_from_silver(SilverTables(encounters, recent, contacts))
    return flags.orderBy(F.desc("notif_ts"), *map(F.asc_nulls_last, _ENCOUNTER_KEY))
