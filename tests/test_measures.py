"""Tests for measure boundary conditions and options, using hand-computed expected results."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq

from carestrata import Sources
from carestrata.plans import (
    allergies,
    directories,
    encounters,
    followup,
    identity,
    immunization,
    medication_errors,
    readmission,
)
from tests.brute_force.values import RUN_TIME, as_utc
from tests.builders import (
    make_csv_file,
    extract,
    hl7_file,
    make_msh,
    segment,
    make_sources,
)
from tests.support import assert_rows, make_df, write_tables


def visit(
    encounter_id, patient_id, start, stop=None, kind="inpatient", **extra_columns
) -> dict:
    return {
        "id": encounter_id,
        "patient": patient_id,
        "start_raw": start,
        "stop_raw": stop,
        "encounterclass": kind,
        **extra_columns,
    }


def silver_encounters(spark, *visits, **options):
    return encounters.silver_encounters(
        make_sources(spark, csv_encounters=extract(*visits)), **options
    )


def test_readmission_window_excludes_discharge_time_and_includes_upper_bound(spark):
    next_visits = {
        "at once": ("2024-01-01 10:00:00", "inpatient"),
        "last second": ("2024-01-31 10:00:00", "ED"),
        "too late": ("2024-01-31 10:00:01", "inpatient"),
        "no known class": ("2024-01-02", "wellness"),
        "Unknown": ("2024-01-02", "inpatient"),
    }
    discharges = [
        visit("first", patient, "2023-12-30", "2024-01-01 10:00:00")
        for patient in next_visits
    ]
    admissions = [
        visit("next", patient, admit_ts, kind=kind)
        for patient, (admit_ts, kind) in next_visits.items()
    ]
    silver_df = silver_encounters(spark, *discharges, *admissions)

    def find_readmissions(window_days):
        fact_df = readmission.readmission_fact(silver_df, window_days).filter(
            "readmitted_in_30days_flag = 1"
        )
        return fact_df.select("patient_id", "inpatient_to_emergency_readmission_flag")

    assert_rows(find_readmissions(30), [("last second", 1)])
    assert_rows(find_readmissions(31), [("last second", 1), ("too late", 0)])


def test_flags_propagate_within_encounter_id_only_when_pooled(spark):
    stays = [
        visit(f"E{patient}", patient, "2024-01-01", "2024-01-02", code="C1")
        for patient in "AB"
    ]
    silver_df = silver_encounters(
        spark, *stays, visit("E3", "A", "2024-01-05", code="C2"), csv_id_column="code"
    )
    for pooled in (False, True):
        fact_df = readmission.readmission_fact(silver_df, pool_by_encounter_id=pooled)
        assert_rows(
            fact_df.select("encounter_id", "patient_id", "readmitted_in_30days_flag"),
            [("C1", "A", 1), ("C1", "B", pooled)],
        )


def test_followup_counts_hour_boundaries_and_matches_contacts_on_join_keys(spark):
    def make_ts(day, hour, minute):
        return as_utc(datetime(2024, 1, day, hour, minute))

    notification_rows = [
        ("late", "E", make_ts(1, 0, 59)),
        ("in time", "E", make_ts(1, 0, 0)),
        ("never", "E", make_ts(3, 0, 0)),
    ]
    contact_rows = [
        ("late", make_ts(3, 1, 0), "FOLLOW_UP"),
        ("in time", make_ts(3, 0, 59), "OTHER"),
    ]
    notifications_df = make_df(
        spark,
        "mpi_id string, encounter_id string, notif_ts timestamp",
        notification_rows,
    )
    contacts_df = make_df(
        spark, "mpi_id string, contact_ts timestamp, contact_type string", contact_rows
    )

    def compute_followup(join_keys):
        return followup.find_first_contacts(
            notifications_df, contacts_df, join_keys
        ).select("mpi_id", "hours_to_contact", "followup_48h_flag")

    assert_rows(
        compute_followup(["mpi_id"]),
        [("late", 49, 0), ("in time", 48, 1), ("never", None, 0)],
    )
    assert_rows(
        compute_followup([]), [("late", 48, 1), ("in time", 48, 1), ("never", 0, 1)]
    )


def test_contact_reasons_require_full_match_by_default(spark):
    sources = make_sources(
        spark,
        csv_careplans=extract(
            {"description": "Follow-up"}, {"reasondescription": "Phone call"}
        ),
    )
    assert_rows(
        followup.post_discharge_contacts(sources).select("contact_type"),
        [("FOLLOW_UP",), ("OTHER",)],
    )
    assert_rows(
        followup.post_discharge_contacts(sources, whole_reason=False).select(
            "contact_type"
        ),
        [("FOLLOW_UP",)] * 2,
    )


def test_duplicate_patient_map_keys_do_not_fan_out_rows(spark):
    sources = make_sources(
        spark, csv_careplans=extract({"patient": "A"}, {"patient": "B"})
    )
    mappings = [("CSV", "A", "M2"), ("CSV", "A", "M1"), ("HL7", "B", "M3")]
    patient_map_df = make_df(
        spark, "source_system string, source_patient_id string, mpi_id string", mappings
    )
    assert_rows(
        followup.post_discharge_contacts(sources, patient_map_df).select("mpi_id"),
        [("M1",), ("B",)],
    )


def test_patient_map_unpivots_per_feed_id_columns(spark):
    mpi_df = make_df(
        spark,
        "mpi_id string, hl7_patient_id string, csv_patient_id string",
        [("M1", "H", "C"), ("M2", None, "D")],
    )
    assert_rows(
        identity.patient_map_from_columns(mpi_df),
        [("M1", "HL7", "H"), ("M1", "CSV", "C"), ("M2", "CSV", "D")],
    )


def test_provider_crosswalk_merges_feeds_when_matching_by_full_name(spark):
    sources = make_sources(
        spark,
        hl7_files=[
            hl7_file(
                "a.hl7", make_msh(), segment("PV1", {3: "^^^F1", 7: "D1^Roe^Alex"})
            )
        ],
        csv_lines=make_csv_file("providers.csv", "header", "C1,F1,Alex Roe"),
    )
    assert_rows(
        directories.provider_crosswalk(sources).select("source_priority"),
        [("CSV",), ("HL7",)],
    )
    assert_rows(
        directories.provider_crosswalk(sources, by_full_name=True).select(
            "source_priority"
        ),
        [("CSV>HL7",)],
    )


def test_missing_allergy_column_is_read_as_null(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        {"csv_allergies": extract({"allergy_type": "allergy", "category": "food"})},
    )
    file = f"{folder}/csv_allergies.parquet/part-0.parquet"
    pq.write_table(pq.read_table(file).drop_columns(["allergy_type"]), file)
    assert_rows(
        allergies.conform_allergies(Sources.from_tables(spark, folder)).select(
            "category_raw"
        ),
        [("food",)],
    )


def test_detects_contraindications_with_custom_rule_table(spark):
    sources = make_sources(
        spark,
        csv_medications=extract(
            *({"patient": patient, "description": "Warfarin 5 mg"} for patient in "AB")
        ),
        csv_conditions=extract({"patient": "A", "code": "i61"}),
    )
    rules_df = medication_errors.build_rule_table(
        spark, [("WARFARIN", "I61"), ("Warfarin", "I61")]
    )
    inputs = medication_errors.medications(sources), medication_errors.diagnoses(
        sources
    )
    errors_df = medication_errors.detect_contraindication_errors(*inputs, rules_df)
    assert_rows(
        errors_df.select("error_rule_code", "condition_code"),
        [("CONTRA_RULE_002", "i61")],
    )


def test_error_links_to_encounter_starting_up_to_48_hours_later(spark):
    error_rows = [
        ("linked", "A", datetime(2024, 1, 30, 12)),
        ("too early", "A", datetime(2024, 1, 30, 11, 59, 59)),
    ]
    errors_df = make_df(
        spark,
        "error_id string, patient_key string, incident_datetime timestamp_ntz",
        error_rows,
    )
    errors_df = errors_df.selectExpr(
        "error_id", "md5(patient_key) AS patient_key", "incident_datetime"
    )
    stays_df = encounters.stays(
        silver_encounters(spark, visit("E1", "A", "2024-02-01 12:00:00"))
    )
    fact_df = medication_errors.error_fact(errors_df, stays_df, RUN_TIME)
    assert_rows(
        fact_df.select("error_id", "encounter_key"),
        [("linked", "E1"), ("too early", None)],
    )

    rates_df = medication_errors.monthly_rates(
        medication_errors.count_monthly_errors(errors_df),
        encounters.monthly_denominators(stays_df),
    )
    assert_rows(rates_df.drop("month_start"), [(2, None, None, 0.0, 0.0)])


def test_coverage_omits_months_and_groups_without_immunizations(spark):
    doses = [
        ("A", "2024-01-05", "140"),
        ("B", "2024-01-09", "03"),
        ("A", "2024-03-01", "03"),
    ]
    rows = extract(
        *(
            {"patient": patient, "date_raw": day, "code": code}
            for patient, day, code in doses
        )
    )
    coverage_df = immunization.coverage(
        immunization.immunization_union(make_sources(spark, csv_immunizations=rows))
    )
    half_coverage = Decimal("0.5")
    full_coverage = Decimal(1)
    assert_rows(
        coverage_df.select(
            "month", "clinical_group", "coverage_pct_month", "coverage_pct_ever"
        ),
        [
            (1, "flu", half_coverage, half_coverage),
            (1, "mmr", half_coverage, half_coverage),
            (3, "mmr", full_coverage, full_coverage),
        ],
    )
