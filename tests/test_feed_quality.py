"""Test feed data quality reports against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

from carestrata.plans import encounters, feed_quality
from tests.builders import make_csv_file, extract, make_sources
from tests.support import assert_rows


def test_counts_orphan_records_in_all_eleven_clinical_extracts(spark):
    patient_field_indexes = {
        "devices": 2,
        "imaging_studies": 2,
        "observations": 1,
        "procedures": 2,
        "supplies": 1,
    }
    lines = [
        line
        for entity, index in patient_field_indexes.items()
        for line in make_csv_file(
            f"{entity}.csv",
            "header",
            "," * index + "known,lost",
            "," * index + "stranger",
        )
    ]
    parsed_entities = (
        "allergies",
        "medications",
        "conditions",
        "careplans",
        "immunizations",
    )
    rows = extract({"patient": "known", "encounter": "lost"}, {"patient": "stranger"})
    sources = make_sources(
        spark,
        csv_lines=lines,
        csv_patients=extract({"id": "known"}),
        **{f"csv_{entity}": rows for entity in (*parsed_entities, "encounters")},
    )
    expected_patient_counts = [
        (entity, "patient", 2, 0, 1, 1)
        for entity in (*patient_field_indexes, *parsed_entities, "encounters")
    ]
    expected_encounter_counts = [
        (entity, "encounter", 2, 1, 1, 1)
        for entity in (*patient_field_indexes, *parsed_entities)
    ]
    assert_rows(
        feed_quality.count_orphan_records(sources),
        expected_patient_counts + expected_encounter_counts,
    )


def test_load_is_late_strictly_after_start_of_next_month(spark):
    on_time_loads = [datetime(2024, 1, 31, 23), datetime(2024, 2, 1)]
    late_by_1_30_31_days = [
        datetime(2024, 2, 1, 9),
        datetime(2024, 3, 2),
        datetime(2024, 3, 2, 0, 0, 1),
    ]
    encounter_rows = [
        row
        for load_ts in on_time_loads + late_by_1_30_31_days
        for row in extract({"start_raw": "2024-01-15"}, load_ts=load_ts)
    ]
    report_df = feed_quality.summarize_late_arrivals(
        encounters.silver_encounters(make_sources(spark, csv_encounters=encounter_rows))
    )
    assert_rows(report_df, [("CSV", date(2024, 1, 1), 5, 3, 1, 0, 31)])
