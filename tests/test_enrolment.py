"""Test member months for coverage spans against hand-computed results."""

from __future__ import annotations

from datetime import date

from carestrata.cli import main
from carestrata.jobs import enrolment
from tests.builders import make_csv_file
from tests.support import assert_rows, write_tables


def test_deduplicates_covered_days_and_quarantines_invalid_spans(warehouse, tmp_path):
    # Synthetic rows with fields: patient, member ID, start date, end date, payer.
    valid_spans = [
        "A,,2023-11-30T23:00:00-05:00,NULL,Ins",
        "A,,2024-01-10,2024-01-20,Ins",
        "B,,2024-02-01,2024-02-03,Ins",
        "B,,2024-02-03T12:00:00Z,2024-02-03T08:00:00Z,Ins",
        "B,,2024-02-29,2024-03-01,Ins",
        "B,,2024-02-29,2024-02-29,ins",
        "C,,2024-03-11,,Ins",
    ]
    invalid_spans = {
        "Unknown,,2024-01-01,,Ins": "no_patient",
        "A,,2024-01-01": "no_payer",
        "A,,NULL,2024-01-01,Ins": "no_start",
        "A,,2024-01-01,2024-02-30,Ins": "unreadable_date",
        "A,,2024-01-02,2024-01-01,Ins": "ends_before_start",
    }
    feeds_dir = write_tables(
        tmp_path,
        {
            "csv_lines": make_csv_file(
                "payer_transitions.csv", "header", *invalid_spans, *valid_spans
            )
        },
    )
    main(
        [
            "members",
            "--tables",
            feeds_dir,
            "--warehouse",
            warehouse.root.path,
            "--run-time",
            "2024-03-11",
        ]
    )

    assert_rows(
        warehouse.read(enrolment.MEMBER_MONTHS),
        [
            ("Ins", date(2023, 11, 1), 1, 1, 1 / 30),
            ("Ins", date(2023, 12, 1), 1, 31, 1.0),
            ("Ins", date(2024, 1, 1), 1, 31, 1.0),
            ("Ins", date(2024, 2, 1), 2, 33, 33 / 29),
            ("Ins", date(2024, 3, 1), 2, 11, 11 / 31),
            ("ins", date(2024, 2, 1), 1, 1, 1 / 29),
        ],
    )
    assert_rows(
        warehouse.read(enrolment.QUARANTINE).drop("src_filename"),
        enumerate(invalid_spans.values(), 2),
    )
