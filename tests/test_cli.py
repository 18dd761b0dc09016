"""End-to-end CLI tests, from input files to warehouse tables."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from carestrata.cli import main
from carestrata.jobs import risk
from tests.builders import (
    make_administration,
    make_document,
    extract,
    make_msh,
    section,
    segment,
)
from tests.support import assert_rows, collect, write_files, write_tables

pytestmark = pytest.mark.usefixtures("interpreted")


def test_refresh_from_landing_folders_links_patient_across_feeds(
    spark, warehouse, tmp_path
):
    # One synthetic patient with a discharge in the HL7 feed and a follow-up call a day later in the CSV feed.
    discharge = [
        make_msh(),
        segment("EVN", {1: "A03", 6: "20240103100000"}),
        "PID|1||H1||Doe^Sam||19800229|F",
        "PV1|1|I",
    ]
    write_files(
        tmp_path,
        {
            "hl7/a.hl7": "\r".join(discharge),
            "csv/patients.csv": "header\nC1,1980-02-29,,,,,,Sam,Doe,,,,,,F\n",
            "csv/careplans.csv": "header\n1,2024-01-04T10:00:00Z,,C1,,,Phone\n",
            "ccda/empty.xml": "",
        },
    )
    feed_args = [
        arg
        for feed in ("hl7", "csv", "ccda")
        for arg in (f"--{feed}", str(tmp_path / feed))
    ]
    main(["refresh", *feed_args, "--warehouse", warehouse.root.path, "--link", "exact"])

    warehouse.create_views("followup_monthly", "ccda_manifest")
    assert_rows(spark.sql("SELECT followup_48h_pct FROM followup_monthly"), [(100.0,)])
    assert_rows(
        spark.sql("SELECT file_name, reason FROM ccda_manifest"),
        [("empty.xml", "empty input")],
    )


def test_downstream_jobs_read_raw_tables_from_multiple_loads(warehouse, tmp_path):
    def make_visit_message(discharge_date):
        return "\r".join(
            [
                make_msh(),
                "PID|1||H1||Doe^Sam||19800229|F",
                segment("PV1", {44: "20240101", 45: discharge_date}),
            ]
        )

    extracts = {
        "csv/patients.csv": "header\nC1,1980-02-29,,,,,,Sam,Doe,,,,,,F\n",
        "csv/encounters.csv": "header\nE1,2024-01-03,2024-01-05,C1\n",
    }
    for files in (
        {"hl7/a.hl7": make_visit_message("20240102")},
        extracts | {"hl7/a.hl7": make_visit_message("20240104")},
    ):
        main(
            [
                "land",
                "--landing",
                write_files(tmp_path / "in", files),
                "--warehouse",
                warehouse.path("raw"),
            ]
        )
    main(
        ["clinical", "--raw", warehouse.path("raw"), "--warehouse", warehouse.root.path]
    )
    (stay,) = collect(warehouse.read("patient_stays"))
    assert sorted(
        value.day for value in stay.values() if isinstance(value, datetime)
    ) == [1, 5]


def test_measures_stream_logs_restatements(warehouse, tmp_path):
    immunizations = extract({"patient": "A", "date_raw": "2024-01-05", "code": "140"})
    feeds_dir = write_tables(
        tmp_path,
        {
            "csv_immunizations": immunizations,
            "csv_patients": extract({"id": "A", "gender": "F"}),
        },
    )
    main(
        [
            "stream",
            "measures",
            "--tables",
            feeds_dir,
            "--warehouse",
            warehouse.root.path,
            "--parts",
            "3",
        ]
    )
    restatements_df = warehouse.read("stream_measures/kpi_restatement_log").drop(
        "month_start"
    )
    assert_rows(restatements_df, [(1, "immunization_coverage", 1, 0, 0, 0)])
    assert_rows(
        warehouse.read("stream_measures/immunization_coverage").select("gender"),
        [("F",)],
    )


def test_reload_parses_ccda_folder(warehouse, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {
            "a.xml": make_document(
                section("Medications", make_administration('<code code="7"/>'))
            )
        },
    )
    main(["reload", "--ccda", input_dir, "--warehouse", warehouse.root.path])
    assert_rows(
        warehouse.read("ccda_medications").select("file_name", "code"), [("a.xml", "7")]
    )


def test_merge_stream_and_query_read_feed_tables(spark, warehouse, odd, odd_dir):
    path_args = ["--tables", odd_dir, "--warehouse", warehouse.root.path]
    main(["merge", *path_args, "--run-time", "2025-01-01"])
    assert_rows(warehouse.read("patient_dim"), odd.master_patients)
    assert_rows(
        warehouse.read("provider_crosswalk").drop("created_at"),
        odd.provider_crosswalk_upsert,
    )

    main(["stream", "hl7", *path_args])
    assert_rows(
        warehouse.read("stream_hl7_ingest/hl7_raw_lines"), odd.stream_hl7_ingest
    )

    main(["query", "hl7_nte", "--tables", odd_dir, "--output", warehouse.path("notes")])
    assert_rows(warehouse.read("notes"), odd.hl7_nte)


def test_segment_tables_are_built_from_ingested_raw_lines(warehouse, tmp_path):
    input_dir = write_files(tmp_path / "in", {"_a.hl7": f"{make_msh()}\rNTE|1||seen"})
    dir_without_hl7 = write_files(tmp_path / "later", {"other.tmp": ""})
    main(["stream", "hl7", "--hl7", input_dir, "--warehouse", warehouse.root.path])
    lines_df = warehouse.read("stream_hl7_ingest/hl7_raw_lines")
    assert_rows(
        lines_df.select("filename", "line"),
        [("_a.hl7", make_msh()), ("_a.hl7", "NTE|1||seen")],
    )
    main(
        [
            "stream",
            "segments",
            "--hl7",
            dir_without_hl7,
            "--warehouse",
            warehouse.root.path,
        ]
    )
    assert_rows(
        warehouse.read("stream_hl7_segments/hl7_nte").select("message_id", "comment"),
        [("M1", "seen")],
    )


def test_file_stream_ingests_empty_hidden_non_utf8_and_corrected_documents(
    warehouse, tmp_path
):
    def make_patient_xml(given_name, encoding="UTF-8"):
        document = make_document(
            role=f"<patient><name><given>{given_name}</given></name></patient>"
        )
        return f'<?xml version="1.0" encoding="{encoding}"?>{document}'.encode(encoding)

    initial_files = {
        "empty.xml": "",
        "_u.xml": make_patient_xml("Al"),
        "again.xml": make_patient_xml("Jo"),
    }
    non_utf8_files = {
        "latin.xml": make_patient_xml("Zoë", "ISO-8859-1"),
        "_wide/a.xml": make_patient_xml("Łucja", "UTF-16"),
    }
    for files in (
        initial_files | non_utf8_files,
        {"again.xml": make_patient_xml("Joe")},
        {},
    ):
        input_dir = write_files(tmp_path / "in", files)
        for job in ("xml", "documents"):
            main(
                ["stream", job, "--ccda", input_dir, "--warehouse", warehouse.root.path]
            )

    delivered_names = [*initial_files, *non_utf8_files, "again.xml"]
    assert_rows(
        warehouse.read("stream_ccda_ingest/ccda_raw_documents").select("file_name"),
        zip(delivered_names),
    )
    manifest_df = warehouse.read("stream_ccda_silver/ccda_manifest").select(
        "file_name", "status"
    )
    assert_rows(
        manifest_df,
        [
            (name, "rejected" if name == "empty.xml" else "parsed")
            for name in delivered_names
        ],
    )
    patients_df = warehouse.read("stream_ccda_silver/ccda_demographics").select(
        "given_name"
    )
    assert_rows(patients_df, zip(["Al", "Joe", "Zoë", "Łucja"]))


def test_builds_raw_tables_allergy_mart_and_clinical_tables(warehouse, odd, odd_dir):
    for command in ("land", "allergens", "clinical"):
        main([command, "--tables", odd_dir, "--warehouse", warehouse.root.path])
    assert_rows(warehouse.read("hl7_raw_lines"), odd.stream_hl7_ingest)
    assert_rows(
        warehouse.read("mart_fact_allergy").drop("allergen_sk"), odd.allergy_star
    )
    for table in ("patient_stays", "silver_observations"):
        assert_rows(warehouse.read(table), getattr(odd, table))
    assert not warehouse.read("silver_observations_quarantine").isEmpty()


def test_later_discharges_are_scored_without_retraining(warehouse, odd_dir):
    path_args = ["--tables", odd_dir, "--warehouse", warehouse.root.path]
    main(["risk", *path_args, "--run-time", "2024-06-01", "--train"])
    model_files = set(Path(warehouse.path(risk.MODEL_NAME)).rglob("*"))
    main(["risk", *path_args, "--run-time", "2024-12-20"])

    assert set(Path(warehouse.path(risk.MODEL_NAME)).rglob("*")) == model_files
    scores = collect(warehouse.read(risk.SCORES_TABLE))
    assert scores and all(0 <= row["risk"] <= 1 for row in scores)
    assert all(
        datetime(2024, 11, 20) <= row["discharge_date"] < datetime(2024, 12, 20)
        for row in scores
    )


def test_job_without_input_exits_with_error(warehouse):
    with pytest.raises(SystemExit, match="--tables"):
        main(["refresh", "--warehouse", warehouse.root.path])
