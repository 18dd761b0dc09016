"""Tests for the feed readers, using hand-computed cases and exact round trips through real files."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from carestrata import Feeds, Sources
from carestrata.jobs import landing
from carestrata.sources import ccda, ccda_paths, extracts, folders, hl7, xml_paths
from tests.brute_force.values import as_utc
from tests.builders import (
    DEFAULT_LOAD_TS,
    make_ccda_file,
    make_csv_file,
    make_document,
    hl7_file,
    make_msh,
    section,
    segment,
    make_sources,
)
from tests.support import assert_rows, collect, write_files

ADMISSION_MESSAGE = (
    make_msh("M1"),
    "PID|1||S9^^^STATE^SS~P1^^^HOSP^MR^MAIN||Doe^Sam^Q||19800229|F",
    segment(
        "PV1",
        {
            2: "I",
            3: "WARD^-12^^FAC1",
            10: "MED^general medicine",
            45: "20240103100000-0500",
        },
    ),
    "AL1|1|DA^Drug allergy|A1^Aspirin^LOCAL|SV^Severe|Rash~Hives|20230501",
)
CANCELLATION_MESSAGE = (
    make_msh("M1"),
    "PID|1||P2^^^HOSP^MR",
    "ORC|CA|PL7|FL7||CA||||20240104090000|||DR1^Roe^Alex",
)


def test_messages_with_duplicate_ids_keep_their_own_patient_id(spark):
    sources = make_sources(
        spark,
        hl7_files=[
            hl7_file(
                "a.hl7",
                "PID|1||X",
                *ADMISSION_MESSAGE,
                *CANCELLATION_MESSAGE,
                make_msh("M3"),
            )
        ],
    )
    messages_df = sources.messages.select(
        "message_row", "message_id", "patient_id", "patient_id_facility"
    )
    assert_rows(
        messages_df,
        [
            (None, None, None, None),
            (2, "M1", "P1", "MAIN"),
            (6, "M1", "P2", ""),
            (9, "M3", None, None),
        ],
    )


def test_derived_segment_columns(spark):
    sources = make_sources(
        spark, hl7_files=[hl7_file("a.hl7", *ADMISSION_MESSAGE, end="\r")]
    )
    visit_columns = (
        "loc_room",
        "loc_room_numeric",
        "hospital_service_desc",
        "discharge_dt_tz",
    )
    assert_rows(
        sources.segment("PV1", *visit_columns).select(*visit_columns),
        [("12", 12, "General Medicine", as_utc(datetime(2024, 1, 3, 15)))],
    )
    reaction_columns = ("reaction_first", "reaction_list")
    assert_rows(
        sources.segment("AL1", *reaction_columns).select(*reaction_columns),
        [("Hives", "Hives, Rash")],
    )


def test_legacy_layout_reads_orders_one_field_early(spark):
    sources = make_sources(spark, hl7_files=[hl7_file("a.hl7", *CANCELLATION_MESSAGE)])
    order_columns = ("order_control", "placer_order_number")
    assert_rows(
        sources.segment("ORC", *order_columns).select(*order_columns), [("CA", "PL7")]
    )
    assert_rows(
        replace(sources, layout="legacy")
        .segment("ORC", *order_columns)
        .select(*order_columns),
        [("ORC", "CA")],
    )


def test_messages_from_raw_lines_match_messages_from_files(spark, odd_dir):
    sources = Sources.from_tables(spark, odd_dir)
    shuffled_df = hl7.raw_lines(sources.feeds["hl7_files"]).repartition(5)
    assert_rows(
        hl7.explode_message_lines(hl7.messages_from_lines(shuffled_df)),
        collect(hl7.explode_message_lines(sources.messages)),
    )


def test_narrative_fallback_is_skipped_once_document_has_a_row(spark):
    def make_narrative_table(allergen):
        cells = f"<td>2023-05-01T10:00:00+05:30</td><td>{allergen}</td><td>http://example.org/cs 42</td>"
        return f"<text><table><tr><td>Start</td><td>Allergen</td><td>Code</td></tr><tr>{cells}</tr></table></text>"

    doc = make_document(
        section("Allergies"),
        section(
            "Alerts",
            '<code code="48765-2"/>',
            make_narrative_table("Pea<content>nut</content>"),
        ),
        section("Allergies", make_narrative_table("Not read")),
        section(
            "Allergies",
            make_narrative_table("Not read either"),
            "<entry><act/></entry>",
        ),
    )
    allergies_df = make_sources(
        spark, ccda_files=[make_ccda_file("a.xml", doc)]
    ).document_rows("allergies")
    assert_rows(
        allergies_df.select(
            "entry_no",
            "start_iso",
            "substance_desc",
            "substance_code_system",
            "substance_code",
        ),
        [
            (1, datetime(2023, 5, 1, 10), "Peanut", "http://example.org/cs", "42"),
            (2, None, "", "", ""),
        ],
    )


def test_malicious_xml_does_not_affect_other_documents(spark, tmp_path):
    # Synthetic attacks: an entity expansion bomb, an external entity (XXE) file read, and very deep nesting.
    (tmp_path / "private.txt").write_text("private")
    entities = "".join(f'<!ENTITY e{n} "{f"&e{n - 1};" * 10}">' for n in range(1, 10))
    docs = {
        "bomb.xml": f'<!DOCTYPE d [<!ENTITY e0 "ha">{entities}]>'
        + make_document(section("&e9;")),
        "external.xml": f'<!DOCTYPE d [<!ENTITY x SYSTEM "file://{tmp_path}/private.txt">]>'
        + make_document(section("&x;")),
        "deep.xml": make_document(
            section(
                "Results", "<entry>" * 20_000, "<observation/>", "</entry>" * 20_000
            )
        ),
    }
    files_df = make_sources(
        spark, ccda_files=[make_ccda_file(*doc) for doc in docs.items()]
    ).feeds["ccda_files"]
    status_df = ccda.parse_documents(files_df, ["results"]).selectExpr(
        "file_name", "status", "array_size(results)"
    )
    assert_rows(
        status_df,
        [
            ("bomb.xml", "rejected", None),
            ("external.xml", "rejected", None),
            ("deep.xml", "parsed", 1),
        ],
    )


def test_unexpected_error_fails_only_the_affected_document(spark, monkeypatch):
    invalid_path = xml_paths.Text(ccda_paths.SECTIONS, "/not/allowed")
    monkeypatch.setitem(ccda._PART_SHAPES, ccda.SECTIONS, invalid_path)
    docs = [
        make_ccda_file("a.xml", make_document(section("Notes"))),
        make_ccda_file("b.xml", make_document()),
    ]
    parsed_df = ccda.parse_documents(
        make_sources(spark, ccda_files=docs).feeds["ccda_files"], [ccda.SECTIONS]
    )
    status_df = parsed_df.selectExpr(
        "status", "substring_index(reason, ':', 1)", "patient_id"
    )
    assert_rows(status_df, [("failed", "SyntaxError", None), ("parsed", "OK", "P1")])


def test_distinguishes_empty_from_missing_csv_fields(spark):
    lines_df = make_sources(
        spark,
        csv_lines=make_csv_file("x/supplies.csv", "header", 'a,"b ""q"", c",,NULL'),
    ).feeds["csv_lines"]
    supplies_df = extracts.read_entity(lines_df, "supplies")
    assert supplies_df.columns[:6] == [
        "date",
        "patient",
        "encounter",
        "code",
        "description",
        "quantity",
    ]
    assert_rows(
        supplies_df,
        [
            (
                "a",
                'b "q", c',
                "",
                "NULL",
                None,
                None,
                "x/supplies.csv",
                2,
                DEFAULT_LOAD_TS,
            )
        ],
    )


def test_hl7_folder_round_trip(spark, odd, tmp_path):
    texts = {row["filename"]: row["file_text"] or "" for row in odd.tables["hl7_files"]}
    files_df = folders.read_hl7_folder(
        spark, write_files(tmp_path, texts), DEFAULT_LOAD_TS
    )
    assert_rows(hl7.raw_lines(files_df).drop("load_ts"), odd.hl7_bronze_load)


def test_xml_folder_round_trip_with_empty_files_and_special_characters_in_names(
    spark, tmp_path
):
    texts = {"a b/é+%20.xml": "<a>\r\n é</a>\n", "deep/er/empty #1.xml": ""}
    folder = write_files(tmp_path / "in box", texts | {"skipped.txt": "<a/>"})
    Path(folder, "damaged.xml").write_bytes(b"<a>\xff</a>")
    expected = [
        (name, text, DEFAULT_LOAD_TS)
        for name, text in (texts | {"damaged.xml": "<a>�</a>"}).items()
    ]
    assert_rows(folders.read_ccda_folder(spark, folder, DEFAULT_LOAD_TS), expected)


def test_csv_line_numbers_are_exact_when_file_is_split_across_tasks(spark, tmp_path):
    lines = [
        f"{line_no},{'é' * (line_no % 7)}" if line_no % 50 else ""
        for line_no in range(1, 3000)
    ]
    folder = write_files(
        tmp_path, {"a/claims.csv": "\r\n".join(lines), "b/claims.csv": "header\nonly\n"}
    )
    lines_df = folders.read_csv_folder(
        spark, folder, DEFAULT_LOAD_TS, block_bytes=4000
    ).drop("load_ts")
    expected = [
        ("a/claims.csv", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    assert_rows(
        lines_df,
        [*expected, ("b/claims.csv", 1, "header"), ("b/claims.csv", 2, "only")],
    )


def test_rejects_unknown_feed_tables_and_formats(spark, warehouse):
    with pytest.raises(ValueError, match="hl7_file"):
        Feeds.from_frames(spark, {"hl7_file": spark.range(1)})
    with pytest.raises(ValueError, match="avro"):
        landing.append_landed(
            warehouse, "csv_encounters", "landed", {"avro": "anywhere"}, DEFAULT_LOAD_TS
        )
