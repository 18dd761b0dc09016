"""Streaming results match the batch reference after every run, including with out-of-order data and after failures."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import timedelta

import pytest

from carestrata import Feeds
from carestrata.operators.shape import union_all
from carestrata.operators.signed import consolidate_counts
from carestrata.sources.ccda_paths import DOMAINS
from carestrata.sources.hl7_fields import SEGMENTS
from carestrata.streaming.base import read_table_streams
from carestrata.streaming.documents import DocumentStream
from carestrata.streaming.ingest import DocumentIngest, Hl7Ingest, SegmentStream
from carestrata.streaming.measures import (
    DenominatorStream,
    FollowupStream,
    ImmunizationStream,
    MedicationErrorStream,
    RestatementStream,
)
from tests.brute_force import BruteForce
from tests.brute_force.values import RUN_TIME, as_utc
from tests.builders import (
    DEFAULT_LOAD_TS,
    make_ccda_file,
    make_document,
    extract,
    make_msh,
    section,
    segment,
)
from tests.support import (
    assert_rows,
    list_parquet_files,
    read_tables,
    stopping_at,
    stopping_halfway_through_commit,
    stored_files_read,
    write_files,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("interpreted")


@pytest.fixture(scope="module")
def all_rows(odd, data_root) -> BruteForce:
    """Combine the edge-case rows with many typical patients, most of whom are unaffected by a small batch."""
    sample = read_tables(data_root / "sf0.001")
    return BruteForce({name: rows + sample[name] for name, rows in odd.tables.items()})


def stored(job, table):
    """Read a table directly from Parquet, as an external reader would, and drop its metadata columns."""
    warehouse = getattr(job, "segments", job.warehouse)
    return warehouse.spark.read.parquet(warehouse.path(table)).drop(
        "batch", "part", "slot", "arrival"
    )


def check_hl7_ingest(job, expected):
    assert_rows(job.read(), expected.stream_hl7_ingest)


def check_segments(job, expected):
    for table in (f"hl7_{segment_type.lower()}" for segment_type in SEGMENTS):
        assert_rows(
            stored(job, table),
            [row | {"process_ts": RUN_TIME} for row in getattr(expected, table)],
        )


def check_document_ingest(job, expected):
    assert_rows(job.read(), expected.stream_ccda_ingest)


def check_documents(job, expected):
    columns = (
        "file_name",
        "record_type",
        "entry_no",
        "start_iso",
        "patient_id",
        "document_id",
        "patient_ids_all",
    )
    assert_rows(
        union_all(*(stored(job, f"ccda_{name}").select(*columns) for name in DOMAINS)),
        expected.all_domain_rows,
    )
    assert_rows(
        stored(job, "ccda_demographics").select("doc_id", "given_name"),
        expected.ccda_demographics,
    )
    assert_rows(
        job.manifest().select("file_name", "load_ts"), expected.stream_ccda_ingest
    )


def check_followup(job, expected):
    for table in (
        "encounter_union",
        "discharge_notifications",
        "post_discharge_contacts",
    ):
        assert_rows(stored(job, table), getattr(expected, table))
    assert_rows(
        job.read("followup_flags").drop("provider_id", "facility_id", "payer_id"),
        expected.followup_flags,
    )
    assert_rows(job.read("followup_monthly"), expected.followup_monthly)


def check_medication_errors(job, expected):
    assert_rows(job.read("monthly_denominators"), expected.stream_monthly_denominators)
    for table in ("med_error_fact", "med_error_rates_monthly"):
        assert_rows(job.read(table), getattr(expected, table))


def check_immunization(job, expected):
    for table in ("immunization_enriched", "immunization_coverage"):
        assert_rows(job.read(table), getattr(expected, table))


@pytest.mark.parametrize(
    ("job_type", "check", "stop_before"),
    [
        (Hl7Ingest, check_hl7_ingest, None),
        (SegmentStream, check_segments, "hl7_obx"),
        (DocumentIngest, check_document_ingest, "ccda_raw_documents"),
        (DocumentStream, check_documents, "ccda_manifest"),
        (FollowupStream, check_followup, "followup_monthly"),
        (MedicationErrorStream, check_medication_errors, "med_error_fact"),
        (ImmunizationStream, check_immunization, "immunization_coverage"),
    ],
)
def test_stream_matches_batch_reference_after_every_run(
    spark, warehouse, all_rows, tmp_path, job_type, check, stop_before
):
    """Most rows arrive in the first run and a few arrive out of order later, so the second affects only some keys."""
    rng = random.Random(9)
    static_feeds = Feeds.from_tables(
        spark, write_tables(tmp_path / "fixed", all_rows.tables)
    )
    batches = [{name: [] for name in job_type.feeds} for _ in range(2)]
    for name in job_type.feeds:
        for row in all_rows.tables[name]:
            batches[rng.random() < (0.1 if name.endswith("_files") else 0.02)][
                name
            ].append(row)

    def run_job():
        job = job_type(warehouse, fixed=static_feeds, run_time=RUN_TIME)
        job.catch_up(read_table_streams(spark, tmp_path / "feeds", job.feeds))
        return job

    write_tables(tmp_path / "feeds", batches[0], "first")
    check(run_job(), BruteForce(all_rows.tables | batches[0]))
    write_tables(tmp_path / "feeds", batches[1], "second")
    if stop_before:
        with stopping_at(stop_before):
            run_job()
    run_job()
    check(run_job(), all_rows)


def test_latest_delivery_takes_precedence_even_if_malformed_or_read_first(
    spark, warehouse, tmp_path
):
    def visit_xml(day):
        return make_document(
            section(
                "Encounters",
                f'<encounter><effectiveTime><low value="{day}"/></effectiveTime></encounter>',
            )
        )

    later = DEFAULT_LOAD_TS + timedelta(days=1)
    earlier = DEFAULT_LOAD_TS - timedelta(days=1)
    write_tables(
        tmp_path,
        {
            "ccda_files": [
                make_ccda_file("a.xml", visit_xml(20240105)),
                make_ccda_file("b.xml", visit_xml(20240205)),
            ]
        },
        "1",
    )
    write_tables(
        tmp_path,
        {
            "ccda_files": [
                make_ccda_file("a.xml", "<a", later),
                make_ccda_file("b.xml", visit_xml(20240305), earlier),
            ]
        },
        "2",
    )
    job = DenominatorStream(warehouse)
    job.catch_up(read_table_streams(spark, tmp_path, job.feeds, files_per_batch=1))
    assert_rows(
        job.read("monthly_denominators").selectExpr(
            "month(month_start)", "members", "admissions"
        ),
        [(2, 1, 1)],
    )
    visits_df = consolidate_counts(stored(job, "monthly_visits")).selectExpr(
        "month(month_start)", "measure", "sign"
    )
    assert_rows(visits_df, [(2, "members", 1), (2, "admissions", 1), (2, "listed", 1)])

    # A correction interrupted after its silver rows were replaced must still clear the original month on retry.
    write_tables(
        tmp_path,
        {"ccda_files": [make_ccda_file("b.xml", visit_xml(20240405), later)]},
        "3",
    )
    with stopping_halfway_through_commit("monthly_denominators"):
        job.catch_up(read_table_streams(spark, tmp_path, job.feeds))
    job.catch_up(read_table_streams(spark, tmp_path, job.feeds))
    assert_rows(
        stored(job, "monthly_denominators").selectExpr("month(month_start)"), [(4,)]
    )

    document_job = DocumentStream(warehouse)
    document_job.catch_up(
        read_table_streams(spark, tmp_path, document_job.feeds, files_per_batch=1)
    )
    assert_rows(
        stored(document_job, "ccda_encounters").select("file_name", "start_raw"),
        [("b.xml", "20240405")],
    )


def test_small_batch_for_hot_patient_key_leaves_other_partitions_unchanged(
    spark, warehouse, all_rows, tmp_path
):
    def get_partitions(files):
        return {file.parent.name for file in files}

    patient, _ = Counter(
        row["patient"] for row in all_rows.tables["csv_encounters"]
    ).most_common(1)[0]
    visit = extract(
        {
            "id": "new",
            "patient": patient,
            "start_raw": "2024-05-05",
            "stop_raw": "2024-05-06",
        }
    )
    job = FollowupStream(warehouse, run_time=RUN_TIME)
    job.catch_up(
        read_table_streams(
            spark, write_tables(tmp_path / "feeds", all_rows.tables, "1"), job.feeds
        )
    )
    before = {
        table: list_parquet_files(job.warehouse.path(table))
        for table in ("encounter_union", "followup_flags")
    }
    job.catch_up(
        read_table_streams(
            spark,
            write_tables(tmp_path / "feeds", {"csv_encounters": visit}, "2"),
            job.feeds,
        )
    )

    assert all(len(get_partitions(files)) > 4 for files in before.values())
    changed = [
        get_partitions(files ^ list_parquet_files(job.warehouse.path(table)))
        for table, files in before.items()
    ]
    assert changed[0] == {"part=2024-05_0"} and changed[1] <= changed[0]
    expected = BruteForce(
        all_rows.tables
        | {"csv_encounters": read_tables(tmp_path / "feeds")["csv_encounters"]}
    )
    assert_rows(job.read("followup_monthly"), expected.followup_monthly)


def test_appends_new_immunizations_and_rewrites_only_months_with_renamed_code(
    spark, warehouse, tmp_path
):
    job = ImmunizationStream(warehouse)

    def ingest_immunization(code, description, day):
        rows = extract(
            {"patient": "A", "date_raw": day, "code": code, "description": description}
        )
        feeds_dir = write_tables(
            tmp_path / "feeds", {"csv_immunizations": rows}, description
        )
        job.catch_up(read_table_streams(spark, feeds_dir, job.feeds))
        return list_parquet_files(job.warehouse.path("immunization_enriched"))

    initial_files = ingest_immunization("y", "Other", "2024-01-05")
    ingest_immunization("x", "Second", "2024-02-05")
    assert initial_files <= ingest_immunization("x", "First", "2024-01-05")
    names_df = stored(job, "immunization_enriched").select("code", "vaccine_name")
    assert_rows(names_df, [("y", "Other"), ("x", "First"), ("x", "First")])


def test_totals_cover_only_the_current_run(spark, warehouse, odd, odd_dir):
    job = DocumentStream(warehouse)
    job.catch_up(read_table_streams(spark, odd_dir, job.feeds))
    assert job.totals.total() == len(odd.stream_ccda_ingest)
    assert job.totals == Counter(row["status"] for row in job.manifest().collect())
    job.catch_up(read_table_streams(spark, odd_dir, job.feeds))
    assert job.totals.total() == 0


def test_ingests_hl7_files_from_watched_directory(warehouse, tmp_path):
    job = Hl7Ingest(warehouse)
    input_dir = tmp_path / "in"
    job.catch_up(
        hl7_files=write_files(
            input_dir, {"a/1.hl7": "MSH|1\rPID", "a/skipped.tmp": "MSH"}
        )
    )
    # A file copied in with its original modification time appears to arrive years late.
    write_files(input_dir, {"b/2.txt": "NTE\n"})
    os.utime(input_dir / "b/2.txt", (as_utc(DEFAULT_LOAD_TS).timestamp(),) * 2)
    for _ in range(2):
        job.catch_up(hl7_files=str(input_dir))
    assert_rows(
        job.read().select("filename", "segment_type"),
        [("a/1.hl7", "MSH"), ("a/1.hl7", "PID"), ("b/2.txt", "NTE")],
    )
    assert_rows(
        job.read().filter("segment_type = 'NTE'").select("load_ts"),
        [(DEFAULT_LOAD_TS,)],
    )


def test_unchanged_hl7_file_is_skipped_and_corrected_file_replaces_its_rows(
    warehouse, tmp_path
):
    def make_message(*notes):
        return "\r".join([make_msh(), *(f"NTE|1||{note}" for note in notes)])

    job = SegmentStream(warehouse)
    originals = {
        "same.hl7": make_message("same"),
        "fixed.hl7": make_message("wrong", "gone"),
        "emptied.hl7": make_message("gone"),
    }
    job.catch_up(hl7_files=(input_dir := write_files(tmp_path / "in", originals)))
    initial_rows = job.read().filter("filename = 'same.hl7'").collect()

    write_files(
        tmp_path / "in",
        originals | {"fixed.hl7": make_message("right"), "emptied.hl7": ""},
    )
    # Simulate a restore from backup: the correction has an older modification time than the file it replaces.
    os.utime(tmp_path / "in/fixed.hl7", (as_utc(DEFAULT_LOAD_TS).timestamp(),) * 2)
    for table in ("hl7_raw_lines", "hl7_nte"):
        with stopping_halfway_through_commit(table):
            job.catch_up(hl7_files=input_dir)
    job.catch_up(hl7_files=input_dir)

    assert_rows(job.read().filter("filename = 'same.hl7'"), initial_rows)
    expected_keys = [
        (name, row_number)
        for name in ("same.hl7", "fixed.hl7")
        for row_number in (1, 2)
    ]
    for lines_df in (job.read(), stored(job, "hl7_lines")):
        assert_rows(lines_df.select("filename", "file_row_number"), expected_keys)
    assert_rows(stored(job, "hl7_nte").select("comment"), [("same",), ("right",)])


def test_measure_applies_hl7_correction_and_retries_unreadable_file(
    warehouse, tmp_path
):
    def visit_hl7(day):
        return "\r".join([make_msh(), "PID|1||P1", segment("PV1", {19: "V1", 44: day})])

    job = DenominatorStream(warehouse)
    input_dir = write_files(tmp_path / "in", {"09:00.hl7": visit_hl7("20240105")})
    os.symlink(tmp_path / "absent", os.fsencode(input_dir) + b"/caf\xe9.hl7")
    job.catch_up(hl7_files=input_dir)
    reason = "FileNotFoundError: No such file or directory"
    assert_rows(job.read("unreadable_files"), [("hl7_files", "./caf%E9.hl7", reason)])
    assert_rows(
        job.read("monthly_denominators").selectExpr("month(month_start)", "members"),
        [(1, 1)],
    )

    write_files(
        tmp_path,
        {"absent": visit_hl7("20240305"), "in/09:00.hl7": visit_hl7("20240205")},
    )
    job.catch_up(hl7_files=input_dir)
    assert_rows(job.read("unreadable_files"), [])
    assert_rows(
        job.read("monthly_denominators").selectExpr("month(month_start)", "members"),
        [(2, 1), (3, 1)],
    )


def test_restatements_count_unchanged_rows_after_noop_run(warehouse, tmp_path):
    def dose_xml(day):
        material = '<manufacturedProduct><manufacturedMaterial><code code="08"/></manufacturedMaterial>'
        entry = f'<effectiveTime value="{day}"/><consumable>{material}</manufacturedProduct></consumable>'
        return make_document(
            section(
                "Immunizations",
                f"<substanceAdministration>{entry}</substanceAdministration>",
            )
        )

    job = RestatementStream(warehouse)
    for files in (
        {"a.xml": dose_xml(20240105)},
        {"a.xml": dose_xml(20240105)},
        {"b.xml": dose_xml(20240205)},
    ):
        job.catch_up(ccda_files=write_files(tmp_path / "in", files))
    latest_df = job.read("kpi_restatement_log").filter("refresh_no > 1")
    assert_rows(
        latest_df.selectExpr("month(month_start)", "rows_inserted", "rows_unchanged"),
        [(1, 0, 1), (2, 1, 0)],
    )


def test_single_document_batch_reads_only_one_delivery_log_bucket(
    spark, warehouse, tmp_path
):
    job = DocumentStream(warehouse)
    doc = make_document(section("Problems", "<observation/>"))
    for part, names in (("many", range(100)), ("one", ["new"])):
        feeds_dir = write_tables(
            tmp_path,
            {"ccda_files": [make_ccda_file(f"{name}.xml", doc) for name in names]},
            part,
        )
        with stored_files_read() as files_read:
            job.catch_up(read_table_streams(spark, feeds_dir, job.feeds))
    assert [file.parents[1].name for file in files_read] == ["ccda_deliveries"]
    assert (
        len(list_parquet_files(job.warehouse.path("ccda_deliveries"))) == 9
        and job.read("problems").count() == 101
    )


def test_document_ingest_from_watched_directory_stores_empty_files_once(
    warehouse, tmp_path
):
    job = DocumentIngest(warehouse)
    for files in ({"1.xml": "<a", "empty.xml": ""}, {"x/2.xml": "<b/>"}, {}):
        job.catch_up(ccda_files=write_files(tmp_path / "in", files))
    assert_rows(
        job.read().drop("load_ts"),
        [("1.xml", "<a"), ("empty.xml", ""), ("x/2.xml", "<b/>")],
    )


def test_silver_stream_reads_bronze_and_deduplicates_repeated_delivery(
    spark, warehouse, tmp_path
):
    delivery = make_ccda_file(
        "a.xml", make_document(section("Problems", "<observation/>"))
    )
    bronze = DocumentIngest(warehouse)
    silver = DocumentStream(warehouse)
    for part in ("first", "again"):
        bronze.catch_up(
            read_table_streams(
                spark,
                write_tables(tmp_path, {"ccda_files": [delivery]}, part),
                bronze.feeds,
            )
        )
        silver.follow(bronze)
    assert silver.manifest().count() == 2
    assert_rows(silver.read("problems").select("file_name", "entry_no"), [("a.xml", 1)])


def test_running_stream_refreshes_as_files_arrive(spark, warehouse, tmp_path):
    def publish_visit(patient):
        visit = {"id": patient, "patient": patient, "start_raw": "2024-01-05"}
        # Write to a staging directory and then hard-link, so the running stream never sees a partially written file.
        file = f"csv_encounters.parquet/{patient}.parquet"
        write_tables(
            tmp_path / "outbox",
            {"csv_encounters": extract(visit, name=patient)},
            patient,
        )
        os.link(tmp_path / "outbox" / file, tmp_path / "feeds" / file)

    job = DenominatorStream(warehouse)
    query = job.start(
        read_table_streams(spark, write_tables(tmp_path / "feeds", {}), job.feeds),
        interval="1 second",
    )
    try:
        for member_count, patient in enumerate("AB", 1):
            publish_visit(patient)
            # The first call may return based on a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows(
                job.read("monthly_denominators").select("members"), [(member_count,)]
            )
    finally:
        query.stop()
