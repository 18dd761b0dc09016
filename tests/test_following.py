"""Test that downstream jobs process each delivery exactly once without rereading history. All files are synthetic."""

from __future__ import annotations

import time
from collections import Counter
from datetime import timedelta
from unittest import mock

import pytest

from carestrata.cli import main
from carestrata.jobs import landing
from carestrata.sources import files, scans
from carestrata.storage import parts
from carestrata.streaming import ingest
from carestrata.streaming.base import read_table_streams
from carestrata.streaming.documents import DocumentStream
from carestrata.streaming.ingest import DocumentIngest, Hl7Ingest, SegmentStream
from carestrata.streaming.measures import DenominatorStream
from tests.builders import (
    DEFAULT_LOAD_TS,
    make_ccda_file,
    make_document,
    make_msh,
    section,
    segment,
)
from tests.support import (
    assert_rows,
    list_parquet_files,
    stopping_halfway_through_commit,
    stored_files_read,
    write_files,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("interpreted")


class PassthroughFollower(DocumentIngest):
    """A downstream job that stores its input unchanged."""

    name = "mirror"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends a batch of rows to a feed and runs a job to process it."""
    batch_ids = iter(range(1000))

    def run_batch(job, feed, *rows):
        feeds_dir = write_tables(
            tmp_path / job.name, {feed: rows}, str(next(batch_ids))
        )
        job.catch_up(read_table_streams(spark, feeds_dir, job.feeds))

    return run_batch


def hl7_file(name, *lines, days_later=0):
    return {
        "filename": name,
        "file_text": "\r".join([make_msh(), *lines]),
        "load_ts": DEFAULT_LOAD_TS + timedelta(days_later),
    }


def test_bronze_documents_are_compacted_and_consumed_exactly_once_despite_failures(
    warehouse, deliver
):
    bronze = DocumentIngest(warehouse)
    follower = PassthroughFollower(warehouse)
    file_names = [f"{index}.xml" for index in range(6)]
    with mock.patch.object(parts, "MOST_FILES", 3):
        for name in file_names[:3]:
            deliver(bronze, "ccda_files", make_ccda_file(name, "<a/>"))
        follower.follow(bronze)
        with stopping_halfway_through_commit(bronze.table):
            deliver(bronze, "ccda_files", make_ccda_file(file_names[3], "<a/>"))
        follower.follow(bronze)
        assert_rows(follower.read().select("file_name"), zip(file_names[:3]))
        for name in file_names[4:]:
            deliver(bronze, "ccda_files", make_ccda_file(name, "<a/>"))
    with stopping_halfway_through_commit(follower.table):
        follower.follow(bronze)
    follower.follow(bronze)

    assert len(list_parquet_files(bronze.warehouse.path(bronze.table))) <= 3
    for job in (bronze, follower):
        assert_rows(
            job.read(), [(name, "<a/>", DEFAULT_LOAD_TS) for name in file_names]
        )


def test_follower_retries_read_after_concurrent_ingest_commit(warehouse, deliver):
    def simulate_concurrent_commit(*args):
        mock_read.side_effect = parts.rows_of_updates
        deliver(bronze, "ccda_files", make_ccda_file("second.xml", "<a/>"))
        return parts.rows_of_updates(*args).limit(0)

    bronze = DocumentIngest(warehouse)
    follower = PassthroughFollower(warehouse)
    deliver(bronze, "ccda_files", make_ccda_file("first.xml", "<a/>"))
    with mock.patch.object(
        ingest, "rows_of_updates", side_effect=simulate_concurrent_commit
    ) as mock_read:
        follower.follow(bronze)
    assert_rows(follower.read().select("file_name"), [("first.xml",), ("second.xml",)])
    with pytest.raises(ValueError, match="does not read"):
        Hl7Ingest(warehouse).follow(bronze)


def test_cli_parses_documents_ingested_by_xml_stream(warehouse, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.xml": make_document(section("Problems", "<observation/>"))}
    )
    main(["stream", "xml", "--ccda", input_dir, "--warehouse", warehouse.root.path])
    main(["stream", "documents", "--follow-xml", "--warehouse", warehouse.root.path])
    assert_rows(
        DocumentStream(warehouse).read("problems").select("file_name"), [("a.xml",)]
    )


def test_segment_stream_processes_backlog_without_rereading_older_batches(
    warehouse, deliver
):
    ingest_job = Hl7Ingest(warehouse)
    segment_job = SegmentStream(warehouse)
    with mock.patch.object(parts, "UPDATES_PER_GENERATION", 1):
        deliver(
            segment_job,
            "hl7_files",
            *(hl7_file(f"{index}.hl7", "NTE|1||old") for index in range(50)),
        )
        deliver(ingest_job, "hl7_files", hl7_file("new.hl7", "NTE|1||wrong"))
        deliver(
            ingest_job, "hl7_files", hl7_file("new.hl7", "NTE|1||right", days_later=1)
        )
        with stored_files_read() as files_read:
            segment_job.catch_up()
    files_per_table = Counter(file.parents[1].name for file in files_read)
    assert files_per_table == {
        "hl7_arrivals": 2,
        "hl7_raw_lines": 1,
        "hl7_deliveries": 1,
    }
    assert_rows(
        segment_job.segments.read("hl7_nte").groupBy("comment").count(),
        [("old", 50), ("right", 1)],
    )


def test_deduplicates_hl7_file_and_correction_within_batch(warehouse, deliver):
    def make_visit_file(admit_date, days_later):
        return hl7_file(
            "a.hl7",
            "PID|1||P1",
            segment("PV1", {19: "V1", 44: admit_date}),
            days_later=days_later,
        )

    ingest_job = Hl7Ingest(warehouse)
    denominator_job = DenominatorStream(warehouse)
    for job in (ingest_job, denominator_job):
        deliver(
            job,
            "hl7_files",
            make_visit_file("20240205", 1),
            make_visit_file("20240305", 0),
            make_visit_file("20240205", 1),
        )
    assert_rows(
        ingest_job.read().select("file_row_number", "load_ts"),
        [(line_number, DEFAULT_LOAD_TS + timedelta(1)) for line_number in (1, 2, 3)],
    )
    assert_rows(
        denominator_job.read("monthly_denominators").selectExpr(
            "month(month_start)", "members"
        ),
        [(2, 1)],
    )


def test_load_skips_scanning_unchanged_folders_but_reports_every_file(
    spark, warehouse, tmp_path
):
    def run_load():
        history_df = landing.load_landing(
            spark, str(tmp_path / "in"), warehouse.root.path, DEFAULT_LOAD_TS
        )
        return history_df.selectExpr(
            "file_name", "action", "stored_rows", "length(file_md5)"
        )

    write_files(
        tmp_path / "in",
        {"csv/a.csv": "one\ntwo", "json/csv_immunizations/a.json": '{"code": "08"}'},
    )
    time.sleep(files.SETTLING_SECONDS)
    run_load()
    with mock.patch.object(
        scans, "scan", side_effect=AssertionError("Nothing has changed.")
    ):
        assert_rows(run_load(), [("a.csv", "skipped", 2, 32)])
    write_files(tmp_path / "in", {"csv/b.csv": "six"})
    assert_rows(run_load(), [("a.csv", "skipped", 2, 32), ("b.csv", "loaded", 1, 32)])
    assert_rows(
        warehouse.read("csv_raw_lines").select("raw_line"),
        [("one",), ("two",), ("six",)],
    )
    assert_rows(warehouse.read("landed_csv_immunizations").select("code"), [("08",)])
