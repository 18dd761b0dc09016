"""Test writing and reading archives. All records are synthetic, and some files are deliberately corrupted."""

from __future__ import annotations

import gzip
import io
import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from carestrata.llm import archives
from carestrata.llm.batches import BATCH_BYTES
from carestrata.llm.staging import stage
from tests.llm.test_warc import record
from tests.support import assert_rows, collect, make_df, write_files

RECORDS = [record("<a>"), record("<b>", bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n")]


def table(spark, records):
    return make_df(spark, "number int, record binary", enumerate(records))


def test_archives_round_trip_and_corruption_is_reported(spark, tmp_path):
    archives.write_archives(table(spark, [*RECORDS, None]), str(tmp_path / "out"))
    extra_files = {
        "members.warc.gz": b"".join(map(gzip.compress, RECORDS))[:-30],
        "deeper/plain.warc": b"stray\n" + RECORDS[1],
        "whole.warc.gz": gzip.compress(b"".join(RECORDS)),
        "empty.warc": b"",
        "_hidden/plain.warc": RECORDS[0],
    }
    result = archives.read_archives(spark, write_files(tmp_path / "out", extra_files))
    assert_rows(
        result.select("record"),
        zip([*RECORDS, RECORDS[0], None, b"stray\n", RECORDS[1], *RECORDS]),
    )
    assert_rows(result.filter("record IS NULL").select("file"), [("members.warc.gz",)])


def test_index_offsets_allow_random_access_to_records(spark, tmp_path):
    records = [
        *RECORDS * 10,
        record("<long>", random.Random(1).randbytes(BATCH_BYTES + 1)),
    ]
    df = (
        table(spark, records)
        .coalesce(1)
        .withColumns({"offset": F.lit("clash"), "place": F.lit("own")})
    )
    index = collect(archives.write_archives(df, str(tmp_path / "out"), file_bytes=2000))

    assert sorted(row["number"] for row in index) == list(range(len(records)))
    for row in index:
        member = (tmp_path / "out" / row["file"]).read_bytes()[row["offset"] :][
            : row["length"]
        ]
        assert gzip.decompress(member) == records[row["number"]]
        assert row["offset"] < 2000 and row["place"] == "own"
    file_names = {row["file"] for row in index}
    assert 1 < len(file_names) < len(records)
    assert {path.name for path in (tmp_path / "out").glob("[!.]*")} == {
        *file_names,
        "_SUCCESS",
    }


def test_task_retries_do_not_duplicate_records(spark, tmp_path):
    with mock.patch.object(
        archives, "stage", lambda df: [stage(df) for _ in range(2)][-1]
    ):
        archives.write_archives(table(spark, RECORDS), str(tmp_path / "out"))
    assert_rows(
        archives.read_archives(spark, str(tmp_path / "out")).select("record"),
        zip(RECORDS),
    )


def test_empty_input_writes_no_archive_and_existing_directory_is_rejected(
    spark, tmp_path
):
    assert archives.write_archives(table(spark, []), str(tmp_path / "out")).isEmpty()
    with pytest.raises(FileExistsError):
        archives.write_archives(table(spark, RECORDS), str(tmp_path / "out"))
    assert archives.read_archives(spark, str(tmp_path / "out")).isEmpty()


def test_file_is_read_in_chunks_even_without_records():
    stream = io.BytesIO(RECORDS[0] * 40_000)
    records = archives.split_archive(stream)
    assert next(records) == RECORDS[0] and stream.tell() <= BATCH_BYTES
    assert [
        len(chunk)
        for chunk in archives.split_archive(io.BytesIO(b"x" * 3 * BATCH_BYTES))
    ] == [BATCH_BYTES] * 3


def test_storage_error_is_not_treated_as_corruption():
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            if self.tell():
                raise ConnectionResetError
            return super().readinto(buffer)

    with pytest.raises(ConnectionResetError):
        list(archives.split_archive(FailingStream(gzip.compress(RECORDS[0])[:-30])))
