"""Read entire landing folders into the raw feed schemas. See `jobs.landing` for incremental loads.

File names are relative to the folder. XML is decoded using its own encoding and other text as UTF-8, with invalid
bytes replaced. Unreadable files are logged and do not fail the load.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from carestrata.functions.times import timestamp_ntz_literal
from carestrata.sources import extracts, files, hl7, scans
from carestrata.sources.feeds import SCHEMAS, SPLIT_ENTITIES, Feeds

log = logging.getLogger(__name__)

SUFFIXES = {
    "hl7_files": hl7.FILE_SUFFIXES,
    "ccda_files": (".xml",),
    "csv_lines": (".csv",),
}
READERS = {
    "hl7_files": scans.whole_text_reader(scans.decode_utf8, "replace"),
    "ccda_files": scans.whole_text_reader(scans.decode_xml, "replace"),
}

_MAX_LOGGED_ERRORS = 20


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts late files. By default, Spark skips files a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def _scan_folder(
    spark: SparkSession, folder: str, feed: str, reader: scans.FileReader
) -> tuple[DataFrame, DataFrame]:
    """Scan a folder and return its rows and its unreadable files."""
    scan_result = scans.scan(
        files.list_files(spark, folder, SUFFIXES[feed]), folder, reader
    )
    unreadable_files = scan_result.files.filter("problem IS NOT NULL")
    for file in unreadable_files.take(_MAX_LOGGED_ERRORS):
        log.warning("Cannot read %s in %s: %s", file["name"], folder, file["problem"])
    return scan_result.rows, unreadable_files


def _read_whole_files(
    spark: SparkSession, folder: str, feed: str, load_time: datetime
) -> DataFrame:
    rows, unreadable_files = _scan_folder(spark, folder, feed, READERS[feed])
    file_contents = rows.select("name", "row.text").union(
        unreadable_files.selectExpr("name", "NULL")
    )
    return file_contents.withColumn("load_ts", timestamp_ntz_literal(load_time)).toDF(
        *SCHEMAS[feed].names
    )


def read_hl7_folder(spark: SparkSession, folder: str, load_time: datetime) -> DataFrame:
    """Recursively read HL7 files into the `hl7_files` schema. Unreadable files have a null `file_text`."""
    return _read_whole_files(spark, folder, "hl7_files", load_time)


def read_ccda_folder(
    spark: SparkSession, folder: str, load_time: datetime
) -> DataFrame:
    """Recursively read XML in any encoding into `ccda_files`, including empty files. `doc` is null if unreadable."""
    return _read_whole_files(spark, folder, "ccda_files", load_time)


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    load_time: datetime,
    block_bytes: int = scans.BLOCK_BYTES,
) -> DataFrame:
    """Recursively read delimited files into `csv_lines`. Files larger than `block_bytes` are split across tasks."""
    rows, _ = _scan_folder(
        spark, folder, "csv_lines", scans.lines("replace", block_bytes)
    )
    return rows.select(
        "name", "number", "row.text", timestamp_ntz_literal(load_time)
    ).toDF(*SCHEMAS["csv_lines"].names)


def build_csv_feeds(lines: DataFrame) -> dict[str, DataFrame]:
    """Build all CSV feed tables from raw lines."""
    return {"csv_lines": lines} | {
        f"csv_{entity}": extracts.read_entity(lines, entity)
        for entity in SPLIT_ENTITIES
    }


def load_landing_feeds(
    spark: SparkSession,
    load_time: datetime,
    hl7_folder: str | None = None,
    ccda_folder: str | None = None,
    csv_folder: str | None = None,
    others: Feeds | None = None,
) -> Feeds:
    """Load feeds from landing folders. Lookup tables and feeds without a folder fall back to `others` or are empty."""
    tables = {}
    if hl7_folder:
        tables["hl7_files"] = read_hl7_folder(spark, hl7_folder, load_time)
    if ccda_folder:
        tables["ccda_files"] = read_ccda_folder(spark, ccda_folder, load_time)
    if csv_folder:
        tables |= build_csv_feeds(read_csv_folder(spark, csv_folder, load_time))
    return Feeds.from_frames(spark, tables, others)
