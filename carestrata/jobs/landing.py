"""Incrementally load landing folders, ingesting each file exactly once.

A run skips unchanged files, reloads corrected ones, and quarantines those that cannot be opened or decoded, retrying
them on the next run. Rows, ledger entries and history are committed in one update, so rerunning after an interruption
neither loses nor duplicates data. No other job may write to these tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carestrata.functions.times import timestamp_ntz_literal
from carestrata.jobs.deliveries import replace_files
from carestrata.jobs.ledger import FileLedger, FolderLoadResult
from carestrata.operators.shape import project, union_all
from carestrata.session import run_concurrently
from carestrata.sources import extracts, hl7, scans
from carestrata.sources.feeds import SCHEMAS, Feeds
from carestrata.sources.files import list_files
from carestrata.sources.folders import SUFFIXES, build_csv_feeds
from carestrata.sources.parsed import Sources
from carestrata.storage.location import Location
from carestrata.storage.parts import RowLocations, BatchUpdate, rows_of_updates
from carestrata.storage.scratch import scratch_scope, stage_with_counts
from carestrata.storage.warehouse import DELIVERY, PART, Warehouse

log = logging.getLogger(__name__)

HISTORY_TABLE = "load_history"
EXTRACT_SUFFIXES = {"json": (".json", ".jsonl", ".ndjson"), "parquet": (".parquet",)}

_HISTORY_COLUMNS = f"""run_no int, feed string, file_name string, action string, file_md5 string, stored_rows long,
    reason string, run_time timestamp_ntz, {PART} string"""


class RawFeed(NamedTuple):
    table: str
    file_column: str
    suffixes: tuple[str, ...]
    reader: scans.FileReader
    shape: Callable[[DataFrame], DataFrame]
    keeps_earlier: bool = False


class AppendResult(NamedTuple):
    """The number of rows appended and lines quarantined by a run."""

    rows: int
    rejected: int


def _to_hl7_lines(rows: DataFrame) -> DataFrame:
    lines = project(
        rows,
        "load_ts",
        PART,
        filename="name",
        file_row_number="number",
        text="row.text",
    )
    return hl7.classify_lines(lines, PART)


def _to_csv_lines(rows: DataFrame, *kept: str) -> DataFrame:
    lines = rows.select("name", "number", "row.text", "load_ts", PART, *kept)
    return lines.toDF(*SCHEMAS["csv_lines"].names, PART, *kept)


def _to_ccda_files(rows: DataFrame) -> DataFrame:
    return rows.select("name", "row.text", "load_ts", PART).toDF(
        *SCHEMAS["ccda_files"].names, PART
    )


RAW_FEEDS = {
    "HL7": RawFeed(
        "hl7_raw_lines", "filename", SUFFIXES["hl7_files"], scans.lines(), _to_hl7_lines
    ),
    "CSV": RawFeed(
        "csv_raw_lines",
        "src_filename",
        SUFFIXES["csv_lines"],
        scans.lines(),
        _to_csv_lines,
    ),
    "CCDA": RawFeed(
        "ccda_raw_documents",
        "file_name",
        SUFFIXES["ccda_files"],
        scans.whole_text_reader(scans.decode_xml),
        _to_ccda_files,
        True,
    ),
}


def load_landing(
    spark: SparkSession,
    landing_folder: str,
    warehouse_folder: str,
    run_time: datetime,
    verify: bool = False,
) -> DataFrame:
    """Load new files from the existing subfolders of `landing_folder`, and return this run's `load_history` rows.

    `hl7`, `csv` and `ccda` go to the raw tables. `json/<table>` and `parquet/<table>`, such as `json/csv_encounters`,
    go to `landed_<table>`, which has its own history table.
    """
    landing = Location(spark, landing_folder)
    warehouse = Warehouse(spark, warehouse_folder)

    def find_existing_folders(subfolders: Mapping[str, str]) -> dict[str, str]:
        return {
            name: (landing / path).path
            for name, path in subfolders.items()
            if (landing / path).exists()
        }

    for feed in sorted(
        {
            name
            for file_format in EXTRACT_SUFFIXES
            for name in (landing / file_format).names()
        }.intersection(SCHEMAS)
    ):
        folders = find_existing_folders(
            {file_format: f"{file_format}/{feed}" for file_format in EXTRACT_SUFFIXES}
        )
        append_landed(warehouse, feed, f"landed_{feed}", folders, run_time, verify)
    return load_new_files(
        find_existing_folders({feed: feed.lower() for feed in RAW_FEEDS}),
        warehouse,
        run_time,
        verify,
    )


def load_new_files(
    folders: Mapping[str, str],
    warehouse: Warehouse,
    run_time: datetime,
    verify: bool = False,
) -> DataFrame:
    """Update the raw tables from `folders`, keyed by `RAW_FEEDS` name, and return this run's `load_history` rows.

    A corrected HL7 or CSV file replaces its previous lines, while a corrected document is appended as a new delivery.
    All other files keep their rows and load time. With `verify`, every file is read before it can be skipped.
    """

    def load_feed(name: str) -> FolderLoadResult:
        feed, folder = RAW_FEEDS[name], folders[name]
        ledger = FileLedger(
            f"{feed.table}_files", feed.reader, feed.keeps_earlier, verify=verify
        )
        listing = list_files(warehouse.spark, folder, feed.suffixes)
        result = ledger.receive(
            update, listing, folder, timestamp_ntz_literal(run_time)
        )
        rows = result.gathered(feed.shape(result.rows))
        replace_files(
            update,
            {feed.table: (rows, feed.file_column)},
            None if feed.keeps_earlier else result.replaced,
        )
        return result

    with scratch_scope(warehouse.spark):
        update = BatchUpdate(warehouse, HISTORY_TABLE)
        results = run_concurrently(
            warehouse.spark, [partial(load_feed, name) for name in folders]
        )
        _record_load_history(
            update, HISTORY_TABLE, dict(zip(folders, results)), run_time
        )
        update.commit()
    return rows_of_updates(
        warehouse,
        HISTORY_TABLE,
        StructType.fromDDL(_HISTORY_COLUMNS),
        update.number,
        update.number,
    )


def read_raw_sources(
    warehouse: Warehouse, fallback: Feeds | None = None, layout: str = "standard"
) -> Sources:
    """Read the raw tables as input for other jobs. Lookups and feeds without a raw table come from `fallback`."""
    raw_tables = {
        name: warehouse.read(feed.table)
        for name, feed in RAW_FEEDS.items()
        if warehouse.exists(feed.table)
    }
    tables = build_csv_feeds(raw_tables["CSV"]) if "CSV" in raw_tables else {}
    if "CCDA" in raw_tables:
        tables["ccda_files"] = raw_tables["CCDA"]
    return Sources(
        Feeds.from_frames(warehouse.spark, tables, fallback),
        layout,
        raw_lines=raw_tables.get("HL7"),
    )


def append_landed(
    warehouse: Warehouse,
    feed: str,
    table: str,
    folders: Mapping[str, str],
    load_time: datetime,
    verify: bool = False,
) -> dict[str, AppendResult]:
    """Append a feed's new files to `table`, and their malformed lines to `<table>_quarantine`.

    `folders` maps 'json' or 'parquet' to its landing folder. Rows are tagged with `file_format` and the load time.
    Previously loaded files are skipped, even if they came from another folder, and a file corrected in place replaces
    its rows. `<table>_history` records the outcome for each file.
    """
    if unknown_formats := set(folders) - set(EXTRACT_SUFFIXES):
        raise ValueError(
            f"Extracts land as 'json' or 'parquet', not {unknown_formats.pop()!r}"
        )
    spark = warehouse.spark
    schema = StructType([field for field in SCHEMAS[feed] if field.name != "load_ts"])
    metadata_columns = ["load_ts", PART, DELIVERY]
    is_valid = F.isnull("reject_reason")

    def load_format(
        file_format: str,
    ) -> tuple[FolderLoadResult, DataFrame | None, DataFrame, list[int]]:
        folder = Location(spark, folders[file_format]).uri()
        is_json = file_format == "json"
        reader = scans.lines("replace") if is_json else scans.parquet(schema)
        listing = list_files(spark, folder, EXTRACT_SUFFIXES[file_format])
        committed_files = listing.filter(~F.col("name").rlike("(^|/)_temporary/"))
        ledger = FileLedger(
            f"{table}_{file_format}_files", reader, per_folder=True, verify=verify
        )
        result = ledger.receive(
            update, committed_files, folder, timestamp_ntz_literal(load_time)
        )

        to_full_path = partial(F.concat, F.lit(f"{folder}/"))
        rows = result.rows.withColumn(DELIVERY, to_full_path("name"))
        if is_json:
            validated = extracts.validate_json_lines(
                _to_csv_lines(rows, DELIVERY), schema, metadata_columns
            )
        else:
            validated = rows.selectExpr(
                "row.*",
                *metadata_columns,
                "string(NULL) AS reject_reason",
                "string(NULL) AS raw_line",
            )
        validated = result.gathered(
            validated.withColumn("file_format", F.lit(file_format))
        )
        replaced = result.replaced and result.replaced.withColumn(
            "file_name", to_full_path("file_name")
        )
        return result, replaced, *stage_with_counts(validated, is_valid, ~is_valid)

    with scratch_scope(spark):
        update = BatchUpdate(warehouse, table)
        results, replaced, validated, counts = zip(
            *run_concurrently(
                spark, [partial(load_format, file_format) for file_format in folders]
            )
        )
        lines, replaced = union_all(*validated), [
            files for files in replaced if files is not None
        ]
        tables = {
            table: lines.filter(is_valid).select(
                *schema.names, "file_format", *metadata_columns
            ),
            f"{table}_quarantine": lines.filter(~is_valid).select(
                *extracts.LINEAGE_COLUMNS,
                "reject_reason",
                "raw_line",
                *metadata_columns,
            ),
        }
        keyed_tables = {name: (rows, DELIVERY) for name, rows in tables.items()}
        replace_files(update, keyed_tables, union_all(*replaced) if replaced else None)
        _record_load_history(
            update, f"{table}_history", dict(zip(folders, results)), load_time
        )
        update.commit()
    return {
        file_format: AppendResult(*count) for file_format, count in zip(folders, counts)
    }


def _record_load_history(
    update: BatchUpdate,
    table: str,
    results: Mapping[str, FolderLoadResult],
    run_time: datetime,
) -> None:
    history = update.table(table, StructType.fromDDL(_HISTORY_COLUMNS))
    run_metadata = {
        "run_no": F.lit(update.number),
        "run_time": timestamp_ntz_literal(run_time),
        PART: update.arrival_part(),
    }
    outcomes = (
        result.outcomes.withColumns(run_metadata | {"feed": F.lit(feed)})
        for feed, result in results.items()
    )
    history.change_at_commit(union_all(history.before(RowLocations()), *outcomes))
    log.info(
        "%s, run %d: %s",
        table,
        update.number,
        {feed: result.totals for feed, result in results.items()},
    )
