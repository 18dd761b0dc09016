"""Convert batches of raw feed rows to silver deltas (signed rows), and apply deltas to stored counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.jobs.deliveries import DeliveryLog, get_latest_hl7_files
from carestrata.operators.shape import project, union_all
from carestrata.operators.signed import SIGN, compute_delta, with_sign
from carestrata.sources import ccda
from carestrata.sources.feeds import Feeds
from carestrata.sources.parsed import ARRIVAL_COLUMN, CSV, ReadSpec, Sources
from carestrata.storage.parts import PartitionedTable, RowLocations, BatchUpdate
from carestrata.storage.warehouse import Tables

_SOURCE_FILE_EXPR = f"IF({ARRIVAL_COLUMN}.feed = '{CSV}', NULL, {ARRIVAL_COLUMN}.file)"


def build_input_deltas(
    update: BatchUpdate,
    feeds: Feeds,
    read_spec: ReadSpec,
    build_tables: Callable[[Sources], Tables],
) -> Tables:
    """Return a batch's silver deltas: new rows, plus retractions for the HL7 and C-CDA files it replaces.

    `build_tables` returns DataFrames by table name, each with an `arrival` column. The delivery log stores the rows
    produced by each file, so retracting them requires neither reparsing the old file nor scanning any table.
    """
    file_dfs = ccda.deliveries(feeds["ccda_files"]), feeds[
        "hl7_files"
    ].withColumnRenamed("filename", "file_name")
    files = union_all(*(df.select("file_name", "load_ts") for df in file_dfs))
    if not update.is_first and files.isEmpty():
        return {
            name: with_sign(df, 1)
            for name, df in build_tables(
                Sources(feeds).without_files(read_spec)
            ).items()
        }

    if read_spec.segments:
        feeds = Feeds.from_frames(
            feeds.spark, {"hl7_files": get_latest_hl7_files(feeds["hl7_files"])}, feeds
        )
    # Pass the spec twice because both the measures and the delivery log read every row.
    tables = build_tables(Sources(feeds).parsed_once(read_spec, read_spec))
    delivery_columns = {
        "file_name": f"{ARRIVAL_COLUMN}.file",
        "load_ts": f"{ARRIVAL_COLUMN}.load_ts",
    }
    log_entries = (
        project(
            df.filter(f"{ARRIVAL_COLUMN}.feed != '{CSV}'"),
            **delivery_columns,
            **{name: F.struct(*df.columns)},
        )
        for name, df in tables.items()
    )
    log = DeliveryLog(update, "deliveries", union_all(files, *log_entries), files)

    def build_delta(name: str) -> DataFrame:
        inserts = with_sign(log.up_to_date(tables[name], F.expr(_SOURCE_FILE_EXPR)), 1)
        if log.replaced is None:
            return inserts
        retractions = log.replaced.filter(f"{name} IS NOT NULL").selectExpr(
            f"inline(array_repeat({name}, int({SIGN})))"
        )
        return inserts.unionByName(with_sign(retractions, -1))

    return {name: build_delta(name) for name in tables}


def to_signed_counts(counts: DataFrame, *count_columns: str) -> DataFrame:
    """Multiply each count column by the row's sign and drop the sign column."""
    return counts.withColumns(
        {name: F.expr(f"{name} * {SIGN}") for name in count_columns}
    ).drop(SIGN)


def apply_count_deltas(
    table: PartitionedTable,
    locations: RowLocations,
    deltas: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
) -> PartitionedTable:
    """Re-aggregate the stored rows at `locations` together with `deltas`, replacing only the rows that change."""
    existing = table.before(locations)
    return table.change(compute_delta(aggregate(union_all(existing, deltas)), existing))
