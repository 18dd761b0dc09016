"""Load the HL7 and CSV feeds into the bronze layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.functions.times import timestamp_ntz_literal
from carestrata.sources import ccda, extracts, hl7
from carestrata.sources.feeds import Feeds
from carestrata.sources.hl7_fields import SEGMENTS
from carestrata.sources.parsed import Sources
from carestrata.storage.scratch import stage
from carestrata.storage.warehouse import Tables, Warehouse

HL7_LINES = "hl7_lines"
CSV_RECORDS = "csv_records"


def lines_by_segment(stored_lines: DataFrame) -> dict[str, DataFrame]:
    """Return the partitions of the stored `hl7_lines` table, keyed by segment type."""
    return {
        segment_type: stored_lines.filter(F.col("segment_group") == segment_type)
        for segment_type in SEGMENTS
    }


def load_raw(feeds: Feeds, warehouse: Warehouse) -> Tables:
    """Overwrite each feed's raw table with the data as landed, without validation. Reruns add no duplicates."""
    raw_tables = {
        "hl7_raw_lines": hl7.raw_lines(feeds["hl7_files"]),
        "csv_raw_lines": feeds["csv_lines"],
        "ccda_raw_documents": ccda.deliveries(feeds["ccda_files"]),
    }
    return warehouse.overwrite_all(raw_tables)


def build_hl7_lines(messages: DataFrame) -> DataFrame:
    """Build `hl7_lines`. Malformed lines can have any text as their type, so unknown types share a `segment_group`."""
    segment_type = F.col("segment_type")
    segment_group = F.when(segment_type.isin(*SEGMENTS), segment_type).otherwise(
        "OTHER"
    )
    return hl7.explode_message_lines(messages).withColumn(
        "segment_group", segment_group
    )


def build_segment_tables(
    stored_lines: DataFrame,
    run_time: datetime,
    layout: str = "standard",
    kept: Sequence[str] = (),
) -> Tables:
    """Build the eleven segment tables, such as `hl7_pid`, each from its own partition of `hl7_lines`."""
    process_ts = timestamp_ntz_literal(run_time)
    return {
        f"hl7_{segment_type.lower()}": hl7.build_segment_table(
            lines, segment_type, layout, kept
        ).withColumn("process_ts", process_ts)
        for segment_type, lines in lines_by_segment(stored_lines).items()
    }


def load_hl7(sources: Sources, warehouse: Warehouse, run_time: datetime) -> Tables:
    """Refresh `hl7_lines`, `hl7_raw_lines` and the eleven segment tables, parsing the files once."""
    lines = warehouse.overwrite(
        HL7_LINES, build_hl7_lines(sources.messages), partition_by=["segment_group"]
    )
    raw_lines = lines.select(
        "filename", "file_row_number", "segment_type", "line", "load_ts"
    )
    tables = {
        "hl7_raw_lines": raw_lines,
        **build_segment_tables(lines, run_time, sources.layout),
    }
    return {HL7_LINES: lines, **warehouse.overwrite_all(tables)}


def load_csv(lines: DataFrame, warehouse: Warehouse) -> Tables:
    """Refresh `csv_raw_lines`, `csv_records` and the 18 entity tables, such as `csv_claims`, splitting lines once."""
    records = warehouse.overwrite(
        CSV_RECORDS, extracts.split_records(lines), partition_by=["entity"]
    )
    entities = {
        f"csv_{entity}": extracts.build_entity_table(records, entity)
        for entity in extracts.ENTITY_COLUMNS
    }
    return {
        CSV_RECORDS: records,
        **warehouse.overwrite_all({"csv_raw_lines": lines, **entities}),
    }


def load_with_quarantine(
    lines: DataFrame,
    warehouse: Warehouse,
    table: str,
    columns: Sequence[str],
    delimiter: str = ",",
    header: bool = True,
) -> Tables:
    """Write lines that match `columns` to `table`, and the rest to `<table>_quarantine` with a reject reason."""
    validated = extracts.validate_delimited_lines(
        lines, columns, delimiter, header
    ).withColumn("accepted", F.isnull("reject_reason"))
    staged = stage(validated, partition_by=["accepted"])
    return warehouse.overwrite_all(
        {
            table: staged.filter("accepted").select(
                *extracts.LINEAGE_COLUMNS, *columns
            ),
            f"{table}_quarantine": staged.filter("NOT accepted").select(
                *extracts.LINEAGE_COLUMNS, "reject_reason", "raw_line"
            ),
        }
    )
