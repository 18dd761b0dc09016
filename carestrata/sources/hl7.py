"""Parse HL7 v2 files into messages, lines with message metadata, and segment tables.

Messages never span files, so message splitting and patient selection are array operations on a single row. Building
a segment table from files requires no shuffle, window or join, and works in both batch and streaming queries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.functions.arrays import let, split_before
from carestrata.functions.reuse import built_once
from carestrata.functions.text import ColumnOrName, or_empty
from carestrata.operators.fill import forward_fill
from carestrata.sources.hl7_fields import (
    SEGMENTS,
    component,
    build_field_columns,
    split_repetitions,
    split_line,
)

FILE_SUFFIXES = (".hl7", ".txt")
RAW_LINES_SCHEMA = "filename string, file_row_number long, segment_type string, line string, load_ts timestamp_ntz"

# Preferred patient identifier types: medical record, patient internal and resource identifiers.
PREFERRED_ID_TYPES = ("MR", "PI", "RI")

# Maps each column of a message's preferred patient identifier to its PID-3 component number.
PATIENT_COLUMNS = {
    "patient_id": 1,
    "patient_id_type": 5,
    "patient_id_auth": 4,
    "patient_id_facility": 6,
}


def is_segment(line: ColumnOrName, segment_type: str) -> Column:
    return F.substring_index(line, "|", 1) == segment_type


def filter_segments(lines: ColumnOrName, segment_type: str) -> Column:
    return F.filter(lines, lambda line: is_segment(line, segment_type))


def _filter_accepted_files(files: DataFrame) -> DataFrame:
    is_hl7, is_txt = (F.col("filename").endswith(suffix) for suffix in FILE_SUFFIXES)
    return files.filter((is_hl7 | is_txt) & (F.col("file_text") != ""))


def _split_file_lines() -> Column:
    """Split `file_text` on CR, LF or CRLF. A trailing line terminator does not produce an extra line.

    Most files use a single line ending style, and splitting on one character avoids regex matching.
    """
    line_separator = (
        F.when(~F.col("file_text").contains("\r"), "\n")
        .when(~F.col("file_text").contains("\n"), "\r")
        .otherwise("[\r\n](?:(?<=\r)\n)?")
    )

    def drop_trailing_empty_line(lines: Column) -> Column:
        return F.slice(
            lines, 1, F.array_size(lines) - (F.element_at(lines, -1) == "").cast("int")
        )

    return let(F.split("file_text", line_separator), drop_trailing_empty_line)


@built_once
def _build_line_columns(text: str) -> dict[str, Column]:
    line = F.when(~F.col(text).isin("", "NULL"), F.col(text))
    return {"segment_type": F.substring_index(line, "|", 1), "line": line}


def raw_lines(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per line, numbered from 1 within each file. Empty and literal `NULL` lines become null."""
    lines = _filter_accepted_files(files).select(
        "filename",
        "load_ts",
        *passthrough_columns,
        F.posexplode(_split_file_lines()).alias("offset", "text"),
    )
    return classify_lines(
        lines.withColumn("file_row_number", F.col("offset").cast("long") + 1),
        *passthrough_columns,
    )


def classify_lines(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert numbered lines with a `text` column to the `raw_lines` schema, adding the segment type."""
    classified_lines = lines.withColumns(_build_line_columns("text"))
    return classified_lines.select(
        "filename",
        "file_row_number",
        "segment_type",
        "line",
        "load_ts",
        *passthrough_columns,
    )


def messages(files: DataFrame) -> DataFrame:
    """Return one row per message, with its `lines`, starting row number, message ID and patient identifiers.

    The message key is (`filename`, `message_row`), because senders reuse `message_id`. Lines before a file's first
    MSH segment form a separate row in which all message and patient columns are null.
    """
    blocks = _filter_accepted_files(files).select(
        "filename", "load_ts", _explode_message_blocks()
    )
    return _add_identifiers(
        blocks.selectExpr(
            "filename",
            "load_ts",
            "CAST(start AS BIGINT) AS first_row",
            "items AS lines",
        )
    )


@built_once
def _explode_message_blocks() -> Column:
    return F.inline(
        split_before(_split_file_lines(), lambda line: is_segment(line, "MSH"))
    )


def messages_from_lines(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Reassemble `messages` from a stored `raw_lines` table, such as the one written by streaming ingestion."""
    is_block_start = (F.col("segment_type") == "MSH") | (F.col("file_row_number") == 1)
    marked_lines = lines.withColumn(
        "first_row", F.when(is_block_start, F.col("file_row_number"))
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("file_row_number", or_empty("line").alias("text")))
    )
    return _add_identifiers(
        forward_fill(
            marked_lines, ["filename", "load_ts"], "file_row_number", "first_row"
        )
        .groupBy("filename", "load_ts", *passthrough_columns, "first_row")
        .agg(sorted_lines["text"].alias("lines"))
    )


def _add_identifiers(blocks: DataFrame) -> DataFrame:
    for columns in _build_identifier_steps():
        blocks = blocks.withColumns(columns)
    return blocks.drop("pid", "best_id")


@built_once
def _build_identifier_steps() -> list[dict[str, Column]]:
    """Build the steps that derive message and patient columns from `lines`. Each step depends on earlier ones."""
    first_line = F.get("lines", 0)
    is_message = is_segment(first_line, "MSH")
    return [
        {"pid": F.when(is_message, F.get(filter_segments("lines", "PID"), 0))},
        {
            "message_row": F.when(is_message, F.col("first_row")),
            "message_id": F.when(
                is_message, or_empty(F.get(split_line(first_line), 9))
            ),
            "first_pid_row": F.col("first_row")
            + F.array_position("lines", F.col("pid"))
            - 1,
            "patient_id_list": F.when(
                F.isnotnull("pid"), or_empty(F.get(split_line("pid"), 3))
            ),
        },
        {"best_id": _select_preferred_identifier("patient_id_list")},
        {
            name: component("best_id", number)
            for name, number in PATIENT_COLUMNS.items()
        },
    ]


def _select_preferred_identifier(id_list: str) -> Column:
    """Select a PID-3 repetition, ranking by preferred type, then greatest assigning authority, then earliest position."""

    def build_sort_key(identifier: Column, position: Column) -> Column:
        return F.struct(
            component(identifier, PATIENT_COLUMNS["patient_id_type"]).isin(
                *PREFERRED_ID_TYPES
            ),
            component(identifier, PATIENT_COLUMNS["patient_id_auth"]),
            F.negative(position),
            identifier.alias("identifier"),
        )

    preferred_id = F.array_max(F.transform(split_repetitions(id_list), build_sort_key))[
        "identifier"
    ]
    return F.when(F.col(id_list).contains("~"), preferred_id).otherwise(F.col(id_list))


def explode_message_lines(messages_df: DataFrame) -> DataFrame:
    """Explode `messages` output into one row per line, retaining the message and patient identifiers."""
    lines = messages_df.select("*", F.posexplode_outer("lines").alias("offset", "text"))
    numbered_lines = lines.withColumns(
        {
            "file_row_number": F.col("first_row") + F.col("offset"),
            **_build_line_columns("text"),
        }
    )
    return numbered_lines.drop("lines", "first_row", "offset", "text")


def extract_segment_fields(
    lines: DataFrame,
    segment_type: str,
    column_names: Sequence[str],
    layout: str = "standard",
) -> DataFrame:
    """Filter `explode_message_lines` output to one segment type and add the requested field columns."""
    split_df = lines.filter(F.col("segment_type") == segment_type).withColumn(
        "fields", split_line("line")
    )
    return split_df.withColumns(
        build_field_columns(segment_type, "fields", column_names, layout)
    ).drop("fields")


def build_segment_table(
    lines: DataFrame,
    segment_type: str,
    layout: str = "standard",
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the full table for one segment type from `explode_message_lines` output."""
    column_names = list(SEGMENTS[segment_type])
    message_columns = ["patient_id_list"] if segment_type == "AL1" else []
    return extract_segment_fields(lines, segment_type, column_names, layout).select(
        "filename",
        "file_row_number",
        "message_id",
        *column_names,
        *message_columns,
        *PATIENT_COLUMNS,
        *passthrough_columns,
    )
