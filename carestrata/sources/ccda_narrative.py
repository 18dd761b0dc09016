"""Parse a C-CDA section's narrative table by mapping its headers to columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestrata.functions.arrays import let
from carestrata.functions.text import or_empty

COLUMNS = (
    "start_raw",
    "stop_raw",
    "description",
    "code_system",
    "code",
    "value",
    "unit",
)

# Accepted header names for each field, in priority order.
HEADER_ALIASES = {
    "start_raw": ("start", "start date", "start time"),
    "stop_raw": ("stop", "stop date", "stop time", "end"),
    "description": (
        "description",
        "substance",
        "allergen",
        "plan",
        "care plan",
        "activity",
        "item",
        "topic",
    ),
    "code": ("code", "code / system", "code system"),
    "value": ("value", "result", "answer"),
    "unit": ("unit",),
}


def entry(fields: dict[str, Column], columns: Sequence[str]) -> Column:
    """Build a struct of `columns`, defaulting null or missing fields to an empty string."""
    values = (
        or_empty(fields[name]) if name in fields else F.lit("") for name in columns
    )
    return F.named_struct(
        *(arg for name, value in zip(columns, values) for arg in (F.lit(name), value))
    )


def parse_table_rows(
    table: Column,
    columns: Sequence[str] = COLUMNS,
    description_headers: Sequence[str] = HEADER_ALIASES["description"],
) -> Column:
    """Return a narrative table's non-blank rows as an array of `entry` structs, or null if there is no table.

    If the table has neither header cells nor a body, its first row is the header. A table without headers
    yields no rows.
    """
    direct_rows = table["own_rows"]
    first_row_is_header = F.isnull(table["body_rows"]) & F.isnull(
        F.get(table["head"], 0)
    )
    headers = F.when(first_row_is_header, F.get(direct_rows, 0)).otherwise(
        table["head"]
    )
    rows = F.when(
        first_row_is_header, F.slice(direct_rows, 2, F.array_size(direct_rows))
    )
    rows = rows.otherwise(F.coalesce(table["body_rows"], direct_rows))
    field_aliases = {
        name: HEADER_ALIASES[name] for name in columns if name in HEADER_ALIASES
    } | {"description": description_headers}

    def find_column_indices(lowercase_headers: Column) -> Column:
        matched_headers = (
            F.get(F.array_intersect(F.lit(list(aliases)), lowercase_headers), 0)
            for aliases in field_aliases.values()
        )
        return F.transform(
            F.array(*matched_headers),
            lambda header: F.array_position(lowercase_headers, header).cast("int") - 1,
        )

    def parse_row(cells: Column, indices: Column) -> Column:
        fields = {
            name: F.get(cells, F.get(indices, i))
            for i, name in enumerate(field_aliases)
        }
        # A code may be prefixed with its code system URI, as in "http://example.org/codes 42".
        fields["code_system"] = F.regexp_extract(fields["code"], r"\A(http\S*)\s", 1)
        fields["code"] = F.regexp_replace(fields["code"], r"(?s)\Ahttp.*\s", "")
        return entry(fields, columns)

    non_blank_rows = F.filter(
        rows, lambda cells: (F.array_max(cells) != "") & (F.array_size(headers) > 0)
    )
    column_indices = let(
        F.transform(headers, lambda header: F.lower(header)), find_column_indices
    )
    return let(
        column_indices,
        lambda indices: F.transform(
            non_blank_rows, lambda cells: parse_row(cells, indices)
        ),
    )
