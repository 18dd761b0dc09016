"""Validate each output table against the schema and unique key declared in `shapes.ini`."""

from __future__ import annotations

from configparser import ConfigParser
from pathlib import Path

from tests.support import Rows

TABLE_CONTRACTS = ConfigParser()
TABLE_CONTRACTS.read(Path(__file__).with_suffix(".ini"))


def assert_table_contract(
    table: str, dtypes: list[tuple[str, str]], rows: Rows
) -> None:
    assert ", ".join(map(" ".join, dtypes)) == " ".join(
        TABLE_CONTRACTS[table]["columns"].split()
    )
    if key_columns := TABLE_CONTRACTS[table].get("key", "").replace(",", " ").split():
        assert len(
            {tuple(row[column] for column in key_columns) for row in rows}
        ) == len(rows), f"{key_columns} must be unique."
