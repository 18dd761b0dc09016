"""Test helpers for comparing DataFrames with expected rows, and reading and writing small feed tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carestrata import Warehouse
from carestrata.sources.feeds import SCHEMAS
from carestrata.storage import parts

Rows = list[dict]


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. TimestampType values must be timezone-aware."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect(df: DataFrame) -> Rows:
    """Collect rows as dicts. Arrow keeps TimestampType values timezone-aware regardless of the system time zone."""
    return df.toArrow().to_pylist()


def _to_comparable(value):
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value


def assert_rows(actual_df: DataFrame, expected: Iterable[Mapping | tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order. Extra dict keys are ignored."""
    columns = actual_df.columns
    expected_rows = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in expected
    ]
    assert_same_rows(columns, collect(actual_df), expected_rows)


def assert_same_rows(
    columns: list[str], actual_rows: Rows, expected_rows: Rows, ordered: bool = False
) -> None:
    actual, expected = (
        [tuple(_to_comparable(row[name]) for name in columns) for row in rows]
        for rows in (actual_rows, expected_rows)
    )
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert not unexpected and not missing, (
        f"{columns}\n{unexpected.total()} unexpected, such as {sorted(unexpected, key=repr)[:3]}"
        f"\n{missing.total()} missing, such as {sorted(missing, key=repr)[:3]}"
    )
    if ordered:
        assert actual == expected


def read_tables(folder: str | Path) -> dict[str, Rows]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


def write_tables(
    folder: Path, tables: Mapping[str, Rows], part_name: str = "part-0"
) -> str:
    """Write one Parquet file to every feed table in `folder`; tables missing from `tables` get an empty file."""
    for name, schema in SCHEMAS.items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet" / f"{part_name}.parquet")
    return str(folder)


def write_files(folder: Path, file_contents: Mapping[str, str | bytes]) -> str:
    for name, content in file_contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def list_parquet_files(folder: str) -> set[Path]:
    """List a table's Parquet files. Every write uses new file names, so an unchanged name means no rewrite."""
    return set(Path(folder).rglob("*.parquet"))


@contextmanager
def settings_of(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_at(table: str) -> Iterator[None]:
    """Simulate a cluster failure just before `table` is written, and assert that the block raises."""
    original_write = Warehouse._write

    def write_or_fail(warehouse, folder, *args):
        if table in folder.path.split("/"):
            raise InterruptedError("stopped for the test")
        return original_write(warehouse, folder, *args)

    with mock.patch.object(Warehouse, "_write", write_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextmanager
def stopping_halfway_through_commit(table: str) -> Iterator[None]:
    """Simulate a partial commit that updates every target table except `table`, and assert that the block raises."""
    original_copy_in = parts._copy_in

    def copy_or_fail(warehouse, name, *args, **kwargs):
        if name == table:
            raise InterruptedError("stopped for the test")
        return original_copy_in(warehouse, name, *args, **kwargs)

    with mock.patch.object(parts, "_copy_in", copy_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextmanager
def stored_files_read() -> Iterator[dict[Path, int]]:
    """Record the path and size of each input file listed for partitioned table reads within the block."""
    original_read, file_sizes = parts._read, {}

    def track_read(*args):
        df = original_read(*args)
        paths = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        file_sizes.update({path: path.stat().st_size for path in paths})
        return df

    with mock.patch.object(parts, "_read", track_read):
        yield file_sizes
