"""The raw input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from carestrata.functions.times import timestamp_ntz_literal
from carestrata.operators.shape import conform_schema, empty_dataframe
from carestrata.sources.extracts import ENTITY_COLUMNS, LINEAGE_COLUMNS

# Extracts used by the measures. Each is delivered already split into columns, as the table `csv_<entity>`.
SPLIT_ENTITIES = (
    "patients",
    "encounters",
    "allergies",
    "medications",
    "conditions",
    "careplans",
    "immunizations",
)


def _build_schema(*column_names: str) -> StructType:
    type_overrides = {"src_row_number": LongType(), "load_ts": TimestampNTZType()}
    return StructType(
        [
            StructField(name, type_overrides.get(name, StringType()))
            for name in column_names
        ]
    )


SCHEMAS = {
    "hl7_files": _build_schema("filename", "file_text", "load_ts"),
    "ccda_files": _build_schema("file_name", "doc", "load_ts"),
    "csv_lines": _build_schema(*LINEAGE_COLUMNS, "raw_line", "load_ts"),
    **{
        f"csv_{entity}": _build_schema(
            *ENTITY_COLUMNS[entity], *LINEAGE_COLUMNS, "load_ts"
        )
        for entity in SPLIT_ENTITIES
    },
    "contraindication_rules": _build_schema(
        "drug_text_or_code", "contra_dx_code", "rule_id", "rule_desc"
    ),
    "allergen_map": _build_schema(
        "iuis_code_text",
        "normalized_display",
        "standard_system",
        "standard_code",
        "notes",
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


class Feeds:
    """Provides raw tables by name, such as `feeds["hl7_files"]`. Each table conforms to its schema in `SCHEMAS`."""

    def __init__(self, spark: SparkSession, read_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._read = read_table

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> Feeds:
        """Create feeds from tables stored at `<folder>/<name>.parquet`. Missing columns are read as null."""
        return cls(
            spark,
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                table_path(folder, name)
            ),
        )

    @classmethod
    def from_frames(
        cls,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        fallback: Feeds | None = None,
    ) -> Feeds:
        """Create feeds from DataFrames. Missing tables come from `fallback` if provided and are otherwise empty."""
        unknown_tables = sorted(set(tables) - set(SCHEMAS))
        if unknown_tables:
            raise ValueError(f"Not feed tables: {', '.join(unknown_tables)}")

        def read_table(name: str) -> DataFrame:
            if name in tables:
                return conform_schema(tables[name], SCHEMAS[name])
            return fallback[name] if fallback else empty_dataframe(spark, SCHEMAS[name])

        return cls(spark, read_table)

    def loaded_before(self, cutoff: datetime) -> Feeds:
        """Return a point-in-time view of the feeds, filtered to rows loaded before `cutoff`."""
        return self._where(F.col("load_ts") < timestamp_ntz_literal(cutoff))

    def loaded_since(self, cutoff: datetime) -> Feeds:
        """Return the feeds filtered to rows loaded at or after `cutoff`."""
        return self._where(F.col("load_ts") >= timestamp_ntz_literal(cutoff))

    def _where(self, predicate) -> Feeds:
        def read_table(name: str) -> DataFrame:
            return (
                self[name].filter(predicate)
                if "load_ts" in SCHEMAS[name].names
                else self[name]
            )

        return Feeds(self.spark, read_table)


def validate_table_columns(
    spark: SparkSession, folder: str, table_names: Iterable[str]
) -> None:
    """Fail fast with a ValueError listing every expected column missing from the stored input tables."""
    missing_columns = []
    for name in table_names:
        actual_columns = {
            column.lower()
            for column in spark.read.parquet(table_path(folder, name)).columns
        }
        missing_columns += [
            f"{name}.{column}"
            for column in SCHEMAS[name].names
            if column not in actual_columns
        ]
    if missing_columns:
        raise ValueError(f"Input columns are missing: {', '.join(missing_columns)}")
