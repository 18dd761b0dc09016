"""Parsed source feeds used as input to the silver plans."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.functions.reuse import built_once
from carestrata.operators.shape import empty_dataframe, repartition_small_scan
from carestrata.session import run_concurrently
from carestrata.sources import ccda, extracts, hl7
from carestrata.sources.feeds import SPLIT_ENTITIES, Feeds
from carestrata.storage.scratch import stage

CSV, HL7, CCDA = "CSV", "HL7", "CCDA"

# Struct of load timestamp, file, position in the file and feed. Used as the sort key for arrival order.
ARRIVAL_COLUMN = "arrival"


@built_once
def arrival(feed: str, file: str, position: str | None) -> Column:
    position_col = (F.col(position) if position else F.lit(0)).cast("long")
    return F.struct(
        "load_ts",
        F.col(file).alias("file"),
        position_col.alias("position"),
        F.lit(feed).alias("feed"),
    )


@dataclass(frozen=True)
class ReadSpec:
    """The HL7 segment types and C-CDA parts that a plan reads. Combine the specs of several plans with `+`."""

    segments: tuple[str, ...] = ()
    parts: tuple[str, ...] = ()

    def __add__(self, other: ReadSpec) -> ReadSpec:
        return ReadSpec(self.segments + other.segments, self.parts + other.parts)


@dataclass(frozen=True)
class Sources:
    """Parsed tables from the CSV, HL7 and C-CDA feeds, each with an `ARRIVAL_COLUMN`.

    Tables are parsed from the raw feeds on read, unless a pre-parsed DataFrame is supplied.

    Attributes:
        feeds: the raw tables.
        layout: the HL7 field layout, one of `hl7_fields.LAYOUTS`.
        lines: materialized output of `hl7.explode_message_lines`, keyed by segment type.
        documents: materialized C-CDA tables, keyed by part.
        raw_lines: materialized HL7 raw lines, read instead of the files.
    """

    feeds: Feeds
    layout: str = "standard"
    lines: Mapping[str, DataFrame] = field(default_factory=dict)
    documents: Mapping[str, DataFrame] = field(default_factory=dict)
    raw_lines: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> Sources:
        return cls(Feeds.from_tables(spark, folder))

    def extract(self, entity: str) -> DataFrame:
        """Return the CSV extract table for an entity."""
        is_split = entity in SPLIT_ENTITIES
        df = (
            self.feeds[f"csv_{entity}"]
            if is_split
            else extracts.read_entity(self.feeds["csv_lines"], entity)
        )
        return df.withColumn(ARRIVAL_COLUMN, arrival(CSV, *extracts.LINEAGE_COLUMNS))

    @cached_property
    def messages(self) -> DataFrame:
        """The HL7 messages, each with all its lines."""
        if self.raw_lines is not None:
            return hl7.messages_from_lines(self.raw_lines)
        return hl7.messages(repartition_small_scan(self.feeds["hl7_files"]))

    def segment(self, segment_type: str, *columns: str) -> DataFrame:
        """Return the HL7 segments of one type, with message-level columns and the requested segment columns."""
        lines_df = (
            self.lines[segment_type]
            if segment_type in self.lines
            else hl7.explode_message_lines(self.messages)
        )
        df = hl7.extract_segment_fields(lines_df, segment_type, columns, self.layout)
        return df.withColumn(
            ARRIVAL_COLUMN, arrival(HL7, "filename", "file_row_number")
        )

    def document_rows(self, part: str) -> DataFrame:
        """Return a C-CDA domain or demographics table, using the latest delivery of each document."""
        if part in self.documents:
            df = self.documents[part]
        else:
            df = ccda.build_part_table(
                ccda.parse_latest_documents(self.feeds["ccda_files"], [part]), part
            )
        position = None if part == ccda.DEMOGRAPHICS else "entry_no"
        return df.withColumn(
            ARRIVAL_COLUMN, arrival(CCDA, ccda.file_column(part), position)
        )

    def parsed_once(self, *specs: ReadSpec) -> Sources:
        """Return a copy in which each feed that `specs` read more than once is eagerly parsed in a single pass."""
        combined_spec = sum(specs, ReadSpec())
        segment_types = [
            segment_type
            for segment_type in combined_spec.segments
            if segment_type not in self.lines
        ]
        parts = [part for part in combined_spec.parts if part not in self.documents]
        lines, documents = run_concurrently(
            self.feeds.spark,
            [
                lambda: self._staged_lines(segment_types),
                lambda: self._staged_documents(parts),
            ],
        )
        return replace(
            self,
            lines={**self.lines, **lines},
            documents={**self.documents, **documents},
        )

    def without_files(self, spec: ReadSpec) -> Sources:
        """Return a copy with empty DataFrames for the HL7 and C-CDA inputs in `spec`, so parsing is skipped."""
        spark = self.feeds.spark
        parsed_df = ccda.parse_documents(self.feeds["ccda_files"], spec.parts)
        lines = dict.fromkeys(
            spec.segments,
            empty_dataframe(spark, hl7.explode_message_lines(self.messages).schema),
        )
        documents = {
            part: empty_dataframe(spark, ccda.build_part_table(parsed_df, part).schema)
            for part in set(spec.parts)
        }
        return replace(self, lines=lines, documents=documents)

    def _staged_lines(self, segment_types: list[str]) -> dict[str, DataFrame]:
        if len(segment_types) < 2:
            return {}
        segments_df = hl7.explode_message_lines(self.messages).filter(
            F.col("segment_type").isin(segment_types)
        )
        return dict.fromkeys(
            segment_types, stage(segments_df, partition_by=["segment_type"])
        )

    def _staged_documents(self, parts: list[str]) -> dict[str, DataFrame]:
        if len(parts) < 2:
            return {}
        parsed_df = stage(ccda.parse_latest_documents(self.feeds["ccda_files"], parts))
        return {
            part: ccda.build_part_table(parsed_df, part)
            for part in dict.fromkeys(parts)
        }
