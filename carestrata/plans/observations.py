"""Lab results, vital signs and other observations from all three feeds, combined into one typed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.functions.numbers import parse_double
from carestrata.functions.text import classify, is_identified, or_default, trim_to_null
from carestrata.functions.times import (
    parse_cda_timestamp,
    hl7_instant,
    parse_iso_timestamp,
)
from carestrata.operators.shape import project, union_all
from carestrata.plans.identity import with_master_id
from carestrata.sources import extracts
from carestrata.sources.ccda import OBSERVATION_DOMAINS
from carestrata.sources.parsed import CCDA, CSV, HL7, ReadSpec, Sources

READS = ReadSpec(segments=("OBX",), parts=OBSERVATION_DOMAINS)

KEY = ("mpi_id", "observed_ts", "code", "value_text", "unit")

_TEXT_COLUMNS = ("code", "description", "value_text", "unit")
_OBX_TEXT_COLUMNS = (
    "observation_id_code",
    "observation_id_text",
    "observation_value",
    "units_code",
)


def observation_reports(sources: Sources) -> DataFrame:
    """Return all source observation records with lineage columns. Invalid records have a `reject_reason`."""

    def conform_schema(
        df: DataFrame,
        feed: str,
        lineage_columns: Sequence[str],
        observed_ts: Column,
        text_columns: Sequence[str],
    ) -> DataFrame:
        lineage_mapping = dict(
            zip(
                ("source_patient_id", "time_raw", "file_name", "position"),
                lineage_columns,
            )
        )
        trimmed_columns = {
            name: trim_to_null(source_column)
            for name, source_column in zip(_TEXT_COLUMNS, text_columns)
        }
        return project(
            df,
            source_system=F.lit(feed),
            **lineage_mapping,
            observed_ts=observed_ts,
            **trimmed_columns,
        )

    lines_df = extracts.filter_entity_lines(sources.feeds["csv_lines"], "observations")
    reports_df = union_all(
        conform_schema(
            sources.segment("OBX", "observation_dt_raw", *_OBX_TEXT_COLUMNS),
            HL7,
            ("patient_id", "observation_dt_raw", "filename", "file_row_number"),
            hl7_instant("observation_dt_raw"),
            _OBX_TEXT_COLUMNS,
        ),
        conform_schema(
            union_all(*map(sources.document_rows, OBSERVATION_DOMAINS)),
            CCDA,
            ("patient_id", "start_raw", "file_name", "entry_no"),
            parse_cda_timestamp("start_raw"),
            ("code", "description", "value", "unit"),
        ),
        conform_schema(
            extracts.validate_delimited_lines(
                lines_df, extracts.OBSERVATION_COLUMNS
            ).filter("reject_reason IS NULL"),
            CSV,
            ("patient", "date_raw", *extracts.LINEAGE_COLUMNS),
            parse_iso_timestamp("date_raw"),
            ("code", "description", "value", "units"),
        ),
    )
    reject_rules = [
        (F.isnull("observed_ts"), "no_time"),
        (F.isnull("code"), "no_code"),
        (~or_default(is_identified("source_patient_id"), False), "no_patient"),
    ]
    return reports_df.withColumn("reject_reason", classify(reject_rules))


def silver_observations(
    reports_df: DataFrame, patient_map: DataFrame | None
) -> DataFrame:
    """Deduplicate valid records by `KEY`, adding their source feeds and record count. Units are not converted."""
    valid_df = reports_df.filter("reject_reason IS NULL").select(
        "source_system", "source_patient_id", "observed_ts", *_TEXT_COLUMNS
    )
    return (
        with_master_id(valid_df, patient_map)
        .groupBy(*KEY)
        .agg(
            parse_double("value_text").alias("value_num"),
            F.min("description").alias("description"),
            F.sort_array(F.collect_set("source_system")).alias("source_systems"),
            F.count("*").alias("reports"),
        )
    )
