"""HL7 v2 queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.jobs import bronze
from carestrata.plans import lab_orders
from carestrata.queries import RUN_TIME
from carestrata.sources import hl7
from carestrata.sources.parsed import Sources
from carestrata.storage.scratch import create_scratch_warehouse


def _segment_table(spark: SparkSession, data_dir: str, segment_type: str) -> DataFrame:
    return hl7.build_segment_table(
        hl7.explode_message_lines(Sources.from_tables(spark, data_dir).messages),
        segment_type,
    )


def hl7_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the HL7 bronze load, and return each line with its row number and message ID."""
    lines_df = bronze.load_hl7(
        Sources.from_tables(spark, data_dir), create_scratch_warehouse(spark), RUN_TIME
    )[bronze.HL7_LINES]
    return lines_df.select(
        "filename",
        "file_row_number",
        "segment_type",
        "line",
        "message_row",
        "message_id",
    )


def hl7_best_patient_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with the highest-priority ID from its patient identifier list."""
    messages_df = Sources.from_tables(spark, data_dir).messages.filter(
        "message_row IS NOT NULL"
    )
    return messages_df.select(
        "filename", "message_row", "message_id", "patient_id_list", *hl7.PATIENT_COLUMNS
    )


def hl7_pid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient identification segments."""
    return _segment_table(spark, data_dir, "PID")


def hl7_evn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event segments with parsed event timestamps."""
    return _segment_table(spark, data_dir, "EVN")


def hl7_al1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allergy segments with sorted reactions."""
    return _segment_table(spark, data_dir, "AL1")


def hl7_pv1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit segments with locations, clinicians, and admit and discharge timestamps."""
    return _segment_table(spark, data_dir, "PV1")


def hl7_in1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return insurance segments."""
    return _segment_table(spark, data_dir, "IN1")


def hl7_gt1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return guarantor segments."""
    return _segment_table(spark, data_dir, "GT1")


def hl7_dg1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnosis segments."""
    return _segment_table(spark, data_dir, "DG1")


def hl7_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return common order segments."""
    return _segment_table(spark, data_dir, "ORC")


def hl7_obr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observation request segments."""
    return _segment_table(spark, data_dir, "OBR")


def hl7_obx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observation result segments."""
    return _segment_table(spark, data_dir, "OBX")


def hl7_nte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return note segments."""
    return _segment_table(spark, data_dir, "NTE")


def hl7_order_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lab result with its request, order and turnaround time."""
    return lab_orders.build_order_results(Sources.from_tables(spark, data_dir))
