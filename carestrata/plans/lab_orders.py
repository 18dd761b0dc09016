"""Link lab results (OBX) to their requests (OBR) and orders (ORC)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.functions.arrays import split_before
from carestrata.operators.lookup import lookup_join
from carestrata.operators.shape import project
from carestrata.sources.hl7 import is_segment
from carestrata.sources.hl7_fields import build_field_columns, split_line
from carestrata.sources.parsed import ARRIVAL_COLUMN, Sources

# HL7 order control codes for a new order and for reported results.
NEW_ORDER, RESULTS_FOLLOW = "NW", "RE"


def _results_with_request(sources: Sources) -> DataFrame:
    """Pair each OBX segment with the nearest preceding OBR by splitting its message before every OBR."""
    first_line = F.get("items", 0)
    results = (
        sources.messages.select(
            "*",
            F.inline(
                split_before(F.col("lines"), lambda line: is_segment(line, "OBR"))
            ),
        )
        .withColumn(
            "request",
            F.when(
                F.isnotnull("message_row") & is_segment(first_line, "OBR"),
                split_line(first_line),
            ),
        )
        .select("*", F.posexplode_outer("items").alias("offset", "line"))
        .filter(is_segment("line", "OBX"))
        .withColumn("result", split_line("line"))
    )
    result_fields = ("observation_id_code", "observation_value", "abnormal_flags")
    request_columns = build_field_columns(
        "OBR", "request", ("placer_order_number", "usi_code"), sources.layout
    )
    return project(
        results,
        "filename",
        file_row_number=F.expr("first_row + start + offset - 1"),
        patient_id="patient_id",
        **build_field_columns("OBX", "result", result_fields, sources.layout),
        **{
            name: F.when(F.isnotnull("request"), value)
            for name, value in request_columns.items()
        },
    )


def _aggregate_order_times(sources: Sources) -> DataFrame:
    """Return one row per placer order number, with the first order's provider and time, and the first report time."""
    transaction_ts = F.col("transaction_dt_tz")
    order_control = F.col("order_control")
    orders = sources.segment(
        "ORC",
        "order_control",
        "placer_order_number",
        "transaction_dt_tz",
        "ordering_provider_id",
    )
    first_order = F.min(
        F.when(
            order_control == NEW_ORDER,
            F.struct(transaction_ts, ARRIVAL_COLUMN, "ordering_provider_id"),
        )
    )
    return (
        orders.filter("placer_order_number != '' AND transaction_dt_tz IS NOT NULL")
        .groupBy("placer_order_number")
        .agg(
            first_order["ordering_provider_id"].alias("ordering_provider_id"),
            first_order["transaction_dt_tz"].alias("ordered_ts"),
            F.min(F.when(order_control == RESULTS_FOLLOW, transaction_ts)).alias(
                "reported_ts"
            ),
        )
    )


def build_order_results(sources: Sources) -> DataFrame:
    """Return exactly one row per OBX segment, with its order and report timestamps and the turnaround time."""
    joined = lookup_join(
        _results_with_request(sources),
        _aggregate_order_times(sources),
        ["placer_order_number"],
    )
    return joined.withColumn(
        "turnaround_seconds",
        F.unix_seconds("reported_ts") - F.unix_seconds("ordered_ts"),
    )
