"""Enrolled members and member months per payer, derived from insurance coverage spans.

The error and adverse event rates use patients seen in a month as their denominator. Covered members are the true
denominator, and these metrics show how much the two differ.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.functions.text import UNKNOWN, classify
from carestrata.functions.times import parse_iso_timestamp_ntz, truncate_to_month
from carestrata.operators.shape import project, union_all
from carestrata.operators.timeline import merge_overlapping_intervals
from carestrata.sources.extracts import LINEAGE_COLUMNS


def validate_coverage_spans(transitions_df: DataFrame) -> DataFrame:
    """Parse payer transitions into spans from `first_day` to `last_day`, setting `reject_reason` on invalid rows.

    Empty strings and the literal `NULL` are treated as missing. A span without an end date is open-ended.
    """

    def is_present(name: str) -> Column:
        return F.coalesce(~F.col(name).isin("", "NULL"), F.lit(False))

    date_columns = {
        "first_day": F.to_date(parse_iso_timestamp_ntz("start_date")),
        "last_day": F.to_date(parse_iso_timestamp_ntz("end_date")),
    }
    reject_reason = classify(
        [
            *(
                (~is_present(name) | (F.col(name) == UNKNOWN), f"no_{name}")
                for name in ("patient", "payer")
            ),
            (~is_present("start_date"), "no_start"),
            (
                F.isnull("first_day") | is_present("end_date") & F.isnull("last_day"),
                "unreadable_date",
            ),
            (F.col("last_day") < F.col("first_day"), "ends_before_start"),
        ]
    )
    return project(
        transitions_df.withColumns(date_columns),
        *LINEAGE_COLUMNS,
        "patient",
        *date_columns,
        payer_id="payer",
        reject_reason=reject_reason,
    )


def merge_coverage_spans(spans_df: DataFrame, run_date: date) -> DataFrame:
    """Clip valid spans to the day before `run_date` and merge overlapping spans per payer and patient."""
    last_day = F.least("last_day", F.lit(run_date - timedelta(days=1)))
    clipped_df = spans_df.withColumn("last_day", last_day).filter(
        "reject_reason IS NULL AND first_day <= last_day"
    )
    date_columns = ("first_day", "last_day")
    intervals_df = clipped_df.withColumns(
        {name: F.col(name).cast("timestamp_ntz") for name in date_columns}
    )
    return merge_overlapping_intervals(
        intervals_df, ["payer_id", "patient"], *date_columns, {}
    ).withColumns({name: F.to_date(name) for name in date_columns})


def member_months(coverage_df: DataFrame) -> DataFrame:
    """Compute `members` covered on any day, `member_days` and `member_months` per payer and month.

    Each span from `merge_coverage_spans` produces at most four rows. Its first and last months are counted by day. The
    full months in between come from a running sum of +1/-1 membership deltas, whose size is bounded by the date range.
    """
    coverage_df = coverage_df.withColumns(
        {
            "first_month": truncate_to_month("first_day"),
            "last_month": truncate_to_month("last_day"),
        }
    )
    covered_days = (
        F.date_diff(
            F.least("last_day", F.last_day("month_start")),
            F.greatest("first_day", "month_start"),
        )
        + 1
    )
    boundary_months_df = (
        coverage_df.withColumn(
            "month_start",
            F.explode(F.array_distinct(F.array("first_month", "last_month"))),
        )
        .groupBy("payer_id", "month_start")
        .agg(
            F.count_distinct("patient").alias("members"),
            F.sum(covered_days).alias("member_days"),
        )
    )

    deltas_df = (
        coverage_df.filter("last_month > add_months(first_month, 1)")
        .selectExpr(
            "payer_id",
            "stack(2, add_months(first_month, 1), 1, last_month, -1) AS (since, step)",
        )
        .groupBy("payer_id", "since")
        .agg(F.sum("step").alias("step"))
    )
    payer_window = Window.partitionBy("payer_id").orderBy("since")
    days_in_month = F.day(F.last_day("month_start"))
    full_months_df = (
        deltas_df.withColumns(
            {
                "members": F.sum("step").over(payer_window),
                "until": F.lead("since").over(payer_window),
            }
        )
        .filter("members > 0")
        .withColumn(
            "month_start",
            F.expr("explode(sequence(since, add_months(until, -1), INTERVAL 1 MONTH))"),
        )
        .withColumn("member_days", F.col("members") * days_in_month)
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("members", "member_days"))
    monthly_df = (
        union_all(boundary_months_df, full_months_df)
        .groupBy("payer_id", "month_start")
        .agg(*sum_exprs)
    )
    return monthly_df.withColumn("member_months", F.col("member_days") / days_in_month)
