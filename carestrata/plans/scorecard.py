"""Monthly scorecard combining the five measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.functions.numbers import rate
from carestrata.functions.times import truncate_to_month, utc_month
from carestrata.operators.shape import project, union_all


def monthly_scorecard(
    readmissions_df: DataFrame,
    followups_df: DataFrame,
    ade_rates_df: DataFrame,
    error_rates_df: DataFrame,
    immunizations_df: DataFrame,
) -> DataFrame:
    """Return one row per month present in any measure. A measure's columns are null in months where it has no data.

    Takes the readmission fact, the follow-up flags, both monthly rate tables and the immunizations. They are unioned
    and aggregated once, rather than joined.
    """
    eligible = 1 - F.col("readmit_48h_flag")
    measures_df = union_all(
        project(
            readmissions_df,
            month_start=truncate_to_month("discharge_date"),
            readmitted="readmitted_in_30days_flag",
        ),
        project(
            followups_df,
            month_start=utc_month("notif_ts"),
            eligible=eligible,
            followed_up=eligible * F.col("followup_48h_flag"),
        ),
        project(ade_rates_df, "ade_per_100_drug", month_start="period_month"),
        error_rates_df.select("month_start", "med_errors_per_1000"),
        project(
            immunizations_df, month_start=truncate_to_month("imm_date"), shot=F.lit(1)
        ),
    )
    return (
        measures_df.filter("month_start IS NOT NULL")
        .groupBy("month_start")
        .agg(
            F.nullifzero(F.count("readmitted")).alias("discharges"),
            rate(F.sum("readmitted"), F.count("readmitted"), per=100).alias(
                "readmission_pct"
            ),
            F.sum("eligible").alias("followup_eligible"),
            rate(F.sum("followed_up"), F.sum("eligible"), per=100).alias(
                "followup_48h_pct"
            ),
            F.max("ade_per_100_drug").alias("ade_per_100_drug"),
            F.max("med_errors_per_1000").alias("med_errors_per_1000"),
            F.sum("shot").alias("shots"),
        )
    )
