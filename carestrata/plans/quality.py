"""Data quality reports, and blocking checks that fail a job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.functions.text import or_default
from carestrata.functions.times import truncate_to_month, timestamp_ntz_literal
from carestrata.operators.shape import project, union_all
from carestrata.plans.adverse_events import DRUG_NAMES, is_drug_allergy
from carestrata.sources.parsed import CCDA, CSV, HL7

SMALL_DENOMINATOR_THRESHOLD = 3
RECENT_MONTHS = 12


class DataQualityError(RuntimeError):
    """Raised when a stored table violates a required data quality rule."""


def require_no_violations(violations_df: DataFrame, rule: str) -> None:
    """Raise if `violations_df` is not empty. The message gives a count but no rows, to avoid exposing patient data."""
    count = violations_df.count()
    if count:
        raise DataQualityError(f"{count} rows break the rule: {rule}")


def count_missing_values(
    df: DataFrame, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Return one row of counts per check, in a single pass. Each check is a (row filter, failure condition) pair."""
    check_results = (
        F.struct(
            F.lit(name).alias("check_name"),
            F.count_if(in_scope).alias("total_rows"),
            F.count_if(in_scope & is_missing).alias("missing_rows"),
        )
        for name, (in_scope, is_missing) in checks.items()
    )
    return df.agg(F.array(*check_results).alias("outcomes")).select(
        F.inline("outcomes")
    )


def missing_values_report(
    allergies_df: DataFrame, facilities_df: DataFrame, errors_df: DataFrame
) -> DataFrame:
    """Count allergies without a date, facilities without a name, and errors without an encounter or context."""
    all_rows = F.lit(True)
    date_checks = {
        f"allergy_undated_{feed.lower()}": (
            F.col("source_system") == feed,
            F.isnull("event_dt"),
        )
        for feed in (CSV, HL7, CCDA)
    }
    context_columns = {
        "severity": "severity",
        "reaction": "reaction",
        "provider": "ordering_provider_id",
    }
    context_checks = {
        f"error_{name}_unknown": (all_rows, F.col(column) == "UNKNOWN")
        for name, column in context_columns.items()
    }
    return union_all(
        count_missing_values(allergies_df, date_checks),
        count_missing_values(
            facilities_df,
            {"facility_name_blank": (all_rows, F.col("facility_name") == "")},
        ),
        count_missing_values(
            errors_df,
            {"error_unlinked": (all_rows, F.isnull("encounter_key")), **context_checks},
        ),
    )


def count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `row_count` for each distinct key. Nulls are grouped together, separately from ''."""
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return count_rows_per_key(df, keys).filter("row_count > 1")


def summarize_uniqueness(
    table_name: str, df: DataFrame, duplicates_df: DataFrame
) -> DataFrame:
    """Return one row comparing total rows to distinct keys, given a table and its `find_duplicate_keys` output."""
    combined_df = union_all(
        project(df, is_row=F.lit(True)), duplicates_df.select("row_count")
    )
    total_rows = F.count("is_row")
    return combined_df.agg(
        F.lit(table_name).alias("table_name"),
        total_rows.alias("total_rows"),
        (total_rows - or_default(F.sum(F.col("row_count") - 1), 0)).alias(
            "distinct_keys"
        ),
        F.count("row_count").alias("duplicate_groups"),
        F.coalesce(F.max("row_count"), F.least(total_rows, F.lit(1))).alias(
            "largest_group"
        ),
    )


def profile_feeds(
    tables: Mapping[str, tuple[DataFrame, str]], run_time: datetime
) -> DataFrame:
    """Profile row counts and time ranges per table and feed. `tables` maps each name to (DataFrame, time column)."""
    group_columns = ("table_name", "source_system")
    events_df = union_all(
        *(
            project(df, "source_system", table_name=F.lit(name), time=time_column)
            for name, (df, time_column) in tables.items()
        )
    )
    monthly_df = events_df.groupBy(
        *group_columns, truncate_to_month("time").alias("month")
    ).agg(
        F.count("*").alias("rows"),
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        F.count_if(F.col("time") > timestamp_ntz_literal(run_time)).alias("future"),
    )
    month_rank = F.row_number().over(
        Window.partitionBy(*group_columns).orderBy(F.desc_nulls_last("month"))
    )
    recent_row_count = F.when(
        F.isnotnull("month") & (month_rank <= RECENT_MONTHS), F.col("rows")
    ).otherwise(0)
    return (
        monthly_df.withColumn("recent", recent_row_count)
        .groupBy(*group_columns)
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first").alias("min_ts"),
            F.max("last").alias("max_ts"),
            F.sum("future").alias("future_rows"),
            F.sum("recent").alias("rows_latest_12_months"),
        )
    )


def exceeds_denominator() -> Column:
    """Return a predicate for invalid immunization coverage rows, where vaccinated patients exceed total patients."""
    return F.expr(
        "patients_vaccinated_in_month > patients_in_month OR patients_vaccinated_ever_to_date > patients_ever_to_date"
    )


def has_small_denominator() -> Column:
    return F.col("patients_in_month").between(1, SMALL_DENOMINATOR_THRESHOLD)


def check_coverage(coverage_df: DataFrame) -> DataFrame:
    """Return one row counting coverage ratios below, equal to and above 1, and those with a small denominator."""
    return coverage_df.agg(
        F.count("*").alias("rows_total"),
        F.count_if(F.col("coverage_pct_month") < 1).alias("rows_lt_1"),
        F.count_if(F.col("coverage_pct_month") == 1).alias("rows_eq_1"),
        F.count_if(exceeds_denominator()).alias("rows_over_denominator"),
        F.count_if(has_small_denominator()).alias("rows_small_denominator"),
    )


def drug_allergy_records(allergies_df: DataFrame) -> DataFrame:
    """Return dated drug allergies from `silver_allergy` as a cross-check, using a shorter drug list and no deduplication."""
    drug_names = [name for name in DRUG_NAMES if name not in ("WARFARIN", "CODEINE")]
    return allergies_df.filter(F.isnotnull("event_dt") & is_drug_allergy(drug_names))
