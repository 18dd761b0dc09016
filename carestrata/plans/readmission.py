"""30-day readmissions: discharges followed by another admission, by encounter class."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.functions.numbers import rate
from carestrata.functions.text import classify, is_identified
from carestrata.functions.times import truncate_to_month
from carestrata.operators.lookup import salted_lookup_join
from carestrata.operators.shape import project, union_all
from carestrata.operators.timeline import with_next_event_times
from carestrata.plans.encounters import CLASSES, UNKNOWN_CLASS
from carestrata.plans.patients import best_record_per_patient
from carestrata.storage.scratch import stage

HORIZON_DAYS = 30

# Normalized gender values and their aliases.
GENDERS = {
    "MALE": ("M",),
    "FEMALE": ("F",),
    "OTHER": ("O", "NB", "NON-BINARY"),
    "UNKNOWN": ("U", "UNSPECIFIED"),
}

_NEXT_ADMIT_COLUMNS = {name: f"next_admit_ts_to_{name.lower()}" for name in CLASSES}


def _filter_known_class(encounters_df: DataFrame) -> DataFrame:
    return encounters_df.filter(F.col("class_norm") != UNKNOWN_CLASS)


def index_discharges(encounters_df: DataFrame) -> DataFrame:
    """Return `silver_encounters` rows eligible for the readmission measure: discharged and of a known class."""
    return _filter_known_class(encounters_df).filter("discharge_ts IS NOT NULL")


def with_next_admissions(
    encounters_df: DataFrame,
    patient_column: str,
    admission_filters: dict[str, Column],
    days: int,
) -> DataFrame:
    """Return `index_discharges` with the patient's next admission time within `days` for each admission filter."""
    admissions_df = _filter_known_class(encounters_df).filter(
        is_identified(patient_column)
    )
    discharges_df = index_discharges(encounters_df)
    return with_next_event_times(
        discharges_df,
        admissions_df,
        [patient_column],
        "discharge_ts",
        "admit_ts",
        admission_filters,
        within=timedelta(days=days),
    )


def readmission_fact(
    encounters_df: DataFrame,
    days: int = HORIZON_DAYS,
    pool_by_encounter_id: bool = False,
) -> DataFrame:
    """Return readmission flags and timestamps for each `index_discharges` row.

    A readmission is an encounter for the same patient with a known class, admitted after the discharge and at most
    `days` later. `pool_by_encounter_id` reproduces legacy reports, in which all rows with the same encounter ID
    shared their readmissions.
    """
    class_filters = {
        column: F.col("class_norm") == name
        for name, column in _NEXT_ADMIT_COLUMNS.items()
    }
    linked_df = with_next_admissions(encounters_df, "patient_id", class_filters, days)
    if pool_by_encounter_id:
        linked_df = stage(linked_df)
        pooled_df = linked_df.groupBy("encounter_id").agg(
            *(F.min(column).alias(column) for column in class_filters)
        )
        linked_df = salted_lookup_join(
            linked_df.drop(*class_filters),
            pooled_df,
            ["encounter_id"],
            spread_by=["discharge_ts"],
        )

    readmitted_to_class = {
        name: F.isnotnull(column) for name, column in _NEXT_ADMIT_COLUMNS.items()
    }
    flags = {"readmitted_in_30days_flag": F.isnotnull(F.coalesce(*class_filters))}
    flags |= {
        f"readmit_30d_to_{name.lower()}": is_readmitted
        for name, is_readmitted in readmitted_to_class.items()
    }
    for origin in CLASSES:
        is_origin_class = F.col("class_norm") == origin
        for name, is_readmitted in readmitted_to_class.items():
            flags[f"{origin}_to_{name}_readmission_flag".lower()] = (
                is_origin_class & is_readmitted
            )
    one, zero = F.lit(1), F.lit(0)
    return project(
        linked_df,
        "encounter_id",
        "patient_id",
        discharge_date="discharge_ts",
        origin_class="class_norm",
        **{
            name: F.coalesce(F.when(condition, one), zero)
            for name, condition in flags.items()
        },
        next_admit_ts_any=F.least(*class_filters),
        **{column: column for column in class_filters},
    )


def readmission_patient_dim(
    patients_df: DataFrame, discharges_df: DataFrame
) -> DataFrame:
    """Return one `silver_patients` row per patient in `discharges_df`, with normalized gender and birth date keys."""
    discharged_ids_df = discharges_df.select("patient_id").distinct()
    discharged_patients_df = best_record_per_patient(patients_df).join(
        discharged_ids_df, "patient_id", "left_semi"
    )
    gender = F.upper("gender")
    birth_date = F.to_date("birth_date")
    return project(
        discharged_patients_df,
        "patient_id",
        patient_name=F.concat_ws(" ", "first_name", "last_name"),
        gender="gender",
        city="city",
        state="state",
        date_of_birth=birth_date,
        gender_norm=classify(
            [(gender.isin(*aliases), name) for name, aliases in GENDERS.items()], gender
        ),
        dob_year=F.year(birth_date),
        dob_month=F.month(birth_date),
        dob_day=F.day(birth_date),
        dob_date_key=F.year(birth_date) * 10_000
        + F.month(birth_date) * 100
        + F.day(birth_date),
    )


def readmission_by_master_id(
    encounters_df: DataFrame, days: int = HORIZON_DAYS
) -> DataFrame:
    """Count monthly readmissions by class, once using source patient IDs and once using `mpi_id`."""
    metric_id_columns = {
        "readmitted_by_source_id": "patient_id",
        "readmitted_by_master_id": "mpi_id",
    }

    def count_monthly_readmissions(metric: str, patient_column: str) -> DataFrame:
        return (
            with_next_admissions(
                encounters_df, patient_column, {"next_admit_ts": F.lit(True)}, days
            )
            .groupBy(
                truncate_to_month("discharge_ts").alias("discharge_month"),
                F.col("class_norm").alias("origin_class"),
            )
            .agg(
                F.count("*").alias("discharges"), F.count("next_admit_ts").alias(metric)
            )
        )

    return (
        union_all(
            *(
                count_monthly_readmissions(metric, patient_column)
                for metric, patient_column in metric_id_columns.items()
            )
        )
        .groupBy("discharge_month", "origin_class")
        .agg(*(F.max(name).alias(name) for name in ("discharges", *metric_id_columns)))
        .withColumn(
            "readmission_pct", rate("readmitted_by_master_id", "discharges", per=100)
        )
    )
