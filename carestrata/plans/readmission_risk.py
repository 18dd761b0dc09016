"""Logistic regression model of readmission risk, using features available on the day of discharge."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.functions.text import is_identified, or_default
from carestrata.functions.times import timestamp_ntz_literal
from carestrata.operators.lookup import lookup_join
from carestrata.operators.shape import project
from carestrata.plans.encounters import CLASSES, UNKNOWN_CLASS
from carestrata.plans.patients import best_record_per_patient
from carestrata.plans.readmission import HORIZON_DAYS, with_next_admissions
from carestrata.sources.parsed import CCDA, HL7

KEY = ("encounter_id", "patient_id", "discharge_date", "origin_class")
LABEL = "readmitted_in_30days_flag"

LOOK_BACK_DAYS = (30, 90, 365)


def _to_epoch_day(time_column: str) -> Column:
    return F.unix_date(F.to_date(time_column))


def _history(encounters_df: DataFrame) -> DataFrame:
    """Compute admission history per patient and discharge day, using only *earlier* days to avoid label leakage.

    Encounters are pre-aggregated to one row per patient and day, which bounds window size by the number of days.
    """
    event_days = F.stack(
        F.lit(2),
        _to_epoch_day("admit_ts"),
        F.lit(True),
        _to_epoch_day("discharge_ts"),
        F.lit(False),
    )
    is_admission = F.col("admitted")
    daily_df = (
        encounters_df.select(
            "patient_id", "class_norm", event_days.alias("day", "admitted")
        )
        .filter("day IS NOT NULL")
        .groupBy("patient_id", "day")
        .agg(
            F.count_if(is_admission).alias("visits"),
            F.count_if(is_admission & (F.col("class_norm") != UNKNOWN_CLASS)).alias(
                "admits"
            ),
            F.count_if(
                is_admission & F.col("class_norm").isin("INPATIENT", "EMERGENCY")
            ).alias("acute"),
            F.bool_or(~is_admission).alias("discharged"),
        )
    )
    patient_window = Window.partitionBy("patient_id").orderBy("day")

    def window_until(days_ago: int):
        return patient_window.rangeBetween(Window.unboundedPreceding, -days_ago)

    def running_total(count_column: str, days_ago: int = 1) -> Column:
        return or_default(F.sum(count_column).over(window_until(days_ago)), 0)

    visit_day = F.when(F.col("visits") > 0, F.col("day"))
    return (
        project(
            daily_df,
            "patient_id",
            "day",
            "discharged",
            **{
                f"admits_{days}d": running_total("admits")
                - running_total("admits", days + 1)
                for days in LOOK_BACK_DAYS
            },
            **{
                f"{count_column}_ever": running_total(count_column)
                for count_column in ("visits", "admits", "acute")
            },
            days_since_visit=F.col("day") - F.max(visit_day).over(window_until(1)),
            days_known=F.col("day") - F.min(visit_day).over(window_until(1)),
        )
        .filter("discharged")
        .drop("discharged")
    )


def build_labeled_examples(
    encounters_df: DataFrame, patients_df: DataFrame
) -> DataFrame:
    """Build one row per distinct discharge of an identified patient: `KEY`, `LABEL` and non-null numeric features."""
    identified_df = encounters_df.filter(is_identified("patient_id"))
    discharges_df = (
        with_next_admissions(
            identified_df, "patient_id", {"next_admit_ts": F.lit(True)}, HORIZON_DAYS
        )
        .withColumnsRenamed(
            {"discharge_ts": "discharge_date", "class_norm": "origin_class"}
        )
        .groupBy(*KEY)
        .agg(
            F.isnotnull(F.min("next_admit_ts")).cast("int").alias(LABEL),
            F.max("los_days").alias("los_days"),
            *(
                F.bool_or(F.col("source_system") == feed).alias(f"in_{feed.lower()}")
                for feed in (HL7, CCDA)
            ),
        )
    )
    history_df = _history(identified_df)
    demographics_df = best_record_per_patient(patients_df).select(
        "patient_id", "birth_date", "gender"
    )
    patient_days_df = lookup_join(
        history_df, demographics_df, {"patient_id": F.trim("patient_id")}
    )
    enriched_df = lookup_join(
        discharges_df,
        patient_days_df,
        {"patient_id": "patient_id", "day": _to_epoch_day("discharge_date")},
    )

    age = F.least(
        F.greatest(
            (_to_epoch_day("discharge_date") - _to_epoch_day("birth_date")) / 365.25,
            F.lit(0),
        ),
        F.lit(110),
    )
    features = {
        **{
            f"log_{name}": F.log1p(name)
            for name in history_df.drop("patient_id", "day").columns
        },
        "first_visit": F.isnull("days_known"),
        **{
            f"is_{name.lower()}": F.col("origin_class") == name
            for name in CLASSES
            if name != "OUTPATIENT"
        },
        "log_los_days": F.log1p(F.greatest("los_days", F.lit(0))),
        "in_hl7": F.col("in_hl7"),
        "in_ccda": F.col("in_ccda"),
        "age": age,
        "age_missing": F.isnull("birth_date"),
        "female": F.upper("gender").isin("F", "FEMALE"),
    }
    numeric_features = {
        name: or_default(value.cast("double"), 0.0) for name, value in features.items()
    }
    return project(enriched_df, *KEY, LABEL, **numeric_features)


def filter_by_discharge_date(
    examples_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return examples with a discharge date from `start` (inclusive) to `end` (exclusive)."""
    discharge_date = F.col("discharge_date")
    return examples_df.filter(
        (discharge_date >= timestamp_ntz_literal(start))
        & (discharge_date < timestamp_ntz_literal(end))
    )


def train(train_df: DataFrame) -> PipelineModel:
    """Fit the model on `build_labeled_examples` rows whose labels are final.

    Iteratively reweighted least squares needs only a few passes over the data. One example per class with all-zero
    features is added as a prior, which keeps the fit defined when the training set is small, single-class or empty.
    """
    feature_columns = train_df.drop(*KEY, LABEL).columns
    prior_df = project(
        train_df.sparkSession.range(2, numPartitions=1),
        **{LABEL: "id"},
        **dict.fromkeys(feature_columns, F.lit(0.0)),
    )
    regression = GeneralizedLinearRegression(
        family="binomial", labelCol=LABEL, predictionCol="risk", regParam=0.01, tol=1e-3
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_columns, outputCol="features"),
            regression,
        ]
    )
    return pipeline.fit(train_df.drop(*KEY).unionByName(prior_df))


def score(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    """Return `KEY` and `LABEL` for each example, with the predicted probability as `risk`."""
    return model.transform(examples_df).select(*KEY, LABEL, "risk")
