"""Train the readmission risk model and score recent discharges with the saved model."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from carestrata.plans import encounters, patients, readmission_risk
from carestrata.plans.readmission import HORIZON_DAYS
from carestrata.sources.parsed import Sources
from carestrata.storage.scratch import scratch_scope, stage
from carestrata.storage.warehouse import Warehouse

MODEL_NAME = "readmission_risk_model"
SCORES_TABLE = "readmission_risk_scores"


def get_label_cutoff(run_time: datetime) -> datetime:
    """Return the cutoff before which discharges have a complete 30-day window, and so a known label, at `run_time`."""
    return run_time - timedelta(days=HORIZON_DAYS)


def stage_examples(sources: Sources) -> DataFrame:
    """Materialize the features and labels for all discharges."""
    sources = sources.parsed_once(patients.READS, encounters.READS)
    encounters_df = stage(
        encounters.silver_encounters(sources).select(*encounters.COLUMNS)
    )
    return stage(
        readmission_risk.build_labeled_examples(
            encounters_df, patients.silver_patients(sources)
        )
    )


def train_model(
    examples: DataFrame, warehouse: Warehouse, run_time: datetime
) -> PipelineModel:
    """Fit the model on discharges whose outcome is known at `run_time`, and save it."""
    training_examples = readmission_risk.filter_by_discharge_date(
        examples, datetime.min, get_label_cutoff(run_time)
    )
    model = readmission_risk.train(training_examples)
    model.write().overwrite().save(warehouse.path(MODEL_NAME))
    return model


def load_model(warehouse: Warehouse) -> PipelineModel:
    return PipelineModel.load(warehouse.path(MODEL_NAME))


def score_open_discharges(
    sources: Sources, warehouse: Warehouse, run_time: datetime, train: bool = False
) -> DataFrame:
    """Refresh `readmission_risk_scores` for discharges in the last 30 days, using the saved or a retrained model."""
    with scratch_scope(warehouse.spark):
        examples = stage_examples(sources)
        model = (
            train_model(examples, warehouse, run_time)
            if train
            else load_model(warehouse)
        )
        recent_df = readmission_risk.filter_by_discharge_date(
            examples, get_label_cutoff(run_time), run_time
        )
        return warehouse.overwrite(
            SCORES_TABLE,
            readmission_risk.score(model, recent_df).drop(readmission_risk.LABEL),
        )
