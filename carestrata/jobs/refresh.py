"""Full refresh: load all feeds through bronze and silver, then build the five measure families."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.jobs import bronze, documents, master_data, measures
from carestrata.operators.shape import union_all
from carestrata.plans.scorecard import monthly_scorecard
from carestrata.session import run_concurrently
from carestrata.sources.feeds import SCHEMAS, Feeds, validate_table_columns
from carestrata.sources.parsed import Sources
from carestrata.storage.warehouse import Warehouse, format_batch_label

log = logging.getLogger(__name__)

INPUTS = tuple(name for name in SCHEMAS if name != "allergen_map")

# Results included in the row count report, by layer.
REPORTED_RESULTS = {
    "bronze": ("hl7_bronze_load", "csv_bronze_load"),
    "silver": (
        "ccda_silver_load",
        "silver_patient_load",
        "silver_encounters",
        "encounter_union",
        "discharge_notifications",
        "post_discharge_contacts",
        "silver_allergy",
        "immunization_union",
    ),
    "gold": (
        "readmission_fact",
        "readmission_patient_dim",
        "followup_flags",
        "followup_monthly",
        "ade_events",
        "ade_rate_monthly",
        "med_error_fact",
        "med_error_rates_monthly",
        "dim_vaccine",
        "dim_date",
        "dim_location",
        "immunization_coverage",
    ),
}
# Maps load results to the tables used for their row counts. Non-load results are named after their tables.
_LOAD_TABLES = {
    "hl7_bronze_load": bronze.HL7_LINES,
    "csv_bronze_load": bronze.CSV_RECORDS,
    "silver_patient_load": master_data.PATIENTS_TABLE,
}


class _RunCheckpoint:
    """Tracks completed steps with marker files, so that a restart with the same run time skips them.

    Once a run has finished, rerunning with the same run time starts from the beginning.
    """

    _FINISHED = "finished"

    def __init__(self, warehouse: Warehouse, run_time: datetime):
        self._spark = warehouse.spark
        runs_dir = warehouse.root / "_runs"
        label = format_batch_label(run_time)
        runs = runs_dir.names()
        resumable = (
            runs
            and runs[-1].endswith(label)
            and not (runs_dir / runs[-1] / self._FINISHED).exists()
        )
        self._folder = runs_dir / (
            runs[-1] if resumable else f"{len(runs):08d}-{label}"
        )
        (self._folder / "started").touch()
        log.info(
            "%s the refresh as of %s",
            "Resuming" if resumable else "Starting",
            run_time.isoformat(),
        )

    def run(self, **steps: Callable[[], object]) -> None:
        """Run independent steps concurrently, skipping any that have already completed."""
        done = self._folder.names()
        run_concurrently(
            self._spark,
            [
                partial(self._step, *step)
                for step in steps.items()
                if step[0] not in done
            ],
        )

    def finish(self) -> None:
        (self._folder / self._FINISHED).touch()

    def _step(self, name: str, step: Callable[[], object]) -> None:
        step()
        (self._folder / name).touch()
        log.info("Finished step %s", name)


def full_refresh(
    spark: SparkSession, input_folder: str, output_folder: str, run_time: datetime
) -> DataFrame:
    """Validate the feed tables in `input_folder`, rebuild the warehouse and return its row counts."""
    validate_table_columns(spark, input_folder, INPUTS)
    return refresh_warehouse(
        Sources(Feeds.from_tables(spark, input_folder)),
        Warehouse(spark, output_folder),
        run_time,
    )


def refresh_warehouse(
    raw: Sources,
    warehouse: Warehouse,
    run_time: datetime,
    matcher: master_data.PatientMatcher | None = None,
) -> DataFrame:
    """Rebuild the warehouse and return its row counts. Each feed is parsed once; later steps read stored tables.

    If `matcher` is given, it builds a patient map whose master ids are used for follow-up and adverse event measures.
    """
    checkpoint = _RunCheckpoint(warehouse, run_time)
    read = warehouse.read
    checkpoint.run(
        hl7=lambda: bronze.load_hl7(raw, warehouse, run_time),
        csv=lambda: bronze.load_csv(raw.feeds["csv_lines"], warehouse),
        ccda=lambda: documents.load_documents(
            raw.feeds["ccda_files"], warehouse, run_time, keep_others=False
        ),
    )
    document_tables = warehouse.read_all(
        map(documents.table_name, documents.STORED_PARTS)
    ).values()
    lines = bronze.lines_by_segment(read(bronze.HL7_LINES))
    sources = replace(
        raw, lines=lines, documents=dict(zip(documents.STORED_PARTS, document_tables))
    )
    checkpoint.run(
        patients=lambda: master_data.load_patients(sources, warehouse, run_time),
        encounters=lambda: master_data.load_encounters(sources, warehouse),
    )
    if matcher:
        checkpoint.run(
            patient_map=lambda: master_data.load_patient_map(
                sources, warehouse, matcher
            )
        )
    encounters = read(master_data.ENCOUNTERS_TABLE)
    patient_map = read(master_data.PATIENT_MAP_TABLE) if matcher else None
    checkpoint.run(
        medication_errors=lambda: measures.build_medication_errors(
            sources, warehouse, run_time, encounters
        ),
        followup=lambda: measures.build_followup(sources, warehouse, patient_map),
        adverse_events=lambda: measures.build_adverse_events(
            sources, warehouse, run_time, patient_map
        ),
        immunization=lambda: measures.build_immunization(sources, warehouse),
        readmission=lambda: measures.build_readmission_patient_dim(
            read(master_data.PATIENTS_TABLE),
            measures.build_readmission_fact(encounters, warehouse),
            warehouse,
        ),
    )
    kpi_tables = (
        "readmission_fact",
        "followup_flags",
        "ade_rate_monthly",
        "med_error_rates_monthly",
        "immunization_union",
    )
    checkpoint.run(
        scorecard=lambda: warehouse.overwrite(
            "kpi_scorecard_monthly",
            monthly_scorecard(*warehouse.read_all(kpi_tables).values()),
        )
    )
    checkpoint.finish()
    return _count_result_rows(warehouse, run_time)


def read_stored_result(
    warehouse: Warehouse, name: str, run_time: datetime
) -> DataFrame:
    """Read the stored rows for a result listed in `REPORTED_RESULTS`."""
    if name == "ccda_silver_load":
        return warehouse.read_batch(documents.MANIFEST, format_batch_label(run_time))
    return warehouse.read(_LOAD_TABLES.get(name, name))


def _count_result_rows(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    def count_rows(layer: str, name: str) -> DataFrame:
        labels = F.lit(name).alias("table_name"), F.lit(layer).alias("layer")
        return read_stored_result(warehouse, name, run_time).agg(
            *labels, F.count("*").alias("row_count")
        )

    jobs = [
        partial(count_rows, layer, name)
        for layer, names in REPORTED_RESULTS.items()
        for name in names
    ]
    return union_all(*run_concurrently(warehouse.spark, jobs))
