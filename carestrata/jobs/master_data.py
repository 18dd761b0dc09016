"""Load and merge the patient, encounter and directory tables shared by the measures."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from carestrata.operators.merge import upsert, with_audit_timestamps
from carestrata.plans import (
    directories,
    encounters,
    identity,
    observations,
    patients,
    stays,
)
from carestrata.plans.directories import Directory
from carestrata.session import run_concurrently
from carestrata.sources.parsed import ARRIVAL_COLUMN, Sources
from carestrata.storage.scratch import scratch_scope, stage
from carestrata.storage.warehouse import Warehouse

PATIENTS_TABLE = "silver_patient"
ENCOUNTERS_TABLE = "silver_encounters"
PATIENT_MAP_TABLE = "patient_map"

# A plan that builds a patient map.
PatientMatcher = Callable[[Sources], DataFrame]


def _merge_into(
    warehouse: Warehouse,
    table: str,
    incoming: DataFrame,
    key: str,
    keep_known: bool = False,
) -> DataFrame:
    return warehouse.publish(
        table,
        upsert(warehouse.published(table, like=incoming), incoming, [key], keep_known),
    )


def load_patients(
    sources: Sources, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Refresh `silver_patient`, which contains all patient records from all feeds."""
    return warehouse.overwrite(
        PATIENTS_TABLE,
        with_audit_timestamps(patients.silver_patients(sources), run_time),
    )


def load_encounters(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Refresh `silver_encounters`."""
    return warehouse.overwrite(
        ENCOUNTERS_TABLE, encounters.silver_encounters(sources).drop(ARRIVAL_COLUMN)
    )


def load_patient_map(
    sources: Sources,
    warehouse: Warehouse,
    link: PatientMatcher = identity.patient_crosswalk,
) -> DataFrame:
    """Refresh `patient_map` for jobs that take it as an argument. Matches on exact demographics by default."""
    with scratch_scope(warehouse.spark):
        return warehouse.overwrite(PATIENT_MAP_TABLE, link(sources))


def load_stays(
    sources: Sources,
    warehouse: Warehouse,
    link: PatientMatcher = identity.patient_crosswalk,
) -> DataFrame:
    """Refresh `patient_stays`."""
    with scratch_scope(warehouse.spark):
        sources = sources.parsed_once(stays.READS, identity.READS)
        return warehouse.overwrite(
            "patient_stays", stays.patient_stays(sources, link(sources))
        )


def load_observations(
    sources: Sources,
    warehouse: Warehouse,
    link: PatientMatcher = identity.patient_crosswalk,
) -> DataFrame:
    """Refresh and return `silver_observations`. Invalid reports go to `silver_observations_quarantine`."""
    with scratch_scope(warehouse.spark):
        sources = sources.parsed_once(observations.READS, identity.READS)
        reports = stage(observations.observation_reports(sources))
        tables = {
            "silver_observations": observations.silver_observations(
                reports, link(sources)
            ),
            "silver_observations_quarantine": reports.filter(
                "reject_reason IS NOT NULL"
            ),
        }
        return warehouse.overwrite_all(tables)["silver_observations"]


def merge_patients(
    sources: Sources, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Merge each patient's best record into `silver_patient_current`. Missing values never overwrite existing ones."""
    incoming = with_audit_timestamps(
        patients.best_record_per_patient(patients.silver_patients(sources)), run_time
    )
    return _merge_into(
        warehouse, "silver_patient_current", incoming, "patient_id", keep_known=True
    )


def upsert_patient_dim(
    sources: Sources, warehouse: Warehouse, patient_map: DataFrame | None = None
) -> DataFrame:
    """Upsert `patient_dim` from a patient map. The default map matches on exact demographics."""
    patient_map = (
        identity.patient_crosswalk(sources) if patient_map is None else patient_map
    )
    return _merge_into(
        warehouse,
        "patient_dim",
        identity.master_patients(patient_map, sources),
        "mpi_id",
    )


def upsert_directory(
    directory: Directory, sources: Sources, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Upsert the provider, facility or payer crosswalk."""
    return _merge_into(
        warehouse,
        directory.table,
        with_audit_timestamps(directory.plan(sources), run_time),
        directory.key,
    )


def merge_all(sources: Sources, warehouse: Warehouse, run_time: datetime) -> None:
    """Run all the merges and upserts above, parsing each feed once."""
    with scratch_scope(warehouse.spark):
        sources = sources.parsed_once(patients.READS, identity.READS, directories.READS)
        tasks = [
            partial(merge_patients, sources, warehouse, run_time),
            partial(upsert_patient_dim, sources, warehouse),
        ]
        tasks += [
            partial(upsert_directory, directory, sources, warehouse, run_time)
            for directory in directories.DIRECTORIES
        ]
        run_concurrently(warehouse.spark, tasks)
