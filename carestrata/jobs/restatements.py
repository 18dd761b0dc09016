"""Incrementally update the three stored monthly measures, and log which published months each batch restates."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carestrata.incremental import (
    denominators,
    followup,
    immunization,
    medication_errors,
)
from carestrata.incremental.changes import build_input_deltas
from carestrata.operators.shape import project, union_all
from carestrata.operators.signed import SIGN
from carestrata.session import run_concurrently
from carestrata.sources.feeds import SPLIT_ENTITIES, Feeds
from carestrata.sources.parsed import ReadSpec, Sources
from carestrata.storage.parts import PartitionedTable, BatchUpdate, rows_of_updates
from carestrata.storage.scratch import scratch_scope
from carestrata.storage.warehouse import PART, Tables, Warehouse

log = logging.getLogger(__name__)

RESTATEMENT_LOG_TABLE = "kpi_restatement_log"
# STATIC_INPUTS are read in full; INPUTS arrive in incremental batches.
STATIC_INPUTS = ("contraindication_rules", "csv_patients", "csv_encounters")
INPUTS = (
    "hl7_files",
    "ccda_files",
    *(f"csv_{entity}" for entity in SPLIT_ENTITIES if entity != "patients"),
)

_MEASURES = (followup, denominators, medication_errors, immunization)
_CHANGE_TYPE_CONDITIONS = {
    "rows_inserted": "least > 0",
    "rows_updated": "least < greatest",
    "rows_deleted": "greatest < 0",
}
_LOG_SCHEMA = f"""refresh_no int, table_name string, month_start date,
    rows_inserted long, rows_updated long, rows_deleted long, rows_unchanged long, {PART} string"""


def apply_batch(
    batch: Feeds,
    static_feeds: Feeds,
    warehouse: Warehouse,
    refresh_no: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Bring `followup_monthly`, `med_error_rates_monthly` and `immunization_coverage` up to date with a batch.

    Afterwards each equals its definition over all batches so far, and the files of a month that did not change are
    untouched. Returns this refresh's rows of `kpi_restatement_log`: for every table and month that has rows before or
    after it, how many were inserted, updated, deleted and left unchanged.

    Args:
        batch: the rows of `INPUTS` that have arrived since the last refresh. No row is too late.
        fixed: the whole `FIXED` tables: the rules, and the patients and encounters that describe shots.
        refresh_no: counts from 1. Giving one again, also after a stop, changes nothing that it has done already.
    """
    with scratch_scope(warehouse.spark):
        update = BatchUpdate(warehouse, RESTATEMENT_LOG_TABLE, num_partitions)
        if refresh_no > update.number:
            raise ValueError(
                f"Refresh {update.number} must come before refresh {refresh_no}."
            )
        if refresh_no == update.number:
            restate(update, batch, static_feeds)
            update.commit()
        else:
            log.info("Refresh %d has been applied already", refresh_no)
    return _read_restatement_log(warehouse, refresh_no)


def restate(update: BatchUpdate, batch: Feeds, static_feeds: Feeds) -> None:
    """Add the changes for `apply_batch` to an existing update. Each batch file is parsed once for all measures."""

    def build_inputs(sources: Sources) -> Tables:
        combined_feeds = Feeds.from_frames(
            spark, {name: static_feeds[name] for name in STATIC_INPUTS}, batch
        )
        steps = [
            partial(measure.inputs, sources)
            for measure in _MEASURES
            if measure is not immunization
        ]
        steps.append(
            partial(immunization.inputs, replace(sources, feeds=combined_feeds))
        )
        return {
            name: df
            for tables in run_concurrently(spark, steps)
            for name, df in tables.items()
        }

    spark = update.warehouse.spark
    deltas = build_input_deltas(
        update,
        batch,
        sum((measure.READS for measure in _MEASURES), ReadSpec()),
        build_inputs,
    )
    monthly, rates, coverage = run_concurrently(
        spark,
        [
            partial(followup.keep_monthly, update, deltas),
            partial(
                medication_errors.keep_rates,
                update,
                deltas,
                static_feeds["contraindication_rules"],
            ),
            partial(
                immunization.keep_coverage,
                update,
                deltas[immunization.IMMUNIZATIONS_TABLE],
            ),
        ],
    )
    _log_row_changes(
        update,
        _count_row_changes(monthly, F.col("kpi_month"), followup.MONTHLY_KEY),
        _count_row_changes(rates, F.col("month_start"), []),
        _count_row_changes(
            coverage, immunization.coverage_month(), immunization.COVERAGE_KEY
        ),
    )


def _read_restatement_log(warehouse: Warehouse, refresh_no: int) -> DataFrame:
    return rows_of_updates(
        warehouse,
        RESTATEMENT_LOG_TABLE,
        StructType.fromDDL(_LOG_SCHEMA),
        refresh_no,
        refresh_no,
    )


def _count_row_changes(
    table: PartitionedTable, month: Column, key: Sequence[str]
) -> DataFrame:
    """Count each month's inserts (keys only added), deletes (keys only retracted) and updates (both)."""
    sign_bounds = F.min(SIGN).alias("least"), F.max(SIGN).alias("greatest")
    changed_keys = table.changed.groupBy(month.alias("month_start"), *key).agg(
        *sign_bounds
    )
    counts = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _CHANGE_TYPE_CONDITIONS.items()
    )
    return changed_keys.groupBy(
        F.lit(table.name).alias("table_name"), "month_start"
    ).agg(*counts)


def _log_row_changes(update: BatchUpdate, *change_counts: DataFrame) -> None:
    """Log monthly change counts, taking prior row counts from the last refresh's entries to avoid table scans."""
    # Polling a folder with no new files also counts as an update, but writes no log entries.
    prev_log = _read_restatement_log(
        update.warehouse, update.marks.get("restated", update.number - 1)
    )
    update.marks["restated"] = update.number
    prev_counts = project(
        prev_log,
        "table_name",
        "month_start",
        rows=F.expr("rows_inserted + rows_updated + rows_unchanged"),
    )
    by_month = (
        union_all(prev_counts.filter("rows > 0"), *change_counts)
        .fillna(0)
        .groupBy("table_name", "month_start")
    )
    entries = by_month.agg(
        *(F.sum(name).alias(name) for name in _CHANGE_TYPE_CONDITIONS),
        F.expr("sum(rows - rows_updated - rows_deleted) AS rows_unchanged"),
    )
    labels = {"refresh_no": F.lit(update.number), PART: update.arrival_part()}
    update.table(
        RESTATEMENT_LOG_TABLE, StructType.fromDDL(_LOG_SCHEMA)
    ).change_at_commit(entries.withColumns(labels))
