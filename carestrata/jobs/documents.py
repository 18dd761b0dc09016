"""Load C-CDA documents into the eleven domain tables, the demographics table and the manifest."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from carestrata.functions.times import timestamp_ntz_literal
from carestrata.jobs.deliveries import PARTITION_COLUMN, DeliveryLog, replace_files
from carestrata.operators.shape import project
from carestrata.sources import ccda
from carestrata.sources.ccda_paths import DOMAINS
from carestrata.storage.parts import BatchUpdate
from carestrata.storage.scratch import (
    scratch_scope,
    stage_with_digest,
    staged_file_number,
)
from carestrata.storage.warehouse import PART, Tables, Warehouse, format_batch_label

log = logging.getLogger(__name__)

MANIFEST = "ccda_manifest"
DELIVERIES = "ccda_deliveries"
STORED_PARTS = (*DOMAINS, ccda.DEMOGRAPHICS)
STATUSES = (ccda.PARSED, ccda.REJECTED, ccda.FAILED)


def table_name(part: str) -> str:
    return f"ccda_{part}"


@dataclass(frozen=True)
class DocumentLoadResult:
    """The result of a load: its manifest rows and file counts by status."""

    warehouse: Warehouse
    manifest: DataFrame
    totals: dict[str, int]

    @cached_property
    def tables(self) -> Tables:
        """The stored tables, keyed by document part. Their files are listed lazily, on first access."""
        return dict(
            zip(
                STORED_PARTS,
                self.warehouse.read_all(map(table_name, STORED_PARTS)).values(),
            )
        )


def load_documents(
    files: DataFrame, warehouse: Warehouse, run_time: datetime, keep_others: bool = True
) -> DocumentLoadResult:
    """Upsert the latest delivery of each document in `files` into the stored tables.

    Each file's existing rows are deleted from all tables, even if it now yields no rows or is rejected. Other files'
    rows are kept unless `keep_others` is false. The manifest is written last, so it lists only completed loads. Loads
    are keyed by run time and content: a rerun overwrites its own batch, and different content gets a separate one.
    """
    with scratch_scope(warehouse.spark):
        documents, digest = stage_with_digest(
            ccda.parse_latest_documents(files, STORED_PARTS)
        )
        update = BatchUpdate(warehouse, DELIVERIES, afresh=not keep_others)
        partition = F.concat_ws("_", F.lit(update.number), staged_file_number())
        upsert_documents(update, documents, partition, by_load_time=False)
        update.commit()

        batch_label = format_batch_label(run_time) + (
            f"-{digest}" if keep_others else ""
        )
        totals = Observation()
        counts = [
            F.count_if(F.col("status") == status).alias(status) for status in STATUSES
        ]
        manifest = warehouse.append(
            MANIFEST,
            build_manifest_rows(documents, run_time).observe(totals, *counts),
            batch_label,
        )
    log.info("C-CDA batch %s: %s", batch_label, totals.get)
    return DocumentLoadResult(warehouse, manifest, totals.get)


def upsert_documents(
    update: BatchUpdate, documents: DataFrame, partition: Column, by_load_time: bool
) -> None:
    """Write staged `documents` to their `partition` in each table, and delete the rows of their previous deliveries."""
    partitioned = documents.withColumn(PART, partition)
    entries = project(partitioned, "file_name", "load_ts", **{PARTITION_COLUMN: PART})
    delivery_log = DeliveryLog(update, DELIVERIES, entries, by_load_time=by_load_time)
    partitioned = delivery_log.up_to_date(partitioned)
    tables = {
        table_name(part): (
            ccda.build_part_table(partitioned, part, [PART]),
            ccda.file_column(part),
        )
        for part in STORED_PARTS
    }
    replace_files(update, tables, delivery_log.replaced)


def build_manifest_rows(documents: DataFrame, run_time: datetime) -> DataFrame:
    """Build one manifest row per parsed delivery."""
    return ccda.manifest(documents).withColumn(
        "processed_at", timestamp_ntz_literal(run_time)
    )
