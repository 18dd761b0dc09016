"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names.

Data that a job reads more than once is written there instead of being cached, so losing an executor loses no
work, and later reads get column pruning and true sizes for join planning.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carestrata.session import run_concurrently
from carestrata.storage.location import ManagedFolder
from carestrata.storage.warehouse import Warehouse

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_application_folders: dict[str, ManagedFolder] = {}
_lock = threading.RLock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the temp directory only in local mode."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"


def _create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(
        spark,
        f"{get_checkpoint_folder(spark).rstrip('/')}/carestrata-{uuid.uuid4().hex}",
    )


def _get_application_folder(spark: SparkSession) -> ManagedFolder:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = _create_scratch_folder(spark)
        return _application_folders[app_id]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, rather than at application shutdown."""
    folder = _create_scratch_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse with the lifetime of the enclosing scope, or of the application if there is none."""
    parent = _scope_folder.get() or _get_application_folder(spark)
    return Warehouse(spark, (parent / uuid.uuid4().hex).path)


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly materialize `rows` and return them with truncated lineage."""
    return create_scratch_warehouse(rows.sparkSession).overwrite(
        "staged", rows, partition_by
    )


def stage_with_counts(
    rows: DataFrame, *conditions: Column
) -> tuple[DataFrame, list[int]]:
    """Stage `rows` and count those matching each condition in a single pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation,
        *(F.count_if(cond).alias(str(i)) for i, cond in enumerate(conditions)),
    )
    return stage(observed_df), [observation.get[str(i)] for i in range(len(conditions))]


def stage_with_digest(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, str]:
    """Stage `rows` and compute an order-independent digest that identifies the delivery."""
    observation = Observation()
    row_hash = F.xxhash64(F.to_json(F.struct("*"), {"timeZone": "UTC"})).cast(
        "decimal(20,0)"
    )
    staged_df = stage(
        rows.observe(observation, F.sum(row_hash).alias("sum")), partition_by
    )
    return staged_df, f"{int(observation.get['sum'] or 0) % 2**64:016x}"


def stage_all(*tables: DataFrame) -> list[DataFrame]:
    """Stage several independent tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, [partial(stage, df) for df in tables]
    )


def staged_file_number() -> Column:
    """Return each row's staged file number, which splits the table into bounded-size chunks without a shuffle."""
    return F.regexp_extract("_metadata.file_name", r"\d+", 0).cast("int")
