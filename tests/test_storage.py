"""Tests for the warehouse write modes (overwrite, append and publish) and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from carestrata.storage.location import ManagedFolder
from carestrata.storage.scratch import (
    scratch_scope,
    get_checkpoint_folder,
    stage,
    stage_all,
)
from tests.support import assert_rows


def test_overwrite_replaces_all_partitions_and_preserves_schema_when_empty(
    spark, warehouse
):
    df = spark.range(4).withColumn(
        "kind", F.when(F.col("id") < 2, "low").otherwise("high")
    )
    warehouse.overwrite("numbers", df, partition_by=["kind"])
    warehouse.overwrite("numbers", df.filter("id = 0"), partition_by=["kind"])
    assert_rows(warehouse.read("numbers"), [(0, "low")])
    warehouse.overwrite("numbers", df.filter("id < 0"), partition_by=["kind"])
    assert_rows(warehouse.read("numbers").filter("kind = 'low'"), [])


def test_append_is_idempotent_per_batch(spark, warehouse):
    for batch_id, value in ((0, 0), (1, 1), (1, 1)):
        warehouse.append("log", spark.range(value, value + 1), batch_id)
    assert_rows(warehouse.read("log"), [(0,), (1,)])


def test_publish_can_read_previous_version_and_preserves_it_on_failure(
    spark, warehouse
):
    assert warehouse.published("counter", like=spark.range(0)) is None
    warehouse.publish("counter", spark.range(1))
    for _ in range(2):
        warehouse.publish(
            "counter", warehouse.read("counter").selectExpr("id + 1 AS id")
        )
    with pytest.raises(Exception, match="stopped"):
        warehouse.publish(
            "counter",
            spark.range(1).select(F.raise_error("stopped").cast("long").alias("id")),
        )
    assert_rows(warehouse.read("counter"), [(2,)])
    assert (warehouse.root / "counter").names() == ["_versions", "copy_0", "copy_1"]


def test_staged_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def list_input_files(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    unscoped_files = list_input_files(stage(spark.range(1)))
    with scratch_scope(spark):
        scoped_files = [
            file
            for df in stage_all(spark.range(1), spark.range(2))
            for file in list_input_files(df)
        ]
        assert all(
            file.exists()
            and file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in scoped_files
        )
    assert scoped_files and not any(file.exists() for file in scoped_files)
    assert all(file.exists() for file in unscoped_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_truncated_state_file_falls_back_to_previous_state(warehouse):
    state_dir = warehouse.root / "state"
    assert state_dir.read_state() == {}
    for version in range(1, 4):
        state_dir.write_state({"number": version})
    for name in ("1", ".1.crc"):
        Path(state_dir.path, name).write_bytes(b"")
    assert state_dir.read_state() == {"number": 2}
