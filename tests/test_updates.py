"""Tests for partitioned table updates: pruning, compaction and failure recovery without data loss or duplicates."""

from __future__ import annotations

import shutil
from collections import Counter
from contextlib import nullcontext
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carestrata import Warehouse
from carestrata.operators.signed import SIGN, compute_delta, consolidate_counts
from carestrata.storage.parts import MOST_FILES, BatchUpdate
from tests.support import (
    assert_rows,
    make_df,
    list_parquet_files,
    stopping_at,
    stopping_halfway_through_commit,
    stored_files_read,
)

pytestmark = pytest.mark.usefixtures("interpreted")

EVENTS_SCHEMA = "id long, month date, sign int"
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def apply(warehouse, batch_id, rows):
    """Insert or delete events and update their monthly counts, skipping batches that were already applied."""
    update = BatchUpdate(warehouse, "job")
    events_df = make_df(warehouse.spark, EVENTS_SCHEMA, rows)
    if batch_id > update.marks.get("batch", -1):
        update.table(
            "events", events_df.schema, key=["id"], month=F.col("month")
        ).change_at_commit(events_df)
        months_df = events_df.drop("id")
        update.table(
            "counts", months_df.schema, key=["month"], counts=[SIGN]
        ).change_at_commit(months_df)
        update.commit(batch=batch_id)


def assert_events(warehouse, expected):
    assert_rows(warehouse.read("events"), expected)
    assert_rows(
        consolidate_counts(warehouse.read("counts")),
        Counter(month for _, month in expected).items(),
    )


def test_compaction_bounds_file_count_and_preserves_rows_across_failures(warehouse):
    apply(warehouse, 0, [(0, JANUARY, 1)])
    initial_files = list_parquet_files(warehouse.path("events"))
    # Batches 9 and 17 trigger compaction.
    failures = {4: stopping_at("counts"), 5: stopping_halfway_through_commit("events")}
    failures |= {
        9: stopping_halfway_through_commit("counts"),
        17: stopping_at("rewritten"),
    }
    for batch_id in range(1, 51):
        for attempt in (
            [failures[batch_id], nullcontext()]
            if batch_id in failures
            else [nullcontext()]
        ):
            with attempt:
                apply(warehouse, batch_id, [(batch_id, FEBRUARY, 1)])
        files = [
            file
            for table in ("events", "counts")
            for file in list_parquet_files(warehouse.path(table))
        ]
        assert max(Counter(file.parent for file in files).values()) <= MOST_FILES
    assert initial_files <= set(files)
    assert_events(
        warehouse, [(0, JANUARY), *((batch_id, FEBRUARY) for batch_id in range(1, 51))]
    )


def test_next_update_completes_interrupted_rewrite(spark, warehouse):
    apply(
        warehouse, 0, [(1, JANUARY, 1), (2, JANUARY, 1), (3, FEBRUARY, 1), (4, None, 1)]
    )
    undated_files = list_parquet_files(warehouse.path("events/part=undated_0"))

    def truncate_and_fail(*_):
        warehouse.overwrite("events/part=2024-01_0", spark.range(0))
        raise InterruptedError

    with mock.patch.object(
        warehouse, "overwrite_partitions", truncate_and_fail
    ), pytest.raises(InterruptedError):
        apply(warehouse, 1, [(1, JANUARY, -1), (3, FEBRUARY, -1)])
    assert BatchUpdate(warehouse, "job").number == 3
    assert_events(warehouse, [(2, JANUARY), (4, None)])
    assert list_parquet_files(warehouse.path("events/part=undated_0")) == undated_files


def test_committed_task_output_from_failed_job_is_not_appended_twice(
    warehouse, tmp_path
):
    def commit_task_and_fail(self, table, df, partition_by):
        df.limit(1).write.parquet(str(tmp_path / table), partitionBy=partition_by)
        task_dir = Path(
            self.path(table), "_temporary/0/task_20240101000000_0001_m_000000"
        )
        shutil.copytree(
            tmp_path / table, task_dir, ignore=shutil.ignore_patterns("*SUCCESS*")
        )
        raise InterruptedError

    apply(warehouse, 0, [(0, JANUARY, 1)])
    with mock.patch.object(
        Warehouse, "extend_partitions", commit_task_and_fail
    ), pytest.raises(InterruptedError):
        apply(warehouse, 1, [(1, JANUARY, 1)] * 3)
    apply(warehouse, 2, [(2, JANUARY, 1)])
    assert_events(warehouse, [(event_id, JANUARY) for event_id in (0, 1, 1, 1, 2)])


def test_lookup_prunes_to_one_partition_and_pushes_down_slot_filter(spark, warehouse):
    events_df = make_df(
        spark,
        EVENTS_SCHEMA,
        [(n, month, 1) for n in range(40) for month in (JANUARY, FEBRUARY)],
    )
    layout = {"key": ["id"], "month": F.col("month")}
    first_update = BatchUpdate(warehouse, "job", parts=4)
    first_update.change("events", events_df, **layout)
    first_update.commit()

    table = BatchUpdate(warehouse, "job", parts=99).change(
        "events", make_df(spark, EVENTS_SCHEMA, [(7, JANUARY, 1)]), **layout
    )
    with stored_files_read() as files_read:
        result_df = table.after(table.touched)
    assert_rows(result_df, [(7, JANUARY)] * 2)
    assert (
        len(files_read) == 1 and len(list_parquet_files(warehouse.path("events"))) == 8
    )
    slots = pq.read_table(*files_read)["slot"].to_pylist()
    assert len(slots) > 5 and slots == sorted(slots)
    assert "EqualTo(slot," in result_df._jdf.queryExecution().executedPlan().toString()


def test_multi_key_lookup_reads_only_matching_pages_of_large_counts_table(
    spark, warehouse
):
    def get_counts_table(update):
        return update.table("tally", spark.range(0).schema, key=["id"], counts=[SIGN])

    get_counts_table(first_update := BatchUpdate(warehouse, "job")).change_at_commit(
        spark.range(1_000_000)
    )
    first_update.commit()
    table = get_counts_table(BatchUpdate(warehouse, "job"))
    keys_df = spark.range(12)
    result_df = table.added_since(0, table.places_of(keys_df))
    assert {row["id"] for row in result_df.collect()} >= set(range(12))
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 300_000


def test_unowned_table_is_replaced_only_by_full_refresh_and_stays_readable_when_empty(
    spark, warehouse
):
    warehouse.overwrite("events", spark.range(1))
    with pytest.raises(FileExistsError, match="another job"):
        apply(warehouse, 0, [(0, JANUARY, 1)])
    assert_rows(warehouse.read("events"), [(0,)])
    assert BatchUpdate(warehouse, "job", afresh=True).is_first
    for batch_id, rows in enumerate([[], [], [(1, FEBRUARY, 1)]]):
        apply(warehouse, batch_id, rows)
        assert_events(warehouse, [row[:2] for row in rows])


def test_delta_contains_only_changed_rows(spark):
    new_df, old_df = (
        make_df(spark, "name string", zip(names))
        for names in (["a", "b", "b", None], [None, "c", "a"])
    )
    assert_rows(compute_delta(new_df, old_df), [("b", 2), ("c", -1)])
