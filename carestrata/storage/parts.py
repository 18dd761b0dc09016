"""Incrementally update large Parquet tables, writing only the partitions that a batch changes.

A change set consists of *signed* rows: `SIGN` is 1 for an insert and -1 for a delete. Inserts are appended. A partition
is rewritten only if it has deletes or needs small-file compaction, which keeps the file count bounded.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carestrata.functions.text import or_default
from carestrata.operators.lookup import lookup_join
from carestrata.operators.shape import empty_dataframe
from carestrata.operators.signed import SIGN, consolidate_counts, with_sign
from carestrata.session import run_concurrently, shuffle_partitions
from carestrata.storage.location import Location
from carestrata.storage.scratch import stage
from carestrata.storage.warehouse import BATCH, PART, SLOT, Warehouse

# Number of hash slots for keys. Matches the capacity of one Spark bitmap, so a task can report its slots in 4 KB.
NUM_SLOTS = 32_768
# A table partitioned by key only has this many times the per-month bucket count.
BUCKETS_PER_PART = 8
# A partition is compacted once it has this many files, plus one for every `SMALL_FILE_BYTES` of data.
MOST_FILES = 8
SMALL_FILE_BYTES = 8 << 20
# In tables partitioned by arrival order, this many consecutive updates share the same partitions.
UPDATES_PER_GENERATION = 64

# Beyond this many IN lists, a slot filter costs more than it saves.
_MAX_SLOT_LISTS = 16
# A count table lookup reads about one Parquet page per key, so keep the pages small.
_COUNT_TABLE_OPTIONS = {"parquet.page.row.count.limit": "256"}


class RowLocations(NamedTuple):
    """The partitions and hash slots that contain a set of rows.

    Both sets are bounded: partitions by the number of months and buckets, and slots by `NUM_SLOTS`.
    """

    parts: frozenset[str] = frozenset()
    slots: frozenset[int] = frozenset()

    def __or__(self, other: RowLocations) -> RowLocations:
        return RowLocations(self.parts | other.parts, self.slots | other.slots)


class BatchUpdate:
    """One batch's changes to a job's tables. Changes are applied exactly once, so counts can be safely incremented.

    All changes are computed from the pre-update tables and staged. `commit` records them in a commit marker and then
    copies them into place. A failure before the marker is written changes nothing. After that point, the job's next
    update completes the copy.

    Args:
        job: identifies the commit marker. A job has one writer at a time.
        parts: the number of key buckets per month, fixed by the first update. By default, ten years of data have about
            as many partitions as the session has shuffle partitions.
        afresh: run a full refresh, overwriting the tables. Otherwise a job rejects tables that it did not create.

    Attributes:
        number: the 1-based sequence number of this update within the job.
        marks: checkpoint values from earlier commits, such as input watermarks. Any step may add to them.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        parts: int | None = None,
        afresh: bool = False,
    ):
        self.warehouse = warehouse
        self._note = _update_marker_location(warehouse, job)
        self._tables: list[PartitionedTable] = []
        state = self._note.read_state()
        if state.get("pending"):
            self._finish(state, resumed=True)
        if afresh:
            self._note.write_state(state := {"number": 0})
        self._has_begun = bool(state)
        self.number = state.get("number", 0) + 1
        self.marks = state.get("marks", {})
        self.parts = (
            state.get("parts")
            or parts
            or max(1, shuffle_partitions(warehouse.spark) // 120)
        )
        self.is_first = self.number == 1

    def table(self, name: str, schema: StructType, **layout) -> PartitionedTable:
        if not self._has_begun and self.warehouse.exists(name):
            raise FileExistsError(
                f"{self.warehouse.path(name)} was written by another job."
            )
        self._tables.append(table := PartitionedTable(self, name, schema, **layout))
        return table

    def change(self, name: str, rows: DataFrame, **layout) -> PartitionedTable:
        """Register a table with the schema of `rows` and stage `rows` as its change set."""
        return self.table(name, rows.schema, **layout).change(rows)

    def arrival_part(self, suffix: Column | int = 0) -> Column:
        """Return the partition value for this update's rows in a table partitioned by arrival order."""
        return F.concat_ws(
            "_", F.lit(self.number // UPDATES_PER_GENERATION), F.lit(suffix)
        )

    def commit(self, **marks: int) -> None:
        if not self._has_begun:
            self._note.write_state({"number": 0})
        plans = run_concurrently(
            self.warehouse.spark, [table.prepare for table in self._tables]
        )
        pending = {table.name: plan for table, plan in zip(self._tables, plans) if plan}
        state = {
            "number": self.number,
            "parts": self.parts,
            "marks": self.marks | marks,
            "pending": pending,
        }
        self._note.write_state(state)
        if pending:
            self._finish(state, resumed=False)

    def _finish(self, state: dict, resumed: bool) -> None:
        tasks = [
            partial(_copy_in, self.warehouse, name, resumed, **plan)
            for name, plan in state["pending"].items()
        ]
        run_concurrently(self.warehouse.spark, tasks)
        self._note.write_state(state | {"pending": {}})


class PartitionedTable:
    """A view of a partitioned table within one `BatchUpdate`.

    Args:
        key: the lookup key columns. Each partition holds a range of key hashes and is sorted by hash.
        month: the first day of each row's month, if the table is also partitioned by month. Without `key` or `month`,
            rows must supply their own `PART` column.
        identity: the columns that identify a row to delete. Defaults to all columns.
        counts: the columns to sum, which make this a *count table*. Its signed rows are append-only and are netted on
            read or compaction. Other tables store their current rows, so any Parquet reader can use them directly.

    Attributes:
        changed: the signed rows of this update.
        touched: the partitions and slots that those rows affect.
    """

    def __init__(
        self,
        update: BatchUpdate,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        month: Column | None = None,
        identity: Sequence[str] = (),
        counts: Sequence[str] = (),
    ):
        self._update = update
        self._warehouse = _get_write_warehouse(update.warehouse, bool(counts))
        self.name = name
        self._key = key
        self._month = month
        self._counts = counts
        self._is_placed = not key and month is None
        self._empty = empty_dataframe(update.warehouse.spark, schema).drop(SIGN)
        if SIGN in counts:
            self._empty = with_sign(self._empty, 1)
        self._columns = [f"`{name}`" for name in self._empty.columns]
        self._identity = identity or self._empty.columns
        self._stored_schema = (
            self._located(self._empty).withColumn(BATCH, F.lit(0)).schema.toNullable()
        )
        self._pending: DataFrame | None = None
        self._deferred: DataFrame | None = None
        self._shrunk: Collection[str] = ()
        self.changed = self._empty if counts else with_sign(self._empty, 1)
        self.touched = RowLocations()

    def places_of(self, rows: DataFrame, month: Column | None = None) -> RowLocations:
        """Return the locations that the keys of `rows` map to. `month` overrides the table's month expression."""
        if self._update.is_first:
            return RowLocations()
        observed_df, observation = _observe_locations(self._located(rows, month))
        observed_df.write.format("noop").mode("overwrite").save()
        return _places(observation)

    def places_holding(self, places: RowLocations, keys: DataFrame) -> RowLocations:
        """Narrow `places` to the locations that contain any of `keys`, reading only the key columns.

        The table must be partitioned by key only.
        """
        if not places.parts:
            return places
        return self.places_of(
            _filter_by_keys(self._stored(places).select(*self._key).distinct(), keys)
        )

    def places_like(self, other: RowLocations) -> RowLocations:
        """Map another table's locations to this table, which must be partitioned by month only or by key only."""
        if self._month is not None:
            return RowLocations(
                frozenset(part.partition("_")[0] for part in other.parts)
            )
        num_buckets = self._update.parts * BUCKETS_PER_PART
        return RowLocations(
            frozenset(str(slot * num_buckets // NUM_SLOTS) for slot in other.slots),
            other.slots,
        )

    def locate(self, rows: DataFrame) -> tuple[DataFrame, RowLocations]:
        """Stage `rows` and collect their locations, combining `stage` and `places_of` in one pass."""
        observed_df, observation = _observe_locations(self._located(rows))
        return stage(observed_df).select(*rows.columns), _places(observation)

    def before(
        self, places: RowLocations | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the pre-update rows in `places` (by default the whole table), optionally filtered to `keys`."""
        if self._update.is_first or places is not None and not places.parts:
            return self._empty
        return self._summed(
            _filter_by_keys(self._stored(places).selectExpr(self._columns), keys)
        )

    def after(self, places: RowLocations, keys: DataFrame | None = None) -> DataFrame:
        """Return the post-update rows in `places`, optionally filtered to `keys`.

        The first update has nothing to prune, so it ignores `places`.
        """
        if self._update.is_first:
            return _filter_by_keys(self.changed.selectExpr(self._columns), keys)
        if not places.parts:
            return self._empty
        rows = self._without_removed(self._stored(places)).selectExpr(self._columns)
        if self.touched.parts & places.parts:
            rows = rows.union(
                self._added()
                .filter(_is_in(PART, places.parts))
                .selectExpr(self._columns)
            )
        return self._summed(_filter_by_keys(rows, keys))

    def with_and_without_change(self, *more: str) -> tuple[DataFrame, DataFrame]:
        """Return the (after, before) rows in affected partitions that match a changed row on the key and `more`."""
        if self._update.is_first:
            return self.after(self.touched), self._empty
        keys_df = self.changed.select(*self._key, *more)
        return self.after(self.touched, keys_df), self.before(self.touched, keys_df)

    def added_since(self, number: int, places: RowLocations | None = None) -> DataFrame:
        """Return the stored rows that were added after update `number`."""
        return (
            self._stored(places).filter(F.col(BATCH) > number).selectExpr(self._columns)
        )

    def change(self, rows: DataFrame) -> PartitionedTable:
        """Stage signed `rows` as the table's only change set for this update. Unsigned rows are treated as inserts."""
        return self._store(
            self._as_pending(
                self._summed(rows.selectExpr(self._columns)) if self._counts else rows
            )
        )

    def change_at_commit(self, rows: DataFrame) -> None:
        """Defer a `change` until commit. Use this when no other step reads the change set.

        It runs concurrently with the other writes, and a count table's changes are not netted.
        """
        self._deferred = rows

    def prepare(self) -> dict | None:
        """Stage the new contents of the partitions that must be rewritten, and return the arguments for `_copy_in`."""
        if self._deferred is not None and self._update.is_first:
            self._pending = self._as_pending(self._deferred)
        elif self._deferred is not None:
            self._store(self._as_pending(self._deferred))
        if self._pending is None:
            return None
        added_df = self._added().select(*self._stored_schema.names)
        if self._update.is_first:
            self._warehouse.write(
                self.name,
                added_df if self._is_placed else _cluster_for_write(added_df),
                [PART],
            )
            return None
        parts_to_rewrite = {
            part
            for part in self.touched.parts
            if part in self._shrunk or self._is_crowded(part)
        }
        written_locations = RowLocations()
        if parts_to_rewrite:
            retained_df = self._without_removed(
                _read(self._warehouse, self.name, self._stored_schema, parts_to_rewrite)
            )
            rows = retained_df.unionByName(
                added_df.filter(_is_in(PART, parts_to_rewrite))
            )
            if self._counts:
                rows = consolidate_counts(
                    rows.withColumn(BATCH, F.lit(self._update.number)), self._counts
                )
            observed_df, observation = _observe_locations(rows)
            self._warehouse.write(_pending_path(self.name, "rewritten"), observed_df)
            written_locations = _places(observation)
        return {
            "columns": self._stored_schema.toDDL(),
            "number": self._update.number,
            "is_tally": bool(self._counts),
            "appended": sorted(self.touched.parts - parts_to_rewrite),
            "is_rewritten": bool(written_locations.parts),
            "emptied": sorted(parts_to_rewrite - written_locations.parts),
        }

    def _located(self, rows: DataFrame, month: Column | None = None) -> DataFrame:
        if self._is_placed:
            return rows
        buckets, part_exprs = self._update.parts, []
        if self._month is not None:
            year_month = F.substring_index(
                (self._month if month is None else month).cast("string"), "-", 2
            )
            part_exprs.append(or_default(year_month, "undated"))
        if self._key:
            rows = rows.withColumn(
                SLOT,
                F.expr(f"int(pmod(xxhash64({', '.join(self._key)}), {NUM_SLOTS}))"),
            )
            part_exprs.append(
                F.expr(
                    f"{SLOT} * {buckets if part_exprs else buckets * BUCKETS_PER_PART}L div {NUM_SLOTS}"
                )
            )
        return rows.withColumn(PART, F.concat_ws("_", *part_exprs))

    def _store(self, rows: DataFrame) -> PartitionedTable:
        if self._update.is_first:
            self._pending = stage(rows)
        else:
            is_delete = "false" if self._counts else f"{SIGN} < 0"
            observed_df, observation = _observe_locations(
                rows, F.expr(f"collect_set(IF({is_delete}, {PART}, NULL)) AS shrunk")
            )
            pending_df = self._warehouse.overwrite(
                _pending_path(self.name, "change"), observed_df
            )
            self.touched, self._shrunk = _places(observation), observation.get["shrunk"]
            if not self.touched.parts:
                return self
            self._pending = pending_df
        self.changed = self._pending.select(*self.changed.columns)
        return self

    def _as_pending(self, rows: DataFrame) -> DataFrame:
        rows = (
            rows.withColumn(SIGN, F.col(SIGN).cast("long"))
            if SIGN in rows.columns
            else with_sign(rows, 1)
        )
        changes_df = self._located(rows.select(*self.changed.columns))
        return changes_df.withColumn(BATCH, F.lit(self._update.number))

    def _added(self) -> DataFrame:
        return self._pending if self._counts else self._pending.filter(f"{SIGN} > 0")

    def _stored(self, places: RowLocations | None) -> DataFrame:
        parts = (
            () if self._update.is_first else None if places is None else places.parts
        )
        rows = _read(self._warehouse, self.name, self._stored_schema, parts)
        return _filter_by_slots(rows, sorted(places.slots)) if parts else rows

    def _summed(self, rows: DataFrame) -> DataFrame:
        return consolidate_counts(rows, self._counts) if self._counts else rows

    def _without_removed(self, existing_df: DataFrame) -> DataFrame:
        if not self._shrunk:
            return existing_df
        deletes_df = self._pending.filter(f"{SIGN} < 0").select(*self._identity)
        return lookup_join(
            existing_df, deletes_df, self._identity, "left_anti", nulls_match=True
        )

    def _is_crowded(self, part: str) -> bool:
        file_count, total_bytes = (
            self._warehouse.root / self.name / f"{PART}={part}"
        ).files_and_bytes()
        return file_count >= MOST_FILES + total_bytes // SMALL_FILE_BYTES


def rows_of_updates(
    warehouse: Warehouse, table: str, schema: StructType, first: int, last: int
) -> DataFrame:
    """Return the rows that updates `first` through `last` added to a table partitioned by arrival order.

    Only the partitions of those updates' generations are listed.
    """
    parts = [
        f"{number}_*"
        for number in range(
            first // UPDATES_PER_GENERATION, last // UPDATES_PER_GENERATION + 1
        )
    ]
    rows = _read(warehouse, table, StructType([*schema]).add(BATCH, "integer"), parts)
    return rows.filter(F.col(BATCH).between(first, last)).drop(BATCH, PART)


def count_committed_updates(warehouse: Warehouse, job: str) -> int | None:
    """Return the number of updates a job has committed, or None while one is being applied.

    The job's files are unchanged as long as this count is. Unlike `BatchUpdate`, this is read-only, so it is safe to
    call concurrently with the job's writer.
    """
    state = _update_marker_location(warehouse, job).read_state()
    return None if state.get("pending") else state.get("number", 0)


def _update_marker_location(warehouse: Warehouse, job: str) -> Location:
    return warehouse.root / "_updates" / job


def _get_write_warehouse(warehouse: Warehouse, is_tally: bool) -> Warehouse:
    return (
        Warehouse(warehouse.spark, warehouse.root.path, _COUNT_TABLE_OPTIONS)
        if is_tally
        else warehouse
    )


def _pending_path(table: str, purpose: str) -> str:
    return f"_pending/{table}/{purpose}"


def _observe_locations(rows: DataFrame, *more: Column) -> tuple[DataFrame, Observation]:
    """Attach an `Observation` that collects locations for `_places` during the next write, saving a Spark job."""
    slots_expr = f"bitmap_construct_agg({SLOT if SLOT in rows.columns else 0}) AS slots"
    observation = Observation()
    return (
        rows.observe(
            observation,
            F.expr(f"collect_set({PART}) AS parts"),
            F.expr(slots_expr),
            *more,
        ),
        observation,
    )


def _places(observation: Observation) -> RowLocations:
    metrics = observation.get
    slots = np.flatnonzero(
        np.unpackbits(np.frombuffer(metrics["slots"], np.uint8), bitorder="little")
    )
    return RowLocations(frozenset(metrics["parts"]), frozenset(slots.tolist()))


def _is_in(column: str, values: Collection[str | int]) -> Column:
    return F.expr(
        f"{column} IN ({', '.join(map(repr, sorted(values)))})" if values else "false"
    )


def _filter_by_slots(rows: DataFrame, slots: Sequence[int]) -> DataFrame:
    """Filter rows to the given hash slots.

    Parquet only skips pages for IN lists within the session's pushdown threshold, so the slots are split into several
    such lists.
    """
    limit = int(
        rows.sparkSession.conf.get("spark.sql.parquet.pushdown.inFilterThreshold")
    )
    if SLOT not in rows.columns or not 0 < len(slots) < NUM_SLOTS:
        return rows
    if len(slots) > limit * _MAX_SLOT_LISTS:
        return rows.filter(_in_slot_bitmap(slots))
    return rows.filter(
        reduce(
            or_,
            (_is_in(SLOT, slots[i : i + limit]) for i in range(0, len(slots), limit)),
        )
    )


def _in_slot_bitmap(slots: Sequence[int]) -> Column:
    """Build a bitmap membership predicate. It skips no pages, but filters out other slots before joins and shuffles."""
    words = np.packbits(np.isin(np.arange(NUM_SLOTS), slots), bitorder="little").view(
        "<i8"
    )
    return F.expr(
        f"getbit(array({', '.join(f'{word}L' for word in words)})[int({SLOT} div 64)], {SLOT} % 64) = 1"
    )


def _filter_by_keys(rows: DataFrame, keys: DataFrame | None) -> DataFrame:
    return (
        rows
        if keys is None
        else lookup_join(
            rows, keys.distinct(), keys.columns, "left_semi", nulls_match=True
        )
    )


def _read(
    warehouse: Warehouse, table: str, schema: StructType, parts: Collection[str] | None
) -> DataFrame:
    """Read the given partitions, or all if None. Unlike a filter, a glob avoids listing other partitions' files."""
    root = warehouse.root / table
    pattern = root / (
        f"{PART}=*" if parts is None else f"{PART}={{{','.join(sorted(parts))}}}"
    )
    if (parts is None or parts) and pattern.has_matches():
        return (
            warehouse.spark.read.schema(schema)
            .option("basePath", root.path)
            .parquet(pattern.path)
        )
    return empty_dataframe(warehouse.spark, schema)


def _cluster_for_write(rows: DataFrame) -> DataFrame:
    """Rebalance and sort rows so each partition has few files and slot filters can skip most row groups and pages."""
    return rows.hint("rebalance", PART).sortWithinPartitions(
        PART, *{SLOT}.intersection(rows.columns)
    )


def _copy_in(
    warehouse: Warehouse,
    table: str,
    resumed: bool,
    columns: str,
    number: int,
    is_tally: bool,
    appended: list[str],
    is_rewritten: bool,
    emptied: list[str],
) -> None:
    """Apply the changes staged by `PartitionedTable.prepare`. Idempotent, so a full or partial retry is safe."""
    spark, schema, warehouse = (
        warehouse.spark,
        StructType.fromDDL(columns),
        _get_write_warehouse(warehouse, is_tally),
    )

    def read_staged(purpose: str, ddl: str) -> DataFrame:
        return spark.read.schema(ddl).parquet(
            (warehouse.root / _pending_path(table, purpose)).path
        )

    if appended:
        rows = (
            read_staged("change", columns)
            if is_tally
            else read_staged("change", f"{columns}, {SIGN} long").filter(f"{SIGN} > 0")
        )
        rows = rows.filter(_is_in(PART, appended)).select(*schema.names)
        if resumed:
            # Any append also commits an interrupted append's finished tasks, so run an empty one before comparing rows.
            warehouse.extend_partitions(table, empty_dataframe(spark, schema), [PART])
            written_df = _read(warehouse, table, schema, appended).filter(
                F.col(BATCH) == number
            )
            rows = rows.exceptAll(written_df.select(*schema.names))
        warehouse.extend_partitions(table, _cluster_for_write(rows), [PART])
    if is_rewritten:
        warehouse.overwrite_partitions(
            table, _cluster_for_write(read_staged("rewritten", columns)), [PART]
        )
    for part in emptied:
        warehouse.write(
            f"{table}/{PART}={part}", empty_dataframe(spark, schema).drop(PART)
        )
