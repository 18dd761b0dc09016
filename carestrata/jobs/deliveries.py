"""Track each file's latest delivery so that its stored rows can be replaced when the file is redelivered."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.functions.text import ColumnOrName
from carestrata.operators.lookup import lookup_join
from carestrata.operators.ranking import keep_first_per_key
from carestrata.operators.shape import project, union_all
from carestrata.operators.signed import SIGN, negate_counts, with_sign
from carestrata.session import run_concurrently
from carestrata.storage.parts import RowLocations, BatchUpdate
from carestrata.storage.scratch import stage, stage_with_counts
from carestrata.storage.warehouse import PART

# The partition that holds all rows of a file, in tables partitioned by arrival order.
PARTITION_COLUMN = "place"


def get_latest_hl7_files(files: DataFrame) -> DataFrame:
    """Return the latest delivery per file name. File contents are shuffled only if the batch has duplicate names."""
    if files.groupBy("filename").count().filter("count > 1").isEmpty():
        return files
    return stage(
        keep_first_per_key(
            files, ["filename"], [F.desc("load_ts"), F.desc("file_text")]
        )
    )


class DeliveryLog:
    """A batch's update to the delivery log. Bucketing and sorting by file name limit reads to the batch's files.

    Args:
        entries: the batch's `file_name` and `load_ts`, plus any other metadata to store for each delivery.
        files: only those two columns, if they are cheaper to compute separately.
        by_load_time: whether the latest load time takes precedence, even if deliveries arrive out of order.

    Attributes:
        replaced: the stored entries of the files that the batch replaces, or None if all its file names are new.
    """

    def __init__(
        self,
        update: BatchUpdate,
        name: str,
        entries: DataFrame,
        files: DataFrame | None = None,
        by_load_time: bool = True,
    ):
        self.replaced: DataFrame | None = None
        self._outdated: DataFrame | None = None
        log_table = update.table(name, entries.schema, key=["file_name"], counts=[SIGN])
        files = entries if files is None else files
        partitions = log_table.places_of(files)
        file_names = files.select("file_name")
        # Entries are wide and most file names are new, so prune by name before reading full entries.
        if (
            matched_partitions := log_table.places_holding(partitions, file_names)
        ).parts:
            latest = files.groupBy("file_name").agg(F.max("load_ts").alias("latest"))
            matched_entries = lookup_join(
                log_table.before(matched_partitions, file_names),
                latest,
                ["file_name"],
                "inner",
            )
            is_newer = F.expr("load_ts > latest") & F.lit(by_load_time)
            existing_entries, (n_newer, n_replaced) = stage_with_counts(
                matched_entries, is_newer, ~is_newer
            )
            self._outdated = (
                existing_entries.filter(is_newer).select("file_name")
                if n_newer
                else None
            )
            self.replaced = (
                self.up_to_date(existing_entries).drop("latest") if n_replaced else None
            )
        if partitions.parts or update.is_first:
            retractions = (
                [] if self.replaced is None else [negate_counts(self.replaced)]
            )
            log_table.change_at_commit(
                union_all(with_sign(self.up_to_date(entries), 1), *retractions)
            )

    def up_to_date(
        self, df: DataFrame, file_column: ColumnOrName = "file_name"
    ) -> DataFrame:
        """Filter out rows from files that already have a newer delivery stored."""
        return (
            df
            if self._outdated is None
            else lookup_join(
                df, self._outdated, {"file_name": file_column}, "left_anti"
            )
        )


def collect_partitions(entries: DataFrame) -> RowLocations:
    """Collect the distinct partitions of `entries` to the driver. Their number is bounded by the table's file count."""
    return RowLocations(
        frozenset(entries.agg(F.collect_set(PARTITION_COLUMN)).first()[0])
    )


def replace_files(
    update: BatchUpdate,
    tables: Mapping[str, tuple[DataFrame, str]],
    replaced: DataFrame | None,
) -> None:
    """Append rows to tables partitioned by arrival order, and delete the rows of the `replaced` files.

    `tables` maps each table to its new rows, including `PART`, and its file name column. `replaced` has the `file_name`
    and `PARTITION_COLUMN` of stored deliveries. A table's partition is rewritten only if it holds rows of such a file.
    """
    partitions = RowLocations() if replaced is None else collect_partitions(replaced)

    def replace_rows(name: str, df: DataFrame, file_column: str) -> None:
        table = update.table(name, df.schema, identity=[file_column, PART])
        if partitions.parts:
            existing_rows = table.before(
                partitions,
                project(replaced, **{file_column: "file_name", PART: PARTITION_COLUMN}),
            )
            df = union_all(
                with_sign(df, 1),
                with_sign(existing_rows.select(file_column, PART).distinct(), -1),
            )
        table.change_at_commit(df)

    run_concurrently(
        update.warehouse.spark,
        [partial(replace_rows, name, *table) for name, table in tables.items()],
    )
