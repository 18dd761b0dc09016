"""Boilerplate line removal using a log-structured merge (LSM) index (O'Neil, Cheng, Gawlick and O'Neil, 1996).

The index consists of a few levels of sorted runs of line hashes. Each batch is sort-merge anti-joined against the runs
to find new lines, which are assigned an owner. The batch then adds its own run, and a full level is compacted into a
single run on the next level. All runs use the same bucketing, so a batch reads earlier runs without shuffling them.

Lines are split on line feeds and compared by 128-bit hash, after trimming ASCII whitespace and lowercasing A-Z.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.llm.batches import WHITESPACE
from carestrata.llm.documents import (
    ascii_lower,
    document_key,
    unique_column_name,
    sanitized_text,
)
from carestrata.llm.staging import releasing_shuffles, stage
from carestrata.operators.lookup import salted_lookup_join
from carestrata.operators.shape import project
from carestrata.session import shuffle_partitions
from carestrata.storage.location import Location
from carestrata.storage.scratch import scratch_scope, create_scratch_warehouse
from carestrata.storage.warehouse import Warehouse

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
NUM_BATCHES = 4
FAN_IN = 3


class LineIndex:
    """LSM index that maps each `line_hash` to the number of `documents` containing the line and to its `owner`.

    The owner is the largest document ID containing the line in the first batch where it appeared. The index is stored
    in `warehouse` and can be reopened by a later application, which reuses the original `buckets` and `fan_in`. New
    runs overwrite the directories of compacted ones, so DataFrames read from it are valid only until the next `add`.
    """

    def __init__(
        self, warehouse: Warehouse, buckets: int | None = None, fan_in: int = FAN_IN
    ):
        if fan_in < 2:
            raise ValueError("A level must hold at least two runs.")
        self._spark = warehouse.spark
        self._root = warehouse.root
        layout = self._root / "_layout"
        if not layout.names():
            (layout / f"{buckets or shuffle_partitions(self._spark)}x{fan_in}").touch()
        self._buckets, self._fan_in = map(int, layout.names()[0].split("x"))

    def batch_count(self) -> int:
        return len((self._root / "_batches").names())

    def runs(self) -> list[range]:
        """Return the range of batch IDs in each active run, oldest and largest first."""
        return self._runs_after(self.batch_count())

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Index the output of `hash_lines` as batch `batch_id` (zero-based). A document must be in only one batch.

        A batch is committed when its marker is written, so an interrupted batch can be retried and a replay is a no-op.
        """
        if batch_id < self.batch_count():
            return
        if batch_id > self.batch_count():
            raise ValueError(
                f"Batch {self.batch_count()} has to come before batch {batch_id}."
            )
        docs_by_line = (
            lines.select("line_hash", "doc.doc_id").distinct().groupBy("line_hash")
        )
        line_counts = docs_by_line.agg(
            F.count("*").alias("documents"), F.max("doc_id").cast("long").alias("owner")
        )
        target_run = self._runs_after(batch_id + 1)[-1]
        runs_to_compact = [
            self._read(run) for run in self.runs() if run.start in target_run
        ]
        with scratch_scope(self._spark):
            line_counts = self._write(
                line_counts, create_scratch_warehouse(self._spark).root
            )
            new_lines = self.unseen(line_counts.select("line_hash", "owner"))
            batch_run = line_counts.drop("owner").join(
                new_lines.hint("merge"), "line_hash", "left"
            )
            self._write(_merged(*runs_to_compact, batch_run), self._folder(target_run))
        (self._root / "_batches" / str(batch_id)).touch()

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the rows whose `line_hash` is not in any run."""
        for run in self.runs():
            lines = lines.join(self._read(run).hint("merge"), "line_hash", "left_anti")
        return lines

    def entries(self) -> DataFrame:
        """Merge all runs into one DataFrame. At least one batch must have been added."""
        return _merged(*map(self._read, self.runs()))

    def _runs_after(self, num_batches: int) -> list[range]:
        """Derive the runs from the base-`fan_in` digits of `num_batches`: a level-n run has `fan_in ** n` batches."""
        runs, run_size = [], 1
        while num_batches:
            for _ in range(num_batches // run_size % self._fan_in):
                runs.insert(0, range(num_batches - run_size, num_batches))
                num_batches -= run_size
            run_size *= self._fan_in
        return runs

    def _folder(self, run: range) -> Location:
        """Return the directory for the run's level and slot. A run being written never collides with an active one."""
        return (
            self._root
            / f"run_{run.start // len(run) % self._fan_in}_of_size_{len(run)}"
        )

    def _write(self, entries: DataFrame, location: Location) -> DataFrame:
        writer = (
            entries.repartition(self._buckets, "line_hash")
            .write.format("parquet")
            .mode("overwrite")
        )
        with self._catalog_entry() as table, releasing_shuffles(self._spark):
            bucketed = writer.bucketBy(self._buckets, "line_hash").sortBy("line_hash")
            bucketed.saveAsTable(table, path=location.uri())
            return self._spark.table(table)

    def _read(self, run: range) -> DataFrame:
        escaped_uri = self._folder(run).uri().replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_entry() as table:
            self._spark.sql(
                f"CREATE TABLE {table} (line_hash binary, documents long, owner long) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS LOCATION '{escaped_uri}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark only tracks bucketing in the catalog. Dropping an external table leaves its files and DataFrames usable.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def hash_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return `doc`, `line` (zero-based line number) and `line_hash` for lines of at least `min_length` code points."""
    texts = project(docs, doc=document_key(), lines=_lines())
    # Inside the generator, the key is computed once per document rather than once per line.
    line_structs = F.transform(
        "lines",
        lambda text, index: F.struct("doc", index.alias("line"), text.alias("text")),
    )
    lines = texts.select(F.inline(line_structs)).withColumn(
        "text", F.btrim("text", F.lit(WHITESPACE.decode()))
    )
    long_lines = lines.filter(F.length("text") >= min_length)
    return project(
        long_lines, "doc", "line", line_hash=F.unhex(F.md5(ascii_lower(F.col("text"))))
    )


def remove_indexed_lines(
    docs: DataFrame,
    lines: DataFrame,
    index: LineIndex,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove lines indexed in at least `min_documents` documents from every document except their owner.

    `lines` is the materialized output of `hash_lines(docs)`. Replaces `text`, and adds or replaces `n_lines` and
    `n_dropped`.
    """
    boilerplate = stage(
        index.entries().filter(F.col("documents") >= min_documents).drop("documents")
    )
    matched_lines = salted_lookup_join(
        lines, boilerplate, ["line_hash"], "inner", spread_by=["doc"]
    )
    key_col = unique_column_name(docs, "doc")
    dropped_col = unique_column_name(docs, "dropped")
    non_owner_lines = matched_lines.filter("NOT doc.doc_id <=> owner").groupBy(
        F.col("doc").alias(key_col)
    )
    removals = stage(non_owner_lines.agg(F.collect_set("line").alias(dropped_col)))

    lines_col = unique_column_name(docs, "lines")
    dropped_indices = F.coalesce(dropped_col, F.array())
    joined = docs.join(removals, document_key() == F.col(key_col), "left").withColumn(
        lines_col, _lines()
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_indices
    )
    output_cols = {
        "text": F.array_join(
            F.transform(retained_indices, lambda i: F.get(lines_col, i)), "\n"
        ),
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": F.size(dropped_indices).cast("long"),
    }
    return joined.withColumns(output_cols).drop(key_col, dropped_col, lines_col)


def remove_repeated_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    num_batches: int = NUM_BATCHES,
) -> DataFrame:
    """Remove lines found in at least `min_documents` documents from all but the one with the largest `doc_id`.

    Replaces `text`, and adds or replaces `n_lines` (before removal) and `n_dropped`; all rows and other columns are
    preserved. Lines shorter than `min_length` are always kept, as is every occurrence of a line in its owner. Null text
    is one empty line, and texts are never truncated. Rows that share an ID count as one document and are each returned;
    null IDs sort lowest. Empty input returns no rows. IDs must be numeric, and are indexed in `num_batches` ranges in
    descending order.
    """
    quantiles = [n / num_batches for n in range(1, num_batches)]
    bounds = docs.approxQuantile("doc_id", quantiles, 0.001) if quantiles else []
    batch_col = sum(
        (
            F.coalesce(F.col("doc.doc_id") <= bound, F.lit(True)).cast("int")
            for bound in bounds
        ),
        F.lit(0),
    )
    lines = stage(
        hash_lines(docs, min_length).withColumn("batch", batch_col),
        partition_by=["batch"],
    )
    index = LineIndex(create_scratch_warehouse(docs.sparkSession))
    for batch_id in range(num_batches):
        index.add(lines.filter(F.col("batch") == batch_id), batch_id)
    return remove_indexed_lines(docs, lines, index, min_documents)


def _lines() -> Column:
    return F.split(sanitized_text(), "\n")


def _merged(*runs: DataFrame) -> DataFrame:
    """Merge runs, given oldest first. Counts are summed, and only the first run containing a line has its owner.

    Uses joins because Spark 4.1 can aggregate a union of bucketed tables without co-locating their buckets.
    """

    def merge(newer: DataFrame, older: DataFrame) -> DataFrame:
        newer = project(newer, "line_hash", more="documents", other="owner")
        joined = older.hint("merge").join(newer, "line_hash", "full")
        doc_count = F.zeroifnull("documents") + F.zeroifnull("more")
        return project(
            joined, "line_hash", documents=doc_count, owner=F.coalesce("owner", "other")
        )

    return reduce(merge, reversed(runs))
