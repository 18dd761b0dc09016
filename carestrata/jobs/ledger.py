"""Detect new and corrected files in a landing folder by comparing against a ledger of loaded files.

A delivery is identified by its name and checksum, so touching or re-uploading a file does not reload it. The ledger
also stores each file's `stamp` from the listing, and files with an unchanged stamp are not opened. They take part in
that comparison only, so the cost of every later step scales with the changed files.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carestrata.functions.text import classify
from carestrata.jobs.deliveries import PARTITION_COLUMN
from carestrata.operators.lookup import lookup_join
from carestrata.operators.shape import empty_dataframe, project, union_all
from carestrata.operators.signed import SIGN, compute_delta
from carestrata.sources import scans
from carestrata.storage.parts import SMALL_FILE_BYTES, BatchUpdate
from carestrata.storage.scratch import stage_with_counts
from carestrata.storage.warehouse import PART

ACTIONS = QUARANTINED, LOADED, SKIPPED, RELOADED = (
    "quarantined",
    "loaded",
    "skipped",
    "reloaded",
)

# Target input bytes per partition within a run. This limits how much data a correction rewrites.
PARTITION_BYTES = 256 << 20

_ENTRY_SCHEMA = f"""name string, origin string, stamp string, file_md5 string, load_ts timestamp_ntz, stored_rows long,
    {PARTITION_COLUMN} string"""


@dataclass(frozen=True)
class FolderLoadResult:
    """The result of loading one folder.

    Attributes:
        outcomes: per listed `file_name`: its `action`, `file_md5`, `stored_rows` after the run and quarantine `reason`.
        totals: the number of files per action.
        rows: the rows of loaded and reloaded files, as in `scans.ScanResult`, plus `load_ts` and `PART`.
        replaced: the `file_name` and `PARTITION_COLUMN` of deliveries superseded by a reload, if any.
        has_small_files: whether the source files of `rows` are small on average.
    """

    outcomes: DataFrame
    totals: Mapping[str, int]
    rows: DataFrame
    replaced: DataFrame | None
    has_small_files: bool = True

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df`, derived from `rows`, to avoid small files. Rows of large inputs are already co-located."""
        return df.hint("rebalance", PART) if self.has_small_files else df


@dataclass(frozen=True)
class FileLedger:
    """A record of loaded files, stored in table `name` and committed in the same update as their rows.

    Attributes:
        keeps_earlier: whether a reloaded file's rows are appended instead of replacing its previous rows.
        per_folder: whether same-named files in different folders are separate deliveries, unless their contents match.
        verify: whether to checksum every file, for stores where contents can change without affecting size or mtime.
    """

    name: str
    reader: scans.FileReader
    keeps_earlier: bool = False
    per_folder: bool = False
    verify: bool = False

    def receive(
        self, update: BatchUpdate, listing: DataFrame, folder: str, load_ts: Column
    ) -> FolderLoadResult:
        """Read the listed files that may have changed, and record the loaded ones in the ledger.

        Quarantined files are not recorded, so every run retries them and their previously loaded rows are retained.
        `load_ts` may reference the listing's columns. A reloaded file always gets a later `load_ts` than it had.
        """
        ledger = update.table(
            self.name, StructType.fromDDL(_ENTRY_SCHEMA), key=["name"], counts=[SIGN]
        )
        entries = ledger.before().drop(SIGN)
        origin = F.lit(folder if self.per_folder else "")
        known_files = project(
            entries.filter(F.col("origin") == origin),
            "name",
            known=F.struct(*entries.columns),
        )
        is_unchanged = F.expr("(stamp = known.stamp) IS TRUE") & F.lit(not self.verify)
        joined, (n_unchanged, n_candidates) = stage_with_counts(
            listing.join(known_files, "name", "left"), is_unchanged, ~is_unchanged
        )
        previous_values = {
            name: f"known.{name}" for name in ("file_md5", "stored_rows")
        }
        unchanged = joined.filter(is_unchanged)
        candidates = joined.filter(~is_unchanged)
        unchanged_outcomes = project(
            unchanged,
            action=F.lit(SKIPPED),
            **previous_values,
            file_name="name",
            reason="problem",
        )
        if not n_candidates:
            return FolderLoadResult(
                unchanged_outcomes,
                dict.fromkeys(ACTIONS, 0) | {SKIPPED: n_unchanged},
                self._no_rows(update),
                None,
            )

        scan_result = scans.scan(candidates, folder, self.reader)
        scanned = candidates.drop("problem").join(scan_result.files, "name", "left")
        copies = project(
            entries.filter(F.col("origin") != origin),
            "name",
            "file_md5",
            is_copy=F.lit(True),
        ).distinct()
        scanned = scanned.join(
            copies.filter(F.lit(self.per_folder)), ["name", "file_md5"], "left"
        )
        rules = {
            QUARANTINED: "problem IS NOT NULL",
            LOADED: "known IS NULL AND is_copy IS NULL",
            RELOADED: "file_md5 != known.file_md5",
        }
        scanned = scanned.withColumn(
            "action",
            classify(
                [(F.expr(condition), action) for action, condition in rules.items()],
                SKIPPED,
            ),
        )
        classified, counts = stage_with_counts(
            scanned, *(F.col("action") == action for action in ACTIONS)
        )
        totals = dict(zip(ACTIONS, counts))
        totals[SKIPPED] += n_unchanged

        should_load = F.col("action").isin(LOADED, RELOADED)
        is_quarantined = F.col("action") == QUARANTINED
        n_bytes = classified.filter(should_load).agg(F.sum("size")).first()[0] or 0
        n_partitions = n_bytes // PARTITION_BYTES + 1
        previous_row_count = F.coalesce("known.stored_rows", F.lit(0))
        column_updates = {
            "load_ts": (
                F.greatest(load_ts, F.expr("known.load_ts + INTERVAL 1 MICROSECOND")),
                F.col("known.load_ts"),
            ),
            "stored_rows": (
                F.col("row_count") + previous_row_count * int(self.keeps_earlier),
                previous_row_count,
            ),
            PARTITION_COLUMN: (
                update.arrival_part(F.pmod(F.xxhash64("name"), F.lit(n_partitions))),
                F.col(f"known.{PARTITION_COLUMN}"),
            ),
        }
        classified = classified.withColumns(
            {
                name: F.when(should_load, new).otherwise(old)
                for name, (new, old) in column_updates.items()
            }
            | {
                "origin": origin,
                "file_md5": F.coalesce(
                    "file_md5", F.when(~is_quarantined, F.col("known.file_md5"))
                ),
            }
        )
        changed_entries = classified.filter(
            ~is_quarantined & ~F.struct(*entries.columns).eqNullSafe(F.col("known"))
        )
        superseded = changed_entries.filter("known IS NOT NULL").select("known.*")
        ledger.change_at_commit(
            compute_delta(changed_entries.select(*entries.columns), superseded)
        )

        loaded_files = project(
            classified.filter(should_load),
            "name",
            "load_ts",
            **{PART: PARTITION_COLUMN},
        )
        reloaded_files = project(
            classified.filter(F.col("action") == RELOADED),
            file_name="name",
            **{PARTITION_COLUMN: f"known.{PARTITION_COLUMN}"},
        )
        scanned_outcomes = project(
            classified,
            "action",
            "file_md5",
            "stored_rows",
            file_name="name",
            reason="problem",
        )
        return FolderLoadResult(
            union_all(scanned_outcomes, unchanged_outcomes),
            totals,
            lookup_join(scan_result.rows, loaded_files, ["name"], "inner"),
            reloaded_files if totals[RELOADED] else None,
            n_bytes <= SMALL_FILE_BYTES * (totals[LOADED] + totals[RELOADED]),
        )

    def _no_rows(self, update: BatchUpdate) -> DataFrame:
        schema_ddl = f"name string, number long, row struct<{self.reader.columns}>, load_ts timestamp_ntz, {PART} string"
        return empty_dataframe(update.warehouse.spark, StructType.fromDDL(schema_ddl))
