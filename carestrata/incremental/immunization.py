"""Incrementally maintain immunization coverage and enriched immunization records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.functions.times import truncate_to_month
from carestrata.operators.lookup import lookup_join
from carestrata.operators.shape import project, union_all
from carestrata.operators.signed import SIGN, compute_delta, negate_counts, with_sign
from carestrata.plans import immunization as plans
from carestrata.plans.immunization import COVERAGE_COUNTS, SLICE_COLUMNS
from carestrata.sources.feeds import Feeds
from carestrata.sources.parsed import ARRIVAL_COLUMN, Sources
from carestrata.storage.parts import PartitionedTable, BatchUpdate
from carestrata.storage.scratch import stage
from carestrata.storage.warehouse import Tables

READS = plans.READS
IMMUNIZATIONS_TABLE = "immunization_union"
COVERAGE_KEY = ("year", "month", "clinical_group", *SLICE_COLUMNS)


def inputs(sources: Sources) -> Tables:
    """Return the batch's immunizations.

    The static patient and encounter tables are semi-joined first, so only referenced rows are shuffled.
    """
    feeds = sources.feeds
    immunizations = sources.feeds["csv_immunizations"]
    filtered_tables = {
        table: lookup_join(
            feeds[table],
            project(immunizations, id=column).distinct(),
            ["id"],
            "left_semi",
        )
        for table, column in (
            ("csv_patients", "patient"),
            ("csv_encounters", "encounter"),
        )
    }
    filtered_sources = replace(
        sources, feeds=Feeds.from_frames(feeds.spark, filtered_tables, feeds)
    )
    return {IMMUNIZATIONS_TABLE: stage(plans.immunization_union(filtered_sources))}


def coverage_month() -> Column:
    return F.make_date("year", "month", F.lit(1))


def keep_coverage(update: BatchUpdate, shots: DataFrame) -> PartitionedTable:
    """Apply signed shots to `immunization_coverage`.

    A shot changes what its own patient contributes to the slice's monthly counts, so no other patient of the slice is
    looked at. The to-date figures are then running sums over those counts, and only rows that differ are replaced.
    """
    key_columns = [*SLICE_COLUMNS, "patient_id"]
    doses = update.change(
        "patient_shots",
        plans.count_immunizations_per_patient(shots, F.sum(SIGN)),
        key=key_columns,
        counts=["shots"],
    )
    new_counts, old_counts = map(plans.coverage_counts, doses.with_and_without_change())
    count_deltas = new_counts.union(negate_counts(old_counts, COVERAGE_COUNTS))
    counts = update.change(
        "coverage_counts", count_deltas, key=SLICE_COLUMNS, counts=COVERAGE_COUNTS
    )
    coverage_deltas = compute_delta(
        *map(plans.coverage_of_counts, counts.with_and_without_change())
    )
    return update.change(
        "immunization_coverage",
        coverage_deltas,
        key=SLICE_COLUMNS,
        month=coverage_month(),
        identity=COVERAGE_KEY,
    )


def keep_enriched_shots(update: BatchUpdate, shots: DataFrame) -> PartitionedTable:
    """Apply immunization deltas to `dim_vaccine` and `immunization_enriched`.

    New immunizations are appended. A new description can change the vaccine name of an unmapped code, in which case
    the month partitions containing that code are rewritten.
    """
    month = truncate_to_month("imm_date")
    descriptions = project(shots, "code", "description", SIGN, month=month)
    description_counts = update.change(
        "vaccine_descriptions", descriptions, key=["code"], counts=[SIGN]
    )
    new_descriptions, old_descriptions = description_counts.with_and_without_change()
    vaccines = plans.dim_vaccine(new_descriptions)
    dimension = update.change(
        "dim_vaccine",
        compute_delta(vaccines, plans.dim_vaccine(old_descriptions)),
        key=["code"],
    )

    incoming = plans.enrich_immunizations(shots, vaccines, ARRIVAL_COLUMN, SIGN)
    layout = {"key": ["code"], "month": month, "identity": [ARRIVAL_COLUMN, "code"]}
    enriched = update.table("immunization_enriched", incoming.schema, **layout)
    renamed_codes = dimension.changed.filter(f"{SIGN} < 0").select("code")
    stale_rows = enriched.before(
        enriched.places_of(
            old_descriptions.join(renamed_codes, "code"), F.col("month")
        ),
        renamed_codes,
    )
    retained_rows = lookup_join(
        stale_rows,
        shots.filter(f"{SIGN} < 0").select(ARRIVAL_COLUMN),
        [ARRIVAL_COLUMN],
        "left_anti",
    )
    corrected_rows = plans.enrich_immunizations(retained_rows, vaccines, ARRIVAL_COLUMN)
    return enriched.change(
        union_all(incoming, with_sign(stale_rows, -1), with_sign(corrected_rows, 1))
    )
