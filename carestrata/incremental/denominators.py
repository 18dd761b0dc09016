"""Incrementally maintain exact monthly distinct counts of members and admissions.

A reference count tracks the number of stays per ID and month. A month's distinct count changes only when an ID's
reference count moves to or from zero, so no month needs to be recounted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.functions.times import truncate_to_month
from carestrata.incremental.changes import apply_count_deltas
from carestrata.operators.shape import union_all
from carestrata.operators.signed import SIGN
from carestrata.plans import encounters
from carestrata.sources.parsed import ARRIVAL_COLUMN, Sources
from carestrata.storage.parts import PartitionedTable, BatchUpdate
from carestrata.storage.warehouse import Tables

READS = encounters.READS
STAYS_TABLE = "med_stays"

# The distinct key for each measure. `listed` retains any month with a stay, even one with no identified patient.
_COUNT_KEY_EXPRS = {"members": "patient_key", "admissions": "term", "listed": "''"}


def inputs(sources: Sources) -> Tables:
    return {
        STAYS_TABLE: encounters.stays(
            encounters.silver_encounters(sources), ARRIVAL_COLUMN
        ).filter("start_dt IS NOT NULL")
    }


def keep_denominators(update: BatchUpdate, stays: DataFrame) -> PartitionedTable:
    """Apply stay deltas to `monthly_denominators`."""
    stack_args = ", ".join(
        f"'{measure}', {key_expr}" for measure, key_expr in _COUNT_KEY_EXPRS.items()
    )
    ids = stays.select(
        truncate_to_month("start_dt").alias("month_start"),
        F.expr(f"stack(3, {stack_args}) AS (measure, id)"),
        SIGN,
    )
    month = F.col("month_start")
    visits = update.change(
        "monthly_visits",
        ids.filter("id IS NOT NULL"),
        key=["id"],
        month=month,
        counts=[SIGN],
    )

    if update.is_first:
        increments = visits.changed.withColumn("step", F.expr(f"int({SIGN} > 0)"))
    else:
        existing = visits.before(visits.touched, visits.changed.drop(SIGN)).withColumn(
            "stored", F.col(SIGN)
        )
        increment_expr = F.expr(f"int(sum({SIGN}) > 0) - count(stored) AS step")
        increments = (
            union_all(visits.changed, existing)
            .groupBy("month_start", "measure", "id")
            .agg(increment_expr)
        )
    sum_exprs = (
        F.expr(f"sum(IF(measure = '{name}', step, 0)) AS {name}")
        for name in _COUNT_KEY_EXPRS
    )
    deltas = increments.groupBy("month_start").agg(*sum_exprs)

    def aggregate_monthly(df: DataFrame) -> DataFrame:
        totals = (
            df.fillna(1, ["listed"])
            .groupBy("month_start")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_KEY_EXPRS))
        )
        return totals.filter("listed > 0").drop("listed")

    table = update.table(
        "monthly_denominators",
        aggregate_monthly(deltas).schema,
        month=month,
        identity=["month_start"],
    )
    return apply_count_deltas(
        table, table.places_like(visits.touched), deltas, aggregate_monthly
    )
