"""Temporal joins that avoid a per-key cross product.

A range join on patient and time is quadratic in the rows of one patient, and a window partitioned by patient puts
all those rows in one task. These operators first aggregate both sides to a *timeline* with one row per key and
timestamp, partition it into time buckets, and compute running aggregates within each bucket. Source timestamps have
second precision, so a bucket has at most one row per second regardless of input size. The results are then joined
back to the input rows. Rows with a null key or timestamp never match. Both inputs are scanned more than once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from carestrata.functions.text import or_default
from carestrata.functions.times import DAY, HOUR, MINUTE, ntz_to_epoch_seconds
from carestrata.operators.lookup import Keys, lookup_join, salted_lookup_join
from carestrata.operators.shape import project, union_all

BUCKET_SECONDS = 30 * DAY

# With a bounded lookahead, a bucket spans at least this many lookahead periods to limit event replication.
LOOKAHEADS_PER_BUCKET = 3

# Grid cell widths for `join_nearest_interval`, in seconds. Each is at most 60 times the previous one.
GRID_WIDTHS = (1, MINUTE, HOUR, 2 * DAY, 60 * DAY)


def _to_epoch_seconds(rows: DataFrame, time: str) -> Column:
    return (
        ntz_to_epoch_seconds(time)
        if isinstance(rows.schema[time].dataType, TimestampNTZType)
        else F.unix_seconds(time)
    )


def _timeline_join_keys(keys: Sequence[str], time: Column | str) -> Keys:
    """Return the keys for joining timeline results back to the input rows."""
    return {**{key: key for key in keys}, "_at": time}


def with_next_event_times(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    event_types: Mapping[str, Column],
    inclusive: bool = False,
    within: timedelta | None = None,
) -> DataFrame:
    """Add the time of the next event of each type for the row's key, using a forward as-of join.

    `event_types` maps each output column to its event filter. An event at the row's own timestamp matches only if
    `inclusive`, and events more than `within` later are ignored. With no `keys`, every event is a candidate.
    """
    event_times_df = project(
        events,
        *keys,
        _at=event_time,
        **{
            name: F.when(condition, F.col(event_time))
            for name, condition in event_types.items()
        },
    )
    marks = union_all(
        event_times_df, project(rows, *keys, _at=row_time, _asked=F.lit(True))
    ).dropna(subset=[*keys, "_at"])
    if within is None:
        timeline = _build_timeline_with_carryover(marks, keys, list(event_types))
    else:
        lookahead = int(within.total_seconds())
        timeline = _earliest_events_per_bucket(
            _assign_lookahead_buckets(
                marks, _to_epoch_seconds(marks, "_at"), lookahead, BUCKET_SECONDS
            ),
            [*keys, "_at"],
            event_types,
        )

    lookahead_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(F.desc_nulls_first("_at"))
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    matches_df = timeline.withColumns(
        {name: F.min(name).over(lookahead_window) for name in event_types}
    )
    if within is not None:
        cutoff = _to_epoch_seconds(matches_df, "_at") + int(within.total_seconds())
        matches_df = matches_df.withColumns(
            {
                name: F.when(_to_epoch_seconds(matches_df, name) <= cutoff, F.col(name))
                for name in event_types
            }
        )
    matches_df = (
        matches_df.filter("_asked")
        .dropna(how="all", subset=list(event_types))
        .select(*keys, "_at", *event_types)
    )
    return salted_lookup_join(rows, matches_df, _timeline_join_keys(keys, row_time))


def _earliest_events_per_bucket(
    marks: DataFrame, keys: Sequence[str], event_types: Iterable[str]
) -> DataFrame:
    min_exprs = (F.min(name).alias(name) for name in event_types)
    return marks.groupBy(*keys, "_bucket").agg(
        F.max("_asked").alias("_asked"), *min_exprs
    )


def _assign_lookahead_buckets(
    marks: DataFrame, epoch_time: Column, lookahead: int, min_width: int
) -> DataFrame:
    """Add `_bucket`, replicating events within `lookahead` of a bucket's start into the previous bucket."""
    width = max(min_width, LOOKAHEADS_PER_BUCKET * lookahead)
    lower_bound = F.nvl2("_asked", epoch_time, epoch_time - lookahead)
    return marks.withColumn(
        "_bucket",
        F.explode(
            F.sequence(F.floor(lower_bound / width), F.floor(epoch_time / width))
        ),
    )


def _build_timeline_with_carryover(
    marks: DataFrame, keys: Sequence[str], event_types: list[str]
) -> DataFrame:
    """Build a timeline that carries the earliest events of later buckets into a bucket as one null-timestamp row.

    The carryover window has one row per bucket, so its size is bounded by the date range.
    """
    marks = marks.withColumn(
        "_bucket", F.floor(_to_epoch_seconds(marks, "_at") / BUCKET_SECONDS)
    )
    carryover_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_bucket"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        _earliest_events_per_bucket(marks, keys, event_types)
        .withColumns({name: F.min(name).over(carryover_window) for name in event_types})
        .filter("_asked")
        .drop("_asked")
        .dropna(how="all", subset=event_types)
    )
    return union_all(
        _earliest_events_per_bucket(marks, [*keys, "_at"], event_types), carryover_df
    )


def events_in_next_hours(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    label: str,
    hours: int,
) -> DataFrame:
    """Return the rows followed by an event with the same key at most `hours` hour boundaries later.

    Adds `event_count`, `first_event_time` and `first_event_label` (the minimum label at that time).
    """
    marks = union_all(
        project(events, *keys, _at=event_time, _label=label, _events=F.lit(1)),
        project(rows, *keys, _at=row_time, _asked=F.lit(True)),
    ).dropna(subset=[*keys, "_at"])
    epoch_hour = F.floor(_to_epoch_seconds(marks, "_at") / HOUR)
    timeline = (
        _assign_lookahead_buckets(marks, epoch_hour, hours, BUCKET_SECONDS // HOUR)
        .groupBy(*keys, "_bucket", "_at")
        .agg(
            F.sum("_events").alias("_events"),
            F.min("_label").alias("_label"),
            F.max("_asked").alias("_asked"),
        )
        .withColumn("_hour", epoch_hour)
    )

    # Subtracting two cumulative sums is linear, whereas a sliding frame is re-aggregated for every row.
    bucket_window = Window.partitionBy(*keys, "_bucket")
    lookahead_window = bucket_window.orderBy(
        F.desc("_hour"), F.desc("_at")
    ).rowsBetween(Window.unboundedPreceding, -1)
    after_cutoff_window = bucket_window.orderBy(F.desc("_hour")).rangeBetween(
        Window.unboundedPreceding, -hours - 1
    )
    counts_df = timeline.withColumns(
        {
            "event_count": F.sum("_events").over(lookahead_window)
            - or_default(F.sum("_events").over(after_cutoff_window), 0),
            "_first": F.min(
                F.when(F.isnotnull("_events"), F.struct("_at", "_label"))
            ).over(lookahead_window),
        }
    ).filter("_asked AND event_count > 0")
    matches_df = project(
        counts_df,
        *keys,
        "_at",
        "event_count",
        first_event_time="_first._at",
        first_event_label="_first._label",
    )
    return salted_lookup_join(
        rows, matches_df, _timeline_join_keys(keys, row_time), "inner"
    )


def merge_overlapping_intervals(
    rows: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    counts: Mapping[str, Column],
) -> DataFrame:
    """Merge each key's directly or transitively overlapping intervals, returning their `start` and `end`.

    Both bounds are inclusive. An interval whose end is null or before its start covers only its start. `counts` maps
    each additional output column to the condition for the rows it counts.
    """
    bucket = F.floor(_to_epoch_seconds(rows, start) / BUCKET_SECONDS).alias("_bucket")
    count_exprs = (
        F.count_if(condition).alias(name) for name, condition in counts.items()
    )
    grouped = rows.dropna(subset=[*keys, start]).groupBy(*keys, bucket, start)
    timeline = grouped.agg(F.max(F.greatest(start, end)).alias(end), *count_exprs)

    is_new_interval = F.isnull("_earlier") | (F.col(start) > F.col("_earlier"))
    flagged_df = _with_preceding_max(timeline, keys, start, end).withColumn(
        "_opened", F.when(is_new_interval, F.col(start))
    )
    intervals_df = _with_preceding_max(flagged_df, keys, start, "_opened").withColumn(
        start, F.coalesce("_opened", "_earlier")
    )
    return intervals_df.groupBy(*keys, start).agg(
        F.max(end).alias(end), *(F.sum(name).alias(name) for name in counts)
    )


def _with_preceding_max(
    timeline: DataFrame, keys: Sequence[str], time: str, column: str
) -> DataFrame:
    """Set `_earlier` to the maximum `column` of the key's preceding rows, carrying over only one value per bucket."""
    bucket_keys = [*keys, "_bucket"]
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_max_df = timeline.groupBy(*bucket_keys).agg(F.max(column).alias(column))
    carryover_df = project(
        bucket_max_df,
        *bucket_keys,
        _carried=F.max(column).over(
            preceding_window.partitionBy(*keys).orderBy("_bucket")
        ),
    )
    max_in_bucket = F.max(column).over(
        preceding_window.partitionBy(*bucket_keys).orderBy(time)
    )
    return (
        timeline.join(carryover_df, bucket_keys)
        .withColumn("_earlier", F.greatest("_carried", max_in_bucket))
        .drop("_carried")
    )


def join_nearest_interval(
    rows: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    row_time: str,
    start: str,
    end: str,
    label: str,
    padding: timedelta,
) -> DataFrame:
    """Add the `label` of the interval with the same key that contains the row's timestamp and starts nearest to it.

    Intervals are compared at second precision and extended by `padding` on both sides. A null end defaults to the
    start. Ties are broken by the minimum label. Intervals may overlap, last for years or end before they start.
    """
    padding_seconds = int(padding.total_seconds())
    query_times_df = project(
        rows, *keys, _at=_to_epoch_seconds(rows, row_time), _asked=F.lit(True)
    ).dropna()
    intervals_df = intervals_df.dropna(subset=[*keys, label, start]).withColumn(
        end, F.coalesce(end, start)
    )
    bounds_df = project(
        intervals_df,
        *keys,
        label,
        _start=_to_epoch_seconds(intervals_df, start),
        _end=_to_epoch_seconds(intervals_df, end),
    )
    edges_df = _cell_edges(
        _split_intervals_at_start(
            _filter_candidate_intervals(
                bounds_df, query_times_df, keys, padding_seconds
            ),
            label,
            padding_seconds,
        ),
        keys,
    )

    # Each row probes its cell at every grid width twice: for intervals that have started and for upcoming ones.
    probes_df = query_times_df.withColumn("_width", F.explode(F.lit(list(GRID_WIDTHS))))
    probes_df = probes_df.withColumn("_sign", F.explode(F.lit([1, -1])))
    cell_keys = [*keys, "_sign", "_width", "_cell"]
    timeline = (
        union_all(
            edges_df,
            probes_df.withColumn("_cell", F.floor(F.col("_at") / F.col("_width"))),
        )
        .groupBy(*cell_keys, "_at")
        .agg(
            F.min("_from").alias("_from"),
            F.min("_until").alias("_until"),
            F.max("_asked").alias("_asked"),
        )
    )
    running_window = Window.partitionBy(*cell_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    best_match = F.least(
        F.min("_from").over(running_window.orderBy("_at")),
        F.min("_until").over(running_window.orderBy(F.desc("_at"))),
    )
    distance = F.col("_best.signed_start") - F.col("_sign") * F.col("_at")
    matches_df = (
        timeline.withColumn("_best", best_match)
        .filter("_asked AND _best IS NOT NULL")
        .groupBy(*keys, "_at")
        .agg(F.min(F.struct(distance, f"_best.{label}"))[label].alias(label))
    )
    return lookup_join(
        rows, matches_df, _timeline_join_keys(keys, _to_epoch_seconds(rows, row_time))
    )


def _filter_candidate_intervals(
    intervals_df: DataFrame, asked: DataFrame, keys: Sequence[str], padding: int
) -> DataFrame:
    """Keep intervals overlapping a coarsest-grid cell probed for their key, and list those cells in `_asked_cells`."""

    def to_cell_index(seconds: Column) -> Column:
        return F.floor(seconds / GRID_WIDTHS[-1])

    # The size of each collected set is bounded by the date range.
    cells_df = asked.groupBy(*keys).agg(
        F.collect_set(to_cell_index(F.col("_at"))).alias("_asked_cells")
    )
    first_cell = to_cell_index(F.col("_start") - padding)
    last_cell = to_cell_index(F.col("_end") + padding)
    overlapping_cells = F.filter(
        "_asked_cells", lambda x: x.between(first_cell, last_cell)
    )
    candidates_df = salted_lookup_join(
        intervals_df, cells_df, keys, "inner", spread_by=["_start"]
    )
    return candidates_df.withColumn("_asked_cells", overlapping_cells).filter(
        F.size("_asked_cells") > 0
    )


def _split_intervals_at_start(
    intervals_df: DataFrame, label: str, padding: int
) -> DataFrame:
    """Split each padded interval at its original start and add a sort key to both halves.

    Among upcoming intervals the earliest start is nearest; among started intervals it is the latest. The start is
    signed accordingly, so the minimum `_rank` among halves of the same sign is the best match at any query time.
    """
    start = F.col("_start")
    padded_end = F.col("_end") + padding

    def build_half(sign: int, low: Column, high: Column) -> Column:
        rank = F.struct((start * sign).alias("signed_start"), label)
        return F.struct(
            F.lit(sign).alias("_sign"),
            low.alias("_low"),
            high.alias("_high"),
            rank.alias("_rank"),
        )

    halves = F.array(
        build_half(1, start - padding, F.least(start, padded_end)),
        build_half(-1, start, padded_end),
    )
    return intervals_df.select("*", F.inline(halves)).filter("_low <= _high")


def _cell_edges(halves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each interval into cells of the coarsest grid whose cell width does not exceed the interval's length.

    The interval then reaches a boundary of every cell it overlaps, so within a cell it applies either `_from` or
    `_until` a given second. A running minimum in each direction finds the best interval at every second. On the coarsest
    grid only cells probed for the key are emitted, so a stay that is open until the year 9999 produces few rows.
    """
    low, high, width, cell = map(F.col, ("_low", "_high", "_width", "_cell"))
    length = high - low + 1
    cells_df = halves.withColumn(
        "_width", F.greatest(*(F.when(length >= size, size) for size in GRID_WIDTHS))
    )
    first_cell = F.floor(low / width)
    last_cell = F.floor(high / width)
    probed_cells = F.filter("_asked_cells", lambda x: x.between(first_cell, last_cell))
    overlapping_cells = F.when(width == GRID_WIDTHS[-1], probed_cells).otherwise(
        F.sequence(first_cell, last_cell)
    )
    cells_df = cells_df.withColumn("_cell", F.explode(overlapping_cells))
    covers_cell_end = high >= (cell + 1) * width - 1
    return project(
        cells_df,
        *keys,
        "_sign",
        "_width",
        "_cell",
        _at=F.when(covers_cell_end, F.greatest(low, cell * width)).otherwise(high),
        _from=F.when(covers_cell_end, F.col("_rank")),
        _until=F.when(~covers_cell_end, F.col("_rank")),
    )
