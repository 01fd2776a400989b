"""Derive per-id history from a series of full snapshots.

Each distinct `snapshot_ts` is one snapshot. Rows with the same id within a snapshot are duplicates and count once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    getbit,
    inline,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
)

from loadbay.functions.times import utc_literal
from loadbay.operators.cleaning import clean_categories
from loadbay.operators.merge import merge_snapshot
from loadbay.operators.ordering import running_total
from loadbay.operators.scaling import materialize_lookup
from loadbay.schemas import TRANSACTION_KEY, TRANSACTION_VALUES

# Covers more than ten years of hourly snapshots while staying under 2 MB.
MAX_LISTED_SNAPSHOTS = 100_000

_BITMAP_WIDTH = 64


@dataclass(frozen=True)
class SnapshotTimeline:
    """Lookup from snapshot timestamp to `snapshot_no`, a consecutive sequence number starting at 1."""

    times: DataFrame
    length: int
    first: datetime | None
    last: datetime | None

    @classmethod
    def of(
        cls, snapshots: DataFrame, max_driver_rows: int = MAX_LISTED_SNAPSHOTS
    ) -> SnapshotTimeline:
        """Build a timeline from the distinct `snapshot_ts` values.

        Up to `max_driver_rows` timestamps are numbered on the driver. Longer timelines are numbered on the cluster.
        """
        distinct_df = snapshots.select("snapshot_ts").distinct()
        timestamps = sorted(
            row.snapshot_ts for row in distinct_df.take(max_driver_rows + 1)
        )
        if len(timestamps) <= max_driver_rows:
            numbers = pa.array(range(1, len(timestamps) + 1), pa.int64())
            table = pa.table(
                {
                    "snapshot_ts": pa.array(timestamps, pa.timestamp("us")),
                    "snapshot_no": numbers,
                }
            )
            times_df = snapshots.sparkSession.createDataFrame(
                table, "snapshot_ts timestamp_ntz, snapshot_no long"
            )
            return cls(
                broadcast(times_df),
                len(timestamps),
                min(timestamps, default=None),
                max(timestamps, default=None),
            )

        numbered_df = running_total(distinct_df, ["snapshot_ts"], lit(1), "snapshot_no")
        lookup = materialize_lookup(
            numbered_df, first=F.min("snapshot_ts"), last=F.max("snapshot_ts")
        )
        return cls(
            lookup.for_join,
            lookup.n_rows,
            lookup.measures["first"],
            lookup.measures["last"],
        )

    def with_number(self, df: DataFrame, time_col: str = "snapshot_ts") -> DataFrame:
        """Add the `snapshot_no` for `time_col`, dropping rows whose timestamp is not in the timeline."""
        return df.join(self.times.withColumnRenamed("snapshot_ts", time_col), time_col)

    def with_time(
        self, df: DataFrame, snapshot_no: Column, output_col: str
    ) -> DataFrame:
        """Add the timestamp for `snapshot_no`, or null if it is past the end of the timeline."""
        times_df = self.times.toDF(output_col, "wanted_no")
        return df.join(times_df, snapshot_no == col("wanted_no"), "left").drop(
            "wanted_no"
        )

    def with_next_time(
        self, df: DataFrame, time_col: str, output_col: str
    ) -> DataFrame:
        """Add the timestamp of the snapshot after the one at `time_col`, or null if there is none."""
        numbered_df = df.join(self.times.toDF(time_col, "own_no"), time_col, "left")
        return self.with_time(numbered_df, col("own_no") + 1, output_col).drop("own_no")


def interval_window() -> WindowSpec:
    """Return a window over each id's intervals, oldest first. Intervals of the same id never overlap."""
    return Window.partitionBy("id").orderBy("first_no")


def is_adjacent_to_previous() -> Column:
    """Check whether the id is also present in the snapshot immediately before this interval."""
    return lag("last_no").over(interval_window()).eqNullSafe(col("first_no") - 1)


def is_adjacent_to_next() -> Column:
    """Check whether the id is also present in the snapshot immediately after this interval."""
    return lead("first_no").over(interval_window()).eqNullSafe(col("last_no") + 1)


def find_intervals(
    snapshots: DataFrame, timeline: SnapshotTimeline, columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per interval: a maximal run of consecutive snapshots containing an id with unchanged `columns`.

    An interval covers snapshots `first_no` through `last_no`. `started_at` is the timestamp of its first snapshot,
    and `ended_at` is the timestamp of the snapshot after its last, or null if there is none.

    Most rows are unchanged from the previous snapshot, so sorting them is avoided. A hash aggregate encodes each row
    as one bit, which also deduplicates before the shuffle, and the intervals are extracted from the bitmaps.
    """
    offset = col("snapshot_no") - 1
    bit_index = offset % _BITMAP_WIDTH
    bitmaps_df = (
        timeline.with_number(snapshots)
        .groupBy("id", *columns, (offset - bit_index + 1).alias("base_no"))
        .agg(
            bit_or(
                call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))
            ).alias("held")
        )
    )

    def find_boundaries(neighbour_mask: Column) -> Column:
        edge_mask = col("held").bitwiseAND(bitwise_not(neighbour_mask))
        indices = sequence(lit(0), lit(max(min(timeline.length, _BITMAP_WIDTH) - 1, 0)))
        return transform(
            F.filter(indices, lambda i: getbit(edge_mask, i) == 1),
            lambda i: col("base_no") + i,
        )

    bounds = arrays_zip(
        find_boundaries(shiftleft("held", 1)).alias("first_no"),
        find_boundaries(shiftrightunsigned("held", 1)).alias("last_no"),
    )
    intervals_df = bitmaps_df.select("id", *columns, inline(bounds))
    if timeline.length > _BITMAP_WIDTH:
        intervals_df = _merge_intervals_across_bitmaps(intervals_df, columns)
    with_start_df = timeline.with_time(intervals_df, col("first_no"), "started_at")
    return timeline.with_time(with_start_df, col("last_no") + 1, "ended_at")


def _merge_intervals_across_bitmaps(
    intervals_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    extends_previous = is_adjacent_to_previous()
    for name in columns:
        extends_previous &= lag(name).over(interval_window()).eqNullSafe(col(name))
    return (
        intervals_df.withColumn("starts", ~extends_previous)
        .withColumn("spell_no", count_if("starts").over(interval_window()))
        .groupBy("id", "spell_no", *columns)
        .agg(F.min("first_no").alias("first_no"), F.max("last_no").alias("last_no"))
        .drop("spell_no")
    )


def replay_snapshots(
    warehouse_df: DataFrame, snapshots: DataFrame, timeline: SnapshotTimeline
) -> DataFrame:
    """Return the warehouse state after applying the timeline's raw snapshots in order, using a single merge.

    The result for an id depends only on the first and last snapshots that contain it, so a backlog of any length
    rewrites the warehouse only once.
    """
    seen_at = col("snapshot_ts")
    observations_df = timeline.with_number(snapshots).withColumns(
        {"first_seen": seen_at, "last_seen": seen_at}
    )
    latest_df = get_latest_per_id(
        aggregate_versions(observations_df, TRANSACTION_VALUES)
    )
    lifetimes_df = timeline.with_next_time(latest_df, "last_seen", "deleted_at")
    updates_df = lifetimes_df.withColumnsRenamed(
        {"first_seen": "created_at", "last_seen": "updated_at"}
    )
    return merge_snapshot(
        warehouse_df,
        clean_categories(updates_df),
        TRANSACTION_KEY,
        absent_since=timeline.first,
    )


def aggregate_versions(
    observations_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Compute `first_seen` and `last_seen` for each distinct combination of id and `value_cols`.

    Most rows are unchanged from the previous snapshot. Deduplicating them with a hash aggregate leaves few rows for
    `get_latest_per_id` to sort.
    """
    return observations_df.groupBy("id", *value_cols).agg(*_seen_range_aggregates())


def get_latest_per_id(versions_df: DataFrame, *min_cols: str) -> DataFrame:
    """Return each id's latest values, its overall `first_seen` and `last_seen`, and the minimums of `min_cols`."""
    value_cols = [
        name
        for name in versions_df.columns
        if name not in ("id", "first_seen", "last_seen", *min_cols)
    ]
    latest = max_by(
        struct(*value_cols), coalesce("last_seen", utc_literal(datetime.min))
    ).alias("newest")
    agg_df = versions_df.groupBy("id").agg(
        latest,
        *_seen_range_aggregates(),
        *[F.min(name).alias(name) for name in min_cols],
    )
    return agg_df.select("*", "newest.*").drop("newest")


def _seen_range_aggregates() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
