"""Transaction history reports built from successive snapshots, since the warehouse only keeps the latest state."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lead,
    lit,
    row_number,
    stack,
    struct,
    try_divide,
    when,
)

from loadbay.functions.categories import DELIVERED, FINAL_STATUSES
from loadbay.functions.times import utc_literal, seconds_between
from loadbay.operators.cleaning import filter_active_rows, clean_categories
from loadbay.operators.ordering import running_total
from loadbay.operators.quantiles import exact_quantiles, weighted_mean
from loadbay.operators.snapshots import (
    SnapshotTimeline,
    find_intervals,
    is_adjacent_to_previous,
    is_adjacent_to_next,
    interval_window,
)
from loadbay.schemas import ROUTE_COLUMNS, TRANSACTION_VALUES


def build_version_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid from its first snapshot until the first one without it."""
    return find_intervals(
        clean_categories(snapshots), SnapshotTimeline.of(snapshots), TRANSACTION_VALUES
    ).select(
        "id",
        row_number().over(interval_window()).alias("version_no"),
        *TRANSACTION_VALUES,
        col("started_at").alias("valid_from"),
        col("ended_at").alias("valid_to"),
    )


def build_change_feed(snapshots: DataFrame) -> DataFrame:
    """Return the inserts, updates, deletes and revivals between consecutive snapshots, comparing cleaned values."""
    timeline = SnapshotTimeline.of(snapshots)
    changes = _intervals_to_changes(
        find_intervals(clean_categories(snapshots), timeline, TRANSACTION_VALUES)
    )
    after_baseline = changes.filter(col("snapshot_ts") > utc_literal(timeline.first))
    return after_baseline.select(
        "id", "snapshot_ts", "change_type", *TRANSACTION_VALUES
    )


def _intervals_to_changes(intervals: DataFrame) -> DataFrame:
    """Emit a change event at the start of each interval, and a delete at its end unless the next one is adjacent."""
    is_first = row_number().over(interval_window()) == 1
    boundaries = intervals.withColumns(
        {
            "opening": when(is_first, "insert")
            .when(is_adjacent_to_previous(), "update")
            .otherwise("revive"),
            "left_at": when(~is_adjacent_to_next(), col("ended_at")),
        }
    )
    events = stack(lit(2), "started_at", "opening", "left_at", lit("delete")).alias(
        "snapshot_ts", "change_type"
    )
    return boundaries.select("*", events).filter(col("snapshot_ts").isNotNull())


def find_absence_intervals(snapshots: DataFrame) -> DataFrame:
    """Return each interval in which an id was missing from the source, with the number of snapshots missed."""
    timeline = SnapshotTimeline.of(snapshots)
    next_first_no = coalesce(
        lead("first_no").over(interval_window()), lit(timeline.length + 1)
    )
    absences = find_intervals(snapshots, timeline).select(
        "id",
        col("ended_at").alias("gone_at"),
        lead("started_at").over(interval_window()).alias("back_at"),
        (next_first_no - col("last_no") - 1).cast("int").alias("missed_snapshots"),
    )
    return absences.filter(col("gone_at").isNotNull())


def build_sync_run_log(
    runs: DataFrame, snapshots: DataFrame, warehouse: DataFrame
) -> DataFrame:
    """Count the ids that each sync run extracts, inserts, updates, revives, deletes and leaves active."""
    run_times = runs.select(col("run_ts").alias("snapshot_ts"))
    timeline = SnapshotTimeline.of(
        snapshots.select("snapshot_ts").distinct().join(run_times, "snapshot_ts")
    )
    # Model the warehouse as two snapshots before the first run: its deleted ids (-1), then its active ids (0).
    is_active = col("deleted_at").isNull()
    baseline_snapshot_no = when(is_active, 0).otherwise(-1)
    baseline_intervals = warehouse.select(
        "id",
        baseline_snapshot_no.alias("first_no"),
        baseline_snapshot_no.alias("last_no"),
        utc_literal(None).alias("started_at"),
        when(is_active, utc_literal(timeline.first)).alias("ended_at"),
    )
    change_types = {"inserted": "insert", "revived": "revive", "deleted": "delete"}
    run_counts = (
        _intervals_to_changes(
            find_intervals(snapshots, timeline).unionByName(baseline_intervals)
        )
        .groupBy("snapshot_ts")
        .agg(
            *[
                count_if(col("change_type") == value).alias(name)
                for name, value in change_types.items()
            ]
        )
    )
    log = (
        run_times.join(run_counts, "snapshot_ts", "left")
        .fillna(0)
        .join(timeline.times, "snapshot_ts", "left")
    )

    added = col("inserted") + col("revived")
    active_after = col("growth") + filter_active_rows(warehouse).count()
    extracted = when(col("snapshot_no").isNotNull(), active_after).otherwise(0)
    return running_total(log, ["snapshot_ts"], added - col("deleted"), "growth").select(
        col("snapshot_ts").alias("run_ts"),
        extracted.alias("extracted"),
        "inserted",
        (extracted - added).alias("updated"),
        "revived",
        "deleted",
        active_after.alias("active_after"),
    )


def count_status_transitions(snapshots: DataFrame) -> DataFrame:
    """Count status transitions between consecutive snapshots, including self-transitions."""
    intervals = _find_status_intervals(snapshots).withColumn(
        "next_status",
        when(is_adjacent_to_next(), lead("last_status").over(interval_window())),
    )
    stacked_counts = stack(
        lit(2),
        "last_status",
        col("last_no") - col("first_no"),
        "next_status",
        lit(1).cast("long"),
    )
    counts = (
        intervals.select(
            col("last_status").alias("from_status"),
            stacked_counts.alias("to_status", "n_steps"),
        )
        .filter(col("to_status").isNotNull() & (col("n_steps") > 0))
        .groupBy("from_status", "to_status")
        .agg(F.sum("n_steps").alias("n_steps"))
    )
    totals = counts.groupBy("from_status").agg(F.sum("n_steps").alias("all_steps"))
    return counts.join(totals, "from_status").select(
        *counts.columns, try_divide("n_steps", "all_steps").alias("share")
    )


def status_dwell_times(snapshots: DataFrame) -> DataFrame:
    """Summarize the minutes spent in each status, using only intervals with an observed start and end."""
    intervals = _find_status_intervals(snapshots).withColumn(
        "is_whole", is_adjacent_to_previous() & is_adjacent_to_next()
    )
    durations = intervals.filter("is_whole").withColumn(
        "minutes", _duration_seconds("started_at", "ended_at") / 60
    )
    extra_aggs = {
        "n_stays": F.sum("weight"),
        "mean_minutes": weighted_mean("minutes"),
        "max_minutes": F.max("minutes"),
    }
    stats = exact_quantiles(
        durations, ["last_status"], "minutes", {"median_minutes": 0.5}, extra_aggs
    )
    return stats.select(
        "last_status", "n_stays", "mean_minutes", "median_minutes", "max_minutes"
    )


def find_stalled_transactions(
    snapshots: DataFrame, threshold: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Return open transactions in the latest snapshot whose status has not changed for at least `threshold`."""
    timeline = SnapshotTimeline.of(snapshots)
    latest_ts = utc_literal(timeline.last)
    open_rows = clean_categories(snapshots).filter(
        ~col("last_status").isin(FINAL_STATUSES)
    )
    stalled = find_intervals(open_rows, timeline, ["last_status"]).filter(
        col("ended_at").isNull() & (col("started_at") <= latest_ts - lit(threshold))
    )
    customers = (
        open_rows.filter(col("snapshot_ts") == latest_ts)
        .select("id", "customer_id")
        .dropDuplicates(["id"])
    )
    return stalled.join(customers, "id").select(
        "id", "customer_id", "last_status", col("started_at").alias("unchanged_since")
    )


def route_delivery_times(snapshots: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Summarize hours to delivery per route, measured from `created_at` or, if missing, the id's first snapshot.

    Transactions that were already delivered in their first snapshot are excluded.
    """
    delivery = when(
        col("last_status") == DELIVERED, struct("snapshot_ts", *ROUTE_COLUMNS)
    )
    observed_deliveries = (
        clean_categories(snapshots)
        .groupBy("id")
        .agg(
            F.min("snapshot_ts").alias("first_seen"), F.min(delivery).alias("delivery")
        )
        .select("id", "first_seen", "delivery.*")
        .filter(col("snapshot_ts") > col("first_seen"))
    )
    durations = (
        observed_deliveries.join(warehouse.select("id", "created_at"), "id", "left")
        .withColumn("start", coalesce("created_at", "first_seen"))
        .withColumn("hours", _duration_seconds("start", "snapshot_ts") / 3600)
        .filter(col("hours") >= 0)
    )
    extra_aggs = {"n_delivered": F.sum("weight"), "mean_hours": weighted_mean("hours")}
    stats = exact_quantiles(
        durations, ROUTE_COLUMNS, "hours", {"median_hours": 0.5}, extra_aggs
    )
    return stats.select(*ROUTE_COLUMNS, "n_delivered", "mean_hours", "median_hours")


def _find_status_intervals(snapshots: DataFrame) -> DataFrame:
    return find_intervals(
        clean_categories(snapshots), SnapshotTimeline.of(snapshots), ["last_status"]
    )


def _duration_seconds(start: str, end: str) -> Column:
    return seconds_between(col(start), col(end))
