"""Estimate each transaction's risk of deletion from the source, to help detect unexpected soft deletes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    row_number,
    try_divide,
    when,
)

from loadbay.operators.cleaning import clean_categories
from loadbay.operators.scaling import materialize_lookup
from loadbay.operators.snapshots import (
    SnapshotTimeline,
    find_intervals,
    is_adjacent_to_previous,
    is_adjacent_to_next,
    interval_window,
)
from loadbay.sources.stages import pin

# Smoothing strength: the number of observations at which a status's own rate has the same weight as the prior.
_PRIOR_OBSERVATIONS = 30
_FEATURES = ["last_status", "has_returned"]


def backtest_deletion_risk(snapshots: DataFrame) -> DataFrame:
    """Return the predicted deletion `risk` and actual outcome (`left_next`) for each ID in the second-latest snapshot.

    The risk is the deletion rate in earlier snapshots, grouped by status and by whether the transaction has reappeared
    after a deletion. Rates for rare status values are smoothed towards the rate across all statuses. The latest
    snapshot is held out and used only for `left_next`, so at least three snapshots are required.
    """
    timeline = SnapshotTimeline.of(snapshots)
    scored_no = timeline.length - 1
    has_returned = col("has_returned")
    intervals = pin(
        _label_status_intervals(snapshots, timeline, last_training_no=scored_no - 1),
        overall_rate=_deletion_rate(lit(True)),
        returned_rate=_deletion_rate(has_returned),
        steady_rate=_deletion_rate(~has_returned),
    )
    rate = {
        name: lit(value).cast("double") for name, value in intervals.measures.items()
    }
    prior = coalesce(
        when(has_returned, rate["returned_rate"]).otherwise(rate["steady_rate"]),
        rate["overall_rate"],
    )
    risk = (F.sum("n_departures") + prior * _PRIOR_OBSERVATIONS) / (
        F.sum("n_sightings") + _PRIOR_OBSERVATIONS
    )
    risk_lookup = materialize_lookup(
        intervals.rows.groupBy(_FEATURES).agg(risk.alias("risk"))
    ).for_join

    scored = intervals.rows.filter(
        lit(scored_no).between(col("first_no"), col("last_no")) & lit(scored_no >= 2)
    )
    is_deleted_next = (col("last_no") == scored_no) & col("ends_in_absence")
    return scored.join(risk_lookup, _FEATURES).select(
        "id", is_deleted_next.alias("left_next"), "risk"
    )


def _label_status_intervals(
    snapshots: DataFrame, timeline: SnapshotTimeline, last_training_no: int
) -> DataFrame:
    """Return status intervals with counts of observations up to `last_training_no` and the deletions that followed."""
    is_reappearance = (
        row_number().over(interval_window()) > 1
    ) & ~is_adjacent_to_previous()
    intervals = find_intervals(
        clean_categories(snapshots), timeline, ["last_status"]
    ).withColumns(
        {"is_return": is_reappearance, "ends_in_absence": ~is_adjacent_to_next()}
    )
    n_observations = least("last_no", lit(last_training_no)) - col("first_no") + 1
    return intervals.select(
        "id",
        "last_status",
        "first_no",
        "last_no",
        "ends_in_absence",
        bool_or("is_return").over(interval_window()).alias("has_returned"),
        greatest(n_observations, lit(0)).alias("n_sightings"),
        (col("ends_in_absence") & (col("last_no") <= last_training_no))
        .cast("int")
        .alias("n_departures"),
    )


def _deletion_rate(condition: Column) -> Column:
    return try_divide(
        F.sum(when(condition, col("n_departures"))),
        F.sum(when(condition, col("n_sightings"))),
    )
