"""Cluster metrics that slow down at the same time of day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    floor,
    get,
    lit,
    when,
)

from loadbay.functions.times import LOCAL_ZONE, local_hour
from loadbay.operators.copies import mean_of_copies
from loadbay.sources.stages import pin

PERIODS = ["night", "morning", "afternoon", "evening"]

_CONVERGENCE_THRESHOLD = 0.99
_TOLERANCE = 1e-12


def build_day_profiles(readings: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute each metric's mean per six-hour period of the local day, divided by its overall mean.

    Metrics without readings in all four periods are dropped.
    """
    period = floor(local_hour("observed_at", time_zone) / (24 // len(PERIODS)))
    value = col("value_ms")
    overall_mean = when(
        mean_of_copies(readings, value) > 0, mean_of_copies(readings, value)
    )
    relative_means = [
        (
            mean_of_copies(readings, when(col("period") == index, value)) / overall_mean
        ).alias(name)
        for index, name in enumerate(PERIODS)
    ]
    return (
        readings.withColumn("period", period)
        .groupBy("id")
        .agg(*relative_means)
        .dropna()
    )


def cluster_profiles(profiles: DataFrame, max_iterations: int = 1000) -> DataFrame:
    """Add a `cluster_no` from 0 to 3 using k-means, iterating until 99% of metrics are nearest to their own centroid.

    Clusters are initialised by each metric's slowest period. This makes the result deterministic and at least as
    compact as that baseline, neither of which the random initialisation of Spark's `KMeans` guarantees. Each iteration
    is one aggregation that returns a row per cluster. Raises `RuntimeError` if not converged after `max_iterations`.
    """
    staged = pin(profiles)
    profile = array(*PERIODS)
    cluster = (array_position(profile, array_max(profile)) - 1).cast("int")
    centroids, _ = _compute_centroids(staged.rows, cluster, lit(True))
    for _ in range(max_iterations):
        distances = array(
            *[_squared_distance(centroids.get(index)) for index in range(len(PERIODS))]
        )
        nearest = (array_position(distances, array_min(distances)) - 1).cast("int")
        is_stable = get(distances, cluster) <= array_min(distances) + _TOLERANCE
        centroids, n_stable = _compute_centroids(staged.rows, nearest, is_stable)
        if n_stable >= _CONVERGENCE_THRESHOLD * staged.n_rows:
            return staged.rows.withColumn("cluster_no", cluster)
        cluster = nearest
    raise RuntimeError(f"the clusters have not settled after {max_iterations} passes")


def _compute_centroids(
    profiles: DataFrame, cluster: Column, is_stable: Column
) -> tuple[dict[int, list[float]], int]:
    """Return the centroid of each non-empty cluster and the number of profiles with a stable assignment."""
    clusters = profiles.groupBy(cluster.alias("cluster_no")).agg(
        array(*map(avg, PERIODS)).alias("centre"),
        count_if(is_stable).alias("n_settled"),
    )
    rows = clusters.take(len(PERIODS))
    return {row.cluster_no: row.centre for row in rows}, sum(
        row.n_settled for row in rows
    )


def _squared_distance(centroid: list[float] | None) -> Column:
    if centroid is None:
        return lit(None).cast("double")
    return sum(
        (col(name) - coordinate) ** 2 for name, coordinate in zip(PERIODS, centroid)
    )
