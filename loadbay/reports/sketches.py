"""Approximate aggregations using fixed-size sketches, which merge across tasks and avoid shuffling every row."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    to_json,
    trunc,
)

from loadbay.functions.numbers import ms_to_minutes
from loadbay.functions.times import LOCAL_ZONE, local_date
from loadbay.operators.cleaning import clean_categories
from loadbay.operators.copies import explode_copies
from loadbay.reports.load_times import PERCENTILES
from loadbay.schemas import ROUTE_COLUMNS

# 2^13 registers give a standard error of about 1%, and exact counts at low cardinality.
_HLL_LOG_REGISTERS = 13
# Tracking this many routes bounds the error of every count by 0.03% of all rows.
_TRACKED_ROUTES = 10_000
_ROUTE_COUNT_ERROR = 0.0003
_SKETCH_SHARDS = 256
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def estimate_distinct_customers(snapshots: DataFrame) -> DataFrame:
    """Estimate distinct customers per origin and snapshot. Rows with a null `snapshot_ts` cover all snapshots."""
    sketches = (
        clean_categories(snapshots)
        .groupBy("pos_origin", "snapshot_ts")
        .agg(hll_sketch_agg("customer_id", _HLL_LOG_REGISTERS).alias("customers"))
    )
    return (
        sketches.withColumn("snapshot_ts", explode(array("snapshot_ts", lit(None))))
        .groupBy("pos_origin", "snapshot_ts")
        .agg(hll_sketch_estimate(hll_union_agg("customers")).alias("n_customers"))
    )


def estimate_busiest_routes(
    transactions: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find all routes with at least `min_share` of the rows and estimate their counts in a single pass.

    Each task emits one frequent-items sketch and these are merged in two stages, so the long tail is never shuffled.
    Routes below the threshold by less than the sketch's error may also be returned.
    """
    if min_share <= 2 * _ROUTE_COUNT_ERROR:
        raise ValueError(
            f"a share of {min_share} is too small to tell from the sketch's error"
        )
    max_routes = math.ceil(1 / (min_share - _ROUTE_COUNT_ERROR))
    routes = clean_categories(transactions).select(
        to_json(array(*ROUTE_COLUMNS)).alias("route"),
        (spark_partition_id() % _SKETCH_SHARDS).alias("shard"),
    )
    shard_sketches = routes.groupBy("shard").agg(
        expr(f"approx_top_k_accumulate(route, {_TRACKED_ROUTES})").alias("sketch"),
        count("*").alias("n_rows"),
    )
    # Group by a constant so that empty input, which has no sketch to combine, produces no rows.
    merged_sketch = shard_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {_TRACKED_ROUTES})").alias("sketch"),
        F.sum("n_rows").alias("n_rows"),
    )
    top_routes = merged_sketch.select(
        "n_rows", inline(expr(f"approx_top_k_estimate(sketch, {max_routes})"))
    )
    locations = from_json("item", "array<string>")
    return top_routes.filter(col("count") / col("n_rows") >= min_share).select(
        *[locations[i].alias(name) for i, name in enumerate(ROUTE_COLUMNS)],
        col("count").alias("n_transactions"),
    )


def estimate_monthly_percentiles(
    readings: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Estimate load time percentiles in minutes per metric and local month, with at most 0.1% rank error."""
    estimates = percentile_approx(
        "value_ms", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    month_start = trunc(local_date("observed_at", zone), "month").alias("month_start")
    return (
        explode_copies(readings)
        .groupBy("id", month_start)
        .agg(
            count("*").alias("n_readings"),
            *[
                ms_to_minutes(estimates[i]).alias(name)
                for i, name in enumerate(PERCENTILES)
            ],
        )
    )
