"""Aggregate points to one row per metric and day.

The rollup has two steps. `aggregate_point_totals` reduces points to sums and counts, mostly before the shuffle, so
even a skewed metric's shuffle cost depends on its days, not its points. `build_daily_rollup` turns totals into means.
Totals from different documents can be unioned and rolled up together, so a load decodes each document only once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from loadbay import schemas
from loadbay.functions.numbers import ms_to_minutes, nan_to_null
from loadbay.functions.times import LOCAL_ZONE, utc_literal, local_date
from loadbay.operators.cleaning import drop_null_keys
from loadbay.operators.copies import (
    count_copies,
    last_landing,
    mean_of_copies,
    n_copies,
)
from loadbay.operators.documents import explode_points
from loadbay.schemas import DAY_KEY

MESSAGE_SEPARATOR = "; "

HISTORY_TOTALS = schemas.schema_of(
    id=schemas.TEXT,
    runtime_date=schemas.DATE,
    message=schemas.TEXT,
    skipped_id=schemas.BIGINT,
    fault=schemas.TEXT,
    total=schemas.DOUBLE,
    n_values=schemas.BIGINT,
    first_seen=schemas.BIGINT,
    n_points=schemas.BIGINT,
    last_loaded_at=schemas.TIMESTAMP,
)


def load_time_minutes() -> Column:
    """Return a point's load time in minutes, treating missing or invalid values as 0."""
    return ms_to_minutes(coalesce("value_ms", lit(0.0)))


def mean_ignoring_nan(points_df: DataFrame, value_col: str) -> Column:
    """Return an aggregate expression for the mean of the non-NaN values, or NaN if there are none."""
    return coalesce(mean_of_copies(points_df, nan_to_null(value_col)), lit(math.nan))


def daily_mean(
    points_df: DataFrame, keys: Sequence[str] = DAY_KEY, value_col: str = "load_time"
) -> DataFrame:
    """Compute the mean of `value_col` per key, including zeros and duplicate points but ignoring NaN."""
    return points_df.groupBy(*keys).agg(
        mean_ignoring_nan(points_df, value_col).alias(value_col)
    )


def distinct_concat(
    points_df: DataFrame, keys: Sequence[str], text_col: str, order_by: Column | str
) -> DataFrame:
    """Concatenate the distinct values of `text_col` per key, in order of first occurrence."""
    first_seen_df = points_df.groupBy(*keys, text_col).agg(
        F.min(order_by).alias("first_seen")
    )
    return first_seen_df.groupBy(*keys).agg(_concat_in_order(text_col).alias(text_col))


def _concat_in_order(text_col: str) -> Column:
    """Concatenate distinct values by `first_seen`. Expects rows pre-aggregated by `text_col` to limit memory use."""
    sorted_values = sort_array(collect_list(struct("first_seen", text_col)))[text_col]
    return array_join(array_distinct(sorted_values), MESSAGE_SEPARATOR)


def aggregate_point_totals(
    df: DataFrame,
    order_by: Column | str,
    *extra_keys: Column | str,
    **extra_aggs: Column,
) -> DataFrame:
    """Sum and count `load_time` per metric, day and message, with the minimum `order_by` as `first_seen`."""
    value = nan_to_null("load_time")
    weight = n_copies(df)
    return df.groupBy(*DAY_KEY, "message", *extra_keys).agg(
        F.sum(value * weight).alias("total"),
        F.sum(when(value.isNotNull(), weight)).alias("n_values"),
        F.min(order_by).alias("first_seen"),
        *[column.alias(name) for name, column in extra_aggs.items()],
    )


def combine_totals(totals: DataFrame) -> DataFrame:
    """Aggregate the totals from multiple loads to one row per metric, day and message."""
    return totals.groupBy(*DAY_KEY, "message").agg(
        F.sum("total").alias("total"),
        F.sum("n_values").alias("n_values"),
        F.min("first_seen").alias("first_seen"),
    )


def build_daily_rollup(totals: DataFrame, /, **extra_aggs: Column) -> DataFrame:
    """Build daily table rows with the mean load time and distinct messages. Points with no metric id are dropped."""
    mean = coalesce(try_divide(F.sum("total"), F.sum("n_values")), lit(math.nan))
    return (
        drop_null_keys(totals, ["id"])
        .groupBy(*DAY_KEY)
        .agg(
            mean.alias("load_time"),
            _concat_in_order("message").alias("message"),
            *[column.alias(name) for name, column in extra_aggs.items()],
        )
    )


def compute_history_totals(
    documents_df: DataFrame, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Aggregate decoded raw documents into the totals that later runs need, using the `HISTORY_TOTALS` schema.

    Points without a timestamp keep a null `runtime_date`, because each run fills in its own date. A malformed document
    produces one row with its `skipped_id` and `fault`, and no points.
    """
    df = explode_points(documents_df, keep_all=True).withColumns(
        {
            "runtime_date": local_date("observed_at", timezone),
            "load_time": load_time_minutes(),
        }
    )
    skipped_id = when(col("fault").isNotNull(), col("raw_id")).alias("skipped_id")
    n_points = count_copies(df, col("series_no").isNotNull())
    last_loaded_at = F.max(last_landing(df))
    return aggregate_point_totals(
        df,
        "raw_id",
        skipped_id,
        "fault",
        n_points=n_points,
        last_loaded_at=last_loaded_at,
    )


def fill_missing_dates(
    totals: DataFrame, run_ts: datetime, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Fill null `runtime_date` values, from points without a timestamp, with the run's local date."""
    return totals.withColumn(
        "runtime_date",
        coalesce("runtime_date", local_date(utc_literal(run_ts), timezone)),
    )


def get_skipped_documents(totals: DataFrame) -> DataFrame:
    """Return the `raw_id` and `fault` of each malformed document recorded in the history totals."""
    return totals.filter(col("fault").isNotNull()).select(
        col("skipped_id").alias("raw_id"), "fault"
    )
