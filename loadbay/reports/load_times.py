"""Views of the real measurements, the readings, that the daily mean hides.

`readings` is the result of `explode_readings`. All load times are in minutes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    shiftleft,
    stack,
    try_divide,
    when,
)

from loadbay.functions.numbers import ms_to_minutes
from loadbay.functions.times import LOCAL_ZONE, local_date, local_hour, seconds_between
from loadbay.operators.copies import (
    count_copies,
    first_loaded_at,
    last_copy_id,
    mean_of_copies,
    n_copies,
)
from loadbay.operators.quantiles import exact_quantiles
from loadbay.schemas import DAY_KEY

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
REPORTING_ZONES = ("UTC", "Asia/Jakarta", "Asia/Makassar", "Asia/Jayapura")
MONTHLY_CYCLE_HOURS = 31 * 24


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """One value per metric and instant, the last one landed, with how many readings and values there were."""
    # As one number rather than a struct, the position is aggregated by hashing instead of by sorting every reading.
    in_document = shiftleft(col("series_no").cast("long"), 30) + col("point_no")
    position = last_copy_id(readings).cast("decimal(19,0)") * (1 << 60) + in_document
    per_value = readings.groupBy("id", "observed_at", "value_ms").agg(
        count_copies(readings).alias("n_readings"), F.max(position).alias("position")
    )
    return per_value.groupBy("id", "observed_at").agg(
        max_by("value_ms", "position").alias("value_ms"),
        F.sum("n_readings").alias("n_readings"),
        count("*").alias("n_values"),
    )


def daily_means_by_zone(
    readings: DataFrame, zones: Sequence[str] = REPORTING_ZONES
) -> DataFrame:
    """The mean load time per metric and calendar day of each of several time zones, from one pass."""
    days = [
        column
        for zone in zones
        for column in (lit(zone), local_date("observed_at", zone))
    ]
    mean = ms_to_minutes(mean_of_copies(readings, col("value_ms")))
    return (
        readings.select(
            "*", stack(lit(len(zones)), *days).alias("time_zone", "runtime_date")
        )
        .groupBy("time_zone", *DAY_KEY)
        .agg(count_copies(readings).alias("n_readings"), mean.alias("load_time"))
    )


def daily_percentiles(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Exact percentiles and the maximum of the load time per metric and local day."""
    values = readings.withColumns(
        {
            "runtime_date": local_date("observed_at", zone),
            "minutes": ms_to_minutes(col("value_ms")),
        }
    )
    others = {"n_readings": F.sum("weight"), "max_load_time": F.max("minutes")}
    figures = exact_quantiles(
        values, DAY_KEY, "minutes", PERCENTILES, others, weight=n_copies(readings)
    )
    return figures.select(*DAY_KEY, "n_readings", *PERCENTILES, "max_load_time")


def hour_profile(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Each metric's mean load time per local hour of the day, and how that compares with its overall mean."""
    hours = readings.groupBy(
        "id", local_hour("observed_at", zone).alias("local_hour")
    ).agg(
        count_copies(readings).alias("n_readings"),
        F.sum(col("value_ms") * n_copies(readings)).alias("total_ms"),
    )
    all_hours = Window.partitionBy("id")
    mean = col("total_ms") / col("n_readings")
    overall_mean = F.sum("total_ms").over(all_hours) / F.sum("n_readings").over(
        all_hours
    )
    figures = {
        "load_time": ms_to_minutes(mean),
        "relative_load": try_divide(mean, overall_mean),
    }
    return hours.withColumns(figures).drop("total_ms")


def lateness_profile(
    readings: DataFrame, late_after_hours: float = MONTHLY_CYCLE_HOURS
) -> DataFrame:
    """Per metric, how many hours pass between an instant and the first landing of a reading for it."""
    lags = (
        readings.withColumn("loaded_at", first_loaded_at(readings))
        .dropna(subset="loaded_at")
        .groupBy("id", "observed_at")
        .agg(
            (seconds_between(col("observed_at"), F.min("loaded_at")) / 3600).alias(
                "lag"
            )
        )
    )
    others = {
        "n_instants": F.sum("weight"),
        "max_lag_hours": F.max("lag"),
        "n_late": F.sum(
            when(col("lag") > late_after_hours, col("weight")).otherwise(0)
        ),
    }
    figures = exact_quantiles(lags, ["id"], "lag", {"median_lag_hours": 0.5}, others)
    return figures.select(
        "id", "n_instants", "median_lag_hours", "max_lag_hours", "n_late"
    )
