"""Trends and forecasts of daily load time. Metrics are fitted independently in a single pass."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    median,
    regr_slope,
    row_number,
    try_divide,
    unix_date,
    weekday,
    when,
)

from loadbay.reports.daily_metrics import filter_measured_days
from loadbay.schemas import DAY_KEY

HORIZON_DAYS = 14
MIN_HISTORY_DAYS = 28
_LEVEL_DAYS = 14


def fit_trends(daily: DataFrame) -> DataFrame:
    """Fit a least-squares line per metric. Return its `slope` in minutes per day and value on the last measured day."""
    day = unix_date("runtime_date")
    slope = regr_slope("load_time", day)
    return (
        filter_measured_days(daily)
        .groupBy("id")
        .agg(
            count("*").alias("n_days"),
            F.max("runtime_date").alias("last_date"),
            slope.alias("slope"),
            (avg("load_time") + slope * (F.max(day) - avg(day))).alias(
                "fitted_load_time"
            ),
        )
    )


def forecast_load(
    daily: DataFrame, start_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast load time from `start_date` for each metric with enough history, using only earlier rows.

    The forecast is the metric's recent level, multiplied by its weekend effect on weekends. Both use medians to be
    robust to isolated slow days, which are not predictive of the following weeks.
    """
    metric_window = Window.partitionBy("id")
    weekend_median = median(when(_is_weekend(), col("load_time"))).over(metric_window)
    weekday_median = median(when(~_is_weekend(), col("load_time"))).over(metric_window)
    history = filter_measured_days(daily).filter(col("runtime_date") < start_date)
    with_effect = history.withColumns(
        {
            "weekend_effect": coalesce(weekend_median / weekday_median, lit(1.0)),
            "age": row_number().over(metric_window.orderBy(desc("runtime_date"))),
        }
    )
    day_effect = when(_is_weekend(), col("weekend_effect")).otherwise(1.0)
    recent_level = when(col("age") <= _LEVEL_DAYS, try_divide("load_time", day_effect))
    return (
        with_effect.groupBy("id", "weekend_effect")
        .agg(median(recent_level).alias("level"), count("*").alias("n_days"))
        .filter(col("n_days") >= MIN_HISTORY_DAYS)
        .withColumn(
            "runtime_date",
            explode(
                lit([start_date + timedelta(days) for days in range(horizon_days)])
            ),
        )
        .select(*DAY_KEY, (col("level") * day_effect).alias("forecast"))
    )


def backtest_forecast(daily: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Hold out the latest `horizon_days`, forecast them, and join the forecasts to the actual load times."""
    measured = filter_measured_days(daily)
    end_date = measured.agg(F.max("runtime_date")).first()[0] or date.today()
    start_date = end_date - timedelta(horizon_days - 1)
    actuals = measured.filter(col("runtime_date") >= start_date).withColumnRenamed(
        "load_time", "actual_load_time"
    )
    forecasts = forecast_load(daily, start_date, horizon_days)
    return forecasts.join(actuals, DAY_KEY, "left").select(
        *DAY_KEY, "actual_load_time", "forecast"
    )


def _is_weekend() -> Column:
    return weekday("runtime_date") >= 5
