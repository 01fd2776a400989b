"""Daily, weekly and monthly metric reports.

Windows partitioned by metric contain at most one row per day, so their size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    create_map,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    get,
    lag,
    lit,
    row_number,
    shiftright,
    size,
    sort_array,
    trunc,
    unix_date,
    when,
)

from loadbay.functions.numbers import is_finite
from loadbay.schemas import DAY_KEY


def filter_measured_days(daily: DataFrame) -> DataFrame:
    """Keep daily rows with a positive, finite load time. A stored 0 is a placeholder for an empty series."""
    return daily.filter((col("load_time") > 0) & is_finite("load_time"))


def find_missing_days(daily: DataFrame) -> DataFrame:
    """Find the date gaps between consecutive measured days of each metric."""
    previous_date = lag("runtime_date").over(
        Window.partitionBy("id").orderBy("runtime_date")
    )
    gaps = filter_measured_days(daily).select(
        "id",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("runtime_date", 1).alias("gap_end"),
        (datediff("runtime_date", previous_date) - 1).alias("n_days"),
    )
    return gaps.filter(col("n_days") > 0)


def detect_slowdowns(
    daily: DataFrame, history_days: int = 28, min_history: int = 7, factor: float = 2.0
) -> DataFrame:
    """Find days when a metric's load time exceeds `factor` times its median over the preceding `history_days`."""
    lookback_window = (
        Window.partitionBy("id")
        .orderBy(unix_date("runtime_date"))
        .rangeBetween(-history_days, -1)
    )
    days = filter_measured_days(daily).withColumn(
        "history", sort_array(collect_list("load_time").over(lookback_window))
    )
    n_history = size("history")
    baseline = (
        get("history", shiftright(n_history - 1, 1))
        + get("history", shiftright(n_history, 1))
    ) / 2
    return (
        days.select(
            *DAY_KEY,
            "load_time",
            baseline.alias("baseline"),
            n_history.alias("n_history"),
        )
        .filter(
            (col("n_history") >= min_history)
            & (col("load_time") > col("baseline") * factor)
        )
        .withColumn("ratio", col("load_time") / col("baseline"))
    )


def slowest_per_day(daily: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` slowest metrics per day. Each task applies the limit locally before the shuffle."""
    rank_window = Window.partitionBy("runtime_date").orderBy(desc("load_time"), "id")
    ranked = filter_measured_days(daily).withColumn(
        "day_rank", row_number().over(rank_window)
    )
    return ranked.filter(col("day_rank") <= top_n).select(
        "runtime_date", "day_rank", "id", "load_time", "message"
    )


def period_means(points: DataFrame) -> DataFrame:
    """Compute each metric's weekly and monthly mean load time, with the mean of the immediately preceding period."""
    period_start_args = [
        item
        for kind in ("week", "month")
        for item in (lit(kind), trunc("runtime_date", kind))
    ]
    periods = (
        points.filter(col("id").isNotNull() & is_finite("load_time"))
        .select(
            "id",
            "load_time",
            explode(create_map(*period_start_args)).alias(
                "period_kind", "period_start"
            ),
        )
        .groupBy("id", "period_kind", "period_start")
        .agg(count("*").alias("n_points"), avg("load_time").alias("load_time"))
    )
    period_window = Window.partitionBy("id", "period_kind").orderBy("period_start")
    is_week = col("period_kind") == "week"
    previous_start = when(is_week, date_sub("period_start", 7)).otherwise(
        add_months("period_start", -1)
    )
    is_adjacent = lag("period_start").over(period_window) == previous_start
    return periods.withColumn(
        "previous_load_time", when(is_adjacent, lag("load_time").over(period_window))
    )
