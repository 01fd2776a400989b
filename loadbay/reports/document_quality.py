"""Data quality reports on exported metric documents and the effects of the load's permissive rules."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    map_entries,
    struct,
    transform,
    when,
    zeroifnull,
)

from loadbay.functions.arrays import length_or_zero
from loadbay.functions.json_values import json_field, json_type
from loadbay.functions.numbers import nan_to_null
from loadbay.functions.times import LOCAL_ZONE, date_or_run_date
from loadbay.operators.copies import (
    count_copies,
    first_loaded_at,
    last_copy_id,
    last_landing,
    mean_of_copies,
    n_copies,
)
from loadbay.operators.documents import (
    decode_documents,
    explode_metrics,
    explode_points,
    message_elements,
    parse_untyped,
    decode_raw_rows,
    with_computed,
)
from loadbay.operators.rollup import (
    build_daily_rollup,
    fill_missing_dates,
    compute_history_totals,
    mean_ignoring_nan,
    load_time_minutes,
)
from loadbay.operators.scaling import repartition_small_scan
from loadbay.schemas import DAY_KEY
from loadbay.sources.json_files import has_json_suffix


def validate_files(files: DataFrame) -> DataFrame:
    """Assign each file a `verdict`: `ignored`, `ok`, or the error blocking ingestion. Valid files get `n_series`."""
    is_json = has_json_suffix("file_path")
    decoded = decode_documents(
        repartition_small_scan(files).withColumn(
            "json_content", when(is_json, col("file_text"))
        )
    )
    verdict = when(is_json, coalesce("fault", lit("ok"))).otherwise("ignored")
    return decoded.select(
        "file_path", verdict.alias("verdict"), array_size("series").alias("n_series")
    )


def preview_load(
    files: DataFrame,
    raw: DataFrame,
    daily: DataFrame,
    run_ts: datetime,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Dry-run the metric load, counting files extracted, points transformed and dropped, and days inserted and updated.

    All five counts are 0 if any of the `files` is malformed, because the load would be rejected.
    """
    new_documents = files.select(
        "json_content", lit(True).alias("is_new"), lit(1).alias("n_copies")
    )
    documents = new_documents.union(
        raw.select("json_content", lit(False), n_copies(raw))
    )
    points = explode_points(
        decode_documents(repartition_small_scan(documents)), keep_all=True
    )
    is_new_file_start = (
        col("is_new") & (coalesce("series_no", lit(0)) == 0) & (col("point_no") == 0)
    )
    daily_counts = points.groupBy(
        "id", date_or_run_date("observed_at", run_ts, zone).alias("runtime_date")
    ).agg(
        count_copies(points, isnotnull("series_no")).alias("n_points"),
        count_if(is_new_file_start).alias("n_files"),
        count_if(is_new_file_start & col("fault").isNotNull()).alias("n_bad"),
    )
    joined = daily_counts.join(
        daily.select(*DAY_KEY, lit(True).alias("is_stored")), DAY_KEY, "left"
    )
    counts = {
        "extracted": F.sum("n_files"),
        "transformed": F.sum("n_points"),
        "dropped": F.sum(when(col("id").isNull(), col("n_points")).otherwise(0)),
        "inserted": F.count("id") - F.count("is_stored"),
        "updated": F.count("is_stored"),
    }
    is_accepted = F.sum("n_bad") == 0
    totals = joined.agg(
        *[
            when(is_accepted, count).otherwise(0).alias(name)
            for name, count in counts.items()
        ]
    )
    return totals.unpivot([], list(counts), "stage", "n_rows")


def measure_default_value_impact(
    raw: DataFrame, run_ts: datetime, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute each daily mean with and without the points that defaulted to the run date or to a value of 0."""
    points = (
        explode_points(decode_raw_rows(raw))
        .dropna(subset="id")
        .withColumn("minutes", load_time_minutes())
    )
    is_undated = col("observed_at").isNull()
    is_zeroed = col("value_ms").isNull()
    return points.groupBy(
        "id", date_or_run_date("observed_at", run_ts, zone).alias("runtime_date")
    ).agg(
        count_copies(raw).alias("n_points"),
        count_copies(raw, is_undated).alias("n_undated"),
        count_copies(raw, is_zeroed).alias("n_zeroed"),
        count_copies(raw, isnan("minutes")).alias("n_nan"),
        mean_ignoring_nan(raw, "minutes").alias("load_time"),
        mean_of_copies(
            raw, when(~is_undated & ~is_zeroed, nan_to_null("minutes"))
        ).alias("measured_load_time"),
    )


def reconcile_days(
    raw: DataFrame,
    daily: DataFrame,
    last_run_ts: datetime,
    zone: str = LOCAL_ZONE,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Reconcile recomputed and stored mean load times for each metric and day present on either side.

    `finding` is `not_stored`, `no_points`, `agrees` (both NaN, or within `tolerance` minutes) or `differs`.
    Points without a timestamp default to the date of the last run.
    """
    totals = fill_missing_dates(
        compute_history_totals(
            decode_raw_rows(raw).withColumn("message", lit("")), zone
        ),
        last_run_ts,
        zone,
    )
    recomputed = build_daily_rollup(
        totals, n_points=F.sum("n_points")
    ).withColumnRenamed("load_time", "history_load_time")
    stored = daily.select(
        *DAY_KEY,
        col("load_time").alias("stored_load_time"),
        lit(True).alias("is_stored"),
    )
    history_mean = col("history_load_time")
    stored_mean = col("stored_load_time")
    finding = (
        when(isnull("is_stored"), "not_stored")
        .when(isnull("n_points"), "no_points")
        .when(
            (history_mean == stored_mean)
            | (F.abs(history_mean - stored_mean) <= tolerance),
            "agrees",
        )
        .otherwise("differs")
    )
    joined = recomputed.join(stored, DAY_KEY, "full_outer")
    return joined.select(
        *DAY_KEY,
        zeroifnull("n_points").alias("n_points"),
        history_mean,
        stored_mean,
        finding.alias("finding"),
    )


def audit_series(raw: DataFrame) -> DataFrame:
    """Count series with a missing id, no data or mismatched array lengths, by label and status code."""
    n_timestamps = length_or_zero("timestamps")
    n_values = length_or_zero("values")
    return (
        explode_metrics(decode_raw_rows(raw))
        .groupBy("label", "status_code")
        .agg(
            count_copies(raw).alias("n_series"),
            count_copies(raw, col("id").isNull()).alias("n_without_id"),
            count_copies(raw, n_timestamps + n_values == 0).alias("n_empty"),
            count_copies(raw, n_timestamps != n_values).alias("n_ragged"),
            F.sum(greatest(n_timestamps - n_values, lit(0)) * n_copies(raw)).alias(
                "surplus_timestamps"
            ),
            F.sum(greatest(n_values - n_timestamps, lit(0)) * n_copies(raw)).alias(
                "surplus_values"
            ),
        )
    )


def profile_schema_drift(raw: DataFrame) -> DataFrame:
    """Profile the keys and JSON types in documents and series, with document counts and first and last load timestamps."""

    def extract_key_types(value: Column, found_in: str) -> Column:
        entries = coalesce(map_entries(value.try_cast("map<string,variant>")), array())
        return transform(
            entries,
            lambda entry: struct(
                lit(found_in).alias("found_in"),
                entry["key"].alias("key_name"),
                json_type(entry["value"]).alias("json_type"),
            ),
        )

    series = coalesce(
        json_field(col("document"), "MetricDataResults").try_cast("array<variant>"),
        array(),
    )
    series_keys = array_distinct(
        flatten(transform(series, lambda value: extract_key_types(value, "series")))
    )
    return (
        parse_untyped(repartition_small_scan(raw))
        .select(
            "*",
            inline(concat(extract_key_types(col("document"), "document"), series_keys)),
        )
        .groupBy("found_in", "key_name", "json_type")
        .agg(
            count_copies(raw).alias("n_documents"),
            F.min(first_loaded_at(raw)).alias("first_loaded_at"),
            F.max(last_landing(raw)).alias("last_loaded_at"),
        )
    )


def build_message_catalog(raw: DataFrame) -> DataFrame:
    """List each distinct element of the `Messages` arrays, with counts of the affected documents and metrics."""
    documents = with_computed(
        decode_raw_rows(raw).filter(isnull("fault")),
        notes=array_distinct(message_elements()),
    )
    # Pre-aggregate documents with identical messages before exploding to one row per message and metric.
    per_metric = (
        explode_metrics(documents.filter(array_size("notes") > 0), keep_all=True)
        .groupBy("notes", "id")
        .agg(
            count_copies(raw, coalesce("series_no", lit(0)) == 0).alias("n_documents"),
            F.min("raw_id").alias("first_raw_id"),
            F.max(last_copy_id(raw)).alias("last_raw_id"),
        )
    )
    return (
        per_metric.withColumn("message", explode("notes"))
        .groupBy("message")
        .agg(
            F.sum("n_documents").alias("n_documents"),
            count_distinct("id").alias("n_metrics"),
            F.min("first_raw_id").alias("first_raw_id"),
            F.max("last_raw_id").alias("last_raw_id"),
        )
    )
