"""Individual steps of the metric rollup, each applied to full input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, lit, posexplode, transform

from loadbay.functions import arrays, json_values, numbers, times
from loadbay.operators import cleaning, documents, merge, rollup
from loadbay.queries import sql_parts as sql
from loadbay.queries.workspace import METRIC_LOAD_TIME
from loadbay.schemas import DAY_KEY
from loadbay.sources.inputs import read_input
from loadbay.sources.stages import pin

_POINT_KEY = ["raw_id", "series_no", "point_no"]


def _read_valid_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.decode_raw_rows(
        read_input(spark, data_dir, "raw_documents")
    ).filter(col("fault").isNull())


def _read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.explode_metrics(_read_valid_documents(spark, data_dir))


def _read_exploded_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.zip_explode(_read_series(spark, data_dir))


def _read_staged_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "staged_points")


def _explode_zipped_arrays(
    series: DataFrame, timestamps: Column, values: Column
) -> DataFrame:
    """Zip the timestamp and value arrays of each series and explode them into one row per position."""
    pairs = posexplode(
        arrays_zip(timestamps.alias("timestamp_text"), values.alias("value_ms"))
    )
    return series.select("raw_id", "series_no", pairs.alias("point_no", "pair")).select(
        *_POINT_KEY, "pair.*"
    )


def _numeric_values() -> Column:
    return transform("values", numbers.number_or_zero)


def json_field_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON types of `MetricDataResults` and `Messages`, defaulting missing fields to empty arrays."""
    type_columns = [
        json_values.json_type(
            json_values.json_field_default(col("document"), key, "[]")
        ).alias(name)
        for key, name in (
            ("MetricDataResults", "results_type"),
            ("Messages", "messages_type"),
        )
    ]
    return documents.parse_untyped(_read_valid_documents(spark, data_dir)).select(
        "raw_id", *type_columns
    )


JSON_FIELD_DEFAULT_SQL = f"""
WITH {sql.documents()}
SELECT raw_id, {sql.json_type("coalesce(json_extract(doc, '$.MetricDataResults'), '[]')")} AS results_type,
       {sql.json_type("coalesce(json_extract(doc, '$.Messages'), '[]')")} AS messages_type
FROM judged WHERE fault IS NULL"""


def json_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's messages as the serialized JSON stored with its points."""
    return _read_valid_documents(spark, data_dir).select("raw_id", "message")


JSON_TO_TEXT_SQL = (
    f"WITH {sql.documents()} SELECT raw_id, message FROM judged WHERE fault IS NULL"
)


def explode_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per series, with the lengths of its timestamp and value arrays."""
    lengths = [
        arrays.length_or_zero(name).alias(f"n_{name}")
        for name in ("timestamps", "values")
    ]
    return _read_series(spark, data_dir).select("raw_id", "series_no", "id", *lengths)


EXPLODE_METRICS_SQL = f"""
WITH {sql.documents()}
SELECT raw_id, series_no, id, len(stamps)::INT AS n_timestamps, len(amounts)::INT AS n_values FROM series"""


def default_empty_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each series, defaulting an empty array to a single blank timestamp or a single 0."""
    timestamps = arrays.default_empty_array(col("timestamps"), lit(""))
    return _explode_zipped_arrays(
        _read_series(spark, data_dir),
        timestamps,
        arrays.default_empty_array(_numeric_values(), lit(0.0)),
    )


DEFAULT_EMPTY_ARRAY_SQL = f"""
WITH {sql.documents()}
SELECT raw_id, series_no, point_no, CASE WHEN point_no + n_stamps = 0 THEN '' ELSE stamp END AS timestamp_text,
       CASE WHEN point_no < greatest(n_amounts, 1) THEN coalesce(value_ms, 0) END AS value_ms
FROM points"""


def pad_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each series, padding the shorter array with blank timestamps or zeros."""
    return _explode_zipped_arrays(
        _read_series(spark, data_dir),
        *arrays.pad_arrays(col("timestamps"), _numeric_values(), lit(""), lit(0.0)),
    )


PAD_ARRAYS_SQL = f"""
WITH {sql.documents()}
SELECT raw_id, series_no, point_no, CASE WHEN point_no < n_stamps THEN stamp ELSE '' END AS timestamp_text,
       coalesce(value_ms, 0) AS value_ms
FROM points WHERE n_stamps + n_amounts > 0"""


def zip_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per series position, with its raw timestamp string and the JSON type of its value."""
    value_type = json_values.json_type(col("value")).alias("value_type")
    return _read_exploded_points(spark, data_dir).select(
        *_POINT_KEY, "id", "timestamp_text", value_type
    )


ZIP_EXPLODE_SQL = f"""
WITH {sql.documents()}
SELECT raw_id, series_no, point_no, id, stamp AS timestamp_text, {sql.json_type("amount")} AS value_type FROM points"""


def parse_timestamp_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each point's timestamp string into a UTC timestamp."""
    observed_at = times.parse_timestamp_utc(col("timestamp_text")).alias("observed_at")
    return _read_exploded_points(spark, data_dir).select(
        *_POINT_KEY, "timestamp_text", observed_at
    )


PARSE_TIMESTAMP_UTC_SQL = f"""
WITH {sql.documents()} SELECT raw_id, series_no, point_no, stamp AS timestamp_text, observed_at FROM points"""


def local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local date of each point, or null if it has no timestamp."""
    date_column = times.local_date("observed_at").alias("local_date")
    return documents.explode_points(_read_valid_documents(spark, data_dir)).select(
        *_POINT_KEY, "observed_at", date_column
    )


LOCAL_DATE_SQL = f"""
WITH {sql.documents()}
SELECT raw_id, series_no, point_no, observed_at, {sql.local_date("observed_at")} AS local_date FROM points"""


def date_or_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local date of each point, or the run date if it has no timestamp."""
    runtime_date = times.date_or_run_date("observed_at", METRIC_LOAD_TIME).alias(
        "runtime_date"
    )
    return documents.explode_points(_read_valid_documents(spark, data_dir)).select(
        *_POINT_KEY, runtime_date
    )


DATE_OR_RUN_DATE_SQL = f"""
WITH {sql.documents()} SELECT raw_id, series_no, point_no, runtime_date FROM {sql.dated_points_sql()}"""


def number_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's value in milliseconds, defaulting missing or invalid values to 0."""
    return _read_exploded_points(spark, data_dir).select(
        *_POINT_KEY, numbers.number_or_zero(col("value")).alias("value_ms")
    )


NUMBER_OR_ZERO_SQL = f"""
WITH {sql.documents()} SELECT raw_id, series_no, point_no, coalesce(value_ms, 0) AS value_ms FROM points"""


def ms_to_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each point's value from milliseconds to minutes."""
    minutes = numbers.ms_to_minutes(col("value_ms")).alias("load_time")
    return number_or_zero(spark, data_dir).select(*_POINT_KEY, minutes)


MS_TO_MINUTES_SQL = (
    f"WITH {sql.documents()} SELECT raw_id, series_no, point_no, load_time FROM points"
)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop staged points with a null metric id or date."""
    return cleaning.drop_null_keys(_read_staged_points(spark, data_dir), DAY_KEY)


DROP_NULL_KEYS_SQL = (
    "SELECT * FROM staged_points WHERE id IS NOT NULL AND runtime_date IS NOT NULL"
)


def daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean load time of the staged points per metric and day."""
    return rollup.daily_mean(drop_null_keys(spark, data_dir))


DAILY_MEAN_SQL = f"SELECT id, runtime_date, load_time FROM {sql.daily_rollup_sql('staged_points', 'record_no')}"


def distinct_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the distinct messages of the staged points per metric and day, in staging order."""
    return rollup.distinct_concat(
        drop_null_keys(spark, data_dir), DAY_KEY, "message", "record_no"
    )


DISTINCT_CONCAT_SQL = f"SELECT id, runtime_date, message FROM {sql.daily_rollup_sql('staged_points', 'record_no')}"


def upsert_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily metrics table after upserting the daily rollup of the staged points."""
    daily_rollup = pin(
        rollup.build_daily_rollup(
            rollup.aggregate_point_totals(
                _read_staged_points(spark, data_dir), "record_no"
            )
        )
    )
    return merge.upsert_composite_key(
        read_input(spark, data_dir, "daily_metrics"), daily_rollup.rows, DAY_KEY
    )


UPSERT_COMPOSITE_KEY_SQL = f"WITH days AS {sql.daily_rollup_sql('staged_points', 'record_no')} {sql.upsert_daily_sql('days')}"
