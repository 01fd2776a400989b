"""Reporting queries over metric files, raw documents and the daily metrics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.models.load_trends import backtest_forecast, fit_trends
from loadbay.models.profile_clusters import cluster_profiles, build_day_profiles
from loadbay.operators.documents import explode_readings, decode_raw_rows
from loadbay.queries import sql_parts as sql
from loadbay.queries.workspace import (
    LAST_LANDING_TIME,
    METRIC_LOAD_TIME,
    read_inbox_files,
    publish_and_read,
)
from loadbay.reports import daily_metrics, document_quality, load_times, sketches
from loadbay.sources.inputs import read_input


def _read_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_documents")


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_readings(decode_raw_rows(_read_raw_documents(spark, data_dir)))


def _read_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "daily_metrics")


def metric_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each file in the directory tree."""
    return document_quality.validate_files(read_input(spark, data_dir, "metric_files"))


METRIC_FILE_VALIDATION_SQL = f"""
WITH {sql.documents(sql.JSON_FILES)}
SELECT file_path, coalesce(fault, 'ok') AS verdict, CASE WHEN fault IS NULL THEN len(results)::INT END AS n_series
FROM judged
UNION ALL SELECT file_path, 'ignored', NULL FROM metric_files ANTI JOIN judged USING (file_path)"""


def metric_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the next metric load would extract, transform, drop, insert and update."""
    files = read_inbox_files(spark, data_dir)
    return document_quality.preview_load(
        files,
        _read_raw_documents(spark, data_dir),
        _read_daily_metrics(spark, data_dir),
        METRIC_LOAD_TIME,
    )


METRIC_RUN_COUNTS_SQL = f"""
WITH {sql.documents(sql.HISTORY_AND_INBOX)},
days AS (SELECT DISTINCT id, runtime_date FROM {sql.dated_points_sql()} WHERE id IS NOT NULL)
SELECT stage, CASE WHEN {sql.INBOX_IS_VALID} THEN n ELSE 0 END AS n_rows FROM (
    SELECT 'extracted' AS stage, count(*) AS n FROM judged WHERE is_new
    UNION ALL SELECT 'transformed', count(*) FROM points
    UNION ALL SELECT 'dropped', count(*) FROM points WHERE id IS NULL
    UNION ALL SELECT 'inserted', count(*) FROM days ANTI JOIN daily_metrics USING (id, runtime_date)
    UNION ALL SELECT 'updated', count(*) FROM days SEMI JOIN daily_metrics USING (id, runtime_date))"""


def metric_default_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how defaulting values to 0 and dates to the run date biases each daily mean."""
    return document_quality.measure_default_value_impact(
        _read_raw_documents(spark, data_dir), METRIC_LOAD_TIME
    )


METRIC_DEFAULT_IMPACT_SQL = f"""
WITH {sql.documents()}
SELECT id, runtime_date, count(*) AS n_points, count(*) - count(observed_at) AS n_undated,
       count(*) - count(value_ms) AS n_zeroed, count(*) FILTER (isnan(value_ms)) AS n_nan,
       {sql.MEAN_LOAD_TIME} AS load_time,
       avg(value_ms / 60000) FILTER (observed_at IS NOT NULL AND NOT isnan(value_ms)) AS measured_load_time
FROM {sql.dated_points_sql()} WHERE id IS NOT NULL GROUP BY id, runtime_date"""


def daily_metrics_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily rows with the raw history, classifying each as matching, missing, stale or orphaned."""
    return document_quality.reconcile_days(
        _read_raw_documents(spark, data_dir),
        _read_daily_metrics(spark, data_dir),
        LAST_LANDING_TIME,
    )


DAILY_METRICS_RECONCILIATION_SQL = f"""
WITH {sql.documents()},
landed AS (
    SELECT id, runtime_date, count(*) AS n, {sql.MEAN_LOAD_TIME} AS mean
    FROM {sql.dated_points_sql(f"DATE '{LAST_LANDING_TIME.date()}'")} WHERE id IS NOT NULL GROUP BY 1, 2)
SELECT id, runtime_date, coalesce(n, 0) AS n_points, mean AS history_load_time, load_time AS stored_load_time,
       CASE WHEN daily_metrics.id IS NULL THEN 'not_stored' WHEN n IS NULL THEN 'no_points'
            WHEN mean = load_time OR abs(mean - load_time) <= 1e-6 THEN 'agrees' ELSE 'differs' END AS finding
FROM landed FULL JOIN daily_metrics USING (id, runtime_date)"""


def metric_series_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count series with empty arrays, mismatched array lengths or missing ids, by label and status code."""
    return document_quality.audit_series(_read_raw_documents(spark, data_dir))


METRIC_SERIES_AUDIT_SQL = f"""
WITH {sql.documents()}
SELECT CASE json_type(entry, '$.Label') WHEN 'VARCHAR' THEN entry ->> '$.Label' END AS label,
       CASE json_type(entry, '$.StatusCode') WHEN 'VARCHAR' THEN entry ->> '$.StatusCode' END AS status_code,
       count(*) AS n_series, count(*) - count(id) AS n_without_id,
       count(*) FILTER (len(stamps) = 0 AND len(amounts) = 0) AS n_empty,
       count(*) FILTER (len(stamps) <> len(amounts)) AS n_ragged,
       sum(greatest(len(stamps) - len(amounts), 0))::BIGINT AS surplus_timestamps,
       sum(greatest(len(amounts) - len(stamps), 0))::BIGINT AS surplus_values
FROM series GROUP BY 1, 2"""


def document_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and JSON types in the raw documents, with when each was first and last seen."""
    return document_quality.profile_schema_drift(_read_raw_documents(spark, data_dir))


DOCUMENT_SCHEMA_DRIFT_SQL = f"""
WITH objects AS (
    SELECT id, loaded_at, 'document' AS found_in, json_content::JSON AS body FROM raw_documents
    UNION ALL
    SELECT id, loaded_at, 'series', unnest(json_extract(json_content, '$.MetricDataResults[*]')) FROM raw_documents),
fields AS (
    SELECT *, unnest(json_keys(body)) AS key_name, unnest(json_extract(body, '$.*')) AS field
    FROM objects WHERE json_type(body) = 'OBJECT')
SELECT found_in, key_name, {sql.json_type("field")} AS json_type, count(DISTINCT id) AS n_documents,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM fields GROUP BY 1, 2, 3"""


def metric_message_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct exporter message with its document and metric counts."""
    return document_quality.build_message_catalog(_read_raw_documents(spark, data_dir))


METRIC_MESSAGE_CATALOG_SQL = f"""
WITH {sql.documents()},
notes AS (SELECT raw_id, unnest(json_extract(doc, '$.Messages[*]'))::VARCHAR AS note FROM judged WHERE fault IS NULL)
SELECT {sql.format_stored_json("note")} AS message, count(DISTINCT raw_id) AS n_documents, count(DISTINCT id) AS n_metrics,
       min(raw_id) AS first_raw_id, max(raw_id) AS last_raw_id
FROM notes LEFT JOIN series USING (raw_id) GROUP BY note"""


def metric_readings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the latest reading for each metric and timestamp."""
    return publish_and_read(
        load_times.get_latest_readings(_load_readings(spark, data_dir)), "readings"
    )


METRIC_READINGS_LATEST_SQL = f"""
WITH {sql.documents()}
SELECT id, observed_at, last(value_ms ORDER BY raw_id, series_no, point_no) AS value_ms, count(*) AS n_readings,
       count(DISTINCT value_ms) AS n_values
FROM readings GROUP BY id, observed_at"""


def metric_rollup_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean load times in UTC and in Indonesia's three time zones."""
    return load_times.daily_means_by_zone(_load_readings(spark, data_dir))


METRIC_ROLLUP_BY_ZONE_SQL = f"""
WITH {sql.documents()}
SELECT time_zone, id, CAST(observed_at + to_hours(ahead) AS DATE) AS runtime_date, count(*) AS n_readings,
       avg(load_time) AS load_time
FROM (SELECT *, unnest(['UTC', 'Asia/Jakarta', 'Asia/Makassar', 'Asia/Jayapura']) AS time_zone,
             unnest([0, 7, 8, 9]) AS ahead FROM readings)
GROUP BY 1, 2, 3"""


def metric_daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact load time percentiles per metric and local date."""
    return load_times.daily_percentiles(_load_readings(spark, data_dir))


METRIC_DAILY_PERCENTILES_SQL = f"""
WITH {sql.documents()}
SELECT id, {sql.local_date("observed_at")} AS runtime_date, count(*) AS n_readings,
       quantile_cont(load_time, 0.5) AS p50,
       quantile_cont(load_time, 0.95) AS p95, quantile_cont(load_time, 0.99) AS p99, max(load_time) AS max_load_time
FROM readings GROUP BY 1, 2"""


def metric_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate load time percentiles per metric and local month."""
    return sketches.estimate_monthly_percentiles(_load_readings(spark, data_dir))


def metric_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's mean load time by local hour and compare it with the overall mean."""
    return load_times.hour_profile(_load_readings(spark, data_dir))


METRIC_HOUR_PROFILE_SQL = f"""
WITH {sql.documents()}
SELECT id, hour(observed_at + INTERVAL 7 HOUR)::INT AS local_hour, count(*) AS n_readings, avg(load_time) AS load_time,
       avg(value_ms) / nullif(any_value(overall_ms), 0) AS relative_load
FROM (SELECT *, avg(value_ms) OVER (PARTITION BY id) AS overall_ms FROM readings) GROUP BY 1, 2"""


def metric_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each metric's ingestion lag, from observation to first load into the raw table."""
    return load_times.lateness_profile(_load_readings(spark, data_dir))


METRIC_LATENESS_PROFILE_SQL = f"""
WITH {sql.documents()}
SELECT id, count(*) AS n_instants, median(delay) AS median_lag_hours, max(delay) AS max_lag_hours,
       count(*) FILTER (delay > 744) AS n_late
FROM (SELECT id, date_diff('microsecond', observed_at, min(loaded_at)) / 3600e6 AS delay
      FROM readings WHERE loaded_at IS NOT NULL GROUP BY id, observed_at)
GROUP BY id"""


def metric_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster metrics by their intraday load time profile."""
    return cluster_profiles(build_day_profiles(_load_readings(spark, data_dir)))


def metric_period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and monthly means of the staged points, along with the previous period's mean."""
    return daily_metrics.period_means(read_input(spark, data_dir, "staged_points"))


METRIC_PERIOD_MEANS_SQL = """
WITH periods AS (
    SELECT id, period_kind, date_trunc(period_kind, runtime_date)::DATE AS period_start, count(*) AS n_points,
           avg(load_time) AS load_time
    FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM staged_points)
    WHERE id IS NOT NULL AND isfinite(load_time) GROUP BY 1, 2, 3)
SELECT p.*, b.load_time AS previous_load_time
FROM periods p LEFT JOIN periods b
  ON b.id = p.id AND b.period_kind = p.period_kind AND b.period_start = date_trunc(p.period_kind, p.period_start - 1)"""


def metric_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date gaps in which a metric has no valid measurement."""
    return daily_metrics.find_missing_days(_read_daily_metrics(spark, data_dir))


METRIC_MISSING_DAYS_SQL = f"""
SELECT id, runtime_date + 1 AS gap_start, next_date - 1 AS gap_end, (next_date - runtime_date - 1)::INT AS n_days
FROM (SELECT *, lead(runtime_date) OVER (PARTITION BY id ORDER BY runtime_date) AS next_date FROM {sql.MEASURED_DAYS})
WHERE next_date > runtime_date + 1"""


def metric_slowdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a metric's load time exceeded twice its median over the previous four weeks."""
    return daily_metrics.detect_slowdowns(_read_daily_metrics(spark, data_dir))


METRIC_SLOWDOWN_ALERTS_SQL = f"""
SELECT d.id, d.runtime_date, d.load_time, median(h.load_time) AS baseline, count(*)::INT AS n_history,
       d.load_time / baseline AS ratio
FROM {sql.MEASURED_DAYS} d JOIN {sql.MEASURED_DAYS} h
  ON h.id = d.id AND h.runtime_date BETWEEN d.runtime_date - 28 AND d.runtime_date - 1
GROUP BY 1, 2, 3 HAVING n_history >= 7 AND d.load_time > 2 * baseline"""


def slowest_metrics_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest metrics for each day."""
    return daily_metrics.slowest_per_day(_read_daily_metrics(spark, data_dir))


SLOWEST_METRICS_PER_DAY_SQL = f"""
SELECT runtime_date, (row_number() OVER (PARTITION BY runtime_date ORDER BY load_time DESC, id))::INT AS day_rank,
       id, load_time, message
FROM {sql.MEASURED_DAYS} QUALIFY day_rank <= 10"""


def metric_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each metric's daily load time."""
    return fit_trends(_read_daily_metrics(spark, data_dir))


METRIC_TREND_FIT_SQL = f"""
SELECT id, count(*) AS n_days, last_date,
       CASE WHEN n_days > 1 THEN regr_slope(load_time, runtime_date - last_date) END AS slope,
       CASE WHEN n_days > 1 THEN regr_intercept(load_time, runtime_date - last_date) END AS fitted_load_time
FROM (SELECT *, max(runtime_date) OVER (PARTITION BY id) AS last_date FROM {sql.MEASURED_DAYS})
GROUP BY id, last_date"""


def metric_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast on each metric's last two weeks, returning predicted and actual load times."""
    return backtest_forecast(_read_daily_metrics(spark, data_dir))
