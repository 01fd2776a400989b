"""Streaming jobs, each backfilled by replaying a full table as several unordered batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, lit, pmod, xxhash64

from loadbay import schemas
from loadbay.queries import sql_parts as sql
from loadbay.queries.workspace import new_table, create_table_from_input
from loadbay.sources.inputs import read_input
from loadbay.streaming.arrivals import replay_as_stream
from loadbay.streaming.metric_files import start_landing, start_rollup
from loadbay.streaming.readings import start_hourly_figures, start_slow_spells
from loadbay.streaming.transactions import start_status_tracking, start_sync

N_ARRIVALS = 3


def _arrival_bucket(*columns: str) -> Column:
    return pmod(xxhash64(*columns), N_ARRIVALS)


def metric_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all metric files and report whether each JSON file landed in the raw or quarantine table."""
    raw_table = new_table(spark, "raw", schemas.LANDED_FILES)
    quarantine_table = new_table(spark, "quarantine", schemas.QUARANTINED_FILES)
    replay_as_stream(
        read_input(spark, data_dir, "metric_files"),
        _arrival_bucket("file_path"),
        lambda files, checkpoint: start_landing(
            files, raw_table, quarantine_table, checkpoint
        ),
    )
    columns = [
        "id",
        "file_name",
        "loaded_at",
        length("json_content").cast("long").alias("n_chars"),
    ]
    landed_files = raw_table.read().select(
        "file_path", lit("raw").alias("kept_in"), *columns
    )
    return landed_files.union(
        quarantine_table.read().select("file_path", lit("quarantine"), *columns)
    )


def metric_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all metric files and return the daily metrics table, counting each file once."""
    raw_table = new_table(spark, "raw", schemas.LANDED_FILES)
    quarantine_table = new_table(spark, "quarantine", schemas.QUARANTINED_FILES)
    daily_table = new_table(spark, "daily", schemas.DAILY_METRICS)
    replay_as_stream(
        read_input(spark, data_dir, "metric_files"),
        _arrival_bucket("file_path"),
        lambda files, checkpoint: start_rollup(
            files, raw_table, quarantine_table, daily_table, checkpoint
        ),
    )
    return daily_table.read()


METRIC_ROLLUP_STREAM_SQL = f"""
WITH {sql.documents(sql.JSON_FILES)}
FROM {sql.daily_rollup_sql(sql.dated_points_sql(sql.local_date("arrived_at")), "arrived_at, file_path")}"""


def metric_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all documents and return hourly aggregates of the deduplicated readings."""
    hourly_table = new_table(spark, "hourly", schemas.HOURLY_METRICS)
    replay_as_stream(
        read_input(spark, data_dir, "raw_documents"),
        _arrival_bucket("id"),
        lambda documents, checkpoint: start_hourly_figures(
            documents, hourly_table, checkpoint
        ),
    )
    return hourly_table.read()


METRIC_HOURLY_STREAM_SQL = f"""
WITH {sql.documents()}
SELECT id, date_trunc('hour', observed_at) AS hour_start, count(*) AS n_readings, avg(value_ms) / 60000 AS load_time,
       max(value_ms) / 60000 AS max_load_time
FROM (SELECT DISTINCT id, observed_at, value_ms FROM readings) GROUP BY 1, 2"""


def metric_slow_spells_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all documents and sessionize each metric's slow readings into intervals."""
    slow_intervals_table = new_table(spark, "spells", schemas.SLOW_INTERVALS)
    replay_as_stream(
        read_input(spark, data_dir, "raw_documents"),
        _arrival_bucket("id"),
        lambda documents, checkpoint: start_slow_spells(
            documents, slow_intervals_table, checkpoint
        ),
    )
    return slow_intervals_table.read()


METRIC_SLOW_SPELLS_STREAM_SQL = f"""
WITH {sql.documents()},
slow AS (
    SELECT id, observed_at, max(value_ms) AS peak,
           observed_at - INTERVAL 30 MINUTE > lag(observed_at) OVER (PARTITION BY id ORDER BY observed_at) AS starts
    FROM readings WHERE value_ms > 5000 GROUP BY id, observed_at)
SELECT id, min(observed_at) AS first_at, max(observed_at) AS last_at, count(*) AS n_instants, max(peak) AS peak_ms
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY observed_at) AS spell_no FROM slow)
GROUP BY id, spell_no"""


def transaction_sync_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshots, each split across several batches, and return the synced warehouse."""
    warehouse_table = create_table_from_input(spark, data_dir, "warehouse_transactions")
    replay_as_stream(
        read_input(spark, data_dir, "transaction_snapshots"),
        _arrival_bucket("id", "snapshot_ts"),
        lambda snapshots, checkpoint: start_sync(
            snapshots, warehouse_table, checkpoint
        ),
    )
    return warehouse_table.read()


TRANSACTION_SYNC_STREAM_SQL = sql.replay_snapshots_sql(
    sql.cleaned("transaction_snapshots")
)


def transaction_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshots and return each transaction's latest status and first delivery time."""
    tracking_table = new_table(spark, "tracking", schemas.STATUS_TRACKING)
    replay_as_stream(
        read_input(spark, data_dir, "transaction_snapshots"),
        _arrival_bucket("id", "snapshot_ts"),
        lambda snapshots, checkpoint: start_status_tracking(
            snapshots, tracking_table, checkpoint
        ),
    )
    return tracking_table.read()


TRANSACTION_STATUS_STREAM_SQL = f"""
SELECT id, arg_max(customer_id, snapshot_ts) AS customer_id, arg_max(last_status, snapshot_ts) AS last_status,
       min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       min(snapshot_ts) FILTER (last_status = 'DELIVERED') AS delivered_at
FROM {sql.cleaned("transaction_snapshots")} GROUP BY id"""
