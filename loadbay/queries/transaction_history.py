"""Queries over the transaction snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.models.deletion_risk import backtest_deletion_risk
from loadbay.queries import sql_parts as sql
from loadbay.queries.workspace import publish_and_read
from loadbay.reports import sketches
from loadbay.reports import transaction_history as history
from loadbay.sources.inputs import read_input


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "transaction_snapshots")


def _runs_sql(columns: str) -> str:
    """Build the gaps-and-islands CTE `runs` on top of the snapshot grid.

    A run is a maximal sequence of snapshots in which an id is absent, or present with unchanged `columns`.
    """
    return f"""{sql.SNAPSHOT_GRID},
runs AS (
    SELECT id, present, {columns}, min(snapshot_ts) AS snapshot_ts, count(*) AS n_snapshots,
           last(next_ts ORDER BY snapshot_ts) AS ended_at, last(customer_id ORDER BY snapshot_ts) AS last_customer
    FROM (SELECT *, count(*) FILTER (differs) OVER by_id AS run_no
          FROM (SELECT *, row(present, {columns}) IS DISTINCT FROM lag(row(present, {columns})) OVER by_id AS differs
                FROM grid {sql.WINDOW_BY_ID}) {sql.WINDOW_BY_ID})
    GROUP BY id, run_no, present, {columns})"""


def transaction_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the feed of inserts, updates, deletes and reactivations between consecutive snapshots."""
    return publish_and_read(
        history.build_change_feed(_read_snapshots(spark, data_dir)), "change_feed"
    )


TRANSACTION_CHANGE_FEED_SQL = f"""
WITH {sql.SNAPSHOT_GRID},
compared AS (
    SELECT id, snapshot_ts, present, struct_pack({sql.VALUE_COLUMNS}) AS now, lag(now) OVER by_id AS before,
           lag(present) OVER by_id AS was_present, count(customer_id) OVER by_id AS n_seen
    FROM grid {sql.WINDOW_BY_ID})
SELECT id, snapshot_ts,
       CASE WHEN NOT present THEN 'delete' WHEN was_present THEN 'update' WHEN n_seen = 1 THEN 'insert'
            ELSE 'revive' END AS change_type,
       unnest(CASE WHEN present THEN now ELSE before END)
FROM compared WHERE was_present IS NOT NULL AND now IS DISTINCT FROM before"""


def transaction_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return every version of each transaction with its validity interval (SCD Type 2)."""
    return publish_and_read(
        history.build_version_history(_read_snapshots(spark, data_dir)),
        "version_history",
    )


TRANSACTION_VERSION_HISTORY_SQL = f"""
WITH {_runs_sql(sql.VALUE_COLUMNS)}
SELECT id, (row_number() OVER by_id)::INT AS version_no, {sql.VALUE_COLUMNS}, snapshot_ts AS valid_from, ended_at AS valid_to
FROM runs WHERE present {sql.WINDOW_BY_ID}"""


def transaction_absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each previously seen id was missing from the source."""
    return history.find_absence_intervals(_read_snapshots(spark, data_dir))


TRANSACTION_ABSENCE_SPELLS_SQL = f"""
WITH {sql.SNAPSHOT_GRID}
SELECT id, min(snapshot_ts) AS gone_at, last(next_ts ORDER BY snapshot_ts) AS back_at, count(*)::INT AS missed_snapshots
FROM (SELECT *, count(customer_id) OVER by_id AS n_seen FROM grid {sql.WINDOW_BY_ID})
WHERE NOT present AND n_seen > 0 GROUP BY id, n_seen"""


def transaction_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids extracted, inserted, updated, reactivated and deleted in each recorded sync run."""
    runs = read_input(spark, data_dir, "sync_runs")
    warehouse = read_input(spark, data_dir, "warehouse_transactions")
    return history.build_sync_run_log(runs, _read_snapshots(spark, data_dir), warehouse)


TRANSACTION_RUN_COUNTS_SQL = """
WITH seen AS (SELECT DISTINCT id, run_ts FROM transaction_snapshots JOIN sync_runs ON run_ts = snapshot_ts),
times AS (SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS previous_ts FROM (SELECT DISTINCT run_ts FROM seen)),
actions AS (
    SELECT run_ts, lag(run_ts) OVER (PARTITION BY s.id ORDER BY run_ts) AS seen_before,
           seen_before IS NULL AND w.id IS NULL AS is_new,
           coalesce(seen_before = previous_ts,
                    previous_ts IS NULL AND w.id IS NOT NULL AND deleted_at IS NULL) AS active
    FROM seen s JOIN times USING (run_ts) LEFT JOIN warehouse_transactions w ON w.id = s.id),
counted AS (
    SELECT run_ts, count(is_new) AS extracted, count(*) FILTER (is_new) AS inserted,
           count(*) FILTER (active) AS updated,
           count(*) FILTER (NOT is_new AND NOT active) AS revived
    FROM sync_runs LEFT JOIN actions USING (run_ts) GROUP BY run_ts)
SELECT * EXCLUDE (active_before), CASE WHEN extracted > 0 THEN active_before - updated ELSE 0 END AS deleted,
       CASE WHEN extracted > 0 THEN extracted ELSE active_before END AS active_after
FROM (SELECT *, coalesce(
          (SELECT arg_max(e.extracted, e.run_ts) FROM counted e WHERE e.run_ts < c.run_ts AND e.extracted > 0),
          (SELECT count(*) FROM warehouse_transactions WHERE deleted_at IS NULL)) AS active_before FROM counted c)"""


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions between consecutive snapshots."""
    return history.count_status_transitions(_read_snapshots(spark, data_dir))


STATUS_TRANSITION_COUNTS_SQL = f"""
WITH {sql.SNAPSHOT_GRID}
SELECT from_status, to_status, count(*) AS n_steps, count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM (SELECT last_status AS from_status, lead(last_status) OVER by_id AS to_status FROM grid {sql.WINDOW_BY_ID})
WHERE from_status IS NOT NULL AND to_status IS NOT NULL GROUP BY from_status, to_status"""


def status_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time transactions spend in each status before transitioning to another."""
    return history.status_dwell_times(_read_snapshots(spark, data_dir))


STATUS_DWELL_TIMES_SQL = f"""
WITH {_runs_sql("last_status")}
SELECT last_status, count(*) AS n_stays, avg(stay) AS mean_minutes, median(stay) AS median_minutes,
       max(stay) AS max_minutes
FROM (SELECT last_status, date_diff('microsecond', snapshot_ts, ended_at) / 60e6 AS stay FROM runs {sql.WINDOW_BY_ID}
      QUALIFY present AND lag(present) OVER by_id AND lead(present) OVER by_id)
GROUP BY last_status"""


def stalled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open transactions whose status has not changed for at least six hours."""
    return history.find_stalled_transactions(_read_snapshots(spark, data_dir))


STALLED_TRANSACTIONS_SQL = f"""
WITH {_runs_sql("last_status")}
SELECT id, last_customer AS customer_id, last_status, snapshot_ts AS unchanged_since FROM runs
WHERE ended_at IS NULL AND last_status NOT IN ('DELIVERED', 'RETURNED', 'CANCELLED')
  AND snapshot_ts <= (SELECT max(snapshot_ts) FROM times) - INTERVAL 6 HOUR"""


def route_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the hours from a transaction's first appearance to its delivery, per route."""
    warehouse = read_input(spark, data_dir, "warehouse_transactions")
    return history.route_delivery_times(_read_snapshots(spark, data_dir), warehouse)


ROUTE_DELIVERY_TIMES_SQL = f"""
WITH deliveries AS (
    SELECT DISTINCT *, min(snapshot_ts) OVER (PARTITION BY id) AS first_seen FROM {sql.cleaned("transaction_snapshots")}
    QUALIFY snapshot_ts = min(snapshot_ts) FILTER (last_status = 'DELIVERED') OVER (PARTITION BY id))
SELECT pos_origin, pos_destination, count(*) AS n_delivered, avg(taken) AS mean_hours, median(taken) AS median_hours
FROM (SELECT d.*, date_diff('microsecond', coalesce(created_at, first_seen), snapshot_ts) / 3600e6 AS taken
      FROM deliveries d LEFT JOIN warehouse_transactions USING (id))
WHERE snapshot_ts > first_seen AND taken >= 0 GROUP BY pos_origin, pos_destination"""


def distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per origin, for each snapshot and across all snapshots."""
    return sketches.estimate_distinct_customers(_read_snapshots(spark, data_dir))


def transaction_deletion_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's predicted risk of deletion in the latest snapshot, with the actual outcome."""
    return backtest_deletion_risk(_read_snapshots(spark, data_dir))
