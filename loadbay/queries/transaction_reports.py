"""Queries over source and warehouse transactions and their spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.models.origin_imputation import impute_origins
from loadbay.queries import sql_parts as sql
from loadbay.reports import sketches, spellings, warehouse
from loadbay.sources.inputs import read_input


def _read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "source_transactions")


def _read_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "warehouse_transactions")


_FILLED_WAREHOUSE = """(
    SELECT * REPLACE (coalesce(last_status, 'UNKNOWN') AS last_status, coalesce(pos_origin, 'UNKNOWN') AS pos_origin,
                      coalesce(pos_destination, 'UNKNOWN') AS pos_destination) FROM warehouse_transactions)"""


def transaction_sync_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the action the next sync would take for each id."""
    return warehouse.preview_sync(
        _read_source(spark, data_dir), _read_warehouse(spark, data_dir)
    )


TRANSACTION_SYNC_PREVIEW_SQL = f"""
SELECT id, CASE WHEN NOT is_stored THEN 'insert'
                WHEN changed_columns IS NULL THEN CASE WHEN deleted_at IS NULL THEN 'delete' ELSE 'stays_deleted' END
                WHEN deleted_at IS NOT NULL THEN 'revive' WHEN changed_columns = '' THEN 'unchanged'
                ELSE 'update' END AS sync_action, changed_columns
FROM (SELECT id, deleted_at, w.id IS NOT NULL AS is_stored, CASE WHEN s.id = w.id THEN concat_ws(',',
          CASE WHEN s.customer_id IS DISTINCT FROM w.customer_id THEN 'customer_id' END,
          CASE WHEN s.last_status IS DISTINCT FROM w.last_status THEN 'last_status' END,
          CASE WHEN s.pos_origin IS DISTINCT FROM w.pos_origin THEN 'pos_origin' END,
          CASE WHEN s.pos_destination IS DISTINCT FROM w.pos_destination THEN 'pos_destination' END)
          END AS changed_columns
      FROM {sql.cleaned("source_transactions")} s FULL JOIN warehouse_transactions w USING (id))"""


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse against the source using control totals per route."""
    return warehouse.reconcile(
        _read_source(spark, data_dir), _read_warehouse(spark, data_dir)
    )


WAREHOUSE_RECONCILIATION_SQL = f"""
SELECT pos_origin, pos_destination, count(s.id) AS source_rows, count(w.id) AS warehouse_rows,
       count(*) FILTER (s.id = w.id) AS agreeing_rows,
       source_rows = agreeing_rows AND warehouse_rows = agreeing_rows AS in_sync
FROM {sql.cleaned("source_transactions")} s
FULL JOIN (SELECT * FROM {sql.cleaned("warehouse_transactions")} WHERE deleted_at IS NULL) w USING (id, {sql.VALUE_COLUMNS})
GROUP BY 1, 2"""


def warehouse_audit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse rows that violate a sync invariant, with the violated rule."""
    return warehouse.find_audit_violations(_read_warehouse(spark, data_dir))


WAREHOUSE_AUDIT_CHECK_SQL = f"""
SELECT id, 'missing_created' AS rule_name FROM warehouse_transactions WHERE created_at IS NULL
UNION ALL SELECT id, 'missing_updated' FROM warehouse_transactions WHERE updated_at IS NULL
UNION ALL SELECT id, 'created_after_updated' FROM warehouse_transactions WHERE created_at > updated_at
UNION ALL SELECT id, 'deleted_before_updated' FROM warehouse_transactions WHERE deleted_at < updated_at
UNION ALL SELECT id, 'not_clean'
FROM (FROM warehouse_transactions EXCEPT FROM {sql.cleaned("warehouse_transactions")})"""


def route_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active transactions and distinct customers by origin, destination and status, with subtotals."""
    return warehouse.route_status_totals(_read_warehouse(spark, data_dir))


ROUTE_STATUS_TOTALS_SQL = f"""
SELECT (3 - grouping(pos_origin) - grouping(pos_destination) - grouping(last_status))::INT AS depth,
       pos_origin, pos_destination, last_status, count(*) AS n_transactions, count(DISTINCT customer_id) AS n_customers
FROM {_FILLED_WAREHOUSE} WHERE deleted_at IS NULL
GROUP BY ROLLUP (pos_origin, pos_destination, last_status) HAVING count(*) > 0"""


def customer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's volume, deliveries, deletions and most frequent route."""
    return warehouse.customer_activity(_read_warehouse(spark, data_dir))


CUSTOMER_ACTIVITY_SUMMARY_SQL = f"""
WITH totals AS (
    SELECT customer_id, count(*) FILTER (deleted_at IS NULL) AS n_active, count(deleted_at) AS n_deleted,
           count(*) FILTER (deleted_at IS NULL AND last_status = 'DELIVERED') AS n_delivered,
           min(created_at) AS first_created_at, max(created_at) AS last_created_at
    FROM warehouse_transactions GROUP BY customer_id),
usual AS (
    SELECT customer_id, pos_origin AS top_origin, pos_destination AS top_destination
    FROM {_FILLED_WAREHOUSE} WHERE deleted_at IS NULL GROUP BY customer_id, pos_origin, pos_destination
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, pos_origin, pos_destination) = 1)
SELECT * FROM totals LEFT JOIN usual USING (customer_id)"""


def daily_active_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count created, deleted and active transactions per origin and local date."""
    return warehouse.daily_activity(_read_warehouse(spark, data_dir))


DAILY_ACTIVE_TRANSACTIONS_SQL = f"""
WITH usable AS (
    SELECT * FROM {_FILLED_WAREHOUSE}
    WHERE created_at IS NOT NULL AND (deleted_at IS NULL OR deleted_at >= created_at)),
changes AS (
    SELECT pos_origin, {sql.local_date("created_at")} AS local_date, 1 AS change FROM usable
    UNION ALL SELECT pos_origin, {sql.local_date("deleted_at")}, -1 FROM usable WHERE deleted_at IS NOT NULL)
SELECT pos_origin, local_date, count(*) FILTER (change > 0) AS n_created, count(*) FILTER (change < 0) AS n_deleted,
       (sum(sum(change)) OVER (PARTITION BY pos_origin ORDER BY local_date))::BIGINT AS n_active
FROM changes GROUP BY pos_origin, local_date"""


def busiest_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.5% of source rows, with estimated counts."""
    return sketches.estimate_busiest_routes(_read_source(spark, data_dir))


def origin_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an origin for each transaction that is not yet in the warehouse."""
    return impute_origins(
        _read_source(spark, data_dir), _read_warehouse(spark, data_dir)
    )


def category_spelling_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw spelling in the snapshots alongside its cleaned value."""
    return spellings.profile_spellings(
        read_input(spark, data_dir, "transaction_snapshots")
    )


_BY_FIELD = "UNPIVOT INCLUDE NULLS (raw_value FOR field_name IN (last_status, pos_origin, pos_destination))"
CATEGORY_SPELLING_PROFILE_SQL = f"""
SELECT field_name, raw_value,
       CASE field_name WHEN 'last_status' THEN {sql.clean_status("raw_value")}
            ELSE {sql.clean_location("raw_value")} END AS cleaned_value,
       count(DISTINCT id) AS n_transactions, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen
FROM transaction_snapshots {_BY_FIELD} GROUP BY field_name, raw_value"""


def recode_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each recode rule to its final value and count the source rows it would affect."""
    return spellings.resolve_recode_chains(
        read_input(spark, data_dir, "recode_rules"), _read_source(spark, data_dir)
    )


RECODE_CHAIN_RESOLUTION_SQL = f"""
WITH RECURSIVE resolved AS (
    SELECT field_name, from_value, to_value AS final_value, 1 AS n_hops FROM recode_rules r
    WHERE NOT EXISTS (SELECT 1 FROM recode_rules n WHERE n.field_name = r.field_name AND n.from_value = r.to_value)
    UNION ALL
    SELECT r.field_name, r.from_value, n.final_value, n.n_hops + 1
    FROM recode_rules r JOIN resolved n ON n.field_name = r.field_name AND n.from_value = r.to_value),
uses AS (
    SELECT field_name, coalesce({sql.upper("raw_value")}, 'UNKNOWN') AS from_value, count(*) AS n_rows
    FROM source_transactions {_BY_FIELD} GROUP BY 1, 2)
SELECT field_name, from_value, final_value, n_hops, coalesce(n_rows, 0) AS n_rows
FROM recode_rules LEFT JOIN resolved USING (field_name, from_value) LEFT JOIN uses USING (field_name, from_value)"""


def recode_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest recodes by fuzzy matching rare location spellings to much more frequent ones."""
    return spellings.suggest_recodes(_read_source(spark, data_dir))


def place_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster location spellings that are transitively connected by an edit distance of 1."""
    return spellings.cluster_spellings(_read_source(spark, data_dir))
