"""Individual steps of the transaction sync, each applied to full input tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadbay.functions import categories
from loadbay.functions.times import utc_literal
from loadbay.operators import cleaning, merge
from loadbay.operators.cleaning import CATEGORY_COLUMNS, TRANSACTION_RECODES
from loadbay.plans.transaction_sync import sync_transactions
from loadbay.queries import sql_parts as sql
from loadbay.queries.workspace import SYNC_TIME, create_table_from_input
from loadbay.schemas import TRANSACTION_KEY, WAREHOUSE
from loadbay.sources.inputs import read_input
from loadbay.sources.stages import pin


def _read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "source_transactions")


def _read_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "warehouse_transactions")


_OFFERED = f"WITH offered AS (SELECT *, {sql.AUDIT_TIMESTAMPS} FROM {sql.cleaned('source_transactions')})"


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null statuses and locations in the source with UNKNOWN."""
    return _read_source(spark, data_dir).withColumns(
        {name: categories.fill_unknown(name) for name in CATEGORY_COLUMNS}
    )


FILL_UNKNOWN_SQL = r"""
SELECT id, customer_id, coalesce(COLUMNS('last_status|pos_.*'), 'UNKNOWN') AS "\0" FROM source_transactions"""


def upper_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the source's status and location columns to uppercase."""
    return _read_source(spark, data_dir).withColumns(
        {name: categories.upper_case(name) for name in CATEGORY_COLUMNS}
    )


UPPER_CASE_SQL = rf"""
SELECT id, customer_id, {sql.upper("COLUMNS('last_status|pos_.*')")} AS "\0" FROM source_transactions"""


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map abbreviations in the source to their canonical values, using exact matches only."""
    recoded_columns = {
        name: categories.recode_values(col(name), recodes)
        for name, recodes in TRANSACTION_RECODES.items()
    }
    return _read_source(spark, data_dir).withColumns(recoded_columns)


RECODE_VALUES_SQL = """
SELECT id, customer_id, CASE last_status WHEN 'DELIVRD' THEN 'DELIVERED' ELSE last_status END AS last_status,
       CASE pos_origin WHEN 'JKT' THEN 'JAKARTA' WHEN 'BDG' THEN 'BANDUNG' ELSE pos_origin END AS pos_origin,
       CASE pos_destination WHEN 'JKT' THEN 'JAKARTA' WHEN 'BDG' THEN 'BANDUNG'
            ELSE pos_destination END AS pos_destination
FROM source_transactions"""


def clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning steps to the source's status and location columns."""
    return cleaning.clean_categories(_read_source(spark, data_dir))


CLEAN_CATEGORIES_SQL = f"FROM {sql.cleaned('source_transactions')}"


def stamp_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the extraction timestamp to the source as `snapshot_ts`."""
    return cleaning.add_snapshot_timestamp(_read_source(spark, data_dir), SYNC_TIME)


STAMP_SNAPSHOT_SQL = f"SELECT *, {sql.SYNC_TS} AS snapshot_ts FROM source_transactions"


def stamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run timestamp to the source as `created_at` and `updated_at`."""
    return cleaning.add_audit_timestamps(_read_source(spark, data_dir), SYNC_TIME)


STAMP_AUDIT_SQL = f"SELECT *, {sql.SYNC_TS} AS created_at, {sql.SYNC_TS} AS updated_at FROM source_transactions"


def project_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the timestamped extract to the warehouse schema: drop `snapshot_ts` and add a null `deleted_at`."""
    return cleaning.project_to_target(
        cleaning.add_audit_timestamps(stamp_snapshot(spark, data_dir), SYNC_TIME),
        WAREHOUSE,
    )


PROJECT_TO_TARGET_SQL = f"SELECT *, {sql.AUDIT_TIMESTAMPS} FROM source_transactions"


def active_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse rows that are not soft-deleted."""
    return cleaning.filter_active_rows(_read_warehouse(spark, data_dir))


ACTIVE_ROWS_SQL = "SELECT * FROM warehouse_transactions WHERE deleted_at IS NULL"


def skip_empty_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse after applying each recorded run's soft deletes, skipping runs with an empty extract.

    Joins on the same key share a stage, whose tasks would hold the sort buffers of all runs at once, so each run's
    result is materialized before the next. To keep that cheap, only the active keys and their `deleted_at` are
    carried between runs.
    """
    warehouse = _read_warehouse(spark, data_dir)
    snapshots = read_input(spark, data_dir, "transaction_snapshots")
    runs = (
        read_input(spark, data_dir, "sync_runs")
        .select("run_ts")
        .orderBy("run_ts")
        .toLocalIterator()
    )
    tombstones = (
        cleaning.filter_active_rows(warehouse)
        .select(*TRANSACTION_KEY, "deleted_at")
        .distinct()
    )
    for (run_ts,) in runs:
        extract = snapshots.filter(col("snapshot_ts") == utc_literal(run_ts))
        tombstones = merge.merge_if_not_empty(
            tombstones, extract, partial(_materialize_soft_delete, run_ts=run_ts)
        )
    return merge.apply_tombstones(warehouse, tombstones, TRANSACTION_KEY)


def _materialize_soft_delete(
    target: DataFrame, extract: DataFrame, run_ts: datetime
) -> DataFrame:
    return pin(merge.soft_delete(target, extract, TRANSACTION_KEY, run_ts)).rows


SKIP_EMPTY_INPUT_SQL = """
SELECT * REPLACE (coalesce(deleted_at, (
    SELECT min(run_ts) FROM sync_runs
    WHERE run_ts IN (SELECT snapshot_ts FROM transaction_snapshots)
      AND run_ts NOT IN (SELECT snapshot_ts FROM transaction_snapshots s WHERE s.id = w.id))) AS deleted_at)
FROM warehouse_transactions w"""


def upsert_keep_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse after upserting the cleaned source, preserving `created_at` and applying no deletes."""
    batch = cleaning.add_audit_timestamps(clean_categories(spark, data_dir), SYNC_TIME)
    return merge.upsert_keep_created(
        _read_warehouse(spark, data_dir), batch, TRANSACTION_KEY
    )


UPSERT_KEEP_CREATED_SQL = f"{_OFFERED} {sql.audited_merge_sql('offered', 'NULL')}"


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse rows whose id is not in the source."""
    return merge.find_missing_rows(
        _read_warehouse(spark, data_dir), _read_source(spark, data_dir), TRANSACTION_KEY
    )


MISSING_KEYS_SQL = "SELECT * FROM warehouse_transactions WHERE id NOT IN (SELECT id FROM source_transactions)"


def soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse after soft-deleting active rows that are missing from the source."""
    return merge.soft_delete(
        _read_warehouse(spark, data_dir),
        _read_source(spark, data_dir),
        TRANSACTION_KEY,
        SYNC_TIME,
    )


SOFT_DELETE_SQL = f"""
SELECT * REPLACE (
    coalesce(deleted_at, CASE WHEN id NOT IN (SELECT id FROM source_transactions) THEN {sql.SYNC_TS} END) AS deleted_at)
FROM warehouse_transactions"""


def revive_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse after restoring soft-deleted rows whose id reappears in the source."""
    return merge.restore_deleted(
        _read_warehouse(spark, data_dir), _read_source(spark, data_dir), TRANSACTION_KEY
    )


REVIVE_DELETED_SQL = """
SELECT * REPLACE (CASE WHEN id NOT IN (SELECT id FROM source_transactions) THEN deleted_at END AS deleted_at)
FROM warehouse_transactions"""


def snapshot_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sync result as a single lazy plan, without staging, validation or writes."""
    return merge.sync_snapshot(
        _read_source(spark, data_dir),
        _read_warehouse(spark, data_dir),
        TRANSACTION_KEY,
        SYNC_TIME,
    )


SNAPSHOT_SYNC_SQL = f"{_OFFERED} {sql.audited_merge_sql('offered', '(SELECT max(updated_at) FROM offered)')}"


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sync and return its extracted, transformed, loaded, deleted and final stored row counts."""
    warehouse_table = create_table_from_input(spark, data_dir, "warehouse_transactions")
    return sync_transactions(
        _read_source(spark, data_dir), warehouse_table, SYNC_TIME
    ).stage_row_counts(spark)


STAGE_ROW_COUNTS_SQL = f"""
WITH source AS (
    SELECT count(*) AS n, n > 0 AND NOT bool_or({sql.EXCEEDS_MAX_LENGTH}) AS is_loaded FROM {sql.cleaned("source_transactions")})
SELECT unnest(['extracted', 'transformed', 'loaded']) AS stage, unnest([n, n, n * is_loaded::INT]) AS n_rows FROM source
UNION ALL
SELECT unnest(['deleted', 'stored']), unnest([count(*) FILTER (deleted_at = {sql.SYNC_TS}), count(*)])
FROM ({SNAPSHOT_SYNC_SQL}) HAVING (SELECT is_loaded FROM source)"""
