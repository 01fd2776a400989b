"""Job entry points for schedulers, taking paths and scalar values instead of DataFrames and tables.

Read-only paths may be stored tables or plain Parquet. Target paths must be stored tables.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadbay import schemas
from loadbay.functions.times import LOCAL_ZONE
from loadbay.plans import (
    database_loads,
    landing,
    metric_load,
    raw_import,
    raw_upkeep,
    transaction_batches,
    transaction_sync,
    warehouse_upkeep,
)
from loadbay.plans.run_report import RunReport
from loadbay.queries.catalog import find_queries
from loadbay.schemas import (
    DAILY_METRICS,
    METRIC_FILES,
    RAW_DOCUMENTS,
    SNAPSHOTS,
    WAREHOUSE,
)
from loadbay.sources.buckets import Buckets
from loadbay.sources.filesystem import Location
from loadbay.sources.inputs import read_table
from loadbay.sources.jdbc import Database
from loadbay.sources.stored_table import StoredTable
from loadbay.streaming import metric_files, readings, transactions
from loadbay.streaming.arrivals import read_parquet_stream, stream_json_file_listing

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    """Register a function as a CLI command, replacing underscores in its name with hyphens."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _target(
    spark: SparkSession, path: str, schema: StructType, **options
) -> StoredTable:
    if Location(spark, path).count("*.parquet"):
        raise ValueError(
            f"{path} holds plain Parquet; use the adopt command to start a stored table from it"
        )
    return StoredTable(spark, path, schema, **options)


def _database(spark: SparkSession, connection_file: str) -> Database:
    """Load the JDBC `url` and properties from a JSON file, which keeps passwords off the command line."""
    properties = json.loads(Path(connection_file).read_text())
    url = properties.pop("url")
    connections = properties.pop("connections", Database.connections)
    return Database(spark, url, properties, int(connections))


@command
def sync(
    spark: SparkSession,
    source: str,
    warehouse: str,
    run_time: datetime,
    changed_only: bool = False,
    buckets: int | None = None,
) -> RunReport:
    """Sync the warehouse with a full snapshot of the source."""
    spec = Buckets(schemas.TRANSACTION_KEY, buckets) if buckets else None
    df = read_table(spark, source, schemas.TRANSACTIONS)
    target = _target(spark, warehouse, WAREHOUSE, buckets=spec)
    return transaction_sync.sync_transactions(
        df, target, run_time, changed_only=changed_only
    )


@command
def sync_database(
    spark: SparkSession,
    source_connection: str,
    source_table: str,
    warehouse_connection: str,
    warehouse_table: str,
    run_time: datetime,
    live_source: bool = False,
) -> RunReport:
    """Sync a warehouse table with a source table over JDBC."""
    source = database_loads.source_table(
        _database(spark, source_connection), source_table
    )
    warehouse = database_loads.warehouse_table(
        _database(spark, warehouse_connection), warehouse_table
    )
    return database_loads.sync_database(
        source, warehouse, run_time, live_source=live_source
    )


@command
def keep_snapshot(
    spark: SparkSession, source: str, snapshots: str, run_time: datetime
) -> RunReport:
    """Append a source extract to the snapshots table."""
    source_df = read_table(spark, source, schemas.TRANSACTIONS)
    return transaction_sync.keep_snapshot(
        source_df, _target(spark, snapshots, SNAPSHOTS), run_time
    )


@command
def catch_up(
    spark: SparkSession,
    runs: str,
    snapshots: str,
    warehouse: str,
    until: datetime | None = None,
) -> RunReport:
    """Replay the recorded sync runs that have not yet been applied to the warehouse."""
    runs_df = read_table(spark, runs, schemas.SYNC_RUNS)
    snapshots_df = read_table(spark, snapshots, SNAPSHOTS)
    return transaction_sync.catch_up(
        runs_df, snapshots_df, _target(spark, warehouse, WAREHOUSE), until=until
    )


@command
def restore(
    spark: SparkSession, baseline: str, snapshots: str, restored: str, moment: datetime
) -> RunReport:
    """Run a point-in-time restore of the warehouse into a separate table."""
    baseline_df = read_table(spark, baseline, WAREHOUSE)
    snapshots_df = read_table(spark, snapshots, SNAPSHOTS)
    return transaction_sync.restore_as_of(
        baseline_df, snapshots_df, _target(spark, restored, WAREHOUSE), moment
    )


@command
def load_batches(
    spark: SparkSession, batches: str, warehouse: str, run_time: datetime
) -> RunReport:
    """Upsert incremental batches, accepting or rejecting each batch atomically."""
    batches_df = read_table(spark, batches, schemas.BATCHES)
    return transaction_batches.load_batches(
        batches_df, _target(spark, warehouse, WAREHOUSE), run_time
    )


@command
def quarantine_rows(
    spark: SparkSession, batches: str, accepted: str, quarantine: str
) -> RunReport:
    """Split incoming rows into an accepted table and a quarantine table."""
    targets = _target(spark, accepted, schemas.BATCHES), _target(
        spark, quarantine, schemas.QUARANTINED_ROWS
    )
    return transaction_batches.quarantine_rows(
        read_table(spark, batches, schemas.BATCHES), *targets
    )


@command
def export_active(spark: SparkSession, warehouse: str, export: str) -> RunReport:
    """Export the warehouse rows that are not soft-deleted."""
    warehouse_df = read_table(spark, warehouse, WAREHOUSE)
    return warehouse_upkeep.export_active(
        warehouse_df, _target(spark, export, schemas.ACTIVE_EXPORT)
    )


@command
def archive_tombstones(
    spark: SparkSession,
    warehouse: str,
    archive: str,
    run_time: datetime,
    retention_days: int = warehouse_upkeep.TOMBSTONE_RETENTION.days,
) -> RunReport:
    """Move tombstones past the retention period from the warehouse to an archive."""
    targets = _target(spark, warehouse, WAREHOUSE), _target(spark, archive, WAREHOUSE)
    return warehouse_upkeep.archive_tombstones(
        *targets, run_time, timedelta(days=retention_days)
    )


@command
def backfill_recodes(spark: SparkSession, warehouse: str, rules: str) -> RunReport:
    """Reapply cleaning to the entire warehouse using a table of recode rules."""
    rules_df = read_table(spark, rules, schemas.RECODE_RULES)
    return warehouse_upkeep.backfill_recodes(
        _target(spark, warehouse, WAREHOUSE), rules_df
    )


@command
def load_metrics(
    spark: SparkSession,
    folder: str,
    raw: str,
    daily: str,
    run_time: datetime,
    zone: str = LOCAL_ZONE,
    free_form_dates: bool = False,
) -> RunReport:
    """Ingest a folder of JSON files and roll up the full raw history."""
    targets = _target(spark, raw, RAW_DOCUMENTS), _target(spark, daily, DAILY_METRICS)
    return metric_load.load_metrics(
        folder, *targets, run_time, zone, free_form_dates=free_form_dates
    )


@command
def load_metrics_database(
    spark: SparkSession,
    folder: str,
    connection: str,
    raw_table: str,
    daily_table: str,
    run_time: datetime,
    zone: str = LOCAL_ZONE,
    free_form_dates: bool = False,
) -> RunReport:
    """Ingest a folder of JSON files into a database and roll up its raw history."""
    database = _database(spark, connection)
    tables = database_loads.raw_table(database, raw_table), database_loads.daily_table(
        database, daily_table
    )
    return database_loads.load_metrics_database(
        folder, *tables, run_time, zone, free_form_dates=free_form_dates
    )


@command
def land(
    spark: SparkSession,
    folder: str,
    raw: str,
    run_time: datetime,
    free_form_dates: bool = False,
) -> RunReport:
    """Append a folder of JSON files to the raw table."""
    return landing.land_folder(
        folder,
        _target(spark, raw, RAW_DOCUMENTS),
        run_time,
        free_form_dates=free_form_dates,
    )


@command
def land_deliveries(
    spark: SparkSession, files: str, raw: str, run_time: datetime
) -> RunReport:
    """Ingest a table of files, accepting or rejecting each folder atomically."""
    target = _target(spark, raw, schemas.LANDED_FILES)
    source = Location(spark, files).qualified()
    return landing.land_deliveries(
        read_table(spark, files, METRIC_FILES), target, run_time, source
    )


@command
def import_history(
    spark: SparkSession, offered: str, raw: str, quarantine: str
) -> RunReport:
    """Append an unvalidated landing table to the raw table, quarantining invalid rows."""
    targets = _target(spark, raw, RAW_DOCUMENTS), _target(
        spark, quarantine, schemas.QUARANTINED_DOCUMENTS
    )
    return raw_import.import_history(
        read_table(spark, offered, RAW_DOCUMENTS), *targets
    )


@command
def flatten_points(
    spark: SparkSession,
    raw: str,
    stage: str,
    run_time: datetime,
    zone: str = LOCAL_ZONE,
    free_form_dates: bool = False,
) -> RunReport:
    """Flatten the data points of all raw documents into a JSON staging table."""
    raw_df = read_table(spark, raw, RAW_DOCUMENTS)
    target = _target(spark, stage, schemas.FLAT_POINTS, data_format="json")
    return metric_load.flatten_points(
        raw_df, target, run_time, zone, free_form_dates=free_form_dates
    )


@command
def load_points(spark: SparkSession, stage: str, daily: str) -> RunReport:
    """Upsert daily averages of the records staged by flatten-points or read from plain JSON files."""
    staging = StoredTable(spark, stage, schemas.FLAT_POINTS, "json")
    target = _target(spark, daily, DAILY_METRICS)
    if staging.version:
        return metric_load.load_points(staging, target, order="raw_id")
    return metric_load.load_stage_files(stage, target)


@command
def refresh_days(
    spark: SparkSession,
    raw: str,
    daily: str,
    landed_since: datetime,
    run_time: datetime,
    zone: str = LOCAL_ZONE,
    free_form_dates: bool = False,
) -> RunReport:
    """Upsert only the days that have data points in recently ingested documents."""
    targets = _target(spark, raw, RAW_DOCUMENTS), _target(spark, daily, DAILY_METRICS)
    return metric_load.roll_up_history(
        *targets,
        run_time,
        zone,
        touched_since=landed_since,
        free_form_dates=free_form_dates,
    )


@command
def rebuild_days(
    spark: SparkSession,
    raw: str,
    daily: str,
    run_time: datetime,
    zone: str = LOCAL_ZONE,
    free_form_dates: bool = False,
) -> RunReport:
    """Rebuild the daily table from the latest version of each file."""
    raw_df = read_table(spark, raw, RAW_DOCUMENTS)
    target = _target(spark, daily, DAILY_METRICS)
    return metric_load.rebuild_from_latest_files(
        raw_df, target, run_time, zone, free_form_dates=free_form_dates
    )


@command
def quarantine_documents(
    spark: SparkSession, raw: str, quarantine: str, free_form_dates: bool = False
) -> RunReport:
    """Move malformed documents from the raw table to quarantine."""
    targets = _target(spark, raw, RAW_DOCUMENTS), _target(
        spark, quarantine, schemas.QUARANTINED_DOCUMENTS
    )
    return raw_upkeep.quarantine_documents(*targets, free_form_dates=free_form_dates)


@command
def compact_history(spark: SparkSession, raw: str) -> RunReport:
    """Deduplicate the raw table to one row per file version."""
    return raw_upkeep.compact_history(_target(spark, raw, RAW_DOCUMENTS))


@command
def stream_sync(
    spark: SparkSession,
    watched: str,
    warehouse: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Sync the warehouse from a stream of snapshot rows."""
    target = _target(spark, warehouse, WAREHOUSE)
    return transactions.start_sync(
        read_parquet_stream(spark, watched, SNAPSHOTS), target, progress, interval
    )


@command
def stream_statuses(
    spark: SparkSession,
    watched: str,
    tracking: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track each transaction's latest status from a stream of snapshot rows."""
    target = _target(spark, tracking, schemas.STATUS_TRACKING)
    return transactions.start_status_tracking(
        read_parquet_stream(spark, watched, SNAPSHOTS), target, progress, interval
    )


@command
def stream_metric_files(
    spark: SparkSession,
    folder: str,
    raw: str,
    quarantine: str,
    progress: str,
    daily: str | None = None,
    interval: str | None = None,
    zone: str = LOCAL_ZONE,
) -> StreamingQuery:
    """Ingest JSON files as they arrive under a folder, and update the daily table if one is given."""
    files = stream_json_file_listing(spark, folder)
    targets = _target(spark, raw, schemas.LANDED_FILES), _target(
        spark, quarantine, schemas.QUARANTINED_FILES
    )
    if daily is None:
        return metric_files.start_landing(files, *targets, progress, interval)
    return metric_files.start_rollup(
        files, *targets, _target(spark, daily, DAILY_METRICS), progress, interval, zone
    )


@command
def stream_hourly(
    spark: SparkSession,
    watched: str,
    hourly: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Update hourly load-time metrics from a stream of raw documents."""
    target = _target(spark, hourly, schemas.HOURLY_METRICS)
    return readings.start_hourly_figures(
        read_parquet_stream(spark, watched, RAW_DOCUMENTS), target, progress, interval
    )


@command
def stream_slow_spells(
    spark: SparkSession,
    watched: str,
    spells: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track intervals of slow load times from a stream of raw documents."""
    target = _target(spark, spells, schemas.SLOW_INTERVALS)
    return readings.start_slow_spells(
        read_parquet_stream(spark, watched, RAW_DOCUMENTS), target, progress, interval
    )


@command
def create_database_tables(
    spark: SparkSession,
    connection: str,
    source_table: str | None = None,
    warehouse_table: str | None = None,
    raw_table: str | None = None,
    daily_table: str | None = None,
) -> None:
    """Create the source, warehouse, raw and daily database tables, skipping any whose name is not given."""
    database = _database(spark, connection)
    table_names = {
        database_loads.source_table: source_table,
        database_loads.warehouse_table: warehouse_table,
        database_loads.raw_table: raw_table,
        database_loads.daily_table: daily_table,
    }
    for table_factory, name in table_names.items():
        if name:
            table_factory(database, name).create()


@command
def adopt(spark: SparkSession, table: str, parquet: str) -> None:
    """Initialise a stored table from existing Parquet files without copying them."""
    _target(spark, table, StructType()).start_from(parquet)


@command
def folders(spark: SparkSession, table: str, unused: bool = False) -> None:
    """Print the data folders of a stored table's current version, or those it no longer references."""
    stored_table = StoredTable(spark, table, StructType())
    for folder in stored_table.unused_folders() if unused else stored_table.folders:
        print(folder)


@command
def list_queries(_spark: SparkSession) -> None:
    """Print the name and description of each query."""
    for name, query_def in find_queries().items():
        print(f"{name}: {query_def.run.__doc__}")


@command
def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a folder of input tables, and write its result as Parquet or show its first rows."""
    queries = find_queries()
    if name not in queries:
        raise SystemExit(f"unknown query {name!r}; see list-queries")
    result = queries[name].run(spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show()
