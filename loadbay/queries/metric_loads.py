"""Jobs that write the raw metric documents table and the daily metrics table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from loadbay import schemas
from loadbay.functions.times import utc_literal
from loadbay.plans.database_loads import load_metrics_database
from loadbay.plans.landing import land_deliveries, land_folder
from loadbay.plans.metric_load import (
    flatten_points,
    load_metrics,
    load_points,
    load_stage_files,
    rebuild_from_latest_files,
    roll_up_history,
)
from loadbay.plans.raw_import import import_history
from loadbay.plans.raw_upkeep import compact_history, quarantine_documents
from loadbay.queries import sql_parts as sql
from loadbay.queries.workspace import (
    LAST_LANDING_TIME,
    METRIC_LOAD_TIME,
    deliver,
    input_in_database,
    new_inbox,
    new_table,
    create_table_from_input,
)
from loadbay.schemas import DAY_KEY
from loadbay.session import new_work_folder
from loadbay.sources.inputs import read_input
from loadbay.sources.jdbc import jdbc_snapshot_scan
from loadbay.sources.json_files import folder_name
from loadbay.sources.record_arrays import write_record_arrays
from loadbay.sources.stages import pin

MONTHLY_RUNS = [datetime(2025, 8, 1), LAST_LANDING_TIME, METRIC_LOAD_TIME]


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox, roll up the full history and return the daily table."""
    inbox = deliver(read_input(spark, data_dir, "metric_files"), new_inbox(spark))
    daily = create_table_from_input(spark, data_dir, "daily_metrics")
    load_metrics(
        inbox,
        create_table_from_input(spark, data_dir, "raw_documents"),
        daily,
        METRIC_LOAD_TIME,
    )
    return daily.read()


METRIC_ROLLUP_SQL = f"""
WITH {sql.documents(sql.HISTORY_AND_INBOX)},
days AS {sql.daily_rollup_sql(sql.dated_points_sql(condition=sql.INBOX_IS_VALID))}
{sql.upsert_daily_sql("days")}"""


def metric_rollup_monthly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table after three monthly loads of a growing inbox. Each run reopens the stored tables."""
    pending_df = read_input(spark, data_dir, "metric_files")
    inbox = new_inbox(spark)
    raw = new_table(spark, "raw", schemas.RAW_DOCUMENTS)
    daily = new_table(spark, "daily", schemas.DAILY_METRICS)
    for run_ts in MONTHLY_RUNS:
        has_arrived = col("arrived_at") <= utc_literal(run_ts)
        load_metrics(
            deliver(pending_df.filter(has_arrived), inbox),
            raw.reopened(),
            daily.reopened(),
            run_ts,
        )
        pending_df = pending_df.filter(~has_arrived)
    return daily.reopened().read()


_MONTHLY_LANDINGS = f"""(
    SELECT *, row_number() OVER (ORDER BY landed_at, file_name) AS raw_id
    FROM {sql.JSON_FILES} JOIN (SELECT run_ts AS landed_at FROM schedule) ON arrived_at <= landed_at
    WHERE folder = 'inbox')"""
_POINTS_OF_LAST_UPSERT = f"""(
    SELECT *, coalesce({sql.local_date("observed_at")}, {sql.local_date("run_ts")}) AS runtime_date
    FROM points JOIN schedule ON landed_at <= run_ts
    WHERE run_ts NOT IN (SELECT landed_at FROM judged WHERE fault IS NOT NULL)
    QUALIFY run_ts = max(run_ts) OVER (PARTITION BY id, runtime_date))"""
METRIC_ROLLUP_MONTHLY_RUNS_SQL = f"""
WITH schedule AS (SELECT unnest({[str(run_ts) for run_ts in MONTHLY_RUNS]})::TIMESTAMP AS run_ts),
{sql.documents(_MONTHLY_LANDINGS)}
SELECT * FROM {sql.daily_rollup_sql(_POINTS_OF_LAST_UPSERT)}"""


def metric_rollup_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metric load against database tables with an empty inbox and return the daily table."""
    with (
        input_in_database(spark, data_dir, "raw_documents") as raw,
        input_in_database(spark, data_dir, "daily_metrics") as daily,
    ):
        load_metrics_database(new_inbox(spark), raw, daily, METRIC_LOAD_TIME)
        return pin(jdbc_snapshot_scan(daily)).rows


METRIC_ROLLUP_DATABASE_SQL = f"""
WITH {sql.documents()}, days AS {sql.daily_rollup_sql(sql.dated_points_sql())}
{sql.nan_as_null(sql.upsert_daily_sql("days"))}"""


def metric_rollup_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rows upserted for the latest ingestion, with `was_stored` flagging keys that already existed."""
    raw = create_table_from_input(spark, data_dir, "raw_documents")
    daily = create_table_from_input(spark, data_dir, "daily_metrics")
    existing_keys_df = daily.read().select(*DAY_KEY, lit(True).alias("was_stored"))
    upserted_df = roll_up_history(
        raw, daily, LAST_LANDING_TIME, touched_since=LAST_LANDING_TIME
    ).details
    return upserted_df.join(existing_keys_df, DAY_KEY, "left").fillna(
        {"was_stored": False}
    )


METRIC_ROLLUP_INCREMENTAL_SQL = f"""
WITH {sql.documents()}, dated AS {sql.dated_points_sql(f"DATE '{LAST_LANDING_TIME.date()}'")}
SELECT days.*, stored.id IS NOT NULL AS was_stored
FROM {sql.daily_rollup_sql("dated")} days
SEMI JOIN (FROM dated WHERE loaded_at >= TIMESTAMP '{LAST_LANDING_TIME}') USING (id, runtime_date)
LEFT JOIN daily_metrics stored USING (id, runtime_date)"""


def metric_rollup_latest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the daily table using only the latest version of each file."""
    daily = new_table(spark, "daily", schemas.DAILY_METRICS)
    rebuild_from_latest_files(
        read_input(spark, data_dir, "raw_documents"), daily, METRIC_LOAD_TIME
    )
    return daily.read()


_IS_LATEST = "file_name IS NULL OR raw_id IN (SELECT max(raw_id) FROM judged WHERE fault IS NULL GROUP BY file_name)"
METRIC_ROLLUP_LATEST_FILES_SQL = f"WITH {sql.documents()} FROM {sql.daily_rollup_sql(sql.dated_points_sql(condition=_IS_LATEST))}"


def metric_rollup_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily rows of the landed history, with timestamps such as `3 Apr 2025 10:15` accepted too."""
    raw = create_table_from_input(spark, data_dir, "raw_documents")
    daily = new_table(spark, "daily", schemas.DAILY_METRICS)
    roll_up_history(raw, daily, METRIC_LOAD_TIME, free_form_dates=True)
    return daily.read()


METRIC_ROLLUP_FREE_FORM_DATES_SQL = f"""
WITH {sql.documents(other_formats=("%d %b %Y %H:%M", "%m/%d/%Y %H:%M", "%d/%m/%Y %H:%M"))}
FROM {sql.daily_rollup_sql(sql.dated_points_sql())}"""


def metric_file_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox and return the rows appended to the raw table."""
    raw = create_table_from_input(spark, data_dir, "raw_documents")
    n_existing_folders = len(raw.folders)
    land_folder(
        deliver(read_input(spark, data_dir, "metric_files"), new_inbox(spark)),
        raw,
        METRIC_LOAD_TIME,
    )
    return raw.read(raw.folders[n_existing_folders:])


METRIC_FILE_LANDING_SQL = f"""
WITH {sql.documents(sql.INBOX_DOCUMENTS)}
SELECT raw_id AS id, file_name, json_content, loaded_at FROM judged QUALIFY count(fault) OVER () = 0"""


def metric_delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered folder's validation result and the number of its files ingested into the raw table."""
    raw = new_table(spark, "raw", schemas.LANDED_FILES)
    validation_df = land_deliveries(
        read_input(spark, data_dir, "metric_files"), raw, METRIC_LOAD_TIME
    ).details
    file_counts_df = (
        raw.read()
        .groupBy(folder_name("file_path").alias("folder"))
        .agg(count("*").alias("n_landed"))
    )
    return validation_df.join(file_counts_df, "folder", "left").fillna({"n_landed": 0})


METRIC_DELIVERY_GATE_SQL = f"""
WITH {sql.documents(sql.JSON_FILES)}
SELECT folder, count(*) AS n_files, count(fault) AS n_bad, min(file_name) FILTER (fault IS NOT NULL) AS first_bad_file,
       CASE WHEN n_bad = 0 THEN n_files ELSE 0 END AS n_landed
FROM judged GROUP BY folder"""


def metric_points_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the points of all raw documents into a JSON staging table and read them back."""
    staging_table = new_table(spark, "points", schemas.FLAT_POINTS, "json")
    flatten_points(
        read_input(spark, data_dir, "raw_documents"), staging_table, METRIC_LOAD_TIME
    )
    return staging_table.read()


METRIC_POINTS_FLATTEN_SQL = f"""
WITH {sql.documents()}
SELECT raw_id, series_no, point_no, id, runtime_date, load_time, message FROM {sql.dated_points_sql()}"""


def metric_points_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending points from a JSON staging table and return the daily table."""
    staging_table = new_table(spark, "points", schemas.STAGED_POINTS, "json")
    staging_table.replace(read_input(spark, data_dir, "staged_points"))
    daily = create_table_from_input(spark, data_dir, "daily_metrics")
    load_points(staging_table, daily, order="record_no")
    return daily.read()


METRIC_POINTS_LOAD_SQL = f"""
WITH days AS (FROM {sql.daily_rollup_sql("staged_points", "record_no")} QUALIFY max(length(id)) OVER () <= 50)
{sql.upsert_daily_sql("days")}"""


def metric_stage_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending points from plain staging files and return the daily table with each row's source record count."""
    staging_dir = new_work_folder(spark, "stage-files")
    daily = create_table_from_input(spark, data_dir, "daily_metrics")
    write_record_arrays(read_input(spark, data_dir, "staged_points"), staging_dir)
    loaded_df = load_stage_files(staging_dir, daily).details
    if loaded_df is None:
        return daily.read().withColumn("n_records", lit(0).cast("long"))
    return (
        daily.read()
        .join(loaded_df.select(*DAY_KEY, "n_records"), DAY_KEY, "left")
        .fillna({"n_records": 0})
    )


METRIC_STAGE_FILE_LOAD_SQL = f"""
WITH counts AS (
    SELECT id, runtime_date, count(*) AS n FROM staged_points GROUP BY 1, 2 QUALIFY max(length(id)) OVER () <= 50)
SELECT loaded.*, coalesce(n, 0) AS n_records
FROM ({METRIC_POINTS_LOAD_SQL}) loaded LEFT JOIN counts USING (id, runtime_date)"""


def raw_history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the unvalidated landing table and return each row's validation result and assigned raw id."""
    raw = create_table_from_input(spark, data_dir, "raw_documents")
    quarantine = new_table(spark, "quarantine", schemas.QUARANTINED_DOCUMENTS)
    return import_history(
        read_input(spark, data_dir, "free_form_documents"), raw, quarantine
    ).details


# DuckDB accepts trailing commas, NaN and Infinity as valid JSON, so reject them explicitly.
RAW_HISTORY_IMPORT_SQL = r"""
WITH judged AS (
    SELECT *, regexp_replace(json_content, '"(?:[^"\\]|\\.)*"', '""', 'g') AS without_texts,
           CASE WHEN length(file_name) > 255 THEN 'long_name'
                WHEN NOT json_valid(json_content) OR regexp_matches(without_texts, '(?i),\s*[\]}]|nan|inf')
                THEN 'invalid_json' ELSE 'landed' END AS verdict
    FROM free_form_documents)
SELECT id AS offered_id, verdict,
       CASE verdict WHEN 'landed' THEN (SELECT coalesce(max(id), 0) FROM raw_documents)
            + row_number() OVER (PARTITION BY verdict ORDER BY id) END AS raw_id, file_name, loaded_at
FROM judged"""


def raw_document_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed documents from the raw table and return them with their rejection reasons."""
    quarantine = new_table(spark, "quarantine", schemas.QUARANTINED_DOCUMENTS)
    quarantine_documents(
        create_table_from_input(spark, data_dir, "raw_documents"), quarantine
    )
    return quarantine.read().drop("json_content")


RAW_DOCUMENT_QUARANTINE_SQL = f"""
WITH {sql.documents()}
SELECT raw_id AS id, file_name, loaded_at, fault AS reason FROM judged WHERE fault IS NOT NULL"""


def raw_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw table to one row per file version and return it."""
    raw = create_table_from_input(spark, data_dir, "raw_documents")
    compact_history(raw)
    return raw.read(schema=schemas.COMPACTED_DOCUMENTS).drop(
        "first_loaded_at", "last_loaded_at"
    )


RAW_HISTORY_COMPACTION_SQL = """
SELECT *, max(id) OVER copies AS last_id, count(*) OVER copies AS n_copies FROM raw_documents
WINDOW copies AS (PARTITION BY file_name, json_content) QUALIFY id = min(id) OVER copies"""
