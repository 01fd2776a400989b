"""DuckDB SQL fragments shared across queries."""

from __future__ import annotations

from loadbay.queries.workspace import METRIC_LOAD_TIME, SYNC_TIME

SYNC_TS = f"TIMESTAMP '{SYNC_TIME}'"
LOAD_TS = f"TIMESTAMP '{METRIC_LOAD_TIME}'"
LOAD_DATE = f"DATE '{METRIC_LOAD_TIME.date()}'"
VALUE_COLUMNS = "customer_id, last_status, pos_origin, pos_destination"


def clean_status(column: str) -> str:
    """Build an expression that normalizes a status column."""
    return f"CASE upper({column}) WHEN 'DELIVRD' THEN 'DELIVERED' ELSE coalesce({upper(column)}, 'UNKNOWN') END"


def clean_location(column: str) -> str:
    """Build an expression that normalizes a location column."""
    recodes = "WHEN 'JKT' THEN 'JAKARTA' WHEN 'BDG' THEN 'BANDUNG'"
    return (
        f"CASE upper({column}) {recodes} ELSE coalesce({upper(column)}, 'UNKNOWN') END"
    )


def upper(column: str) -> str:
    """Build an uppercase expression that expands ß to SS, since DuckDB only maps characters one-to-one."""
    return f"upper(replace({column}, 'ß', 'ss'))"


def cleaned(table: str) -> str:
    """Build a subquery that normalizes the status and location columns of a transactions table."""
    return f"""(SELECT * REPLACE (
        {clean_status("last_status")} AS last_status,
        {clean_location("pos_origin")} AS pos_origin,
        {clean_location("pos_destination")} AS pos_destination) FROM {table})"""


def local_date(utc_timestamp: str) -> str:
    """Build an expression that converts a UTC timestamp to the local date in Jakarta."""
    return f"CAST({utc_timestamp} + INTERVAL 7 HOUR AS DATE)"


def audited_merge_sql(batch: str, deletion_ts: str) -> str:
    """Build a query that upserts `batch` and soft-deletes missing ids. The batch must have all warehouse columns."""
    return f"""
SELECT b.* REPLACE (CASE WHEN w.id IS NULL THEN b.created_at ELSE w.created_at END AS created_at)
FROM {batch} b LEFT JOIN warehouse_transactions w ON w.id = b.id
UNION ALL
SELECT * REPLACE (coalesce(deleted_at, {deletion_ts}) AS deleted_at)
FROM warehouse_transactions WHERE id NOT IN (SELECT id FROM {batch})"""


def replay_snapshots_sql(snapshots: str) -> str:
    """Build a query for the warehouse state after syncing the cleaned snapshots in chronological order."""
    return f"""
WITH seen AS (SELECT DISTINCT * FROM {snapshots}),
times AS (SELECT DISTINCT snapshot_ts AS ts FROM seen),
newest AS (
    SELECT id, {VALUE_COLUMNS}, min(snapshot_ts) OVER (PARTITION BY id) AS created_at, snapshot_ts AS updated_at
    FROM seen QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY id)),
outcome AS (SELECT *, (SELECT min(ts) FROM times WHERE ts > updated_at) AS deleted_at FROM newest)
{audited_merge_sql("outcome", "(SELECT min(ts) FROM times)")}"""


EXCEEDS_MAX_LENGTH = "(length(last_status) > 20 OR length(pos_origin) > 50 OR length(pos_destination) > 50)"
AUDIT_TIMESTAMPS = (
    f"{SYNC_TS} AS created_at, {SYNC_TS} AS updated_at, NULL::TIMESTAMP AS deleted_at"
)

# One row per id and snapshot, including snapshots from which the id is absent.
SNAPSHOT_GRID = f"""
seen AS (SELECT DISTINCT * FROM {cleaned("transaction_snapshots")}),
times AS (
    SELECT snapshot_ts, lead(snapshot_ts) OVER (ORDER BY snapshot_ts) AS next_ts
    FROM (SELECT DISTINCT snapshot_ts FROM seen)),
grid AS (
    SELECT *, customer_id IS NOT NULL AS present
    FROM (SELECT id, unnest((SELECT list(snapshot_ts) FROM times)) AS snapshot_ts FROM (SELECT DISTINCT id FROM seen))
    JOIN times USING (snapshot_ts) LEFT JOIN seen USING (id, snapshot_ts))"""
WINDOW_BY_ID = "WINDOW by_id AS (PARTITION BY id ORDER BY snapshot_ts)"

JSON_FILES = """(
    SELECT file_path, arrived_at, file_text AS json_content, regexp_extract(file_path, '[^/]*$') AS file_name,
           regexp_extract(file_path, '^(.*)/', 1) AS folder
    FROM metric_files WHERE lower(file_path) LIKE '%.json')"""
RAW_DOCUMENTS = (
    "(SELECT id AS raw_id, file_name, json_content, loaded_at FROM raw_documents)"
)
INBOX_DOCUMENTS = f"""(
    SELECT (SELECT coalesce(max(id), 0) FROM raw_documents) + row_number() OVER (ORDER BY file_name) AS raw_id,
           file_name, json_content, {LOAD_TS} AS loaded_at
    FROM {JSON_FILES} WHERE folder = 'inbox')"""
HISTORY_AND_INBOX = f"(SELECT *, false AS is_new FROM {RAW_DOCUMENTS} UNION ALL SELECT *, true FROM {INBOX_DOCUMENTS})"
INBOX_IS_VALID = "NOT EXISTS (SELECT 1 FROM judged WHERE is_new AND fault IS NOT NULL)"
MEASURED_DAYS = (
    "(SELECT * FROM daily_metrics WHERE isfinite(load_time) AND load_time > 0)"
)


def json_type(value: str) -> str:
    """Build an expression that returns a value's JSON type name."""
    return f"lower(regexp_replace(replace(json_type({value}), 'VARCHAR', 'string'), 'U?BIGINT|DOUBLE', 'number'))"


def format_stored_json(compact_json: str) -> str:
    """Build an expression that converts compact JSON to the spaced, ASCII-escaped format of stored messages."""
    spaced_json = rf"""array_to_string([CASE WHEN t IN (',', ':') THEN t || ' ' ELSE t END
        FOR t IN regexp_extract_all({compact_json}, '"(?:[^"\\]|\\.)*"|.')], '')"""
    return rf"""array_to_string([CASE
        WHEN unicode(c) < 127 THEN c
        WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
        ELSE printf('\u%04x\u%04x', 55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024) END
        FOR c IN regexp_extract_all({spaced_json}, '.')], '')"""


def documents(source: str = RAW_DOCUMENTS, other_formats: tuple[str, ...] = ()) -> str:
    """Build the `judged`, `series`, `points` and `readings` CTEs from a source with a `json_content` column."""

    def parse_timestamp(text: str) -> str:
        iso_timestamp = rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - coalesce(
                try_cast(ltrim(regexp_extract({text}, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL), INTERVAL 0 HOUR)
            END"""
        return (
            f"coalesce({iso_timestamp}, try_strptime({text}, {list(other_formats)}))"
            if other_formats
            else iso_timestamp
        )

    return rf"""
judged AS MATERIALIZED (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'invalid_json'
        WHEN json_type(doc) <> 'OBJECT' OR json_type(doc, '$.MetricDataResults') <> 'ARRAY' OR list_bool_or([
            json_type(s) <> 'OBJECT' OR json_type(s, '$.Id') NOT IN ('VARCHAR', 'NULL')
            OR json_type(s, '$.Timestamps') NOT IN ('ARRAY', 'NULL')
            OR json_type(s, '$.Values') NOT IN ('ARRAY', 'NULL') FOR s IN results]) THEN 'bad_shape'
        WHEN list_bool_or([length(json_extract_string(s, '$.Id')) > 50 FOR s IN results]) THEN 'long_id'
        WHEN list_bool_or([t <> '' AND {parse_timestamp("t")} IS NULL
            FOR t IN json_extract_string(doc, '$.MetricDataResults[*].Timestamps[*]')]) THEN 'bad_timestamp'
        END AS fault,
        {format_stored_json("coalesce(json_extract(doc, '$.Messages')::VARCHAR, '[]')")} AS message
    FROM (SELECT *, CASE WHEN json_valid(json_content) THEN json_content END AS doc,
                 json_extract(doc, '$.MetricDataResults[*]') AS results FROM {source})),
series AS (
    SELECT *, json_extract_string(entry, '$.Id') AS id, json_extract_string(entry, '$.Timestamps[*]') AS stamps,
           json_extract(entry, '$.Values[*]') AS amounts, len(stamps) AS n_stamps, len(amounts) AS n_amounts
    FROM (SELECT * EXCLUDE (json_content, doc, results), unnest(results) AS entry,
                 unnest(range(len(results)))::INT AS series_no FROM judged WHERE fault IS NULL)),
points AS (
    SELECT *, {parse_timestamp("stamp")} AS observed_at, CASE
        WHEN amount::VARCHAR = 'true' THEN 1
        WHEN regexp_full_match(lower(json_extract_string(amount, '$')), ' *([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan) *')
        THEN try_cast(trim(json_extract_string(amount, '$')) AS DOUBLE) END AS value_ms,
        coalesce(value_ms, 0) / 1000 / 60 AS load_time
    FROM (SELECT * EXCLUDE (entry, stamps, amounts), unnest(stamps) AS stamp, unnest(amounts) AS amount,
                 unnest(range(greatest(len(stamps), len(amounts), 1)))::INT AS point_no FROM series)),
readings AS (
    SELECT * FROM points
    WHERE id IS NOT NULL AND observed_at IS NOT NULL AND isfinite(value_ms) AND json_type(amount) <> 'BOOLEAN')"""


def dated_points_sql(fallback_date: str = LOAD_DATE, condition: str = "true") -> str:
    """Build a subquery that adds `runtime_date` to `points`, using `fallback_date` when the timestamp is null."""
    runtime_date = f"coalesce({local_date('observed_at')}, {fallback_date})"
    return f"(SELECT *, {runtime_date} AS runtime_date FROM points WHERE {condition})"


MEAN_LOAD_TIME = "coalesce(avg(load_time) FILTER (NOT isnan(load_time)), 'NaN'::DOUBLE)"


def daily_rollup_sql(points: str, order_by: str = "raw_id") -> str:
    """Build a subquery that aggregates dated points per metric and day, with messages sorted by `order_by`."""
    return f"""(
    SELECT id, runtime_date, {MEAN_LOAD_TIME} AS load_time,
           string_agg(message, '; ' ORDER BY {order_by}) FILTER (occurrence = 1) AS message
    FROM (SELECT *, row_number() OVER (PARTITION BY id, runtime_date, message ORDER BY {order_by}) AS occurrence
          FROM {points})
    WHERE id IS NOT NULL GROUP BY id, runtime_date)"""


def upsert_daily_sql(updates: str) -> str:
    """Build a query for the daily metrics table after upserting `updates`."""
    return f"SELECT * FROM {updates} UNION ALL SELECT * FROM daily_metrics ANTI JOIN {updates} USING (id, runtime_date)"


def nan_as_null(query: str) -> str:
    """Wrap a query to replace NaN load times with NULL, matching how a database stores daily rows."""
    return f"SELECT * REPLACE (CASE WHEN NOT isnan(load_time) THEN load_time END AS load_time) FROM ({query})"
