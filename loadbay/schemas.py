"""Schema definitions for the input and stored tables.

All timestamps are TIMESTAMP_NTZ values in UTC, so results do not depend on the session or system time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTION_KEY = ["id"]
TRANSACTION_VALUES = ["customer_id", "last_status", "pos_origin", "pos_destination"]
ROUTE_COLUMNS = ["pos_origin", "pos_destination"]
AUDIT_COLUMNS = ["created_at", "updated_at", "deleted_at"]

TRANSACTIONS = schema_of(
    id=BIGINT,
    customer_id=BIGINT,
    last_status=TEXT,
    pos_origin=TEXT,
    pos_destination=TEXT,
)
WAREHOUSE = schema_of(
    TRANSACTIONS, created_at=TIMESTAMP, updated_at=TIMESTAMP, deleted_at=TIMESTAMP
)
ACTIVE_EXPORT = schema_of(TRANSACTIONS, created_at=TIMESTAMP, updated_at=TIMESTAMP)
SNAPSHOTS = schema_of(TRANSACTIONS, snapshot_ts=TIMESTAMP)
BATCHES = schema_of(schema_of(batch_id=BIGINT), TRANSACTIONS)
QUARANTINED_ROWS = schema_of(BATCHES, reasons=TEXT)
SYNC_RUNS = schema_of(run_ts=TIMESTAMP, run_kind=TEXT)
RECODE_RULES = schema_of(field_name=TEXT, from_value=TEXT, to_value=TEXT)
STATUS_TRACKING = schema_of(
    id=BIGINT,
    customer_id=BIGINT,
    last_status=TEXT,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    delivered_at=TIMESTAMP,
)

DAY_KEY = ["id", "runtime_date"]
MAX_METRIC_ID_LENGTH = 50

METRIC_FILES = schema_of(file_path=TEXT, arrived_at=TIMESTAMP, file_text=TEXT)
RAW_DOCUMENTS = schema_of(
    id=BIGINT, file_name=TEXT, json_content=TEXT, loaded_at=TIMESTAMP
)
COMPACTED_DOCUMENTS = schema_of(
    RAW_DOCUMENTS,
    last_id=BIGINT,
    n_copies=BIGINT,
    first_loaded_at=TIMESTAMP,
    last_loaded_at=TIMESTAMP,
)
QUARANTINED_DOCUMENTS = schema_of(RAW_DOCUMENTS, reason=TEXT)
SKIPPED_DOCUMENTS = schema_of(raw_id=BIGINT, fault=TEXT)
LANDED_FILES = schema_of(RAW_DOCUMENTS, file_path=TEXT)
QUARANTINED_FILES = schema_of(LANDED_FILES, reason=TEXT)
DAILY_METRICS = schema_of(id=TEXT, runtime_date=DATE, load_time=DOUBLE, message=TEXT)
FLAT_POINTS = schema_of(
    schema_of(raw_id=BIGINT, series_no=INT, point_no=INT), DAILY_METRICS
)
STAGED_POINTS = schema_of(schema_of(record_no=BIGINT), DAILY_METRICS)
HOURLY_METRICS = schema_of(
    id=TEXT,
    hour_start=TIMESTAMP,
    n_readings=BIGINT,
    load_time=DOUBLE,
    max_load_time=DOUBLE,
)
SLOW_INTERVALS = schema_of(
    id=TEXT, first_at=TIMESTAMP, last_at=TIMESTAMP, n_instants=BIGINT, peak_ms=DOUBLE
)
