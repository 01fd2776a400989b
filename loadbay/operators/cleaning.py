"""Row-level cleaning of extracted data. None of these transformations shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from loadbay.functions.categories import (
    PLACE_RECODES,
    STATUS_RECODES,
    clean_category,
    recode_values,
)
from loadbay.functions.times import utc_literal

Recodes = Mapping[str, Mapping[str, str]]

TRANSACTION_RECODES: Recodes = {
    "last_status": STATUS_RECODES,
    "pos_origin": PLACE_RECODES,
    "pos_destination": PLACE_RECODES,
}
CATEGORY_COLUMNS = list(TRANSACTION_RECODES)


def clean_categories(
    df: DataFrame, recodes: Recodes = TRANSACTION_RECODES
) -> DataFrame:
    """Clean each column in `recodes`: fill nulls with UNKNOWN, convert to upper case, then apply its value mapping."""
    # Use two projections: a recode references its input twice, so Spark would otherwise upper-case it twice.
    normalised = df.withColumns({name: clean_category(name) for name in recodes})
    return normalised.withColumns(
        {name: recode_values(col(name), mapping) for name, mapping in recodes.items()}
    )


def add_snapshot_timestamp(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Add `snapshot_ts`, the timestamp of the run that extracted the rows."""
    return df.withColumn("snapshot_ts", utc_literal(run_ts))


def add_audit_timestamps(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Set `created_at` and `updated_at` to the run timestamp."""
    return df.withColumns(
        {"created_at": utc_literal(run_ts), "updated_at": utc_literal(run_ts)}
    )


def project_to_target(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match the target schema, filling missing columns with null."""
    source_columns = {name: col(name) for name in df.columns}
    return df.select(
        [
            source_columns.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        ]
    )


def filter_active_rows(df: DataFrame) -> DataFrame:
    """Return the rows that are not soft-deleted."""
    return df.filter(col("deleted_at").isNull())


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.filter(reduce(and_, [col(name).isNotNull() for name in keys]))
