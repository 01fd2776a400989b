"""Statistics over ingested copies that give the same result before and after the raw table is compacted.

A compacted row represents `n_copies` ingested copies. Each function takes the DataFrame it will be applied to, and
treats each row as a single copy if the compaction columns are absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)


def n_copies(df: DataFrame) -> Column:
    """Return the number of ingested copies a row represents."""
    return _column_or_default(df, "n_copies", lit(1))


def last_copy_id(df: DataFrame) -> Column:
    """Return the raw id of a row's last copy."""
    return _column_or_default(df, "last_id", col("raw_id"))


def first_loaded_at(df: DataFrame) -> Column:
    """Return the earliest `loaded_at` of a row's copies."""
    return _column_or_default(df, "first_loaded_at", col("loaded_at"))


def last_landing(df: DataFrame) -> Column:
    """Return the latest `loaded_at` of a row's copies."""
    return _column_or_default(df, "last_loaded_at", col("loaded_at"))


def count_copies(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate expression that counts copies, optionally only those matching `condition`."""
    return F.sum(
        n_copies(df)
        if condition is None
        else when(condition, n_copies(df)).otherwise(0)
    )


def mean_of_copies(df: DataFrame, value: Column) -> Column:
    """Return an aggregate expression for the mean of `value`, weighted by copy count and ignoring nulls."""
    return try_divide(F.sum(value * n_copies(df)), count_copies(df, value.isNotNull()))


def explode_copies(df: DataFrame) -> DataFrame:
    """Explode to one row per copy, for operations that do not support weights."""
    return df.withColumn("copy_no", explode(sequence(lit(1), n_copies(df)))).drop(
        "copy_no", "n_copies"
    )


def _column_or_default(df: DataFrame, column: str, default: Column) -> Column:
    return coalesce(column, default) if column in df.columns else default
