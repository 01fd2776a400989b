"""Key-based merges into a current-state table.

Keys must be unique and non-null on both sides, which `check_table_contract` verifies. Each merge is then a single
one-to-one join with no key skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from loadbay.functions.times import utc_literal
from loadbay.operators.cleaning import (
    TRANSACTION_RECODES,
    Recodes,
    clean_categories,
    drop_null_keys,
    project_to_target,
    add_audit_timestamps,
)
from loadbay.schemas import AUDIT_COLUMNS


def outer_join_by_key(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join the target and batch on `keys`. Use `stored` and `offered` to reference each side's columns."""
    left_df = target_df.withColumn("present", lit(True)).alias("stored")
    right_df = batch_df.withColumn("present", lit(True)).alias("offered")
    return left_df.join(right_df, list(keys), "full_outer")


def stored(name: str = "present") -> Column:
    """Return a target column from the join. Defaults to a flag that is null if the key is not in the target."""
    return col(f"stored.{name}")


def offered(name: str = "present") -> Column:
    """Return a batch column from the join. Defaults to a flag that is null if the key is not in the batch."""
    return col(f"offered.{name}")


def values_match(columns: Sequence[str]) -> Column:
    """Return a predicate for joined rows where both sides are present and null-safe equal on `columns`."""
    is_match = stored().isNotNull() & offered().isNotNull()
    for name in columns:
        is_match &= stored(name).eqNullSafe(offered(name))
    return is_match


def merge_snapshot(
    target_df: DataFrame,
    snapshot_df: DataFrame,
    keys: Sequence[str],
    absent_since: datetime | None,
    *,
    changed_only: bool = False,
) -> DataFrame:
    """Upsert, restore and soft-delete rows in a single join.

    Keys in the snapshot take its values and audit timestamps, except that existing keys keep their `created_at`.
    Target keys missing from the snapshot get `absent_since` as `deleted_at`, unless it is already set.
    With `changed_only`, active rows with unchanged values keep their `updated_at`.
    """
    value_cols = [
        name for name in target_df.columns if name not in (*keys, *AUDIT_COLUMNS)
    ]
    if missing_cols := {*keys, *value_cols, "created_at", "updated_at"} - set(
        snapshot_df.columns
    ):
        raise ValueError(f"the snapshot lacks the columns {sorted(missing_cols)}")

    is_upsert = offered().isNotNull()
    if changed_only:
        is_upsert &= ~(values_match(value_cols) & stored("deleted_at").isNull())

    merged = {
        name: when(is_upsert, offered(name)).otherwise(stored(name))
        for name in (*value_cols, "updated_at")
    }
    merged["created_at"] = when(stored(), stored("created_at")).otherwise(
        offered("created_at")
    )
    tombstone = coalesce(stored("deleted_at"), utc_literal(absent_since))
    merged["deleted_at"] = when(offered(), offered("deleted_at")).otherwise(tombstone)

    joined_df = outer_join_by_key(
        target_df, project_to_target(snapshot_df, target_df.schema), keys
    )
    return joined_df.select(
        [
            name if name in keys else merged[name].alias(name)
            for name in target_df.columns
        ]
    )


def upsert_keep_created(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert a batch that has audit timestamps. Existing keys keep their `created_at`; nothing is deleted."""
    return merge_snapshot(target_df, batch_df, keys, absent_since=None)


def upsert_sparse(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply `upsert_keep_created` for a staged batch that affects few rows of a large target.

    A full outer join always shuffles both sides, so only the matched target rows are joined. The rest avoid a shuffle
    whenever Spark finds the batch small enough to broadcast.
    """
    keyed_df = drop_null_keys(target_df, keys)
    merged_df = upsert_keep_created(
        keyed_df.join(batch_df, list(keys), "left_semi"), batch_df, keys
    )
    return find_missing_rows(keyed_df, batch_df, keys).unionByName(merged_df)


def find_missing_rows(
    target_df: DataFrame, snapshot_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is not in the snapshot."""
    return target_df.join(snapshot_df, list(keys), "left_anti").select(
        target_df.columns
    )


def find_new_rows(
    batch_df: DataFrame, history_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in a much larger history table.

    A plain anti join would shuffle the history. Here it is only scanned, provided Spark can broadcast the batch.
    """
    # Spark adds a null filter to only one of the two joins. Applying it explicitly lets both reuse the same shuffle.
    keyed_df = drop_null_keys(batch_df, keys)
    return find_missing_rows(
        keyed_df, history_df.join(keyed_df, list(keys), "left_semi"), keys
    )


def soft_delete(
    target_df: DataFrame, snapshot_df: DataFrame, keys: Sequence[str], run_ts: datetime
) -> DataFrame:
    """Set `deleted_at` on active rows missing from the snapshot, leaving everything else unchanged."""
    tombstone = coalesce(
        "deleted_at", when(col("in_snapshot").isNull(), utc_literal(run_ts))
    )
    return _set_deleted_at(target_df, snapshot_df, keys, tombstone)


def restore_deleted(
    target_df: DataFrame, snapshot_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Clear `deleted_at` on rows that reappear in the snapshot, leaving everything else unchanged."""
    return _set_deleted_at(
        target_df,
        snapshot_df,
        keys,
        when(col("in_snapshot").isNull(), col("deleted_at")),
    )


def _set_deleted_at(
    target_df: DataFrame,
    snapshot_df: DataFrame,
    keys: Sequence[str],
    deleted_at: Column,
) -> DataFrame:
    keys_df = snapshot_df.select(*keys).distinct().withColumn("in_snapshot", lit(True))
    return (
        target_df.join(keys_df, list(keys), "left")
        .withColumn("deleted_at", deleted_at)
        .select(target_df.columns)
    )


def apply_tombstones(
    df: DataFrame, tombstones_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Copy `deleted_at` to active rows using a null-safe join. `tombstones_df` must have one row per key."""
    deleted_df = tombstones_df.filter(col("deleted_at").isNotNull()).alias("offered")
    joined_df = df.alias("stored").join(
        deleted_df, [stored(name).eqNullSafe(offered(name)) for name in keys], "left"
    )
    deleted_at = coalesce(stored("deleted_at"), offered("deleted_at"))
    return joined_df.select(
        [
            deleted_at.alias(name) if name == "deleted_at" else stored(name)
            for name in df.columns
        ]
    )


def upsert_composite_key(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert whole rows by key, keeping unmatched target rows."""
    return find_missing_rows(target_df, batch_df, keys).unionByName(
        batch_df.select(target_df.columns)
    )


def merge_if_not_empty(
    target_df: DataFrame,
    batch_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Merge unless the batch is empty. An empty extract indicates an outage, not that every row was deleted."""
    return target_df if batch_df.isEmpty() else merge_fn(target_df, batch_df)


def sync_snapshot(
    snapshot_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    run_ts: datetime,
    recodes: Recodes = TRANSACTION_RECODES,
) -> DataFrame:
    """Clean a raw snapshot, add audit timestamps and merge it into any table with audit columns. Nothing is written."""
    prepared_df = add_audit_timestamps(clean_categories(snapshot_df, recodes), run_ts)
    return merge_if_not_empty(
        target_df, prepared_df, lambda old, new: merge_snapshot(old, new, keys, run_ts)
    )
