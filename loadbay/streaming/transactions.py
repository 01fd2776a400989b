"""Streaming jobs over snapshot rows that may be late, duplicated or out of order.

The stored table holds the streaming state. Micro-batches are merged into it using only min and max aggregates, so
the merge is idempotent and independent of batch order. Only the ids in the batch are shuffled, and only the
partitions that contain them are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    pmod,
    shiftright,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from loadbay import schemas
from loadbay.functions.categories import DELIVERED, clean_status
from loadbay.functions.times import utc_literal
from loadbay.operators.cleaning import clean_categories
from loadbay.operators.merge import find_missing_rows
from loadbay.operators.snapshots import (
    SnapshotTimeline,
    get_latest_per_id,
    aggregate_versions,
)
from loadbay.schemas import (
    AUDIT_COLUMNS,
    TIMESTAMP,
    TRANSACTION_KEY,
    TRANSACTION_VALUES,
)
from loadbay.sources.stages import pin
from loadbay.sources.stored_table import StoredTable
from loadbay.sources.writing import rebalance_for_write
from loadbay.streaming.arrivals import start_stream

# Tables are partitioned by blocks of consecutive ids, which tend to arrive together.
_N_PARTITIONS = 64
_BLOCK_BITS = 12

# Each row also stores when the stream first and last saw it, and its audit timestamps from before the stream started.
_TRACKED_WAREHOUSE = schemas.schema_of(
    schemas.WAREHOUSE,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    baseline=schemas.schema_of(**dict.fromkeys(AUDIT_COLUMNS, TIMESTAMP)),
)


def start_status_tracking(
    snapshots: DataFrame,
    tracking: StoredTable,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track each id's latest customer and status, and its first-seen, last-seen and first-delivered timestamps."""

    def merge_batch(batch_df: DataFrame) -> None:
        versions_df = _aggregate_batch_versions(
            batch_df, ["customer_id", "last_status"]
        ).withColumn("last_status", clean_status())
        delivered_at = when(col("last_status") == DELIVERED, col("first_seen"))
        combined_df = _union_with_stored_rows(
            versions_df.withColumn("delivered_at", delivered_at),
            tracking,
            tracking.read,
        )
        tracking.upsert(
            get_latest_per_id(combined_df, "delivered_at").select(
                tracking.schema.names
            ),
            TRANSACTION_KEY,
            _id_partition(),
        )

    return start_stream(snapshots, merge_batch, progress, interval)


def start_sync(
    snapshots: DataFrame,
    warehouse: StoredTable,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the warehouse as if all snapshot rows received so far had been synced in chronological order.

    An id whose row is late appears soft-deleted. Audit timestamps are recomputed after each micro-batch, so the false
    deletion is fully reverted once the row arrives.
    """
    snapshot_times = warehouse.companion(
        "snapshot_times", schemas.schema_of(snapshot_ts=TIMESTAMP)
    )

    def merge_batch(batch_df: DataFrame) -> None:
        timeline = SnapshotTimeline.of(
            snapshot_times.read().union(batch_df.select("snapshot_ts"))
        )
        if timeline.length != snapshot_times.marks.get("n_times"):
            snapshot_times.replace(
                timeline.times.select("snapshot_ts").coalesce(1),
                n_times=timeline.length,
            )

        incoming_df = clean_categories(
            _aggregate_batch_versions(batch_df, TRANSACTION_VALUES)
        )
        merged_df = _with_audit_times(
            get_latest_per_id(
                _union_with_stored_rows(incoming_df, warehouse, read_with_baseline),
                "baseline",
            ),
            timeline,
        )
        if timeline.length == warehouse.marks.get("n_times", 0):
            warehouse.upsert(merged_df, TRANSACTION_KEY, _id_partition())
            return
        # Any id may be missing from a new snapshot, so also recompute audit timestamps for rows outside this batch,
        # without shuffling them.
        draft = warehouse.draft(
            rebalance_for_write(merged_df, _id_partition()), part=_id_partition()
        )
        unmatched_df = find_missing_rows(
            read_with_baseline(warehouse.folders),
            warehouse.read(draft.folders),
            TRANSACTION_KEY,
        )
        audited_df = _with_audit_times(unmatched_df, timeline)
        warehouse.revise(
            warehouse.folders,
            audited_df,
            draft,
            _id_partition(),
            n_times=timeline.length,
        )

    def read_with_baseline(folders: Sequence[str]) -> DataFrame:
        baseline = coalesce(
            "baseline", when(col("last_seen").isNull(), struct(*AUDIT_COLUMNS))
        )
        return warehouse.read(folders, _TRACKED_WAREHOUSE).withColumn(
            "baseline", baseline
        )

    return start_stream(snapshots, merge_batch, progress, interval)


def _id_partition() -> Column:
    return pmod(shiftright("id", _BLOCK_BITS), _N_PARTITIONS)


def _aggregate_batch_versions(
    batch_df: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    return aggregate_versions(
        batch_df.withColumns(
            dict.fromkeys(["first_seen", "last_seen"], col("snapshot_ts"))
        ),
        value_columns,
    )


def _union_with_stored_rows(
    versions_df: DataFrame,
    table: StoredTable,
    read_folders: Callable[[Sequence[str]], DataFrame],
) -> DataFrame:
    """Union a batch's versions with the stored rows for the same ids, reading only the affected partitions."""
    incoming = pin(versions_df, parts=collect_set(_id_partition()))
    existing_df = read_folders(table.folders_holding(incoming.measures["parts"])).join(
        incoming.rows, TRANSACTION_KEY, "left_semi"
    )
    return existing_df.unionByName(incoming.rows, allowMissingColumns=True)


def _with_audit_times(latest_df: DataFrame, timeline: SnapshotTimeline) -> DataFrame:
    baseline = col("baseline")
    was_seen = col("last_seen").isNotNull()
    unseen_deleted_at = coalesce(baseline["deleted_at"], utc_literal(timeline.first))
    audited_df = timeline.with_next_time(
        latest_df, "last_seen", "missed_at"
    ).withColumns(
        {
            "created_at": when(baseline.isNotNull(), baseline["created_at"]).otherwise(
                col("first_seen")
            ),
            "updated_at": coalesce("last_seen", baseline["updated_at"]),
            "deleted_at": when(was_seen, col("missed_at")).otherwise(unseen_deleted_at),
        }
    )
    return audited_df.select(_TRACKED_WAREHOUSE.names)
