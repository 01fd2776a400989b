"""Streaming aggregations over raw documents that may contain duplicate readings."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    floor,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from loadbay import schemas
from loadbay.functions.numbers import ms_to_minutes
from loadbay.functions.times import epoch_seconds, month_label, start_of_hour
from loadbay.operators.documents import explode_readings, decode_raw_rows
from loadbay.operators.merge import find_new_rows
from loadbay.operators.scaling import materialize_lookup
from loadbay.sources.stages import pin
from loadbay.sources.stored_table import StoredTable
from loadbay.sources.writing import rebalance_for_write, part_of
from loadbay.streaming.arrivals import start_stream

SLOW_THRESHOLD_MS = 5000.0
MAX_INTERVAL_GAP = timedelta(minutes=30)
# Each micro-batch adds a folder to every month it touches. Above this limit, a month is compacted into one folder.
LEDGER_FOLDERS_PER_MONTH = 30

_HOUR_KEY = ["id", "hour_start"]
_READINGS_SCHEMA = schemas.schema_of(
    id=schemas.TEXT, observed_at=schemas.TIMESTAMP, value_ms=schemas.DOUBLE
)
# Sentinel value that never occurs in a real reading and never affects a maximum.
_INSTANT_MARKER = -math.inf


def start_hourly_figures(
    raw_documents: DataFrame,
    hourly: StoredTable,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the count, mean and maximum of each metric's distinct readings per UTC hour."""

    def upsert_hourly(
        readings_df: DataFrame, months: list[str], metadata: dict[str, int]
    ) -> None:
        minutes = ms_to_minutes(col("value_ms"))
        partials_df = readings_df.select(
            "id", start_of_hour(col("observed_at")), lit(1), minutes, minutes
        )
        updates_df = pin(
            _merge_hourly_aggregates(partials_df.toDF(*hourly.schema.names))
        ).rows
        existing_df = hourly.read(hourly.folders_holding(months)).join(
            updates_df, _HOUR_KEY, "left_semi"
        )
        hourly.upsert(
            _merge_hourly_aggregates(existing_df.union(updates_df)),
            _HOUR_KEY,
            month_label(col("hour_start")),
            **metadata,
        )

    process_readings = _make_deduplicating_handler(hourly, upsert_hourly)
    return start_stream(
        raw_documents,
        lambda batch_df: process_readings(_extract_readings(batch_df)),
        progress,
        interval,
    )


def start_slow_spells(
    raw_documents: DataFrame,
    spells: StoredTable,
    progress: str,
    interval: str | None = None,
    slow_above_ms: float = SLOW_THRESHOLD_MS,
    gap: timedelta = MAX_INTERVAL_GAP,
) -> StreamingQuery:
    """Sessionize each metric's slow readings into intervals in which consecutive readings are at most `gap` apart.

    A late reading can extend an interval or merge two. Spark's session windows would need a watermark to emit results,
    so each micro-batch is merged with the stored intervals within `gap` of its time range. Intervals are partitioned
    by end month.
    """

    def upsert_intervals(
        readings_df: DataFrame, _months: list[str], metadata: dict[str, int]
    ) -> None:
        incoming = pin(
            _aggregate_slot_intervals(readings_df, gap),
            first_month=F.min(month_label(col("first_at") - lit(gap))),
        )
        folders = [
            folder
            for folder in spells.folders
            if _ends_in_or_after(folder, incoming.measures["first_month"])
        ]
        bounds_df = incoming.rows.groupBy("id").agg(
            F.min("first_at") - lit(gap), F.max("last_at") + lit(gap)
        )
        lookup_df = materialize_lookup(bounds_df.toDF("metric", "low", "high")).for_join
        existing_df = spells.read(folders)
        overlaps = expr("id = metric AND last_at >= low AND first_at <= high")

        end_month = month_label(col("last_at"))
        merged_df = merge_intervals(
            existing_df.join(lookup_df, overlaps, "left_semi").unionByName(
                incoming.rows
            ),
            gap,
        )
        draft = spells.draft(rebalance_for_write(merged_df, end_month), part=end_month)
        spells.revise(
            folders,
            existing_df.join(lookup_df, overlaps, "left_anti"),
            draft,
            end_month,
            **metadata,
        )

    def merge_batch(batch_df: DataFrame) -> None:
        slow_df = _extract_readings(batch_df).filter(col("value_ms") > slow_above_ms)
        # Add a sentinel row per reading. Deduplication keeps one per metric and timestamp, so each is counted once.
        process_readings(
            slow_df.withColumn(
                "value_ms", explode(array("value_ms", lit(_INSTANT_MARKER)))
            )
        )

    process_readings = _make_deduplicating_handler(spells, upsert_intervals)
    return start_stream(raw_documents, merge_batch, progress, interval)


def _merge_hourly_aggregates(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy(_HOUR_KEY).agg(
        F.sum("n_readings").alias("n_readings"),
        (F.sum(col("load_time") * col("n_readings")) / F.sum("n_readings")).alias(
            "load_time"
        ),
        F.max("max_load_time").alias("max_load_time"),
    )


def _ends_in_or_after(folder: str, month: int) -> bool:
    return int(part_of(folder) or month) >= month


def _extract_readings(raw_documents: DataFrame) -> DataFrame:
    return explode_readings(decode_raw_rows(raw_documents)).select(
        _READINGS_SCHEMA.names
    )


def _make_deduplicating_handler(
    target: StoredTable,
    update_target: Callable[[DataFrame, list[str], dict[str, int]], None],
) -> Callable[[DataFrame], None]:
    """Return a handler that calls `update_target` with unseen readings, their months and the metadata it must publish.

    A companion ledger table, partitioned by month, stores the readings seen so far. It is published first and records
    the folders not yet applied to the target, so a failure between the two commits cannot lose or duplicate a reading.
    """
    ledger = target.companion("readings_seen", _READINGS_SCHEMA)
    month = month_label(col("observed_at"))

    def get_pending_folders() -> list[str]:
        return (
            ledger.marks["newest"]
            if ledger.version > target.marks.get("ledger_version", 0)
            else []
        )

    def process_readings(readings_df: DataFrame) -> None:
        incoming = pin(readings_df.distinct(), months=collect_set(month))
        seen_df = ledger.read(ledger.folders_holding(incoming.measures["months"]))
        draft = ledger.draft(
            rebalance_for_write(
                find_new_rows(incoming.rows, seen_df, _READINGS_SCHEMA.names), month
            ),
            part=month,
        )
        if draft.n_rows:
            compacted_folders = ledger.with_fewer_folders(
                ledger.folders, month, LEDGER_FOLDERS_PER_MONTH
            )
            ledger.publish(
                compacted_folders + draft.folders,
                newest=get_pending_folders() + draft.folders,
            )
        if folders := get_pending_folders():
            update_target(
                ledger.read(folders),
                [*map(part_of, folders)],
                {"ledger_version": ledger.version},
            )

    return process_readings


def _aggregate_slot_intervals(readings_df: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate readings to one row per metric and tumbling window of length `gap`.

    This is safe because readings in the same window always belong to the same interval.
    """
    return (
        readings_df.groupBy(
            "id",
            floor(epoch_seconds("observed_at") / int(gap.total_seconds())).alias(
                "slot"
            ),
        )
        .agg(
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("last_at"),
            count_if(col("value_ms") == _INSTANT_MARKER).alias("n_instants"),
            F.max("value_ms").alias("peak_ms"),
        )
        .drop("slot")
    )


def merge_intervals(spells: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each metric's intervals that overlap or are at most `gap` apart.

    The number of intervals per metric is bounded by the time range covered.
    """
    window = Window.partitionBy("id").orderBy("first_at", "last_at")
    merge_cutoff = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(gap)
    return (
        spells.withColumn("starts", col("first_at") > merge_cutoff)
        .withColumn("spell_no", count_if("starts").over(window))
        .groupBy("id", "spell_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_instants").alias("n_instants"),
            F.max("peak_ms").alias("peak_ms"),
        )
        .drop("spell_no")
    )
