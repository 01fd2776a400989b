"""Streaming ingestion and daily rollup of metric files.

The input is either rows of `file_path`, `arrived_at` and `file_text`, or a listing from `stream_json_file_listing`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from loadbay import schemas
from loadbay.functions.times import LOCAL_ZONE, local_date, month_label
from loadbay.operators.documents import decode_documents, explode_points
from loadbay.operators.merge import find_new_rows
from loadbay.operators.ordering import unique_id_above
from loadbay.operators.rollup import (
    combine_totals,
    build_daily_rollup,
    load_time_minutes,
    aggregate_point_totals,
)
from loadbay.operators.scaling import repartition_small_scan
from loadbay.plans.landing import last_raw_id
from loadbay.plans.metric_load import upsert_days
from loadbay.plans.run_report import Outcome, RunReport
from loadbay.schemas import DAY_KEY
from loadbay.sources.json_files import (
    file_name,
    has_json_suffix,
    pin_listing,
    read_files,
)
from loadbay.sources.stages import pin
from loadbay.sources.stored_table import StoredTable
from loadbay.sources.writing import rebalance_for_write
from loadbay.streaming.arrivals import start_stream

# Each micro-batch adds a folder. At this threshold the folders are compacted and their `file_path` values are
# recorded in a hash-partitioned ledger.
MAX_RECENT_FOLDERS = 8

_LEDGER_PARTS = 64
_PATHS = schemas.schema_of(file_path=schemas.TEXT)
_MESSAGE_TOTALS = schemas.schema_of(
    message=schemas.TEXT,
    total=schemas.DOUBLE,
    n_values=schemas.BIGINT,
    first_seen=schemas.schema_of(loaded_at=schemas.TIMESTAMP, file_path=schemas.TEXT),
)
# Each daily row stores its partial aggregates, so late data can update a day without rescanning history.
_DAYS_WITH_TOTALS = schemas.schema_of(
    schemas.DAILY_METRICS, totals=ArrayType(_MESSAGE_TOTALS)
)


def start_landing(
    files: DataFrame,
    raw: StoredTable,
    quarantine: StoredTable,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest each `*.json` path once, writing well-formed files to `raw` and malformed files to `quarantine`."""
    return start_stream(
        files,
        lambda batch_df: ingest_new_files(batch_df, raw, quarantine),
        progress,
        interval,
    )


def start_rollup(
    files: DataFrame,
    raw: StoredTable,
    quarantine: StoredTable,
    daily: StoredTable,
    progress: str,
    interval: str | None = None,
    zone: str = LOCAL_ZONE,
) -> StreamingQuery:
    """Ingest files as `start_landing` does, then update the rollup for every affected day, however old.

    A data point without a timestamp is assigned to its file's arrival date.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        ingest_new_files(batch_df, raw, quarantine)
        _update_daily_metrics(raw, daily, zone)

    return start_stream(files, merge_batch, progress, interval)


def ingest_new_files(
    files: DataFrame, raw: StoredTable, quarantine: StoredTable
) -> None:
    """Append files whose paths are in neither table, so replayed batches and redelivered files add no duplicates."""
    ledger = raw.companion("paths_seen", _PATHS)
    if (
        max(len(raw.recent_folders()), len(quarantine.recent_folders()))
        >= MAX_RECENT_FOLDERS
    ):
        _update_ledger_and_compact(ledger, raw, quarantine)
    # Materialize a listing: it is used more than once below and would change if files were added or removed meanwhile.
    is_listing = "file_text" not in files.columns
    incoming_df = (
        pin(files).rows if is_listing else files.filter(has_json_suffix("file_path"))
    )
    partitions = (
        incoming_df.agg(collect_set(_ledger_partition())).first()[0]
        if ledger.folders
        else []
    )
    seen_paths_df = _read_recent_paths(raw, quarantine).union(
        ledger.read(ledger.folders_holding(partitions))
    )
    new_files_df = find_new_rows(incoming_df, seen_paths_df, ["file_path"])
    if not is_listing:
        new_files_df = new_files_df.dropDuplicates(["file_path"])
    elif (listing := pin_listing(new_files_df)).n_rows:
        new_files_df = read_files(listing.rows, listing)
    else:
        return

    last_id = last_raw_id(raw)
    is_malformed = col("reason").isNotNull()
    validated_df = decode_documents(
        new_files_df.withColumnRenamed("file_text", "json_content")
    ).select(
        when(col("fault").isNull(), unique_id_above(last_id)).alias("id"),
        file_name("file_path").alias("file_name"),
        "json_content",
        col("arrived_at").alias("loaded_at"),
        "file_path",
        col("fault").alias("reason"),
    )
    valid_draft, invalid_draft = raw.draft_split(
        validated_df, is_malformed, quarantine, last_id=F.max("id")
    )
    if invalid_draft.n_rows:
        quarantine.publish(quarantine.folders + invalid_draft.folders)
    if valid_draft.n_rows:
        raw.publish(
            raw.folders + valid_draft.folders, last_id=valid_draft.measures["last_id"]
        )

    outcome = (
        Outcome.PUBLISHED
        if valid_draft.n_rows or invalid_draft.n_rows
        else Outcome.NOTHING_TO_DO
    )
    counts = {
        "files_landed": valid_draft.n_rows,
        "files_quarantined": invalid_draft.n_rows,
    }
    quarantined_df = (
        quarantine.read(invalid_draft.folders).select("file_path", "reason")
        if invalid_draft.n_rows
        else None
    )
    RunReport("landing stream", outcome, counts, set_aside=quarantined_df).logged()


def _ledger_partition() -> Column:
    return pmod(xxhash64("file_path"), _LEDGER_PARTS)


def _read_recent_paths(raw: StoredTable, quarantine: StoredTable) -> DataFrame:
    return raw.read(raw.recent_folders() + quarantine.recent_folders(), _PATHS)


def _update_ledger_and_compact(
    ledger: StoredTable, raw: StoredTable, quarantine: StoredTable
) -> None:
    """Record recently ingested paths in the ledger, then compact the recent folders.

    A failure between the two steps only causes duplicate ledger entries.
    """
    draft = ledger.draft(
        rebalance_for_write(_read_recent_paths(raw, quarantine), _ledger_partition()),
        part=_ledger_partition(),
    )
    ledger.publish(
        ledger.with_fewer_folders(
            ledger.folders + draft.folders, _ledger_partition(), MAX_RECENT_FOLDERS
        )
    )
    for table in (raw, quarantine):
        table.merge_recent(MAX_RECENT_FOLDERS, last_merged_id=last_raw_id(raw))


def _update_daily_metrics(raw: StoredTable, daily: StoredTable, zone: str) -> None:
    """Aggregate raw files above the daily table's high-water mark (`last_raw_id`) and upsert the affected days."""
    last_processed_id = daily.marks.get("last_raw_id", 0)
    last_id = last_raw_id(raw)
    if last_processed_id == last_id:
        return
    folders = (
        raw.recent_folders()
        if last_processed_id >= raw.marks.get("last_merged_id", 0)
        else raw.folders
    )
    unprocessed_df = raw.read(folders).filter(col("id") > last_processed_id).drop("id")
    points_df = explode_points(
        decode_documents(repartition_small_scan(unprocessed_df))
    ).withColumns(
        {
            "runtime_date": local_date(coalesce("observed_at", "loaded_at"), zone),
            "load_time": load_time_minutes(),
        }
    )
    # Taking the min of a struct forces a sort aggregate, so first reduce the points per file with a hash aggregate.
    file_totals_df = aggregate_point_totals(points_df, "loaded_at", "file_path")
    first_seen = struct(col("first_seen").alias("loaded_at"), "file_path")
    new_totals = pin(
        file_totals_df.withColumn("first_seen", first_seen).drop("file_path"),
        months=collect_set(month_label(col("runtime_date"))),
    )
    existing_df = daily.read(
        daily.folders_holding(new_totals.measures["months"]), _DAYS_WITH_TOTALS
    )
    existing_totals_df = existing_df.join(new_totals.rows, DAY_KEY, "left_semi").select(
        *DAY_KEY, inline("totals")
    )
    totals_df = combine_totals(existing_totals_df.unionByName(new_totals.rows))
    rollup_df = build_daily_rollup(
        totals_df, totals=collect_list(struct(*_MESSAGE_TOTALS.names))
    )
    upsert_days(daily, rollup_df, last_raw_id=last_id)
