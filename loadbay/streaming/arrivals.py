"""Streaming file sources and helpers for merging micro-batches into stored tables.

The loads accept arbitrarily late data, so no stream has a watermark. Without one, Spark's state store would grow
unbounded on the executors, so the streams keep their state in stored tables instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadbay.session import new_work_folder
from loadbay.sources.filesystem import Location
from loadbay.sources.json_files import list_json_files
from loadbay.sources.required_columns import read_with_required_columns
from loadbay.sources.stages import temporary_pins
from loadbay.sources.writing import write_measured, list_partition_folders


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder recursively. `max_bytes_per_batch` splits a backlog into micro-batches.

    A file with a missing column fails the stream before its micro-batch modifies any table.
    """
    # By default Spark ignores files more than a week older than the latest one it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return read_with_required_columns(
        lambda read_schema: reader.load(folder, "parquet", read_schema),
        schema,
        schema.names,
    )


def stream_json_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream whose micro-batches each list all `*.json` files under a folder, regardless of name or size.

    The landing job reads the files it has not yet ingested. Each file is read once and its modification time is used
    as its arrival time, so exporters should write it with a different suffix and then rename it.
    """
    trigger_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return list_json_files(trigger_df, folder, recursive=True)


def start_stream(
    stream_df: DataFrame,
    merge_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `merge_batch` on each micro-batch and checkpoints to `checkpoint_dir`.

    Without a trigger `interval` such as "1 minute", the query processes the available data and stops. On restart
    Spark replays the interrupted micro-batch, so `merge_batch` must be idempotent.
    """

    def run_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_pins(batch_df.sparkSession):
            merge_batch(batch_df)

    writer = stream_df.writeStream.foreachBatch(run_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=checkpoint_dir)


def replay_as_stream(
    df: DataFrame,
    batch_key: Column,
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> None:
    """Backfill a streaming job from a table, one value of `batch_key` at a time.

    `start_query` receives the stream and its checkpoint folder. It is called once per value and resumes from the
    checkpoint.
    """
    spark = df.sparkSession
    work_dir = new_work_folder(spark, "replay")
    write_measured(df, f"{work_dir}/waiting", part=batch_key)
    for partition, folder in list_partition_folders(
        Location(spark, f"{work_dir}/waiting")
    ).items():
        Location(spark, folder).move_to(f"{work_dir}/watched/{partition}")
        start_query(
            read_parquet_stream(spark, f"{work_dir}/watched", df.schema),
            f"{work_dir}/progress",
        ).awaitTermination()
