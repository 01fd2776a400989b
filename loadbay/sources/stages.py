"""Staging helpers that materialize intermediate results between pipeline steps."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from loadbay.session import new_work_folder
from loadbay.sources.buckets import Buckets
from loadbay.sources.filesystem import Location
from loadbay.sources.stored_table import StoredTable
from loadbay.sources.writing import write_measured

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


@dataclass(frozen=True)
class StagedData:
    """A DataFrame backed by staged files, with the metrics collected during the write."""

    rows: DataFrame
    n_rows: int
    measures: Mapping[str, Any]


def pin(rows: DataFrame, **measures: Column) -> StagedData:
    """Materialize `rows` as Parquet in the shared folder.

    This truncates the lineage, survives executor loss and gives downstream joins accurate size statistics.
    """
    folder = temporary_folder(rows.sparkSession, "pinned")
    metrics = write_measured(rows, folder, measures)
    return StagedData(
        rows.sparkSession.read.schema(rows.schema).parquet(folder),
        metrics["n_rows"],
        metrics,
    )


def temporary_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new work folder path, registered for cleanup by the enclosing `temporary_pins` block, if any."""
    folder = new_work_folder(spark, purpose)
    _temporary_folders.get([]).append(folder)
    return folder


@contextmanager
def temporary_pins(spark: SparkSession) -> Iterator[None]:
    """Delete the folders that `pin` creates in this block on successful exit. They must not be read afterwards."""
    token = _temporary_folders.set(folders := [])
    try:
        yield
    finally:
        _temporary_folders.reset(token)
    for folder in folders:
        Location(spark, folder).remove()


def parquet_stage(
    rows: DataFrame, path: str, buckets: Buckets | None = None
) -> StagedData:
    """Overwrite the Parquet staging table at `path` and read it back, bucketed if `buckets` is given."""
    stage = StoredTable(rows.sparkSession, path, rows.schema, buckets=buckets)
    return _replace_stage(stage, buckets.arrange(rows) if buckets else rows)


def json_records_stage(rows: DataFrame, path: str) -> StagedData:
    """Overwrite the JSON Lines staging table at `path` and read it back."""
    return _replace_stage(
        StoredTable(rows.sparkSession, path, rows.schema, "json"), rows
    )


def _replace_stage(stage: StoredTable, rows: DataFrame) -> StagedData:
    draft = stage.replace(rows)
    return StagedData(stage.read(), draft.n_rows, draft.measures)
