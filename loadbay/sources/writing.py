"""Write helpers that collect metrics during the write, so row counts need no second pass."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

from loadbay.sources.buckets import Buckets
from loadbay.sources.filesystem import Location

_PARTITION_COLUMN = "part"


def write_measured(
    rows: DataFrame,
    folder: str,
    measures: Mapping[str, Column] | None = None,
    *,
    part: Column | None = None,
    buckets: Buckets | None = None,
    data_format: str = "parquet",
) -> dict[str, Any]:
    """Write rows to a new folder and return the row count (`n_rows`) along with the `measures` aggregates.

    If `part` is given, the output is partitioned by that expression. The aggregates are observed in the write tasks,
    whose metrics Spark counts only once, so they stay exact when tasks are retried.
    """
    metric_exprs = [
        expr.alias(name)
        for name, expr in {"n_rows": count("*"), **(measures or {})}.items()
    ]
    observation = Observation()
    observed_df = rows.observe(observation, *metric_exprs)
    if part is not None:
        observed_df.withColumn(_PARTITION_COLUMN, part).write.partitionBy(
            _PARTITION_COLUMN
        ).save(folder, data_format)
    elif buckets:
        buckets.write(observed_df, folder)
    else:
        observed_df.write.save(folder, data_format)
    return observation.get


def rebalance_for_write(rows: DataFrame, part: Column) -> DataFrame:
    """Rebalance rows by `part` so the number of output files depends on data size rather than task count.

    Adaptive query execution coalesces small partitions and splits skewed ones across several tasks.
    """
    return (
        rows.withColumn(_PARTITION_COLUMN, part)
        .hint("rebalance", _PARTITION_COLUMN)
        .drop(_PARTITION_COLUMN)
    )


def list_partition_folders(folder: Location) -> dict[str, str]:
    """Return the partition folders created by `write_measured`, keyed by partition value."""
    paths = [f"{folder.path}/{name}" for name in folder.names(f"{_PARTITION_COLUMN}=*")]
    return {part_of(path): path for path in paths}


def part_of(path: str) -> str | None:
    """Return the partition value in a folder path, or None for an unpartitioned folder."""
    column_name, _, value = path.rpartition("/")[2].partition("=")
    return value if column_name == _PARTITION_COLUMN and value else None
