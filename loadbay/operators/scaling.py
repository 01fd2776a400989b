"""Size-based join and repartitioning strategies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    octet_length,
    struct,
    to_json,
)

from loadbay.sources.stages import StagedData, pin

BROADCAST_LIMIT_SETTING = "spark.loadbay.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# A file scan does not create splits smaller than this.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
# Below this size, a single task is faster than a shuffle.
_MIN_SHUFFLE_BYTES = 200 * 1024


@dataclass(frozen=True)
class Lookup(StagedData):
    """The lookup side of a many-to-one join whose other side may have skewed keys."""

    @property
    def for_join(self) -> DataFrame:
        """Return the DataFrame, broadcast if its measured size is within the session limit, else with a merge hint.

        Broadcasting avoids shuffling the other side. Above the limit, both sides feed the join directly from a
        shuffle, which lets adaptive query execution split a skewed key across tasks. It cannot do that for a side
        that comes directly from an aggregation.
        """
        limit = int(
            self.rows.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        return (
            broadcast(self.rows)
            if self.measures["n_bytes"] <= limit
            else self.rows.hint("merge")
        )


def materialize_lookup(df: DataFrame, **measures: Column) -> Lookup:
    """Materialize a DataFrame and measure its size as JSON, since compressed file sizes can be arbitrarily smaller."""
    n_bytes = coalesce(F.sum(octet_length(to_json(struct(*df.columns)))), lit(0))
    staged = pin(df, n_bytes=n_bytes, **measures)
    return Lookup(staged.rows, staged.n_rows, staged.measures)


def repartition_by_row_count(
    staged: StagedData, key: str, rows_per_task: int
) -> DataFrame:
    """Repartition by row count rather than byte size, before an operation that fans out rows."""
    parallelism = staged.rows.sparkSession.sparkContext.defaultParallelism
    return staged.rows.repartition(
        max(parallelism, staged.n_rows // rows_per_task), key
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition input whose files are too small for the scan to split, before expensive per-row processing.

    Input large enough to use every core is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    # The optimizer's estimate is based on file sizes and does not trigger a Spark job.
    n_bytes = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return (
        df.repartition(parallelism)
        if _MIN_SHUFFLE_BYTES < n_bytes < parallelism * _MIN_SPLIT_BYTES
        else df
    )
