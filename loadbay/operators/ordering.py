"""Running totals and sequential ids for datasets too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from loadbay.operators.scaling import materialize_lookup
from loadbay.sources.stages import pin

_ROW_BITS = 33
_MAX_PARTITIONS = 1 << 20


def running_total(
    df: DataFrame,
    order_by: Sequence[str],
    weight: Column,
    output_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of `weight`, including the current row. `order_by` must be unique within a `per` group.

    A plain window sends a whole group to one task. Instead, the rows are range-partitioned into roughly equal parts,
    and each partition's running total is computed independently, then offset by the totals of preceding partitions.
    """
    partitioned_df = df.repartitionByRange(*per, *order_by).withColumn(
        "range_no", spark_partition_id()
    )
    staged = pin(partitioned_df, last_range=F.max("range_no"))
    range_window = (
        Window.partitionBy(*per, "range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = staged.rows.withColumn(output_col, F.sum(weight).over(range_window))

    if staged.measures["last_range"]:
        # A struct join key also matches when a grouping column is null.
        range_key = struct(*per, "range_no")
        preceding = (
            Window.partitionBy(*per)
            .orderBy("range_no")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        ranges_df = staged.rows.groupBy(*per, "range_no").agg(
            F.sum(weight).alias("range_total")
        )
        offsets_df = ranges_df.select(
            range_key.alias("range_key"),
            F.sum("range_total").over(preceding).alias("carried"),
        )
        totals_df = totals_df.join(
            materialize_lookup(offsets_df).for_join, range_key == col("range_key")
        )
        totals_df = totals_df.withColumn(
            output_col, col(output_col) + coalesce("carried", lit(0))
        )
    return totals_df.select(*df.columns, output_col)


def assign_serial_ids(
    df: DataFrame, order_by: Sequence[str], last_id: int = 0
) -> DataFrame:
    """Add a gapless sequential `id` starting at `last_id + 1`. `order_by` must be unique and non-null.

    Only the ordering columns are sorted. The ids are then joined back to the full rows, which may be large.
    """
    positions_df = running_total(df.select(*order_by), order_by, lit(1), "position")
    return df.join(positions_df, list(order_by)).select(
        (col("position") + last_id).alias("id"), *df.columns
    )


def unique_id_above(last_id: int) -> Column:
    """Generate ids above `last_id` that are unique within one write. They have gaps, but need no sort or extra pass.

    Swaps the row and partition bits of `monotonically_increasing_id`, which would reserve 2^33 ids per partition.
    """
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    return row_index * _MAX_PARTITIONS + spark_partition_id() + (last_id + 1)
