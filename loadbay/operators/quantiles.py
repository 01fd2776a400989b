"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, percentile, struct, when

from loadbay.operators.ordering import running_total
from loadbay.operators.scaling import materialize_lookup
from loadbay.sources.stages import pin

MAX_VALUES_PER_TASK = 200_000


def weighted_mean(value_col: str) -> Column:
    """Return a weighted mean aggregate expression for use with `exact_quantiles`."""
    return F.sum(col(value_col) * col("weight")) / F.sum("weight")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    aggregates: Mapping[str, Column] | None = None,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
    weight: Column | int = 1,
) -> DataFrame:
    """Return one row per group with linearly interpolated quantiles of `value_col`, which must be non-null.

    Each input row counts `weight` times. Rows are first aggregated by value, with the total frequency stored in a
    `weight` column. `aggregates` are additional expressions evaluated over these pre-aggregated rows.

    Spark's `percentile` holds all distinct values of a group in one task's memory, so it is used only for groups with
    at most `max_values_per_task` distinct values. Larger groups use distributed ranking, with the same result.
    """
    extra_aggs = [column.alias(name) for name, column in (aggregates or {}).items()]

    def compute_in_memory(values_df: DataFrame) -> DataFrame:
        results = percentile(value_col, list(quantiles.values()), col("weight"))
        return values_df.groupBy(*keys).agg(
            *[results[i].alias(name) for i, name in enumerate(quantiles)], *extra_aggs
        )

    weighted = pin(df.groupBy(*keys, value_col).agg(F.sum(lit(weight)).alias("weight")))
    if weighted.n_rows <= max_values_per_task:
        return compute_in_memory(weighted.rows)

    group_key = struct(*keys)
    sizes_df = weighted.rows.groupBy(*keys).agg(
        count("*").alias("n_values"), F.sum("weight").alias("group_weight")
    )
    oversized_df = sizes_df.filter(col("n_values") > max_values_per_task).select(
        group_key.alias("group"), "group_weight"
    )
    large_groups = materialize_lookup(oversized_df)
    if not large_groups.n_rows:
        return compute_in_memory(weighted.rows)

    in_large_group = group_key == col("group")
    large_groups_df = weighted.rows.join(large_groups.for_join, in_large_group).drop(
        "group"
    )
    ranked_df = running_total(
        large_groups_df, [value_col], col("weight"), "rank_end", per=keys
    )
    quantile_aggs = [
        _interpolate_quantile(value_col, fraction).alias(name)
        for name, fraction in quantiles.items()
    ]
    small_groups_df = weighted.rows.join(
        large_groups.for_join, in_large_group, "left_anti"
    )
    return compute_in_memory(small_groups_df).unionByName(
        ranked_df.groupBy(*keys).agg(*quantile_aggs, *extra_aggs)
    )


def _interpolate_quantile(value_col: str, fraction: float) -> Column:
    """Interpolate a quantile from rows that each cover a range of zero-based ranks ending at `rank_end` (exclusive)."""
    position = (col("group_weight") - 1) * fraction
    lower = F.min(when(col("rank_end") > floor(position), col(value_col)))
    upper = F.min(when(col("rank_end") > ceil(position), col(value_col)))
    return lower + (upper - lower) * F.max(position - floor(position))
