"""Fuzzy string matching by edit distance, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    left,
    length,
    lit,
    sequence,
    shiftright,
    substr,
)


def with_gap_patterns(df: DataFrame, text_col: str, n_gaps: int) -> DataFrame:
    """Explode `text_col` into one row per placement of `n_gaps` gaps, each zero or one character wide.

    `pattern` is the array of segments around the gaps. Every insertion, deletion or substitution fits in one gap, so
    two strings share a pattern if and only if their edit distance is at most `n_gaps`. All strings with the same
    pattern therefore match each other, and any one of them can represent the group, regardless of its size.

    A string of length n has 2n + 1 patterns with one gap, and about 2n^2 with two.
    """
    segment_cols = [f"piece_{i}" for i in range(n_gaps)]
    split_df = df.withColumn("rest", col(text_col))
    for segment_col in segment_cols:
        # Even positions fall between characters; odd positions fall on a character.
        exploded_df = split_df.withColumn(
            "place", explode(sequence(lit(0), length("rest") * 2))
        )
        prefix = left("rest", shiftright("place", 1))
        suffix = substr("rest", shiftright(col("place") + 1, 1) + 1)
        split_df = exploded_df.withColumns({segment_col: prefix, "rest": suffix})
    return split_df.select(*df.columns, array(*segment_cols, "rest").alias("pattern"))
