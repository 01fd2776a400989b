"""Column helpers for array index spans: sorted, disjoint structs of zero-based `start` and exclusive `end`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    coalesce,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from loadbay.llm.corpus import let

SPANS = "array<struct<start: int, end: int>>"


def spans_or_empty(spans: Column) -> Column:
    """Return the spans, or an empty array if null."""
    return coalesce(spans, F.array().cast(SPANS))


def merge_windows(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent fixed-width windows into spans. `starts` may be unsorted and contain duplicates."""

    def merge(sorted_starts: Column) -> Column:
        def is_boundary(index: Column, offset: int) -> Column:
            return coalesce(
                F.abs(get(sorted_starts, index + offset) - sorted_starts[index])
                > width,
                lit(True),
            )

        first_starts = F.filter(sorted_starts, lambda _, index: is_boundary(index, -1))
        last_starts = F.filter(sorted_starts, lambda _, index: is_boundary(index, 1))
        return zip_with(
            first_starts,
            last_starts,
            lambda x, y: struct(x.alias("start"), (y + width).alias("end")),
        )

    return let(sort_array(starts), merge)


def covered_length(spans: Column) -> Column:
    """Return the total length of the spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans(items: Column, spans: Column) -> Column:
    """Remove the items covered by the spans, in linear time."""

    def concat_gaps(array: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(array))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(array, start + 1, end - start)
            )
        )

    return let(items, concat_gaps)


def window_starts(items: Column, width: int) -> Column:
    """Return the start index of every full sliding window of `width` items."""
    last_start = size(items) - width
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        F.array().cast("array<int>")
    )
