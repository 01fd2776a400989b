"""Deduplicates sequences of lines across the corpus, keeping the first occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    inline,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from loadbay.llm.corpus import (
    KEY,
    WORD,
    document_key_columns,
    let,
    split_lines,
    join_document_results,
)
from loadbay.llm.spans import (
    covered_length,
    merge_windows,
    spans_or_empty,
    window_starts,
    remove_spans,
)
from loadbay.operators.scaling import materialize_lookup
from loadbay.sources.stages import pin

# Use two independent 64-bit hashes, since a single one would produce collisions on a web-scale corpus.
_HASH_COLUMNS = ("hash_a", "hash_b")


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from `text` every window of `window_lines` consecutive lines that duplicates an earlier window.

    Occurrences are ordered by document id, then by line number. Lines are split on line feeds and compared exactly.
    Windows overlap and are computed on the input text. Windows with no words are ignored, and a text shorter than
    `window_lines` has no windows. Adds the original `n_lines` (0 for null text), `removed_lines` (merged spans of line
    numbers) and their total length `n_removed`. See `corpus` for null ids, duplicate rows, column name collisions and
    empty input.
    """
    lines = split_lines(col("text"))

    def build_output_columns(spans: Column) -> dict[str, Column]:
        return {
            "text": when(spans.isNull(), col("text")).otherwise(
                array_join(remove_spans(lines, spans), "\n")
            ),
            "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
            "removed_lines": spans_or_empty(spans),
            "n_removed": covered_length(spans_or_empty(spans)),
        }

    return join_document_results(
        docs,
        _find_duplicate_windows(
            pin(_hash_line_windows(docs, window_lines)).rows, window_lines
        ),
        build_output_columns,
    )


def _hash_line_windows(docs: DataFrame, width: int) -> DataFrame:
    def hash_windows(lines: Column) -> Column:
        def hash_window(start: Column, window: Column) -> Column:
            hashes = [xxhash64(lit(name), window).alias(name) for name in _HASH_COLUMNS]
            return struct(
                start.alias("start"), *hashes, window.rlike(WORD).alias("has_word")
            )

        return transform(
            window_starts(lines, width),
            lambda start: let(
                array_join(F.slice(lines, start + 1, width), "\n"),
                lambda text: hash_window(start, text),
            ),
        )

    keyed_docs = docs.select(*document_key_columns(), "text")
    return (
        keyed_docs.select(*KEY, inline(let(split_lines(col("text")), hash_windows)))
        .filter("has_word")
        .drop("has_word")
    )


def _find_duplicate_windows(windows: DataFrame, width: int) -> DataFrame:
    """Return the line spans of each document that duplicate an earlier window.

    Counts use map-side partial aggregation, and no step requires all copies of a window in one partition.
    """
    counts = windows.groupBy(*_HASH_COLUMNS).agg(
        F.min("order_id").alias("first_id"), count("*").alias("n_copies")
    )
    duplicates = windows.join(
        materialize_lookup(counts.filter("n_copies > 1").drop("n_copies")).for_join,
        list(_HASH_COLUMNS),
    )
    # The hashes are only needed as grouping keys in a window's first document. Grouping by the raw hash columns would
    # also reuse the join's partitioning, which would stop adaptive query execution from splitting a hot key.
    hashes_if_first_doc = [
        when(col("order_id") == col("first_id"), col(name)).alias(name)
        for name in _HASH_COLUMNS
    ]
    per_document = duplicates.groupBy(*KEY, *hashes_if_first_doc).agg(
        collect_set("start").alias("starts")
    )
    all_but_first = array_remove("starts", array_min("starts"))
    duplicate_starts = when(isnull(_HASH_COLUMNS[0]), col("starts")).otherwise(
        all_but_first
    )
    starts = (
        per_document.filter(size(duplicate_starts) > 0)
        .groupBy(*KEY)
        .agg(flatten(collect_list(duplicate_starts)).alias("starts"))
    )
    return starts.select(*KEY, merge_windows(col("starts"), width).alias("finding"))
