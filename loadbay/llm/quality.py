"""Quality filtering: per-document text metrics, and removal of boilerplate lines repeated across a host's documents.

Only DataFrame functions are used. Lines are hashed and partially aggregated map-side before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from loadbay.llm.corpus import (
    KEY,
    WHITE_SPACE,
    WORD,
    document_key_columns,
    let,
    split_lines,
    text_or_empty,
    with_struct_fields,
    join_document_results,
    split_words,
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

_SYMBOL = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A document fails the base checks if it has fewer than `min_words` words, or if over `max_repeat_percent` of them
    fall in windows of `repeat_window_words` words that occur more than once in the document.

    A line is boilerplate if it appears in over `max_line_percent` of a host's documents, or in more than
    `max_line_documents` of them. Lines in at most `free_line_documents` documents are exempt, so that small hosts keep
    their content. A document is `depleted` if less than `min_left_percent` of its words remain after boilerplate
    removal.
    """

    min_words: int = 20
    repeat_window_words: int = 8
    max_repeat_percent: int = 30
    max_line_percent: float = 1.0
    max_line_documents: int = 200
    free_line_documents: int = 3
    min_left_percent: int = 30


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove boilerplate lines from `text`, and flag each document as `kept` unless it is `base_failed` or `depleted`.

    Adds `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words` and `base_failed`, computed on the
    original text, plus `removed_lines` (spans of line numbers), `n_removed_words` and `depleted`. Lines are compared
    after lowercasing, mapping all digits to 0 and collapsing whitespace; blank lines are kept. Null is treated as a
    regular host. See `corpus` for null ids and text, duplicate rows, column name collisions and empty input.
    """
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    with_metrics = with_struct_fields(
        docs, _compute_text_metrics(text_or_empty(), rules.repeat_window_words)
    ).withColumn("base_failed", base_failed)

    def build_output_columns(boilerplate: Column) -> dict[str, Column]:
        cleaned_text = array_join(
            remove_spans(split_lines(col("text")), boilerplate["spans"]), "\n"
        )
        n_removed = coalesce(boilerplate["n_words"], lit(0))
        is_depleted = 100 * (n_words - n_removed) < rules.min_left_percent * n_words
        return {
            "text": when(boilerplate.isNull(), col("text")).otherwise(cleaned_text),
            "removed_lines": spans_or_empty(boilerplate["spans"]),
            "n_removed_words": n_removed,
            "depleted": is_depleted,
            "kept": ~col("base_failed") & ~is_depleted,
        }

    return join_document_results(
        with_metrics, _find_boilerplate(docs, host_col, rules), build_output_columns
    )


def _compute_text_metrics(text: Column, window_words: int) -> Column:
    lines = F.filter(split_lines(text), lambda line: line.rlike(WORD))

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, window_words),
        }
        return struct(
            *[metric.cast("long").alias(name) for name, metric in metrics.items()]
        )

    return let(split_words(text), build_metrics)


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words in repeated windows. Texts with no duplicate window hashes skip the sort and exact comparison."""
    starts = window_starts(words, width)

    def get_window(start: Column) -> Column:
        return F.slice(words, start + 1, width)

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                *[get(sorted_entries, index + offset)["window"] for offset in (-1, 1)]
            )

        return F.filter(sorted_entries, has_duplicate)["start"]

    hashes = transform(starts, lambda start: xxhash64(get_window(start)))
    entries = transform(
        starts,
        lambda start: struct(
            array_join(get_window(start), " ").alias("window"), start.alias("start")
        ),
    )
    spans = merge_windows(let(sort_array(entries), find_repeated_starts), width)
    return when(let(hashes, _count_duplicates) > 0, covered_length(spans)).otherwise(0)


def _find_boilerplate(docs: DataFrame, host_col: str, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line `spans` and their `n_words` for each document that contains boilerplate."""
    lines = pin(_hash_lines(docs, host_col)).rows
    n_documents = count_distinct(*KEY)
    host_counts = materialize_lookup(
        lines.groupBy("host").agg(n_documents.alias("host_documents"))
    )
    line_counts = lines.groupBy("host", "line").agg(n_documents.alias("n_documents"))
    candidates = pin(
        line_counts.filter(col("n_documents") > rules.free_line_documents)
    ).rows
    threshold = least(
        col("host_documents") * rules.max_line_percent / 100,
        lit(rules.max_line_documents),
    )
    frequent_lines = (
        candidates.join(host_counts.for_join, "host")
        .filter(col("n_documents") > threshold)
        .select("host", "line")
    )

    boilerplate_lines = lines.join(
        materialize_lookup(frequent_lines).for_join, ["host", "line"], "left_semi"
    )
    per_document = boilerplate_lines.groupBy(*KEY).agg(
        collect_set(struct("line_no", "n_words")).alias("lines")
    )
    n_words = aggregate("lines.n_words", lit(0).cast("long"), lambda acc, x: acc + x)
    result = struct(
        merge_windows(col("lines.line_no"), 1).alias("spans"), n_words.alias("n_words")
    )
    return per_document.select(*KEY, result.alias("finding"))


def _hash_lines(docs: DataFrame, host_col: str) -> DataFrame:
    keyed_docs = docs.select(
        *document_key_columns(), xxhash64(host_col).alias("host"), "text"
    )
    lines = keyed_docs.select(
        *KEY, "host", posexplode(split_lines(col("text"))).alias("line_no", "line")
    )
    collapsed_line = trim(
        regexp_replace("line", rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " ")
    )
    n_spaces = octet_length("line") - octet_length(replace("line", lit(" ")))
    non_blank_lines = lines.filter(col("line").rlike(WORD)).withColumn(
        "line", collapsed_line
    )
    return non_blank_lines.withColumns(
        {
            "line": xxhash64(lower(regexp_replace("line", "[1-9]", "0"))),
            "n_words": n_spaces + 1,
        }
    )
