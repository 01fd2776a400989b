"""Detects benchmark questions and answers in documents using an Aho-Corasick automaton.

Items and documents share the same normalisation: A-Z is lowercased, and a word is a run of digits, letters and
non-ASCII characters. Each item is indexed once, split into patterns of half a window, so every window contains a full
pattern. A single shuffle-free scan finds all pattern matches, and the surrounding windows are then verified exactly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    isnotnull,
    lit,
    octet_length,
)
from pyspark.sql.pandas.types import from_arrow_type

from loadbay.llm.corpus import (
    document_key_columns,
    text_bytes,
    unique_column_name,
    with_struct_fields,
    join_document_results,
)
from loadbay.operators.ordering import running_total
from loadbay.sources.stages import pin
from loadbay.workers import ship_package

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALISED_BYTES = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "word_spans": _SPANS,
        "char_spans": _SPANS,
    }
)
_ITEM_OVERHEAD_BYTES = 8

BenchmarkItems = tuple[tuple[str | None, bytes], ...]


@dataclass(eq=False, slots=True)
class _AutomatonPattern:
    """An automaton pattern. `uses` holds an (item id, window width, context words) tuple per benchmark occurrence."""

    n_words: int
    uses: list[tuple[str | None, int, bytes]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 13,
    min_hit_percent: int = 5,
    automaton_text_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the words of each document covered by a window of `window_words` words shared with a benchmark item.

    `benchmark` has an `item_id` and the text columns `fields`, such as a question and an answer. A field shorter than
    `window_words` is a single window, and a field with no words matches nothing. Items with a null id still match,
    but are omitted from `item_ids`.

    Adds `n_words`, `n_hit`, `item_ids` (distinct, as sorted strings), the matches as `word_spans` and as `char_spans`
    of the original text, and `contaminated`: true if at least one word and at least `min_hit_percent` of all words
    match. Each row is evaluated on its text alone; see `corpus` for null text, column name collisions and empty input.

    An automaton uses about 50 times the size of its items' text in memory on each worker. A benchmark larger than
    `automaton_text_bytes` is split into batches. The result is the same, but each batch costs a pass over the corpus.
    """
    ship_package(docs.sparkSession)
    match_col = unique_column_name(docs, "matches")
    scanned = docs.withColumn(
        match_col, lit(None).cast(from_arrow_type(_MATCH_RESULT_TYPE))
    )
    for batch_index, items in enumerate(
        _batch_benchmark_items(benchmark, fields, automaton_text_bytes)
    ):
        if batch_index:
            matched = scanned.where(col(match_col)["n_hit"] > 0).select(
                *document_key_columns(), col(match_col).alias("finding")
            )
            scanned = join_document_results(
                docs, matched.distinct(), lambda result: {match_col: result}
            )
        scanned = scanned.withColumn(
            match_col,
            _build_scan_udf(scanned, items, window_words)(text_bytes(), match_col),
        )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_hit_percent * col("n_words")
    )
    return (
        with_struct_fields(scanned, col(match_col))
        .drop(match_col)
        .withColumn("contaminated", is_contaminated)
    )


def _batch_benchmark_items(
    benchmark: DataFrame, fields: Sequence[str], max_bytes: int
) -> Iterable[BenchmarkItems]:
    """Split the items into one or more batches of about `max_bytes`. A batch's last item may cross the limit."""
    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    n_bytes = octet_length("text") + _ITEM_OVERHEAD_BYTES
    items = pin(
        texts.where(isnotnull("text")).withColumn("text", col("text").cast("binary")),
        total=F.sum(n_bytes),
    )
    batches = [items.rows]
    if (total_bytes := items.measures["total"] or 0) > max_bytes:
        with_offsets = pin(
            running_total(items.rows.distinct(), ["text", "item_id"], n_bytes, "end")
        ).rows
        start = col("end") - n_bytes
        batches = [
            with_offsets.where(start.between(low, low + max_bytes - 1))
            for low in range(0, total_bytes, max_bytes)
        ]
    return (
        tuple((item["item_id"], bytes(item["text"])) for item in batch.collect())
        for batch in batches
    )


def _build_scan_udf(
    docs: DataFrame, items: BenchmarkItems, window_words: int
) -> Callable[..., Column]:
    broadcast_items = docs.sparkSession.sparkContext.broadcast(items)

    def scan(texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        automaton = _build_automaton(broadcast_items.value, window_words)
        return pa.array(
            [
                _find_matches(automaton, text.as_py(), prev.as_py())
                for text, prev in zip(texts, previous_results)
            ],
            _MATCH_RESULT_TYPE,
        )

    # Mark as nondeterministic so the optimizer does not inline the UDF into a downstream filter and run it twice.
    return arrow_udf(scan, from_arrow_type(_MATCH_RESULT_TYPE)).asNondeterministic()


@lru_cache(maxsize=1)
def _build_automaton(items: BenchmarkItems, window_words: int) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for item_id, text in items:
        if not (words := _normalised_words(text)):
            continue
        width = min(window_words, len(words))
        n_words = width if width == len(words) else (width + 1) // 2
        for start in range(0, len(words) - n_words + 1, n_words):
            pattern = _join_with_word_boundaries(words[start : start + n_words])
            if pattern not in automaton:
                automaton.add_word(pattern, _AutomatonPattern(n_words, []))
            context = b" ".join(words[max(0, start + n_words - width) : start + width])
            automaton.get(pattern).uses.append((item_id, width, context))
    automaton.make_automaton()
    return automaton


@lru_cache(maxsize=10_000)
def _get_containing_windows(
    piece: _AutomatonPattern,
) -> dict[int, dict[bytes, set[str | None]]]:
    """Map each window that contains the pattern to its item ids, grouped by window width."""
    windows_by_width = defaultdict(dict)
    for item_id, width, context in piece.uses:
        words = context.split()
        for start in range(len(words) - width + 1):
            windows_by_width[width].setdefault(
                b" ".join(words[start : start + width]), set()
            ).add(item_id)
    return windows_by_width


def _find_occurrences(
    automaton: ahocorasick.Automaton, words: list[bytes]
) -> Iterator[tuple[slice, set[str | None]]]:
    """Yield the word slice and item ids of each benchmark window found in a document."""
    if not (
        len(automaton)
        and (hits := list(automaton.iter(_join_with_word_boundaries(words))))
    ):
        return
    offsets, patterns = zip(*hits)
    word_end_offsets = np.cumsum(np.fromiter(map(len, words), np.int64) + 1)
    for last_word_index, pattern in zip(
        np.searchsorted(word_end_offsets, offsets).tolist(), patterns
    ):
        for width, item_ids_by_window in _get_containing_windows(pattern).items():
            for start in range(
                max(0, last_word_index + 1 - width),
                last_word_index + 2 - pattern.n_words,
            ):
                word_slice = slice(start, start + width)
                if item_ids := item_ids_by_window.get(b" ".join(words[word_slice])):
                    yield word_slice, item_ids


def _normalised_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISED_BYTES).split()


def _join_with_word_boundaries(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so that only whole words match. Latin-1 maps each byte to one character."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _find_matches(
    automaton: ahocorasick.Automaton, text: bytes, previous_result: dict | None
) -> dict:
    words = _normalised_words(text)
    result = previous_result or {
        "n_words": len(words),
        "n_hit": 0,
        "item_ids": [],
        "word_spans": [],
        "char_spans": [],
    }
    is_hit = np.zeros(len(words), bool)
    item_ids = set()
    for word_slice, matched_ids in _find_occurrences(automaton, words):
        is_hit[word_slice] = True
        item_ids |= matched_ids
    if not item_ids:
        return result
    for span in result["word_spans"]:
        is_hit[span["start"] : span["end"]] = True

    spans = (
        np.flatnonzero(np.diff(is_hit, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    char_offsets = [
        word.span() for word in _WORD.finditer(text.decode(errors="replace"))
    ]
    return {
        "n_words": len(words),
        "n_hit": int(is_hit.sum()),
        "item_ids": sorted(item_ids.union(result["item_ids"]) - {None}),
        "word_spans": [{"start": start, "end": end} for start, end in spans],
        "char_spans": [
            {"start": char_offsets[start][0], "end": char_offsets[end - 1][1]}
            for start, end in spans
        ],
    }
