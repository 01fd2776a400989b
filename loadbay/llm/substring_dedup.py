"""Exact substring deduplication across documents, using Rabin-Karp hashes of sliding word windows.

There is about one window per word, so one row per window would be several times larger than the corpus. Windows are
instead shuffled in binary packets, one per task batch and hash bucket, at 10 to 16 bytes per window. Each step
deduplicates locally and forwards only the earliest document's windows for further matching, so even a passage shared by
a third of the corpus does not create a hot key. When there are too many buckets to fill packets efficiently,
partitioning is spread over two or more shuffles.

Windows in the same bucket are considered equal if their 64-bit hashes match. A second hash, the routing hash, selects
the initial bucket. It is not serialized, but still reduces collisions: with 10^13 windows, the false positive rate is
one in 10^10.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, octet_length, pmod, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from loadbay.llm.corpus import (
    KEY,
    WORD,
    document_key_columns,
    text_bytes,
    join_document_results,
)
from loadbay.llm.spans import covered_length, merge_windows, spans_or_empty
from loadbay.workers import ship_package

_BASE = 0x9E3779B97F4A7C15
_ROUTE_BASE = 0xD1B54A32D192ED03
_WINDOW_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("route", "<u8"),
        ("order_id", "<i8"),
        ("text_tag", "<i4"),
        ("start", "<i4"),
    ]
)
_RUN_DTYPE = np.dtype([("order_id", "<i8"), ("text_tag", "<i4"), ("n_windows", "<i4")])
# Known duplicates omit `hashes` and use negative bucket ids while they are shuffled with the other windows.
_PACKET_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "hashes": pa.binary(),
        "starts": pa.binary(),
        "runs": pa.binary(),
    }
)
_STARTS_SCHEMA = "order_id long, text_tag int, starts array<int>"
_WORD = re.compile(WORD.encode())
_TYPICAL_WORD_BYTES = 6
_BUCKETS_PER_TASK = 4

Step = Callable[..., Iterator[pa.RecordBatch]]


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    batch_windows: int = 1 << 20,
    max_fan_out: int = 16_384,
) -> DataFrame:
    """Remove from `text` every window of `window_words` words that also occurs in a document with a smaller id.

    Duplicates are detected on the original input. Repeats within a single document are kept, and the remaining text
    preserves its whitespace. Adds `removed_words`, the merged spans of removed word indices, and `n_removed`, their
    total length. See `corpus` for the handling of null ids and texts, duplicate rows, column name conflicts and empty
    tables.

    `batch_windows` is the number of windows a task buffers at a time, and `max_fan_out` is the maximum number of
    packets it splits them into. Neither affects the result.
    """
    ship_package(docs.sparkSession)
    starts_df = _find_duplicate_starts(
        docs, window_words, _plan_shuffle(docs, batch_windows, max_fan_out)
    )
    spans_df = starts_df.select(
        *KEY, merge_windows(col("starts"), window_words).alias("finding")
    )

    def build_output_columns(spans: Column) -> dict[str, Column]:
        remaining_text = arrow_udf(_remove_spans_batch, "binary")(
            when(spans.isNotNull(), text_bytes()), spans
        )
        return {
            "text": coalesce(remaining_text.cast("string"), col("text")),
            "removed_words": spans_or_empty(spans),
            "n_removed": covered_length(spans_or_empty(spans)),
        }

    return join_document_results(docs, spans_df, build_output_columns)


def rolling_hashes(values: np.ndarray, width: int, base: int = _BASE) -> np.ndarray:
    """Compute each window's polynomial hash modulo 2^64, in constant time per window using prefix sums."""
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.append(np.uint64(0), np.cumsum(values * inverse_powers))
    return (prefix_sums[width:] - prefix_sums[:-width]) * powers[width - 1 :]


@dataclass(frozen=True)
class _ShufflePlan:
    """Plan for grouping packets into buckets of about `batch_windows` windows, splitting `fan_out` ways per shuffle."""

    batch_windows: int
    fan_out: int
    n_shuffles: int
    n_tasks: int

    def run(
        self,
        packets_df: DataFrame,
        split_step: Step,
        final_step: Step,
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `split_step` to each bucket between shuffles, and `final_step` to each bucket after the last one."""
        for level in range(2, self.n_shuffles + 1):
            step = partial(
                _apply_per_bucket,
                step=partial(split_step, n_buckets=self.fan_out**level),
            )
            rebalanced_df = packets_df.hint("rebalance", "bucket")
            packets_df = rebalanced_df.sortWithinPartitions("bucket").mapInArrow(
                step, packets_df.schema
            )
        partitioned_df = packets_df.repartitionById(
            self.n_tasks, pmod("bucket", self.n_tasks).cast("int")
        )
        return partitioned_df.sortWithinPartitions("bucket").mapInArrow(
            partial(_apply_per_bucket, step=final_step), schema
        )


def _plan_shuffle(
    docs: DataFrame, batch_windows: int, max_fan_out: int
) -> _ShufflePlan:
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(2, n_cores, n_bytes // (_TYPICAL_WORD_BYTES * batch_windows))
    n_shuffles = math.ceil(math.log(n_buckets, max_fan_out))
    fan_out = math.ceil(n_buckets ** (1 / n_shuffles))
    return _ShufflePlan(
        batch_windows,
        fan_out,
        n_shuffles,
        max(n_cores, math.ceil(n_buckets / _BUCKETS_PER_TASK)),
    )


def _find_duplicate_starts(
    docs: DataFrame, width: int, exchange: _ShufflePlan
) -> DataFrame:
    """Shuffle windows by hash to find duplicates, then group the duplicates' start positions by document."""
    deduplicate = partial(_deduplicate_windows, exchange=exchange)
    texts = docs.select(*document_key_columns(), text_bytes().alias("text"))
    windows_df = texts.mapInArrow(
        lambda batches: deduplicate(
            _hash_windows(batches, width), n_buckets=exchange.fan_out
        ),
        from_arrow_schema(_PACKET_SCHEMA),
    )
    duplicates_df = exchange.run(
        windows_df, deduplicate, deduplicate, windows_df.schema
    ).withColumn("bucket", -1 - col("bucket"))
    return exchange.run(
        duplicates_df,
        partial(_partition_duplicates, exchange=exchange),
        _collect_starts,
        _STARTS_SCHEMA,
    )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for order_id, text_tag, text in zip(
            batch[0].to_pylist(), batch[1].to_pylist(), batch[2]
        ):
            if len(words := text.as_py().split()) >= width:
                windows = np.empty(len(words) - width + 1, _WINDOW_DTYPE)
                word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
                windows["hash"] = rolling_hashes(word_hashes, width)
                windows["route"] = rolling_hashes(word_hashes, width, _ROUTE_BASE) >> 32
                windows["order_id"], windows["text_tag"], windows["start"] = (
                    order_id,
                    text_tag,
                    np.arange(len(windows)),
                )
                yield windows


def _apply_per_bucket(
    batches: Iterator[pa.RecordBatch], step: Step
) -> Iterator[pa.RecordBatch]:
    """Apply `step` to each bucket's windows. Packets must be sorted by bucket; negative buckets pass through."""

    def slice_by_bucket() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            buckets = np.maximum(batch["bucket"].to_numpy(), -1)
            yield from (
                (buckets[start], batch[start:end])
                for start, end in pairwise(_run_bounds(buckets))
            )

    for bucket, group in groupby(slice_by_bucket(), itemgetter(0)):
        parts = map(itemgetter(1), group)
        yield from (
            parts
            if bucket < 0
            else step(_unpack(packet) for part in parts for packet in part.to_pylist())
        )


def _deduplicate_windows(
    arrivals: Iterable[np.ndarray], exchange: _ShufflePlan, n_buckets: int = 0
) -> Iterator[pa.RecordBatch]:
    """Emit windows found in an earlier document as duplicates, and hash-partition the rest into `n_buckets` buckets.

    Omit `n_buckets` for the final step, which keeps the remaining windows in memory until the whole bucket is read.
    """
    pending_windows = np.empty(0, _WINDOW_DTYPE)
    for batch in _batch_windows(arrivals, exchange.batch_windows):
        windows = _concat_windows([pending_windows, *batch])
        batch.clear()
        is_duplicate = _occurs_in_earlier_document(windows)
        duplicates = windows.compress(is_duplicate)
        windows = windows.compress(~is_duplicate)
        if len(duplicates):
            yield _build_packets(
                duplicates,
                -1 - _document_buckets(duplicates, exchange.fan_out),
                with_hashes=False,
            )
        if n_buckets:
            yield _build_packets(
                windows,
                _window_buckets(windows, exchange.fan_out, n_buckets),
                with_hashes=True,
            )
        else:
            pending_windows = windows


def _partition_duplicates(
    arrivals: Iterable[np.ndarray], exchange: _ShufflePlan, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for duplicates in map(
        _concat_windows, _batch_windows(arrivals, exchange.batch_windows)
    ):
        yield _build_packets(
            duplicates, _document_buckets(duplicates, n_buckets), with_hashes=False
        )


def _collect_starts(arrivals: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    duplicates = _concat_windows(arrivals)
    duplicates = duplicates.take(np.lexsort([duplicates[name] for name in KEY]))
    bounds = _run_bounds(*(duplicates[name] for name in KEY))
    starts = pa.ListArray.from_arrays(
        bounds.astype(np.int32), duplicates["start"].copy()
    )
    yield pa.record_batch(
        {name: duplicates[name][bounds[:-1]] for name in KEY} | {"starts": starts}
    )


def _concat_windows(parts: Iterable[np.ndarray]) -> np.ndarray:
    return np.frombuffer(b"".join(parts), _WINDOW_DTYPE)


def _batch_windows(
    arrivals: Iterable[np.ndarray], batch_windows: int
) -> Iterator[list[np.ndarray]]:
    buffer, n_buffered = [], 0
    for windows in arrivals:
        buffer.append(windows)
        n_buffered += len(windows)
        if n_buffered >= batch_windows:
            yield buffer
            buffer, n_buffered = [], 0
    if buffer:
        yield buffer


def _occurs_in_earlier_document(windows: np.ndarray) -> np.ndarray:
    order = np.argsort(windows["hash"])
    bounds = _run_bounds(windows["hash"][order])
    order_ids = windows["order_id"][order]
    is_duplicate = np.empty(len(windows), bool)
    is_duplicate[order] = order_ids > np.repeat(
        np.minimum.reduceat(order_ids, bounds[:-1]), np.diff(bounds)
    )
    return is_duplicate


def _run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(columns[0])]])


def _buckets(values: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map values to bucket ids, using the smallest dtype that fits so they sort in linear time."""
    return (values % n_buckets).astype(np.min_scalar_type(-n_buckets))


def _window_buckets(windows: np.ndarray, fan_out: int, n_buckets: int) -> np.ndarray:
    """Assign windows to `fan_out` top-level buckets by routing hash, then subdivide those by window hash."""
    return _buckets(
        windows["route"] % fan_out + (windows["hash"] >> 32) * fan_out, n_buckets
    )


def _document_buckets(windows: np.ndarray, n_buckets: int) -> np.ndarray:
    return _buckets(
        (windows["order_id"] ^ windows["text_tag"]).view(np.uint64) * _BASE >> 16,
        n_buckets,
    )


def _build_packets(
    windows: np.ndarray, buckets: np.ndarray, with_hashes: bool
) -> pa.RecordBatch:
    order = np.argsort(buckets, kind="stable")
    packets = []
    for start, end in pairwise(_run_bounds(buckets[order])):
        bucket_windows = windows.take(order[start:end])
        hashes = bucket_windows["hash"].tobytes() if with_hashes else None
        packets.append(
            {
                "bucket": int(buckets[order[start]]),
                "hashes": hashes,
                **_pack_positions(bucket_windows),
            }
        )
    return pa.RecordBatch.from_pylist(packets, _PACKET_SCHEMA)


def _pack_positions(windows: np.ndarray) -> dict[str, bytes]:
    """Serialize window start positions along with their run-length encoded document keys."""
    bounds = _run_bounds(*(windows[name] for name in KEY))
    runs = np.empty(len(bounds) - 1, _RUN_DTYPE)
    runs["n_windows"] = np.diff(bounds)
    for name in KEY:
        runs[name] = windows[name][bounds[:-1]]
    return {"starts": _compress(windows["start"].copy()), "runs": _compress(runs)}


def _unpack(packet: dict[str, bytes]) -> np.ndarray:
    runs = _decompress(packet["runs"], _RUN_DTYPE)
    starts = _decompress(packet["starts"], _WINDOW_DTYPE["start"])
    windows = np.empty(len(starts), _WINDOW_DTYPE)
    windows["hash"], windows["start"] = (
        np.frombuffer(packet["hashes"], "<u8") if packet["hashes"] else 0
    ), starts
    windows["route"] = packet["bucket"]
    for name in KEY:
        windows[name] = np.repeat(runs[name], runs["n_windows"])
    return windows


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress values. Grouped by significance, the high bytes of similar values compress well."""
    return zstandard.compress(
        values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1
    )


def _decompress(compressed: bytes, dtype: np.dtype) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), dtype)


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [
            doc_spans and _remove_word_spans(text.as_py(), doc_spans)
            for text, doc_spans in zip(texts, spans.to_pylist())
        ],
        pa.binary(),
    )


def _remove_word_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """Remove the words covered by `spans` from `text`, along with their trailing whitespace."""
    offsets = [*map(re.Match.start, _WORD.finditer(text)), len(text)]
    bounds = [
        0,
        *(offsets[span[field]] for span in spans for field in ("start", "end")),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
