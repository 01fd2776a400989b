"""Read and write WARC 1.1 archives using DataFrames of payload chunks.

Each payload is split into rows keyed by `record_id` and `chunk_no`, and its digest is computed incrementally. Neither
the writer nor the reader allocates a whole record, so their memory usage is independent of payload size.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain, count
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loadbay.llm.task_files import TaskFolder, part_name
from loadbay.operators.scaling import materialize_lookup
from loadbay.sources.filesystem import Location
from loadbay.sources.stages import pin

CHUNK_BYTES = 64 * 1024

_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "target_uri": pa.string(),
        "refers_to_record": pa.string(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_FIELD = "X-Page-ID"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]~"
_RECORD_END = b"\r\n\r\n"
_GZIP_FORMAT = 31
_MAX_HEADER_BYTES = 16 << 20
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 512


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is not valid WARC, or has a payload that does not match its digest."""


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    compression_level: int = 3,
) -> int:
    """Write `page_id`, `url` and `html` to WARC archives in a new shared folder, and return the record count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID becomes a
    response record and the others become revisit records. Null `html` is written as an empty payload, a null `url` as
    `about:blank`, and null IDs rank last. Duplicate rows are all written, with the same record ID. Other columns are
    ignored, and empty input produces no archive. `captured_at` is in UTC. A `_SUCCESS` file marks the folder complete.
    """
    files = TaskFolder.create(pages.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_slices = (
            batch[start : start + 64]
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        chunks = chain.from_iterable(
            batch_slice.to_pylist() for batch_slice in batch_slices
        )
        if (first := next(chunks, None)) is None:
            return
        with files.writing(part_name(".warc.gz")) as stream:
            n_records = _write_records(
                chain([first], chunks), stream, captured_at, compression_level
            )
        yield pa.record_batch({"n_records": [n_records]})

    counts = _split_into_chunks(
        _build_page_records(pages, min_revisit_bytes), chunk_bytes
    ).mapInArrow(write, "n_records long")
    n_records = counts.agg(F.sum("n_records")).first()[0] or 0
    Location(pages.sparkSession, f"{folder}/_SUCCESS").create(b"")
    return n_records


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Stream a folder's `*.warc` and `*.warc.gz` files into a DataFrame with one row per payload chunk.

    `bytes_so_far` and `digest_so_far` (base32 SHA-1) cover the payload up to and including the chunk. An empty payload
    yields one empty chunk. A truncated archive, or a payload that does not match its declared SHA-1, fails the job.
    """
    files = TaskFolder.at(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in chain.from_iterable(batch[0].to_pylist() for batch in batches):
            with files.reading(name) as raw:
                stream = (
                    gzip.GzipFile(fileobj=raw, mode="rb")
                    if name.endswith(".gz")
                    else io.BufferedReader(raw)
                )
                yield from _batch_chunks(stream_chunks(stream, chunk_bytes))

    archives = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return archives.select(substring_index("path", "/", -1)).mapInArrow(
        read, from_arrow_schema(_CHUNK_SCHEMA)
    )


def list_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, with its full payload size, digest and `refers_to` page ID.

    All three are null for a revisit whose original response is missing from `chunks`.
    """
    last_chunks = chunks.where(
        col("is_last") & col("record_type").isin("response", "revisit")
    )
    records = pin(last_chunks.drop("data")).rows
    is_revisit = col("record_type") == "revisit"
    metadata = struct("page_id", "bytes_so_far", "digest_so_far")

    referenced_ids = (
        records.where(is_revisit)
        .select(col("refers_to_record").alias("record_id"))
        .distinct()
    )
    revisited = (
        records.where(~is_revisit)
        .join(referenced_ids, "record_id", "left_semi")
        .dropDuplicates(["record_id"])
    )
    originals = materialize_lookup(
        revisited.select(
            col("record_id").alias("refers_to_record"), metadata.alias("original")
        )
    )
    payload = when(is_revisit, col("original")).otherwise(metadata)
    # Responses have no `refers_to_record`. Use their own ID as the join key to avoid skew on the null key.
    keyed = records.withColumn(
        "refers_to_record", coalesce("refers_to_record", "record_id")
    )
    return keyed.join(originals.for_join, "refers_to_record", "left").select(
        "page_id",
        payload["bytes_so_far"].alias("payload_bytes"),
        payload["digest_so_far"].alias("payload_digest"),
        "record_type",
        when(is_revisit, payload["page_id"]).alias("refers_to"),
        "record_id",
        "target_uri",
        (col("chunk_no") + 1).alias("n_chunks"),
    )


def stream_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    """Parse an uncompressed WARC stream and yield one row per payload chunk."""
    while version := stream.readline(_MAX_HEADER_BYTES):
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"expected a record, found {version[:40]!r}")
        lines = (
            line.decode(errors="replace").partition(":")
            for line in _read_header_lines(stream, _MAX_HEADER_BYTES)
        )
        fields = {name.strip().lower(): value.strip() for name, _, value in lines}
        if not fields.get("content-length", "").isdigit():
            raise CorruptArchiveError("a record has no length")
        n_bytes = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            n_bytes -= sum(
                map(len, _read_header_lines(stream, min(n_bytes, _MAX_HEADER_BYTES)))
            )
        yield from _read_payload_chunks(stream, fields, n_bytes, chunk_bytes)
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise CorruptArchiveError(
                f"{fields.get('warc-record-id')} does not end where its length says"
            )


def _build_page_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build a response or revisit record for each page.

    Duplicate detection shuffles only hashes, after map-side partial aggregation.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    ).withColumns(
        {
            "payload_bytes": octet_length("payload"),
            "identity": unhex(sha2("payload", 256)),
        }
    )
    groups = hashed.where(col("payload_bytes") >= min_revisit_bytes).groupBy("identity")
    duplicates = groups.agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n_pages")
    ).where("n_pages > 1")
    is_revisit = col("first_id").isNotNull() & ~col("page_id").eqNullSafe(
        col("first_id")
    )
    return hashed.join(
        materialize_lookup(duplicates).for_join, "identity", "left"
    ).select(
        _record_id("page_id").alias("record_id"),
        when(is_revisit, _record_id("first_id")).alias("refers_to_record"),
        "page_id",
        "url",
        "payload_bytes",
        unhex(sha1("payload")).alias("payload_digest"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("stored"),
    )


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic name-based UUID, so task retries and revisits derive the same ID without coordination."""
    digest = sha1(concat_ws(":", page_id_col, F.hex("identity")))
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    last_chunk_no = (greatest(octet_length("stored") - 1, lit(0)) / chunk_bytes).cast(
        "int"
    )
    chunks = records.withColumn("chunk_no", explode(sequence(lit(0), last_chunk_no)))
    data = substring("stored", col("chunk_no") * chunk_bytes + 1, chunk_bytes)
    return chunks.withColumns(
        {"is_last": col("chunk_no") == last_chunk_no, "data": data}
    ).drop("stored")


def _write_records(
    chunks: Iterable[dict[str, Any]],
    stream: BinaryIO,
    captured_at: datetime,
    level: int,
) -> int:
    """Write each record's consecutive chunks as a separate gzip member, and return the record count."""
    n_records = 0
    for chunk in chunks:
        if chunk["chunk_no"] == 0:
            compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
            digest = hashlib.sha1()
            stream.write(compressor.compress(_build_record_headers(chunk, captured_at)))
        digest.update(chunk["data"])
        stream.write(compressor.compress(chunk["data"]))
        if chunk["is_last"]:
            if (
                not chunk["refers_to_record"]
                and digest.digest() != chunk["payload_digest"]
            ):
                raise CorruptArchiveError(
                    f"the chunks of {chunk['record_id']} do not add up to its payload"
                )
            stream.write(compressor.compress(_RECORD_END) + compressor.flush())
            n_records += 1
    return n_records


def _build_record_headers(record: dict[str, Any], captured_at: datetime) -> bytes:
    http_header = _encode_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": record["payload_bytes"],
        },
    )
    original_id = record["refers_to_record"]
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(record["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(record['payload_digest']).decode()}",
        "WARC-Profile": original_id and _REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        _PAGE_ID_FIELD: record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header)
        + (0 if original_id else record["payload_bytes"]),
    }
    return _encode_header("WARC/1.1", fields) + http_header


def _encode_header(first_line: str, fields: dict[str, Any]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _read_header_lines(stream: BinaryIO, max_bytes: int) -> Iterator[bytes]:
    """Yield header lines up to and including the first blank line."""
    while max_bytes and (line := stream.readline(max_bytes)):
        yield line
        max_bytes = max_bytes - len(line) if line.strip() else 0


def _read_payload_chunks(
    stream: BinaryIO, fields: dict[str, str], n_bytes: int, chunk_bytes: int
) -> Iterator[dict[str, Any]]:
    page_id = fields.get(_PAGE_ID_FIELD.lower())
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": int(page_id) if page_id else None,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
    }
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    # Skip verification for revisits and segmented records: their digest covers payload data stored in other records.
    should_verify = (
        algorithm == "SHA1"
        and record["record_type"] != "revisit"
        and "warc-segment-number" not in fields
    )

    digest, n_read = hashlib.sha1(), 0
    for chunk_no in count():
        data = stream.read(min(chunk_bytes, n_bytes - n_read))
        digest.update(data)
        n_read += len(data)
        is_last = n_read == n_bytes
        sha1_b32 = base64.b32encode(digest.digest()).decode()
        if not data and not is_last:
            raise CorruptArchiveError(f"{record['record_id']} is cut off")
        if (
            is_last
            and should_verify
            and expected_digest not in (sha1_b32, digest.hexdigest().upper())
        ):
            raise CorruptArchiveError(
                f"{record['record_id']} does not match its digest"
            )
        yield record | dict(
            chunk_no=chunk_no,
            is_last=is_last,
            data=data,
            bytes_so_far=n_read,
            digest_so_far=sha1_b32,
        )
        if is_last:
            return


def _batch_chunks(chunks: Iterable[dict[str, Any]]) -> Iterator[pa.RecordBatch]:
    buffered, n_bytes = [], 0
    for chunk in chunks:
        buffered.append(chunk)
        n_bytes += len(chunk["data"]) + _ROW_BYTES
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffered, _CHUNK_SCHEMA)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.RecordBatch.from_pylist(buffered, _CHUNK_SCHEMA)
