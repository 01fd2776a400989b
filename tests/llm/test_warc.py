from __future__ import annotations

import base64
import gzip
import hashlib
import io
import tracemalloc
import zlib
from datetime import datetime

import pytest

from loadbay.llm import queries, warc
from tests.comparing import assert_rows
from tests.llm.samples import id_order

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_resource_record(payload: bytes, declared: bytes | None = None) -> bytes:
    """Build a synthetic WARC resource record that mimics the output of a third-party tool."""
    header = (
        "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\n"
        f"WARC-Payload-Digest: sha1:{digest(declared or payload)}\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


def test_warc_round_trip_preserves_all_pages(spark, corpus):
    pages = [
        (page_id, (html or "").encode())
        for page_id, html in corpus.rows("pages", "page_id", "html")
    ]
    expected = []
    for page_id, payload in pages:
        first_id = min(
            (other_id for other_id, other_payload in pages if other_payload == payload),
            key=id_order,
        )
        record = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected.append((page_id, len(payload), digest(payload), *record))
    result = queries.warc_round_trip(spark, corpus.folder)
    assert_rows(result.select(result.columns[:5]), expected)


def test_chunks_contain_payload_and_running_digest(spark, frame, tmp_path):
    payload = ("é🙂\r\n" * 5).encode()
    warc.write_pages(
        frame(PAGES_SCHEMA, [(1, "u", payload.decode())]),
        str(tmp_path),
        datetime(2025, 1, 1),
        chunk_bytes=7,
    )
    chunks = warc.read_chunks(spark, str(tmp_path), chunk_bytes=16)
    assert_rows(
        chunks.select("chunk_no", "is_last", "data", "bytes_so_far", "digest_so_far"),
        [
            (
                chunk_no,
                end == 40,
                payload[16 * chunk_no : end],
                end,
                digest(payload[:end]),
            )
            for chunk_no, end in enumerate([16, 32, 40])
        ],
    )


def test_writes_one_gzip_member_per_record_and_skips_revisits_for_small_duplicates(
    spark, frame, tmp_path
):
    pages = frame(
        PAGES_SCHEMA,
        [
            (1, "u", "long enough"),
            (2, "v", "long enough"),
            (3, "w", "x"),
            (4, "y", "x"),
        ],
    )
    assert (
        warc.write_pages(
            pages, str(tmp_path), datetime(2025, 1, 2, 3), min_revisit_bytes=2
        )
        == 4
    )
    members = []
    for remaining in (file.read_bytes() for file in tmp_path.glob("*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert all(
        member.startswith(b"WARC/1.1\r\n") and b"2025-01-02T03:00:00Z" in member
        for member in members
    )
    assert sorted(b"WARC-Type: revisit" in member for member in members) == [
        False,
        False,
        False,
        True,
    ]
    assert (
        sum(b"long enough" in member for member in members) == 1
        and (tmp_path / "_SUCCESS").exists()
    )


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    (tmp_path / "crawl 1+%.warc").write_bytes(
        make_resource_record(b"abc") + make_resource_record(b"")
    )
    chunks = warc.read_chunks(spark, str(tmp_path))
    assert_rows(
        chunks.select("record_type", "data"), [("resource", b"abc"), ("resource", b"")]
    )


def test_streams_large_record_with_bounded_memory():
    archive = gzip.GzipFile(
        fileobj=io.BytesIO(gzip.compress(make_resource_record(bytes(64 << 20)), 1))
    )
    tracemalloc.start()
    n_bytes = sum(
        len(chunk["data"]) for chunk in warc.stream_chunks(archive, warc.CHUNK_BYTES)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes == 64 << 20 and peak < 2 << 20


@pytest.mark.parametrize(
    "damaged",
    [
        make_resource_record(b"abcdef")[:-7],
        make_resource_record(b"abcdef")[:30],
        make_resource_record(b"abc", declared=b"abd"),
        b"<html>",
    ],
)
def test_rejects_corrupt_archives(damaged):
    with pytest.raises(warc.CorruptArchiveError):
        list(warc.stream_chunks(io.BytesIO(damaged), 2))
