"""Store a corpus as compressed token ID files, sorted by document ID.

A folder contains one file per range partition of documents and a Parquet `manifest`, which is written last. Each file
is a sequence of frames with the following layout (all numbers are little-endian):

    header      magic bytes, document count, block count, CRC-32 of the two tables that follow
    documents   document ID, null flag, token count
    block sizes in bytes
    blocks      the documents' concatenated token IDs, encoded with `range_coder`
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, regexp_extract, xxhash64

from loadbay.llm.corpus import text_or_empty
from loadbay.llm.range_coder import CorruptBlockError, decode_block, encode_block
from loadbay.llm.task_files import TaskFolder, part_name
from loadbay.llm.tokenizing import shared_encoder
from loadbay.operators.ordering import running_total

_MAGIC = b"IDS1"
_HEADER = struct.Struct("<4sIII")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_ids", "<u4")])
_MANIFEST = "file_name string, n_documents long, n_ids long"
# Each frame is tokenized in one call, which uses about five times its text size in memory.
_FRAME_TEXT_BYTES = 24 << 20
_ROW_BYTES = 16
_DOCUMENTS_PER_BATCH = 512


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    block_ids: int = 1 << 21,
) -> None:
    """Tokenize each text, append `eos_id`, and write the token IDs to a new shared folder in ascending `doc_id` order.

    A null or empty text produces only `eos_id`. Null document IDs sort last, ties are broken by a hash of the text,
    and duplicate rows are preserved. Other columns are ignored, and empty input produces an empty manifest.
    `tokenizer_path` points to a `tokenizers` file that is only needed on the driver. `block_ids` is the maximum number
    of tokens per block; smaller blocks limit the impact of corruption, but are slower and compress less.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    files = TaskFolder.create(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is None:
            return
        name, n_documents, n_ids = part_name(".ids"), 0, 0
        with files.writing(name) as stream:
            for frame in _rebatch_by_frame(chain([first], batches)):
                ids, lengths = shared_encoder(definition.value).encode(
                    frame["text"], eos_id
                )
                pa.default_memory_pool().release_unused()
                blocks = [
                    encode_block(block)
                    for block in np.array_split(ids, math.ceil(len(ids) / block_ids))
                ]
                _write_frame(stream, frame["doc_id"], lengths, blocks)
                n_documents, n_ids = n_documents + len(lengths), n_ids + len(ids)
        yield pa.record_batch(
            {"file_name": [name], "n_documents": [n_documents], "n_ids": [n_ids]}
        )

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    manifest = sorted_texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
        write_partition, _MANIFEST
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder of token files into `doc_id`, `start` (the document's global token offset) and `ids`.

    `ids` is binary, with four little-endian bytes per token ID. A corrupt or truncated file fails the job.
    """
    files = TaskFolder.at(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["end"] - entry["n_ids"]
            with files.reading(entry["file_name"]) as stream:
                while start < entry["end"]:
                    documents, ids = _read_frame(stream)
                    yield from _document_rows(documents, ids, start)
                    start += len(ids)

    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    with_offsets = running_total(manifest, ["file_name"], col("n_ids"), "end")
    file_no = regexp_extract("file_name", r"\d+", 0).cast("int")
    repartitioned = with_offsets.repartitionById(max(1, manifest.count()), file_no)
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def _rebatch_by_frame(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into one batch per frame, ending each with the document that reaches the frame size limit."""
    buffered, remaining_bytes = [], _FRAME_TEXT_BYTES
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
            )
            n_rows = min(
                batch.num_rows, np.searchsorted(cumulative_bytes, remaining_bytes) + 1
            )
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], _FRAME_TEXT_BYTES
    if buffered:
        yield pa.concat_batches(buffered) if len(buffered) > 1 else buffered[0]


def _write_frame(
    stream: pa.NativeFile, doc_ids: pa.Array, lengths: np.ndarray, blocks: list[bytes]
) -> None:
    documents = np.rec.fromarrays(
        [doc_ids.fill_null(0), doc_ids.is_null(), lengths], _DOCUMENT
    )
    tables = (
        documents.tobytes()
        + np.array([len(block) for block in blocks], "<u4").tobytes()
    )
    stream.write(
        _HEADER.pack(_MAGIC, len(documents), len(blocks), zlib.crc32(tables)) + tables
    )
    stream.writelines(blocks)


def _read_frame(stream: pa.NativeFile) -> tuple[np.ndarray, np.ndarray]:
    header = stream.read(_HEADER.size)
    if len(header) < _HEADER.size or not header.startswith(_MAGIC):
        raise CorruptBlockError("a frame is missing")
    _, n_documents, n_blocks, checksum = _HEADER.unpack(header)
    documents = stream.read(n_documents * _DOCUMENT.itemsize)
    block_sizes = stream.read(n_blocks * 4)
    if zlib.crc32(documents + block_sizes) != checksum:
        raise CorruptBlockError("the tables of a frame do not match their checksum")
    blocks = [
        decode_block(stream.read(size))
        for size in np.frombuffer(block_sizes, "<u4").tolist()
    ]
    return np.frombuffer(documents, _DOCUMENT), np.concatenate(blocks)


def _document_rows(
    documents: np.ndarray, ids: np.ndarray, start: int
) -> list[pa.RecordBatch]:
    offsets = np.append(0, np.cumsum(documents["n_ids"], dtype=np.int64))
    buffers = [
        None,
        pa.array(offsets * ids.itemsize, pa.int32()).buffers()[1],
        pa.py_buffer(ids),
    ]
    columns = {
        "doc_id": pa.array(
            documents["doc_id"].copy(), mask=documents["is_null"].copy()
        ),
        "start": start + offsets[:-1],
        "ids": pa.Array.from_buffers(pa.binary(), len(documents), buffers),
    }
    return pa.table(columns).to_batches(_DOCUMENTS_PER_BATCH)
