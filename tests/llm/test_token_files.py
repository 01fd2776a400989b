from __future__ import annotations

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadbay.llm import queries, token_files, tokenizing
from loadbay.llm.range_coder import (
    MAX_DISTINCT_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from tests.comparing import assert_rows, collect_rows
from tests.llm.samples import DOCUMENTS_SCHEMA, id_order, random_text


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.integers(0, 5) | st.integers(0, 300_000), min_size=1, max_size=400),
    st.sampled_from([1, 2, 7, 150]),
)
def test_block_round_trip(ids, lane_ids):
    assert decode_block(encode_block(np.array(ids), lane_ids)).tolist() == ids


@pytest.mark.parametrize(
    "ids",
    [
        np.full(1 << 20, 7),
        np.arange(MAX_DISTINCT_IDS),
        np.random.default_rng(0).zipf(1.2, 1 << 21) % 50_000,
    ],
    ids=["constant", "distinct", "skewed"],
)
def test_large_block_round_trip(ids):
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(2)

    def bits_per_id(ids):
        return 8 * len(encode_block(np.resize(ids, 2048), 2048)) / 2048

    assert 5.9 < bits_per_id(rng.integers(0, 64, 2048)) < 6.5
    assert bits_per_id(rng.geometric(0.5, 2048)) < 2.5
    assert bits_per_id(rng.permutation(64)) < 1
    # This needs an order-2 context: each ID has many possible successors, but each pair of IDs has only one.
    assert (
        bits_per_id(
            [(index * step) % 11 for step in range(1, 11) for index in range(11)]
        )
        < 1
    )


def test_detects_corruption_throughout_block():
    block = encode_block(np.random.default_rng(3).integers(0, 40, 64))
    for offset in range(0, len(block) - 4, 3):
        with pytest.raises(CorruptBlockError):
            decode_block(
                block[:offset] + bytes([block[offset] ^ 0x01]) + block[offset + 1 :]
            )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_text_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 40)
    encoder = tokenizing.TextEncoder(Path(tokenizer_path(name)).read_text())
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    fragments = st.sampled_from(
        [" ", "\n", "\x0b", " ", "́", "'s", "ΟΔΟΣ", "İ", "12", "the", "<|endoftext|>"]
    )

    @settings(max_examples=150, deadline=None)
    @given(
        st.lists(
            st.lists(fragments | st.text(max_size=4)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        ids, lengths = encoder.encode(
            pa.array(["not part of the slice", *texts])[1:], 2
        )
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            [len(token_ids) for token_ids in expected],
        )

    assert_encodings_match()


def test_rebatch_by_frame_preserves_rows_and_order(monkeypatch):
    monkeypatch.setattr(token_files, "_FRAME_TEXT_BYTES", 100)
    texts = ["a" * length for length in (0, 30, 30, 500, 0, 0, 90, 5)]
    frames = list(
        token_files._rebatch_by_frame(pa.table({"text": texts}).to_batches(3))
    )
    assert [frame["text"].to_pylist() for frame in frames] == [
        texts[:3],
        texts[3:4],
        texts[4:7],
        texts[7:],
    ]


def test_token_files_contain_all_documents_in_order(spark, corpus):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc in corpus.documents:
        ids = np.array(
            [
                *tokenizer.encode(doc.text or "", add_special_tokens=False).ids,
                queries.END_ID,
            ],
            "<u4",
        )
        expected.append((doc.doc_id, len(ids), zlib.crc32(ids)))

    rows = sorted(
        collect_rows(queries.token_file_round_trip(spark, corpus.folder)),
        key=lambda row: row[1],
    )
    assert_rows([(doc_id, *rest) for doc_id, _, *rest in rows], expected)
    assert [row[0] for row in rows] == sorted((row[0] for row in rows), key=id_order)
    assert [row[1] for row in rows] == list(
        accumulate((row[2] for row in rows), initial=0)
    )[:-1]


def test_rejects_existing_output_and_truncated_file(spark, frame, tmp_path):
    docs = frame(DOCUMENTS_SCHEMA, [(1, random_text(1, 200), "a")])
    output_dir = str(tmp_path / "ids")
    token_files.write_token_files(docs, output_dir, tokenizer_path(), 2, block_ids=64)
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, output_dir, tokenizer_path(), 2)

    (file,) = Path(output_dir).glob("*.ids")
    file.write_bytes(file.read_bytes()[:-40])
    with pytest.raises(Exception, match="CorruptBlockError"):
        token_files.read_token_files(spark, output_dir).collect()
