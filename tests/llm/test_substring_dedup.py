from __future__ import annotations

import hashlib
import random

import numpy as np

from loadbay.llm import queries
from loadbay.llm.substring_dedup import (
    _BASE,
    _WINDOW_DTYPE,
    _window_buckets,
    remove_repeated_passages,
    rolling_hashes,
)
from tests.comparing import assert_rows
from tests.llm.samples import DOCUMENTS_SCHEMA, Document, id_order, split_words


def expected_remaining_words(documents, window_size):
    def get_windows(doc):
        words = split_words(doc.text)
        return [
            " ".join(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    first_ids = {}
    for doc in sorted(documents, key=lambda doc: id_order(doc.doc_id)):
        for window in get_windows(doc):
            first_ids.setdefault(window, doc.doc_id)
    for doc in documents:
        duplicate_starts = [
            start
            for start, window in enumerate(get_windows(doc))
            if first_ids[window] != doc.doc_id
        ]
        removed = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        yield doc, [
            word
            for index, word in enumerate(split_words(doc.text))
            if index not in removed
        ]


def test_substring_dedup_matches_reference_implementation(spark, corpus):
    expected = []
    for doc, remaining_words in expected_remaining_words(corpus.documents, 50):
        n_words = len(split_words(doc.text))
        expected.append(
            (
                doc.doc_id,
                n_words,
                n_words - len(remaining_words),
                hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
            )
        )
    assert_rows(queries.repeated_passages(spark, corpus.folder), expected)


def test_rolling_hashes_match_direct_polynomial_evaluation():
    values = np.random.default_rng(0).integers(0, 2**64, 40, np.uint64).tolist()
    expected = [
        sum(
            value * _BASE ** (4 - offset)
            for offset, value in enumerate(values[start : start + 5])
        )
        for start in range(36)
    ]
    assert rolling_hashes(np.array(values, np.uint64), 5).tolist() == [
        value % 2**64 for value in expected
    ]


def test_routing_key_separates_hash_collisions_in_every_shuffle():
    windows = np.zeros(7, _WINDOW_DTYPE)
    windows["hash"], windows["route"] = 2**64 - 1, np.arange(100, 107)
    coarse_buckets, fine_buckets = (
        _window_buckets(windows, 7, n_buckets) for n_buckets in (7, 49)
    )
    assert sorted(coarse_buckets) == list(range(7))
    assert np.array_equal(fine_buckets % 7, coarse_buckets)


def test_merges_overlapping_and_adjacent_windows_and_preserves_remaining_whitespace(
    frame,
):
    rows = [
        (1, "a b c d | x y z", "s"),
        (2, " q\ta b\nc  d x y z r\n\ns x y z", "s"),
        (3, "k l m k l m", "s"),
    ]
    result = (
        remove_repeated_passages(frame(DOCUMENTS_SCHEMA, rows), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [rows[0][1], " q\tr\n\ns ", rows[2][1]]
    assert (result[1].removed_words, result[1].n_removed) == ([(1, 8), (10, 13)], 10)


def test_small_batches_and_multiple_shuffles_do_not_affect_results(frame, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    configure("spark.loadbay.broadcastLimitBytes", "0")
    rng = random.Random(0)
    texts = [" ".join(rng.choices(["alpha", "beta", "gamma"], k=40)) for _ in range(40)]
    documents = [Document(doc_id, text, "s") for doc_id, text in enumerate(texts)]
    rng.shuffle(documents)
    result = remove_repeated_passages(
        frame(DOCUMENTS_SCHEMA, documents), 8, batch_windows=60, max_fan_out=3
    ).collect()
    expected = {
        doc.doc_id: remaining_words
        for doc, remaining_words in expected_remaining_words(documents, 8)
    }
    assert {row.doc_id: split_words(row.text) for row in result} == expected
