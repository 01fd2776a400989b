from __future__ import annotations

import hashlib
import random
import re

import pytest

from loadbay.llm import queries
from loadbay.llm.decontamination import find_contamination
from tests.comparing import assert_rows, collect_rows
from tests.llm.samples import DOCUMENTS_SCHEMA, random_text

ITEMS_SCHEMA = "item_id long, text string"


def normalise_and_tokenise(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def test_contamination_matches_brute_force_ngram_lookup(spark, corpus):
    item_ids_by_ngram = {}
    for item_id, text in corpus.rows("benchmark", "item_id", "text"):
        item_tokens = normalise_and_tokenise(text)
        for start in range(max(1, len(item_tokens) - 12) if item_tokens else 0):
            item_ids_by_ngram.setdefault(
                tuple(item_tokens[start : start + 13]), set()
            ).add(str(item_id))
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}

    expected = []
    for doc in corpus.documents:
        text = normalise_and_tokenise(doc.text)
        hit_positions = set()
        item_ids = set()
        for ngram_size in ngram_sizes:
            for start in range(len(text) - ngram_size + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(text[start : start + ngram_size])
                ):
                    hit_positions.update(range(start, start + ngram_size))
                    item_ids |= matched_ids
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(text)
        expected.append(
            (
                doc.doc_id,
                len(text),
                len(hit_positions),
                len(item_ids),
                digest,
                contaminated,
            )
        )
    assert_rows(
        queries.benchmark_contamination(spark, corpus.folder).drop("char_spans"),
        expected,
    )


def test_char_spans_locate_questions_and_answers_in_original_text(frame):
    # The benchmark items are synthetic.
    items = [(1, "Who é wrote it?", "Ada 42"), (None, "zz", None)]
    items_df = frame("item_id long, question string, answer string", items)
    text = "🙂 — WHO,\n  é -- wrote_it! Not Nevada 42 nor ada 421, but (Ada...42) or zz"
    (row,) = find_contamination(
        frame(DOCUMENTS_SCHEMA, [(1, text, "a")]), items_df, ["question", "answer"]
    ).collect()
    assert [text[start:end] for start, end in row.char_spans] == [
        "WHO,\n  é -- wrote_it",
        "Ada...42",
        "zz",
    ]
    assert (row.n_hit, row.item_ids) == (7, ["1"])


def test_contamination_threshold_is_five_percent_of_words(frame):
    docs_df = frame(
        DOCUMENTS_SCHEMA,
        [(n_words, f"xx {random_text(1, n_words - 1)}", "a") for n_words in (20, 21)],
    )
    result_df = find_contamination(docs_df, frame(ITEMS_SCHEMA, [(1, "xx")]))
    assert_rows(result_df.select("doc_id", "contaminated"), [(20, True), (21, False)])


def test_splitting_benchmark_across_automata_gives_same_result(frame):
    tokens = random_text(1, 60).split()
    items_df = frame(
        ITEMS_SCHEMA,
        [(start, " ".join(tokens[start : start + 15])) for start in (0, 10, 40)],
    )
    docs_df = frame(
        DOCUMENTS_SCHEMA, [(1, " ".join(tokens), "a"), (2, random_text(2, 30), "a")]
    )
    expected = collect_rows(find_contamination(docs_df, items_df).orderBy("doc_id"))
    assert (
        collect_rows(
            find_contamination(docs_df, items_df, automaton_text_bytes=100).orderBy(
                "doc_id"
            )
        )
        == expected
    )
    assert expected[0][4:6] == (40, ["0", "10", "40"])


@pytest.mark.parametrize("window_words", [1, 2, 6, 13])
def test_finds_ngrams_regardless_of_chunk_alignment(frame, window_words):
    # With a two-word vocabulary, items share chunks and most chunk matches are not part of a full n-gram match.
    rng = random.Random(window_words)
    items = [
        rng.choices("ab", k=rng.randint(max(1, window_words - 6), 30))
        for _ in range(25)
    ]
    docs = [rng.choices("ab", k=rng.randint(0, 80)) for _ in range(60)]
    docs += [
        item_tokens[start : start + window_words]
        for item_tokens in items
        for start in range(len(item_tokens))
    ]

    expected = []
    for doc_id, doc_tokens in enumerate(docs):
        hit_positions, item_ids = set(), set()
        for item_id, item_tokens in enumerate(items):
            ngram_size = min(window_words, len(item_tokens))
            for start in range(len(doc_tokens) - ngram_size + 1):
                if "".join(doc_tokens[start : start + ngram_size]) in "".join(
                    item_tokens
                ):
                    hit_positions.update(range(start, start + ngram_size))
                    item_ids.add(str(item_id))
        expected.append((doc_id, len(hit_positions), sorted(item_ids)))
    docs_df = frame("doc_id long, text string", enumerate(map(" ".join, docs)))
    result_df = find_contamination(
        docs_df,
        frame(ITEMS_SCHEMA, enumerate(map(" ".join, items))),
        window_words=window_words,
    )
    assert (
        collect_rows(result_df.select("doc_id", "n_hit", "item_ids").orderBy("doc_id"))
        == expected
    )
