from __future__ import annotations

import hashlib
import re
from collections import Counter

from loadbay.llm import queries
from loadbay.llm.quality import QualityRules, apply_quality_rules
from tests.comparing import assert_rows
from tests.llm.samples import DOCUMENTS_SCHEMA, random_text, split_words


def measures(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def normalised(line):
    return re.sub("[0-9]", "0", " ".join(split_words(line))).lower()


def test_quality_results_match_reference_implementation(spark, corpus):
    non_empty_docs = [doc for doc in set(corpus.documents) if split_words(doc.text)]
    docs_per_host = Counter(doc.source for doc in non_empty_docs)
    counts = Counter(
        (doc.source, line)
        for doc in non_empty_docs
        for line in {*map(normalised, doc.text.split("\n"))} - {""}
    )

    expected = []
    for doc_id, text, source in corpus.documents:
        threshold = max(3, min(200, docs_per_host[source] / 100))
        cleaned_text = "\n".join(
            line
            for line in (text or "").split("\n")
            if counts[source, normalised(line)] <= threshold
        )
        n_words, *_, failed = metrics = measures(text or "")
        mostly_boilerplate = 100 * len(split_words(cleaned_text)) < 30 * n_words
        filter_result = (
            not failed and not mostly_boilerplate,
            mostly_boilerplate,
            n_words - len(split_words(cleaned_text)),
        )
        expected.append(
            (
                doc_id,
                *metrics,
                *filter_result,
                hashlib.sha256(cleaned_text.encode()).hexdigest(),
            )
        )
    assert_rows(queries.quality_verdicts(spark, corpus.folder), expected)


def test_removes_only_lines_above_per_host_document_frequency_threshold(
    frame, configure
):
    configure("spark.loadbay.broadcastLimitBytes", "0")
    footer = f"Page 1 {random_text(0, 20, 20)}"
    variants = [footer, footer.upper(), f"  {footer}\r", footer.replace("1 ", "7 \t")]
    rows = [
        (doc_id, f"{random_text(doc_id, 30)}\n\n{line}", "busy")
        for doc_id, line in enumerate(variants[:3], 1)
    ]
    rows += [(4, f"{variants[3]}\nlittle else", "busy")]
    rows += [
        (doc_id, f"{footer}\n{random_text(doc_id, 200)}\n{footer}", "calm")
        for doc_id in (5, 6, 7, 7)
    ]

    result = apply_quality_rules(frame(DOCUMENTS_SCHEMA, rows)).select(
        "doc_id", "text", "kept"
    )
    expected = [
        (doc_id, f"{random_text(doc_id, 30)}\n", True) for doc_id in (1, 2, 3)
    ] + [(4, "little else", False)]
    assert_rows(
        result, expected + [(doc_id, text, True) for doc_id, text, _ in rows[4:]]
    )


def test_exceeding_either_threshold_marks_line_as_boilerplate(frame):
    docs = frame(
        DOCUMENTS_SCHEMA,
        [
            (doc_id, f"{random_text(doc_id, 9)}\n{'menu' * (doc_id < 5)}", "a")
            for doc_id in range(10)
        ],
    )
    for percent, n_documents, n_cleaned in [(50, 5, 0), (49, 5, 5), (50, 4, 5)]:
        rules = QualityRules(max_line_percent=percent, max_line_documents=n_documents)
        assert (
            apply_quality_rules(docs, rules=rules).filter("n_removed_words > 0").count()
            == n_cleaned
        )
