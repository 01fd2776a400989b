from __future__ import annotations

from loadbay.llm import queries
from loadbay.llm.line_dedup import (
    _find_duplicate_windows,
    _hash_line_windows,
    remove_repeated_lines,
)
from loadbay.sources.stages import pin
from tests.comparing import assert_rows
from tests.llm.samples import DOCUMENTS_SCHEMA, id_order, split_words


def test_line_dedup_matches_reference_implementation(spark, corpus):
    first_ids, expected = {}, []
    for doc_id, text, _ in sorted(
        corpus.documents, key=lambda doc: id_order(doc.doc_id)
    ):
        lines, seen_in_doc, removed = (
            [] if text is None else text.split("\n"),
            set(),
            set(),
        )
        for start in range(len(lines) - 2):
            window = "\n".join(lines[start : start + 3])
            if split_words(window) and (
                first_ids.setdefault(window, doc_id) != doc_id or window in seen_in_doc
            ):
                removed.update(range(start, start + 3))
            seen_in_doc.add(window)
        deduped_text = text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        expected.append((doc_id, len(lines), len(removed), deduped_text))
    assert_rows(
        queries.repeated_lines(spark, corpus.folder).drop("removed_lines"), expected
    )


def test_duplicate_windows_merge_into_spans(frame, configure):
    configure("spark.loadbay.broadcastLimitBytes", "0")
    texts = {1: "abcd", 2: "xabcdyabz", 3: "pqrspqr", 4: "mmmmm", 5: "bcd"}
    docs = frame(
        DOCUMENTS_SCHEMA,
        [(doc_id, "\n".join(lines), "s") for doc_id, lines in texts.items()],
    )
    rows = remove_repeated_lines(docs).sort("doc_id").collect()
    result = [(row.text.replace("\n", ""), row.removed_lines) for row in rows]
    assert result == [
        ("abcd", []),
        ("xyabz", [(1, 5)]),
        ("pqrs", [(4, 7)]),
        ("m", [(1, 5)]),
        ("", [(0, 3)]),
    ]


def test_hot_window_uses_skew_join_when_duplicates_exceed_broadcast_limit(
    spark, configure
):
    configure("spark.loadbay.broadcastLimitBytes", "0")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    docs = spark.range(4000, numPartitions=8).selectExpr(
        "id AS doc_id", "'a\\nb\\nc' AS text"
    )
    duplicates_df = _find_duplicate_windows(pin(_hash_line_windows(docs, 3)).rows, 3)
    assert len(duplicates_df.collect()) == 3999
    assert "skew=true" in duplicates_df._jdf.queryExecution().executedPlan().toString()
