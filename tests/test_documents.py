"""Tests for validating and flattening metric documents. The malformed documents are synthetic."""

from __future__ import annotations

import hashlib
import json
import math
import random
import time
from datetime import datetime

import pytest
from pyspark.sql.functions import md5

from loadbay.operators.documents import (
    decode_documents,
    explode_points,
    explode_readings,
    decode_raw_rows,
)
from loadbay.operators.rollup import (
    build_daily_rollup,
    fill_missing_dates,
    compute_history_totals,
)
from loadbay.schemas import RAW_DOCUMENTS
from tests import brute_force
from tests.builders import document, hour, series
from tests.comparing import assert_rows
from tests.odd_tables import random_metric_document

A = "2025-07-01T01:00:00"
B = "2025-07-02T02:00:00"
AT_A = datetime.fromisoformat(A)
AT_B = datetime.fromisoformat(B)

DOCUMENTS_BY_FAULT = {
    None: [
        "{}",
        document(),
        document({}),
        document(series(None, None, None)),
        document(series("🐢" * 50, [A, "", None], [{}, [], "x"], values=3)),
        '{"metricdataresults": 5, "unreadable": "x", "items": 1}',
        '{"MetricDataResults": 5, "MetricDataResults": []}',
        '{"MetricDataResults": [{"Id": 1, "Id": "m", "Values": 2, "Values": [{"k": 1, "k": 2}]}]}',
    ],
    "invalid_json": [
        None,
        "",
        "\n",
        document()[:-1],
        document() + "}",
        "{'MetricDataResults': []}",
        "<html>",
    ],
    "bad_shape": [
        "null",
        "[]",
        "[{}]",
        '""',
        '"{}"',
        '{"MetricDataResults": null}',
        '{"MetricDataResults": [], "MetricDataResults": null}',
        '{"MetricDataResults": {}}',
        '{"MetricDataResults": ""}',
        '{"MetricDataResults": [null]}',
        '{"MetricDataResults": [[]]}',
        '{"MetricDataResults": [""]}',
        document(series(7, [], [])),
        document(series(False, [], [])),
        document(series("m", A, [])),
        document(series("m", [], "")),
        document(series("m", [], {})),
        document(series("m" * 51, ["soon"], []), series("m", [], 0)),
    ],
    "long_id": [document(series("m", ["soon"], []), series("m" * 51, [], []))],
    "bad_timestamp": [
        document(series(None, [ts], []))
        for ts in ("soon", " ", 0, False, [], [A], "3 Apr 2025")
    ],
}


def decode_texts(frame, *texts, **options):
    return decode_documents(frame("json_content string", zip(texts)), **options)


def test_reports_first_validation_error_per_document(frame):
    expected = [
        (text, fault) for fault, texts in DOCUMENTS_BY_FAULT.items() for text in texts
    ]
    assert_rows(
        decode_texts(frame, *[text for text, _ in expected]).select(
            "json_content", "fault"
        ),
        expected,
    )


def test_validation_and_rollup_match_brute_force_on_fuzzed_documents(frame):
    rng = random.Random(1)
    fragments = [
        "",
        "",
        *'{}[]",:0129.e-+ \n\t\\',
        "null",
        "[]",
        "{}",
        '""',
        "true",
        "NaN",
        '"Id": 1, ',
        '"Values": 1, ',
    ]

    def corrupt(text):
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos] + rng.choice(fragments) + text[pos + rng.choice([0, 1, 1, 5]) :]
        )

    texts = [corrupt(random_metric_document(rng)) for _ in range(5000)]
    documents_df = decode_raw_rows(
        frame(RAW_DOCUMENTS, [(i, None, text, None) for i, text in enumerate(texts)])
    )
    assert_rows(
        documents_df.select("json_content", "fault"),
        [(text, brute_force.find_document_fault(text)) for text in texts],
    )
    expected = brute_force.compute_daily_rows(
        [(text, hour(0)) for text in texts if not brute_force.find_document_fault(text)]
    )
    assert_rows(
        build_daily_rollup(
            fill_missing_dates(compute_history_totals(documents_df), hour(0))
        ),
        expected,
    )


def test_series_is_padded_to_longer_array_with_at_least_one_point(frame):
    text = document(
        series("short", [A, B], [1]),
        series("long", [A], [1, 2]),
        series("empty", [], None),
        {},
    )
    points_df = explode_points(decode_texts(frame, text, document(), "[]"))
    expected = [
        (0, 0, "short", AT_A, 1.0),
        (0, 1, "short", AT_B, None),
        (1, 0, "long", AT_A, 1.0),
        (1, 1, "long", None, 2.0),
        (2, 0, "empty", None, None),
        (3, 0, None, None, None),
    ]
    assert_rows(
        points_df.select("series_no", "point_no", "id", "observed_at", "value_ms"),
        expected,
    )


def test_duplicate_json_key_uses_last_value(frame):
    text = """{"Messages": 1, "MetricDataResults": [{"Id": "a", "Values": 3, "Id": "b", "Values": [4]}],
               "Messages": [{"z": 1, "a": 2}]}"""
    points_df = explode_points(decode_texts(frame, text))
    assert_rows(
        points_df.select("id", "value_ms", "message"),
        [("b", 4.0, '[{"z": 1, "a": 2}]')],
    )


def test_readings_require_metric_id_timestamp_and_finite_value(frame):
    values = [0, "7", True, False, "nan", "1e999", None, "x"]
    text = document(
        series("m", [A] * len(values), values),
        series("m", ["", None], [1, 2]),
        series(None, [A], [1]),
    )
    readings_df = explode_readings(decode_texts(frame, text))
    assert_rows(
        readings_df.select("id", "observed_at", "value_ms"),
        [("m", AT_A, 0.0), ("m", AT_A, 7.0)],
    )


def test_points_keep_true_and_nan(frame):
    points_df = explode_points(
        decode_texts(frame, document(series("m", [], [True, "nan"])))
    )
    assert_rows(points_df.select("point_no", "value_ms"), [(0, 1.0), (1, math.nan)])


def test_free_form_dates_are_accepted_when_enabled(frame):
    texts = document(series("m", ["1 Jul 2025 01:00", B], [1, 2])), document(
        series("bad", ["soon"], [1])
    )
    points_df = explode_points(decode_texts(frame, *texts, free_form_dates=True))
    assert_rows(points_df.select("id", "observed_at"), [("m", AT_A), ("m", AT_B)])


def test_long_series_and_messages_are_not_truncated(frame):
    message = 'é "x", ' * 30_000
    points_df = explode_points(
        decode_texts(frame, document(series("m", [A] * 100_000, [1] * 100_000)))
    )
    assert_rows(points_df.groupBy("observed_at").sum("value_ms"), [(AT_A, 100_000.0)])
    assert (
        decode_texts(frame, document(Messages=[message])).first().message
        == '["' + '\\u00e9 \\"x\\", ' * 30_000 + '"]'
    )


JVM_PARSER_LIMIT_CASES = {
    "depth": "[" * 30_000 + "]" * 30_000,
    "number": "9" * 5000,
    "key": '{"' + "k" * 60_000 + '": 1}',
    "string": '"' + "s" * 21_000_000 + '"',
}


@pytest.mark.parametrize("limit", JVM_PARSER_LIMIT_CASES)
def test_valid_documents_exceeding_jvm_parser_limits_are_fully_decoded(frame, limit):
    text = document(series("m", [A], [5, "6"]), Messages=["?"]).replace(
        '"?"', JVM_PARSER_LIMIT_CASES[limit]
    )
    documents_df = decode_texts(frame, text).withColumn("message", md5("message"))
    digest = hashlib.md5(f"[{JVM_PARSER_LIMIT_CASES[limit]}]".encode()).hexdigest()
    assert_rows(
        explode_points(documents_df).select("value_ms", "message"),
        [(5.0, digest), (6.0, digest)],
    )


def test_oversized_documents_follow_the_same_validation_rules(frame):
    nested_json = JVM_PARSER_LIMIT_CASES["depth"]
    zeros = "0" * 50_000
    faults = {
        nested_json: "bad_shape",
        nested_json[:-1]: "invalid_json",
        f'{{"x": {nested_json}}} x': "invalid_json",
    }
    faults[
        document(series("m" * 50_000, [], []), x="?").replace('"?"', nested_json)
    ] = "long_id"
    assert_rows(
        decode_texts(frame, *faults).select("json_content", "fault"), faults.items()
    )

    long_values = document(series("m", [], ["?", f" 2.5{zeros} ", "!"])).replace(
        '"?"', f"1.5{zeros}"
    )
    points_df = explode_points(
        decode_texts(frame, long_values.replace('"!"', f"-1{zeros}"))
    )
    assert_rows(points_df.select("value_ms"), [(1.5,), (2.5,), (-math.inf,)])


def test_large_message_with_duplicate_key_decodes_in_linear_time(frame):
    text = (
        '{"Messages": [{"b": 1, "a": 2, "b": 3}, '
        + ", ".join(['{"z": [1.5, "é"], "a": null}'] * 35_000)
        + "]}"
    )
    start = time.monotonic()
    assert decode_texts(frame, text).select("message").first().message == json.dumps(
        json.loads(text)["Messages"]
    )
    assert time.monotonic() - start < 60
