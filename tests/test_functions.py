"""Tests for column expressions. The malformed JSON is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, parse_json

from loadbay.functions import arrays, categories, json_values, numbers, times
from loadbay.functions.free_form_dates import free_form_to_iso
from loadbay.operators.documents import decode_documents
from tests.comparing import assert_rows


@pytest.fixture
def check(frame):
    """Return a helper asserting that an expression on a string column maps each key of `cases` to its value."""

    def assert_cases(func, cases):
        assert_rows(
            frame("text string", zip(cases)).withColumn("result", func(col("text"))),
            cases.items(),
        )

    return assert_cases


def test_statuses_are_uppercased_before_recoding(check):
    cases = {
        None: "UNKNOWN",
        "delivrd": "DELIVERED",
        "": "",
        "jkt": "JKT",
        "delivrd ": "DELIVRD ",
        "maß": "MASS",
    }
    check(categories.clean_status, cases)


def test_locations_are_recoded_only_on_full_match(check):
    check(
        categories.clean_place,
        {
            "jkt": "JAKARTA",
            "Bdg": "BANDUNG",
            " jkt": " JKT",
            "jkt-1": "JKT-1",
            "ｊ": "Ｊ",
        },
    )


def test_recode_rules_are_not_chained(check):
    check(
        lambda text: categories.recode_values(text, {"A": "B", "B": "C"}),
        {"A": "B", "B": "C", "a": "a", None: None},
    )


def test_non_numeric_values_default_to_zero(check):
    valid = {
        "12": 12.0,
        "-1.5e2": -150.0,
        '" 2.5e3 "': 2500.0,
        '"+.5"': 0.5,
        '"5."': 5.0,
        "true": 1.0,
    }
    special = {
        '"NaN"': math.nan,
        '"nAn"': math.nan,
        "1e999": math.inf,
        "1" + "0" * 40: 1e40,
    }
    invalid = [
        "false",
        "null",
        "{}",
        "[3]",
        '""',
        '"true"',
        '"1,250"',
        '"1d"',
        '"0x10"',
        '"inf"',
        '"1_0"',
        None,
    ]
    check(
        lambda text: numbers.number_or_zero(parse_json(text)),
        valid | special | dict.fromkeys(invalid, 0.0),
    )


def test_timestamp_parsing_applies_offsets_and_defaults_to_utc(check):
    cases = {
        "2025-07-31T17:00:00": datetime(2025, 7, 31, 17),
        "2025-07-31 17:00:00Z": datetime(2025, 7, 31, 17),
        "2025-07-31T17:00:00+07:00": datetime(2025, 7, 31, 10),
        "2024-02-29T23:45:00.123456789-00:30": datetime(2024, 3, 1, 0, 15, 0, 123456),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "1500-01-01T00:00:00.5": datetime(1500, 1, 1, 0, 0, 0, 500000),
        "": None,
        None: None,
    }
    check(times.parse_timestamp_utc, cases)


def test_rejects_invalid_and_non_iso_timestamps(check):
    invalid = [
        "2025-02-29T00:00:00",
        "2025-07-31T24:00:00",
        "2025-07-31T10:00:60",
        "2025-07-31",
        "2025-07-31T10:00",
    ]
    invalid += [
        " 2025-07-31T10:00:00",
        "2025-07-31T10:00:00\n",
        "2025-07-31T10:00:00+0700",
        "0000-01-01T00:00:00",
    ]
    check(times.is_iso_timestamp, dict.fromkeys(invalid, False))


def test_invalid_timestamp_raises_error_containing_the_value(frame):
    with pytest.raises(PySparkException, match="not an ISO 8601 timestamp: soon"):
        frame("text string", [("soon",)]).select(
            times.parse_timestamp_utc(col("text"))
        ).collect()


def test_local_date_rolls_over_at_17_utc(check):
    cases = {
        "2025-07-31 16:59:59.999999": date(2025, 7, 31),
        "2025-07-31 17:00:00": date(2025, 8, 1),
        "1969-07-31 16:59:59.5": date(1969, 7, 31),
        None: date(2025, 10, 6),
    }
    run_ts = datetime(2025, 10, 5, 19, tzinfo=timezone(timedelta(hours=2)))
    check(
        lambda text: times.date_or_run_date(text.cast("timestamp_ntz"), run_ts), cases
    )


def test_local_hours_follow_daylight_saving(check):
    cases = {
        "2025-03-30 00:59:00": 1,
        "2025-03-30 01:00:00": 3,
        "2025-07-01 22:30:00": 0,
    }
    check(
        lambda text: times.local_hour(text.cast("timestamp_ntz"), "Europe/Berlin"),
        cases,
    )


def test_parses_free_form_timestamps(check):
    midnight_ts = datetime(2025, 4, 3)
    morning_ts = datetime(2025, 4, 3, 10, 15)
    dates = [
        "2025-04-03",
        "20250403",
        "2025/4/3",
        "4/3/25",
        "April 3rd, 2025",
        "3-apr-25",
        "2025 Apr 3",
        "03Apr2025",
    ]
    timestamps = [
        "3 Apr 2025 10:15",
        "04/03/2025 10:15",
        "20250403T101500Z",
        "Thu Apr  3 10:15:00 2025",
    ]
    timestamps += [
        "Thursday, 3rd of April 2025 at 10:15 am",
        "Thu, 03 Apr 2025 17:15:00 +0700",
        "2025-04-03 10:15 UTC",
    ]
    cases = {
        **dict.fromkeys(dates, midnight_ts),
        **dict.fromkeys(timestamps, morning_ts),
        "31/07/2025 12:05 AM": datetime(2025, 7, 31, 0, 5),
        "Sept. 9 1999 9:05:01.5 pm -03:30": datetime(1999, 9, 10, 0, 35, 1, 500000),
        "10:15 31 Jul 2025": datetime(2025, 7, 31, 10, 15),
        "9:05 pm Thu, July 31, 2025": datetime(2025, 7, 31, 21, 5),
        "July 31, 2025 8:00 p.m.": datetime(2025, 7, 31, 20),
        "2025-07-31 20:00:00,123": datetime(2025, 7, 31, 20, 0, 0, 123000),
        "July 2025": datetime(2025, 7, 1),
        " 2025-07 ": datetime(2025, 7, 1),
        "August 1 2025 12pm": datetime(2025, 8, 1, 12),
        "2025-04-03T10:15:00+07:00": datetime(2025, 4, 3, 3, 15),
        "": None,
    }
    check(
        lambda text: arrays.evaluate_once(
            free_form_to_iso(text), times.parse_timestamp_utc
        ),
        cases,
    )


def test_unparseable_free_form_text_is_returned_unchanged(check):
    invalid = [
        "not yet known",
        "31 Feb 2025",
        "13/13/2025",
        "3 Apr 2025 25:00",
        "3 Apr 2025 13:00 pm",
        "3 Apr 2025 x",
    ]
    check(free_form_to_iso, {text: text for text in invalid})


def test_arrays_are_defaulted_and_padded(frame):
    df = frame(
        "a array<string>, b array<int>", [(["x", "y"], [1]), (None, [1, 2]), ([], None)]
    )
    padded = arrays.pad_arrays(col("a"), col("b"), lit(""), lit(0))
    result_df = df.select(*padded, arrays.default_empty_array(col("a"), lit(""))).toDF(
        "a", "b", "defaulted"
    )
    assert_rows(
        result_df,
        [(["x", "y"], [1, 0], ["x", "y"]), (["", ""], [1, 2], [""]), ([], [], [""])],
    )


def test_strict_json_requires_exactly_one_standard_value(check):
    valid = ["{}", " \r\n{}\t\n", '{"_seal": [1]}', '{"a": "]}"}']
    invalid = [
        "",
        " ",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{}]}",
        '{},{"_seal":0}]}',
        "{'a': 1}",
        '{"b": NaN}',
        "{",
        None,
    ]
    invalid += [
        '{"a": 01}',
        '{"b": [1,]}',
        "{a: 1}",
        '{"b": "\t"}',
        '{"b": "\\x"}',
        "﻿{}",
        "{} // note",
        "{}\0",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(lambda text: json_values.parse_strict_json(text).isNotNull(), cases)
    check(
        lambda text: json_values.parse_strict_object(text, "a: string").isNotNull(),
        cases,
    )


def test_default_applies_to_missing_key_but_not_to_null(check):
    cases = {
        '{"K": 1}': "array",
        '{"k": null}': "null",
        '{"k": 1.5}': "number",
        '{"k": "1"}': "string",
    }
    check(
        lambda text: json_values.json_type(
            json_values.json_field_default(parse_json(text), "k", "[]")
        ),
        cases,
    )


_FLOATS = st.builds(
    lambda digits, power: float(f"{digits}e{power}"),
    st.integers(-(10**6), 10**6),
    st.integers(-12, 9),
)
_JSON = st.recursive(
    st.none() | st.booleans() | st.integers() | _FLOATS | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=8,
)
_EDGE_CASE_MESSAGES = [
    [{"z": "a,b: \\u00E9 \\", "a": '"\x7f\x1f🐢'}],
    [1e16, 1.5e-7, 12500000.0, -0.0],
    "null",
    "",
    {},
]


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_JSON, min_size=30, max_size=30), st.booleans())
def test_message_serialization_matches_json_dumps(frame, values, ascii_only):
    values = values + _EDGE_CASE_MESSAGES
    texts = [
        json.dumps({"Messages": value}, indent=1, ensure_ascii=ascii_only)
        for value in values
    ]
    decoded_df = decode_documents(
        frame("number int, json_content string", enumerate(texts))
    )
    assert_rows(
        decoded_df.select("number", "message"), enumerate(map(json.dumps, values))
    )


def test_duplicate_message_key_keeps_first_position_and_last_value(frame):
    rng = random.Random(1)

    def generate_json(depth):
        if depth == 0 or rng.random() < 0.3:
            return rng.choice(
                ["1", "2.0", "null", '"z"', '"z\\":"', '"é{"', "{}", "[]"]
            )
        values = [generate_json(depth - 1) for _ in range(rng.randrange(1, 5))]
        fields = [f'"{rng.choice(["z", "a", "1", ""])}" : {value}' for value in values]
        return rng.choice(["[" + ",".join(values) + "]", "{" + ",".join(fields) + "}"])

    texts = [f'{{"Messages": {generate_json(3)}}}' for _ in range(500)]
    decoded_df = decode_documents(frame("json_content string", zip(texts))).select(
        "json_content", "message"
    )
    assert_rows(
        decoded_df, [(text, json.dumps(json.loads(text)["Messages"])) for text in texts]
    )
