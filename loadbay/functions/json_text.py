"""Canonical single-line JSON serialisation, so that equal messages are stored as identical strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    encode,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    substring_index,
    to_json,
    transform,
    translate,
    when,
)

# Matches a string (with its colon if it is a key), a number or literal, or a single bracket or comma.
_TOKEN = r'"(?:[^"\\]++|\\.)*+":?|[\w.+-]++|.'
# Within a string, matches an escape sequence, a run of printable ASCII or a run of other characters.
_STRING_SEGMENT = r"\\u[0-9A-F]{4}|\\.|[ -\[\]-~]++|[^ -~]++"


def compact_json(value: Column, read_as_text: Column) -> Column:
    """Serialise a value as compact JSON, preserving the original key order.

    A variant sorts its keys. Reading the value as a string with `from_json` preserves their order, but unquotes
    strings and cannot distinguish null from missing. `read_as_text` is that result, and is evaluated only if needed.
    """
    sorted_json = to_json(value)
    return when(sorted_json.rlike(r'\A(?:"|null|\[\])'), sorted_json).otherwise(
        read_as_text
    )


def json_to_text(compact: Column) -> Column:
    """Convert compact JSON with no duplicate keys to the canonical message format.

    The output is pure ASCII with lower-case escapes and a space after each comma and colon outside strings.
    """

    def format_token(token: Column) -> Column:
        text = (
            when(token.startswith('"'), _escape_non_ascii(token))
            .when(token.contains("E"), _normalise_exponent(token))
            .otherwise(token)
        )
        return concat(
            text, when((token == ",") | token.endswith(":"), " ").otherwise("")
        )

    return array_join(transform(_tokens(compact), format_token), "")


def has_duplicate_keys(value: Column, compact: Column) -> Column:
    """Check for duplicate object keys by comparing the compact JSON with its variant, which deduplicates them."""
    return compact.contains("{") & (
        size(_tokens(to_json(value))) < size(_tokens(compact))
    )


def _tokens(compact: Column) -> Column:
    return regexp_extract_all(compact, lit(_TOKEN), 0)


def _escape_non_ascii(string: Column) -> Column:
    def escape_segment(segment: Column) -> Column:
        code_units = regexp_replace(
            F.hex(encode(segment, "UTF-16BE")), "....", r"\\u$0"
        )
        escapes = when(segment.startswith("\\u"), segment).when(
            F.ascii(segment) > ord("~"), code_units
        )
        return coalesce(translate(escapes, "ABCDEF", "abcdef"), segment)

    return array_join(
        transform(regexp_extract_all(string, lit(_STRING_SEGMENT), 0), escape_segment),
        "",
    )


def _normalise_exponent(number: Column) -> Column:
    """Reformat JVM scientific notation (1.25E7 for 12500000.0), keeping an exponent only if < 1e-04 or >= 1e+16."""
    exponent = substring_index(number, "E", -1).try_cast("int")
    fixed_point = regexp_replace(
        number.try_cast("decimal(38,21)").cast("string"), r"(\.\d+?)0*$", "$1"
    )
    scientific = format_string(
        "%se%+03d", regexp_replace(number, r"(\.0)?E.*", ""), exponent
    )
    return when(exponent.between(-4, 15), fixed_point).otherwise(scientific)
