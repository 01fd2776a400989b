"""Linear-time Python fallback for the few JSON documents that the JVM parser cannot handle.

The JVM parser rejects valid JSON with over 1,000 nesting levels, a number of over 1,000 digits, a key of over 50,000
characters or a string of over 20 million. It also cannot deduplicate keys while preserving key order.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from loadbay.functions.numbers import NUMERIC_TEXT

# Shorter documents cannot exceed any of the JVM parser's limits.
MIN_OVERSIZED_BYTES = 1000

_REPARSE_RESULT_TYPE = pa.struct(
    {"stand_in": pa.string(), "message": pa.string(), "notes": pa.list_(pa.string())}
)
_MAX_DEPTH = 100
_MAX_DIGITS = 500
_MAX_TEXT_LENGTH = 40_000


class _RawInteger(str):
    """An integer kept as its source text, because Python converts very long integers slowly or rejects them."""


def reparse_in_python(text: Column) -> Column:
    """Parse JSON with an Arrow UDF, returning a three-field struct, or null for invalid or null input.

    `message` is the full serialised `Messages` value, and `notes` holds each of its elements serialised. `stand_in`
    is a JVM-parseable copy with the same series and points. In it, oversized keys and strings become a prefix plus
    a hash, oversized numbers become the nearest double, and deeply nested arrays and objects are emptied.
    """
    return arrow_udf(_reparse_batch, from_arrow_type(_REPARSE_RESULT_TYPE))(text)


def _reparse_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and _reparse(text) for text in texts.to_pylist()], _REPARSE_RESULT_TYPE
    )


def _reparse(text: str) -> dict | None:
    decoder = json.JSONDecoder(parse_int=_RawInteger, parse_constant=_reject_constant)
    # Use the pure-Python scanner so that deep recursion does not overflow the C stack.
    decoder.scan_once = py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + 2 * (text.count("[") + text.count("{")))
    try:
        document = decoder.decode(text)
        messages = document.get("Messages", []) if isinstance(document, dict) else []
        notes = (
            [_serialise(message) for message in messages]
            if isinstance(messages, list)
            else None
        )
        return {
            "stand_in": _serialise(_truncate_to_limits(document, 0)),
            "message": _serialise(messages),
            "notes": notes,
        }
    except ValueError:
        return None
    finally:
        sys.setrecursionlimit(original_limit)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _truncate_to_limits(value: object, depth: int) -> object:
    if isinstance(value, (dict, list)) and depth == _MAX_DEPTH:
        return type(value)()
    if isinstance(value, dict):
        return {
            _truncate_text(key): _truncate_to_limits(member, depth + 1)
            for key, member in value.items()
        }
    if isinstance(value, list):
        return [_truncate_to_limits(member, depth + 1) for member in value]
    if isinstance(value, _RawInteger):
        return float(value) if len(value) > _MAX_DIGITS else value
    if (
        isinstance(value, str)
        and len(value) > _MAX_TEXT_LENGTH
        and re.fullmatch(NUMERIC_TEXT, value, re.ASCII)
    ):
        return _serialise(float(value)).ljust(_MAX_TEXT_LENGTH)
    return _truncate_text(value) if isinstance(value, str) else value


def _truncate_text(text: str) -> str:
    if len(text) <= _MAX_TEXT_LENGTH:
        return text
    return f"{text[:_MAX_TEXT_LENGTH]}...{hashlib.sha256(text.encode(errors='surrogatepass')).hexdigest()}"


def _serialise(value: object) -> str:
    chunks: list[str] = []
    _serialise_into(value, chunks)
    return "".join(chunks)


def _serialise_into(value: object, chunks: list[str]) -> None:
    if isinstance(value, (dict, list)):
        is_object = isinstance(value, dict)
        chunks.append("{" if is_object else "[")
        for index, member in enumerate(value):
            chunks.append(
                ", " * bool(index) + (f"{json.dumps(member)}: " if is_object else "")
            )
            _serialise_into(value[member] if is_object else member, chunks)
        chunks.append("}" if is_object else "]")
    elif isinstance(value, float):
        chunks.append(repr(value).replace("inf", "1e999"))
    else:
        chunks.append(value if isinstance(value, _RawInteger) else json.dumps(value))
