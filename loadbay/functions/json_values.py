"""Strict JSON parsing and typed access to the resulting variants."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    is_variant_null,
    lit,
    parse_json,
    schema_of_variant,
    size,
    substring_index,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from loadbay.functions.arrays import evaluate_once

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to keep the last value of a duplicate JSON key instead of rejecting the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_strict_json(text: Column) -> Column:
    """Parse text into a variant. Return null unless it is exactly one valid JSON value."""

    def verify_and_unwrap(items: Column) -> Column:
        is_valid = try_variant_get(items, "$[1]._seal", "bigint") == xxhash64(text)
        return when(is_valid, try_variant_get(items, "$[0]", "variant"))

    return evaluate_once(try_parse_json(_wrap_with_checksum(text)), verify_and_unwrap)


def parse_strict_object(text: Column, fields_ddl: str) -> Column:
    """Parse text into a struct. Return null unless it is exactly one valid JSON object matching `fields_ddl`."""

    def verify_and_unwrap(envelope: Column) -> Column:
        checksum_matches = get(envelope["items"], 1)["_seal"] == xxhash64(text).cast(
            "string"
        )
        return when(
            checksum_matches & envelope["unreadable"].isNull(),
            get(envelope["items"], 0),
        )

    wrapped = concat(lit('{"items":'), _wrap_with_checksum(text), lit("}"))
    schema = f"items array<struct<{fields_ddl}, _seal:string>>, unreadable string"
    return evaluate_once(from_json(wrapped, schema, _STRICT_OPTIONS), verify_and_unwrap)


def parse_strict_records(text: Column, record_ddl: str) -> Column:
    """Parse text as exactly one JSON array of `record_ddl` structs, or return null. Unquoted NaN is allowed."""
    checksum = xxhash64(text).cast("string")

    def verify_and_unwrap(envelope: Column) -> Column:
        is_valid = (
            (envelope["_seal"] == checksum)
            & (size(envelope["lists"]) == 1)
            & envelope["unreadable"].isNull()
        )
        return when(is_valid, get(envelope["lists"], 0))

    wrapped = concat(lit('{"lists":['), text, lit('],"_seal":'), checksum, lit("}"))
    schema = f"lists array<array<{record_ddl}>>, _seal string, unreadable string"
    return evaluate_once(
        from_json(
            wrapped, schema, _STRICT_OPTIONS | {"allowNonNumericNumbers": "true"}
        ),
        verify_and_unwrap,
    )


def _wrap_with_checksum(text: Column) -> Column:
    """Wrap the text in a JSON array, followed by its checksum.

    Spark's parsers ignore trailing content after the first value. Finding the checksum in the array's second element
    confirms that the text contained exactly one value.
    """
    checksum = xxhash64(text).cast("string")
    return concat(lit("["), text, lit(',{"_seal":'), checksum, lit("}]"))


def json_field(value: Column, key: str) -> Column:
    """Extract a field by case-sensitive key. A missing key returns SQL null, which is distinct from JSON null."""
    return try_variant_get(value, f'$["{key}"]', "variant")


def json_field_default(value: Column, key: str, default_json: str) -> Column:
    """Extract a field, falling back to `default_json` if the key is missing. JSON null is preserved."""
    return coalesce(json_field(value, key), parse_json(lit(default_json)))


def is_missing_or_null(value: Column) -> Column:
    """Check whether a value is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def text_or_null(value: Column) -> Column:
    """Return the value of a JSON string. Other types return null rather than being cast."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_type(value: Column) -> Column:
    """Return the JSON type name: object, array, string, number, boolean or null."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    type_names = create_map(
        *[lit(name) for pair in _JSON_TYPES.items() for name in pair]
    )
    return when(
        value.isNotNull(),
        coalesce(try_element_at(type_names, variant_type), lit("number")),
    )
