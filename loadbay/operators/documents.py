"""Parse JSON metric documents into series, points and readings.

Values are in milliseconds and are paired with timestamps by position. For example:

    {"MetricDataResults": [{"Id": "home_paint", "Timestamps": ["2025-09-03T04:20:00Z"], "Values": [1875.5]}],
     "Messages": [{"Note": "any JSON"}]}

Each step processes documents independently, so decoding needs no shuffle. Parsing stays in the JVM, except for the
rare documents that need `json_fallback`.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    exists,
    from_json,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    parse_json,
    posexplode,
    posexplode_outer,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from loadbay.functions.arrays import evaluate_once, default_empty_array
from loadbay.functions.free_form_dates import free_form_to_iso
from loadbay.functions.json_fallback import MIN_OVERSIZED_BYTES, reparse_in_python
from loadbay.functions.json_text import compact_json, json_to_text, has_duplicate_keys
from loadbay.functions.json_values import (
    allow_duplicate_keys,
    is_missing_or_null,
    json_field,
    parse_strict_json,
    parse_strict_object,
    text_or_null,
)
from loadbay.functions.numbers import is_finite, number_or_null
from loadbay.functions.times import is_blank, is_iso_timestamp, iso_to_utc
from loadbay.operators.scaling import repartition_small_scan
from loadbay.schemas import MAX_METRIC_ID_LENGTH
from loadbay.workers import ship_package

# Fields whose JSON type matters are declared as variants, since parsing them as strings or numbers would lose it.
DOCUMENT_FIELDS = """
    MetricDataResults: array<struct<
        Id: variant, Label: variant, StatusCode: variant, Timestamps: array<string>, Values: array<variant>>>,
    Messages: variant"""


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    The optimizer inlines a regular column's expression into every filter that uses it, but does not inline generators.
    """
    return df.select(
        "*",
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def parse_untyped(df: DataFrame) -> DataFrame:
    """Parse `json_content` without a schema into the variant column `document`, which is null for invalid JSON."""
    allow_duplicate_keys(df.sparkSession)
    parsed_df = with_computed(df, document=parse_strict_json(col("json_content")))
    reparsed_df = _with_reparsed(
        parsed_df, col("document").isNull() & _may_be_oversized()
    )
    return reparsed_df.withColumn(
        "document", coalesce("document", parse_json("reread.stand_in"))
    ).drop("reread")


def decode_documents(df: DataFrame, *, free_form_dates: bool = False) -> DataFrame:
    """Parse `json_content` and add `series`, the variant `messages`, its string form `message`, and `fault`.

    `fault` is null for a well-formed document. Otherwise it is the first matching error code:

    - `invalid_json`: the content is null or is not exactly one valid JSON value;
    - `bad_shape`: the root is not an object, `MetricDataResults` is not an array of objects, an `Id` is not a string,
      or `Timestamps` or `Values` is not an array. Keys may be missing, and series fields may be null;
    - `long_id`: an `Id` exceeds the daily table's length limit;
    - `bad_timestamp`: a timestamp is neither blank nor ISO 8601. `free_form_dates` allows other common formats.

    Malformed documents have null `series`. A duplicate key in a message keeps its first position and its last value.
    """
    allow_duplicate_keys(df.sparkSession)
    first_pass_df = _with_reparsed(
        with_computed(df, as_parsed=_parse_document()), _needs_reparse()
    )
    parsed_df = first_pass_df.withColumn("document", _reparsed_document()).drop(
        "as_parsed"
    )
    parsed_df = parsed_df.withColumn("series", col("document.MetricDataResults"))
    if free_form_dates:
        parsed_df = _with_iso_timestamps(parsed_df)
    return (
        with_computed(parsed_df, fault=_classify_parse_error())
        .withColumn("series", when(col("fault").isNull(), coalesce("series", array())))
        .withColumn("messages", coalesce("document.Messages", parse_json(lit("[]"))))
        .withColumn("message", _message_text())
        .drop("document")
    )


def message_elements() -> Column:
    """Return each element of a decoded document's `messages` in its stored string form, or null for a non-array."""
    raw_elements = from_json(_compact_messages(col("messages")), "array<string>")
    elements = zip_with(
        col("messages").try_cast("array<variant>"), raw_elements, compact_json
    )
    return when(isnull("reread"), transform(elements, json_to_text)).otherwise(
        col("reread.notes")
    )


def decode_raw_rows(df: DataFrame, *, free_form_dates: bool = False) -> DataFrame:
    """Decode raw table rows, renaming `id` to `raw_id` to avoid a collision with the metric id."""
    return decode_documents(
        repartition_small_scan(df).withColumnRenamed("id", "raw_id"),
        free_form_dates=free_form_dates,
    )


def explode_metrics(documents_df: DataFrame, *, keep_all: bool = False) -> DataFrame:
    """Explode to one row per series: zero-based `series_no`, `id`, `label`, `status_code`, `timestamps` and `values`.

    With `keep_all`, a document with no series is kept as one row with a null `series_no`, so that a job can
    count or report it in the same pass.
    """
    explode = posexplode_outer if keep_all else posexplode
    exploded_df = documents_df.select(
        "*", explode("series").alias("series_no", "one_series")
    )
    flattened_df = exploded_df.withColumn("one_series", _series_fields()).select(
        "*", "one_series.*"
    )
    return flattened_df.drop(
        "json_content", "reread", "series", "messages", "one_series"
    )


def zip_explode(series_df: DataFrame) -> DataFrame:
    """Explode each series to one row per index, with a zero-based `point_no`, `timestamp_text` and the JSON `value`.

    A series yields one row per element of its longer array, and at least one. The shorter array is padded with nulls.
    """
    exploded_df = series_df.select(
        "*", posexplode(_zip_timestamps_and_values()).alias("point_no", "pair")
    )
    return exploded_df.select("*", "pair.*").drop("timestamps", "values", "pair")


def explode_points(documents_df: DataFrame, *, keep_all: bool = False) -> DataFrame:
    """Explode to one row per point, with `observed_at` and `value_ms`, each null if missing or invalid."""
    points_df = zip_explode(explode_metrics(documents_df, keep_all=keep_all))
    return points_df.withColumns(
        {"observed_at": _observed_at(), "value_ms": _value_ms()}
    )


def explode_readings(documents_df: DataFrame) -> DataFrame:
    """Return the valid measurements: points with a metric `id`, an `observed_at` and a finite `value_ms`.

    JSON `true` is excluded here, although the rollup counts it as 1.
    """
    series_df = explode_metrics(documents_df).filter(col("id").isNotNull())
    timestamped_df = zip_explode(series_df).filter(~is_blank(col("timestamp_text")))
    readings_df = with_computed(
        timestamped_df, value_ms=_value_ms(true_as=None)
    ).filter(is_finite("value_ms"))
    return readings_df.withColumn("observed_at", _observed_at())


def _with_reparsed(df: DataFrame, condition: Column) -> DataFrame:
    """Add the fallback parse result `reread`, null unless `condition` holds. Only matching JSON is sent to Python."""
    ship_package(df.sparkSession)
    return df.withColumn(
        "reread", reparse_in_python(when(condition, col("json_content")))
    )


def _may_be_oversized() -> Column:
    return octet_length("json_content") >= MIN_OVERSIZED_BYTES


def _compact_messages(messages: Column) -> Column:
    return compact_json(
        messages, from_json("json_content", "Messages string")["Messages"]
    )


def _with_iso_timestamps(parsed_df: DataFrame) -> DataFrame:
    def normalize_timestamps(series: Column) -> Column:
        return series.withField(
            "Timestamps", transform(series["Timestamps"], free_form_to_iso)
        )

    renamed_df = parsed_df.withColumnRenamed("series", "as_written")
    return with_computed(
        renamed_df, series=transform("as_written", normalize_timestamps)
    ).drop("as_written")


# Cache the expressions below: rebuilding them would take thousands of JVM calls per streaming micro-batch.
@cache
def _parse_document() -> Column:
    text = col("json_content")
    # The second attempt handles duplicate keys where the overridden value has the wrong type.
    deduplicated_json = to_json(parse_strict_json(text))
    return coalesce(
        *[
            parse_strict_object(candidate, DOCUMENT_FIELDS)
            for candidate in (text, deduplicated_json)
        ]
    )


@cache
def _needs_reparse() -> Column:
    is_rejected = (
        isnull("as_parsed")
        & _may_be_oversized()
        & parse_strict_json(col("json_content")).isNull()
    )
    messages = col("as_parsed.Messages")
    has_object = to_json(messages).contains("{")
    return is_rejected | (
        has_object
        & evaluate_once(
            _compact_messages(messages), lambda text: has_duplicate_keys(messages, text)
        )
    )


@cache
def _reparsed_document() -> Column:
    return coalesce(
        "as_parsed", parse_strict_object(col("reread.stand_in"), DOCUMENT_FIELDS)
    )


@cache
def _message_text() -> Column:
    return coalesce("reread.message", json_to_text(_compact_messages(col("messages"))))


@cache
def _classify_parse_error() -> Column:
    def has_bad_shape(series: Column) -> Column:
        return series.isNull() | (
            ~is_missing_or_null(series["Id"]) & text_or_null(series["Id"]).isNull()
        )

    def has_long_id(series: Column) -> Column:
        return length(text_or_null(series["Id"])) > MAX_METRIC_ID_LENGTH

    def has_bad_timestamp(series: Column) -> Column:
        return exists(
            series["Timestamps"],
            lambda text: ~(is_blank(text) | is_iso_timestamp(text)),
        )

    # The typed parse cannot tell why a document has no series. Only those few documents are reparsed without a schema.
    untyped = parse_strict_json(coalesce("reread.stand_in", "json_content"))
    has_null_results = (
        col("series").isNull() & json_field(untyped, "MetricDataResults").isNotNull()
    )
    return (
        when(
            col("document").isNull(),
            when(untyped.isNull(), "invalid_json").otherwise("bad_shape"),
        )
        .when(has_null_results | exists("series", has_bad_shape), "bad_shape")
        .when(exists("series", has_long_id), "long_id")
        .when(exists("series", has_bad_timestamp), "bad_timestamp")
    )


@cache
def _series_fields() -> Column:
    series = col("one_series")
    return struct(
        text_or_null(series["Id"]).alias("id"),
        text_or_null(series["Label"]).alias("label"),
        text_or_null(series["StatusCode"]).alias("status_code"),
        series["Timestamps"].alias("timestamps"),
        series["Values"].alias("values"),
    )


@cache
def _zip_timestamps_and_values() -> Column:
    return arrays_zip(
        default_empty_array(col("timestamps"), lit(None)).alias("timestamp_text"),
        default_empty_array(col("values"), lit(None)).alias("value"),
    )


@cache
def _observed_at() -> Column:
    return iso_to_utc(col("timestamp_text"))


@cache
def _value_ms(true_as: float | None = 1.0) -> Column:
    return number_or_null(col("value"), true_as)
