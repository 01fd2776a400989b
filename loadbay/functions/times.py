"""Helpers for timestamps, local dates and durations.

Timestamps are stored as `timestamp_ntz` values in UTC. Nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    hour,
    left,
    length,
    lit,
    month,
    pmod,
    raise_error,
    substring,
    timestamp_add,
    timestamp_seconds,
    try_subtract,
    unix_micros,
    unix_seconds,
    when,
    year,
)

# Time zone that defines the warehouse's reporting days.
LOCAL_ZONE = "Asia/Jakarta"

_HH_MM = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP = (
    rf"\A(?!0000)\d\d\d\d-\d\d-\d\d[T ]{_HH_MM}:[0-5]\d(?:\.\d++)?(?:Z|[+-]{_HH_MM})?\z"
)
_EPOCH = datetime(1970, 1, 1)
_SECONDS_BEFORE_EPOCH = int((_EPOCH - datetime.min).total_seconds())


def as_utc(ts: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def utc_literal(ts: datetime | None) -> Column:
    """Build a UTC `timestamp_ntz` literal. Plain `lit` would interpret the datetime in the system time zone."""
    return lit(ts and as_utc(ts).isoformat()).cast("timestamp_ntz")


def to_utc_ntz(zoned_ts: Column) -> Column:
    """Convert a zone-aware timestamp to UTC `timestamp_ntz`. A cast would use the session time zone."""
    return timestamp_add("MICROSECOND", unix_micros(zoned_ts), utc_literal(_EPOCH))


def is_blank(text: Column) -> Column:
    """Check whether text is null or empty."""
    return text.isNull() | (text == "")


def is_iso_timestamp(text: Column) -> Column:
    """Check for a valid `YYYY-MM-DDThh:mm:ss` timestamp with optional fraction and offset. A space may replace T."""
    return text.rlike(_ISO_TIMESTAMP) & text.try_cast("date").isNotNull()


def iso_to_utc(text: Column) -> Column:
    """Parse text validated by `is_iso_timestamp` to UTC. Blank text returns null, and the offset defaults to UTC."""
    has_offset = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    zoned_ts = (
        when(has_offset, text)
        .otherwise(concat(text, lit("Z")))
        .try_cast("timestamp_ltz")
    )
    # The cast is much faster but rejects offsets beyond 18 hours, so fall back to subtracting the offset.
    local_ts = left(text, length(text) - 6).try_cast("timestamp_ntz")
    offset = substring(text, -6, 6).try_cast("interval hour to minute")
    return coalesce(to_utc_ntz(zoned_ts), local_ts - offset)


def parse_timestamp_utc(text: Column) -> Column:
    """Parse ISO 8601 text to a UTC timestamp. Blank text returns null, and invalid text fails the job."""
    error_message = concat(lit("not an ISO 8601 timestamp: "), text)
    return when(is_blank(text) | is_iso_timestamp(text), iso_to_utc(text)).otherwise(
        raise_error(error_message)
    )


def epoch_seconds(ts: Column | str) -> Column:
    """Return whole seconds since the Unix epoch. Counting from year 1 first makes fractions always round down."""
    return (
        try_subtract(ts, utc_literal(datetime.min)).cast("long") - _SECONDS_BEFORE_EPOCH
    )


def local_date(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the calendar date of a UTC timestamp in the given time zone."""
    return date_from_unix_date(floor(_local_seconds(ts, zone) / 86400))


def local_hour(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the hour of day (0-23) of a UTC timestamp in the given time zone."""
    return pmod(floor(_local_seconds(ts, zone) / 3600), 24).cast("int")


def _local_seconds(ts: Column | str, zone: str) -> Column:
    """Return epoch seconds shifted to `zone`, which is resolved once per task (`convert_timezone` does so per row)."""
    return unix_seconds(from_utc_timestamp(timestamp_seconds(epoch_seconds(ts)), zone))


def date_or_run_date(
    ts: Column | str, run_ts: datetime, zone: str = LOCAL_ZONE
) -> Column:
    """Return the local date of a timestamp, falling back to `run_ts` if it is null."""
    return local_date(coalesce(ts, utc_literal(run_ts)), zone)


def start_of_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would convert through the session time zone."""
    return timestamp_add("HOUR", hour(ts), ts.cast("date").cast("timestamp_ntz"))


def month_label(date: Column) -> Column:
    """Return the month of a date or timestamp as a YYYYMM integer."""
    return year(date) * 100 + month(date)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")
