"""Parsing of free-form timestamps from manual entry and inconsistently configured exporters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    timestamp_add,
    try_make_timestamp_ntz,
    upper,
    when,
)

from loadbay.functions.arrays import evaluate_once
from loadbay.functions.times import is_blank, is_iso_timestamp

_MONTHS = [
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
]
_MONTH_NAME = (
    "(JAN(?:UARY)?|FEB(?:RUARY)?|MAR(?:CH)?|APR(?:IL)?|MAY|JUNE?|JULY?|AUG(?:UST)?"
    "|SEP(?:T|TEMBER)?|OCT(?:OBER)?|NOV(?:EMBER)?|DEC(?:EMBER)?)"
)
_WEEKDAY_NAME = "(?:MON|TUES?|WED(?:NES)?|THU(?:RS)?|FRI|SAT(?:UR)?|SUN)(?:DAY)?"
_IGNORED_TOKENS = rf"\b{_WEEKDAY_NAME}\b|(?<=\d)(?:ST|ND|RD|TH)\b|\b(?:AT|OF)\b|,"
_TIME_PATTERN = r"\d\d?(?::\d\d(?::\d\d(?:\.\d+)?)?(?: *[AP]M)?| *[AP]M)"

# Regex replacements that strip filler words and punctuation and move the time after the date.
_NORMALISATION_RULES = [
    (r"(:\d\d:\d\d),(\d)", "$1.$2"),
    (r"([AP])\.M\.", "$1M"),
    (_IGNORED_TOKENS, " "),
    (rf"^ *({_TIME_PATTERN}) +(.+)", "$2 $1"),
    ("^ +| +$", ""),
]
# Supported date formats, each rewritten to year|month|day|. The first match takes precedence, so 04/05/2025 is
# parsed month-first. Day-first applies only when the first number is not a valid month.
_DATE_PATTERNS = [
    (r"^(\d{4})[-/.](\d\d?)[-/.](\d\d?)", "$1|$2|$3|"),
    (r"^(\d{4})(\d\d)(\d\d)", "$1|$2|$3|"),
    (r"^(0?[1-9]|1[0-2])[-/.](\d\d?)[-/.](\d{4}|\d\d)\b", "$3|$1|$2|"),
    (r"^(\d\d)[-/.](\d\d?)[-/.](\d{4}|\d\d)\b", "$3|$2|$1|"),
    (rf"^(\d{{4}})[-/. ]+{_MONTH_NAME}[-/. ]+(\d\d?)\b", "$1|$2|$3|"),
    (rf"^(\d\d?)[-/. ]*{_MONTH_NAME}[-/. ]*(\d{{4}}|\d\d)\b", "$3|$2|$1|"),
    (rf"^{_MONTH_NAME} +(\d\d?) +(\d\d?:.*?) +(\d{{4}})$", "$4|$1|$2|$3"),
    (rf"^{_MONTH_NAME}[-/. ]+(\d\d?)[-/. ]+(\d{{4}}|\d\d)\b", "$3|$1|$2|"),
    (rf"^{_MONTH_NAME}[-/. ]+(\d{{4}})$", "$2|$1|1|"),
    (r"^(\d{4})-(\d\d)$", "$1|$2|1|"),
]
_FIELDS = [
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "second",
    "half_day",
    "sign",
    "offset_hours",
    "offset_minutes",
]
_DATE_AND_TIME = (
    r"\A(\d+)\|(\w+)\|(\d+)\|[T ]*"
    r"(?:(\d\d?)(?::?(\d\d)(?::?(\d\d(?:\.\d{1,6})?)(?:(?<=\.\d{6})\d+)?)?)? *([AP]M)?"
    r" *(?:Z|UTC|GMT)? *(?:([+-])([01]?\d|2[0-3])(?::?([0-5]\d))?)?)?\z"
)
_CENTURY_PIVOT = 69


def free_form_to_iso(text: Column) -> Column:
    """Rewrite a timestamp such as `3 Apr 2025 10:15` or `04/03/2025 9:05 pm +07:00` as ISO 8601.

    No day means the first of the month, no time midnight, and no offset UTC. Text that names no real time is left as
    it is.
    """
    normalised = upper(text)
    for pattern, replacement in _NORMALISATION_RULES + _DATE_PATTERNS:
        normalised = regexp_replace(normalised, pattern, replacement)
    utc_ts = evaluate_once(normalised, _parse_timestamp_fields)
    return when(is_blank(text) | is_iso_timestamp(text), text).otherwise(
        coalesce(utc_ts.cast("string"), text)
    )


def _parse_timestamp_fields(written: Column) -> Column:
    fields = {
        name: regexp_extract(written, _DATE_AND_TIME, group)
        for group, name in enumerate(_FIELDS, 1)
    }
    numbers = {
        name: coalesce(text.try_cast("int"), lit(0)) for name, text in fields.items()
    }

    century = (
        when(length(fields["year"]) > 2, 0)
        .when(numbers["year"] < _CENTURY_PIVOT, 2000)
        .otherwise(1900)
    )
    month_from_name = array_position(
        lit(_MONTHS), substring(fields["month"], 1, 3)
    ).cast("int")
    hour = when(fields["half_day"] == "", numbers["hour"]).when(
        numbers["hour"] <= 12,
        numbers["hour"] % 12 + when(fields["half_day"] == "PM", 12).otherwise(0),
    )
    second = coalesce(fields["second"].try_cast("decimal(8,6)"), lit(0))
    local_ts = try_make_timestamp_ntz(
        numbers["year"] + century,
        greatest(numbers["month"], month_from_name),
        numbers["day"],
        hour,
        numbers["minute"],
        when(second < 60, second),
    )
    offset = numbers["offset_hours"] * 60 + numbers["offset_minutes"]
    return timestamp_add(
        "MINUTE", when(fields["sign"] == "-", offset).otherwise(-offset), local_ts
    )
