"""Numeric conversion of loosely typed measurements."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, schema_of_variant, when

# Matches one decimal number or "nan". A plain cast would also accept "1d", "0x1p3" and "infinity".
NUMERIC_TEXT = r"\s*(?i:[+-]?(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan)\s*"


def number_or_null(value: Column, true_value: float | None = 1.0) -> Column:
    """Cast a JSON number or numeric string to double, and map true to `true_value`. Return null for anything else."""
    variant_type = schema_of_variant(value)
    text = value.try_cast("string")
    return (
        when(
            variant_type == "STRING",
            when(text.rlike(rf"\A{NUMERIC_TEXT}\z"), text.try_cast("double")),
        )
        .when(variant_type == "BOOLEAN", when(value.try_cast("boolean"), true_value))
        .otherwise(value.try_cast("double"))
    )


def number_or_zero(value: Column) -> Column:
    """Like `number_or_null`, but return 0 for a missing or invalid value."""
    return coalesce(number_or_null(value), lit(0.0))


def ms_to_minutes(milliseconds: Column) -> Column:
    """Convert milliseconds to fractional minutes."""
    return milliseconds / 1000 / 60


def is_finite(number: Column | str) -> Column:
    """Check whether a number is finite. This also excludes NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return nanvl(number, lit(None))
