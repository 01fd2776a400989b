"""Array helpers, mainly for parallel arrays aligned by index."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    concat,
    greatest,
    lit,
    transform,
    when,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, using a single-element array so `value` is evaluated once however often it is used."""
    return transform(F.array(value), func)[0]


def length_or_zero(array: Column | str) -> Column:
    """Return the array length, or 0 for a null array."""
    return coalesce(array_size(array), lit(0))


def default_empty_array(array: Column, fill_value: Column) -> Column:
    """Return the array, or `[fill_value]` if it is null or empty."""
    return when(array_size(array) > 0, array).otherwise(F.array(fill_value))


def pad_arrays(
    left: Column, right: Column, left_fill: Column, right_fill: Column
) -> tuple[Column, Column]:
    """Return both arrays, with the shorter one right-padded to the length of the longer."""
    length = greatest(length_or_zero(left), length_or_zero(right))

    def pad(array: Column, fill_value: Column) -> Column:
        padding = array_repeat(fill_value, length - length_or_zero(array))
        return coalesce(concat(array, padding), padding)

    return pad(left, left_fill), pad(right, right_fill)
