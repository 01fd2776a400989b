"""Normalisation of manually entered statuses and locations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, upper

UNKNOWN = "UNKNOWN"
DELIVERED = "DELIVERED"
FINAL_STATUSES = [DELIVERED, "RETURNED", "CANCELLED"]

# Map the operational system's abbreviations to canonical values.
STATUS_RECODES = {"DELIVRD": "DELIVERED"}
PLACE_RECODES = {"JKT": "JAKARTA", "BDG": "BANDUNG"}


def fill_unknown(text: Column | str, default: str = UNKNOWN) -> Column:
    """Replace nulls with `default`. Empty strings are preserved."""
    return coalesce(text, lit(default))


def upper_case(text: Column | str) -> Column:
    """Apply full Unicode upper-casing without trimming. The result can be longer: German sharp s becomes SS."""
    return upper(text)


def recode_values(text: Column, recodes: Mapping[str, str]) -> Column:
    """Map exact matches through `recodes` in a single pass. Unmapped values are unchanged."""
    if not recodes:
        return text
    recode_map = create_map(*[lit(value) for pair in recodes.items() for value in pair])
    return coalesce(try_element_at(recode_map, text), text)


def clean_category(
    text: Column | str, recodes: Mapping[str, str] | None = None
) -> Column:
    """Fill nulls, upper-case and then recode, so that recodes match regardless of input case."""
    return recode_values(upper_case(fill_unknown(text)), recodes or {})


def clean_status(text: Column | str = "last_status") -> Column:
    """Normalise a status to its canonical warehouse value."""
    return clean_category(text, STATUS_RECODES)


def clean_place(text: Column | str) -> Column:
    """Normalise an origin or destination to its canonical warehouse value."""
    return clean_category(text, PLACE_RECODES)
