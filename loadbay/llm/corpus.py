"""Shared conventions and helpers for operators on document DataFrames.

A document is a row with an integer `doc_id` and a `text`. Unless an operator documents otherwise:

- Null text is treated as empty, and stays null in the output.
- Null ids sort last. Rows that share an id are tied in the ordering.
- Rows with the same id and text are treated as one document. All of them are returned, with the same result.
- Other columns pass through. An output column overwrites any input column with the same name.
- Empty input produces an empty result with the usual schema. Text is never truncated, regardless of length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
)

from loadbay.operators.scaling import materialize_lookup

WHITE_SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{WHITE_SPACE}]+"
KEY = ("order_id", "text_tag")

_LAST_ID = 2**63 - 1


def document_key_columns() -> list[Column]:
    """Return the non-null `KEY` columns. `text_tag` is a hash that distinguishes texts with the same id."""
    order_id = coalesce(col("doc_id").cast("long"), lit(_LAST_ID))
    return [order_id.alias("order_id"), F.hash("text").alias("text_tag")]


def text_or_empty() -> Column:
    """Return `text` with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes. Python's `bytes.split` tokenizes them the same way as `WORD`."""
    return text_or_empty().cast("binary")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def split_lines(text: Column) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return split(text, "\n")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`, avoiding per-element evaluation in array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row, and add each of its fields as a column."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame, results: DataFrame, columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Left join `results` on `KEY` and add the columns derived from `finding`, which is null for unmatched documents.

    The results are broadcast if their measured size is small enough, which avoids shuffling the document text.
    """
    result_col = unique_column_name(docs, "found")
    lookup = materialize_lookup(results.select(*KEY, "finding")).for_join.select(
        struct("*").alias(result_col)
    )
    join_condition = [
        key_col == col(result_col)[name]
        for key_col, name in zip(document_key_columns(), KEY)
    ]
    return (
        docs.join(lookup, join_condition, "left")
        .withColumns(columns(col(result_col)["finding"]))
        .drop(result_col)
    )
