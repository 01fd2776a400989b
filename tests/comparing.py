"""Assertion helpers that compare results with expected rows or DuckDB query output."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from loadbay.sources.inputs import INPUT_SCHEMAS, input_path

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order. Floats are compared with a tolerance, as summation order can vary."""
    actual_rows = sorted(
        map(tuple, collect_rows(actual) if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of a DuckDB query."""
    expected_schema = run_sql(f"DESCRIBE {sql}", data_dir)
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in expected_schema
    ]
    assert_rows(df, run_sql(sql, data_dir))


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the input tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_path(data_dir, name)}'"
            )
        return connection.sql(sql).fetchall()


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, (int, float)):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
