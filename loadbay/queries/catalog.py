"""Catalog of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadbay.queries import (
    metric_loads,
    metric_reports,
    rollup_steps,
    storage_steps,
    streams,
    sync_steps,
    transaction_history,
    transaction_loads,
    transaction_reports,
)

JOB_AND_REPORT_MODULES = (
    transaction_loads,
    transaction_history,
    transaction_reports,
    metric_loads,
    metric_reports,
    streams,
)
STEP_MODULES = (storage_steps, sync_steps, rollup_steps)


@dataclass(frozen=True)
class Query:
    """A query function taking `(spark, data_dir)` and its equivalent DuckDB SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def find_queries(modules=(*JOB_AND_REPORT_MODULES, *STEP_MODULES)) -> dict[str, Query]:
    """Discover the public functions defined in `modules` and pair each with its `<NAME>_SQL` constant, if any."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
