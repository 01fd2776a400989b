"""Test data builders and a stored table for fault injection."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from loadbay.sources.stored_table import StoredTable


def hour(number: float) -> datetime:
    return datetime(2025, 10, 5) + timedelta(hours=number)


def series(metric_id, timestamps, values, /, **extra_fields) -> dict:
    return {"Id": metric_id, "Timestamps": timestamps, "Values": values, **extra_fields}


def document(*results: dict, **extra_fields) -> str:
    return json.dumps(
        {"MetricDataResults": results, **extra_fields}, ensure_ascii=False
    )


class Stopped(Exception):
    """Raised to simulate a killed job."""


class FailOnPublishTable(StoredTable):
    """Test double for an existing table that raises `Stopped` just before or just after publishing."""

    def __init__(self, table: StoredTable, *, after_publishing: bool = False):
        super().__init__(table.spark, table.path, table.schema, table.data_format)
        self.after_publishing = after_publishing

    def publish(self, folders, **marks):
        if self.after_publishing:
            super().publish(folders, **marks)
        raise Stopped
