"""Naive pure-Python reference implementations used to verify the library's results."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timezone
from itertools import zip_longest
from statistics import fmean
from zoneinfo import ZoneInfo

_RECODE_MAPS = [
    {"DELIVRD": "DELIVERED"},
    {"JKT": "JAKARTA", "BDG": "BANDUNG"},
    {"JKT": "JAKARTA", "BDG": "BANDUNG"},
]


def cleaned(row: tuple) -> tuple:
    categories = ["UNKNOWN" if value is None else value.upper() for value in row[2:5]]
    return (
        *row[:2],
        *[
            mapping.get(value, value)
            for mapping, value in zip(_RECODE_MAPS, categories)
        ],
    )


def apply_sync(
    warehouse: list[tuple], source: list[tuple], run_ts: datetime
) -> list[tuple]:
    if not source:
        return warehouse
    existing = {row[0]: row for row in warehouse}
    merged = {key: (*row[:7], row[7] or run_ts) for key, row in existing.items()}
    for row in source:
        merged[row[0]] = (
            *cleaned(row),
            existing[row[0]][5] if row[0] in existing else run_ts,
            run_ts,
            None,
        )
    return list(merged.values())


def apply_syncs_in_order(warehouse: list[tuple], snapshots: list[tuple]) -> list[tuple]:
    for snapshot_ts in sorted({row[5] for row in snapshots}):
        warehouse = apply_sync(
            warehouse, [row for row in snapshots if row[5] == snapshot_ts], snapshot_ts
        )
    return warehouse


def find_document_fault(text: str) -> str | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        document = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return "invalid_json"
    results = (
        document.get("MetricDataResults", []) if isinstance(document, dict) else None
    )
    field_types = {"Id": str | None, "Timestamps": list | None, "Values": list | None}
    if not isinstance(results, list) or not all(
        isinstance(result, dict) for result in results
    ):
        return "bad_shape"
    if not all(
        isinstance(result.get(key), field_type)
        for result in results
        for key, field_type in field_types.items()
    ):
        return "bad_shape"
    if any(len(result.get("Id") or "") > 50 for result in results):
        return "long_id"
    timestamps = [
        ts
        for result in results
        for ts in result.get("Timestamps") or ()
        if ts not in (None, "")
    ]
    return None if all(map(_is_valid_timestamp, timestamps)) else "bad_timestamp"


def _is_valid_timestamp(stamp) -> bool:
    pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?"
    try:
        return bool(re.fullmatch(pattern, stamp) and datetime.fromisoformat(stamp))
    except (TypeError, ValueError):
        return False


def parse_milliseconds(value) -> float:
    if isinstance(value, str):
        return (
            float(value)
            if re.fullmatch(
                r"\s*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan)\s*", value, re.I
            )
            else 0.0
        )
    return float(value) if isinstance(value, (int, float)) else 0.0


def compute_daily_rows(
    documents: list[tuple[str, datetime]], zone: str = "Asia/Jakarta"
) -> list[tuple]:
    """Compute the daily rollup of well-formed documents, each paired with a fallback for missing timestamps."""
    groups = defaultdict(list)
    for text, fallback_ts in documents:
        document = json.loads(text)
        for result in document.get("MetricDataResults", ()):
            pairs = list(
                zip_longest(result.get("Timestamps") or (), result.get("Values") or ())
            )
            for ts, value in pairs or [(None, None)]:
                event_time = datetime.fromisoformat(ts) if ts else fallback_ts
                day = (
                    event_time.replace(tzinfo=event_time.tzinfo or timezone.utc)
                    .astimezone(ZoneInfo(zone))
                    .date()
                )
                groups[result.get("Id"), day].append(
                    (
                        parse_milliseconds(value),
                        json.dumps(document.get("Messages", [])),
                    )
                )
    return [
        (
            metric_id,
            day,
            fmean([ms for ms, _ in points if not math.isnan(ms)] or [math.nan]) / 60000,
            "; ".join(dict.fromkeys(message for _, message in points)),
        )
        for (metric_id, day), points in groups.items()
        if metric_id is not None
    ]


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def connected_components(nodes, edges) -> list[set]:
    components = [{node} for node in nodes]
    for edge in edges:
        to_merge = [
            component for component in components if not component.isdisjoint(edge)
        ]
        components = [
            component for component in components if component.isdisjoint(edge)
        ] + [set().union(*to_merge)]
    return components
