"""Small input tables covering edge cases. All data, including the malformed documents, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loadbay.sources.inputs import INPUT_SCHEMAS, input_path
from tests.builders import document, hour, series

STATUSES = [
    None,
    "",
    "delivrd",
    "DELIVERED",
    "Delivered ",
    "booked",
    "BOOKED",
    "in_transit",
    "returned",
    "jkt",
]
PLACES = [
    None,
    "",
    "jkt",
    " jkt",
    "JAKARTA",
    "Bdg",
    "unknown",
    "Straße",
    "STRASSE",
    "📦 hub",
    "ｋｏｔａ",
    'a","b',
]
METRICS = ["m1", "m1", "M1", "m1 ", "", "🐢" * 50, None]
VALUES = [
    60000,
    5000,
    5000.5,
    7200.25,
    9000,
    0,
    -30,
    1e15,
    "2.5e3",
    " 12 ",
    "nan",
    "1,250",
    "",
    True,
    False,
    None,
    {},
]
MESSAGES = [
    [],
    None,
    ["a, b: c"],
    [{"z": 1, "a": "é🐢"}, "x", "x"],
    "plain",
    {"k": [1, None]},
    [None, 7],
]
MALFORMED_DOCUMENTS = [
    "[]",
    "7",
    '{"MetricDataResults": null}',
    '{"MetricDataResults": ["m1"]}',
    document(series(5, [], [])),
    document(series("x" * 51, [], [])),
    document(series("m1", ["2025-02-30T00:00:00"], [1])),
    document(series("m1", ["2025-08-31T10:00:00"], 4.5)),
]


def random_transaction(rng: random.Random, key: int | None) -> tuple:
    return (
        key,
        rng.choice([1, 1, 2, 3, -4]),
        rng.choice(STATUSES),
        rng.choice(PLACES),
        rng.choice(PLACES),
    )


def random_warehouse_rows(rng: random.Random, keys) -> list[tuple]:
    timestamps = [
        None,
        None,
        hour(-7),
        hour(-7.01),
        hour(-100),
        hour(-2138),
        hour(-3000),
        hour(30),
    ]
    return [
        (*random_transaction(rng, key), *rng.choices(timestamps, k=3)) for key in keys
    ]


def random_snapshot_rows(rng: random.Random, keys, snapshot_times) -> list[tuple]:
    """Generate snapshot rows with random updates, deletes, reinserts and duplicates."""
    rows = []
    for key in keys:
        current_row = random_transaction(rng, key)
        is_present = rng.random() < 0.7
        for snapshot_ts in snapshot_times:
            is_present ^= rng.random() < 0.12
            current_row = (
                random_transaction(rng, key) if rng.random() < 0.2 else current_row
            )
            rows += [(*current_row, snapshot_ts)] * (
                is_present * rng.choice([1, 1, 1, 3])
            )
    rng.shuffle(rows)
    return rows


def random_metric_document(rng: random.Random) -> str:
    def random_timestamp() -> str | None:
        timestamp = datetime(2025, 8, 31, 15) + timedelta(
            minutes=rng.randrange(0, 600, 15), days=rng.choice([0, 0, 30])
        )
        text = timestamp.isoformat(rng.choice("T ")) + rng.choice(["", "", ".250"])
        return rng.choice(
            [
                text,
                text + "Z",
                text + "+07:00",
                text + "-03:30",
                text + "+00:00",
                "",
                None,
            ]
        )

    results = [
        series(
            rng.choice(METRICS),
            [random_timestamp() for _ in range(rng.choice([0, 2, 6]))]
            or rng.choice([[], None]),
            rng.choices(VALUES, k=rng.choice([0, 2, 6])),
            Label=rng.choice(["Paint", None, 3]),
        )
        for _ in range(rng.choice([0, 1, 2, 4]))
    ]
    return document(*results, **rng.choice([{}, {"Messages": rng.choice(MESSAGES)}]))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    run_times = [hour(offset) for offset in (9, 10, 10.5, 12, 15, 17, 17.5, 19, 21)]
    snapshots = random_snapshot_rows(
        rng, range(-3, 60), [*run_times[1:3], *run_times[4:], hour(20)]
    )
    texts = [random_metric_document(rng) for _ in range(40)]
    file_names = [
        "a.json",
        "B.JSON",
        "c d+e%20.json",
        "_f.json",
        ".g.json",
        "é.json",
        "h 10:00.json",
        "i[1].json",
    ]
    paths = [
        f"{folder}{name}"
        for folder in ("inbox/", "inbox/day=1/", "uploads/x/", "")
        for name in file_names
    ]
    files = [
        *zip(paths, texts),
        ("inbox/notes.txt", "hello"),
        ("uploads/x/cut.json", texts[0][:-1]),
        ("e/0.json", ""),
    ]
    files += [
        (f"uploads/y/{index}.json", text)
        for index, text in enumerate(MALFORMED_DOCUMENTS)
    ]
    arrival_times = [
        None,
        datetime(2025, 8, 1),
        datetime(2025, 9, 1),
        datetime(2025, 11, 3),
    ]
    days = [date(2025, 7, 20) + timedelta(offset) for offset in range(75)]
    load_times = [0.0, -1.0, math.nan, math.inf, 5.0, *[0.5] * 8, *[0.25] * 8]
    invalid_rows = [
        (1, *random_transaction(rng, None)),
        (2, 9, None, "ß" * 11, "x" * 51, None),
        (3, 99, 1, None, None, "ß" * 26),
    ]
    return {
        "source_transactions": [random_transaction(rng, key) for key in range(20, 80)],
        "warehouse_transactions": random_warehouse_rows(rng, range(-10, 45)),
        "transaction_snapshots": [*snapshots, (99, 1, "ß" * 11, None, None, hour(19))],
        "transaction_batches": [
            (rng.randrange(25), *random_transaction(rng, rng.randrange(35, 55)))
            for _ in range(70)
        ]
        + invalid_rows
        + invalid_rows[:1],
        "sync_runs": [(run_ts, "scheduled") for run_ts in run_times],
        "recode_rules": [
            ("pos_origin", "JKT", "JAKARTA"),
            ("pos_origin", "JAKARTA", "Batavia"),
            ("pos_destination", "STRASSE", "STRASSE"),
            ("pos_destination", "", "STRASSE"),
            ("last_status", "UNKNOWN", ""),
            ("colour", "JKT", "RED"),
        ],
        "metric_files": [
            (path, rng.choice(arrival_times[1:]), text) for path, text in files
        ],
        "raw_documents": [
            (
                3 * index - 9,
                rng.choice([None, *file_names]),
                text,
                rng.choice(arrival_times),
            )
            for index, text in enumerate(
                [*rng.choices(texts, k=70), *MALFORMED_DOCUMENTS, None, None]
            )
        ],
        "free_form_documents": [
            (
                50 - index,
                rng.choice([None, "🐢" * 255, "x" * 255 + " "]),
                text,
                rng.choice(arrival_times),
            )
            for index, text in enumerate(
                [None, "", "7", "{} x", '{"a": 1, "a": 2} ', texts[0][:-1], texts[1]]
                * 4
            )
        ],
        "staged_points": [
            (
                -index,
                *map(rng.choice, (METRICS, days[::9], load_times, ["[]", '"é"', ""])),
            )
            for index in range(150)
        ],
        "daily_metrics": [
            (metric, day, rng.choice([None, *load_times]), rng.choice([None, "[]"]))
            for metric in ["m1", "m1 ", "", *map(str, range(14))]
            for day in days
            if rng.random() < 0.9
        ]
        + [("once", days[0], 1.0, "[]")],
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            input_path(str(output_dir), name),
        )
    return str(output_dir)
