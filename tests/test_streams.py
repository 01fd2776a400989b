"""Test streaming jobs with late and duplicate data, and with failures before and after a publish."""

from __future__ import annotations

import os
import random
import time
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from loadbay import schemas
from loadbay.sources.stored_table import StoredTable
from loadbay.streaming import metric_files
from loadbay.streaming.arrivals import read_parquet_stream, stream_json_file_listing
from loadbay.streaming.metric_files import start_landing, start_rollup
from loadbay.streaming.readings import start_hourly_figures, start_slow_spells
from loadbay.streaming.transactions import start_status_tracking, start_sync
from tests import brute_force
from tests.builders import FailOnPublishTable, document, hour, series
from tests.comparing import assert_rows, collect_rows
from tests.odd_tables import (
    random_metric_document,
    random_snapshot_rows,
    random_warehouse_rows,
)


class StreamHarness:
    """Write files to a source directory and restart a streaming job to process them."""

    def __init__(self, frame, folder, schema, start, tables):
        self.frame = frame
        self.folder = folder
        self.schema = schema
        self.start = start
        self.tables = tables

    def deliver(self, rows, stop_at=None):
        """Write `rows` and run the job. With `stop_at`, first fail just before, then just after, publishing that table."""
        self.frame(self.schema, rows).coalesce(1).write.mode("append").parquet(
            f"{self.folder}/watched"
        )
        for after_publishing in (False, True) if stop_at else ():
            with pytest.raises(StreamingQueryException, match="Stopped"):
                self._run(
                    {
                        stop_at: FailOnPublishTable(
                            stop_at, after_publishing=after_publishing
                        )
                    }
                )
        self._run({})

    def _run(self, table_overrides):
        tables = [
            table_overrides.get(table) or table.reopened() for table in self.tables
        ]
        stream_df = read_parquet_stream(
            tables[0].spark, f"{self.folder}/watched", self.schema
        )
        self.start(stream_df, *tables, f"{self.folder}/progress").awaitTermination()


@pytest.fixture
def feed(frame, tmp_path):
    return lambda schema, start, *tables: StreamHarness(
        frame, tmp_path, schema, start, tables
    )


def timestamp_at_minute(minute):
    return datetime(2025, 7, 31, 23) + timedelta(minutes=minute)


def landed(*readings):
    payload = document(
        series(
            "m",
            [timestamp_at_minute(minute).isoformat() for minute, _ in readings],
            [value for _, value in readings],
        )
    )
    return [(1, "a.json", payload, None), (2, None, None, None)]


def test_late_row_reverts_spurious_soft_delete(stored, feed):
    values = (7, "BOOKED", "A", "B")
    warehouse = stored(schemas.WAREHOUSE, [(1, *values, hour(0), hour(0), None)])
    harness = feed(schemas.SNAPSHOTS, start_sync, warehouse)
    harness.deliver([(2, *values, hour(2))])
    assert_rows(
        warehouse.reopened().read().select("id", "deleted_at"),
        [(1, hour(2)), (2, None)],
    )
    harness.deliver([(1, *values, hour(2))])
    expected = [
        (1, *values, hour(0), hour(2), None),
        (2, *values, hour(2), hour(2), None),
    ]
    assert_rows(warehouse.reopened().read(), expected)


def test_sync_stream_matches_chronological_sync_for_out_of_order_snapshots(
    stored, feed
):
    rng = random.Random(8)
    initial_rows = random_warehouse_rows(rng, range(40))
    rows = random_snapshot_rows(rng, range(15, 70), [*map(hour, range(6))])
    rows.sort(key=lambda row: row[5], reverse=True)
    warehouse = stored(schemas.WAREHOUSE, initial_rows)
    harness = feed(schemas.SNAPSHOTS, start_sync, warehouse)
    harness.deliver(rows[:120])
    harness.deliver(rows[100:], stop_at=warehouse)
    assert_rows(
        warehouse.reopened().read(),
        brute_force.apply_syncs_in_order(initial_rows, rows),
    )


def test_late_row_does_not_overwrite_newer_status(stored, feed):
    tracking = stored(schemas.STATUS_TRACKING)
    harness = feed(schemas.SNAPSHOTS, start_status_tracking, tracking)
    harness.deliver(
        [(1, 8, "returned", "", "", hour(3)), (2, 7, None, "", "", hour(1))]
    )
    harness.deliver(
        [(1, 7, "delivrd", "", "", hour(2)), (1, 7, "booked", "", "", hour(1))],
        stop_at=tracking,
    )
    expected = [
        (1, 8, "RETURNED", hour(1), hour(3), hour(2)),
        (2, 7, "UNKNOWN", hour(1), hour(1), None),
    ]
    assert_rows(tracking.reopened().read(), expected)


def test_running_stream_processes_backlog_in_micro_batches_then_waits_for_new_data(
    spark, stored, frame, tmp_path
):
    def write_snapshot(snapshot_no):
        snapshot_df = frame(
            schemas.SNAPSHOTS, [(snapshot_no, 7, None, None, None, hour(snapshot_no))]
        )
        snapshot_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/watched")

    write_snapshot(1)
    write_snapshot(2)
    tracking = stored(schemas.STATUS_TRACKING)
    snapshots_df = read_parquet_stream(
        spark, f"{tmp_path}/watched", schemas.SNAPSHOTS, max_bytes_per_batch=1
    )
    query = start_status_tracking(
        snapshots_df, tracking, f"{tmp_path}/progress", interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert tracking.version == 2
        write_snapshot(3)
        deadline = time.monotonic() + 60
        while tracking.version < 3 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(tracking.read().select("id"), [(1,), (2,), (3,)])


def test_files_are_ingested_exactly_once_with_increasing_ids(stored, feed):
    raw = stored(schemas.LANDED_FILES)
    quarantine = stored(schemas.QUARANTINED_FILES)
    harness = feed(schemas.METRIC_FILES, start_landing, raw, quarantine)
    first_batch = [(f"z/{i}.json", hour(1), "{}") for i in range(20)]
    harness.deliver(first_batch + first_batch[:3])
    # The truncated file is synthetic test data.
    second_batch = [
        ("a.JSON", hour(0), "{}"),
        ("cut.json", hour(0), "{"),
        ("a.txt", hour(0), "{}"),
    ]
    harness.deliver(second_batch + first_batch[:3], stop_at=raw)

    paths_by_id = dict(collect_rows(raw.reopened().read().select("id", "file_path")))
    assert len(paths_by_id) == raw.reopened().read().count() == 21
    assert paths_by_id[max(paths_by_id)] == "a.JSON"
    assert_rows(
        quarantine.reopened().read(),
        [(None, "cut.json", "{", hour(0), "cut.json", "invalid_json")],
    )


def test_rollup_stream_counts_each_file_once_regardless_of_arrival_order(stored, feed):
    rng = random.Random(9)
    rows = [
        (f"{i}.json", hour(rng.choice([1, 17])), random_metric_document(rng))
        for i in range(30)
    ]
    daily = stored(schemas.DAILY_METRICS)
    raw = stored(schemas.LANDED_FILES)
    quarantine = stored(schemas.QUARANTINED_FILES)
    harness = feed(schemas.METRIC_FILES, start_rollup, raw, quarantine, daily)
    harness.deliver(rows[:15])
    harness.deliver(rows[10:], stop_at=daily)
    sorted_rows = sorted(rows, key=lambda row: (row[1], row[0]))
    assert_rows(
        daily.reopened().read(),
        brute_force.compute_daily_rows(
            [(payload, ts) for _, ts, payload in sorted_rows]
        ),
    )


def test_files_on_disk_are_rolled_up_on_arrival_regardless_of_age(
    spark, stored, tmp_path
):
    input_dir = tmp_path / "in box"
    (input_dir / "day=1").mkdir(parents=True)
    tables = [
        stored(schema)
        for schema in (
            schemas.LANDED_FILES,
            schemas.QUARANTINED_FILES,
            schemas.DAILY_METRICS,
        )
    ]
    arrivals = {
        "b c+%20.JSON": (hour(17), 60_000),
        "day=1/a.json": (hour(-2400), 240_000),
        "c.txt": (hour(0), 1),
    }
    for path, (arrived_at, value) in arrivals.items():
        (input_dir / path).write_text(
            document(series("m", ["2025-01-01T00:00:00"], [value, 0]), Messages=path)
        )
        os.utime(input_dir / path, (0, arrived_at.replace(tzinfo=UTC).timestamp()))
        start_rollup(
            stream_json_file_listing(spark, str(input_dir)),
            *tables,
            f"{tmp_path}/progress",
        ).awaitTermination()

    raw, _, daily = tables
    expected_files = [("b c+%20.JSON", hour(17)), ("day=1/a.json", hour(-2400))]
    assert_rows(raw.read().select("file_path", "loaded_at"), expected_files)
    expected = [
        ("m", date(2025, 1, 1), 2.5, '"day=1/a.json"; "b c+%20.JSON"'),
        ("m", date(2025, 6, 27), 0.0, '"day=1/a.json"'),
        ("m", date(2025, 10, 6), 0.0, '"b c+%20.JSON"'),
    ]
    assert_rows(daily.read(), expected)


def test_file_stream_discovers_all_files_regardless_of_name_or_size(
    spark, stored, tmp_path
):
    input_dir = tmp_path / "in"
    raw = stored(schemas.LANDED_FILES)
    quarantine = stored(schemas.QUARANTINED_FILES)
    (input_dir / "no_files.json").mkdir(parents=True)
    paths = [
        "ok.json",
        "_u.json",
        ".d.json",
        "_sub/in.json",
        "a 10:15.json",
        "_sub/a/b/in.JSON",
        "dir.json/in.json",
    ]
    for path in paths:
        (input_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / path).write_text("{}")
    (input_dir / "empty.json").touch()

    def run_ingestion(raw_table):
        files_df = stream_json_file_listing(spark, str(input_dir))
        start_landing(
            files_df, raw_table, quarantine.reopened(), f"{tmp_path}/progress"
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_ingestion(FailOnPublishTable(raw))
    for _ in range(2):
        run_ingestion(raw.reopened())
    assert_rows(raw.reopened().read().select("file_path"), zip(paths))
    assert_rows(
        quarantine.reopened().read().select("file_path", "reason"),
        [("empty.json", "invalid_json")],
    )


def test_long_running_ingestion_bounds_folder_reads_and_tracks_all_paths(
    stored, frame, monkeypatch
):
    monkeypatch.setattr(metric_files, "MAX_RECENT_FOLDERS", 2)
    raw = stored(schemas.LANDED_FILES)
    quarantine = stored(schemas.QUARANTINED_FILES)
    original_read = StoredTable.read
    folder_counts = []

    def spy_read(table, folders=None, schema=None):
        folder_counts.append(len(table.folders if folders is None else folders))
        return original_read(table, folders, schema)

    monkeypatch.setattr(StoredTable, "read", spy_read)
    files = [(f"{i}.json", hour(0), "{}" if i else "") for i in range(10)]
    for file in files[1:]:
        metric_files.ingest_new_files(
            frame(schemas.METRIC_FILES, [*files[:2], file]), raw, quarantine
        )
    assert max(folder_counts) <= 4 and len(raw.folders) == 2
    assert_rows(
        raw.read().union(quarantine.read().drop("reason")).select("file_path"),
        [file[:1] for file in files],
    )


@pytest.mark.parametrize(
    ("start", "schema"),
    [(start_sync, schemas.WAREHOUSE), (start_status_tracking, schemas.STATUS_TRACKING)],
)
def test_single_id_batch_does_not_rewrite_other_partitions(stored, feed, start, schema):
    table = stored(schema)
    harness = feed(schemas.SNAPSHOTS, start, table)
    harness.deliver([(i * 5000, 7, "", "", "", hour(1)) for i in range(4)])
    initial_folders = set(table.reopened().folders)
    harness.deliver([(1, 7, "", "", "", hour(1))])
    assert (
        len(initial_folders),
        len(initial_folders & set(table.reopened().folders)),
        table.reopened().read().count(),
    ) == (4, 3, 5)


def test_new_reading_does_not_rewrite_slow_intervals_of_earlier_months(stored, feed):
    slow_intervals = stored(schemas.SLOW_INTERVALS)
    harness = feed(schemas.RAW_DOCUMENTS, start_slow_spells, slow_intervals)
    harness.deliver(landed((0, 6000), (200, 6000), (900, 6000)))
    july_folders = slow_intervals.reopened().folders_holding([202507])
    harness.deliver(landed((230, 6000)))
    assert slow_intervals.reopened().folders_holding([202507]) == july_folders
    assert_rows(
        slow_intervals.reopened().read().select("n_instants"), [(1,), (2,), (1,)]
    )


@pytest.mark.parametrize("column", ["last_status", "customer_id", "snapshot_ts"])
def test_file_with_missing_column_fails_stream_and_leaves_table_unchanged(
    stored, frame, feed, tmp_path, column
):
    warehouse = stored(schemas.WAREHOUSE)
    rows = [(1, 7, "BOOKED", "A", "B", hour(1))]
    frame(schemas.SNAPSHOTS, rows).drop(column).write.parquet(f"{tmp_path}/watched")
    with pytest.raises(StreamingQueryException, match=f"lacks the column {column}"):
        feed(schemas.SNAPSHOTS, start_sync, warehouse).deliver(rows)
    assert warehouse.reopened().version == 0


def test_hourly_metrics_deduplicate_readings_and_count_revisions_separately(
    stored, feed
):
    hourly = stored(schemas.HOURLY_METRICS)
    harness = feed(schemas.RAW_DOCUMENTS, start_hourly_figures, hourly)
    harness.deliver(landed((0, 60_000), (0, "6e4"), (60, 0)))
    harness.deliver(landed((0, 60_000), (0, 120_000), (59, 360_000)), stop_at=hourly)
    assert_rows(
        hourly.reopened().read(),
        [
            ("m", timestamp_at_minute(0), 3, 3.0, 6.0),
            ("m", timestamp_at_minute(60), 1, 0.0, 0.0),
        ],
    )


def test_readings_are_still_deduplicated_after_ledger_compaction(
    stored, feed, monkeypatch
):
    monkeypatch.setattr("loadbay.streaming.readings.LEDGER_FOLDERS_PER_MONTH", 1)
    hourly = stored(schemas.HOURLY_METRICS)
    harness = feed(schemas.RAW_DOCUMENTS, start_hourly_figures, hourly)
    for n_readings in range(1, 5):
        harness.deliver(landed(*[(minute, 60_000) for minute in range(n_readings)]))
    assert len(hourly.companion("readings_seen", hourly.schema).folders) == 2
    assert_rows(hourly.reopened().read(), [("m", timestamp_at_minute(0), 4, 1.0, 1.0)])


def test_late_reading_merges_two_slow_intervals(stored, feed):
    slow_intervals = stored(schemas.SLOW_INTERVALS)
    harness = feed(schemas.RAW_DOCUMENTS, start_slow_spells, slow_intervals)
    harness.deliver(landed((10, 6000), (40, 5000), (70, 7000), (101, 5001)))
    assert slow_intervals.reopened().read().count() == 3
    harness.deliver(landed((40, 5500), (10, 9000), (70, 7000)), stop_at=slow_intervals)
    expected = [
        ("m", timestamp_at_minute(10), timestamp_at_minute(70), 3, 9000.0),
        ("m", timestamp_at_minute(101), timestamp_at_minute(101), 1, 5001.0),
    ]
    assert_rows(slow_intervals.reopened().read(), expected)
