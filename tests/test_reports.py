"""Test reports against small, hand-calculated datasets with cases on both sides of each boundary."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from loadbay import schemas
from loadbay.models.load_trends import fit_trends
from loadbay.reports import (
    daily_metrics,
    document_quality,
    load_times,
    spellings,
    transaction_history,
    warehouse,
)
from tests.builders import document, hour, series
from tests.comparing import assert_rows

READINGS_SCHEMA = "id string, observed_at timestamp_ntz, value_ms double"
DAY = date(2025, 7, 1)
STAMP = "2025-07-01T00:00:00"
RUN_HOURS = [0, 1, 3, 4, 9]


@pytest.fixture
def snapshots(frame):
    """Build snapshots from one status character per id and `RUN_HOURS` entry; a dash means the id is absent."""
    status_histories = {1: "aAbbc", 2: "a--aa", 3: "-bb--", 4: "abccc"}
    rows = [
        (key, 7, status, "x", "y", hour(run_hour))
        for key, statuses in status_histories.items()
        for status, run_hour in zip(statuses, RUN_HOURS)
        if status != "-"
    ]
    return frame(schemas.SNAPSHOTS, rows + rows[:3])


@pytest.fixture
def raw(frame):
    return lambda *payloads: frame(
        schemas.RAW_DOCUMENTS,
        [(i, None, payload, hour(i)) for i, payload in enumerate(payloads, 1)],
    )


def test_change_feed_ignores_baseline_and_spelling_only_changes(snapshots):
    changes = [
        (1, 3, "update", "B"),
        (1, 9, "update", "C"),
        (2, 1, "delete", "A"),
        (2, 4, "revive", "A"),
    ]
    changes += [
        (3, 1, "insert", "B"),
        (3, 4, "delete", "B"),
        (4, 1, "update", "B"),
        (4, 3, "update", "C"),
    ]
    expected = [
        (key, hour(run_hour), change_type, 7, status, "X", "Y")
        for key, run_hour, change_type, status in changes
    ]
    assert_rows(transaction_history.build_change_feed(snapshots), expected)


def test_absence_closes_version_even_if_values_are_unchanged(snapshots):
    versions_df = transaction_history.build_version_history(snapshots).filter("id = 2")
    assert_rows(
        versions_df.select("version_no", "valid_from", "valid_to"),
        [(1, hour(0), hour(1)), (2, hour(4), None)],
    )
    assert_rows(
        transaction_history.find_absence_intervals(snapshots),
        [(2, hour(1), hour(4), 2), (3, hour(4), None, 2)],
    )


def test_transitions_and_dwell_times_do_not_span_absences(snapshots):
    transitions = [
        ("A", "A", 2, 0.5),
        ("A", "B", 2, 0.5),
        ("B", "B", 2, 0.5),
        ("B", "C", 2, 0.5),
        ("C", "C", 2, 1.0),
    ]
    assert_rows(transaction_history.count_status_transitions(snapshots), transitions)
    assert_rows(
        transaction_history.status_dwell_times(snapshots),
        [("B", 2, 240.0, 240.0, 360.0)],
    )


def test_transaction_is_stalled_after_exactly_six_hours(snapshots):
    assert_rows(
        transaction_history.find_stalled_transactions(snapshots), [(4, 7, "C", hour(3))]
    )


def test_run_log_forward_fills_active_count_over_empty_runs(frame, snapshots):
    runs_df = frame(
        schemas.SYNC_RUNS, [(hour(run_hour), "manual") for run_hour in (-1, 0, 1, 2, 4)]
    )
    warehouse_rows = [
        (key, 7, "", "", "", None, None, deleted_at)
        for key, deleted_at in ((1, None), (3, hour(-5)), (9, None))
    ]
    expected = [
        (hour(-1), 0, 0, 0, 0, 0, 2),
        (hour(0), 3, 2, 1, 0, 1, 3),
        (hour(1), 3, 0, 2, 1, 1, 3),
        (hour(2), 0, 0, 0, 0, 0, 3),
        (hour(4), 3, 0, 2, 1, 1, 3),
    ]
    assert_rows(
        transaction_history.build_sync_run_log(
            runs_df, snapshots, frame(schemas.WAREHOUSE, warehouse_rows)
        ),
        expected,
    )


def test_route_delivery_times_include_zero_but_exclude_negative_and_unobserved_durations(
    frame,
):
    rows = [(key, 7, "delivrd", "x", "y", hour(2)) for key in range(5)]
    rows += [(key, 7, "booked", "other", "y", hour(1)) for key in range(4)]
    warehouse_rows = [
        (key, 7, "", "", "", hour(created_hour), None, None)
        for key, created_hour in enumerate([2, 3, -6])
    ]
    result_df = transaction_history.route_delivery_times(
        frame(schemas.SNAPSHOTS, rows), frame(schemas.WAREHOUSE, warehouse_rows)
    )
    assert_rows(result_df, [("X", "Y", 3, 3.0, 1.0)])


def test_reconcile_counts_rerouted_id_under_both_routes(frame):
    source_df = frame(
        schemas.TRANSACTIONS, [(1, 7, "a", "jkt", "y"), (2, 7, "a", "new", "y")]
    )
    warehouse_rows = [
        (1, 7, "A", "Jakarta", "Y", None, None, None),
        (2, 7, "A", None, "Y", None, None, None),
    ]
    expected = [
        ("JAKARTA", "Y", 1, 1, 1, True),
        ("NEW", "Y", 1, 0, 0, False),
        ("UNKNOWN", "Y", 0, 1, 0, False),
    ]
    assert_rows(
        warehouse.reconcile(source_df, frame(schemas.WAREHOUSE, warehouse_rows)),
        expected,
    )


def test_latest_reading_is_selected_by_document_then_series_then_position(frame):
    points = [
        (1, 9, 9, 1.0),
        (2, 0, 9, 2.0),
        (2, 1, 0, 1.0),
        (2, 1, 2, 4.0),
        (2, 1, 1, 5.0),
    ]
    rows = [(*point[:3], "m", hour(0), point[3]) for point in points]
    readings_df = frame(
        f"raw_id long, series_no int, point_no int, {READINGS_SCHEMA}", rows
    )
    assert_rows(
        load_times.get_latest_readings(readings_df), [("m", hour(0), 4.0, 5, 4)]
    )


def test_hour_profile_relative_load_is_null_when_mean_is_zero(frame):
    rows = [
        ("m", hour(17), 60_000.0),
        ("m", hour(18), 180_000.0),
        ("zero", hour(0), 6.0),
        ("zero", hour(1), -6.0),
    ]
    expected = [
        ("m", 0, 1, 1.0, 0.5),
        ("m", 1, 1, 3.0, 1.5),
        ("zero", 7, 1, 1e-4, None),
        ("zero", 8, 1, -1e-4, None),
    ]
    assert_rows(load_times.hour_profile(frame(READINGS_SCHEMA, rows)), expected)


def test_lateness_uses_first_ingestion_and_exclusive_744_hour_threshold(frame):
    arrivals = [(0, 744), (0, 9000), (1, 745.5), (10, 8), (11, 11), (12, None)]
    rows = [
        ("m", hour(event_hour), 1.0, load_hour and hour(load_hour))
        for event_hour, load_hour in arrivals
    ]
    profile_df = load_times.lateness_profile(
        frame(f"{READINGS_SCHEMA}, loaded_at timestamp_ntz", rows)
    )
    assert_rows(profile_df, [("m", 4, 372.0, 744.5, 1)])


def test_placeholder_values_are_excluded_from_measured_days_and_trends(frame):
    values = [0.0, 1.0, None, math.nan, 0.0, 3.0, 3.5, math.inf]
    rows = [
        ("m", DAY + timedelta(day_offset), value, None)
        for day_offset, value in enumerate(values)
    ]
    daily_df = frame(schemas.DAILY_METRICS, [*rows, ("once", DAY, 1.0, None)])
    assert_rows(
        daily_metrics.find_missing_days(daily_df),
        [("m", date(2025, 7, 3), date(2025, 7, 5), 3)],
    )
    assert_rows(
        fit_trends(daily_df),
        [("m", 3, date(2025, 7, 7), 0.5, 3.5), ("once", 1, DAY, None, None)],
    )


def test_false_counts_as_defaulted_but_numeric_zero_does_not(raw):
    payload = document(series("m", [STAMP] * 5, [0, False, "nan", 240_000]))
    assert_rows(
        document_quality.measure_default_value_impact(raw(payload), hour(0)),
        [("m", DAY, 5, 0, 2, 1, 1.0, 2.0)],
    )


def test_message_catalog_counts_distinct_documents_and_metrics(raw):
    payloads = [
        document(
            series("a", [], []),
            series("a", [], []),
            series(None, [], []),
            Messages=["x", "x", {"b": 1, "a": 2}],
        ),
        document(Messages=["x", None]),
        document(series("b", [], []), Messages="x"),
    ]
    expected = [
        ('"x"', 2, 1, 1, 2),
        ('{"b": 1, "a": 2}', 1, 1, 1, 1),
        ("null", 1, 0, 2, 2),
    ]
    assert_rows(document_quality.build_message_catalog(raw(*payloads)), expected)


def test_schema_drift_profiles_malformed_objects_only_down_to_series_level(raw):
    payloads = (
        '{"MetricDataResults": [{"id": 1}, {"id": 2.5}, 3], "x": {"deep": 1}}',
        '{"x": {}, "y": null}',
        '[{"z": 1}]',
    )
    expected = [
        ("document", "MetricDataResults", "array", 1, hour(1), hour(1)),
        ("document", "x", "object", 2, hour(1), hour(2)),
        ("document", "y", "null", 1, hour(2), hour(2)),
        ("series", "id", "number", 1, hour(1), hour(1)),
    ]
    assert_rows(document_quality.profile_schema_drift(raw(*payloads)), expected)


def test_slowdown_alert_requires_7_measured_days_in_last_28_and_over_twice_the_median(
    frame,
):
    def make_rows(metric_id, oldest_days_ago, load_time):
        history = zip(
            [oldest_days_ago, 1, 2, 3, 4, 5, 6, 7, -1],
            [1.0, 1.0, 1.0, 2.0, 3.0, 3.0, 3.0, 0.0, 0.1],
        )
        return [
            (metric_id, DAY - timedelta(days_ago), value, None)
            for days_ago, value in [(0, load_time), *history]
        ]

    daily_df = frame(
        schemas.DAILY_METRICS,
        make_rows("slow", 28, 5.0)
        + make_rows("twice", 28, 4.0)
        + make_rows("short", 29, 5.0),
    )
    assert_rows(
        daily_metrics.detect_slowdowns(daily_df), [("slow", DAY, 5.0, 2.0, 7, 2.5)]
    )


def test_period_means_weight_points_equally_and_lag_exactly_one_period(frame):
    points = [
        (6, 29, 1.0),
        (6, 30, 0.0),
        (6, 30, 0.0),
        (7, 1, 6.0),
        (7, 1, math.nan),
        (7, 14, 2.0),
    ]
    rows = [
        (i, "m", date(2025, month, day), value, "")
        for i, (month, day, value) in enumerate(points)
    ]
    expected = [
        ("m", "week", date(2025, 6, 23), 1, 1.0, None),
        ("m", "week", date(2025, 6, 30), 3, 2.0, 1.0),
        ("m", "week", date(2025, 7, 14), 1, 2.0, None),
        ("m", "month", date(2025, 6, 1), 3, 1 / 3, None),
        ("m", "month", DAY, 2, 4.0, 1 / 3),
    ]
    assert_rows(
        daily_metrics.period_means(
            frame(schemas.STAGED_POINTS, [*rows, (9, None, DAY, 1.0, "")])
        ),
        expected,
    )


def test_slowest_per_day_breaks_tenth_place_tie_by_smaller_id(frame):
    values = {
        **{f"m{i}": 20.0 - i for i in range(9)},
        "a": 1.0,
        "B": 1.0,
        "c": math.inf,
    }
    daily_df = frame(
        schemas.DAILY_METRICS,
        [(metric_id, DAY, value, None) for metric_id, value in values.items()],
    )
    assert_rows(
        daily_metrics.slowest_per_day(daily_df).select("day_rank", "id"),
        enumerate([*list(values)[:9], "B"], 1),
    )


def test_daily_means_use_local_day_boundary_for_each_time_zone(frame):
    means_df = load_times.daily_means_by_zone(
        frame(READINGS_SCHEMA, [("m", hour(h), h * 60_000.0) for h in (14, 15, 16, 17)])
    )
    next_day_df = means_df.filter("runtime_date = '2025-10-06'").select(
        "time_zone", "n_readings", "load_time"
    )
    assert_rows(
        next_day_df,
        [
            ("Asia/Jakarta", 1, 17.0),
            ("Asia/Makassar", 2, 16.5),
            ("Asia/Jayapura", 3, 16.0),
        ],
    )
    assert_rows(
        means_df.filter("time_zone = 'UTC'"), [("UTC", "m", date(2025, 10, 5), 4, 15.5)]
    )


def test_series_audit_counts_null_elements_and_accepts_only_string_labels(raw):
    labelled_series = series("m", [None, None], [1], Label="L"), series(
        None, None, [None] * 3, Label="L"
    )
    payload = document(
        *labelled_series, series("", [], None, Label=5, StatusCode="S", label="L")
    )
    expected = [("L", None, 2, 1, 0, 2, 1, 3), (None, "S", 1, 0, 1, 0, 0, 0)]
    assert_rows(document_quality.audit_series(raw(payload)), expected)


def test_load_preview_counts_distinct_days_and_returns_zeros_if_any_file_is_malformed(
    frame, raw
):
    history_df = raw(
        document(series("m", [STAMP] * 2, []), series(None, [], [1, 2])), "[]"
    )
    daily_df = frame(schemas.DAILY_METRICS, [("m", DAY, 1.0, "")])
    valid_payloads = [document(series("m", [], [])), "{}"]
    stages = ["extracted", "transformed", "dropped", "inserted", "updated"]
    for payloads, counts in [
        (valid_payloads, [2, 5, 2, 1, 1]),
        ([*valid_payloads, "7"], [0] * 5),
    ]:
        files_df = frame("json_content string", zip(payloads))
        assert_rows(
            document_quality.preview_load(files_df, history_df, daily_df, hour(0)),
            zip(stages, counts),
        )


def test_reconcile_days_matches_within_tolerance_or_when_both_are_nan(frame, raw):
    raw_values = {"close": 60_000, "off": 60_000, "nan": "nan", "null": "nan", "new": 1}
    stored_values = {
        "close": 1.0000009,
        "off": 1.0000011,
        "nan": math.nan,
        "null": None,
        "bare": None,
    }
    history_df = raw(
        document(
            *[
                series(metric_id, [STAMP], [value])
                for metric_id, value in raw_values.items()
            ]
        )
    )
    daily_df = frame(
        schemas.DAILY_METRICS,
        [(metric_id, DAY, value, "") for metric_id, value in stored_values.items()],
    )
    expected = [
        ("close", 1, "agrees"),
        ("off", 1, "differs"),
        ("nan", 1, "agrees"),
        ("null", 1, "differs"),
    ]
    expected += [("new", 1, "not_stored"), ("bare", 0, "no_points")]
    assert_rows(
        document_quality.reconcile_days(history_df, daily_df, hour(0)).select(
            "id", "n_points", "finding"
        ),
        expected,
    )


@pytest.fixture
def audited(frame):
    rows = [
        (1, 7, "DELIVERED", "B", "A", hour(16), hour(16), None),
        (2, 7, "delivered", None, "Z", hour(17), hour(16), None),
        (3, 8, "DELIVERED", "UNKNOWN", "Z", None, None, None),
        (4, 9, "DELIVERED", "B", "A", hour(1), hour(18), hour(17)),
        (5, 7, "DELIVERED", "B", "JKT", hour(2), hour(1), hour(1)),
    ]
    return frame(schemas.WAREHOUSE, rows)


def test_audit_allows_equal_timestamps_and_flags_null_place_as_not_clean(audited):
    expected = [
        (2, "created_after_updated"),
        (2, "not_clean"),
        (3, "missing_created"),
        (3, "missing_updated"),
    ]
    expected += [
        (4, "deleted_before_updated"),
        (5, "created_after_updated"),
        (5, "not_clean"),
    ]
    assert_rows(warehouse.find_audit_violations(audited), expected)


def test_customer_most_frequent_route_uses_active_rows_and_breaks_ties_alphabetically(
    audited,
):
    expected = [
        (7, 2, 1, 1, hour(2), hour(17), "B", "A"),
        (8, 1, 0, 1, None, None, "UNKNOWN", "Z"),
        (9, 0, 1, 0, hour(1), hour(1), None, None),
    ]
    assert_rows(warehouse.customer_activity(audited), expected)


def test_daily_activity_uses_17_utc_day_boundary_and_skips_invalid_timestamps(audited):
    first_day = date(2025, 10, 5)
    second_day = date(2025, 10, 6)
    expected = [
        ("B", first_day, 2, 0, 2),
        ("B", second_day, 0, 1, 1),
        ("UNKNOWN", second_day, 1, 0, 1),
    ]
    assert_rows(warehouse.daily_activity(audited), expected)


def test_subtotals_count_distinct_customers_and_distinguish_null_places_from_rollup_nulls(
    audited,
):
    expected = [
        (0, None, None, None, 3, 2),
        (1, "B", None, None, 1, 1),
        (1, "UNKNOWN", None, None, 2, 2),
    ]
    expected += [
        (2, "B", "A", None, 1, 1),
        (2, "UNKNOWN", "Z", None, 2, 2),
        (3, "B", "A", "DELIVERED", 1, 1),
    ]
    expected += [
        (3, "UNKNOWN", "Z", status, 1, 1) for status in ("delivered", "DELIVERED")
    ]
    assert_rows(warehouse.route_status_totals(audited), expected)


def test_sync_preview_compares_cleaned_source_with_stored_warehouse_values(
    frame, audited
):
    rows = [
        (1, 7, "delivrd", "b", "a"),
        (2, 7, "delivered", None, "z"),
        (4, 1, "delivrd", "b", "a"),
    ]
    rows += [(6, 7, "", "", "")]
    expected = [
        (1, "unchanged", ""),
        (2, "update", "last_status,pos_origin"),
        (3, "delete", None),
    ]
    expected += [
        (4, "revive", "customer_id"),
        (5, "stays_deleted", None),
        (6, "insert", None),
    ]
    assert_rows(
        warehouse.preview_sync(frame(schemas.TRANSACTIONS, rows), audited), expected
    )


def test_spelling_profile_counts_distinct_ids_and_distinguishes_null_from_empty(frame):
    observations = [
        (1, None, 1),
        (1, None, 3),
        (2, None, 2),
        (2, "", 3),
        (3, "jkt", 1),
        (3, "jkt", 1),
    ]
    rows = [
        (key, 7, "jkt", origin, "y", hour(run_hour))
        for key, origin, run_hour in observations
    ]
    expected = [
        ("pos_origin", None, "UNKNOWN", 2, hour(1), hour(3)),
        ("pos_origin", "", "", 1, hour(3), hour(3)),
        ("pos_origin", "jkt", "JAKARTA", 1, hour(1), hour(1)),
        ("last_status", "jkt", "JKT", 3, hour(1), hour(3)),
        ("pos_destination", "y", "Y", 3, hour(1), hour(3)),
    ]
    assert_rows(spellings.profile_spellings(frame(schemas.SNAPSHOTS, rows)), expected)
