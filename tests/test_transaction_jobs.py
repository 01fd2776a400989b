"""Test the output, reports and failure recovery of jobs that write to the warehouse."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from loadbay.plans.transaction_batches import load_batches, quarantine_rows
from loadbay.plans.warehouse_upkeep import (
    archive_tombstones,
    backfill_recodes,
    export_active,
)
from loadbay.queries.sync_steps import skip_empty_input
from loadbay.schemas import (
    ACTIVE_EXPORT,
    BATCHES,
    QUARANTINED_ROWS,
    RECODE_RULES,
    SNAPSHOTS,
    SYNC_RUNS,
    TRANSACTIONS,
    WAREHOUSE,
)
from tests.builders import Stopped, FailOnPublishTable, hour
from tests.comparing import assert_rows
from tests.odd_tables import write_tables

RAW_TRANSACTION_FIELDS = (7, "delivrd", "jkt", None)
CLEANED_TRANSACTION_FIELDS = (7, "DELIVERED", "JAKARTA", "UNKNOWN")
EXISTING_ROWS = [(1, *CLEANED_TRANSACTION_FIELDS, hour(1), hour(1), None)]


def test_latest_accepted_batch_takes_precedence_and_rejected_batches_are_reported(
    stored, frame
):
    batches = [
        (1, 2, 5, "old", "", ""),
        (2, 2, *RAW_TRANSACTION_FIELDS),
        (3, 2, 9, "late", "", ""),
        (3, 4, *RAW_TRANSACTION_FIELDS),
        (3, 4, *RAW_TRANSACTION_FIELDS),
    ]
    warehouse = stored(WAREHOUSE, EXISTING_ROWS)
    report = load_batches(frame(BATCHES, batches), warehouse, hour(2))
    assert report.violations == {"duplicate_id": 1}
    assert_rows(report.set_aside.select("batch_id"), [(3,)])
    assert_rows(
        warehouse.read(),
        [*EXISTING_ROWS, (2, *CLEANED_TRANSACTION_FIELDS, hour(2), hour(2), None)],
    )


def test_every_input_row_is_either_accepted_or_quarantined(stored, frame):
    valid_rows = [(1, 1, *RAW_TRANSACTION_FIELDS), (2, 1, *RAW_TRANSACTION_FIELDS)]
    invalid_rows = [(1, 2, *RAW_TRANSACTION_FIELDS, "duplicate_id")] * 2
    invalid_rows += [
        (1, None, None, None, "ß" * 26, "", "null_id,null_customer,long_origin")
    ]
    accepted = stored(BATCHES)
    quarantine = stored(QUARANTINED_ROWS)
    report = quarantine_rows(
        frame(BATCHES, valid_rows + [row[:-1] for row in invalid_rows]),
        accepted,
        quarantine,
    )
    assert report.counts == {"accepted": 2, "quarantined": 3}
    assert_rows(accepted.reopened().read(), valid_rows)
    assert_rows(quarantine.reopened().read(), invalid_rows)


def test_recorded_runs_soft_delete_duplicate_and_null_keys_and_preserve_existing_tombstones(
    spark, tmp_path
):
    deleted_at_cases = [
        (1, None, None),
        (2, None, hour(4)),
        (2, None, hour(4)),
        (2, hour(0), hour(0)),
        (3, None, hour(2)),
        (None, None, hour(2)),
        (None, hour(9), hour(9)),
    ]
    keys_by_run_hour = {5: [1, 2, 3], 4: [1, 1, 3], 3: [], 2: [1, 2, 2, None], 1: []}
    tables = {
        "warehouse_transactions": [
            (key, *CLEANED_TRANSACTION_FIELDS, None, None, before)
            for key, before, _ in deleted_at_cases
        ],
        "transaction_snapshots": [
            (key, *RAW_TRANSACTION_FIELDS, hour(run_hour))
            for run_hour, keys in keys_by_run_hour.items()
            for key in keys
        ],
        "sync_runs": [(hour(run_hour), "scheduled") for run_hour in keys_by_run_hour],
    }
    result_df = skip_empty_input(spark, write_tables(tmp_path, tables))
    assert_rows(
        result_df,
        [
            (key, *CLEANED_TRANSACTION_FIELDS, None, None, after)
            for key, _, after in deleted_at_cases
        ],
    )


def test_archiving_recovers_from_failure_between_writes(stored):
    expired_row = (2, *CLEANED_TRANSACTION_FIELDS, None, None, hour(0.99))
    retained_row = (3, *CLEANED_TRANSACTION_FIELDS, None, None, hour(1))
    warehouse = stored(WAREHOUSE, [*EXISTING_ROWS, expired_row, retained_row])
    archive = stored(WAREHOUSE)
    run_ts = hour(1) + timedelta(days=90)
    with pytest.raises(Stopped):
        archive_tombstones(FailOnPublishTable(warehouse), archive, run_ts)
    for _ in range(2):
        archive_tombstones(warehouse, archive, run_ts)
        assert_rows(archive.read(), [expired_row])
        assert_rows(warehouse.read(), [*EXISTING_ROWS, retained_row])


def test_backfill_does_not_chain_rules_and_counts_changed_rows(stored, frame):
    warehouse = stored(
        WAREHOUSE, [*EXISTING_ROWS, (2, 7, "a", "a", None, None, None, hour(1))]
    )
    report = backfill_recodes(
        warehouse,
        frame(RECODE_RULES, [("pos_origin", "A", "B"), ("pos_origin", "B", "C")]),
    )
    assert report.counts == {"changed": 1, "stored": 2}
    assert_rows(
        warehouse.read(),
        [*EXISTING_ROWS, (2, 7, "A", "B", "UNKNOWN", None, None, hour(1))],
    )


def test_export_overwrites_previous_export(stored, frame):
    export = stored(ACTIVE_EXPORT, [(9, *CLEANED_TRANSACTION_FIELDS, None, None)])
    export_active(
        frame(
            WAREHOUSE,
            [*EXISTING_ROWS, (2, *CLEANED_TRANSACTION_FIELDS, None, None, hour(99))],
        ),
        export,
    )
    assert_rows(export.reopened().read(), [EXISTING_ROWS[0][:-1]])
