"""Tests for the jobs that write the raw and daily tables. The malformed files are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import date

import pytest

from loadbay import schemas
from loadbay.plans.raw_import import import_history
from loadbay.plans.raw_upkeep import compact_history, quarantine_documents
from loadbay.schemas import DAILY_METRICS, RAW_DOCUMENTS
from tests import brute_force
from tests.builders import Stopped, FailOnPublishTable, document, hour, series
from tests.comparing import assert_rows
from tests.odd_tables import random_metric_document

DAY = date(2025, 7, 1)


def single_point_document(value_ms, **extra_fields):
    return document(series("m", ["2025-07-01T01:00:00Z"], [value_ms]), **extra_fields)


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    return folder


@pytest.fixture
def history():
    """Return raw rows with many duplicates and a malformed last row, plus the expected daily rows at hour 1."""
    rng = random.Random(6)
    texts = rng.choices([random_metric_document(rng) for _ in range(15)], k=40)
    rows = [
        (raw_id, "a.json", text, hour(0))
        for raw_id, text in enumerate([*texts, "[]"], 1)
    ]
    return rows, brute_force.compute_daily_rows([(text, hour(1)) for text in texts])


def test_import_is_idempotent_after_failure_or_rerun(stored, frame):
    rows = [
        (9, None, None, None),
        (7, "n" * 256, "{", hour(0)),
        (5, "n" * 255, " 7 ", hour(1)),
        (3, "a", "", None),
    ]
    raw = stored(RAW_DOCUMENTS, [(40, "a", "{}", None)])
    quarantine = stored(schemas.QUARANTINED_DOCUMENTS)
    with pytest.raises(Stopped):
        import_history(frame(RAW_DOCUMENTS, rows), FailOnPublishTable(raw), quarantine)
    for n_landed in (2, 0):
        report = import_history(frame(RAW_DOCUMENTS, rows), raw, quarantine)
        assert report.counts == {"rows_landed": n_landed, "rows_refused": 2}
        assert_rows(
            report.details.select("offered_id", "raw_id"),
            [(3, None), (5, 41), (7, None), (9, 42)],
        )
    assert_rows(
        raw.read().filter("id > 40"), [(41, *rows[2][1:]), (42, None, None, None)]
    )
    assert_rows(
        quarantine.read(), [(*rows[1], "long_name"), (*rows[3], "invalid_json")]
    )


def test_quarantine_recovers_from_failure_between_writes(stored):
    valid_row = (1, "a.json", "{}", hour(0))
    invalid_row = (2, None, "[]", None)
    raw = stored(RAW_DOCUMENTS, [valid_row, invalid_row])
    quarantine = stored(schemas.QUARANTINED_DOCUMENTS)
    with pytest.raises(Stopped):
        quarantine_documents(FailOnPublishTable(raw), quarantine)
    quarantine_documents(raw, quarantine)
    assert_rows(raw.read(), [valid_row])
    assert_rows(quarantine.read(), [(*invalid_row, "bad_shape")])
