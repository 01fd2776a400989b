"""Equivalence tests: individual steps versus full jobs, and results before versus after compaction."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql.functions import parse_json, to_json

from loadbay import schemas
from loadbay.functions import json_values, times
from loadbay.operators import documents, rollup
from loadbay.plans.raw_upkeep import compact_history
from loadbay.queries.catalog import find_queries
from loadbay.sources.inputs import input_path, read_input
from loadbay.sources.stages import pin
from loadbay.sources.stored_table import StoredTable
from tests.builders import document, series
from tests.comparing import assert_rows, collect_rows
from tests.odd_tables import generate_edge_case_tables, write_tables

DUPLICATE_SENSITIVE_QUERIES = """
    metric_rollup metric_rollup_incremental metric_rollup_latest_files metric_rollup_free_form_dates metric_run_counts
    metric_default_impact daily_metrics_reconciliation metric_series_audit document_schema_drift metric_message_catalog
    metric_readings_latest metric_rollup_by_zone metric_daily_percentiles metric_percentiles_approx metric_hour_profile
    metric_lateness_profile metric_profile_clusters metric_rollup_database""".split()


@pytest.fixture(scope="module")
def tables():
    """Return the edge-case tables, plus a file whose first version is re-ingested after its second."""
    timestamps = [f"2025-08-01T{hour:02d}:00:00" for hour in (0, 6, 12, 18)]
    v1, v2 = (
        document(series("aba", timestamps, [value, 1, 2, 3]), Messages=[value])
        for value in (60_000, 240_000)
    )
    loads = [(v1, None), (v2, datetime(2025, 8, 2)), (v1, datetime(2025, 8, 1))]
    edge_case_tables = generate_edge_case_tables()
    edge_case_tables["raw_documents"] += [
        (raw_id, "aba.json", *load) for raw_id, load in enumerate(loads, 900)
    ]
    return edge_case_tables


@pytest.fixture(scope="module")
def folder(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("plain"), tables)


def test_compaction_preserves_rollup_and_report_results(
    spark, tables, folder, tmp_path
):
    compacted_dir = write_tables(tmp_path, tables)
    raw = StoredTable(spark, f"{compacted_dir}/raw_documents", schemas.RAW_DOCUMENTS)
    counts = compact_history(
        raw.start_from(input_path(compacted_dir, "raw_documents"))
    ).counts
    assert counts["stored"] < counts["copies"]

    def compare(name):
        query = find_queries()[name].run
        assert_rows(query(spark, compacted_dir), collect_rows(query(spark, folder)))

    with ThreadPoolExecutor(5) as pool:
        list(pool.map(compare, DUPLICATE_SENSITIVE_QUERIES))


def test_decoder_message_default_matches_standalone_step(spark, folder):
    decoded_df = documents.decode_raw_rows(
        read_input(spark, folder, "raw_documents")
    ).filter("fault IS NULL")
    expected_messages = json_values.json_field_default(
        parse_json("json_content"), "Messages", "[]"
    )
    assert_rows(
        decoded_df.select(to_json(expected_messages) == to_json("messages")).distinct(),
        [(True,)],
    )
