"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col, lit, when
from loadbay.operators.documents import (
    decode_documents,
    explode_readings,
    decode_raw_rows,
)
from loadbay.operators.merge import sync_snapshot
from loadbay.operators.scaling import (
    BROADCAST_LIMIT_SETTING,
    materialize_lookup,
    repartition_small_scan,
)
from loadbay.operators.snapshots import SnapshotTimeline, replay_snapshots
from loadbay.queries import (
    metric_reports,
    sync_steps,
    transaction_history,
    transaction_reports,
)
from loadbay.reports.load_times import get_latest_readings
from loadbay.schemas import TRANSACTIONS, WAREHOUSE
from loadbay.sources.inputs import read_input
from tests.builders import hour
from tests.comparing import assert_rows
from tests.odd_tables import write_tables


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def n_shuffles(plan_text):
    return len(re.findall(r"Arguments: (?:hash|range)partitioning", plan_text))


def test_sync_uses_one_join_and_shuffles_each_side_once(spark, data_dir, plan):
    plan_text = plan(sync_steps.snapshot_sync(spark, data_dir))
    assert plan_text.count("Join type:") == 1 and n_shuffles(plan_text) == 2


def test_initial_load_has_no_join_or_shuffle(spark, data_dir, stored, plan):
    source_df = read_input(spark, data_dir, "source_transactions")
    plan_text = plan(
        sync_snapshot(source_df, stored(WAREHOUSE).read(), ["id"], hour(1))
    )
    assert "Join" not in plan_text and "Exchange" not in plan_text


def test_multi_run_soft_deletes_use_one_join_per_step_and_prune_columns(
    spark, tmp_path, plan, monkeypatch
):
    values = (7, "NEW", "A", "B")
    run_hours = range(1, 5)
    tables = {
        "warehouse_transactions": [
            (key, *values, None, None, None) for key in range(4)
        ],
        "transaction_snapshots": [
            (key, *values, hour(h)) for h in run_hours for key in range(h, 5)
        ],
        "sync_runs": [(hour(h), "scheduled") for h in run_hours],
    }
    original_pin = sync_steps.pin
    materialized_dfs = []
    monkeypatch.setattr(
        sync_steps, "pin", lambda df: materialized_dfs.append(df) or original_pin(df)
    )
    result_df = sync_steps.skip_empty_input(spark, write_tables(tmp_path, tables))

    assert {plan(df).count("Join type:") for df in (*materialized_dfs, result_df)} == {
        1
    }
    assert {tuple(df.columns) for df in materialized_dfs} == {("id", "deleted_at")}
    assert_rows(
        result_df, [(key, *values, None, None, hour(key + 1)) for key in range(4)]
    )


def test_typical_documents_are_decoded_once_in_jvm_without_shuffle(
    spark, data_dir, plan
):
    documents_df = decode_documents(
        read_input(spark, data_dir, "raw_documents").drop("id")
    )
    plan_text = plan(
        explode_readings(documents_df)
        .filter("value_ms > 5")
        .select("id", "observed_at")
    )
    assert (
        len(
            [
                line
                for line in plan_text.splitlines()
                if re.search(r"inline.*from_json.*MetricDataResults", line)
            ]
        )
        == 1
    )
    assert (
        "Exchange" not in plan_text
        and "ReadSchema: struct<json_content:string>" in plan_text
    )
    assert documents_df.filter("reread IS NOT NULL").isEmpty()


def test_snapshots_and_readings_are_hash_aggregated_before_sorting(
    spark, data_dir, plan
):
    snapshots_df = read_input(spark, data_dir, "transaction_snapshots")
    warehouse_df = read_input(spark, data_dir, "warehouse_transactions")
    replayed_df = replay_snapshots(
        warehouse_df, snapshots_df, SnapshotTimeline.of(snapshots_df)
    )
    readings_df = get_latest_readings(
        explode_readings(decode_raw_rows(read_input(spark, data_dir, "raw_documents")))
    )
    for df in (replayed_df, readings_df):
        assert (
            re.findall(r"^\(\d+\) (\w+Aggregate)", plan(df), re.MULTILINE)[0]
            == "HashAggregate"
        )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir, plan):
    absences_plan = plan(
        transaction_history.transaction_absence_spells(spark, data_dir)
    )
    assert "ReadSchema: struct<id:bigint,snapshot_ts:timestamp_ntz>" in absences_plan
    assert "PushedFilters: [IsNull(deleted_at)]" in plan(
        transaction_reports.route_status_totals(spark, data_dir)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, plan):
    assert "row_number(), 10, Partial" in plan(
        metric_reports.slowest_metrics_per_day(spark, data_dir)
    )


def test_lookup_broadcast_depends_on_uncompressed_size(spark, configure, plan):
    lookup = materialize_lookup(spark.range(1000).withColumn("text", lit("x" * 1000)))
    assert "BroadcastHashJoin" in plan(spark.range(10**9).join(lookup.for_join, "id"))
    configure(BROADCAST_LIMIT_SETTING, "500000")
    assert "Broadcast" not in plan(spark.range(10**9).join(lookup.for_join, "id"))


def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(
    spark, configure, plan
):
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", when(col("id") % 4 > 0, 0).otherwise(col("id"))
    )
    lookup = materialize_lookup(facts_df.groupBy("key").count())
    joined_df = facts_df.join(lookup.for_join, "key", "left")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan(joined_df)


def test_only_small_scans_are_repartitioned(spark, plan):
    assert "Exchange" in plan(repartition_small_scan(spark.range(100_000)))
    assert "Exchange" not in plan(repartition_small_scan(spark.range(10**10)))
