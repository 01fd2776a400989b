"""Test stored tables, staging, file directories and the shared checkpoint directory."""

from __future__ import annotations

import json
import math
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, lit, raise_error, when

from loadbay import schemas
from loadbay.session import get_shared_folder
from loadbay.sources.filesystem import Location
from loadbay.sources.stages import (
    json_records_stage,
    parquet_stage,
    pin,
    temporary_pins,
)
from loadbay.sources.stored_table import ConcurrentPublishError, StoredTable
from tests.comparing import assert_rows

KEY_VALUE_SCHEMA = schemas.schema_of(key=schemas.INT, value=schemas.TEXT)


def key_range_partition():
    return floor(col("key") / 10)


def test_table_supports_self_referencing_overwrite_and_retains_versions(spark, stored):
    table = stored(KEY_VALUE_SCHEMA, [(1, "a")])
    table.replace(table.read().withColumn("value", lit("b")), note="first")
    table.append(table.read())
    assert_rows(table.reopened().read(), [(1, "b"), (1, "b")])
    assert table.reopened().marks == {"note": "first"}
    assert_rows(
        StoredTable(spark, table.path, KEY_VALUE_SCHEMA, version=1).read(), [(1, "a")]
    )


def test_latest_version_is_found_after_older_versions_expire(spark, frame, tmp_path):
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for value in "ab":
        table.replace(frame(KEY_VALUE_SCHEMA, [(1, value)]))
    (tmp_path / "versions" / "00000001.json").unlink()
    assert_rows(table.reopened().read(), [(1, "b")])


def test_failed_write_leaves_table_unchanged(stored):
    table = stored(KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")])
    failing_df = table.read().withColumn(
        "value", when(col("key") == 2, raise_error("disk full")).otherwise("x")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert_rows(table.reopened().read(), [(1, "a"), (2, "b")])


def test_second_concurrent_writer_is_rejected(stored, frame):
    first_writer = stored(KEY_VALUE_SCHEMA, [(1, "a")])
    second_writer = first_writer.reopened()
    first_writer.append(frame(KEY_VALUE_SCHEMA, [(2, "b")]))
    with pytest.raises(ConcurrentPublishError):
        second_writer.append(frame(KEY_VALUE_SCHEMA, [(3, "c")]))
    assert_rows(first_writer.reopened().read(), [(1, "a"), (2, "b")])
    assert len(first_writer.unused_folders()) == 1


def test_upsert_rewrites_only_affected_partitions(stored, frame):
    table = stored(KEY_VALUE_SCHEMA, [(1, "a"), (11, "a"), (12, "a")])
    table.upsert(frame(KEY_VALUE_SCHEMA, [(2, "b")]), ["key"], key_range_partition())
    unaffected_folders = table.folders_holding([0])
    table.upsert(
        frame(KEY_VALUE_SCHEMA, [(11, None), (21, "c")]), ["key"], key_range_partition()
    )
    table.upsert(frame(KEY_VALUE_SCHEMA, []), ["key"], key_range_partition())
    assert table.folders_holding([0]) == unaffected_folders
    assert_rows(
        table.reopened().read(), [(1, "a"), (2, "b"), (11, None), (12, "a"), (21, "c")]
    )


def test_upsert_file_count_depends_on_data_size_not_task_count(spark, stored):
    table = stored(KEY_VALUE_SCHEMA)
    table.upsert(
        spark.range(0, 30, 1, 30).selectExpr("int(id) AS key", "'a' AS value"),
        ["key"],
        key_range_partition(),
    )
    assert len(table.read().inputFiles()) == 3


def test_partitions_over_folder_limit_are_compacted(stored, frame):
    table = stored(KEY_VALUE_SCHEMA)
    folders = [
        table.draft(
            frame(KEY_VALUE_SCHEMA, [(key, "a")]), part=key_range_partition()
        ).folders[0]
        for key in (1, 2, 3, 11)
    ]
    compacted_folders = table.with_fewer_folders(
        folders, key_range_partition(), limit=2
    )
    assert len(compacted_folders) == 2 and folders[-1] in compacted_folders
    assert_rows(table.read(compacted_folders), [(key, "a") for key in (1, 2, 3, 11)])


@pytest.mark.parametrize("stage", [parquet_stage, json_records_stage])
def test_stage_overwrites_previous_data_and_preserves_all_values(
    frame, tmp_path, stage
):
    rows = [
        (None, date(1, 1, 1), math.nan, 'a\n"🐢"'),
        ("", date(2025, 1, 1), -math.inf, None),
        ("m", None, 0.1, ""),
    ]
    stage(frame(schemas.DAILY_METRICS, rows[:1]), str(tmp_path))
    staged = stage(frame(schemas.DAILY_METRICS, rows), str(tmp_path))
    assert staged.n_rows == 3
    assert_rows(staged.rows, rows)


def test_json_stage_accepts_single_array_of_records(stored, tmp_path):
    (tmp_path / "records.json").write_text(
        json.dumps([{"key": 1, "value": "a"}, {"key": 2}])
    )
    table = stored(KEY_VALUE_SCHEMA, data_format="json").start_from(
        str(tmp_path / "records.json")
    )
    assert_rows(table.read(), [(1, "a"), (2, None)])


def test_pin_materializes_rows_in_session_checkpoint_dir(spark):
    files = pin(spark.range(3)).rows.inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_pins_deletes_only_files_created_in_its_scope(spark):
    file_before = pin(spark.range(1)).rows.inputFiles()[0]
    with temporary_pins(spark):
        file_in_scope = pin(spark.range(1)).rows.inputFiles()[0]
    file_after = pin(spark.range(1)).rows.inputFiles()[0]
    assert [
        Location(spark, file).exists()
        for file in (file_before, file_in_scope, file_after)
    ] == [True, False, True]


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
