"""Tests for the CLI, invoked the way a scheduler would invoke it."""

from __future__ import annotations

import json
import shlex
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loadbay import cli, schemas
from loadbay.session import get_shared_folder
from loadbay.sources.stored_table import StoredTable
from tests.builders import document, hour, series
from tests.comparing import assert_rows

VALUES = (7, "BOOKED", "A", "B")
DOCUMENT = document(series("m", ["2025-07-01T01:00:00Z"], [60_000]))
EXPECTED_DAILY_ROWS = [("m", date(2025, 7, 1), 1.0, "[]")]
RUN_TIME_ARG = "--run-time 2025-10-05T09:00+07:00"


class CliRunner:
    """Runs CLI commands, expanding `@name` to a path in the test's temporary directory."""

    def __init__(self, spark, frame, folder):
        self.spark = spark
        self.frame = frame
        self.folder = folder

    def run(self, line, exit_code=0):
        assert (
            cli.main([arg.replace("@", f"{self.folder}/") for arg in shlex.split(line)])
            == exit_code
        )

    def write(self, name, schema, rows):
        self.frame(schema, rows).write.parquet(f"{self.folder}/{name}")

    def read(self, name, schema):
        return StoredTable(self.spark, f"{self.folder}/{name}", schema).read()


@pytest.fixture
def shell(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return CliRunner(spark, frame, tmp_path)


def test_rejected_sync_prints_report_and_exits_with_error(shell, capsys):
    shell.write("source", schemas.TRANSACTIONS, [(1, *VALUES)] * 2)
    shell.run(
        f"sync --source @source --warehouse @warehouse {RUN_TIME_ARG}", cli.EXIT_REFUSED
    )
    report = json.loads(capsys.readouterr().out)
    assert (report["outcome"], report["violations"]) == ("refused", {"duplicate_id": 1})


@pytest.mark.parametrize("layout", ["", "--buckets 2"])
def test_completed_command_cleans_up_intermediate_results(spark, shell, layout):
    shell.write("source", schemas.TRANSACTIONS, [(1, *VALUES)])
    paths_before = set(Path(get_shared_folder(spark)).glob("*/*"))
    shell.run(f"sync --source @source --warehouse @warehouse {layout} {RUN_TIME_ARG}")
    assert set(Path(get_shared_folder(spark)).glob("*/*")) == paths_before
    assert_rows(shell.read("warehouse", schemas.TRANSACTIONS), [(1, *VALUES)])


def test_sync_fails_when_source_is_missing_a_column(shell):
    shell.write(
        "source",
        "id long, customer_id long, last_status string, pos_origin string",
        [(1, 7, "", "")],
    )
    with pytest.raises(ValueError, match="lacks the columns.*pos_destination"):
        shell.run(f"sync --source @source --warehouse @warehouse {RUN_TIME_ARG}")


def test_sync_and_query_fail_when_one_file_is_missing_a_column(shell, frame, tmp_path):
    source_df = frame(schemas.TRANSACTIONS, [(1, *VALUES)])
    (tmp_path / "source_transactions.parquet").mkdir()
    for name, df in {
        "a": source_df,
        "b": source_df.withColumn("id", source_df.id + 1).drop("last_status"),
    }.items():
        pq.write_table(
            df.toArrow(), tmp_path / "source_transactions.parquet" / f"{name}.parquet"
        )
    sync_command = f"sync --source @source_transactions.parquet --warehouse @warehouse {RUN_TIME_ARG}"
    for line in (
        sync_command,
        "query --name clean_categories --data-dir @ --output @cleaned",
    ):
        with pytest.raises(Exception, match="lacks the column last_status"):
            shell.run(line)
    assert shell.read("warehouse", schemas.WAREHOUSE).isEmpty()


def test_report_points_to_table_of_all_rejected_files(spark, shell, tmp_path, capsys):
    for i in range(15):
        (tmp_path / f"{i}.json").touch()
    shell.run(f"land --folder @ --raw @raw {RUN_TIME_ARG}", cli.EXIT_REFUSED)
    assert (
        spark.read.parquet(json.loads(capsys.readouterr().out)["set_aside"])
        .distinct()
        .count()
        == 15
    )


def test_plain_parquet_must_be_adopted_before_it_is_written(shell, capsys):
    shell.write("plain", schemas.WAREHOUSE, [(1, *VALUES, hour(0), hour(0), None)])
    shell.write("source", schemas.TRANSACTIONS, [(1, *VALUES)])
    with pytest.raises(ValueError, match="adopt"):
        shell.run(f"sync --source @source --warehouse @plain {RUN_TIME_ARG}")
    shell.run("adopt --table @warehouse --parquet @plain")
    shell.run("folders --table @warehouse")
    assert capsys.readouterr().out.strip().endswith("/plain")
    shell.run(f"sync --source @source --warehouse @warehouse {RUN_TIME_ARG}")
    assert_rows(
        shell.read("warehouse", schemas.WAREHOUSE),
        [(1, *VALUES, hour(0), hour(2), None)],
    )


def test_transaction_commands_run_end_to_end(shell):
    shell.write("runs", schemas.SYNC_RUNS, [(hour(0), "manual"), (hour(1), "manual")])
    shell.write(
        "snapshots", schemas.SNAPSHOTS, [(1, *VALUES, hour(0)), (2, *VALUES, hour(1))]
    )
    shell.write("batches", schemas.BATCHES, [(1, 3, *VALUES), (1, None, *VALUES)])
    shell.write("rules", schemas.RECODE_RULES, [("pos_origin", "A", "Z")])
    shell.run("catch-up --runs @runs --snapshots @snapshots --warehouse @warehouse")
    shell.run(
        "quarantine-rows --batches @batches --accepted @accepted --quarantine @quarantine"
    )
    shell.run(f"load-batches --batches @accepted --warehouse @warehouse {RUN_TIME_ARG}")
    shell.run(
        f"archive-tombstones --warehouse @warehouse --archive @archive --retention-days 0 {RUN_TIME_ARG}"
    )
    shell.run("backfill-recodes --warehouse @warehouse --rules @rules")
    shell.run("export-active --warehouse @warehouse --export @export")
    shell.run(
        "restore --baseline @archive --snapshots @snapshots --restored @restored --moment 2025-10-05"
    )
    assert_rows(
        shell.read("export", schemas.ACTIVE_EXPORT).select("id", "pos_origin"),
        [(2, "Z"), (3, "Z")],
    )
    assert_rows(
        shell.read("restored", schemas.WAREHOUSE),
        [(1, *VALUES, hour(0), hour(0), None)],
    )


def test_all_metric_pipelines_produce_the_same_daily_rows(shell, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.json").write_text(DOCUMENT)
    shell.write("files", schemas.METRIC_FILES, [("x/a.json", hour(0), DOCUMENT)])
    shell.run(f"load-metrics --folder @inbox --raw @raw --daily @loaded {RUN_TIME_ARG}")
    shell.run("land --folder @inbox --raw @raw --run-time 2025-11-01")
    shell.run("land-deliveries --files @files --raw @raw --run-time 2025-12-01")
    shell.write("offered", schemas.RAW_DOCUMENTS, [(1, "a.json", DOCUMENT, None)])
    shell.run("import-history --offered @offered --raw @raw --quarantine @refused")
    shell.run("compact-history --raw @raw")
    shell.run("quarantine-documents --raw @raw --quarantine @quarantine")
    shell.run(f"flatten-points --raw @raw --stage @stage {RUN_TIME_ARG}")
    shell.run("load-points --stage @stage --daily @stepwise")
    shell.run(
        f"refresh-days --raw @raw --daily @refreshed --landed-since 2025-12-01 {RUN_TIME_ARG}"
    )
    shell.run(f"rebuild-days --raw @raw --daily @rebuilt {RUN_TIME_ARG}")
    shell.run(
        "stream-metric-files --folder @inbox --raw @landed --quarantine @held --daily @streamed --progress @p"
    )
    (tmp_path / "plain").write_text(
        '[{"id": "m", "runtime_date": "2025-07-01", "load_time": 1.0, "message": "[]"}]'
    )
    shell.run("load-points --stage @plain --daily @taken_over")
    for name in (
        "loaded",
        "stepwise",
        "taken_over",
        "refreshed",
        "rebuilt",
        "streamed",
    ):
        assert_rows(shell.read(name, schemas.DAILY_METRICS), EXPECTED_DAILY_ROWS)


@pytest.mark.parametrize(
    ("line", "schema"),
    [
        ("stream-sync --watched @snapshots --warehouse", schemas.WAREHOUSE),
        ("stream-statuses --watched @snapshots --tracking", schemas.STATUS_TRACKING),
        ("stream-hourly --watched @documents --hourly", schemas.HOURLY_METRICS),
        ("stream-slow-spells --watched @documents --spells", schemas.SLOW_INTERVALS),
    ],
)
def test_stream_command_stops_after_processing_available_data(shell, line, schema):
    shell.write("snapshots", schemas.SNAPSHOTS, [(1, *VALUES, hour(0))])
    shell.write("documents", schemas.RAW_DOCUMENTS, [(1, None, DOCUMENT, None)])
    shell.run(f"{line} @target --progress @progress")
    assert shell.read("target", schema).count() == 1


def test_named_query_result_is_written_as_parquet(
    spark, shell, data_dir, tmp_path, capsys
):
    shell.run("list-queries")
    assert "slowest_metrics_per_day: The ten slowest" in capsys.readouterr().out
    shell.run(
        f"query --name slowest_metrics_per_day --data-dir {data_dir} --output @result"
    )
    assert "day_rank" in spark.read.parquet(f"{tmp_path}/result").columns
    with pytest.raises(SystemExit, match="unknown query"):
        shell.run(f"query --name nothing --data-dir {data_dir}")


def test_queries_read_tables_published_by_jobs(spark, shell, tmp_path):
    shell.write("first", schemas.TRANSACTIONS, [(1, *VALUES)])
    shell.write("second", schemas.TRANSACTIONS, [(2, *VALUES)])
    for source, run_ts in (("first", hour(1)), ("second", hour(2)), ("first", hour(2))):
        shell.run(
            f"keep-snapshot --source @{source} --snapshots @lake/transaction_snapshots --run-time '{run_ts}'"
        )
    shell.run(
        "query --name transaction_absence_spells --data-dir @lake --output @absences"
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/absences"), [(1, hour(2), None, 1)])

    shell.run(
        f"sync --source @first --warehouse @lake/warehouse_transactions {RUN_TIME_ARG}"
    )
    shell.run("query --name tombstone_archive --data-dir @lake --output @kept")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/kept").select("id", "kept_in"),
        [(1, "warehouse")],
    )
