"""Command-line interface. Subcommands and their options are generated from the functions in `loadbay.commands`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from typing import get_args

from pyspark.sql.streaming import StreamingQuery

import loadbay
from loadbay.commands import COMMANDS
from loadbay.plans.run_report import Outcome, RunReport
from loadbay.session import build_session, new_work_folder
from loadbay.sources.stages import temporary_pins

EXIT_REFUSED = 3

_CONNECTION = "JSON file with a JDBC url and its properties"
OPTION_HELP = {
    "accepted": "table for the loadable rows",
    "archive": "table of archived tombstones",
    "baseline": "the warehouse as it was before the first of the snapshots",
    "batches": "offered transactions, each with its batch_id",
    "buckets": "keep the warehouse in this many buckets, so that later syncs do not shuffle it",
    "changed_only": "move updated_at only for new, changed and revived rows",
    "connection": _CONNECTION,
    "daily": "table of daily metrics",
    "daily_table": "name of the database table of daily metrics",
    "data_dir": "folder of input tables, each as NAME.parquet or as the stored table NAME",
    "export": "table for the warehouse's readers",
    "files": "table of file_path, arrived_at and file_text",
    "folder": "folder of JSON files",
    "free_form_dates": "also accept timestamps such as '3 Apr 2025 10:15'",
    "hourly": "table of hourly figures",
    "interval": "keep running, and look for arrivals this often, such as '1 minute'",
    "landed_since": "documents landed at or after this time count as new",
    "live_source": "read a frozen copy, because the source is being written",
    "moment": "apply the snapshots up to this time",
    "name": "a name from list-queries",
    "offered": "landing table that was never checked",
    "output": "new folder for the result",
    "parquet": "existing Parquet file or folder",
    "progress": "folder in which the stream saves how far it got",
    "quarantine": "table for what cannot be loaded",
    "raw": "table of landed documents",
    "raw_table": "name of the database table of landed documents",
    "restored": "table for the rebuilt warehouse",
    "retention_days": "how long a tombstone stays in the warehouse",
    "rules": "table of field_name, from_value and to_value",
    "run_time": "the run's scheduled time, which a retry must repeat",
    "runs": "table of the recorded runs",
    "snapshots": "full extracts of the source, each row with its snapshot_ts",
    "source": "a full extract of the source",
    "source_connection": _CONNECTION,
    "source_table": "name of the operational database table",
    "spells": "table of slow spells",
    "stage": "stage of JSON records; to load, also a file that is one JSON array of them, or a folder of such files",
    "table": "folder of a stored table",
    "tracking": "table of newest statuses",
    "until": "leave runs after this time for later",
    "unused": "print the folders that the current version does not use",
    "warehouse": "table of audited transactions",
    "warehouse_connection": _CONNECTION,
    "warehouse_table": "name of the audited database table",
    "watched": "folder in which Parquet files arrive",
    "zone": "time zone of the days",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each command."""
    parser = argparse.ArgumentParser(prog="loadbay", description=loadbay.__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        _session, *params = inspect.signature(
            function, eval_str=True
        ).parameters.values()
        for param in params:
            _add_option(subparser, param)
    return parser


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    param_type = next(iter(get_args(param.annotation)), param.annotation)
    help_parts = [OPTION_HELP[param.name]]
    if param_type is bool:
        parser.add_argument(flag, action="store_true", help=help_parts[0])
        return

    is_required = param.default is param.empty
    if param_type is datetime:
        help_parts.append("ISO 8601, in UTC unless it has an offset")
    if not is_required and param.default is not None:
        help_parts.append("default: %(default)s")
    converter = datetime.fromisoformat if param_type is datetime else param_type
    parser.add_argument(
        flag,
        type=converter,
        required=is_required,
        default=param.default,
        help="; ".join(help_parts),
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Batch jobs print their report as JSON and return `EXIT_REFUSED` if the input was rejected."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadbay").setLevel(logging.INFO)
    spark = build_session(
        options.pop("master"),
        dict(setting.split("=", 1) for setting in options.pop("conf")),
    )

    with temporary_pins(spark):
        result = COMMANDS[options.pop("command")](spark, **options)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        if isinstance(result, RunReport):
            print(json.dumps(_summary(result)))
            return EXIT_REFUSED if result.outcome is Outcome.REFUSED else 0
    return 0


def _summary(report: RunReport) -> dict[str, object]:
    """Convert a report to a JSON-serialisable dict. Any `set_aside` rows are written to Parquet and listed by path."""
    summary = {
        name: getattr(report, name)
        for name in ("job", "outcome", "counts", "violations")
    }
    if report.set_aside is not None:
        summary["set_aside"] = new_work_folder(
            report.set_aside.sparkSession, "set-aside"
        )
        report.set_aside.write.parquet(summary["set_aside"])
    return summary
