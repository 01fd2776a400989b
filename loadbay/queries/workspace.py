"""Scratch tables, work folders and fixed run timestamps that let queries run jobs without modifying their input."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadbay.operators.scaling import repartition_small_scan
from loadbay.plans import database_loads
from loadbay.session import new_work_folder
from loadbay.sources.filesystem import Location
from loadbay.sources.inputs import INPUT_SCHEMAS, input_folders, read_input
from loadbay.sources.jdbc import (
    Database,
    DatabaseTable,
    embedded_database,
    jdbc_append_sink,
)
from loadbay.sources.json_files import (
    file_name,
    folder_name,
    has_json_suffix,
    unpack_files,
)
from loadbay.sources.required_columns import require_columns
from loadbay.sources.stored_table import StoredTable

SYNC_TIME = datetime(2025, 10, 5, 22)
LAST_LANDING_TIME = datetime(2025, 9, 1)
METRIC_LOAD_TIME = datetime(2025, 10, 1)
INBOX = "inbox"
DATABASE_URL_SETTING = "spark.loadbay.jdbc.url"

_DATABASE_TABLES = {
    "source_transactions": database_loads.source_table,
    "warehouse_transactions": database_loads.warehouse_table,
    "raw_documents": partial(database_loads.raw_table, compacted=True),
    "daily_metrics": database_loads.daily_table,
}


def new_table(
    spark: SparkSession, purpose: str, schema: StructType, data_format: str = "parquet"
) -> StoredTable:
    """Return a `StoredTable` handle in a new work folder, without writing the table."""
    return StoredTable(spark, new_work_folder(spark, purpose), schema, data_format)


def create_table_from_input(
    spark: SparkSession, data_dir: str, name: str
) -> StoredTable:
    """Create a stored table with the named input table as its initial version."""
    folders = input_folders(spark, data_dir, name)
    require_columns(spark, folders, INPUT_SCHEMAS[name])
    return new_table(spark, name, INPUT_SCHEMAS[name]).start_from(*folders)


def publish_and_read(df: DataFrame, purpose: str) -> DataFrame:
    """Publish a DataFrame as a new table and read it back."""
    table = new_table(df.sparkSession, purpose, df.schema)
    table.replace(df)
    return table.read()


@contextmanager
def input_in_database(
    spark: SparkSession, data_dir: str, name: str
) -> Iterator[DatabaseTable]:
    """Yield a temporary database copy of an input table and drop it on exit.

    Uses the database configured in `spark.loadbay.jdbc.url`, falling back to a dedicated embedded database.
    """
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    database = Database(spark, url) if url else embedded_database(spark, name)
    with _DATABASE_TABLES[name](database, name).scratch_table(keyed=True) as table:
        jdbc_append_sink(read_input(spark, data_dir, name), table)
        yield table


def read_inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `file_name` and `json_content` for the inbox's top-level JSON files, read from `metric_files`."""
    files = read_input(spark, data_dir, "metric_files")
    return files.filter(
        (folder_name("file_path") == INBOX) & has_json_suffix("file_path")
    ).select(
        file_name("file_path").alias("file_name"),
        col("file_text").alias("json_content"),
    )


def new_inbox(spark: SparkSession) -> str:
    """Create an empty inbox folder on the filesystem and return its path."""
    inbox_path = f"{new_work_folder(spark, 'files')}/{INBOX}"
    Location(spark, inbox_path).make_folder()
    return inbox_path


def deliver(files: DataFrame, inbox_path: str) -> str:
    """Write all `files` under the inbox prefix to `inbox_path`, including non-JSON files and subfolders."""
    inbox_files = files.filter(col("file_path").startswith(f"{INBOX}/"))
    unpack_files(
        repartition_small_scan(inbox_files), inbox_path.removesuffix(f"/{INBOX}")
    )
    return inbox_path
