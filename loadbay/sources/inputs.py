"""Readers for a folder of input tables, each either plain Parquet at `NAME.parquet` or a stored table at `NAME`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay import schemas
from loadbay.sources.required_columns import read_with_required_columns, require_columns
from loadbay.sources.stored_table import StoredTable, empty_dataframe

INPUT_SCHEMAS = {
    "source_transactions": schemas.TRANSACTIONS,
    "warehouse_transactions": schemas.WAREHOUSE,
    "transaction_snapshots": schemas.SNAPSHOTS,
    "transaction_batches": schemas.BATCHES,
    "sync_runs": schemas.SYNC_RUNS,
    "recode_rules": schemas.RECODE_RULES,
    "metric_files": schemas.METRIC_FILES,
    "raw_documents": schemas.RAW_DOCUMENTS,
    "free_form_documents": schemas.RAW_DOCUMENTS,
    "staged_points": schemas.STAGED_POINTS,
    "daily_metrics": schemas.DAILY_METRICS,
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the plain Parquet path for an input table."""
    return f"{data_dir}/{table_name}.parquet"


def input_folders(spark: SparkSession, data_dir: str, table_name: str) -> list[str]:
    """Return the Parquet paths that make up an input table."""
    table = StoredTable(spark, f"{data_dir}/{table_name}", INPUT_SCHEMAS[table_name])
    return table.folders if table.version else [input_path(data_dir, table_name)]


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table by name, with the same schema validation as `read_table`."""
    return _read_parquet(
        spark, input_folders(spark, data_dir, table_name), INPUT_SCHEMAS[table_name]
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table or plain Parquet with an explicit schema, failing if a declared column is missing.

    Extra columns are ignored, except for the duplicate-tracking columns of a compacted raw table.
    """
    table = StoredTable(spark, path, schema)
    return _read_parquet(spark, table.folders if table.version else [path], schema)


def _read_parquet(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    read_schema = (
        schemas.COMPACTED_DOCUMENTS if schema == schemas.RAW_DOCUMENTS else schema
    )
    if not paths:
        return empty_dataframe(spark, read_schema)
    # Validate all columns against one file up front. The scan then checks every file for the string columns,
    # which do not need predicate pushdown.
    require_columns(spark, paths, schema)
    string_cols = [field.name for field in schema if field.dataType == schemas.TEXT]
    return read_with_required_columns(
        lambda scan_schema: spark.read.load(paths, "parquet", scan_schema),
        read_schema,
        string_cols,
    )
