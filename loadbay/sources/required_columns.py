"""Read Parquet with an explicit schema, failing on missing columns instead of silently reading them as null.

Cleaning would turn those nulls into UNKNOWN and overwrite real values with it.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from loadbay import schemas

# Per-type sentinel values that never occur in source data. The reader uses them as defaults for missing columns.
_MISSING_COLUMN_SENTINELS = {
    schemas.TEXT: "'<no such column: 5c1f0e7a>'",
    schemas.BIGINT: "-9223372036854775807L",
    schemas.TIMESTAMP: "TIMESTAMP_NTZ '0001-01-01 00:00:00.000001'",
}


def require_columns(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> None:
    """Fail fast if the table's first file is missing a column from `schema`."""
    if not paths or _first_footer_has_columns(spark, paths[0], schema):
        return
    # Fall back to schema inference, which triggers a job but handles partition columns and case differences.
    if missing := set(schema.names) - {
        name.lower() for name in spark.read.parquet(paths[0]).columns
    }:
        raise ValueError(f"{paths[0]} lacks the columns {sorted(missing)}")


def read_with_required_columns(
    load: Callable[[StructType], DataFrame],
    schema: StructType,
    columns: Collection[str],
) -> DataFrame:
    """Wrap a batch or streaming `load(schema)` so that it fails on any file missing one of `columns`.

    The check runs during the scan, so it covers every file without an extra job. It prevents predicate pushdown
    on the checked columns.
    """
    sentinels = {
        field.name: _MISSING_COLUMN_SENTINELS[field.dataType]
        for field in schema
        if field.name in columns and field.dataType in _MISSING_COLUMN_SENTINELS
    }

    def add_sentinel_default(field: StructField) -> StructField:
        return StructField(
            field.name, field.dataType, True, {"EXISTS_DEFAULT": sentinels[field.name]}
        )

    def raise_if_missing(name: str) -> Column:
        error_expr = f"raise_error('an input file lacks the column {name}')"
        return expr(f"if({name} = {sentinels[name]}, {error_expr}, {name})").alias(
            name, metadata={}
        )

    df = load(
        StructType(
            [
                add_sentinel_default(field) if field.name in sentinels else field
                for field in schema
            ]
        )
    )
    return df.select(
        [raise_if_missing(name) if name in sentinels else name for name in schema.names]
    )


def _first_footer_has_columns(
    spark: SparkSession, path: str, schema: StructType
) -> bool:
    files = spark.read.load(path, "parquet", schema)._jdf.inputFiles()
    if not len(files):
        return False
    apache = spark._jvm.org.apache
    first_file = apache.hadoop.fs.Path(spark._jvm.java.net.URI(files[0]))
    footer = apache.parquet.hadoop.ParquetFileReader.readFooter(
        spark._jsc.hadoopConfiguration(), first_file
    )
    return all(map(footer.getFileMetaData().getSchema().containsField, schema.names))
