"""Bucketed file storage, which avoids a shuffle in joins and aggregations on the bucket key."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Buckets:
    """A Parquet layout that hashes rows by `key` into `count` buckets."""

    key: Sequence[str]
    count: int

    @property
    def label(self) -> str:
        """The folder name suffix that identifies this layout."""
        return f"-in-{self.count}-by-{'-'.join(self.key)}"

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. A join of inputs with this layout already has that partitioning."""
        return df.repartition(self.count, *self.key)

    def write(self, df: DataFrame, folder: str) -> None:
        """Write `df` to a new folder. Input that is not partitioned by bucket produces one file per task and bucket."""
        with _temporary_catalog_table(df.sparkSession) as table_name:
            df.write.bucketBy(self.count, *self.key).saveAsTable(
                table_name, "parquet", path=folder
            )

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read a folder that was written with this layout."""
        layout = f"CLUSTERED BY ({', '.join(self.key)}) INTO {self.count} BUCKETS"
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {layout} LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through the catalog. The table is external, so dropping it keeps the files.
    """
    table_name = f"loadbay_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
