from __future__ import annotations

import os
import uuid

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.session import build_session
from loadbay.sources.stored_table import StoredTable

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        # A zone with daylight saving and a half-hour offset exposes any dependence on the session's time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and row tuples."""

    def create_df(schema, rows):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def stored(spark, frame, tmp_path):
    """Return a factory that builds a `StoredTable`. The table is written to disk only if rows are given."""

    def create_table(schema, rows=None, data_format="parquet"):
        table = StoredTable(
            spark, str(tmp_path / uuid.uuid4().hex), schema, data_format
        )
        if rows is not None:
            table.replace(frame(schema, rows))
        return table

    return create_table


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for one test, then restore the original values."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
