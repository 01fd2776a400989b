"""Read and write staging files in the single-machine job's format: one JSON array of flat point records per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    forall,
    format_string,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
)

from loadbay.functions.json_values import parse_strict_records
from loadbay.operators.documents import with_computed
from loadbay.schemas import DAILY_METRICS
from loadbay.sources.json_files import numbered_json_files, unpack_files

_POSITION_BITS = 31
# Records share an output file when their `record_no` differs only in this many low-order bits.
_FILE_BITS = 14


def read_record_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or a folder's `*.json` files, assigning a `record_no` ordered by file name and array position.

    A missing path returns no rows. A file that is not a single valid array of records, each with a date, produces
    one row with its name in `broken_file`. `load_time` may be an unquoted NaN.
    """
    files = numbered_json_files(spark, path)
    parsed = with_computed(
        files,
        records=parse_strict_records(col("json_content"), DAILY_METRICS.simpleString()),
    )
    is_valid = forall(
        "records", lambda record: record["runtime_date"].isNotNull()
    ).eqNullSafe(True)
    records = parsed.withColumn(
        "broken_file", when(~is_valid, col("file_name"))
    ).select(
        "file_no",
        "broken_file",
        posexplode(
            when(isnull("broken_file"), col("records")).otherwise(array(lit(None)))
        ),
    )
    record_no = shiftleft("file_no", _POSITION_BITS) + col("pos")
    return records.select(record_no.alias("record_no"), "col.*", "broken_file")


def write_record_arrays(points: DataFrame, folder: str) -> None:
    """Export staged points, ordered by their unique `record_no`, as files of at most 16,384 records."""
    # Spark quotes NaN and Infinity, so unquote them. Quotes inside string values are escaped and cannot match.
    record_json = to_json(struct(*DAILY_METRICS.names), {"ignoreNullFields": "false"})
    unquoted = regexp_replace(
        record_json, r'"load_time":"(NaN|-?Infinity)"', '"load_time":$1'
    )
    file_no = shiftright("record_no", _FILE_BITS) + (1 << 63 - _FILE_BITS)
    sorted_records = sort_array(
        collect_list(struct("record_no", unquoted.alias("text")))
    )["text"]
    files = points.groupBy(
        format_string("points-%016d.json", file_no).alias("file_path")
    ).agg(
        concat(lit("["), array_join(sorted_records, ","), lit("]")).alias("file_text")
    )
    unpack_files(files, folder)
