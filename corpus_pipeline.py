"""Pipeline that turns raw documents into a sharded training data mixture.

    spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py DATA_DIR OUTPUT_DIR

`DATA_DIR` contains `documents.parquet`, `labels.parquet` and `benchmark.parquet`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay.llm import queries
from loadbay.llm.sharding import write_shards
from loadbay.session import build_session, new_work_folder
from loadbay.sources.inputs import input_path
from loadbay.sources.stages import temporary_pins
from loadbay.sources.stored_table import StoredTable

STAGES = [
    ("toxicity", queries.without_toxic),
    ("simhash_near_dedup", queries.without_near_duplicates),
    ("benchmark_decontamination", queries.without_contaminated),
    ("source_mixing", queries.mixed_by_source),
    ("sharding", queries.into_shards),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage commits its output as Parquet for the next to read.

    Rerunning with the same `work_dir` resumes an interrupted run after the last committed stage.
    """
    work_dir = work_dir or new_work_folder(spark, "corpus")
    docs = spark.read.parquet(input_path(sf_dir, "documents"))
    for name, stage in STAGES:
        table = StoredTable(spark, f"{work_dir}/{name}", docs.schema)
        if not table.version:
            with temporary_pins(spark):
                result = stage(spark, docs, sf_dir)
                table.replace(result, schema=result.schema.jsonValue())
        docs = table.read(schema=StructType.fromJson(table.marks["schema"]))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and shard a corpus."
    )
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "output_dir",
        help="a new folder, which gets a subfolder of Parquet files per shard",
    )
    parser.add_argument(
        "--work-dir",
        help="a shared folder for the results of the stages, from which a retry resumes",
    )
    args = parser.parse_args()
    write_shards(run(build_session(), args.data_dir, args.work_dir), args.output_dir)


if __name__ == "__main__":
    main()
