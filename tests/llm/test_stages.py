"""Tests for the corpus pipeline and the operators it runs as stages."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import explode, expr, lit

import corpus_pipeline
from loadbay.llm import queries
from loadbay.llm.decontamination import find_contamination
from loadbay.llm.line_dedup import remove_repeated_lines
from loadbay.llm.quality import apply_quality_rules
from loadbay.llm.substring_dedup import remove_repeated_passages
from loadbay.llm.task_files import TaskFolder
from loadbay.sources import stages
from loadbay.sources.stages import pin
from tests.builders import Stopped
from tests.comparing import assert_rows, collect_rows
from tests.llm.samples import DOCUMENTS_SCHEMA, edge_case_documents, split_words

INTERNAL_NAMES = [
    *"order_id text_tag found Finding fields matches membership root copies score run hash start host line".split(),
    *"document source_key fingerprint confirmed a.b".split(),
]


def count_doc_ids(docs):
    return Counter(doc_id for (doc_id,) in collect_rows(docs.select("doc_id")))


def test_pipeline_outputs_unmodified_documents_with_contiguous_shard_positions(
    spark, corpus
):
    rows = corpus_pipeline.run(spark, corpus.folder).collect()
    assert bool(rows) == bool(corpus.documents)
    assert {(row.doc_id, row.text, row.source) for row in rows} <= set(corpus.documents)
    sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.position) for row in rows} == {
        (shard, position) for shard in sizes for position in range(sizes[shard])
    }


def test_each_stage_matches_its_operator_query_on_the_same_input(
    spark, data_dir, tmp_path
):
    def explode_sampled_copies(usage_df):
        return usage_df.where("size > 0").select(
            "doc_id", explode(expr("array_repeat(0, int(round(taken / size)))"))
        )

    reference_queries = [
        lambda folder: queries.toxicity_scores(spark, folder).where("predicted = 0"),
        lambda folder: queries.near_duplicate_groups(spark, folder).where(
            "doc_id = component_id"
        ),
        lambda folder: queries.benchmark_contamination(spark, folder).where(
            "NOT contaminated"
        ),
        lambda folder: explode_sampled_copies(queries.source_mix(spark, folder)),
    ]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), reference_query in zip(
        corpus_pipeline.STAGES, reference_queries
    ):
        folder = tmp_path / name
        docs.write.parquet(str(folder / "documents.parquet"))
        for table in ("labels.parquet", "benchmark.parquet"):
            (folder / table).symlink_to(f"{data_dir}/{table}")
        input_df, docs = docs, pin(stage(spark, docs, data_dir)).rows
        assert docs.dtypes == input_df.dtypes and count_doc_ids(
            input_df
        ) != count_doc_ids(docs) == count_doc_ids(reference_query(str(folder)))

    n_words_before, n_words_after = (
        sum(len(split_words(text)) for (text,) in collect_rows(df.select("text")))
        for df in (input_df, docs)
    )
    assert n_words_after == pytest.approx(n_words_before, rel=0.03)


def test_interrupted_pipeline_resumes_after_last_published_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    def failing_stage(*_):
        raise Stopped

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("one", queries.without_contaminated), ("two", failing_stage)],
    )
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("one", failing_stage), ("two", queries.into_shards)],
    )
    uncontaminated_df = queries.benchmark_contamination(spark, data_dir).where(
        "NOT contaminated"
    )
    assert count_doc_ids(
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    ) == count_doc_ids(uncontaminated_df)


def test_task_file_is_written_atomically_and_overwritten_on_retry(spark, tmp_path):
    task_folder = TaskFolder.create(spark, str(tmp_path))
    with pytest.raises(Stopped), task_folder.writing("part") as stream:
        stream.write(b"half")
        raise Stopped
    assert not (tmp_path / "part").exists()
    for _ in range(2):
        with task_folder.writing("part") as stream:
            stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("part*")] == [b"whole"]


OPERATORS = {
    **dict(corpus_pipeline.STAGES),
    "quality": lambda spark, docs, folder: apply_quality_rules(docs),
    "lines": lambda spark, docs, folder: remove_repeated_lines(docs),
    "passages": lambda spark, docs, folder: remove_repeated_passages(docs),
    "contamination": lambda spark, docs, folder: find_contamination(
        docs, spark.sql("SELECT 1 item_id, 'ha' text")
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_unless_overwritten_by_output_columns(
    spark, frame, data_dir, name
):
    docs = frame(
        DOCUMENTS_SCHEMA, [doc for doc in edge_case_documents() if doc.doc_id != 7]
    )
    baseline_df = OPERATORS[name](spark, docs, data_dir)
    added_columns = [
        column for column in baseline_df.columns if column not in docs.columns
    ]
    extended_df = docs.withColumns(
        dict.fromkeys([*INTERNAL_NAMES, *added_columns], lit("mine"))
    )

    result = OPERATORS[name](spark, extended_df, data_dir)
    assert result.columns == extended_df.columns
    n_doc_columns = len(docs.columns)
    assert_rows(
        result,
        [
            (
                *row[:n_doc_columns],
                *["mine"] * len(INTERNAL_NAMES),
                *row[n_doc_columns:],
            )
            for row in collect_rows(baseline_df)
        ],
    )


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.quality_verdicts, queries.shard_assignment]
)
def test_native_operator_plans_avoid_python_execution_and_cross_joins(
    spark, data_dir, monkeypatch, query
):
    written_dfs = []
    original_write = stages.write_measured
    monkeypatch.setattr(
        stages,
        "write_measured",
        lambda df, *args: written_dfs.append(df) or original_write(df, *args),
    )
    result = query(spark, data_dir)
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df in (*written_dfs, result)
    ]
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop|SinglePartition",
        "".join(plans),
    )
