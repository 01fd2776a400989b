"""Compare every query that has reference SQL against DuckDB, using sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from loadbay.queries import sql_parts as sql
from loadbay.queries.catalog import JOB_AND_REPORT_MODULES, find_queries
from loadbay.queries.streams import metric_landing_stream
from tests.comparing import assert_matches_sql, collect_rows
from tests.odd_tables import generate_edge_case_tables, write_tables

QUERIES = find_queries()
CASES = [
    (dataset, name)
    for dataset in ("sample", "odd")
    for name, query in QUERIES.items()
    if query.sql
]
CASES += [("empty", name) for name in find_queries(JOB_AND_REPORT_MODULES)]


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
    )
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return {"sample": data_dir, "odd": edge_case_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Run the selected cases concurrently, because a single query on so few rows leaves most cores idle."""

    def compare(dataset, name):
        result_df = QUERIES[name].run(spark, folders[dataset])
        if QUERIES[name].sql:
            assert_matches_sql(result_df, QUERIES[name].sql, folders[dataset])
        else:
            assert collect_rows(result_df) == []

    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(compare, *case) for case in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_landing_stream_ingests_each_file_once_and_assigns_ids_to_valid_files(
    spark, folders, tables
):
    result_df = metric_landing_stream(spark, folders[tables])
    reference_sql = f"""WITH {sql.documents(sql.JSON_FILES)}
        SELECT file_path, CASE WHEN fault IS NULL THEN 'raw' ELSE 'quarantine' END AS kept_in, file_name,
               arrived_at AS loaded_at, length(json_content) AS n_chars FROM judged"""
    assert_matches_sql(result_df.drop("id"), reference_sql, folders[tables])
    rows = collect_rows(result_df.select("kept_in", "id"))
    assert all(
        (destination == "raw") == (raw_id is not None) for destination, raw_id in rows
    )
    ids = [raw_id for _, raw_id in rows if raw_id is not None]
    assert len(set(ids)) == len(ids)
