"""Test every built-in query against its reference SQL on realistic, edge-case and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from fieldtally.operators.exports import MissingExportError
from fieldtally.queries import (
    fieldwork,
    history,
    loads,
    quality,
    reports,
    sites,
    streams,
    tasks,
)
from tests import worked_example
from tests.support import NO_BROADCAST, to_multiset, run_sql, settings, write_tables

QUERIES = {
    name: (function, getattr(module, f"{name.upper()}_SQL", None))
    for module in (fieldwork, history, loads, quality, reports, sites, streams, tasks)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith(("_", "new_"))
}
WITH_SQL = [name for name, (_, sql) in QUERIES.items() if sql]


def run_selected_queries(request, data_dir):
    """Run the queries for a class's selected tests concurrently, since on small tables each is mostly idle."""
    spark = request.getfixturevalue("spark")
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]

    def run_query(name):
        result_df = QUERIES[name][0](spark, data_dir)
        return result_df.columns, to_multiset(result_df)

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


def get_expected_result(data_dir, query_name):
    cursor = run_sql(data_dir, QUERIES[query_name][1])
    return [column[0] for column in cursor.description], to_multiset(cursor.fetchall())


@pytest.fixture(scope="class")
def realistic_results(request, small_dir):
    return run_selected_queries(request, small_dir)


@pytest.fixture(scope="class")
def awkward_results(request, spark, awkward_dir):
    """Run the queries with broadcasts disabled so that joins are salted, as they are at scale."""
    with settings(spark, NO_BROADCAST):
        return run_selected_queries(request, awkward_dir)


@pytest.fixture(scope="class")
def empty_results(request, empty_dir):
    return run_selected_queries(request, empty_dir)


@pytest.fixture(scope="class")
def worked_results(request, tmp_path_factory):
    return run_selected_queries(
        request,
        write_tables(tmp_path_factory.mktemp("worked"), worked_example.INPUT_TABLES),
    )


class TestWorkedExample:
    @pytest.mark.parametrize("name", worked_example.EXPECTED_RESULTS)
    def test_query(self, worked_results, name):
        assert worked_results[name].result()[1] == to_multiset(
            worked_example.EXPECTED_RESULTS[name]
        )


class TestRealisticTables:
    @pytest.mark.parametrize("name", WITH_SQL)
    def test_query(self, realistic_results, small_dir, name):
        assert realistic_results[name].result() == get_expected_result(small_dir, name)


class TestAwkwardTables:
    @pytest.mark.parametrize("name", WITH_SQL)
    def test_query(self, awkward_results, awkward_dir, name):
        assert awkward_results[name].result() == get_expected_result(awkward_dir, name)


class TestEmptyTables:
    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if name != "repair_exports"]
    )
    def test_query(self, empty_results, empty_dir, name):
        columns, rows = empty_results[name].result()
        if name in WITH_SQL:
            assert (columns, rows) == get_expected_result(empty_dir, name)
        else:
            assert rows.total() == (name == "summary_report_document")


def test_repair_raises_when_exports_are_missing(spark, empty_dir):
    with pytest.raises(MissingExportError, match="online, offline"):
        loads.repair_exports(spark, empty_dir)


def test_segment_report_registers_labelled_pairs_view(spark, awkward_dir):
    total_row = (
        reports.segment_report_totals(spark, awkward_dir).filter("is_total").first()
    )
    pairs_df = spark.sql(
        f"SELECT * FROM {reports.LABELLED_VIEW} WHERE survey_status = 'COMPLETED'"
    )
    assert pairs_df.count() == total_row["completed"] > 0
