"""Tests that each query with reference SQL matches that SQL's result, including column names and types."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from newstide.plans.catalog import catalog
from tests.awkward_tables import write_tables
from tests.comparison import assert_matches_sql, get_query_plan
from tests.large_paths import large_data_paths

QUERIES = catalog()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
QUERIES_REQUIRING_ROWS = [
    "main_batch_run",
    "exploration_batch_run",
    "news_csv_ingest",
    "distinctive_words_per_topic",
    "stream_first_hour_join",
    "news_rollup",
    "hourly_ranking_backtest",
]


def check(spark, name, data_dir):
    result_df = QUERIES[name].run(spark, data_dir)
    plan = get_query_plan(result_df)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    assert_matches_sql(result_df, QUERIES[name].sql, data_dir)


def check_selected(spark, request, data_dir):
    """Check all selected tests that use this fixture concurrently, since a small query leaves most cores idle."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, spark, name, data_dir) for name in query_names}


@pytest.fixture(scope="module")
def sample_outcomes(spark, request, sample_dir):
    return check_selected(spark, request, sample_dir)


@pytest.fixture(scope="module")
def awkward_outcomes(spark, request, awkward_dir):
    with large_data_paths(spark):
        return check_selected(spark, request, awkward_dir)


@pytest.fixture(scope="module")
def empty_outcomes(spark, request, tmp_path_factory):
    return check_selected(
        spark, request, write_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(sample_outcomes, name):
    sample_outcomes[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_data_paths(awkward_outcomes, name):
    awkward_outcomes[name].result()


@pytest.mark.parametrize("name", QUERIES_REQUIRING_ROWS)
def test_matches_sql_on_empty_tables(empty_outcomes, name):
    empty_outcomes[name].result()


def test_docs_list_every_query_with_its_purpose():
    markdown = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    documented_queries = re.findall(
        r"^\| `(\w+)`.*? \| (.+) \|$", markdown, re.MULTILINE
    )
    assert dict(documented_queries) == {
        name: query.purpose for name, query in QUERIES.items()
    }
