"""Check each query against its SQL definition, where one exists, on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from catalake.catalog import discover_queries, load_sql_definitions
from tests.comparing import assert_same_result, run_sql

QUERIES = discover_queries()
SQL_DEFINITIONS = load_sql_definitions()

# Other tests cover these queries with brute-force references, hand-computed expected rows or accuracy checks.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_kpis",
    "approx_download_percentiles",
    "approx_frequent_tags",
    "author_influence",
    "coauthor_groups",
    "incremental_daily_run",
    "model_task_classifier",
    "paper_category_classifier",
    "repo_topic_clusters",
    "setup_serving",
    "star_gain_forecast",
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected queries by name. They run concurrently, since small jobs leave most cores idle."""
    selected = (
        item
        for item in request.session.items
        if item.function is test_query_returns_what_its_sql_states
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected)
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_returns_what_its_sql_states(results, data_dir, name):
    expected = run_sql(SQL_DEFINITIONS[name], data_dir)
    assert_same_result(results[name].result(), expected)


def test_only_exempt_queries_lack_sql_definitions():
    assert QUERIES.keys() - SQL_DEFINITIONS.keys() == QUERIES_WITHOUT_SQL
