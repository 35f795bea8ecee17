"""Check that each built-in query with a reference SQL statement returns the same result as it."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files
from inspect import getmembers, isfunction

import pytest

from foldcast.plans import (
    churn,
    customers,
    evaluation,
    explanations,
    features,
    matrices,
    snapshots,
)
from foldcast.plans.sql import load_cross_check_sql
from foldcast.sources.scratch import checkpoint_df
from tests.support import assert_matches_sql, get_data_dir

REFERENCE_QUERIES = {
    query: name
    for module in (
        customers,
        features,
        snapshots,
        churn,
        matrices,
        evaluation,
        explanations,
    )
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__
    and (files("foldcast.plans.sql") / f"{name}.sql").is_file()
} | {
    customers.eligible_by_sql_file: "eligible_population",
    customers.published_population: "eligible_any_fold",
}

# These compute every feature at least once, so they run only on the damaged dataset.
# The weekly snapshots already cover all features on the clean tables.
SLOW_QUERIES = (
    snapshots.feature_snapshot,
    snapshots.late_changes,
    churn.labelled_panel,
)


@pytest.fixture(scope="module")
def results(request, spark, damaged):
    """Map each selected query to a future of its results, keyed by data directory.

    The queries run concurrently to save time.
    """

    def run_query(query):
        data_dirs = (
            [damaged] if query in SLOW_QUERIES else [damaged, get_data_dir("sf0.01")]
        )
        return {
            data_dir: checkpoint_df(query(spark, data_dir)) for data_dir in data_dirs
        }

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    with ThreadPoolExecutor(5) as pool:
        selected_queries = (item.callspec.params["query"] for item in module_items)
        yield {query: pool.submit(run_query, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, query):
    for data_dir, result_df in results[query].result().items():
        assert_matches_sql(
            result_df, load_cross_check_sql(REFERENCE_QUERIES[query]), data_dir
        )
