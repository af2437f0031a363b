"""Verify that each query with a SQL definition returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from duewatch.cli import QUERIES
from duewatch.session import settings
from tests.support import (
    REFERENCE_QUERIES,
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    run_reference_query,
)

EXACT_QUERIES = sorted(QUERIES.keys() & REFERENCE_QUERIES.keys())

# Reports that return a fixed number of rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_feature_quantiles": 60,
    "feature_auc": 12,
    "feature_baselines": 1,
    "request_feature_drift": 16,
    "source_integrity_audit": 12,
    "target_balance": 1,
}
QUERIES_TESTED_WITHOUT_MODEL = [
    "approx_feature_quantiles",
    "approx_late_buyers",
    "approx_route_distances",
    "backtest_by_quarter",
    "fit_logistic_model",
    "seller_destination_effects",
    "stratified_split",
]


def _run_cases_concurrently(request, spark, data_dir, test_func):
    """Run queries for the selected ``test_func`` cases concurrently, since one small query leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return _run_cases_concurrently(request, spark, sample_dir, test_on_the_sample)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        return _run_cases_concurrently(
            request, spark, awkward_dir, test_on_awkward_rows_with_shuffled_joins
        )


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return _run_cases_concurrently(request, spark, empty_dir, test_on_empty_tables)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_on_the_sample(sample_results, sample_dir, name):
    expected = run_reference_query(sample_dir, name)
    assert len(expected) > 0
    assert_same_rows(sample_results[name].result(), expected)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_on_awkward_rows_with_shuffled_joins(awkward_results, awkward_dir, name):
    expected = run_reference_query(awkward_dir, name)
    assert len(expected) > 0
    assert_same_rows(awkward_results[name].result(), expected)


@pytest.mark.parametrize("name", EXACT_QUERIES + QUERIES_TESTED_WITHOUT_MODEL)
def test_on_empty_tables(empty_results, name):
    assert len(empty_results[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
