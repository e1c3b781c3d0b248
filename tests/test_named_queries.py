"""Test named queries against their reference SQL on typical and edge-case datasets."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, records, run_sql
from tillhouse.plans.index import discover_queries
from tillhouse.plans.specifications import load_specifications

QUERIES = discover_queries()
STATEMENTS = load_specifications()

# Some queries use a differently named SQL spec, which omits their random batch IDs and file sizes.
SPEC_NAME_BY_QUERY = {name: name for name in QUERIES if name in STATEMENTS} | {
    "distribution_key_skew": "exact_heavy_keys",
}
APPROXIMATE_QUERIES = {
    "approx_active_customers",
    "approx_order_value_percentiles",
    "category_demand_forecast",
    "customer_clusters",
    "gold_column_stats",
    "repeat_purchase_model",
    "silver_runtime_model",
}

parametrize_datasets = pytest.mark.parametrize("tables", ["usual", "odd"])


@pytest.fixture(scope="module")
def folders(usual_tables, odd_tables) -> dict[str, str]:
    return {"usual": usual_tables, "odd": odd_tables}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run each selected query once per dataset, concurrently because all of them are small."""

    def run_query(name: str, dataset: str) -> pa.Table:
        return QUERIES[name](spark, folders[dataset]).toArrow()

    selected = (
        test for test in request.session.items if "results" in test.fixturenames
    )
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


def test_every_query_is_documented_and_tested():
    assert SPEC_NAME_BY_QUERY.keys() | APPROXIMATE_QUERIES == QUERIES.keys()
    assert all(query.__doc__ for query in QUERIES.values())


@parametrize_datasets
@pytest.mark.parametrize("name", sorted(SPEC_NAME_BY_QUERY))
def test_query_matches_reference_sql(results, folders, name, tables):
    result = results[name, tables].result()
    expected = run_sql(STATEMENTS[SPEC_NAME_BY_QUERY[name]], folders[tables])
    if expected and name in STATEMENTS:
        assert result.column_names == list(expected[0])
    assert_same_rows(records(result), expected, may_be_empty=tables == "odd")
