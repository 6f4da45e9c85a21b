"""Check queries against their reference SQL, where defined, on sample and edge-case data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, connect
from tests.plans import plans_run
from zonecast.queries.catalog import QUERIES, stated_sql

UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, awkward_dir):
    """Return result futures and executed plans for the selected queries, run concurrently to keep all cores busy."""
    data_dirs = {"sample_dir": sample_dir, "awkward_dir": awkward_dir}

    def run_query(name, tables):
        return QUERIES[name](spark, data_dirs[tables]).toArrow()

    items = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    with plans_run(spark) as plans, ThreadPoolExecutor(6) as pool:
        cases = (item.callspec.params for item in items)
        futures = {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
    return futures, plans


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", list(filter(stated_sql, QUERIES)))
def test_query_matches_reference_sql(request, outcomes, name, tables):
    expected = (
        connect(request.getfixturevalue(tables)).sql(stated_sql(name)).to_arrow_table()
    )
    actual = outcomes[0][name, tables].result()
    assert actual.num_rows > 0
    assert_same_rows(actual, expected)


def test_query_plans_contain_no_unscalable_operators(outcomes):
    assert not {
        operator
        for plan in outcomes[1]
        for operator in UNSCALABLE_STEPS
        if operator in plan
    }
