"""Every plan with a reference SQL query returns exactly the same results as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flagpost.plans.catalog import all_plans
from tests.rows import write_tables
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_results_equal,
    collect_sorted_rows,
    run_sql,
    settings,
    get_reference_sql,
)

PLANS = all_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_reference_sql(plan)]
PLANS_WITHOUT_SQL = [name for name in PLANS if name not in PLANS_WITH_SQL]


def run_selected_plans(request, spark, data_dir):
    """Return a future for each plan the selected tests need from this fixture. Plans run concurrently to save time."""
    plan_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda plan: plan(spark, str(data_dir)).toArrow(), PLANS[name]
            )
            for name in plan_names
        }


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def on_sample(request, spark, data_root):
    return run_selected_plans(request, spark, data_root / "sf0.01")


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    with settings(spark, CLUSTER_LIKE_CONF):
        return run_selected_plans(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_selected_plans(request, spark, empty_dir)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_sample_tables(on_sample, data_root, name):
    expected = run_sql(get_reference_sql(PLANS[name]), data_root / "sf0.01")
    assert expected.num_rows > 0
    assert_results_equal(on_sample[name].result(), expected)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_edge_case_tables(on_awkward, awkward_dir, name):
    expected = run_sql(get_reference_sql(PLANS[name]), awkward_dir)
    assert expected.num_rows > 0
    assert_results_equal(on_awkward[name].result(), expected)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_empty_tables(on_empty, empty_dir, name):
    assert_results_equal(
        on_empty[name].result(), run_sql(get_reference_sql(PLANS[name]), empty_dir)
    )


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
def test_estimates_and_models_handle_empty_tables(on_empty, name):
    expected = [("all", None, 0, 0, 0)] if name == "approx_distinct_authors" else []
    assert collect_sorted_rows(on_empty[name].result()) == expected
