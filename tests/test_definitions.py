"""Check that each job with a reference SQL definition returns exactly the same columns, types and rows."""

import inspect

import pytest

from ordermart.definitions import list_definitions, get_definition_sql
from ordermart.jobs import JOBS
from ordermart.plans import build, steps
from tests.support import assert_matches_sql, connect_duckdb

FUNCTIONS = {
    name: job
    for module in (build, steps)
    for name, job in inspect.getmembers(module, inspect.isfunction)
} | JOBS
JOBS_BY_RESULT = {name.removeprefix("publish_"): job for name, job in FUNCTIONS.items()}
DEFINED_JOBS = {
    name: JOBS_BY_RESULT[name] for name in list_definitions() if name in JOBS_BY_RESULT
}


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition_on_edge_case_data(
    spark, awkward, awkward_sql, name
):
    assert_matches_sql(
        DEFINED_JOBS[name](spark, awkward), awkward_sql, get_definition_sql(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "fct_order",
        "zip_centroids",
        "order_status_history",
        "customer_address_history",
        "repeat_purchase_gaps",
        "products_bought_together",
    ],
)
def test_result_does_not_depend_on_partitioning(
    spark, as_if_large, awkward, awkward_sql, name
):
    assert_matches_sql(
        DEFINED_JOBS[name](spark, awkward), awkward_sql, get_definition_sql(name)
    )


@pytest.mark.parametrize("name", [*JOBS, "build_warehouse", "orders_on_every_day"])
def test_job_handles_empty_tables(spark, empty, name):
    result_df = FUNCTIONS[name](spark, empty)
    definition_name = name.removeprefix("publish_")
    if definition_name in DEFINED_JOBS:
        assert_matches_sql(
            result_df, connect_duckdb(empty), get_definition_sql(definition_name)
        )
    else:
        assert result_df.count() == (52 if name == "approx_bronze_profile" else 0)


def test_silver_and_gold_models_have_sql_definitions():
    assert {
        "stg_orders",
        "stg_product_category",
        "dim_customers",
        "dim_products",
        "fct_order",
    } <= set(DEFINED_JOBS)
