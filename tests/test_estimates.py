"""Check that sketch-based jobs stay within their documented error bounds."""

import pytest

from ordermart.definitions import prepend_ctes
from ordermart.quality.profiles import (
    SKEW_MONITORED_KEYS,
    approx_bronze_profile,
    approx_hot_keys,
)
from ordermart.reports.customers import approx_active_customers
from ordermart.reports.delivery import approx_delivery_percentiles
from tests.support import (
    connect_duckdb,
    get_data_folder,
    make_mart,
    collect_sorted_rows,
)


@pytest.fixture(params=["sf0.1", "awkward"])
def folder(request, awkward):
    return awkward if request.param == "awkward" else get_data_folder(request.param)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_bronze_profile(spark, folder):
    profile = collect_sorted_rows(approx_bronze_profile(spark, folder))
    conn = connect_duckdb(folder)
    assert len(profile) == 52
    for table, column, row_count, null_count, estimate in profile:
        exact = conn.execute(
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        ).fetchone()
        assert (row_count, row_count - null_count) == exact[:2] and is_within_tolerance(
            estimate, exact[2]
        )


def test_distinct_count_includes_empty_string_and_excludes_null(spark):
    profile_df = approx_bronze_profile(
        spark, make_mart(spark, raw_sellers=[{"seller_id": ""}, {}])
    )
    sellers_df = profile_df.filter(
        "column_name IN ('seller_id', 'seller_city') AND table_name = 'raw_sellers'"
    )
    assert collect_sorted_rows(sellers_df.drop("table_name")) == [
        ("seller_city", 2, 2, 0),
        ("seller_id", 2, 1, 1),
    ]


def test_hot_keys(spark, folder):
    actual = collect_sorted_rows(approx_hot_keys(spark, folder))
    conn = connect_duckdb(folder)
    for table, columns in SKEW_MONITORED_KEYS.items():
        for column in columns:
            counts = dict(
                conn.execute(
                    f"SELECT {column}, count(*) FROM {table} WHERE {column} NOTNULL GROUP BY 1"
                ).fetchall()
            )
            total = sum(counts.values())
            reported = {
                key: (estimate, reported_total)
                for name, key, estimate, reported_total in actual
                if name == column
            }
            assert {
                key for key, count in counts.items() if count >= 0.01 * total
            } <= set(reported)
            for key, (estimate, reported_total) in reported.items():
                assert (
                    reported_total == total
                    and counts[key] >= 0.005 * total
                    and abs(estimate - counts[key]) <= 0.0025 * total
                )


def test_active_customers(spark, folder):
    exact = """
        WITH buyers AS (
            SELECT DISTINCT customer_state AS state, month_start_date AS month, customer_unique_id AS person
            FROM stg_orders JOIN stg_customers USING (customer_id) JOIN dim_date ON date_day = order_purchase_at::DATE
        )
        SELECT a.state, a.month, count(DISTINCT person) FILTER (a.month = b.month), count(DISTINCT person)
        FROM (SELECT DISTINCT state, month FROM buyers) a
        JOIN buyers b ON a.state IS NOT DISTINCT FROM b.state AND date_diff('month', b.month, a.month) BETWEEN 0 AND 11
        GROUP BY 1, 2"""
    expected = {
        tuple(row[:2]): row[2:]
        for row in connect_duckdb(folder).execute(prepend_ctes(exact)).fetchall()
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_active_customers(spark, folder))
    }
    assert actual.keys() == expected.keys()
    assert all(
        is_within_tolerance(estimate, count)
        for key in actual
        for estimate, count in zip(actual[key], expected[key])
    )


def test_delivery_percentiles(spark, folder):
    exact = """
        SELECT customer_region, date_trunc('month', order_purchase_date)::DATE, list(actual_delivery_days)
        FROM star_rows WHERE actual_delivery_days IS NOT NULL GROUP BY 1, 2"""
    groups = {
        tuple(row[:2]): row[2]
        for row in connect_duckdb(folder).execute(prepend_ctes(exact)).fetchall()
    }
    actual = collect_sorted_rows(approx_delivery_percentiles(spark, folder))
    assert len(actual) == len(groups)
    for region, month, item_count, *estimates in actual:
        days = groups[region, month]
        assert item_count == len(days) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in days
            assert (
                sum(day < estimate for day in days) <= (quantile + 0.005) * item_count
            )
            assert (
                sum(day <= estimate for day in days) >= (quantile - 0.005) * item_count
            )
