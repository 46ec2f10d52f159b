"""Tests for the star schema models, using a small synthetic marketplace dataset with hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from ordermart.models import gold
from ordermart.models.silver import SILVER_MODELS
from ordermart.quality.checks import all_passed
from ordermart.quality.suite import quality_report
from ordermart.reports.star import join_dimensions, aggregate_facts
from ordermart.sources.bronze import read_bronze
from tests.support import make_mart, records, collect_sorted_rows


@pytest.fixture(scope="module")
def mart(spark):
    return make_mart(
        spark,
        raw_customers=records(
            "customer_id customer_unique_id customer_city customer_state",
            ("c1", "u1", "sao paulo", "SP"),
            ("c2", "u1", "curitiba", "PR"),
            ("c3", "u2", "manaus", "am"),
            ("c4", "u3", "salvador", "BA"),
            ("c5", None, "recife", "PE"),
        ),
        raw_orders=records(
            "order_id customer_id order_status order_purchase_timestamp order_delivered_customer_date "
            "order_estimated_delivery_date",
            (
                " o1 ",
                "c1",
                "delivered",
                "2018-01-01 23:00:00",
                "2018-01-05 01:00:00",
                "2018-01-05 00:00:00",
            ),
            ("o2", "c2", "shipped", "2018-02-01 10:00:00", None, "2018-02-11 00:00:00"),
            (
                "o3",
                "c3",
                "delivered",
                "not a date",
                "2018-03-10 00:00:00",
                "2018-03-10 00:00:00",
            ),
            ("o4", "c5", "canceled", "2018-04-01 00:00:00", None, None),
            ("o5", None, "canceled", "2018-05-01 00:00:00", None, None),
        ),
        raw_order_items=records(
            "order_id order_item_id product_id seller_id price freight_value",
            ("o1", 1, "p1", "s1", "100.00", "10.00"),
            ("o1", 2, "p2", "s1", "50.00", "0.00"),
            ("o2", 1, "p3", "s1", "0.00", "5.00"),
            ("o2", 2, "p1", "s1", "-1.00", "5.00"),
            ("o3", 1, "p1", "s1", "20.00", "2.50"),
            ("o3", 2, "p1", "s1", "20.00", None),
            (" o3", 3, "p1", "s1", "1.00", "1.00"),
            ("o4", 1, "p1", "s1", "9.00", "1.00"),
        ),
        raw_order_payments=records(
            "order_id payment_sequential payment_type payment_installments payment_value",
            ("o1", 1, "voucher", 1, "60.00"),
            ("o1", 2, "voucher", 1, "100.00"),
            ("o2", 1, "credit_card", 0, "5.00"),
            ("o3", None, "boleto", 1, "22.50"),
        ),
        raw_products=records(
            "product_id product_category_name",
            ("p1", " livros "),
            ("p2", "jogos"),
            ("p3", None),
        ),
        raw_product_category=records(
            "string_field_0 string_field_1", ("livros", "books"), ("jogos", None)
        ),
    )


def test_fact_amounts_and_delivery_metrics(mart):
    columns = "order_id order_item_id order_status order_purchase_date total_item_cost total_order_payment_value"
    metrics = "payment_methods_count actual_delivery_days estimated_delivery_days is_delivery_delayed"
    assert collect_sorted_rows(
        mart["fct_order"], *columns.split(), *metrics.split()
    ) == [
        ("o1", 1, "DELIVERED", date(2018, 1, 1), 110, 160, 2, 3, 3, 1),
        ("o1", 2, "DELIVERED", date(2018, 1, 1), 50, 160, 2, 3, 3, 1),
        ("o2", 1, "SHIPPED", date(2018, 2, 1), 5, 0, 0, None, 9, 0),
        (
            "o3",
            1,
            "DELIVERED",
            None,
            Decimal("22.50"),
            Decimal("22.50"),
            0,
            None,
            None,
            0,
        ),
    ]


def test_fact_surrogate_keys_hash_order_item_customer_and_product_ids(mart):
    first_item_df = mart["fct_order"].filter("order_id = 'o1' AND order_item_id = 1")
    expected = tuple(
        md5(natural_key.encode()).hexdigest() for natural_key in ("o1-1", "u1", "p1")
    )
    assert collect_sorted_rows(
        first_item_df, "order_item_pk", "customer_pk", "product_pk"
    ) == [expected]


def test_fact_supports_calendar_day_count(mart):
    inputs = (
        mart[name]
        for name in (
            "stg_order_items",
            "stg_orders",
            "stg_customers",
            "stg_order_payments",
        )
    )
    fact_df = gold.fct_order(*inputs, day_count="calendar").filter("order_item_id = 1")
    days = collect_sorted_rows(
        fact_df, "order_id", "actual_delivery_days", "estimated_delivery_days"
    )
    assert days == [("o1", 4, 4), ("o2", None, 10), ("o3", None, None)]


def test_customer_dimension(mart):
    assert collect_sorted_rows(mart["dim_customers"].drop("customer_pk")) == [
        ("u1", "sao paulo", "SP", "Southeast", "Casual", 2),
        ("u2", "manaus", "am", "Unknown", "Casual", 1),
        ("u3", "salvador", "BA", "Northeast", "New", 0),
    ]


def test_product_dimension(mart):
    assert collect_sorted_rows(
        mart["dim_products"],
        "product_id",
        "product_category_name_pt",
        "product_category_name_en",
    ) == [
        ("p1", "livros", "books"),
        ("p2", "jogos", "jogos"),
        ("p3", "unknown", "unknown"),
    ]


def test_only_null_payment_sequential_fails_quality_checks(spark, mart):
    report_df = quality_report(spark, mart)
    failed_checks = [row for row in collect_sorted_rows(report_df) if not row[-1]]
    assert report_df.count() == 39 and not all_passed(report_df)
    assert failed_checks == [
        ("stg_order_payments", "payment_sequential", "not_null", 1, False)
    ]


def test_aggregate_facts_joins_required_dimensions(mart):
    summary_df = aggregate_facts(
        mart,
        ["year_number", "customer_segment", "category"],
        {"revenue": F.sum("item_price")},
    )
    assert collect_sorted_rows(summary_df) == [
        (2018, "Casual", "books", 100),
        (2018, "Casual", "jogos", 50),
        (2018, "Casual", "unknown", 0),
        (None, "Casual", "books", 20),
    ]
    with pytest.raises(ValueError, match="colour"):
        join_dimensions(mart, "colour")


def test_address_comes_from_lexicographically_smallest_customer_id(spark):
    customers = records(
        "customer_id customer_unique_id customer_city",
        ("c2", "u", "b"),
        ("c10", "u", None),
        ("c10", "u", "z"),
    )
    assert collect_sorted_rows(
        make_mart(spark, raw_customers=customers)["dim_customers"], "customer_city"
    ) == [("z",)]


@pytest.mark.parametrize("name", SILVER_MODELS)
def test_union_of_valid_and_rejected_rows_equals_bronze_table(spark, awkward, name):
    model = SILVER_MODELS[name]
    raw_df = read_bronze(spark, awkward, model.source)
    assert collect_sorted_rows(
        model.kept(raw_df).unionByName(model.rejected(raw_df).select(*raw_df.columns))
    ) == collect_sorted_rows(raw_df)


def test_date_dimension_matches_standard_library(spark):
    rows = gold.dim_date(spark).collect()
    assert (len(rows), len(rows[0])) == (4017, 36)
    assert (rows[0].date_day, rows[-1].date_day) == (
        date(2016, 1, 1),
        date(2026, 12, 30),
    )
    for row in rows:
        day = row.date_day
        prior_year_day = row.date_day - timedelta(weeks=52)
        assert (row.day_of_week, row.day_of_week_iso) == (
            int(f"{day:%w}") + 1,
            day.isoweekday(),
        )
        assert (row.week_of_year, row.iso_week_of_year) == (
            int(f"{day:%U}"),
            day.isocalendar().week,
        )
        assert (row.prior_year_week_of_year, row.prior_year_over_year_date_day) == (
            int(f"{prior_year_day:%U}"),
            prior_year_day,
        )
        assert (row.day_of_week_name, row.month_name_short) == (
            f"{day:%A}",
            f"{day:%b}",
        )
        assert (
            row.week_start_date.isoweekday() == 7
            and row.week_start_date <= day <= row.week_end_date
        )
        assert row.iso_week_start_date == day - timedelta(days=day.weekday())


def test_date_dimension_bounds_and_leap_day(spark):
    leap_day = date(2016, 2, 29)
    assert gold.dim_date(spark, leap_day, leap_day).count() == 0
    single_day_df = gold.dim_date(spark, leap_day, leap_day, inclusive=True)
    assert collect_sorted_rows(single_day_df, "prior_year_date_day") == [
        (date(2015, 2, 28),)
    ]
