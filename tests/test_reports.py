"""Compare reports on small synthetic order datasets with hand-calculated results."""

from datetime import date
from decimal import Decimal
from hashlib import md5

from ordermart.reports.customers import customer_rfm
from ordermart.reports.delivery import order_backlog_daily, seller_scorecard
from ordermart.reports.payments import payment_mix
from ordermart.reports.sales import revenue_year_over_year
from tests.support import make_mart, sort_rows, records, collect_sorted_rows

ORDER_COLUMNS = "order_id customer_id order_purchase_timestamp"
ITEM_COLUMNS = "order_id order_item_id price freight_value"


def people(*names):
    return records(
        "customer_id customer_unique_id customer_state",
        *((name, name, "SP") for name in names),
    )


def test_rfm_scores_ties_equally_and_counts_distinct_orders(spark):
    purchase_days = {"a": [1], "b": [2], "c": [2], "d": [3, 4], "e": [1, 2, 9]}
    orders = [
        (f"{name}{day}", name, f"2018-01-0{day}")
        for name in purchase_days
        for day in purchase_days[name]
    ]
    items = [(order_id, 1, "9", "1") for order_id, _, _ in orders] + [
        ("a1", 2, "89", "1")
    ]
    mart = make_mart(
        spark,
        raw_orders=records(ORDER_COLUMNS, *orders),
        raw_customers=people(*purchase_days),
        raw_order_items=records(ITEM_COLUMNS, *items),
    )
    expected = {
        "a": (8, 1, 100, 1, 1, 5),
        "b": (7, 1, 10, 2, 1, 1),
        "c": (7, 1, 10, 2, 1, 1),
        "d": (5, 2, 20, 4, 4, 3),
        "e": (0, 3, 30, 5, 5, 4),
    }
    assert collect_sorted_rows(customer_rfm(spark, mart)) == sort_rows(
        (md5(name.encode()).hexdigest(), *expected[name]) for name in purchase_days
    )


def test_order_is_overdue_from_day_after_estimate_until_delivery(spark):
    orders = records(
        f"{ORDER_COLUMNS} order_estimated_delivery_date order_delivered_customer_date order_status",
        ("late", "c", "2018-01-01", "2018-01-02", "2018-01-04", "delivered"),
        (
            "same day",
            "c",
            "2018-01-02",
            "2018-01-09",
            "2018-01-02 18:00:00",
            "delivered",
        ),
        ("canceled", "c", "2018-01-02", "2018-01-02", None, "canceled"),
        ("open", "c", "2018-01-05", "2018-01-05", None, "shipped"),
    )
    expected_backlog = [(1, 1, 0), (2, 1, 0), (3, 1, 1), (4, 0, 0), (5, 1, 0)]
    assert collect_sorted_rows(
        order_backlog_daily(spark, make_mart(spark, raw_orders=orders))
    ) == [(date(2018, 1, day), *counts) for day, *counts in expected_backlog]


def test_seller_scorecard_computes_rates_per_item_and_reviews_per_order(spark):
    mart = make_mart(
        spark,
        raw_orders=records(
            "order_id customer_id "
            "order_delivered_carrier_date order_delivered_customer_date order_estimated_delivery_date",
            ("on the dot", "c", "2018-01-03", "2018-01-09", "2018-01-09"),
            (
                "a second late",
                "c",
                "2018-01-03 00:00:01",
                "2018-01-09 00:00:01",
                "2018-01-09",
            ),
            ("under way", "c", None, None, "2018-01-09"),
        ),
        raw_customers=people("c"),
        raw_order_items=records(
            f"{ITEM_COLUMNS} seller_id shipping_limit_date",
            *(
                ("on the dot", item_id, "10", "1", "s", "2018-01-03")
                for item_id in (1, 2, 3)
            ),
            ("a second late", 1, "5", "1", "s", "2018-01-03"),
            ("under way", 1, "0.50", "1", "s", "2018-01-03"),
        ),
        raw_order_reviews=records(
            "review_id order_id review_score",
            ("r1", "on the dot", 5),
            ("r2", "a second late", 2),
        ),
    )
    assert collect_sorted_rows(seller_scorecard(spark, mart)) == [
        ("s", 5, 3, Decimal("35.50"), 0.25, 0.25, 3.5)
    ]


def test_payments_are_grouped_by_utc_purchase_month(spark):
    mart = make_mart(
        spark,
        raw_orders=records(
            ORDER_COLUMNS,
            ("jan", "c", "2018-01-31 23:59:59"),
            ("feb", "c", "2018-01-31T21:00:00-03:00"),
        ),
        raw_order_payments=records(
            "order_id payment_type payment_installments payment_value",
            ("jan", "Credit Card", 1, "10"),
            ("jan", "credit_card", 4, "20"),
            ("jan", "voucher", 1, "10"),
            ("feb", "boleto", 1, "0"),
            ("unknown", "boleto", 1, "7"),
        ),
    )
    assert collect_sorted_rows(payment_mix(spark, mart)) == [
        (date(2018, 1, 1), "credit_card", 2, 1, 30, 2.5, 0.75),
        (date(2018, 1, 1), "voucher", 1, 1, 10, 1.0, 0.25),
        (date(2018, 2, 1), "boleto", 1, 1, 0, 1.0, None),
        (None, "boleto", 1, 1, 7, 1.0, 1.0),
    ]


def test_year_over_year_compares_same_weekday_364_days_earlier(spark):
    sales = {"2017-01-02": "40", "2018-01-01": "50", "2018-01-02": "70"}
    mart = make_mart(
        spark,
        raw_orders=records(ORDER_COLUMNS, *((day, "c", day) for day in sales)),
        raw_customers=people("c"),
        raw_order_items=records(
            ITEM_COLUMNS, *((day, 1, price, "3") for day, price in sales.items())
        ),
    )
    daily_rows = collect_sorted_rows(
        revenue_year_over_year(spark, mart).drop("customer_region")
    )
    assert len(daily_rows) == 366 and daily_rows[0] == (date(2017, 1, 2), 40, 0, None)
    assert daily_rows[-3:] == [
        (date(2017, 12, 31), 0, 0, None),
        (date(2018, 1, 1), 50, 40, 1.25),
        (date(2018, 1, 2), 70, 0, None),
    ]
