"""Tests for allocating payments to the cent, using exact fraction arithmetic as the reference."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from pyspark.sql.functions import array, inline

from ordermart.models.mart import Mart
from ordermart.models.payments import allocate_payments, payment_allocation
from ordermart.operators.apportion import UNITS_TYPE, apportion, multiply_divmod
from ordermart.session import create_local_df
from tests.support import make_mart, sort_rows, records, collect_sorted_rows, settings


def reference_allocation(mart: Mart) -> list[tuple]:
    orders = defaultdict(lambda: defaultdict(list))
    paid_cents = Counter()
    for item in mart["stg_order_items"].drop("shipping_limit_at").collect():
        orders[item.order_id][item.product_id, item.seller_id].append(
            int((item.price + item.freight_value) * 100)
        )
    for payment in mart["stg_order_payments"].collect():
        paid_cents[payment.order_id] += int(payment.payment_value * 100)
    allocations = [
        (order_id, None, None, 0, 0, cents)
        for order_id, cents in paid_cents.items()
        if order_id not in orders
    ]
    for order_id, costs_by_pair in orders.items():
        weight_fn = sum if any(map(any, costs_by_pair.values())) else len
        total_weight = sum(map(weight_fn, costs_by_pair.values()))
        shares = {
            pair: Fraction(paid_cents[order_id] * weight_fn(costs), total_weight)
            for pair, costs in costs_by_pair.items()
        }
        by_remainder = sorted(sort_rows(shares), key=lambda pair: -(shares[pair] % 1))
        rounded_up = by_remainder[
            : paid_cents[order_id] - sum(map(floor, shares.values()))
        ]
        for pair, costs in costs_by_pair.items():
            allocations.append(
                (
                    order_id,
                    *pair,
                    len(costs),
                    sum(costs),
                    floor(shares[pair]) + (pair in rounded_up),
                )
            )
    return sort_rows(
        (*row, Decimal(cost) / 100, Decimal(cents) / 100)
        for *row, cost, cents in allocations
    )


def test_multiply_divmod_is_exact_for_products_up_to_56_digits(spark):
    rng, max_value = random.Random(1), 10**28 - 1
    cases = [
        (max_value, max_value, max_value),
        (max_value, max_value - 1, max_value),
        (0, 0, 1),
        (2**63, 1, 2),
        (3, 2**62, 2**63),
    ]
    for _ in range(500):
        amount, total_weight = (
            rng.randrange(1, 10 ** rng.randint(1, 28)) for _ in range(2)
        )
        cases.append((amount, rng.randint(0, total_weight), total_weight))
    cases_df = create_local_df(
        spark,
        [map(Decimal, case) for case in cases],
        f"a {UNITS_TYPE}, w {UNITS_TYPE}, t {UNITS_TYPE}",
    )
    result_df = cases_df.select("*", inline(array(multiply_divmod("a", "w", "t"))))
    assert collect_sorted_rows(result_df) == sort_rows(
        (a, w, t, *divmod(a * w, t)) for a, w, t in cases
    )


@pytest.mark.parametrize(
    "partitions", ["1", "60"], ids=["no hot order", "many hot orders"]
)
def test_ties_nulls_zero_costs_and_large_amounts_match_reference(spark, partitions):
    rng = random.Random(2)
    ids = ["a", "B", "b", "￮", "\U0001f600", "", None]
    items = []
    payments = [("unsold", 1, "7.77"), ("unsold", 1, "7.77")]
    for i in range(70):
        prices = rng.choice(
            [["0"], ["1"], ["0", "0.01", "3.33"], ["9999999999999999.99", "0.07"]]
        )
        num_items = rng.choice([0, 1, 2, 3, 7, 30])
        items += [
            (f"o{i}", 1, *rng.choices(ids, k=2), *rng.choices(prices, k=2))
            for _ in range(num_items)
        ]
        values = rng.choices(
            ["0", "0.01", "0.05", "100", "9999999999999999.98"], k=rng.randrange(4)
        )
        payments += [(f"o{i}", 1, value) for value in values]
    mart = make_mart(
        spark,
        raw_order_items=records(
            "order_id order_item_id product_id seller_id price freight_value", *items
        ),
        raw_order_payments=records(
            "order_id payment_installments payment_value", *payments
        ),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert collect_sorted_rows(
            allocate_payments(mart["stg_order_items"], mart["stg_order_payments"])
        ) == reference_allocation(mart)


def test_stored_allocation_matches_reference_on_edge_case_data(
    spark, as_if_large, awkward, tmp_path
):
    payment_allocation(spark, awkward, str(tmp_path))
    stored_df = spark.table("gold.payment_allocation")
    money_type = "decimal(28,2)"
    assert stored_df.dtypes[3:] == [
        ("items", "bigint"),
        ("item_cost", money_type),
        ("allocated_paid", money_type),
    ]
    assert collect_sorted_rows(stored_df) == reference_allocation(
        Mart.over(spark, awkward)
    )


def test_apportion_splits_evenly_without_weights_and_matches_null_keys(spark):
    weights_df = create_local_df(
        spark,
        [(None, "x", None), (None, "y", 0), (None, None, 0)],
        "k string, name string, w long",
    )
    amounts_df = create_local_df(spark, [(None, 5)], "k string, amount long")
    assert collect_sorted_rows(
        apportion(weights_df, amounts_df, "k", ["w"], ["name"]), "name", "share"
    ) == [("x", 2), ("y", 2), (None, 1)]
