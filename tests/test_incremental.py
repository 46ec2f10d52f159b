"""Check that incremental models match a full rebuild, regardless of how batches are split or ordered."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, pmod, row_number

from ordermart.incremental.customers import CurrentCustomers
from ordermart.incremental.orders import CurrentFact, CurrentOrders
from ordermart.models.mart import Mart
from ordermart.reports.star import aggregate_facts
from ordermart.sources.batches import KeyedTable
from ordermart.sources.warehouse import Warehouse
from tests.support import at, bronze, make_mart, records, collect_sorted_rows

UPDATE_COLUMNS = (
    "update_id exported_at order_id customer_id order_status order_purchase_timestamp"
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path))


def split_into_thirds(df):
    return [
        df.filter(pmod(F.hash(*df.columns), lit(3)) == bucket) for bucket in range(3)
    ]


def crash(*_, **__):
    raise OSError("made-up failure")


def test_upsert_keeps_latest_update_regardless_of_arrival_order(spark, warehouse):
    initial_orders = records(
        "order_id customer_id order_status",
        *[("o1", "c", "old"), ("o2", "c", "old")] * 2
    )
    orders = CurrentOrders(warehouse)
    orders.start(make_mart(spark, raw_orders=initial_orders)["stg_orders"])
    batches = [
        [
            (5, at("2018-01-02"), " o1", "c", None, None),
            (6, at("2018-01-02"), "o3", "c", "first", None),
        ],
        [
            (9, at("2018-01-01"), "o1", "c", "late", None),
            (7, at("2018-01-02"), "o3", "c", "tied", None),
        ],
        [
            (8, at("2018-01-09"), "o2", None, "no customer", None),
            (6, at("2018-01-02"), "o3", "c", "first", None),
        ],
    ]
    for batch_id, rows in enumerate(batches):
        orders.apply(
            batch_id, bronze(spark, "raw_order_updates", records(UPDATE_COLUMNS, *rows))
        )
    assert collect_sorted_rows(
        orders.read(), "order_id", "order_status", "update_id"
    ) == [
        ("o1", None, 5),
        ("o2", "OLD", None),
        ("o2", "OLD", None),
        ("o3", "TIED", 7),
    ]
    assert collect_sorted_rows(orders.table.keys_of(1)) == [("o3",)]


def test_fact_applies_inserts_updates_and_deletes_after_crash(
    spark, warehouse, monkeypatch
):
    mart = make_mart(
        spark,
        raw_orders=records(
            "order_id customer_id", ("moves", "c"), ("vanishes", "c"), ("stays", "c")
        ),
        raw_customers=records("customer_id customer_unique_id", ("c", "u")),
        raw_order_items=[
            {
                "order_id": order_id,
                "order_item_id": 1,
                "price": "1",
                "freight_value": "1",
            }
            for order_id in ("moves", "vanishes", "stays", "appears")
        ],
    )
    exported_at = at("2018-05-05")
    updates = [
        (1, exported_at, "moves", "c", "a", "2018-03-03"),
        (2, exported_at, "vanishes", "?", "a", None),
        (3, exported_at, "appears", "c", "a", None),
    ]
    first_batch_df = bronze(
        spark, "raw_order_updates", records(UPDATE_COLUMNS, *updates)
    )
    second_batch_df = bronze(
        spark,
        "raw_order_updates",
        records(UPDATE_COLUMNS, (4, exported_at, "appears", "c", "b", None)),
    )
    fact = CurrentFact(warehouse, mart)
    fact.start()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("ordermart.incremental.orders.facts_of", crash)
        fact.apply("first", first_batch_df)
    fact.apply("second", second_batch_df)
    CurrentFact(warehouse, mart).apply("first", first_batch_df)
    assert collect_sorted_rows(
        fact.read(), "order_id", "order_status", "order_purchase_date"
    ) == [
        ("appears", "B", None),
        ("moves", "A", at("2018-03-03").date()),
        ("stays", None, None),
    ]
    status_counts_df = aggregate_facts(
        mart.using(fct_order=fact.read()), ["order_status"], {"lines": count("*")}
    )
    assert collect_sorted_rows(status_counts_df) == [("A", 1), ("B", 1), (None, 1)]


def test_fact_matches_full_rebuild_from_latest_order_headers(spark, warehouse, awkward):
    mart = Mart.over(spark, awkward)
    fact = CurrentFact(warehouse, mart)
    batches = split_into_thirds(mart["raw_order_updates"])
    fact.start()
    for batch_id in (2, 0, 2, 1):
        fact.apply(batch_id, batches[batch_id])

    latest_first_window = Window.partitionBy("order_id").orderBy(
        desc("exported_at"), desc("update_id")
    )
    latest_df = (
        mart["stg_order_updates"]
        .withColumn("n", row_number().over(latest_first_window))
        .filter("n = 1")
    )
    headers_df = (
        mart["stg_orders"]
        .join(latest_df, "order_id", "left_anti")
        .unionByName(latest_df.select(mart["stg_orders"].columns))
    )
    other_tables = {
        name: mart[name]
        for name in ("stg_order_items", "stg_customers", "stg_order_payments")
    }
    assert collect_sorted_rows(
        fact.orders.read().drop("update_id")
    ) == collect_sorted_rows(headers_df)
    assert collect_sorted_rows(fact.read()) == collect_sorted_rows(
        Mart.of(spark, {"stg_orders": headers_df, **other_tables})["fct_order"]
    )


def test_customer_dimension_matches_full_rebuild_after_crash(
    spark, warehouse, awkward, monkeypatch
):
    mart = Mart.over(spark, awkward)
    dimension = CurrentCustomers(warehouse)
    batches = list(
        zip(
            split_into_thirds(mart["raw_customers"]),
            split_into_thirds(mart["raw_orders"]),
        )
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "replace", crash)
        dimension.apply(0, *batches[0])
    for batch_id in (1, 0, 1, 2):
        dimension.apply(batch_id, *batches[batch_id])
    assert collect_sorted_rows(dimension.read()) == collect_sorted_rows(
        mart["dim_customers"]
    )


def test_handles_late_arriving_customer_and_writes_only_affected_customers(
    spark, warehouse
):
    dimension = CurrentCustomers(warehouse)

    def apply_batch(batch_id, customers, order_customer_ids):
        dimension.apply(
            batch_id,
            bronze(
                spark,
                "raw_customers",
                records("customer_id customer_unique_id customer_state", *customers),
            ),
            bronze(
                spark,
                "raw_orders",
                [
                    {"order_id": "o", "customer_id": customer_id}
                    for customer_id in order_customer_ids
                ],
            ),
        )

    apply_batch(0, [("c5", "ana", "SP"), ("c6", "rui", "RS")], ["c1", "c1"])
    apply_batch(1, [("c1", "ana", "BA")], ["c5"])
    assert collect_sorted_rows(
        dimension.read().drop("customer_pk", "customer_city")
    ) == [
        ("ana", "BA", "Northeast", "Regular", 3),
        ("rui", "RS", "South", "New", 0),
    ]
    assert collect_sorted_rows(dimension.people.keys_of(1)) == [("ana",)]
