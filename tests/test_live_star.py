"""Tests that the published star schema matches a full rebuild after every batch, regardless of arrival order or failures."""

import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordermart.definitions import get_definition_sql
from ordermart.incremental.star import SOURCE_TABLES, IncrementalStarSchema
from ordermart.reports.sales import sales_and_payments
from ordermart.sources.schemas import BRONZE_SCHEMAS
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.star import stream_star, withdraw_streamed_drops
from tests.support import (
    assert_matches_sql,
    make_duckdb_database,
    make_failing_write_hook,
    delete_last_commit,
    collect_sorted_rows,
    write_files,
)


def test_star_matches_full_rebuild_after_each_batch_and_recovers_from_crash(
    spark, awkward, tmp_path
):
    source_tables = {
        name: pq.read_table(f"{awkward}/{name}.parquet")
        for name in sorted(set().union(*SOURCE_TABLES.values()))
    }
    rng = random.Random(3)
    row_batch_ids = {
        name: rng.choices(range(3), k=len(table))
        for name, table in source_tables.items()
    }

    def select_batches(*batch_ids: int) -> dict[str, pa.Table]:
        return {
            name: table.filter(
                [batch_id in batch_ids for batch_id in row_batch_ids[name]]
            )
            for name, table in source_tables.items()
        }

    def apply_batch(batch_id: int, *failing_tables: str) -> None:
        batch_dfs = {
            name: spark.createDataFrame(table, BRONZE_SCHEMAS[name])
            for name, table in select_batches(batch_id).items()
        }
        IncrementalStarSchema(
            Warehouse.at(spark, str(tmp_path), make_failing_write_hook(*failing_tables))
        ).apply(batch_id, batch_dfs)

    def assert_published(*batch_ids: int) -> None:
        for model in SOURCE_TABLES:
            assert_matches_sql(
                spark.table(f"gold.{model}"),
                make_duckdb_database(select_batches(*batch_ids)),
                get_definition_sql(model),
            )

    apply_batch(2)
    with pytest.raises(OSError, match="made-up"):
        apply_batch(0, "fct_order")
    # A restart publishes before replaying the failed batch, whose dimensions are written but whose fact rows are not.
    IncrementalStarSchema(Warehouse.at(spark, str(tmp_path))).publish()
    assert_published(2)
    apply_batch(0)
    apply_batch(2)
    assert_published(2, 0)
    apply_batch(1)
    assert_published(0, 1, 2)
    report_df = sales_and_payments(
        spark, IncrementalStarSchema(Warehouse.at(spark, str(tmp_path))).mart()
    )
    assert_matches_sql(
        report_df,
        make_duckdb_database(source_tables),
        get_definition_sql("sales_and_payments"),
    )


def test_late_arriving_rows_are_joined_and_only_affected_keys_are_written(
    spark, tmp_path
):
    exports = tmp_path / "exports"
    target = tmp_path / "target"

    def run_stream(files: dict[str, str]) -> list[tuple]:
        report_df = stream_star(spark, write_files(exports, files), str(target))
        return collect_sorted_rows(
            report_df,
            "month_start_date",
            "customer_region",
            "category",
            "items",
            "orders",
            "revenue",
            "paid",
        )

    # Synthetic exports. The customer row for order o1 arrives late, and drop 3's payments exceed the bad-record limit.
    items_csv = "order_id,order_item_id,product_id,price,freight_value\no1,1,p1,10,0\no1,2,p1,10,0\no2,1,p2,5,0\n"
    initial_files = {
        "1/order_items.csv": items_csv,
        "1/orders.csv": "order_id,customer_id,order_purchase_timestamp\no1,c1,2018-01-05\no2,c2,2018-02-05\n",
        "1/customers.csv": "customer_id,customer_unique_id,customer_state\nc2,rui,RS\n",
        "1/products.csv": "product_id,product_category_name\np1,livros\np2,artes\n",
    }
    late_files = {
        "2/customers.csv": "customer_id,customer_unique_id,customer_state\nc1,ana,BA\n",
        "2/order_payments.csv": "order_id,payment_installments,payment_value\no1,1,20\n",
        "2/product_category.csv": "pt,en\nlivros,books\n",
        "3/order_payments.csv": "order_id,payment_installments,payment_value\no2,1,5\no2,x,1\no2,1,x\n",
    }
    february_row = (date(2018, 2, 1), "South", "artes", 1, 1, 5, 0)
    assert run_stream(initial_files) == [february_row]
    delete_last_commit(target)
    assert run_stream(late_files) == [
        (date(2018, 1, 1), "Northeast", "books", 2, 1, 20, 20),
        february_row,
    ]
    tables = IncrementalStarSchema(Warehouse.at(spark, str(target))).tables
    written_keys = {
        name: collect_sorted_rows(table.keys_of(1)) for name, table in tables.items()
    }
    assert written_keys == {
        "dim_customers": [("ana",)],
        "dim_products": [("p1",)],
        "fct_order": [("o1",)],
    }
    join_sql = "gold.fct_order JOIN gold.dim_customers USING (customer_pk)"
    assert (
        spark.sql(
            f"SELECT * FROM {join_sql} JOIN gold.dim_date ON date_day = order_purchase_date"
        ).count()
        == 3
    )


def test_retracting_and_reapplying_rows_matches_full_rebuild(spark, awkward, tmp_path):
    source_tables = {
        name: pq.read_table(f"{awkward}/{name}.parquet")
        for name in sorted(set().union(*SOURCE_TABLES.values()))
    }
    rng = random.Random(5)
    star = IncrementalStarSchema(Warehouse.at(spark, str(tmp_path)))
    retract_masks = {
        name: [rng.random() < 0.3 for _ in range(len(table))]
        for name, table in source_tables.items()
    }
    retracted_dfs = {
        name: spark.createDataFrame(
            table.filter(retract_masks[name]), BRONZE_SCHEMAS[name]
        )
        for name, table in source_tables.items()
    }
    remaining_tables = {
        name: table.filter([not is_retracted for is_retracted in retract_masks[name]])
        for name, table in source_tables.items()
    }

    star.apply(
        "all",
        {
            name: spark.createDataFrame(table, BRONZE_SCHEMAS[name])
            for name, table in source_tables.items()
        },
    )
    for operation, batch_id, expected in [
        (star.retract, "gone", remaining_tables),
        (star.apply, "back", source_tables),
    ]:
        operation(batch_id, retracted_dfs)
        operation(batch_id, retracted_dfs)
        for model in SOURCE_TABLES:
            assert_matches_sql(
                spark.table(f"gold.{model}"),
                make_duckdb_database(expected),
                get_definition_sql(model),
            )


def test_interrupted_withdrawal_completes_on_retry_and_stream_resumes(spark, tmp_path):
    exports = tmp_path / "exports"
    target = str(tmp_path / "target")
    items_header = "order_id,order_item_id,product_id,price,freight_value\n"
    orders_header = "order_id,customer_id\n"
    customers_header = "customer_id,customer_unique_id,customer_state\n"
    # Synthetic exports. Drop 1 has one of o2's two duplicate items, ana's first address, and rui's only customer row.
    files = {
        "1/order_items.csv": f"{items_header}o1,1,p,10,0\no2,1,p,5,0\n",
        "1/orders.csv": f"{orders_header}o1,c1\n",
        "1/customers.csv": f"{customers_header}c1,ana,BA\nc3,rui,RS\n",
        "2/order_items.csv": f"{items_header}o2,1,p,5,0\no3,1,p,7,0\no4,1,p,9,0\n",
        "2/orders.csv": f"{orders_header}o2,c2\no3,c3\no4,c4\n",
        "2/customers.csv": f"{customers_header}c2,ana,SP\nc4,eva,AM\n",
    }

    def read_published() -> tuple[list[str], list[tuple]]:
        customers = collect_sorted_rows(
            spark.table("gold.dim_customers"),
            "customer_unique_id",
            "customer_state",
            "total_orders",
        )
        return [
            order_id
            for (order_id,) in collect_sorted_rows(
                spark.table("gold.fct_order"), "order_id"
            )
        ], customers

    with pytest.raises(FileNotFoundError):
        withdraw_streamed_drops(spark, target, [1])
    stream_star(spark, write_files(exports, files), target)
    with pytest.raises(OSError, match="made-up"):
        withdraw_streamed_drops(
            spark, target, [1, 99], make_failing_write_hook("fct_order")
        )
    assert read_published() == (
        ["o1", "o2", "o2", "o3", "o4"],
        [("ana", "BA", 2), ("eva", "AM", 1), ("rui", "RS", 1)],
    )

    star = IncrementalStarSchema(Warehouse.at(spark, target))
    (interrupted_batch_id,) = star.unfinished()
    withdraw_streamed_drops(spark, target, [1])
    assert star.finished.last_batch_id() == interrupted_batch_id
    assert read_published() == (["o2", "o4"], [("ana", "SP", 1), ("eva", "AM", 1)])
    assert collect_sorted_rows(
        star.tables["fct_order"].keys_of(interrupted_batch_id)
    ) == [("o1",), ("o2",), ("o3",)]

    stream_star(
        spark,
        write_files(exports, {"3/customers.csv": f"{customers_header}c3,rui,PR\n"}),
        target,
    )
    assert read_published() == (
        ["o2", "o3", "o4"],
        [("ana", "SP", 1), ("eva", "AM", 1), ("rui", "PR", 1)],
    )
    assert collect_sorted_rows(spark.table("bronze.raw_orders"), "order_id") == [
        ("o2",),
        ("o3",),
        ("o4",),
    ]


def test_stream_without_files_publishes_empty_star(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    assert stream_star(
        spark, str(tmp_path / "exports"), str(tmp_path / "target")
    ).isEmpty()
    assert (
        spark.table("gold.fct_order").isEmpty()
        and len(spark.table("gold.dim_customers").columns) == 7
    )
