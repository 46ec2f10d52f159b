"""Test full warehouse replacement and drop withdrawal using synthetic exports."""

from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, raise_error

from ordermart import storage
from ordermart.cli import main
from ordermart.models.mart import GOLD_MODELS, Mart, get_layer
from ordermart.models.silver import SILVER_MODELS
from ordermart.plans.build import build_warehouse, build_inventory
from ordermart.plans.elt import run_elt
from ordermart.plans.replace import import_bronze, prepare_exports, replace_warehouse
from ordermart.plans.withdraw import withdraw_drops
from ordermart.sources import swaps
from ordermart.sources.schemas import BRONZE_SCHEMAS
from ordermart.sources.warehouse import TableWrite, Warehouse
from tests.support import make_failing_write_hook, collect_sorted_rows, write_files

ITEM_HEADER = "order_id,order_item_id,product_id,seller_id,price,freight_value\n"
CUSTOMER_HEADER = "customer_id,customer_unique_id,customer_state\n"
DROPS = {
    "1/orders.csv": "order_id,customer_id\ntwice,c2\nheader_goes,c2\n",
    "1/order_payments.csv": "order_id,payment_installments,payment_value\npayment_goes,1,4\n",
    "1/customers.csv": CUSTOMER_HEADER + "c1,ana,BA\nc9,eva,SP\n",
    "1/product_category.csv": "pt,en\nlivros,books\n",
    "2/orders.csv": "order_id,customer_id\ntwice,c2\ncustomer_goes,c9\npayment_goes,c3\nuntouched,c3\n",
    "2/order_items.csv": ITEM_HEADER
    + "".join(
        f"{order},1,p1,s,1,0\n"
        for order in "twice header_goes customer_goes payment_goes untouched".split()
    ),
    "2/customers.csv": CUSTOMER_HEADER + "c2,ana,RS\nc3,rui,SP\n",
    "2/products.csv": "product_id,product_category_name\np1,livros\np2,artes\n",
}


def published(spark) -> list[tuple]:
    return collect_sorted_rows(
        build_inventory(
            Mart.published(spark), [*BRONZE_SCHEMAS, *SILVER_MODELS, *GOLD_MODELS]
        ),
        "model",
        "row_count",
        "column_count",
    )


def test_failed_write_leaves_all_tables_unchanged_and_retry_replaces_them(
    spark, awkward, tmp_path
):
    exports = write_files(tmp_path / "exports", DROPS)
    target = str(tmp_path / "warehouse")
    import_bronze(spark, awkward, target)
    build_warehouse(spark, f"{target}/bronze", target)
    original_inventory = published(spark)

    def assert_orders_paid(table, df):
        if table != "fct_order":
            return df
        return df.filter(
            assert_true(
                col("total_order_payment_value") > 0, "an unpaid order"
            ).isNull()
        )

    with pytest.raises(Exception, match="an unpaid order"):
        replace_warehouse(spark, exports, target, while_writing=assert_orders_paid)
    assert published(spark) == original_inventory

    assert main(["replace", exports, "--target", target]) == 0
    counts = {name: count for name, count, _ in published(spark)}
    assert [counts[name] for name in (*BRONZE_SCHEMAS, *GOLD_MODELS)] == [
        6,
        5,
        1,
        0,
        4,
        0,
        2,
        0,
        1,
        3,
        2,
        4017,
        6,
    ]
    assert (counts["stg_orders"], counts["stg_geolocation"]) == (6, 0)


def test_retry_from_prepared_exports_does_not_reread_source_files(spark, tmp_path):
    edge_case_files = {
        "3/orders.csv": "order_id,customer_id\n,c1\nno_customer\n,c1\n",
        "3/order_payments.csv": "",
        "3/sellers.csv": "seller_id\ns,too many\nt,too many\nu\n",
    }
    exports = write_files(tmp_path / "exports", DROPS | edge_case_files)
    target = str(tmp_path / "warehouse")
    table_names = [
        *(f"{get_layer(name)}.{name}" for name in (*BRONZE_SCHEMAS, *GOLD_MODELS)),
        "bronze.load_report",
    ]
    replace_warehouse(spark, exports, str(tmp_path / "at_once"))
    expected = [collect_sorted_rows(spark.table(name)) for name in table_names]

    def fail_write(table, df):
        return df.filter(raise_error("made-up failure").isNull())

    with prepare_exports(spark, exports) as prepared:
        write_files(Path(exports), dict.fromkeys(DROPS | edge_case_files, ""))
        with pytest.raises(Exception, match="made-up failure"):
            replace_warehouse(spark, prepared, target, while_writing=fail_write)
        replace_warehouse(spark, prepared, target)
        scratch_files = prepared.tables[0].rows.inputFiles()
    assert [collect_sorted_rows(spark.table(name)) for name in table_names] == expected
    assert all(
        target in path
        for name in table_names
        for path in spark.table(name).inputFiles()
    )
    assert [
        spark.table(f"bronze.{name}").count() for name in ("raw_orders", "raw_sellers")
    ] == [9, 0]
    assert scratch_files and not any(
        storage.exists(spark, path) for path in scratch_files
    )


def test_partially_failed_swap_is_rolled_back(spark, tmp_path, monkeypatch):
    warehouse = Warehouse.at(spark, str(tmp_path))
    original_move = storage.move

    def publish(row_count: int) -> None:
        warehouse.publish_tables(
            [
                TableWrite(spark.range(row_count), name, "swapped")
                for name in ("first", "second")
            ]
        )

    def fail_on_second_table(spark, path: str, destination: str) -> None:
        if "_draft" in path and destination.endswith("/second"):
            raise OSError("made-up failure")
        original_move(spark, path, destination)

    publish(1)
    monkeypatch.setattr(swaps, "move", fail_on_second_table)
    with pytest.raises(OSError, match="made-up"):
        publish(2)
    assert {
        folder.name: spark.read.parquet(str(folder)).count()
        for folder in tmp_path.glob("swapped/*")
    } == {
        "first": 1,
        "second": 1,
    }


def test_drop_withdrawal_cascades_to_downstream_tables(spark, tmp_path):
    target = str(tmp_path / "warehouse")
    assert not run_elt(spark, write_files(tmp_path / "exports", DROPS), target).passed
    summary = collect_sorted_rows(withdraw_drops(spark, target, [1, 77]).drop("layer"))
    assert [row for row in summary if any(row[3:])] == [
        ("dim_customers", 3, 2, 2, 1),
        ("dim_products", 2, 2, 1, 1),
        ("fct_order", 6, 3, 4, 1),
        ("raw_customers", 4, 2, 2, 0),
        ("raw_order_payments", 1, 0, 1, 0),
        ("raw_orders", 6, 4, 2, 0),
        ("raw_product_category", 1, 0, 1, 0),
    ]
    rebuilt_mart = Mart.published(spark, layers=("bronze", "silver"))
    for name in ("dim_customers", "dim_products", "fct_order"):
        assert collect_sorted_rows(spark.table(f"gold.{name}")) == collect_sorted_rows(
            rebuilt_mart[name]
        )
    assert spark.table("quality.quality_report").filter("passed").count() == 39
    assert len(list(Path(target).glob("withdrawn/*/*/drop_id=1"))) == 4

    # Fail between the gold and bronze writes, then retry with the already withdrawn drop included.
    with pytest.raises(OSError, match="made-up"):
        withdraw_drops(spark, target, [2], make_failing_write_hook("raw_customers"))
    assert main(["withdraw", "1", "2", "--target", target]) == 0
    assert {name for name, count, _ in published(spark) if count} == {"dim_date"}
    assert collect_sorted_rows(spark.table("bronze.withdrawn_drops")) == [
        (1,),
        (2,),
        (77,),
    ]


def test_withdrawal_raises_if_target_was_never_built(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="has not been built"):
        withdraw_drops(spark, str(tmp_path), [1])
