"""Tests for loading synthetic exports into bronze, then building the star schema and running its quality checks."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermart.cli import main
from ordermart.models.mart import GOLD_MODELS, Mart
from ordermart.plans.build import build_warehouse
from ordermart.plans.elt import run_elt
from ordermart.sources.exports import MANIFEST
from ordermart.sources.loader import (
    all_loaded,
    ingest_bronze,
    reload_bronze,
    validate_exports,
)
from ordermart.sources.schemas import BRONZE_SCHEMAS
from tests.support import write_landing_file, collect_sorted_rows, write_files

ORDERS, ITEMS, PAYMENTS = MANIFEST[:3]
THREE_TABLES = (ORDERS, ITEMS, PAYMENTS)
ITEM_HEADER = "order_id,order_item_id,product_id,seller_id,price,freight_value\n"

DROPS = {
    "1/orders.csv": "order_id,customer_id,order_purchase_timestamp\no1,c1,2018-01-01\no2,c2\n",
    "1/order_items.csv": ITEM_HEADER
    + "o1,1,p1,s1,10.00,1.00\no3,1,p1,s1,30.00,3.00\no1,zz,p1,s1,1,1\n",
    "1/customers.csv": "customer_id,customer_unique_id\nc1,u1\nc3,u1\n",
    "1/product_category.csv": "\ufeffcategoria,category\nlivros,books\n",
    "1/notes.txt": "not an export\n",
    "2/orders.csv": "customer_id,order_id\nc3,o3\n",
    "2/order_items.csv": ITEM_HEADER
    + "o3,2,p1,s1,1,1\no3,3,p1,s1,1,1,extra\no3,4,p1,s1,free,1\n",
    "2/order_payments.csv": "order_id\no3\n",
    "10/order_payments.csv": "order_id\n",
}


@pytest.fixture
def exports(tmp_path):
    return write_files(tmp_path / "exports", DROPS)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")


def test_drops_load_in_manifest_order_and_independently(spark, exports, target):
    report_df = ingest_bronze(spark, exports, target, THREE_TABLES)
    assert collect_sorted_rows(report_df) == [
        (1, "raw_order_items", "loaded", 2, 1),
        (1, "raw_order_payments", "skipped", None, None),
        (1, "raw_orders", "loaded", 2, 0),
        (2, "raw_order_items", "failed", None, 2),
        (2, "raw_order_payments", "not_run", None, None),
        (2, "raw_orders", "loaded", 1, 0),
        (10, "raw_order_items", "skipped", None, None),
        (10, "raw_order_payments", "loaded", 0, 0),
        (10, "raw_orders", "skipped", None, None),
    ]
    assert not all_loaded(report_df)
    assert collect_sorted_rows(
        spark.table("bronze.raw_orders"), "drop_id", "order_id"
    ) == [(1, "o1"), (1, "o2"), (2, "o3")]
    assert collect_sorted_rows(
        spark.table("bronze.raw_order_items"), "drop_id", "order_id"
    ) == [(1, "o1"), (1, "o3")]
    assert spark.table("bronze.raw_order_payments").isEmpty()


def test_ingest_overwrites_only_successfully_loaded_partitions(spark, tmp_path, target):
    old_files = {
        f"{drop_id}/orders.csv": f"order_id\nold {drop_id}\n" for drop_id in range(1, 7)
    }
    new_files = {
        "1/orders.csv": "order_id\nnew\n",
        "2/orders.csv": "order_id\n",
        "3/orders.csv": "",
        "4/orders.csv": "order_id\nnew\na,b\nc,d\n",
        "5/notes.txt": "no orders today\n",
    }
    ingest_bronze(spark, write_files(tmp_path / "first", old_files), target, [ORDERS])
    for _ in range(2):
        ingest_bronze(
            spark, write_files(tmp_path / "second", new_files), target, [ORDERS]
        )
        assert collect_sorted_rows(spark.table("bronze.raw_orders"), "order_id") == [
            ("new",),
            ("old 4",),
            ("old 5",),
            ("old 6",),
        ]


def test_flat_folder_with_custom_file_names_loads_as_single_drop(
    spark, tmp_path, target
):
    folder = write_files(tmp_path / "data", {"shop orders.csv": "order_id\no1\n"})
    report_df = ingest_bronze(
        spark, folder, target, [replace(ORDERS, file_name="shop orders.csv")]
    )
    assert collect_sorted_rows(report_df) == [(0, "raw_orders", "loaded", 1, 0)]


def test_empty_export_folder_loads_nothing_and_missing_folder_raises(
    spark, tmp_path, target
):
    (tmp_path / "none").mkdir()
    assert ingest_bronze(spark, str(tmp_path / "none"), target, [ORDERS]).isEmpty()
    assert spark.table("bronze.raw_orders").isEmpty()
    with pytest.raises(FileNotFoundError):
        ingest_bronze(spark, str(tmp_path / "typo"), target)


def test_extreme_price_exponents_do_not_fail_load(spark, tmp_path, target):
    folder = write_files(
        tmp_path / "data", {"order_items.csv": "price\n1e-999999999\n0e50\n125e-2\n"}
    )
    assert collect_sorted_rows(ingest_bronze(spark, folder, target, [ITEMS])) == [
        (0, "raw_order_items", "loaded", 2, 1)
    ]
    assert collect_sorted_rows(spark.table("bronze.raw_order_items"), "price") == [
        (0,),
        (1.25,),
    ]


def test_full_reload_overwrites_entire_tables(spark, tmp_path, exports, target):
    manifest = [*THREE_TABLES, MANIFEST[3]]
    assert collect_sorted_rows(reload_bronze(spark, exports, target, manifest)) == [
        ("raw_order_items", 1, 2, True),
        ("raw_order_payments", 10, 0, False),
        ("raw_order_reviews", None, None, True),
        ("raw_orders", 2, 1, True),
    ]
    later_exports = write_files(
        tmp_path / "later", {"11/orders.csv": "order_id\na\nb\nb\n"}
    )
    report_rows = collect_sorted_rows(
        reload_bronze(spark, later_exports, target, manifest)
    )
    assert ("raw_orders", 11, 3, False) in report_rows and (
        "raw_order_items",
        1,
        2,
        True,
    ) in report_rows


def test_validation_reports_counts_per_file_and_quarantines_bad_records(
    spark, exports, target
):
    assert collect_sorted_rows(
        validate_exports(spark, exports, target, THREE_TABLES)
    ) == [
        (1, "order_items.csv", 3, 0, 0, 1, True),
        (1, "orders.csv", 2, 1, 0, 0, True),
        (2, "order_items.csv", 3, 0, 1, 1, False),
        (2, "order_payments.csv", 1, 0, 0, 0, True),
        (2, "orders.csv", 1, 0, 0, 0, True),
        (10, "order_payments.csv", 0, 0, 0, 0, True),
    ]
    assert collect_sorted_rows(spark.table("quarantine.bad_records")) == [
        (1, "order_items.csv", 4, "bad_value", "o1,zz,p1,s1,1,1"),
        (2, "order_items.csv", 3, "extra_field", "o3,3,p1,s1,1,1,extra"),
        (2, "order_items.csv", 4, "bad_value", "o3,4,p1,s1,free,1"),
    ]


class SimulatedFailure(RuntimeError):
    pass


def test_elt_recovers_after_two_failed_runs(spark, exports, target):
    for failing_tables in (
        set(BRONZE_SCHEMAS) - {"raw_orders", "raw_order_items"},
        {"fct_order"},
    ):

        def fail_before_write(table, failing_tables=failing_tables):
            if table in failing_tables:
                raise SimulatedFailure(table)

        with pytest.raises(SimulatedFailure):
            run_elt(spark, exports, target, before_write=fail_before_write)
        assert not Path(target, "gold", "fct_order").exists()
    assert Path(target, "gold", "dim_customers", "_SUCCESS").exists()

    run = run_elt(spark, exports, target)
    assert collect_sorted_rows(
        run.mart["fct_order"], "order_id", "total_item_cost"
    ) == [("o1", 11), ("o3", 33)]
    assert collect_sorted_rows(run.mart["stg_product_category"]) == [
        ("livros", "books")
    ]
    assert [run.mart[name].count() for name in BRONZE_SCHEMAS] == [
        3,
        2,
        0,
        0,
        2,
        0,
        0,
        0,
        1,
    ]
    assert [run.mart[name].count() for name in GOLD_MODELS] == [1, 0, 4017, 2]
    assert run.passed and spark.table("quality.quality_report").count() == 39
    assert [run.rows_written[name] for name in (*BRONZE_SCHEMAS, *GOLD_MODELS)] == [
        3,
        2,
        0,
        0,
        2,
        0,
        0,
        0,
        1,
        1,
        0,
        4017,
        2,
    ]

    stored_mart = Mart.over(spark, f"{target}/bronze", f"{target}/gold")
    assert all(
        "/gold/fct_order/" in path for path in stored_mart["fct_order"].inputFiles()
    )


def test_cli_runs_individual_pipeline_steps(spark, tmp_path, target, capsys):
    files = {
        "heads.csv": "order_id,customer_id\no1,c1\no1,c1\n",
        "customers.csv": DROPS["1/customers.csv"],
    }
    exports = write_files(tmp_path / "data", files)
    assert (
        main(["ingest", exports, "--target", target, "--file", "raw_orders=heads.csv"])
        == 0
    )
    assert main(["build", "--target", target]) == 0
    assert main(["test", "--target", target]) == 1
    assert (
        main(
            [
                "job",
                "repeated_keys",
                "--target",
                target,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("stg_orders", "order_id", "o1", 2)
    ]
    assert main(["job", "publish_dim_customers", "--target", target]) == 0
    assert main(["jobs"]) == 0
    assert "star_query" in capsys.readouterr().out


def test_cli_validates_and_reloads_exports(spark, exports, target):
    assert main(["vet", exports, "--target", target]) == 1
    assert not Path(target, "bronze").exists()
    assert main(["reload", exports, "--target", target, "--max-bad-records", "2"]) == 0
    assert collect_sorted_rows(
        spark.table("bronze.raw_order_items"), "drop_id", "order_item_id"
    ) == [(2, 2)]


def test_cli_streams_from_landing_folder(spark, tmp_path, awkward, target, capsys):
    write_landing_file(
        tmp_path / "lines", pq.read_table(f"{awkward}/raw_order_items.parquet")
    )
    args = [str(tmp_path / "lines"), "--target", target, "--bronze", awkward]
    assert main(["stream", "stream_fct_order", *args]) == 0
    streamed_df = spark.read.parquet(f"{target}/gold/streamed_fct_order").drop(
        "batch_id"
    )
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        Mart.over(spark, awkward)["fct_order"]
    )
    with pytest.raises(SystemExit):
        main(["stream", "stream_order_settlement", *args])
    assert "follows lines_folder and payments_folder" in capsys.readouterr().err


def test_build_fails_on_missing_bronze_table(spark, tmp_path, target):
    with pytest.raises(FileNotFoundError, match="raw_orders"):
        build_warehouse(spark, str(tmp_path), target)


def test_runs_with_different_targets_are_isolated(spark, exports, tmp_path):
    first_run = run_elt(spark, exports, str(tmp_path / "first"))
    other_exports = write_files(
        tmp_path / "other", {"orders.csv": "order_id,customer_id\nelsewhere,c\n"}
    )
    second_run = run_elt(spark, other_exports, str(tmp_path / "second"))
    assert collect_sorted_rows(first_run.mart["stg_orders"], "order_id") == [
        ("o1",),
        ("o2",),
        ("o3",),
    ]
    assert collect_sorted_rows(second_run.mart["stg_orders"], "order_id") == [
        ("elsewhere",)
    ]
    assert (
        first_run.mart["fct_order"].count(),
        second_run.mart["fct_order"].count(),
    ) == (2, 0)
