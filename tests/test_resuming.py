"""Test that an interrupted run resumes where it stopped and rebuilds stale tables, using synthetic exports."""

from pathlib import Path

import pytest

from ordermart.models.mart import GOLD_MODELS, get_layer
from ordermart.plans.elt import run_elt
from ordermart.sources import loader
from ordermart.sources.exports import MANIFEST
from ordermart.sources.schemas import BRONZE_SCHEMAS
from tests.support import make_failing_write_hook, collect_sorted_rows, write_files

ITEM_HEADER = "order_id,order_item_id,product_id,seller_id,price,freight_value\n"
# Includes duplicate and missing IDs, an empty file, and a failed file that blocks the rest of its drop from loading.
DROPS = {
    "1/orders.csv": "order_id,customer_id\no1,c1\no1,c1\n,c1\no2\n",
    "1/order_items.csv": ITEM_HEADER + "o1,1,p1,s1,10.00,1.00\no3,1,,s1,30.00,3.00\n",
    "1/order_reviews.csv": 'review_id,order_id,review_comment_message\nr1,o1,"two\nlines"\n',
    "1/customers.csv": "customer_id,customer_unique_id\nc1,ana\nc3,rui\nc4,\n",
    "1/sellers.csv": "",
    "2/orders.csv": "customer_id,order_id\nc3,o3\n",
    "2/order_items.csv": ITEM_HEADER
    + "o3,2,p1,s1,1,1\no3,3,p1,s1,1,1,extra\no3,4,p1,s1,free,1\n",
    "2/customers.csv": "customer_id,customer_unique_id\nc5,eva\n",
}
TABLES_AFTER_ITEMS = list(BRONZE_SCHEMAS)[2:]


@pytest.fixture
def exports(tmp_path):
    return write_files(tmp_path / "exports", DROPS)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def files_read(monkeypatch):
    """Record the names of the files read by each scan of the exports."""
    scans, original_read_files = [], loader.read_files

    def spy_read_files(*args):
        files = original_read_files(*args)
        scans.append(
            {name for (name,) in collect_sorted_rows(files.listing, "file_name")}
        )
        return files

    monkeypatch.setattr(loader, "read_files", spy_read_files)
    return scans


def run_elt_until_failure(spark, exports, target, *failing_tables):
    with pytest.raises(OSError, match="made-up"):
        run_elt(
            spark,
            exports,
            target,
            before_write=make_failing_write_hook(*failing_tables),
        )


def published(spark) -> dict:
    table_names = [
        *(f"{get_layer(name)}.{name}" for name in (*BRONZE_SCHEMAS, *GOLD_MODELS)),
        "bronze.load_report",
        "quality.quality_report",
    ]
    return {
        name: (spark.table(name).schema, collect_sorted_rows(spark.table(name)))
        for name in table_names
    }


def test_resume_skips_completed_reads_and_writes(
    spark, tmp_path, exports, target, files_read
):
    run_elt_until_failure(spark, exports, target, *TABLES_AFTER_ITEMS)
    run_elt_until_failure(spark, exports, target, "fct_order")
    assert files_read[1] == {"order_reviews.csv", "customers.csv"}

    # This also repoints the catalog, simulating a restart in a new session where the target is not registered.
    baseline_run = run_elt(spark, exports, str(tmp_path / "uninterrupted"))
    expected, written_tables = published(spark), []
    files_read.clear()
    resumed_run = run_elt(spark, exports, target, before_write=written_tables.append)
    assert files_read == [] and written_tables == [
        "load_report",
        "fct_order",
        "quality_report",
    ]
    assert (
        published(spark) == expected
        and resumed_run.rows_written == baseline_run.rows_written
    )
    for name in (*BRONZE_SCHEMAS, *GOLD_MODELS):
        assert all(
            target in path
            for path in spark.table(f"{get_layer(name)}.{name}").inputFiles()
        )

    # A new run reuses nothing from a completed run.
    run_elt_until_failure(spark, exports, target, *BRONZE_SCHEMAS)
    assert "orders.csv" in files_read[0]


def test_resume_reloads_modified_export(spark, exports, target):
    run_elt_until_failure(spark, exports, target, "fct_order")
    write_files(
        Path(exports),
        {"1/customers.csv": DROPS["1/customers.csv"].replace("ana", "ada")},
    )
    assert collect_sorted_rows(
        run_elt(spark, exports, target).mart["dim_customers"], "customer_unique_id"
    ) == [("ada",), ("rui",)]


def test_resume_revalidates_all_files_when_max_bad_records_changes(
    spark, exports, target
):
    run_elt_until_failure(spark, exports, target, *TABLES_AFTER_ITEMS)
    run = run_elt(spark, exports, target, max_bad_records=2)
    assert [
        run.mart[name].count() for name in ("raw_order_items", "dim_customers")
    ] == [3, 3]


def test_resume_rebuilds_tables_modified_by_another_job(
    spark, tmp_path, exports, target
):
    run_elt_until_failure(spark, exports, target, "fct_order")
    files = {
        f"{drop}/customers.csv": f"customer_id,customer_unique_id\nc9,from {drop}\n"
        for drop in (1, 7)
    }
    customer_manifest = [entry for entry in MANIFEST if entry.table == "raw_customers"]
    loader.ingest_bronze(
        spark, write_files(tmp_path / "other", files), target, customer_manifest
    )
    customers_df = run_elt(spark, exports, target).mart["dim_customers"]
    assert collect_sorted_rows(customers_df, "customer_unique_id") == [
        ("ana",),
        ("from 7",),
        ("rui",),
    ]
