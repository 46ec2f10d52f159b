"""Tests that only data passing its quality checks is published and that row counts reconcile."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id

from ordermart.cli import main
from ordermart.models.mart import Mart
from ordermart.plans.build import build_inventory
from ordermart.plans.certify import MODELS, CertificationError, Release, certified_star
from ordermart.quality.checks import (
    AcceptedValues,
    SatisfiesPredicate,
    NotNegative,
    NotNull,
    Relationship,
    Unique,
    evaluate_checks,
    with_failed_checks,
)
from ordermart.quality.observed import WriteMetrics
from ordermart.quality.suite import ORDER_STATUS_CHECK, STANDARD_CHECKS
from ordermart.session import create_local_df
from ordermart.sources.warehouse import Warehouse
from tests.support import make_mart, records, collect_sorted_rows

CHECKS = [
    Unique("t", "k"),
    NotNull("t", "k"),
    NotNegative("t", "v"),
    SatisfiesPredicate("t", "v", "v < 9"),
    AcceptedValues("t", "k", ("a", "b", "c")),
    Relationship("t", "k", "parent", "id"),
]


@pytest.fixture
def tables(spark):
    rows = [("a", 1), ("a", -1), ("b", None), ("c", 9), ("z", 1), (None, 1), (None, 2)]
    return {
        "t": create_local_df(spark, rows, "k string, v long"),
        "parent": create_local_df(spark, zip("aabz"), "id string"),
    }


def test_each_row_appears_once_with_all_its_failed_checks(as_if_large, tables):
    assert collect_sorted_rows(with_failed_checks(tables, "t", CHECKS)) == [
        ("a", -1, ["unique(k)", "not_negative(v)"]),
        ("a", 1, ["unique(k)"]),
        ("b", None, []),
        ("c", 9, ["expression_is_true(v)", "relationships(k)"]),
        ("z", 1, ["accepted_values(k)"]),
        (None, 1, ["not_null(k)"]),
        (None, 2, ["not_null(k)"]),
    ]


def test_unique_check_spreads_skewed_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(0, 21_000, numPartitions=7).selectExpr(
        "if(id % 3 = 0, 0, id) AS k"
    )
    flagged_df = with_failed_checks({"t": skewed_df}, "t", [Unique("t", "k")])
    per_partition_df = flagged_df.groupBy(spark_partition_id()).agg(
        F.sum(size("broken_assertions")).alias("blamed")
    )
    failure_counts = [
        count for (count,) in collect_sorted_rows(per_partition_df, "blamed")
    ]
    assert sum(failure_counts) == 7000 and max(failure_counts) <= 3000


def test_row_checks_observed_during_write_produce_same_report(spark, tables, tmp_path):
    metrics = WriteMetrics(CHECKS)
    warehouse = Warehouse.at(spark, str(tmp_path), while_writing=metrics)
    warehouse.publish_table(tables["t"], "t", cluster_by=["k"])
    assert metrics.rows_written() == {"t": 7} and metrics.failures() == dict(
        zip(CHECKS[1:4], (2, 1, 1))
    )
    assert collect_sorted_rows(
        evaluate_checks(tables, CHECKS, metrics.failures())
    ) == collect_sorted_rows(evaluate_checks(tables, CHECKS))
    # Column `v` is only used by row-level checks, so it is not read again.
    tables_without_v = {**tables, "t": tables["t"].drop("v")}
    assert evaluate_checks(tables_without_v, CHECKS, metrics.failures()).count() == len(
        CHECKS
    )


def test_release_is_published_in_full_or_not_at_all(spark, tmp_path):
    def make_source(*extra_orders):
        orders = [
            ("o1", "c1", "shipped"),
            (" o1", "c1", "Shipped"),
            ("o2", "c1", "created"),
            ("o2", "c1", "shipped"),
        ]
        item_rows = [
            ("o1", 1, "p", "1"),
            ("o1", 2, "p", "1"),
            ("o1", 2, "p", "2"),
            ("o1", 3, None, "1"),
        ]
        items = records(
            "order_id order_item_id product_id price", *item_rows, ("o2", 1, "p", "1")
        )
        return make_mart(
            spark,
            raw_orders=records(
                "order_id customer_id order_status", *orders, *extra_orders
            ),
            raw_order_items=[
                {**item, "seller_id": "s", "freight_value": "0"} for item in items
            ],
            raw_customers=records("customer_id customer_unique_id", ("c1", "ana")),
        )

    target = str(tmp_path)
    checks = [
        *STANDARD_CHECKS,
        Relationship("stg_order_items", "order_id", "stg_orders", "order_id"),
    ]
    reconciliation = collect_sorted_rows(
        certified_star(spark, make_source(), target, checks, gates=[ORDER_STATUS_CHECK])
    )
    assert [row for row in reconciliation if row[1]] == [
        ("dim_customers", 1, 0, 0, 1),
        ("dim_date", 4017, 0, 0, 4017),
        ("fct_order", 3, 0, 2, 1),
        ("stg_customers", 1, 0, 0, 1),
        ("stg_order_items", 5, 0, 2, 3),
        ("stg_orders", 4, 1, 2, 1),
    ]
    assert collect_sorted_rows(
        spark.table("quarantine.stg_order_items"), "order_id", "broken_assertions"
    ) == [
        ("o1", ["not_null(product_id)"]),
        ("o2", ["relationships(order_id)"]),
    ]

    previous_release = Release.certified(spark, target)
    with pytest.raises(
        CertificationError, match=r"accepted_values\(stg_orders.order_status\)"
    ) as exc_info:
        certified_star(
            spark,
            make_source(("o3", "c1", "mislaid")),
            target,
            gates=[ORDER_STATUS_CHECK],
        )
    assert (
        Release.certified(spark, target) == previous_release != exc_info.value.release
    )
    assert collect_sorted_rows(
        build_inventory(Mart.published(spark), MODELS), "model", "row_count"
    ) == [row[::4] for row in reconciliation]
    assert collect_sorted_rows(spark.table("gold.dim_customers"), "total_orders") == [
        (1,)
    ]
    assert exc_info.value.release.quarantine("stg_orders").count() == 2
    assert main(["test", "--target", target, "--tables", "certified"]) == 0


def test_rejects_circular_relationship_check_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="gates"):
        certified_star(
            spark,
            "",
            str(tmp_path),
            [Relationship("stg_orders", "order_id", "fct_order", "order_id")],
        )
    assert not any(tmp_path.iterdir())
