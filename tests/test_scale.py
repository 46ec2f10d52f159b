"""Test the physical plan properties that determine whether a job scales on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, spark_partition_id, when, xxhash64

from ordermart.jobs import JOBS
from ordermart.models.mart import Mart
from ordermart.models.payments import allocate_payments
from ordermart.plans.steps import join_items_to_orders, join_items_to_payments
from ordermart.reports.sales import top_products_per_category
from ordermart.sources.exports import (
    MANIFEST,
    read_files,
    parse_table_rows,
    validate_records,
)
from ordermart.sources.schemas import BRONZE_SCHEMAS
from ordermart.storage import bucketed
from ordermart.streaming.lines import daily_revenue, aggregate_revenue_headers
from tests.support import get_data_folder, get_final_plan, settings, write_files

# The JVM does not JIT-compile methods with more bytes of bytecode than this.
JIT_LIMIT = 8000

# AQE thresholds low enough to treat a few thousand rows as a skewed partition, without forcing a split.
SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_skewed_mart(spark, skewed_table, skewed_key):
    """Build a synthetic mart in which every join key matches and a third of one table's rows share a key."""
    ids_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "md5(string(id)) AS text"
    )

    def build_column(table_name, field):
        value = (
            col("text")
            if field.name.endswith("_id") and field.dataType.typeName() == "string"
            else lit(1)
        )
        if (table_name, field.name) == (skewed_table, skewed_key):
            value = when(col("id") % 3 == 0, md5(lit("1"))).otherwise(value)
        return value.cast(field.dataType).alias(field.name)

    return Mart.of(
        spark,
        {
            name: ids_df.select(*(build_column(name, field) for field in schema))
            for name, schema in BRONZE_SCHEMAS.items()
        },
    )


@pytest.mark.parametrize(
    ("table", "key", "model"),
    [
        ("raw_orders", "order_id", "fct_order"),
        ("raw_orders", "customer_id", "fct_order"),
        ("raw_customers", "customer_id", "dim_customers"),
    ],
)
def test_aqe_splits_skewed_join_partitions(spark, as_if_large, table, key, model):
    with settings(spark, SKEW_SETTINGS):
        df = make_skewed_mart(spark, table, key)[model]
        assert "skew=true" in get_final_plan(df.select(F.max(xxhash64(*df.columns))))


@pytest.mark.parametrize("name", ["seller_scorecard", "customer_segment_value"])
def test_skewed_order_join_is_salted_even_when_followed_by_group_by_order(
    spark, as_if_large, name
):
    with settings(spark, SKEW_SETTINGS):
        plan = get_final_plan(
            JOBS[name](spark, make_skewed_mart(spark, "raw_order_items", "order_id"))
        )
    assert re.search(r"Join\S* .*order_id.*_salt.* Inner", plan)


@pytest.mark.parametrize(
    "joined",
    [
        lambda mart: mart["fct_order"],
        lambda mart: join_items_to_payments(mart.spark, mart),
        lambda mart: join_items_to_orders(mart.spark, mart),
        lambda mart: allocate_payments(
            mart["stg_order_items"], mart["stg_order_payments"]
        ).filter("items > 0 AND allocated_paid >= 0"),
    ],
    ids=["fact", "payments", "header", "allocation"],
)
def test_skewed_order_with_identical_items_is_distributed_under_default_skew_settings(
    spark, as_if_large, joined
):
    mart = make_skewed_mart(spark, "raw_order_items", "order_id")
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        partition_sizes = [
            row["count"]
            for row in joined(mart)
            .select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 6


@pytest.mark.parametrize(
    ("built", "most"),
    [
        (lambda mart: mart["fct_order"], 5),
        (lambda mart: JOBS["star_query"](mart.spark, mart), 14),
    ],
)
def test_order_joins_reuse_partitioning_without_skew(spark, as_if_large, built, most):
    assert (
        get_executed_plan(built(Mart.over(spark, get_data_folder("sf0.001")))).count(
            "Exchange hashpartitioning"
        )
        <= most
    )


def test_item_batch_join_does_not_shuffle_bucketed_headers(spark, as_if_large, awkward):
    mart = Mart.over(spark, awkward)
    initial_tables = spark.catalog.listTables()
    with bucketed(aggregate_revenue_headers(mart), "order_id") as headers_df:
        plan = get_executed_plan(daily_revenue(mart["raw_order_items"], headers_df))
    assert (
        "Bucketed: true" in plan
        and plan.count("Exchange hashpartitioning(order_id") == 1
    )
    assert spark.catalog.listTables() == initial_tables


def test_customer_deduplication_applies_partial_window_limit_before_shuffle(
    spark, awkward
):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(Mart.over(spark, awkward)["dim_customers"]),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            Mart.over(spark, awkward)["stg_order_items"].select("seller_id")
        )
    assert "GreaterThanOrEqual(price,0.00)" in plan.partition("PushedFilters")[2]
    assert "product_id" not in plan.partition("ReadSchema")[2]


def test_record_parsing_codegen_stays_below_jit_limit(spark, tmp_path, capsys):
    files = read_files(
        spark,
        write_files(
            tmp_path, {"products.csv": ",".join(BRONZE_SCHEMAS["raw_products"].names)}
        ),
        "*",
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            validate_records(files, MANIFEST),
            *(parse_table_rows(files, entry) for entry in MANIFEST),
        ):
            df.explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    assert method_sizes and max(method_sizes) < JIT_LIMIT


def test_report_does_not_scan_unused_tables(spark, awkward):
    assert "payment_value" not in get_executed_plan(
        top_products_per_category(spark, awkward)
    )


@pytest.mark.parametrize(
    "name",
    [
        "star_query",
        "quality_report",
        "seller_coverage",
        "products_bought_together",
        "revenue_year_over_year",
    ],
)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(
    spark, as_if_large, awkward, name
):
    plan = get_executed_plan(JOBS[name](spark, awkward))
    assert not re.search(
        r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|Window \[.*\], \[\],",
        plan,
    )
