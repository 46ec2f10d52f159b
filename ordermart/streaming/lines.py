"""Streaming jobs for order lines and payments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ordermart.functions.money import total
from ordermart.functions.times import date_key
from ordermart.models import gold
from ordermart.models.mart import Mart, MartSource, open_mart
from ordermart.models.orders import PAYMENT_TOLERANCE, compute_order_balances
from ordermart.models.silver import stg_order_items, stg_order_payments
from ordermart.operators.joins import find_hot_values, lookup, salted_lookup
from ordermart.sources.clustered import ROWS_PER_BUCKET, Keys, write_clustered
from ordermart.sources.warehouse import Warehouse
from ordermart.storage import bucketed, exists, make_folder, working_folder
from ordermart.streaming.running import (
    StreamConfig,
    read_bronze_stream,
    accumulate_batch_totals,
    upsert_streaming_aggregate,
    run_batches,
)

_DAILY_KEYS = ("order_purchase_date", "customer_region")


def stream_fct_order(
    spark: SparkSession,
    lines_folder: str,
    at_rest: MartSource,
    target: str | None = None,
    pace: StreamConfig = StreamConfig(),
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Append the fact rows of arriving order lines to `gold/streamed_fct_order`, and return that table.

    Orders, customers and payments are joined to each other once per start and stored by order, so that a batch needs a
    single join and reads only its own orders. Each batch becomes the partition `batch_id` in one rename, and a replay
    that finds its partition does nothing, which is what makes the append exactly-once.
    """
    mart = open_mart(spark, at_rest)
    warehouse = Warehouse.at(spark, target)
    lines_df = stg_order_items(
        read_bronze_stream(spark, lines_folder, "raw_order_items", pace)
    )
    orders_df = mart["stg_orders"]
    customers_df = mart["stg_customers"]
    join_key_dfs = [orders_df.select("order_id"), customers_df.select("customer_id")]
    build_context = (
        gold.order_context if any(find_hot_values(*join_key_dfs)) else gold.even_context
    )
    context_df = build_context(orders_df, customers_df, mart["stg_order_payments"])
    location = warehouse.location("streamed_fct_order", "gold")
    make_folder(spark, location)
    with working_folder(spark) as context_dir:
        write_clustered(
            context_df, context_dir, "order_id", rows_per_bucket, join_key_dfs
        )

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            partition = (f"streamed_fct_order/batch_id={batch_id}", "gold")
            if exists(spark, warehouse.location(*partition)):
                return
            with working_folder(spark) as work_dir, warehouse.replacing_all(
                [partition]
            ) as (staging_path,):
                batch_context_df = Keys.of("order_id", [batch_df], work_dir).read(
                    context_dir, exact=False
                )
                gold.build_fact_rows(
                    batch_df, batch_context_df, join=salted_lookup
                ).write.parquet(staging_path, compression="zstd")

        run_batches(warehouse, "streamed_fct_order", lines_df, append_batch, pace)
    schema = gold.build_fact_rows(lines_df, context_df).schema
    return spark.read.schema(schema).parquet(location).select(*schema.names)


def aggregate_revenue_headers(mart: Mart) -> DataFrame:
    """Count header rows (`copies`) and delayed header rows (`late`) per order, purchase date and customer region."""
    regions_df = mart["dim_customers"].select("customer_unique_id", "customer_region")
    orders_df = lookup(
        gold.with_customer_unique_id(mart["stg_orders"], mart["stg_customers"]),
        regions_df,
        "customer_unique_id",
    )
    orders_with_date_df = orders_df.withColumn(
        "order_purchase_date", date_key("order_purchase_at")
    )
    return orders_with_date_df.groupBy("order_id", *_DAILY_KEYS).agg(
        count("*").alias("copies"), F.sum(gold.is_delayed()).alias("late")
    )


def daily_revenue(raw_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Aggregate order lines by purchase date and customer region, using `headers` from `aggregate_revenue_headers`.

    Lines are pre-aggregated per order, so a hot order key joins as a single row.
    """
    order_totals_df = (
        stg_order_items(raw_lines)
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            total("price").alias("price"),
            total("freight_value").alias("freight"),
        )
    )
    return (
        order_totals_df.join(headers, "order_id")
        .groupBy(*_DAILY_KEYS)
        .agg(
            F.sum(col("lines") * col("copies")).alias("items"),
            total(col("price") * col("copies")).alias("revenue"),
            total(col("freight") * col("copies")).alias("freight"),
            F.sum(col("lines") * col("late")).alias("late_items"),
        )
    )


def stream_daily_revenue(
    spark: SparkSession,
    lines_folder: str,
    at_rest: MartSource,
    target: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain running totals of lines, revenue, freight and late lines per purchase date and customer region.

    Headers are bucketed once at startup, so a batch of any size shuffles only its own aggregates. These are then added
    to the stored totals for the affected dates.
    """
    warehouse = Warehouse.at(spark, target)
    lines_df = read_bronze_stream(spark, lines_folder, "raw_order_items", pace)
    with bucketed(
        aggregate_revenue_headers(open_mart(spark, at_rest)), "order_id"
    ) as headers:
        aggregate_batch = partial(daily_revenue, headers=headers)
        return accumulate_batch_totals(
            warehouse, "daily_revenue", lines_df, aggregate_batch, _DAILY_KEYS, pace
        )


def stream_order_settlement(
    spark: SparkSession,
    lines_folder: str,
    payments_folder: str,
    target: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain each order's balance from the line and payment streams, either of which may lag indefinitely."""
    balances_df = compute_order_balances(
        stg_order_items(
            read_bronze_stream(spark, lines_folder, "raw_order_items", pace)
        ),
        stg_order_payments(
            read_bronze_stream(spark, payments_folder, "raw_order_payments", pace)
        ),
    )
    is_fully_paid = col("paid_total") >= col("items_total") - PAYMENT_TOLERANCE
    settlement_df = balances_df.withColumn(
        "is_settled", (col("items") > 0) & (col("payments") > 0) & is_fully_paid
    )
    return upsert_streaming_aggregate(
        Warehouse.at(spark, target), "order_balances", settlement_df, ["order_id"], pace
    )
