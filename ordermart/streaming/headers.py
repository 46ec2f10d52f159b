"""Streaming jobs for order headers and order updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    struct,
    when,
)

from ordermart.functions.times import date_key
from ordermart.models.silver import stg_order_updates, stg_orders
from ordermart.session import side_by_side
from ordermart.sources.batches import BatchLog, KeyedTable
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.running import (
    StreamConfig,
    read_bronze_stream,
    accumulate_batch_totals,
    upsert_streaming_aggregate,
    run_batches,
)


def stream_order_state(
    spark: SparkSession,
    updates_folder: str,
    target: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain each order's latest update and the time of the first export that showed it as overdue.

    Both are max or min aggregates, so duplicate and out-of-order updates do not affect the result.
    """
    updates_df = stg_order_updates(
        read_bronze_stream(spark, updates_folder, "raw_order_updates", pace)
    )
    is_overdue = col("order_estimated_delivery_at") < coalesce(
        "order_delivered_customer_at", "exported_at"
    )
    state_df = updates_df.groupBy("order_id").agg(
        F.max(
            struct(
                "exported_at",
                "update_id",
                "order_status",
                "order_delivered_customer_at",
            )
        ).alias("newest"),
        F.min(when(is_overdue, col("exported_at"))).alias("first_overdue_at"),
    )
    latest_columns = (
        f"newest.{name}"
        for name in (
            "update_id",
            "exported_at",
            "order_status",
            "order_delivered_customer_at",
        )
    )
    flattened_df = state_df.select("order_id", *latest_columns, "first_overdue_at")
    return upsert_streaming_aggregate(
        Warehouse.at(spark, target), "order_state", flattened_df, ["order_id"], pace
    )


def stream_status_counts(
    spark: SparkSession,
    updates_folder: str,
    target: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain distinct update counts per export date and status, deduplicating redeliveries with no time limit."""
    keys = ["export_date", "order_status"]
    updates_df = stg_order_updates(
        read_bronze_stream(spark, updates_folder, "raw_order_updates", pace)
    )
    projected_df = updates_df.select(
        "update_id", date_key("exported_at").alias("export_date"), "order_status"
    )

    # Unlike streaming deduplication, an aggregation combines bursts of duplicates before the shuffle. An update is
    # new only in the batch where it first appears.
    grouped_updates = projected_df.withColumn(
        "batch_time", current_timestamp()
    ).groupBy("update_id", *keys)
    deduplicated_df = grouped_updates.agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )

    def count_new_updates(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter("is_new").groupBy(*keys).agg(count("*").alias("updates"))

    return accumulate_batch_totals(
        Warehouse.at(spark, target),
        "status_counts",
        deduplicated_df,
        count_new_updates,
        keys,
        pace,
    )


def count_daily_defects(raw_orders: DataFrame) -> DataFrame:
    """Count raw headers, silver rejects, and accepted rows with padded IDs or invalid timestamps per purchase date."""
    is_rejected = stg_orders.rejection().isNotNull()
    padded_id_sql = " OR ".join(
        f"{column} != {stg_orders.cleaned(column)}"
        for column in ("order_id", "customer_id")
    )
    invalid_timestamp_sql = " OR ".join(
        f"({column} IS NOT NULL AND {stg_orders.cleaned(column)} IS NULL)"
        for column in stg_orders.parsed
    )
    purchase_date = date_key(expr(stg_orders.cleaned("order_purchase_timestamp")))
    return raw_orders.groupBy(purchase_date.alias("order_purchase_date")).agg(
        count("*").alias("rows_seen"),
        count_if(is_rejected).alias("rejected_rows"),
        count_if(~is_rejected & expr(padded_id_sql)).alias("padded_id_rows"),
        count_if(~is_rejected & expr(invalid_timestamp_sql)).alias("bad_time_rows"),
    )


def stream_quality_monitor(
    spark: SparkSession,
    orders_folder: str,
    target: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Write cleaned headers to `silver/streamed_orders`, quarantine rejected rows, and maintain daily defect counts."""
    warehouse = Warehouse.at(spark, target)
    cleaned_log = BatchLog(spark, warehouse.location("streamed_orders", "silver"))
    quarantine_log = BatchLog(
        spark, warehouse.location("streamed_orders", "quarantine")
    )
    defect_counts = KeyedTable(
        spark, warehouse.location("daily_defects", "quality"), ["order_purchase_date"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        writes = (
            lambda: cleaned_log.append(batch_id, stg_orders(batch_df)),
            lambda: quarantine_log.append(batch_id, stg_orders.rejected(batch_df)),
            lambda: defect_counts.add(batch_id, count_daily_defects(batch_df)),
        )
        side_by_side(spark, lambda write: write(), writes)

    orders_df = read_bronze_stream(spark, orders_folder, "raw_orders", pace)
    run_batches(warehouse, "streamed_orders", orders_df, write_batch, pace)
    return defect_counts.current_or_empty(count_daily_defects(orders_df).schema)
