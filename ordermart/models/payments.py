"""Payment allocation by product and seller. The fact table only has order-level totals, repeated on each line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit

from ordermart.functions.money import to_money_total, total, total_cost
from ordermart.models.mart import MartSource, open_mart
from ordermart.operators.apportion import apportion
from ordermart.operators.joins import find_hot_keys
from ordermart.sources.warehouse import Warehouse


def allocate_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return `items`, `item_cost` and the allocated payment, to the cent, for each order, product and seller.

    Payments are allocated pro rata by cost, or by item count if the order's total cost is zero. Cents left after
    rounding down go to the largest remainders, with ties broken by ascending product and seller, nulls last. A paid
    order with no lines gets one row with null product and seller, so `allocated_paid` sums exactly to the amount paid
    for any set of orders.
    """
    item_keys = ["product_id", "seller_id"]
    cost = total(total_cost("price", "freight_value"))
    item_totals_df = items.groupBy("order_id", *item_keys).agg(
        count("*").alias("items"), cost.alias("item_cost")
    )
    paid_df = payments.groupBy("order_id").agg(
        (total("payment_value") * 100).alias("amount")
    )
    cost_cents_df = item_totals_df.withColumn("cents", col("item_cost") * 100)
    return apportion(
        cost_cents_df,
        paid_df,
        "order_id",
        ["cents", "items"],
        item_keys,
        find_hot_keys(items, "order_id"),
    ).select(
        "order_id",
        *item_keys,
        coalesce("items", lit(0)).alias("items"),
        to_money_total("item_cost").alias("item_cost"),
        to_money_total(expr("share * 0.01")).alias("allocated_paid"),
    )


def payment_allocation(
    spark: SparkSession, source: MartSource, target: str | None = None
) -> DataFrame:
    """Split each order's payments over its products and sellers, and store that as `gold.payment_allocation`."""
    mart = open_mart(spark, source)
    allocated_df = allocate_payments(
        mart["stg_order_items"], mart["stg_order_payments"]
    )
    return Warehouse.at(spark, target).publish_table(
        allocated_df, "payment_allocation", "gold"
    )
