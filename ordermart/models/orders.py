"""Models with one row per order or per order status period."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from ordermart.functions.money import total, total_cost
from ordermart.models.domain import BEST_SCORE, WORST_SCORE
from ordermart.models.mart import Mart, MartSource, open_mart
from ordermart.operators.ordering import collapse_runs
from ordermart.sources.warehouse import Warehouse

# Installment rounding can leave a valid order off by one cent.
PAYMENT_TOLERANCE = Decimal("0.01")


def latest_review_per_order(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return each order's most recently answered review and its review count, so scores can be joined without fan-out.

    Unanswered reviews are treated as the oldest. Ties are broken by highest review ID, then highest score.
    """
    reviews_df = open_mart(spark, source)["stg_order_reviews"]
    latest_df = reviews_df.groupBy("order_id").agg(
        F.max(struct("review_answer_at", "review_id", "review_score")).alias("latest"),
        count_distinct("review_id").alias("review_count"),
    )
    return latest_df.select(
        "order_id",
        "latest.review_id",
        "latest.review_score",
        "latest.review_answer_at",
        "review_count",
    )


def get_latest_review_scores(mart: Mart) -> DataFrame:
    """Return `order_id` and `review_score` for orders whose latest review has a score in the valid range."""
    latest_df = latest_review_per_order(mart.spark, mart).select(
        "order_id", "review_score"
    )
    return latest_df.filter(col("review_score").between(WORST_SCORE, BEST_SCORE))


def compute_order_balances(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return line and payment counts and totals for each order ID in either input. Either input may be a stream.

    The inputs are unioned and aggregated rather than joined, which avoids fan-out and any dependence on arrival order.
    """
    charges_df = items.select(
        "order_id", total_cost("price", "freight_value").alias("charged")
    )
    paid_df = payments.select("order_id", col("payment_value").alias("paid"))
    return (
        charges_df.unionByName(paid_df, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            count("charged").alias("items"),
            count("paid").alias("payments"),
            total("charged").alias("items_total"),
            total("paid").alias("paid_total"),
        )
    )


def build_status_history(updates: DataFrame) -> DataFrame:
    """Collapse cleaned updates into one row per order status period. Handles out-of-order and duplicate updates."""
    deduplicated_df = updates.select(
        "order_id", "exported_at", "update_id", "order_status"
    ).distinct()
    history_df = collapse_runs(
        deduplicated_df, ["order_id"], ["exported_at", "update_id"], ["order_status"]
    )
    return history_df.withColumnRenamed("observations", "updates")


def order_status_history(
    spark: SparkSession, source: MartSource, target: str | None = None
) -> DataFrame:
    """Write every order's timestamped status history to `gold.order_status_history` and return it."""
    history_df = build_status_history(open_mart(spark, source)["stg_order_updates"])
    return Warehouse.at(spark, target).publish_table(
        history_df, "order_status_history", "gold"
    )
