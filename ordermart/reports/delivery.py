"""Delivery time and on-time performance reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    trunc,
    try_divide,
    when,
)

from ordermart.functions.money import total
from ordermart.functions.times import (
    MICROS_PER_HOUR,
    date_key,
    days_between,
    micros_between,
    month_key,
)
from ordermart.models.domain import ABANDONED_STATUSES, LOW_REVIEW_SCORE
from ordermart.models.mart import MartSource, open_mart
from ordermart.models.orders import get_latest_review_scores
from ordermart.operators.joins import lookup
from ordermart.operators.ranks import quantile_rank, cumulative_count
from ordermart.reports.star import join_dimensions, with_date_attributes
from ordermart.storage import materialize

# Stage name -> (start, end) timestamp columns.
DELIVERY_STAGES = {
    "approval": ("order_purchase_at", "order_approved_at"),
    "handover": ("order_approved_at", "order_delivered_carrier_at"),
    "transit": ("order_delivered_carrier_at", "order_delivered_customer_at"),
}


def delivery_sla_by_route(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return the late rate and exact median and p90 delivery days of delivered lines, by seller and customer state.

    Percentiles are computed from a histogram of whole days, so high-volume routes do not skew the window.
    """
    route_keys = ["seller_state", "customer_state"]
    days_col = "actual_delivery_days"
    delivered_lines = join_dimensions(open_mart(spark, source), *route_keys).dropna(
        subset=[days_col, "estimated_delivery_days"]
    )
    histogram = delivered_lines.groupBy(*route_keys, days_col).agg(
        count("*").alias("rows"), F.sum("is_delivery_delayed").alias("late")
    )
    cumulative_df = histogram.withColumns(
        {
            "through": cumulative_count(route_keys, days_col, "rows"),
            "size": F.sum("rows").over(Window.partitionBy(*route_keys)),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(
                col("through") >= quantile_rank(percent, 100)(col("size")),
                col(days_col),
            )
        )

    return cumulative_df.groupBy(*route_keys).agg(
        F.sum("rows").alias("items"),
        (F.sum("late") / F.sum("rows")).alias("late_rate"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def approx_delivery_percentiles(spark: SparkSession, source: MartSource) -> DataFrame:
    """Estimate p50, p90 and p99 delivery days by customer region and purchase month, within 0.01% rank error."""
    delivered_lines = join_dimensions(
        open_mart(spark, source), "customer_region"
    ).dropna(subset="actual_delivery_days")
    month = trunc("order_purchase_date", "month").alias("month_start_date")
    percentiles_df = delivered_lines.groupBy("customer_region", month).agg(
        count("*").alias("items"),
        percentile_approx("actual_delivery_days", [0.5, 0.9, 0.99], 10_000).alias(
            "days"
        ),
    )
    percentile_cols = ("p50_days", "p90_days", "p99_days")
    return percentiles_df.withColumns(
        {name: col("days")[index] for index, name in enumerate(percentile_cols)}
    ).drop("days")


def seller_scorecard(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return each seller's sales, missed shipping deadline rate, late delivery rate and mean order review score."""
    mart = open_mart(spark, source)
    missed_deadline = col("order_delivered_carrier_at") > col("shipping_limit_at")
    is_late = col("order_delivered_customer_at") > col("order_estimated_delivery_at")
    seller_orders = (
        mart["fct_order"]
        .dropna(subset="seller_id")
        .groupBy("seller_id", "order_id")
        .agg(
            count("*").alias("items"),
            F.sum("item_price").alias("revenue"),
            count_if(missed_deadline).alias("missed"),
            count(missed_deadline).alias("handed_over"),
            count_if(is_late).alias("late"),
            count(is_late).alias("delivered"),
        )
    )
    return (
        lookup(seller_orders, get_latest_review_scores(mart), "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum("items").alias("items"),
            count("*").alias("orders"),
            total("revenue").alias("revenue"),
            try_divide(F.sum("missed"), F.sum("handed_over")).alias(
                "missed_handover_rate"
            ),
            try_divide(F.sum("late"), F.sum("delivered")).alias("late_rate"),
            avg("review_score").alias("mean_review_score"),
        )
    )


def order_funnel(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return order counts per milestone and mean hours per stage by purchase month, ignoring negative durations."""

    def mean_hours(start_col: str, end_col: str) -> Column:
        elapsed_micros = micros_between(start_col, end_col)
        return avg(when(elapsed_micros >= 0, elapsed_micros)) / MICROS_PER_HOUR

    orders = open_mart(spark, source)["stg_orders"]
    return orders.groupBy(month_key("order_purchase_at").alias("month_start_date")).agg(
        count("*").alias("orders"),
        count("order_approved_at").alias("approved"),
        count("order_delivered_carrier_at").alias("shipped"),
        count("order_delivered_customer_at").alias("delivered"),
        *(
            mean_hours(start_col, end_col).alias(f"{stage}_hours")
            for stage, (start_col, end_col) in DELIVERY_STAGES.items()
        ),
    )


def order_backlog_daily(spark: SparkSession, source: MartSource) -> DataFrame:
    """Count open and overdue orders for every day from the first purchase to the last.

    Each order emits +1 on the day it enters a backlog and -1 on the day it is delivered. A running sum of these
    deltas gives the backlog size without exploding to one row per order per day.
    """
    mart = open_mart(spark, source)
    active_orders = mart["stg_orders"].filter(
        coalesce(~col("order_status").isin(*ABANDONED_STATUSES), lit(True))
    )
    order_dates = active_orders.select(
        date_key("order_purchase_at").alias("purchased"),
        date_key("order_delivered_customer_at").alias("delivered"),
        date_key("order_estimated_delivery_at").alias("due"),
    )
    intervals = (
        with_date_attributes(order_dates, mart, "purchased", ["date_day"])
        .dropna(subset="date_day")
        .selectExpr(
            "delivered",
            "stack(2, 'open', purchased, 'overdue', if(due < purchased, purchased, due + 1)) AS (backlog, entered)",
        )
    )
    # An interval that ends before it starts is clamped to zero length, so its start still counts toward the date range.
    events = intervals.dropna(subset="entered").selectExpr(
        "backlog",
        "stack(2, entered, 1, if(delivered < entered, entered, delivered), -1) AS (date_day, step)",
    )
    events_by_day = events.dropna(subset="date_day").groupBy("backlog", "date_day")
    daily_deltas = materialize(
        events_by_day.agg(F.sum("step").alias("change"), F.max("step").alias("highest"))
    )

    purchase_days = daily_deltas.filter("backlog = 'open' AND highest = 1")
    date_range = purchase_days.selectExpr(
        "sequence(min(date_day), max(date_day)) AS days"
    )
    date_spine = date_range.selectExpr(
        "explode(days) AS date_day", "explode(array('open', 'overdue')) AS backlog"
    )
    running_total = F.sum(coalesce("change", lit(0))).over(
        Window.partitionBy("backlog").orderBy("date_day")
    )
    backlog_sizes = date_spine.join(
        daily_deltas, ["backlog", "date_day"], "left"
    ).withColumn("size", running_total)
    return backlog_sizes.groupBy("date_day").agg(
        expr("max(size) FILTER (WHERE backlog = 'open') AS open_orders"),
        expr("max(size) FILTER (WHERE backlog = 'overdue') AS overdue_orders"),
    )


def review_score_by_lateness(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return the mean review score and low-score rate by calendar days from estimated to actual delivery."""
    mart = open_mart(spark, source)
    days_late = days_between(
        "order_estimated_delivery_at", "order_delivered_customer_at", "calendar"
    )
    orders = mart["stg_orders"].select("order_id", days_late.alias("days_late"))
    return (
        lookup(orders, get_latest_review_scores(mart), "order_id", "inner")
        .groupBy("days_late")
        .agg(
            count("*").alias("orders"),
            avg("review_score").alias("mean_score"),
            avg((col("review_score") <= LOW_REVIEW_SCORE).cast("int")).alias(
                "low_score_rate"
            ),
        )
    )
