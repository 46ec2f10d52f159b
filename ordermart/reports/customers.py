"""Customer value, retention and frequency reports. Customers are identified by unique id, not the per-order id."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    unix_date,
    when,
)

from ordermart.functions.money import total
from ordermart.functions.times import date_key, days_between
from ordermart.models.mart import MartSource, open_mart
from ordermart.models.people import get_customer_purchases
from ordermart.operators.ordering import Ordered
from ordermart.operators.ranks import quantile_rank, values_at_ranks
from ordermart.quality.profiles import distinct_sketch
from ordermart.reports.star import join_dimensions_in_calendar, with_date_attributes
from ordermart.sources.warehouse import Warehouse
from ordermart.storage import materialize

RFM_BUCKETS = 5


def customer_segment_value(spark: SparkSession, source: MartSource) -> DataFrame:
    """Aggregate customers, orders, lines and amounts by region and segment. Payments count per order, not per line."""
    mart = open_mart(spark, source)
    order_totals = (
        mart["fct_order"]
        .groupBy("customer_pk", "order_id")
        .agg(
            count("*").alias("items"),
            F.sum("total_item_cost").alias("item_cost"),
            F.max("total_order_payment_value").alias("paid"),
        )
    )
    customer_totals = order_totals.groupBy("customer_pk").agg(
        *(F.sum(name).alias(name) for name in ("items", "item_cost", "paid"))
    )
    all_customers = mart["dim_customers"].join(customer_totals, "customer_pk", "left")
    return all_customers.groupBy("customer_region", "customer_segment").agg(
        count("*").alias("customers"),
        F.sum("total_orders").alias("total_orders"),
        coalesce(F.sum("items"), lit(0)).alias("items"),
        total("item_cost").alias("item_cost"),
        total("paid").alias("paid"),
    )


def customer_cohort_retention(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return active customers and retention rate by first-purchase month and months since that purchase."""
    purchases = join_dimensions_in_calendar(
        open_mart(spark, source), "month_start_date"
    )
    # Each customer's collected set is bounded by the number of months in the date dimension.
    customer_months = purchases.groupBy("customer_pk").agg(
        collect_set("month_start_date").alias("months")
    )
    active_months = customer_months.selectExpr(
        "array_min(months) AS cohort_month", "explode(months) AS month"
    )
    months_since = expr(
        "(year(month) - year(cohort_month)) * 12L + month(month) - month(cohort_month) AS months_since"
    )
    cohorts = active_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("customers")
    )
    cohorts_with_size = cohorts.withColumn(
        "cohort_size", F.max("customers").over(Window.partitionBy("cohort_month"))
    )
    return cohorts_with_size.withColumn(
        "retention", col("customers") / col("cohort_size")
    )


def customer_rfm(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return each purchasing customer's recency, frequency and monetary value, scored from 1 to 5 (best) by quintile.

    A score depends only on how many of four exact cut points the value exceeds, which avoids a global sort of
    customers and gives tied values the same score.
    """
    rfm_df = (
        join_dimensions_in_calendar(open_mart(spark, source))
        .groupBy("customer_pk")
        .agg(
            unix_date(F.max("date_day")).cast("long").alias("recency"),
            count_distinct("order_id").alias("frequency"),
            total("total_item_cost").alias("monetary"),
        )
    )
    rfm_df = materialize(rfm_df)
    measures = ["recency", "frequency", "monetary"]
    ranks = {
        f"cut_{bucket}": quantile_rank(bucket, RFM_BUCKETS)
        for bucket in range(1, RFM_BUCKETS + 1)
    }
    quantiles_df = values_at_ranks(
        rfm_df.unpivot([], measures, "measure", "value"),
        ["measure"],
        "value",
        ranks,
        100,
    )
    cut_points = dict.fromkeys(measures, [0]) | dict(
        quantiles_df.select("measure", array(*ranks)).collect()
    )

    def score_measure(measure: str) -> Column:
        exceeded_flags = (
            (col(measure) > cut_point).cast("long")
            for cut_point in cut_points[measure][:-1]
        )
        return sum(exceeded_flags, lit(1).cast("long")).alias(f"{measure}_score")

    latest_day = int(cut_points["recency"][-1])
    recency_days = (latest_day - col("recency")).alias("recency_days")
    return rfm_df.select(
        "customer_pk",
        recency_days,
        "frequency",
        "monetary",
        *map(score_measure, measures),
    )


def repeat_purchase_gaps(spark: SparkSession, source: MartSource) -> DataFrame:
    """Number each customer's orders chronologically and add the whole days since the previous order."""
    grouped_purchases = get_customer_purchases(open_mart(spark, source)).groupBy(
        "customer_unique_id", "order_id"
    )
    orders = grouped_purchases.agg(
        F.min("order_purchase_at").alias("order_purchase_at")
    )
    order_sequence = Ordered.of(
        orders, ["customer_unique_id"], ["order_purchase_at", "order_id"]
    )
    numbered_orders = (
        order_sequence.numbered("order_number")
        .previous("previous_at", col("order_purchase_at"))
        .rows
    )
    gap_days = days_between("previous_at", "order_purchase_at")
    return numbered_orders.withColumn("days_since_previous", gap_days).drop(
        "previous_at"
    )


def approx_active_customers(
    spark: SparkSession, source: MartSource, target: str | None = None
) -> DataFrame:
    """Estimate distinct active customers per state, for each month and its trailing twelve months.

    A HyperLogLog sketch per state and month is written to `gold.monthly_buyer_sketches`. Distinct counts are not
    additive, but sketches are mergeable, so longer periods can be computed without rescanning orders.
    """
    mart = open_mart(spark, source)
    group_keys = ["customer_state", "month_start_date"]
    purchases = get_customer_purchases(mart, ["customer_state"]).withColumn(
        "day", date_key("order_purchase_at")
    )
    dated_purchases = with_date_attributes(
        purchases, mart, "day", ["month_start_date"]
    ).dropna(subset="month_start_date")
    sketches = dated_purchases.groupBy(*group_keys).agg(
        expr(distinct_sketch("customer_unique_id")).alias("buyers")
    )
    published_df = Warehouse.at(spark, target).publish_table(
        sketches, "monthly_buyer_sketches", "gold"
    )

    exploded_df = published_df.selectExpr("*", "explode(sequence(0, 11)) AS age")
    trailing_df = exploded_df.groupBy(
        "customer_state",
        add_months("month_start_date", "age").alias("month_start_date"),
    ).agg(
        F.max(when(col("age") == 0, hll_sketch_estimate("buyers"))).alias(
            "customers_estimate"
        ),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("customers_12m_estimate"),
    )
    return trailing_df.dropna(subset="customers_estimate")
