"""Revenue by time, geography and product. Revenue is the price of order lines of any status, excluding freight.

Window functions run over daily aggregates, so partition size is bounded by the date dimension, not the fact table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    lag,
    unix_date,
    when,
    year,
)

from ordermart.functions.labels import first_matching_label
from ordermart.functions.money import to_money_total, safe_divide, total
from ordermart.models.mart import MartSource, open_mart
from ordermart.operators.calendar import YEAR_OVER_YEAR_DAYS
from ordermart.operators.cooccurrence import find_cooccurring_pairs
from ordermart.operators.rows import top_n_per_key
from ordermart.reports.star import (
    join_dimensions_in_calendar,
    get_unique_products,
    join_dimensions,
    aggregate_facts,
)
from ordermart.storage import materialize

_SALES_GROUP_COLUMNS = ("month_start_date", "customer_region", "category")


def star_query(spark: SparkSession, source: MartSource) -> DataFrame:
    """Aggregate lines, orders, customers, revenue, freight and late rate by month, customer region and category."""
    measures = {
        "items": count("*"),
        "orders": count_distinct("order_id"),
        "customers": count_distinct("customer_pk"),
        "revenue": total("item_price"),
        "freight": total("item_freight_value"),
        "late_rate": avg("is_delivery_delayed"),
    }
    return aggregate_facts(open_mart(spark, source), _SALES_GROUP_COLUMNS, measures)


def sales_and_payments(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return the `star_query` measures plus `paid`. An order's total counts once in each group containing its lines."""
    grouping_sets = [
        [*_SALES_GROUP_COLUMNS, "order_id"],
        [*_SALES_GROUP_COLUMNS, "customer_pk"],
    ]
    grouped_sales = join_dimensions(
        open_mart(spark, source), *_SALES_GROUP_COLUMNS
    ).groupingSets(grouping_sets, *_SALES_GROUP_COLUMNS, "order_id", "customer_pk")
    # Pre-aggregate each group to one row per order and one row per customer in a single pass.
    pre_aggregated = grouped_sales.agg(
        (grouping("order_id") == 0).alias("is_order"),
        count("*").alias("lines"),
        F.sum("item_price").alias("price"),
        F.sum("item_freight_value").alias("freight"),
        F.sum("is_delivery_delayed").alias("late"),
        F.max("total_order_payment_value").alias("paid"),
    )
    line_count, total_price, total_freight, late_count, total_paid = (
        F.sum(when(col("is_order"), col(name)))
        for name in ("lines", "price", "freight", "late", "paid")
    )
    return pre_aggregated.groupBy(*_SALES_GROUP_COLUMNS).agg(
        line_count.alias("items"),
        count_if("is_order").alias("orders"),
        count_if(~col("is_order")).alias("customers"),
        to_money_total(total_price).alias("revenue"),
        to_money_total(total_freight).alias("freight"),
        safe_divide(late_count, line_count).alias("late_rate"),
        to_money_total(total_paid).alias("paid"),
    )


def sales_geography_rollup(spark: SparkSession, source: MartSource) -> DataFrame:
    """Roll up yearly sales by city, state, region and total. `level` distinguishes subtotals from null values."""
    geo_cols = ["customer_region", "customer_state", "customer_city"]
    dated_sales = join_dimensions(open_mart(spark, source), *geo_cols).dropna(
        subset="order_purchase_date"
    )
    sales = dated_sales.withColumn(
        "year_number", year("order_purchase_date").cast("long")
    )
    grouping_sets = [
        ["year_number", *geo_cols[:depth]] for depth in range(len(geo_cols) + 1)
    ]
    level = first_matching_label(
        [
            (grouping(column) == 0, column.removeprefix("customer_"))
            for column in geo_cols[::-1]
        ],
        "total",
    )
    rollup_df = sales.groupingSets(grouping_sets, "year_number", *geo_cols).agg(
        level.alias("level"),
        total("item_price").alias("revenue"),
        count_distinct("order_id").alias("orders"),
        count_distinct("customer_pk").alias("customers"),
    )
    return rollup_df.select(
        "year_number", "level", *geo_cols, "revenue", "orders", "customers"
    )


def revenue_year_over_year(spark: SparkSession, source: MartSource) -> DataFrame:
    """Compare each region's daily revenue with the same weekday a year earlier, from the first sale to the last."""
    keys = ["date_day", "customer_region"]
    sales = join_dimensions_in_calendar(open_mart(spark, source), "customer_region")
    daily_revenue = materialize(
        sales.groupBy(*keys).agg(total("item_price").alias("revenue"))
    )
    dates_and_regions = daily_revenue.selectExpr(
        "sequence(min(date_day), max(date_day)) AS days",
        "collect_set(customer_region) AS regions",
    )
    date_spine = dates_and_regions.selectExpr(
        "explode(days) AS date_day", "explode(regions) AS customer_region"
    )
    prior_year_revenue = lag("revenue", YEAR_OVER_YEAR_DAYS).over(
        Window.partitionBy("customer_region").orderBy("date_day")
    )
    yoy_df = date_spine.join(daily_revenue, keys, "left").select(
        *keys,
        to_money_total("revenue").alias("revenue"),
        to_money_total(prior_year_revenue).alias("prior_year_revenue")
    )
    return yoy_df.withColumn(
        "growth_ratio", safe_divide(col("revenue"), col("prior_year_revenue"))
    )


def category_rolling_revenue(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return each category's revenue on days with sales, with 28-day, ISO-week-to-date and month-to-date totals."""
    period_cols = ["iso_week_start_date", "month_start_date"]
    sales = join_dimensions_in_calendar(
        open_mart(spark, source), "category", *period_cols
    )
    daily_revenue = sales.groupBy("category", "date_day", *period_cols).agg(
        total("item_price").alias("revenue")
    )
    epoch_day = unix_date("date_day")
    windows = {
        "revenue_28d": Window.partitionBy("category")
        .orderBy(epoch_day)
        .rangeBetween(-27, 0),
        "week_to_date": Window.partitionBy("category", "iso_week_start_date").orderBy(
            epoch_day
        ),
        "month_to_date": Window.partitionBy("category", "month_start_date").orderBy(
            epoch_day
        ),
    }
    totals = {
        name: to_money_total(F.sum("revenue").over(window))
        for name, window in windows.items()
    }
    return daily_revenue.withColumns(totals).drop(*period_cols)


def top_products_per_category(
    spark: SparkSession, source: MartSource, n: int = 10
) -> DataFrame:
    """Return the top `n` products by revenue per English category name, breaking ties by ascending product id."""
    mart = open_mart(spark, source)
    product_sales = (
        mart["fct_order"]
        .groupBy("product_pk")
        .agg(total("item_price").alias("revenue"), count("*").alias("items"))
    )
    matched_sales = product_sales.join(get_unique_products(mart), "product_pk")
    top_products = top_n_per_key(
        matched_sales, ["category"], [desc("revenue"), "product_id"], n, "product_rank"
    )
    return top_products.select(
        "category", "product_rank", "product_id", "revenue", "items"
    )


def products_bought_together(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return product pairs that co-occur in at least two orders. A lift above 1 means more often than by chance."""
    lines = open_mart(spark, source)["stg_order_items"].dropna(subset="product_id")
    baskets = materialize(
        lines.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )
    basket_count = baskets.select("basket").distinct().count()
    expected_count = (
        col("baskets_a").cast("double") * col("baskets_b") / max(basket_count, 1)
    )
    return find_cooccurring_pairs(baskets).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("together").alias("orders_together"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        (col("together") / expected_count).alias("lift"),
    )
