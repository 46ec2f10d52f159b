"""Gold layer: a star schema built from silver, with an order line fact and customer, product, seller and date dimensions.

`customer_id` is a per-order ID, while `customer_unique_id` identifies the customer across orders. `customer_pk` is
always a hash of `customer_unique_id`. Uniqueness is tested, not enforced, so duplicate keys cause join fan-out.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from ordermart.functions.labels import (
    bucketize,
    coalesce_with_default,
    map_codes_to_groups,
    surrogate_key,
)
from ordermart.functions.money import total_cost
from ordermart.functions.times import date_key, days_between, late_flag
from ordermart.models import domain
from ordermart.operators import calendar
from ordermart.operators.joins import find_hot_values, lookup, plain_join, salted_lookup
from ordermart.operators.rows import fill_nulls, deduplicate_by_key

DayCount = Literal["elapsed", "calendar"]
JoinFn = Callable[..., DataFrame]

FACT_COLUMNS = (
    "order_item_pk",
    "customer_pk",
    "product_pk",
    "order_purchase_date",
    "order_id",
    "order_item_id",
    "order_status",
    "seller_id",
    "order_purchase_at",
    "order_approved_at",
    "order_delivered_carrier_at",
    "order_delivered_customer_at",
    "order_estimated_delivery_at",
    "shipping_limit_at",
    "item_price",
    "item_freight_value",
    "total_item_cost",
    "total_order_payment_value",
    "payment_methods_count",
    "actual_delivery_days",
    "estimated_delivery_days",
    "is_delivery_delayed",
)
PRODUCT_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# Date dimension columns, in output order.
DATE_COLUMNS = """
    date_day prior_date_day next_date_day prior_year_date_day prior_year_over_year_date_day
    day_of_week day_of_week_iso day_of_week_name day_of_week_name_short day_of_month day_of_year
    week_start_date week_end_date prior_year_week_start_date prior_year_week_end_date week_of_year
    iso_week_start_date iso_week_end_date prior_year_iso_week_start_date prior_year_iso_week_end_date iso_week_of_year
    prior_year_week_of_year prior_year_iso_week_of_year
    month_of_year month_name month_name_short month_start_date month_end_date
    prior_year_month_start_date prior_year_month_end_date
    quarter_of_year quarter_start_date quarter_end_date year_number year_start_date year_end_date
""".split()


def state_to_region(state_col: str) -> Column:
    return map_codes_to_groups(state_col, domain.REGIONS, domain.UNKNOWN_REGION)


def order_count_to_segment(orders: str) -> Column:
    return bucketize(orders, domain.SEGMENT_MIN_ORDERS, domain.NO_ORDERS_SEGMENT)


def is_delayed() -> Column:
    """Return 1 for orders delivered after the estimated delivery time. Undelivered orders count as on time."""
    return late_flag(
        col("order_delivered_customer_at"), col("order_estimated_delivery_at")
    )


def with_customer_unique_id(
    rows: DataFrame, customers: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Add `customer_unique_id` and any customer `attributes` by joining on `customer_id`. Drops unmatched rows."""
    return rows.join(
        customers.select("customer_id", "customer_unique_id", *attributes),
        "customer_id",
    )


def with_order_header(
    items: DataFrame, orders: DataFrame, join: JoinFn = lookup
) -> DataFrame:
    """Join order lines to their headers, dropping orphan lines and orders without lines."""
    return join(items, orders, "order_id", "inner")


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Return each order's total paid and its count of payments with a sequence number, regardless of method."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_order_payment_value"),
        count("payment_sequential").alias("payment_methods_count"),
    )


def with_payment_totals(
    rows: DataFrame, totals_df: DataFrame, join: JoinFn = lookup
) -> DataFrame:
    """Attach `payment_totals`, which are zero for an unpaid order and never add a row."""
    return fill_nulls(
        join(rows, totals_df, "order_id"),
        {"total_order_payment_value": 0, "payment_methods_count": 0},
    )


def count_orders_by_customer_id(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(count("*").alias("orders"))


def count_orders_by_unique_customer(
    orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return `total_orders` (any status) per unique customer with orders. Aggregates before joining to avoid fan-out."""
    order_counts_df = lookup(
        customers.select("customer_id", "customer_unique_id"),
        count_orders_by_customer_id(orders),
        "customer_id",
        "inner",
    )
    return order_counts_df.groupBy("customer_unique_id").agg(
        F.sum("orders").alias("total_orders")
    )


def with_order_count(
    unique_customers_df: DataFrame, order_counts_df: DataFrame
) -> DataFrame:
    return fill_nulls(
        unique_customers_df.join(order_counts_df, "customer_unique_id", "left"),
        {"total_orders": 0},
    )


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Keep each unique customer's row with the smallest `customer_id`, which may not hold their latest address."""
    sort_order = [
        asc_nulls_last(column)
        for column in ("customer_id", "customer_city", "customer_state")
    ]
    addresses_df = customers.select(
        "customer_unique_id", "customer_id", "customer_city", "customer_state"
    )
    return deduplicate_by_key(addresses_df, ["customer_unique_id"], sort_order)


def select_customer_dim_columns(
    unique_customers_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Select the dimension and pass-through `carry` columns. Expects one address and `total_orders` per customer."""
    return unique_customers_df.select(
        surrogate_key("customer_unique_id").alias("customer_pk"),
        "customer_unique_id",
        "customer_city",
        "customer_state",
        state_to_region("customer_state").alias("customer_region"),
        order_count_to_segment("total_orders").alias("customer_segment"),
        "total_orders",
        *carry,
    )


def dim_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the customer dimension: one row per unique customer, with address, region, order count and segment."""
    return select_customer_dim_columns(
        with_order_count(
            deduplicate_customers(customers),
            count_orders_by_unique_customer(orders, customers),
        )
    )


def with_category_translation(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the English category, keeping untranslated products. Spark auto-broadcasts the lookup table if it is small."""
    return products.join(categories, "product_category_name", "left")


def english_category() -> Column:
    return coalesce_with_default(
        "product_category_name_english",
        "product_category_name",
        default=domain.UNKNOWN_CATEGORY,
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension, with weight, size, and Portuguese and English category names."""
    return with_category_translation(products, categories).select(
        surrogate_key("product_id").alias("product_pk"),
        "product_id",
        *PRODUCT_MEASURES,
        coalesce_with_default(
            "product_category_name", default=domain.UNKNOWN_CATEGORY
        ).alias("product_category_name_pt"),
        english_category().alias("product_category_name_en"),
    )


def dim_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.select(surrogate_key("seller_id").alias("seller_pk"), "*")


def dim_date(
    spark: SparkSession,
    start: date = domain.CALENDAR_START,
    end: date = domain.CALENDAR_END,
    inclusive: bool = False,
) -> DataFrame:
    """Build the date dimension: one row per day, with week, month, quarter, year and prior-year attributes."""
    transforms = (
        calendar.with_offsets,
        calendar.with_day_parts,
        calendar.with_weeks,
        calendar.with_iso_weeks,
        calendar.with_months,
        calendar.with_quarters_years,
    )
    date_spine_df = calendar.date_spine(spark, start, end, inclusive)
    return reduce(
        lambda df, transform: transform(df, "date_day"), transforms, date_spine_df
    ).selectExpr(*DATE_COLUMNS)


def order_context(
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    customer_attributes: Sequence[str] = (),
) -> DataFrame:
    """Enrich order headers with payment totals and `customer_unique_id`, giving all order-level inputs to the fact.

    Headers are enriched first so that the order lines, the largest input, are shuffled only once.
    """
    return with_customer_unique_id(
        with_payment_totals(orders, aggregate_payments(payments)),
        customers,
        customer_attributes,
    )


def even_context(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Like `order_context`, but with fewer shuffles and partitioned by order. Assumes no hot order or customer IDs."""
    return with_payment_totals(
        with_customer_unique_id(orders, customers),
        aggregate_payments(payments),
        plain_join,
    )


def get_fact_join_keys(
    items: DataFrame, orders: DataFrame, customers: DataFrame
) -> list[DataFrame]:
    """Return the join keys whose duplicates add fact rows to an order, as single-column DataFrames, `items` first."""
    return [
        items.select("order_id"),
        orders.select("order_id"),
        customers.select("customer_id"),
    ]


def build_fact_rows(
    items: DataFrame,
    context_df: DataFrame,
    carry: Sequence[str] = (),
    day_count: DayCount = "elapsed",
    join: JoinFn = lookup,
) -> DataFrame:
    """Build fact rows from batch or streaming order lines, passing through the context columns listed in `carry`."""
    derived_columns = {
        "order_item_pk": surrogate_key("order_id", "order_item_id"),
        "customer_pk": surrogate_key("customer_unique_id"),
        "product_pk": surrogate_key("product_id"),
        "order_purchase_date": date_key("order_purchase_at"),
        "item_price": col("price"),
        "item_freight_value": col("freight_value"),
        "total_item_cost": total_cost("price", "freight_value"),
        "actual_delivery_days": days_between(
            "order_purchase_at", "order_delivered_customer_at", day_count
        ),
        "estimated_delivery_days": days_between(
            "order_purchase_at", "order_estimated_delivery_at", day_count
        ),
        "is_delivery_delayed": is_delayed(),
    }
    return (
        with_order_header(items, context_df, join)
        .withColumns(derived_columns)
        .selectExpr(*FACT_COLUMNS, *carry)
    )


def fct_order(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    day_count: DayCount = "elapsed",
    hot: list[list] | None = None,
) -> DataFrame:
    """Build the order fact table: one row per order line, with monetary and delivery metrics.

    The order's payment total is repeated on each of its lines, so deduplicate by order before summing it.

    A sketch of the join keys selects one of two equivalent plans. Normally, headers, payments and lines are
    co-partitioned by order. A hot `order_id`, or a `customer_id` duplicated enough to create one, triggers skew-tolerant
    joins. If `find_hot_values` has already been run on `get_fact_join_keys`, pass the result as `hot` to skip the scans.
    """
    hot = (
        find_hot_values(*get_fact_join_keys(items, orders, customers))
        if hot is None
        else hot
    )
    if any(hot):
        salted_join = partial(salted_lookup, hot=hot[0])
        return build_fact_rows(
            items,
            order_context(orders, customers, payments),
            day_count=day_count,
            join=salted_join,
        )
    return build_fact_rows(
        items,
        even_context(orders, customers, payments),
        day_count=day_count,
        join=plain_join,
    )


def with_seller_key(fact_df: DataFrame) -> DataFrame:
    return fact_df.withColumn("seller_pk", surrogate_key("seller_id"))
