"""The models' intermediate transformations, exposed as standalone jobs.

Use these to debug a wrong value in the star schema: each shows a single rule or join, with its input next to its output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ordermart.functions.labels import surrogate_key
from ordermart.functions.money import total_cost
from ordermart.functions.times import date_key, days_between
from ordermart.models import gold, silver
from ordermart.models.domain import CALENDAR_START, NO_MESSAGE, NO_TITLE
from ordermart.models.mart import Mart, MartSource, open_mart
from ordermart.models.silver import SilverModel
from ordermart.operators import calendar
from ordermart.operators.joins import salted_lookup
from ordermart.operators.rows import (
    filter_by_minimums,
    project_columns,
    fill_nulls,
    filter_not_null,
)
from ordermart.plans.build import publish_gold
from ordermart.sources.bronze import register_source_table
from ordermart.sources.warehouse import Warehouse
from ordermart.storage import materialize


def read_catalog_orders(
    spark: SparkSession, bronze_folder: str, target: str | None = None
) -> DataFrame:
    """Register the bronze order headers and read them through the catalog, as the silver view does."""
    register_source_table(Warehouse.at(spark, target), bronze_folder, "raw_orders")
    return spark.table("bronze.raw_orders")


def rename_order_columns(spark: SparkSession, source: MartSource) -> DataFrame:
    """Rename the bronze order header columns to their silver names, leaving values unchanged."""
    raw_df = open_mart(spark, source)["raw_orders"]
    column_mapping = silver.stg_orders.renamed
    return project_columns(
        raw_df,
        {column_mapping.get(column, column): column for column in raw_df.columns},
    )


def filter_orders_with_keys(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return the bronze order headers where both ids are non-null, before any cleaning."""
    return filter_not_null(
        open_mart(spark, source)["raw_orders"], silver.stg_orders.required
    )


def filter_payments_by_minimums(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return the bronze payments whose value and instalments meet their minimums."""
    return filter_by_minimums(
        open_mart(spark, source)["raw_order_payments"],
        silver.stg_order_payments.minimums,
    )


def _compare_raw_and_cleaned(
    mart: Mart, model: SilverModel, *columns: str
) -> DataFrame:
    pairs = (
        (column, f"{model.cleaned(column)} AS cleaned_{column}") for column in columns
    )
    return mart[model.source].selectExpr(
        *(expression for pair in pairs for expression in pair)
    )


def trim_order_ids(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return each bronze order header's order and customer ids, before and after trimming."""
    return _compare_raw_and_cleaned(
        open_mart(spark, source), silver.stg_orders, "order_id", "customer_id"
    )


def normalize_seller_addresses(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return each bronze seller's city and state, before and after trimming and case normalization."""
    return _compare_raw_and_cleaned(
        open_mart(spark, source), silver.stg_sellers, "seller_city", "seller_state"
    )


def parse_purchase_timestamps(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return each bronze purchase time as a raw string and as a parsed timestamp."""
    return _compare_raw_and_cleaned(
        open_mart(spark, source), silver.stg_orders, "order_purchase_timestamp"
    )


def parse_coordinates(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return each bronze coordinate as a raw string and as a parsed decimal."""
    return _compare_raw_and_cleaned(
        open_mart(spark, source), silver.stg_geolocation, *silver.stg_geolocation.parsed
    )


def fill_missing_comments(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return each bronze review's title and message, with nulls replaced by placeholders."""
    defaults = {"review_comment_title": NO_TITLE, "review_comment_message": NO_MESSAGE}
    return fill_nulls(
        open_mart(spark, source)["raw_order_reviews"].select("review_id", *defaults),
        defaults,
    )


def select_customer_addresses(spark: SparkSession, source: MartSource) -> DataFrame:
    """Deduplicate customers to the row that supplies each unique customer's address in the dimension."""
    return gold.deduplicate_customers(open_mart(spark, source)["stg_customers"])


def map_customer_regions(spark: SparkSession, source: MartSource) -> DataFrame:
    """Map each customer row's state to its region."""
    customers = open_mart(spark, source)["stg_customers"]
    return customers.select(
        "customer_id",
        "customer_state",
        gold.state_to_region("customer_state").alias("customer_region"),
    )


def join_orders_to_customers(spark: SparkSession, source: MartSource) -> DataFrame:
    """Join order headers to customers to resolve `customer_id` to `customer_unique_id`."""
    mart = open_mart(spark, source)
    return gold.with_customer_unique_id(
        mart["stg_orders"].select("customer_id", "order_id"), mart["stg_customers"]
    )


def count_customer_orders(spark: SparkSession, source: MartSource) -> DataFrame:
    """Count orders per unique customer, omitting customers with no orders."""
    mart = open_mart(spark, source)
    return gold.count_orders_by_unique_customer(
        mart["stg_orders"], mart["stg_customers"]
    )


def join_customers_to_order_counts(
    spark: SparkSession, source: MartSource
) -> DataFrame:
    """Return each unique customer's order count, including customers with no orders."""
    mart = open_mart(spark, source)
    unique_customers = mart["stg_customers"].select("customer_unique_id").distinct()
    return gold.with_order_count(unique_customers, count_customer_orders(spark, mart))


def assign_customer_segments(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return each unique customer's order count and the segment derived from it."""
    return join_customers_to_order_counts(spark, source).withColumn(
        "customer_segment", gold.order_count_to_segment("total_orders")
    )


def translate_product_categories(spark: SparkSession, source: MartSource) -> DataFrame:
    """Join products to their category translation, which is null when the lookup table has no match."""
    mart = open_mart(spark, source)
    products = mart["stg_products"].select("product_category_name", "product_id")
    return gold.with_category_translation(products, mart["stg_product_category"])


def resolve_product_categories(spark: SparkSession, source: MartSource) -> DataFrame:
    """Resolve each product's reporting category: the English name, falling back to Portuguese, then a placeholder."""
    return translate_product_categories(spark, source).withColumn(
        "product_category_name_en", gold.english_category()
    )


def aggregate_order_payments(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return the total amount paid and the payment count for each order."""
    return gold.aggregate_payments(open_mart(spark, source)["stg_order_payments"])


def join_items_to_orders(spark: SparkSession, source: MartSource) -> DataFrame:
    """Join order items to their order header, before customers are resolved."""
    mart = open_mart(spark, source)
    return gold.with_order_header(
        mart["stg_order_items"], mart["stg_orders"], salted_lookup
    )


def join_items_to_payments(spark: SparkSession, source: MartSource) -> DataFrame:
    """Join order items to their order's payment totals."""
    mart = open_mart(spark, source)
    return gold.with_payment_totals(
        mart["stg_order_items"].select("order_id", "order_item_id"),
        aggregate_order_payments(spark, mart),
        salted_lookup,
    )


def generate_item_keys(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return each order item's natural keys and the surrogate keys generated from them."""
    items = open_mart(spark, source)["stg_order_items"].select(
        "order_id", "order_item_id", "product_id"
    )
    return items.withColumns(
        {
            "order_item_pk": surrogate_key("order_id", "order_item_id"),
            "product_pk": surrogate_key("product_id"),
        }
    )


def compute_item_costs(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return each order item's price, freight and total cost."""
    items = open_mart(spark, source)["stg_order_items"].select(
        "order_id", "order_item_id", "price", "freight_value"
    )
    return items.withColumn("total_item_cost", total_cost("price", "freight_value"))


def derive_purchase_dates(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return each order's purchase timestamp and its date key in the fact table."""
    orders = open_mart(spark, source)["stg_orders"]
    return orders.select(
        "order_id",
        "order_purchase_at",
        date_key("order_purchase_at").alias("order_purchase_date"),
    )


def compute_delivery_durations(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return each order's actual and estimated delivery durations, in whole 24-hour periods and in calendar days."""
    end_columns = {
        "actual": "order_delivered_customer_at",
        "estimated": "order_estimated_delivery_at",
    }
    durations = (
        days_between("order_purchase_at", end_column, mode).alias(f"{name}_{mode}_days")
        for name, end_column in end_columns.items()
        for mode in ("elapsed", "calendar")
    )
    return open_mart(spark, source)["stg_orders"].select("order_id", *durations)


def flag_late_deliveries(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return each order's actual and estimated delivery timestamps and the resulting late-delivery flag."""
    orders = open_mart(spark, source)["stg_orders"]
    delivery_times = orders.select(
        "order_id", "order_delivered_customer_at", "order_estimated_delivery_at"
    )
    return delivery_times.withColumn("is_delivery_delayed", gold.is_delayed())


def _count_daily_orders(spark: SparkSession, source: MartSource) -> DataFrame:
    dated_orders = derive_purchase_dates(spark, source).dropna(
        subset="order_purchase_date"
    )
    return dated_orders.groupBy(col("order_purchase_date").alias("date_day")).agg(
        count("*").alias("orders")
    )


def orders_on_every_day(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return zero-filled daily order counts from the earliest to the latest purchase date, placeholder dates included."""
    daily_counts = materialize(_count_daily_orders(spark, source))
    min_date, max_date = daily_counts.agg(F.min("date_day"), F.max("date_day")).first()
    spine = calendar.date_spine(
        spark,
        min_date or CALENDAR_START,
        max_date or CALENDAR_START,
        inclusive=min_date is not None,
    )
    return fill_nulls(spine.join(daily_counts, "date_day", "left"), {"orders": 0})


def publish_dim_date_with_order_counts(
    spark: SparkSession, source: MartSource, target: str | None = None
) -> DataFrame:
    """Publish `gold.dim_date` and return it with daily order counts, to show how much of its range the data covers."""
    mart = open_mart(spark, source)
    dim_date = publish_gold(Warehouse.at(spark, target), mart, "dim_date")
    return fill_nulls(
        dim_date.join(_count_daily_orders(spark, mart), "date_day", "left"),
        {"orders": 0},
    )


def _daily_orders_with_attributes(
    spark: SparkSession,
    source: MartSource,
    describe: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    return describe(_count_daily_orders(spark, source), "date_day")


def daily_orders_with_offsets(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return daily order counts with the offset dates used for period comparisons."""
    return _daily_orders_with_attributes(spark, source, calendar.with_offsets)


def daily_orders_with_day_parts(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return daily order counts with the day of the week, month and year."""
    return _daily_orders_with_attributes(spark, source, calendar.with_day_parts)


def daily_orders_with_weeks(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return daily order counts with the Sunday-based week and its prior-year equivalent."""
    return _daily_orders_with_attributes(spark, source, calendar.with_weeks)


def daily_orders_with_iso_weeks(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return daily order counts with the ISO week and its prior-year equivalent."""
    return _daily_orders_with_attributes(spark, source, calendar.with_iso_weeks)


def daily_orders_with_months(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return daily order counts with the month and its prior-year equivalent."""
    return _daily_orders_with_attributes(spark, source, calendar.with_months)


def daily_orders_with_quarters_years(
    spark: SparkSession, source: MartSource
) -> DataFrame:
    """Return daily order counts with the quarter and year."""
    return _daily_orders_with_attributes(spark, source, calendar.with_quarters_years)
