"""Opt-in, stricter versions of the silver models. The original models are not modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermart.functions.labels import first_matching_label
from ordermart.models import domain
from ordermart.models.gold import PRODUCT_MEASURES, state_to_region
from ordermart.models.mart import MartSource, open_mart
from ordermart.models.silver import SILVER_MODELS
from ordermart.operators.rows import drop_duplicate_rows
from ordermart.operators.validation import (
    BoundingBox,
    cast_measures,
    format_address,
    is_known_code,
    range_status,
    standardize_code,
    within_bounds,
)
from ordermart.session import side_by_side, union_all
from ordermart.sources.warehouse import Warehouse

MEASURE_COLUMNS = {
    "stg_order_items": ("price", "freight_value"),
    "stg_products": PRODUCT_MEASURES,
}


def validate_coordinates(
    spark: SparkSession,
    source: MartSource,
    country: BoundingBox = domain.COUNTRY_BOUNDS,
) -> DataFrame:
    """Label coordinates as 'missing', 'impossible' (out of range), 'outside' the country's bounding box, or 'valid'."""
    lat = col("geolocation_lat")
    lng = col("geolocation_lng")
    status_rules = [
        (lat.isNull() | lng.isNull(), "missing"),
        (~within_bounds(lat, lng), "impossible"),
        (~within_bounds(lat, lng, country), "outside"),
    ]
    return open_mart(spark, source)["stg_geolocation"].withColumn(
        "coordinate_status", first_matching_label(status_rules, "valid")
    )


def validate_review_score(spark: SparkSession, source: MartSource) -> DataFrame:
    """Label each review score as 'missing', 'valid' or 'out_of_range'."""
    status = range_status(col("review_score"), domain.WORST_SCORE, domain.BEST_SCORE)
    reviews = open_mart(spark, source)["stg_order_reviews"]
    return reviews.select(
        "review_id", "order_id", "review_score", status.alias("score_status")
    )


def validate_seller_state(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return each seller's normalized state and whether it is one of the 27 state codes."""
    is_known_state = is_known_code(col("seller_state"), domain.STATES)
    return open_mart(spark, source)["stg_sellers"].select(
        "seller_id", "seller_state", is_known_state.alias("is_known_state")
    )


def standardize_payment_type(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return payments with each payment type in its canonical form, such as 'credit_card'."""
    return standardize_code(
        open_mart(spark, source)["stg_order_payments"],
        "payment_type",
        domain.UNKNOWN_PAYMENT_TYPE,
    )


def format_customer_geography(spark: SparkSession, source: MartSource) -> DataFrame:
    """Normalize customer city and state the same way as for sellers, and derive the region from the cleaned state."""
    formatted_df = format_address(
        open_mart(spark, source)["stg_customers"], "customer_city", "customer_state"
    )
    return formatted_df.withColumn("customer_region", state_to_region("customer_state"))


def exact_measures(
    spark: SparkSession, source: MartSource, target: str | None = None
) -> DataFrame:
    """Write order lines and products with decimal measures to `silver.<model>_exact` and return control totals."""
    mart = open_mart(spark, source)
    warehouse = Warehouse.at(spark, target)

    def publish_model(model: str) -> DataFrame:
        published_df = warehouse.publish_table(
            cast_measures(mart[model], MEASURE_COLUMNS[model]),
            f"{model}_exact",
            "silver",
        )
        totals_sql = ", ".join(
            f"struct('{column}' AS column_name, count({column}) AS value_count, sum({column}) AS total, "
            f"min({column}) AS min_value, max({column}) AS max_value)"
            for column in MEASURE_COLUMNS[model]
        )
        return published_df.selectExpr(f"array({totals_sql}) AS totals").selectExpr(
            f"'{model}' AS model", "inline(totals)"
        )

    return union_all(side_by_side(spark, publish_model, MEASURE_COLUMNS))


def dedupe_silver(
    spark: SparkSession, source: MartSource, target: str | None = None
) -> DataFrame:
    """Deduplicate each silver model into `silver.<model>_distinct` and return row counts before and after."""
    mart = open_mart(spark, source)
    warehouse = Warehouse.at(spark, target)

    def publish_model(model: str) -> DataFrame:
        published_df = warehouse.publish_table(
            drop_duplicate_rows(mart[model]), f"{model}_distinct", "silver"
        )
        versions = ((mart[model], "true"), (published_df, "false"))
        tagged_df = union_all(
            df.selectExpr(f"{is_before} AS is_before") for df, is_before in versions
        )
        return tagged_df.selectExpr(
            f"'{model}' AS model",
            "count_if(is_before) AS rows_before",
            "count_if(NOT is_before) AS rows_after",
        )

    return union_all(side_by_side(spark, publish_model, SILVER_MODELS))
