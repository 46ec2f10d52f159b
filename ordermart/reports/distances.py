"""Shipping distance and seller coverage reports. Locations are approximated by the center of their zip prefix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_distinct, floor, lit

from ordermart.functions.geo import haversine_km
from ordermart.functions.money import safe_divide
from ordermart.models.geography import (
    get_seller_locations,
    with_coordinates,
    get_zip_coordinates,
)
from ordermart.models.gold import build_fact_rows, order_context
from ordermart.models.mart import MartSource, open_mart
from ordermart.operators.joins import lookup
from ordermart.operators.proximity import compute_proximity
from ordermart.storage import materialize


def shipping_distance_bands(
    spark: SparkSession, source: MartSource, band_km: int = 100
) -> DataFrame:
    """Return line count, mean distance, mean freight and late rate per seller-to-customer distance band.

    The customer's location comes from the order's own customer record, which the stored fact table does not retain.
    """
    mart = open_mart(spark, source)
    extra_cols = ["customer_zip_code_prefix"]
    context = order_context(
        mart["stg_orders"],
        mart["stg_customers"],
        mart["stg_order_payments"],
        extra_cols,
    )
    zip_coordinates = get_zip_coordinates(mart)
    sellers = with_coordinates(
        get_seller_locations(mart), zip_coordinates, "seller_zip_code_prefix", "from"
    )
    lines = lookup(
        build_fact_rows(mart["stg_order_items"], context, extra_cols),
        sellers,
        "seller_id",
    )
    geocoded_lines = with_coordinates(
        lines, zip_coordinates, "customer_zip_code_prefix", "to"
    )
    distances_df = geocoded_lines.withColumn(
        "km", haversine_km(*map(col, ("from_lat", "from_lng", "to_lat", "to_lng")))
    )
    return distances_df.groupBy(
        (floor(col("km") / band_km) * band_km).alias("band_km")
    ).agg(
        count("*").alias("items"),
        avg("km").alias("mean_km"),
        safe_divide(F.sum("item_freight_value"), count("*")).alias("mean_freight"),
        avg("is_delivery_delayed").alias("late_rate"),
    )


def seller_coverage(
    spark: SparkSession, source: MartSource, radius_km: int = 50
) -> DataFrame:
    """Return customer count, nearest seller distance and sellers within `radius_km` per geocoded customer zip prefix."""
    mart = open_mart(spark, source)
    zip_coordinates = get_zip_coordinates(mart)
    customers_by_zip = mart["stg_customers"].groupBy(
        col("customer_zip_code_prefix").alias("zip_prefix")
    )
    customer_counts = customers_by_zip.agg(
        count_distinct("customer_unique_id").alias("customers")
    )
    customer_zips = materialize(customer_counts.join(zip_coordinates, "zip_prefix"))
    sellers_by_zip = get_seller_locations(mart).groupBy(
        col("seller_zip_code_prefix").alias("zip_prefix")
    )
    seller_zips = sellers_by_zip.agg(count("*").alias("weight")).join(
        zip_coordinates, "zip_prefix"
    )
    coverage_df = customer_zips.join(
        compute_proximity(customer_zips, seller_zips, "zip_prefix", radius_km),
        "zip_prefix",
        "left",
    )
    sellers_in_radius = coalesce("weight_within", lit(0)).alias(
        f"sellers_within_{radius_km}km"
    )
    return coverage_df.select(
        "zip_prefix", "customers", "nearest_km", sellers_in_radius
    )
