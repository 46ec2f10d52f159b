"""Location models for zip prefixes and sellers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, struct, when

from ordermart.models.mart import Mart, MartSource, open_mart
from ordermart.operators.joins import lookup
from ordermart.operators.ranks import quantile_rank, upper_median_rank, values_at_ranks
from ordermart.operators.validation import format_address, within_bounds
from ordermart.storage import materialize

# Medians are computed in integer nanodegrees (the silver layer's precision), using buckets 0.001 degrees wide.
_NANODEGREES_PER_DEGREE = 10**9
_BUCKET_WIDTH = 10**6


def zip_centroids(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return the exact median of the valid coordinates and the most frequent city and state for each zip prefix.

    Unlike the mean, the median is robust to outliers such as swapped, unsigned or zero coordinates.
    """
    points_df = _get_geolocation_points(open_mart(spark, source))
    centroids_df = _most_common_city_and_state(points_df).join(
        _compute_median_coordinates(points_df), "zip_prefix", "left"
    )
    return centroids_df.select(
        "zip_prefix",
        coalesce("points", lit(0)).alias("points"),
        "lat",
        "lng",
        "city",
        "state",
    )


def get_zip_coordinates(mart: Mart) -> DataFrame:
    """Return `zip_prefix`, `lat` and `lng` for prefixes with valid coordinates, materialized for reuse."""
    return materialize(
        _compute_median_coordinates(_get_geolocation_points(mart)).drop("points")
    )


def with_coordinates(
    df: DataFrame, coordinates_df: DataFrame, zip_col: str, role: str
) -> DataFrame:
    """Add `<role>_lat` and `<role>_lng` for the zip prefix in `zip_col`. Both are null if it has no coordinates."""
    lookup_df = coordinates_df.selectExpr(
        f"zip_prefix AS {zip_col}", f"lat AS {role}_lat", f"lng AS {role}_lng"
    )
    return lookup(df, lookup_df, zip_col)


def get_seller_locations(mart: Mart) -> DataFrame:
    """Return one row per seller, taking the minimum zip prefix and state to prevent join fan-out."""
    return (
        mart["stg_sellers"]
        .groupBy("seller_id")
        .agg(
            F.min("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
            F.min("seller_state").alias("seller_state"),
        )
    )


def _get_geolocation_points(mart: Mart) -> DataFrame:
    return mart["stg_geolocation"].withColumnRenamed(
        "geolocation_zip_code_prefix", "zip_prefix"
    )


def _compute_median_coordinates(points_df: DataFrame) -> DataFrame:
    lat = col("geolocation_lat")
    lng = col("geolocation_lng")
    nanodegrees = array(
        *(
            (axis.cast("decimal(12,9)") * _NANODEGREES_PER_DEGREE).cast("long")
            for axis in (lat, lng)
        )
    )
    # The median takes two passes, so materialize the integers to parse the coordinate strings only once.
    coordinates_df = materialize(
        points_df.select(
            "zip_prefix",
            posexplode(when(within_bounds(lat, lng), nanodegrees)).alias(
                "axis", "value"
            ),
        )
    )
    median_ranks = {"lower": quantile_rank(1, 2), "upper": upper_median_rank}
    medians_df = values_at_ranks(
        coordinates_df, ["zip_prefix", "axis"], "value", median_ranks, _BUCKET_WIDTH
    )
    median_degrees = (col("lower") + col("upper")) / (2 * _NANODEGREES_PER_DEGREE)
    return medians_df.groupBy("zip_prefix").agg(
        F.max("size").alias("points"),
        *(
            F.max(when(col("axis") == axis, median_degrees)).alias(name)
            for axis, name in enumerate(("lat", "lng"))
        ),
    )


def _most_common_city_and_state(points_df: DataFrame) -> DataFrame:
    raw_counts_df = points_df.groupBy(
        "zip_prefix", "geolocation_city", "geolocation_state"
    ).count()
    unpivoted_df = format_address(
        raw_counts_df, "geolocation_city", "geolocation_state"
    ).selectExpr(
        "zip_prefix",
        "count",
        "stack(2, 'city', geolocation_city, 'state', geolocation_state) AS (kind, name)",
    )
    name_counts_df = unpivoted_df.groupBy("zip_prefix", "kind", "name").agg(
        F.sum("count").alias("votes")
    )
    sort_key = struct(-col("votes"), "name")
    return name_counts_df.groupBy("zip_prefix").agg(
        *(
            F.min(when((col("kind") == kind) & col("name").isNotNull(), sort_key))[
                "name"
            ].alias(kind)
            for kind in ("city", "state")
        )
    )
