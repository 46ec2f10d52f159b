"""Clustering of customer zip prefixes into delivery zones."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr

from ordermart.models.geography import get_zip_coordinates
from ordermart.models.mart import MartSource, open_mart
from ordermart.storage import materialize

Centroid = tuple[float, float]

# Clustering has converged once every centroid is within this many degrees of the weighted mean of its prefixes.
CONVERGENCE_TOLERANCE_DEGREES = 0.01


def delivery_zones(
    spark: SparkSession, source: MartSource, zones: int = 20
) -> DataFrame:
    """Assign each geocoded customer zip prefix to one of `zones` compact zones, weighted by customer row count.

    Uses weighted k-means on coordinates in degrees. No zone is empty, every prefix belongs to its nearest centroid, and
    zones are numbered from north to south. With fewer distinct coordinates than zones, each becomes its own zone.
    """
    mart = open_mart(spark, source)
    by_prefix = mart["stg_customers"].groupBy(
        col("customer_zip_code_prefix").alias("zip_prefix")
    )
    prefixes_df = materialize(
        by_prefix.agg(count("*").alias("weight")).join(
            get_zip_coordinates(mart), "zip_prefix"
        )
    )
    centroids = [
        tuple(row)
        for row in prefixes_df.select("lat", "lng").distinct().take(zones + 1)
    ]
    if len(centroids) > zones:
        centroids = _refine_centroids(
            prefixes_df, _fit_kmeans(prefixes_df, zones), zones
        )
    assignments_df = _assign_nearest_centroid(
        prefixes_df, sorted(centroids, reverse=True) or [(0.0, 0.0)]
    )
    return assignments_df.select(
        "zip_prefix", "weight", "zone_id", "centre_lat", "centre_lng"
    )


def _fit_kmeans(prefixes_df: DataFrame, zones: int) -> list[Centroid]:
    points_df = prefixes_df.select(
        "weight", array_to_vector(array("lat", "lng")).alias("features")
    )
    model = KMeans(
        k=zones,
        weightCol="weight",
        tol=CONVERGENCE_TOLERANCE_DEGREES / 2,
        maxIter=100,
        seed=1,
    ).fit(points_df)
    return [(float(lat), float(lng)) for lat, lng in model.clusterCenters()]


def _refine_centroids(
    prefixes_df: DataFrame, centroids: list[Centroid], zones: int
) -> list[Centroid]:
    """Iterate to convergence and reseed empty clusters at high-cost prefixes; MLlib may stop early or leave some empty."""
    while True:
        summary_df = (
            _assign_nearest_centroid(prefixes_df, centroids)
            .groupBy("zone_id")
            .agg(
                expr(
                    "struct(sum(weight * lat) / sum(weight), sum(weight * lng) / sum(weight)) AS mean"
                ),
                expr(
                    "max(struct(weight * squared_distance AS cost, lat, lng)) AS worst"
                ),
            )
        )
        clusters = summary_df.collect()
        max_shift = max(
            math.dist(centroids[row.zone_id - 1], row.mean) for row in clusters
        )
        if len(clusters) == zones and max_shift <= CONVERGENCE_TOLERANCE_DEGREES:
            return centroids
        seeds = sorted((row.worst for row in clusters), reverse=True)[
            : zones - len(clusters)
        ]
        centroids = [tuple(row.mean) for row in clusters] + [
            (seed.lat, seed.lng) for seed in seeds
        ]


def _assign_nearest_centroid(
    prefixes_df: DataFrame, centroids: list[Centroid]
) -> DataFrame:
    candidates_sql = ", ".join(
        f"struct(pow(lat - {lat!r}D, 2) + pow(lng - {lng!r}D, 2) AS squared_distance, {zone_id}L AS zone_id, "
        f"{lat!r}D AS centre_lat, {lng!r}D AS centre_lng)"
        for zone_id, (lat, lng) in enumerate(centroids, start=1)
    )
    return prefixes_df.selectExpr(
        "*", f"array_min(array({candidates_sql})) AS nearest"
    ).select(*prefixes_df.columns, "nearest.*")
