"""Bronze table profiling with mergeable sketches, using one scan per table and no row shuffle."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.models.mart import MartSource, open_mart
from ordermart.session import union_all
from ordermart.sources.schemas import BRONZE_SCHEMAS

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14

SKEW_MONITORED_KEYS = {
    "raw_order_items": ("seller_id", "product_id"),
    "raw_customers": ("customer_unique_id",),
    "raw_geolocation": ("geolocation_zip_code_prefix",),
}

# A frequent-items sketch tracking `_TRACKED_PER_SHARE / share` values has an error below `share / 15`.
_TRACKED_PER_SHARE = 75
_LARGEST_SKETCH = 1_000_000


def distinct_sketch(column: str) -> str:
    """Return SQL for an HLL sketch of a column's non-null values, hashed to support any type and empty strings."""
    return f"hll_sketch_agg(CASE WHEN {column} IS NOT NULL THEN xxhash64({column}) END, {HLL_BITS})"


def approx_bronze_profile(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each bronze column."""
    mart = open_mart(spark, source)

    def profile_table(table: str) -> DataFrame:
        stats_sql = ", ".join(
            f"struct('{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count, "
            f"hll_sketch_estimate({distinct_sketch(column)}) AS distinct_estimate)"
            for column in BRONZE_SCHEMAS[table].names
        )
        stats_df = mart[table].selectExpr(f"array({stats_sql}) AS profile")
        return stats_df.selectExpr(f"'{table}' AS table_name", "inline(profile)")

    return union_all(map(profile_table, BRONZE_SCHEMAS))


def approx_hot_keys(
    spark: SparkSession, source: MartSource, share: float = 0.0075
) -> DataFrame:
    """Return the seller, product, customer and zip prefix keys with an estimated frequency of at least `share`.

    These keys cause join skew. The default finds every value with at least 1% of its column's non-null rows and
    none with less than 0.5%.
    """
    mart = open_mart(spark, source)
    # At most 1 / share values can reach the threshold. Leave room for null and a few overestimated values.
    top_k = int(2 / share)
    sketch_size = round(_TRACKED_PER_SHARE / share)
    if sketch_size > _LARGEST_SKETCH:
        raise ValueError(
            f"a sketch can find shares down to {_TRACKED_PER_SHARE / _LARGEST_SKETCH}, not {share}"
        )

    def find_frequent_items(table: str) -> DataFrame:
        sketches_sql = ", ".join(
            f"struct('{column}' AS column_name, count({column}) AS total_rows, "
            f"approx_top_k({column}, {top_k}, {sketch_size}) AS top)"
            for column in SKEW_MONITORED_KEYS[table]
        )
        return (
            mart[table]
            .selectExpr(f"array({sketches_sql}) AS sketches")
            .selectExpr("inline(sketches)")
        )

    candidates = union_all(map(find_frequent_items, SKEW_MONITORED_KEYS)).selectExpr(
        "column_name", "total_rows", "inline(top)"
    )
    hot_keys = candidates.filter(f"item IS NOT NULL AND count >= {share} * total_rows")
    return hot_keys.selectExpr(
        "column_name", "item AS key_value", "count AS rows_estimate", "total_rows"
    )
