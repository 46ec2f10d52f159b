"""Models that track a unique customer across their per-order `customer_id` values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, struct

from ordermart.models.gold import with_customer_unique_id
from ordermart.models.mart import Mart, MartSource, open_mart
from ordermart.operators.components import connected_components
from ordermart.operators.joins import lookup
from ordermart.operators.ordering import collapse_runs


def get_customer_purchases(mart: Mart, attributes: Sequence[str] = ()) -> DataFrame:
    """Return orders that have a purchase time, with `customer_unique_id` and `attributes` from deduplicated customers."""
    orders_df = mart["stg_orders"].select(
        "order_id", "customer_id", "order_purchase_at"
    )
    customers_df = (
        mart["stg_customers"]
        .select("customer_id", "customer_unique_id", *attributes)
        .distinct()
    )
    return with_customer_unique_id(
        orders_df.dropna(subset="order_purchase_at"), customers_df, attributes
    )


def customer_address_history(spark: SparkSession, source: MartSource) -> DataFrame:
    """Build each customer's zip prefix and state history from orders. Returning to an address starts a new period."""
    address_cols = ["customer_zip_code_prefix", "customer_state"]
    purchases_df = get_customer_purchases(open_mart(spark, source), address_cols)
    observations_df = purchases_df.select(
        "customer_unique_id", "order_purchase_at", *address_cols
    ).distinct()
    nulls_last_key = struct(
        *(field for column in address_cols for field in (isnull(column), column))
    )
    keyed_df = observations_df.withColumn("tie_break", nulls_last_key)
    return collapse_runs(
        keyed_df,
        ["customer_unique_id"],
        ["order_purchase_at", "tie_break"],
        address_cols,
    ).drop("observations")


def customer_identity_clusters(spark: SparkSession, source: MartSource) -> DataFrame:
    """Assign every unique customer to a cluster of customers transitively linked by shared `customer_id` values.

    Customers sharing an ID are linked to the smallest `customer_unique_id` among them rather than pairwise, so the edge
    count is linear in the row count.
    """
    id_pairs_df = open_mart(spark, source)["stg_customers"].select(
        "customer_id", "customer_unique_id"
    )
    id_bounds_df = id_pairs_df.groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("first_holder"),
        F.max("customer_unique_id").alias("last_holder"),
    )
    shared_ids_df = id_bounds_df.filter("first_holder < last_holder").drop(
        "last_holder"
    )
    components_df = connected_components(
        lookup(id_pairs_df, shared_ids_df, "customer_id", "inner"),
        "customer_unique_id",
        "first_holder",
    )

    membership_df = components_df.selectExpr(
        "node AS customer_unique_id", "root AS cluster_id"
    )
    cluster_sizes_df = membership_df.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    unique_customers_df = (
        id_pairs_df.select("customer_unique_id")
        .distinct()
        .join(membership_df, "customer_unique_id", "left")
    )
    clustered_df = unique_customers_df.withColumn(
        "cluster_id", coalesce("cluster_id", "customer_unique_id")
    )
    return lookup(clustered_df, cluster_sizes_df, "cluster_id").fillna(
        {"cluster_size": 1}
    )
