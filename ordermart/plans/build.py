"""Publish silver models as views and gold models as tables. Rerunning a job overwrites its previous output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ordermart.models import silver
from ordermart.models.gold import with_seller_key
from ordermart.models.mart import GOLD_MODELS, Mart, MartSource, get_layer, open_mart
from ordermart.models.silver import SILVER_MODELS, SilverModel
from ordermart.session import side_by_side, union_all
from ordermart.sources.bronze import register_source_table
from ordermart.sources.progress import RunCheckpoint
from ordermart.sources.schemas import BRONZE_SCHEMAS
from ordermart.sources.warehouse import Warehouse

# Cluster by the primary key after the category so that a large category is split across multiple files.
CLUSTER_COLUMNS = {"dim_products": ("product_category_name_en", "product_pk")}


def publish_silver(warehouse: Warehouse, model: SilverModel) -> DataFrame:
    return warehouse.publish_view(
        model.view_query(f"bronze.{model.source}"), model.name, "silver"
    )


def publish_gold(warehouse: Warehouse, mart: Mart, name: str) -> DataFrame:
    return warehouse.publish_table(
        mart[name], name, "gold", cluster_by=CLUSTER_COLUMNS.get(name, ())
    )


def publish_silver_views(warehouse: Warehouse) -> None:
    """Publish the nine silver views over the catalog's bronze tables."""
    side_by_side(
        warehouse.spark,
        lambda model: publish_silver(warehouse, model),
        SILVER_MODELS.values(),
    )


def build_models(warehouse: Warehouse, checkpoint: RunCheckpoint | None = None) -> None:
    """Publish the nine silver views over the catalog's bronze tables, then build the star schema from the views.

    Tables that `checkpoint` records as already written are registered in the catalog without being rebuilt.
    """
    spark = warehouse.spark
    publish_silver_views(warehouse)
    silver_mart = Mart.published(spark, layers=("bronze", "silver"))

    def build_gold_table(name: str) -> None:
        if checkpoint and name in checkpoint.stored:
            warehouse.declare_table(
                name,
                "gold",
                Mart.at(warehouse)[name].schema,
                warehouse.location(name, "gold"),
            )
            return
        publish_gold(warehouse, silver_mart, name)
        if checkpoint:
            checkpoint.note(name)

    side_by_side(spark, build_gold_table, GOLD_MODELS)


def build_inventory(mart: Mart, model_names: Sequence[str]) -> DataFrame:
    """Return each model's layer, materialization (view or table), and row and column counts as read from `mart`."""
    return union_all(
        mart[name]
        .agg(count("*").alias("row_count"))
        .selectExpr(
            f"'{name}' AS model",
            f"'{get_layer(name)}' AS layer",
            f"'{'view' if name in SILVER_MODELS else 'table'}' AS materialization",
            "row_count",
            f"bigint({len(mart[name].columns)}) AS column_count",
        )
        for name in model_names
    )


def build_warehouse(
    spark: SparkSession, bronze_folder: str, target: str | None = None
) -> DataFrame:
    """Build nine silver views and a four-table star schema from the nine bronze tables, and return their inventory."""
    warehouse = Warehouse.at(spark, target)
    warehouse.recover()
    side_by_side(
        spark,
        lambda table: register_source_table(warehouse, bronze_folder, table),
        BRONZE_SCHEMAS,
    )
    build_models(warehouse)
    return build_inventory(Mart.published(spark), [*SILVER_MODELS, *GOLD_MODELS])


def _publish_single_view(
    spark: SparkSession, bronze_folder: str, target: str | None, model: SilverModel
) -> DataFrame:
    warehouse = Warehouse.at(spark, target)
    register_source_table(warehouse, bronze_folder, model.source)
    return publish_silver(warehouse, model)


def publish_stg_orders(
    spark: SparkSession, bronze_folder: str, target: str | None = None
) -> DataFrame:
    """Publish order headers that have both IDs, with IDs trimmed, status upper-cased and five timestamps parsed."""
    return _publish_single_view(spark, bronze_folder, target, silver.stg_orders)


def publish_stg_order_items(
    spark: SparkSession, bronze_folder: str, target: str | None = None
) -> DataFrame:
    """Publish order lines with non-null keys and no null or negative amounts, parsing the shipping deadline."""
    return _publish_single_view(spark, bronze_folder, target, silver.stg_order_items)


def publish_stg_order_payments(
    spark: SparkSession, bronze_folder: str, target: str | None = None
) -> DataFrame:
    """Publish payments that have an order ID, a non-negative value and at least one instalment."""
    return _publish_single_view(spark, bronze_folder, target, silver.stg_order_payments)


def publish_stg_order_reviews(
    spark: SparkSession, bronze_folder: str, target: str | None = None
) -> DataFrame:
    """Publish reviews that have both IDs, with placeholders for missing comments and both timestamps parsed."""
    return _publish_single_view(spark, bronze_folder, target, silver.stg_order_reviews)


def publish_stg_customers(
    spark: SparkSession, bronze_folder: str, target: str | None = None
) -> DataFrame:
    """Publish customer rows that have both the per-order customer ID and the unique customer ID, unchanged."""
    return _publish_single_view(spark, bronze_folder, target, silver.stg_customers)


def publish_stg_sellers(
    spark: SparkSession, bronze_folder: str, target: str | None = None
) -> DataFrame:
    """Publish sellers that have an ID, with ID, city and state trimmed, city lower-cased and state upper-cased."""
    return _publish_single_view(spark, bronze_folder, target, silver.stg_sellers)


def publish_stg_products(
    spark: SparkSession, bronze_folder: str, target: str | None = None
) -> DataFrame:
    """Publish products that have an ID, with ID and category trimmed."""
    return _publish_single_view(spark, bronze_folder, target, silver.stg_products)


def publish_stg_geolocation(
    spark: SparkSession, bronze_folder: str, target: str | None = None
) -> DataFrame:
    """Publish geolocation rows that have a zip prefix, with coordinates cast to decimals (null if invalid)."""
    return _publish_single_view(spark, bronze_folder, target, silver.stg_geolocation)


def publish_stg_product_category(
    spark: SparkSession, bronze_folder: str, target: str | None = None
) -> DataFrame:
    """Publish category translations that have both names, with the names trimmed."""
    return _publish_single_view(
        spark, bronze_folder, target, silver.stg_product_category
    )


def publish_dim_customers(
    spark: SparkSession, source: MartSource, target: str | None = None
) -> DataFrame:
    """Publish the customer dimension: one row per unique customer, with address, region, order count and segment."""
    return publish_gold(
        Warehouse.at(spark, target), open_mart(spark, source), "dim_customers"
    )


def publish_dim_products(
    spark: SparkSession, source: MartSource, target: str | None = None
) -> DataFrame:
    """Publish the product dimension with measurements and category, clustered by English category name."""
    return publish_gold(
        Warehouse.at(spark, target), open_mart(spark, source), "dim_products"
    )


def publish_dim_sellers(
    spark: SparkSession, source: MartSource, target: str | None = None
) -> DataFrame:
    """Publish the seller dimension, using the same key that `publish_partitioned_fact` adds to the fact table."""
    return publish_gold(
        Warehouse.at(spark, target), open_mart(spark, source), "dim_sellers"
    )


def publish_fct_order(
    spark: SparkSession, source: MartSource, target: str | None = None
) -> DataFrame:
    """Publish the order fact table: one row per order line, with keys, amounts, payment totals and delivery metrics."""
    return publish_gold(
        Warehouse.at(spark, target), open_mart(spark, source), "fct_order"
    )


def publish_partitioned_fact(
    spark: SparkSession, source: MartSource, target: str | None = None
) -> DataFrame:
    """Store the fact with `seller_pk` as `gold.fct_order_by_date`, so that a date filter reads only its own days."""
    fact = with_seller_key(open_mart(spark, source)["fct_order"])
    warehouse = Warehouse.at(spark, target)
    return warehouse.publish_table(
        fact, "fct_order_by_date", "gold", partition_by=["order_purchase_date"]
    )
