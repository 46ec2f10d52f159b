"""Row-level comparison of two stored versions of a table, showing what a rebuild changed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermart.incremental.orders import get_latest_updates
from ordermart.models.mart import GOLD_MODELS, MartSource, open_mart
from ordermart.operators.differences import diff_by_key
from ordermart.operators.joins import lookup
from ordermart.sources.warehouse import TableWrite, Warehouse


def compare_tables(
    spark: SparkSession, old_table: str, new_table: str, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ between two tables, each a catalog name or a Parquet path (contains a slash)."""
    old_df, new_df = (
        spark.read.parquet(table) if "/" in table else spark.table(table)
        for table in (old_table, new_table)
    )
    return diff_by_key(old_df, new_df, keys)


def fact_diff(
    spark: SparkSession, source: MartSource, target: str | None = None
) -> DataFrame:
    """Return the fact rows that the update feed would insert, delete or update, with the changed columns.

    Both builds are saved, as `comparison.fct_order_old` and `comparison.fct_order_new`. Gold is not modified.
    """
    mart = open_mart(spark, source)
    warehouse = Warehouse.at(spark, target)
    latest_updates = get_latest_updates(mart["stg_order_updates"]).select(
        *mart["stg_orders"].columns
    )
    unchanged_orders = lookup(
        mart["stg_orders"], latest_updates.select("order_id"), "order_id", "left_anti"
    )
    updated_mart = mart.using(stg_orders=unchanged_orders.union(latest_updates))
    # Updated orders have a single header, and lines and customers are unchanged, so there are no new hot keys.
    updated_mart.hot_fact_keys = mart.hot_fact_keys
    builds = {
        "fct_order_old": mart["fct_order"],
        "fct_order_new": GOLD_MODELS["fct_order"](updated_mart),
    }
    warehouse.publish_tables(
        [TableWrite(df, name, "comparison") for name, df in builds.items()]
    )
    return compare_tables(
        spark,
        *(warehouse.location(name, "comparison") for name in builds),
        ["order_item_pk"]
    )
