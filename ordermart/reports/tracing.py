"""Trace orders by id through the bronze and fact tables. Cost scales with the requested orders, not table size."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, when

from ordermart.functions.cleaning import strip
from ordermart.functions.money import total
from ordermart.models.gold import get_fact_join_keys
from ordermart.models.mart import MartSource, open_mart
from ordermart.session import side_by_side, union_all
from ordermart.sources.clustered import ROWS_PER_BUCKET, Keys, write_clustered
from ordermart.sources.warehouse import Warehouse

# Traced table -> name of its row count column in the summary.
TRACED_TABLES = {
    "raw_orders": "header_rows",
    "raw_order_items": "item_rows",
    "raw_order_payments": "payment_rows",
    "raw_order_reviews": "review_rows",
    "fct_order": "fact_rows",
}
# Source table -> (summary column, SQL expression to sum).
_AMOUNT_EXPRESSIONS = {
    "raw_order_items": ("billed", "coalesce(price, 0) + coalesce(freight_value, 0)"),
    "raw_order_payments": ("paid", "payment_value"),
    "fct_order": ("fact_cost", "total_item_cost"),
}
_LAYER, _KEY = "tracing", "_trimmed_id"


@dataclass(frozen=True)
class OrderTrace:
    """The trimmed, deduplicated order ids requested (`asked`) and their unmodified stored `rows` by table."""

    asked: DataFrame
    rows: Mapping[str, DataFrame]

    def summary(self) -> DataFrame:
        """Return row counts by table and billed, paid and fact totals for each requested id, even if not found."""

        def tag_with_source(df: DataFrame, table: str) -> DataFrame:
            amount_sql = (
                _AMOUNT_EXPRESSIONS[table][1]
                if table in _AMOUNT_EXPRESSIONS
                else "NULL"
            )
            return df.selectExpr(
                f"{strip('order_id')} AS order_id",
                f"'{table}' AS source",
                f"{amount_sql} AS amount",
            )

        tagged_df = union_all(
            tag_with_source(df, table)
            for table, df in {**self.rows, "asked": self.asked}.items()
        )
        source = col("source")
        return tagged_df.groupBy("order_id").agg(
            *(
                count_if(source == table).alias(name)
                for table, name in TRACED_TABLES.items()
            ),
            *(
                total(when(source == table, col("amount"))).alias(name)
                for table, (name, _) in _AMOUNT_EXPRESSIONS.items()
            ),
        )


def write_tracing_tables(
    spark: SparkSession,
    source: MartSource,
    target: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> None:
    """Copy the traced tables in full to `<target>/tracing`, clustered by trimmed order id. Replaces all or none."""
    mart = open_mart(spark, source)
    warehouse = Warehouse.at(spark, target)
    with warehouse.replacing_all(
        [(table, _LAYER) for table in TRACED_TABLES]
    ) as staging_paths:
        paths_by_table = dict(zip(TRACED_TABLES, staging_paths))
        join_keys = {
            "fct_order": get_fact_join_keys(
                mart["stg_order_items"], mart["stg_orders"], mart["stg_customers"]
            )
        }

        def write_table(table: str) -> None:
            keyed_df = mart[table].withColumn(_KEY, expr(strip("order_id")))
            write_clustered(
                keyed_df,
                paths_by_table[table],
                _KEY,
                rows_per_bucket,
                join_keys.get(table, ()),
            )

        side_by_side(spark, write_table, TRACED_TABLES)


def trace_orders(spark: SparkSession, target: str, orders: DataFrame) -> OrderTrace:
    """Look up the `order_id`s in `orders` in the `write_tracing_tables` output, ignoring duplicate and null ids.

    Ids are trimmed on both sides of the lookup, so rows with padded ids are found, as are rows that silver drops.
    """
    warehouse = Warehouse.at(spark, target)
    keys = Keys.of(_KEY, [orders.selectExpr(f"{strip('order_id')} AS {_KEY}").dropna()])
    matched_dfs = side_by_side(
        spark,
        lambda table: keys.read(warehouse.location(table, _LAYER)).drop(_KEY),
        TRACED_TABLES,
    )
    return OrderTrace(
        keys.values.toDF("order_id"), dict(zip(TRACED_TABLES, matched_dfs))
    )
