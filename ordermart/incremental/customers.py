"""Incremental updates to the customer dimension. Customer and order rows may arrive in either order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ordermart.models.gold import (
    select_customer_dim_columns,
    deduplicate_customers,
    with_order_count,
)
from ordermart.models.silver import stg_customers, stg_orders
from ordermart.sources.batches import BatchId, BatchLog, KeyedTable
from ordermart.sources.clustered import Keys
from ordermart.sources.warehouse import Warehouse
from ordermart.storage import materialize, working_folder


class CurrentCustomers:
    """Incrementally maintained customer dimension covering all applied batches.

    The dimension has one row per `customer_unique_id`. A separate compacted state table counts customer rows and orders
    per `customer_id`, so an order can be matched to a late-arriving customer row. Each batch is logged first, is
    committed when its dimension rows are written, and only then is merged into the state table. A partially failed
    batch therefore has no visible effect.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.arrivals = BatchLog(
            self.spark, warehouse.location("token_arrivals", "silver")
        )
        self.tokens = KeyedTable(
            self.spark, warehouse.location("token_counts", "silver"), ["customer_id"]
        )
        self.people = KeyedTable(
            self.spark,
            warehouse.location("current_dim_customers", "gold"),
            ["customer_unique_id"],
        )

    def apply(
        self, batch_id: BatchId, raw_customers: DataFrame, raw_orders: DataFrame
    ) -> None:
        """Merge a batch of bronze rows, upserting only customers with a new row or a newly matched order."""
        if self.people.has(batch_id):
            return
        customers = stg_customers(raw_customers)
        addresses = customers.select(
            "customer_unique_id", "customer_id", "customer_city", "customer_state"
        )
        with working_folder(self.spark) as work_dir:
            order_counts = self._count(
                batch_id, customers, stg_orders(raw_orders), 1, work_dir
            )
            if self.people.is_started():
                existing = self.people.fetch(
                    Keys.of("customer_unique_id", [order_counts, addresses], work_dir)
                )
                order_counts = order_counts.unionByName(
                    existing.select(*order_counts.columns)
                )
                addresses = addresses.unionByName(existing.select(*addresses.columns))
            self.people.replace(
                batch_id, _build_customer_dimension(addresses, order_counts)
            )

    def retract(
        self,
        batch_id: BatchId,
        raw_customers: DataFrame,
        raw_orders: DataFrame,
        fetch_remaining: Callable[[Keys], DataFrame],
    ) -> None:
        """Retract previously applied bronze rows.

        `fetch_remaining` returns the silver customer rows that remain for the given keys. A customer falls back to the
        address of their next `customer_id`, and is deleted from the dimension when their last row is retracted.
        """
        if self.people.has(batch_id):
            return
        customers = stg_customers(raw_customers)
        with working_folder(self.spark) as work_dir:
            deltas = self._count(
                batch_id, customers, stg_orders(raw_orders), -1, work_dir
            )
            affected_keys = Keys.of("customer_unique_id", [deltas, customers], work_dir)
            order_counts = deltas.unionByName(
                self.people.fetch(affected_keys).select(*deltas.columns)
            )
            self.people.replace(
                batch_id,
                _build_customer_dimension(fetch_remaining(affected_keys), order_counts),
                cleared=affected_keys.values,
            )

    def _count(
        self,
        batch_id: BatchId,
        customers: DataFrame,
        orders: DataFrame,
        sign: int,
        work_dir: str,
    ) -> DataFrame:
        """Log the batch's signed counts per `customer_id` and return the resulting `total_orders` deltas."""
        if (
            previous_batch_id := self.people.last_batch_id()
        ) is not None and not self.tokens.has(previous_batch_id):
            self.tokens.replace(
                previous_batch_id,
                _sum_counts(self._with_known(previous_batch_id, work_dir)),
            )
        # Orders are counted by `customer_id`, with a null `customer_unique_id`.
        orders = orders.selectExpr("customer_id", "string(NULL) AS customer_unique_id")
        grouped = (
            customers.select(*orders.columns).union(orders).groupBy(*orders.columns)
        )
        self.arrivals.append(batch_id, grouped.agg((sign * count("*")).alias("count")))
        return materialize(
            _order_count_deltas(
                materialize(self._with_known(batch_id, work_dir), work_dir)
            ),
            work_dir,
        )

    def _with_known(self, batch_id: BatchId, work_dir: str) -> DataFrame:
        """Union the batch's counts (flagged `is_new`) with the stored counts for the same `customer_id` values."""
        batch_counts = self.arrivals.read([batch_id]).withColumn("is_new", lit(True))
        if not self.tokens.is_started():
            return batch_counts
        stored_counts = self.tokens.fetch(
            Keys.of("customer_id", [batch_counts], work_dir)
        )
        return batch_counts.unionByName(stored_counts.withColumn("is_new", lit(False)))

    def read(self) -> DataFrame:
        return select_customer_dim_columns(self.people.current())


def _build_customer_dimension(addresses: DataFrame, counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("customer_unique_id").agg(
        F.sum("total_orders").alias("total_orders")
    )
    return select_customer_dim_columns(
        with_order_count(deduplicate_customers(addresses), totals),
        carry=["customer_id"],
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("customer_id", "customer_unique_id").agg(
        F.sum("count").alias("count")
    )


def _order_count_deltas(counts: DataFrame) -> DataFrame:
    """Compute `total_orders` deltas. Each (customer row, order) pair is counted when the later of the two arrives."""
    orders = counts.filter("customer_unique_id IS NULL")
    orders = orders.selectExpr("customer_id", "count AS orders", "is_new AS is_fresh")
    matched = (
        counts.filter("customer_unique_id IS NOT NULL")
        .join(orders, "customer_id")
        .filter("is_new OR is_fresh")
    )
    return matched.selectExpr("customer_unique_id", "count * orders AS total_orders")
