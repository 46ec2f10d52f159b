"""Incremental updates to order headers and the fact table from the change feed of re-exported headers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from ordermart.incremental.corrections import facts_of
from ordermart.models.gold import get_fact_join_keys
from ordermart.models.mart import Mart
from ordermart.models.silver import stg_order_updates
from ordermart.operators.rows import deduplicate_by_key
from ordermart.session import side_by_side
from ordermart.sources.batches import BatchId, KeyedLog, KeyedTable
from ordermart.sources.clustered import Keys
from ordermart.sources.warehouse import Warehouse
from ordermart.storage import working_folder

# Static models joined to changed order headers, mapped to their lookup keys.
_STATIC_TABLE_KEYS = {
    "stg_order_items": "order_id",
    "stg_order_payments": "order_id",
    "stg_customers": "customer_id",
}


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest cleaned update for each order by `exported_at`, breaking ties by highest `update_id`."""
    return deduplicate_by_key(
        updates, ["order_id"], [desc("exported_at"), desc("update_id")]
    )


class CurrentOrders:
    """Silver order headers where each order's latest update replaces all of its rows, regardless of arrival order.

    Updates are ranked by `exported_at`, then `update_id`. Any update supersedes rows from the initial load.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = KeyedTable(
            warehouse.spark,
            warehouse.location("current_orders", "silver"),
            ["order_id"],
        )

    def start(self, orders: DataFrame) -> None:
        """Write the initial silver order headers. Does nothing if already initialized."""
        self.table.start(
            orders.selectExpr(
                "*", "bigint(NULL) AS update_id", "timestamp(NULL) AS exported_at"
            )
        )

    def apply(self, batch_id: BatchId, raw_updates: DataFrame) -> None:
        """Upsert a batch of raw updates, writing only orders that are new or newer than the stored version."""
        if self.table.has(batch_id):
            return
        updates = stg_order_updates(raw_updates)
        with working_folder(self.table.spark) as work_dir:
            stored_versions = self.table.fetch(
                Keys.of("order_id", [updates], work_dir)
            ).dropna(subset="update_id")
            stored_versions = stored_versions.selectExpr(
                "order_id", "struct(exported_at, update_id) AS held_version"
            )
            is_newer = (
                "held_version IS NULL OR held_version < struct(exported_at, update_id)"
            )
            upserts = (
                get_latest_updates(updates)
                .join(stored_versions, "order_id", "left")
                .filter(is_newer)
            )
            self.table.replace(batch_id, upserts.drop("held_version"))

    def read(self) -> DataFrame:
        """Return the silver columns plus `update_id`, which is null for rows from the initial load."""
        return self.table.current().drop("exported_at")


class CurrentFact:
    """Order-line fact table built on `CurrentOrders`. Each batch reads, recomputes and writes only changed orders.

    Line items, payments and customers are a static snapshot of the mart taken at initialization. Use
    `IncrementalStarSchema` to process changes to those tables as well.
    """

    def __init__(self, warehouse: Warehouse, mart: Mart):
        self.mart = mart
        self.orders = CurrentOrders(warehouse)
        self.table = KeyedTable(
            warehouse.spark,
            warehouse.location("current_fct_order", "gold"),
            ["order_id"],
        )
        self.at_rest = {
            model: KeyedLog(
                warehouse.spark,
                warehouse.location(f"{model}_by_{key}", "silver"),
                [key],
            )
            for model, key in _STATIC_TABLE_KEYS.items()
        }

    def start(self) -> None:
        """Write the mart's fact table and its upstream models, keyed for lookup. Does nothing if already initialized."""
        join_keys = get_fact_join_keys(
            self.mart["stg_order_items"],
            self.mart["stg_orders"],
            self.mart["stg_customers"],
        )
        initializers = {
            "stg_orders": self.orders.start,
            "fct_order": partial(self.table.start, joined_on=join_keys),
        }
        initializers |= {model: log.start for model, log in self.at_rest.items()}
        side_by_side(
            self.mart.spark,
            lambda model: initializers[model](self.mart[model]),
            initializers,
        )

    def apply(self, batch_id: BatchId, raw_updates: DataFrame) -> None:
        """Upsert a batch of raw updates into the order headers, then recompute the fact rows for changed orders."""
        if self.table.has(batch_id):
            return
        self.orders.apply(batch_id, raw_updates)
        # Read the current headers rather than this batch's: newer updates may have arrived before a late retry.
        fetchers = {"stg_orders": self.orders.table.fetch}
        # Inexact fetches are safe because the joins to those headers filter out rows for other orders.
        fetchers |= {
            model: partial(log.fetch, exact=False)
            for model, log in self.at_rest.items()
        }
        with working_folder(self.mart.spark) as work_dir:
            changed_keys = Keys.of(
                "order_id", [self.orders.table.keys_of(batch_id)], work_dir
            )
            facts = facts_of(
                changed_keys, lambda model, keys: fetchers[model](keys), work_dir
            )
            self.table.replace(batch_id, facts, cleared=changed_keys.values)

    def read(self) -> DataFrame:
        return self.table.current()
