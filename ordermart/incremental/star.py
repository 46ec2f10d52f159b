"""Incremental maintenance of the star schema as bronze rows are inserted or retracted, in any table and any order."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from ordermart.incremental.corrections import CORRECTIONS
from ordermart.incremental.customers import CurrentCustomers
from ordermart.models.gold import dim_date
from ordermart.models.mart import Mart
from ordermart.models.silver import SILVER_MODELS
from ordermart.session import side_by_side, create_local_df
from ordermart.sources.batches import BatchId, BatchLog, KeyedLog, KeyedTable
from ordermart.sources.clustered import Keys
from ordermart.sources.warehouse import Warehouse
from ordermart.storage import exists, working_folder

# Upstream bronze tables of each incrementally updated gold table.
SOURCE_TABLES = {
    "dim_customers": {"raw_customers", "raw_orders"},
    "dim_products": {"raw_products", "raw_product_category"},
    "fct_order": {
        "raw_order_items",
        "raw_orders",
        "raw_customers",
        "raw_order_payments",
    },
}

# Maps each (silver model, lookup key) used by the corrections to the columns they need.
ACCESS_PATHS = {
    ("stg_order_items", "order_id"): ["*"],
    ("stg_order_payments", "order_id"): [
        "order_id",
        "payment_sequential",
        "payment_value",
    ],
    ("stg_orders", "order_id"): ["*"],
    ("stg_orders", "customer_id"): ["customer_id", "order_id"],
    ("stg_customers", "customer_id"): ["customer_id", "customer_unique_id"],
    ("stg_customers", "customer_unique_id"): [
        "customer_unique_id",
        "customer_id",
        "customer_city",
        "customer_state",
    ],
    ("stg_products", "product_id"): ["*"],
    ("stg_products", "product_category_name"): ["product_category_name", "product_id"],
    ("stg_product_category", "product_category_name"): ["*"],
}


class IncrementalStarSchema:
    """Maintains the four gold tables incrementally, matching a full rebuild after every batch.

    Incoming rows are cleaned and stored by join key, so they can be matched with late-arriving rows at any time.
    A batch reads only the rows reachable from its keys, and writes only the affected orders, products and customers.
    Customer order counts are incremented rather than recomputed, so a customer with millions of orders costs no more
    than any other. Retracted rows are logged in the same way, and each cancels one identical inserted row.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.arrived, self.departed = self._logs("arrived"), self._logs("departed")
        self.customers = CurrentCustomers(warehouse)
        self.tables = {
            "dim_customers": self.customers.people,
            "dim_products": KeyedTable(
                self.spark,
                warehouse.location("live_dim_products", "gold"),
                ["product_id"],
            ),
            "fct_order": KeyedTable(
                self.spark, warehouse.location("live_fct_order", "gold"), ["order_id"]
            ),
        }
        # A batch commits by logging each table's view query. Readers use those queries, so never see a partial batch.
        self.finished = BatchLog(self.spark, warehouse.location("live_batches", "gold"))

    def is_started(self) -> bool:
        return self.finished.is_started()

    def apply(self, batch_id: BatchId, bronze_tables: Mapping[str, DataFrame]) -> None:
        """Apply a batch of new rows, keyed by bronze table name, and publish the updated star schema.

        Every step is idempotent, so recover from a failure by applying the same batch again. Until then, readers
        see the state from before the batch.
        """
        self._take(batch_id, bronze_tables, is_leaving=False)
        self.publish()

    def retract(
        self, batch_id: BatchId, bronze_tables: Mapping[str, DataFrame]
    ) -> None:
        """Retract previously applied rows, keyed by bronze table name, and publish the star schema without them.

        Each row must have been applied at least as often as it is retracted; applying twice and retracting once leaves
        one copy. The batch needs its own ID, and is retried after a failure like any other.
        """
        self._take(batch_id, bronze_tables, is_leaving=True)
        self.publish(fact_first=True)

    def unfinished(self) -> set[str]:
        """Return the IDs of batches left partially written by a failure."""
        logs = [*self.arrived.values(), *self.departed.values(), *self.tables.values()]
        latest_batch_ids = {log.last_batch_id() for log in logs} - {None}
        return {
            batch_id for batch_id in latest_batch_ids if not self.finished.has(batch_id)
        }

    def publish(self, fact_first: bool = False) -> None:
        """Point the gold views in the catalog at the committed batches.

        To avoid dangling foreign keys, the fact table is published last after inserts and first after retractions.
        """
        dim_date_path = self.warehouse.location("dim_date", "gold")
        if exists(self.spark, dim_date_path):
            self.warehouse.declare_table(
                "dim_date",
                "gold",
                self.spark.read.parquet(dim_date_path).schema,
                dim_date_path,
            )
        else:
            self.warehouse.publish_table(dim_date(self.spark), "dim_date", "gold")
        queries = self._queries()
        for name in reversed(self.tables) if fact_first else self.tables:
            self.warehouse.publish_view(queries[name], name, "gold")

    def mart(self) -> Mart:
        """Return a mart over the target's bronze tables and this star schema, for use by reports and assertions."""
        gold_tables = {
            name: self.spark.sql(query) for name, query in self._queries().items()
        }
        return Mart.at(self.warehouse).using(**gold_tables)

    def _queries(self) -> dict[str, str]:
        return dict(self.finished.read([self.finished.last_batch_id()]).collect())

    def _logs(self, kind: str) -> dict[tuple[str, str], KeyedLog]:
        return {
            (model, key): KeyedLog(
                self.spark,
                self.warehouse.location(f"{kind}_{model}_by_{key}", "silver"),
                [key],
            )
            for model, key in ACCESS_PATHS
        }

    def _take(
        self,
        batch_id: BatchId,
        bronze_tables: Mapping[str, DataFrame],
        is_leaving: bool,
    ) -> None:
        if not self.finished.has(batch_id):
            self._store(batch_id, bronze_tables, is_leaving)
            # A customer's minimum customer_id is stored only as a tie-breaker between addresses.
            queries = [
                (name, table.view_query(without=["customer_id"]))
                for name, table in self.tables.items()
            ]
            self.finished.append(
                batch_id,
                create_local_df(
                    self.spark, queries, "model string, query string"
                ).coalesce(1),
            )

    def _store(
        self,
        batch_id: BatchId,
        bronze_tables: Mapping[str, DataFrame],
        is_leaving: bool,
    ) -> None:
        changes = Mart.of(self.spark, bronze_tables)
        logs = self.departed if is_leaving else self.arrived

        def append_to_log(path: tuple[str, str]) -> None:
            logs[path].append(batch_id, changes[path[0]].select(*ACCESS_PATHS[path]))

        def update_table(name: str) -> None:
            self.warehouse.announce(name)
            if name == "dim_customers" and is_leaving:
                fetch_remaining = partial(self._fetch, "stg_customers")
                self.customers.retract(
                    batch_id,
                    changes["raw_customers"],
                    changes["raw_orders"],
                    fetch_remaining,
                )
            elif name == "dim_customers":
                self.customers.apply(
                    batch_id, changes["raw_customers"], changes["raw_orders"]
                )
            elif not self.tables[name].has(batch_id):
                with working_folder(self.spark) as work_dir:
                    affected_keys, updated_df = CORRECTIONS[name](
                        changes, self._fetch, work_dir
                    )
                    self.tables[name].replace(
                        batch_id, updated_df, cleared=affected_keys.values
                    )

        side_by_side(
            self.spark,
            append_to_log,
            [
                path
                for path in ACCESS_PATHS
                if SILVER_MODELS[path[0]].source in bronze_tables
            ],
        )
        stale_tables = [
            name
            for name, table in self.tables.items()
            if SOURCE_TABLES[name] & set(bronze_tables) or not table.is_started()
        ]
        side_by_side(self.spark, update_table, stale_tables)

    def _fetch(self, model: str, keys: Keys) -> DataFrame:
        insert_log = self.arrived[model, keys.name]
        retract_log = self.departed[model, keys.name]
        if not insert_log.is_started():
            return Mart.of(self.spark, {})[model]
        return (
            insert_log.fetch(keys).exceptAll(retract_log.fetch(keys))
            if retract_log.is_started()
            else insert_log.fetch(keys)
        )
