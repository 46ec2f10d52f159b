"""Unified access to all tables and models, whether stored or derived on demand."""

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ordermart.models import gold
from ordermart.models.silver import SILVER_MODELS, stg_order_updates
from ordermart.operators.joins import find_hot_values
from ordermart.session import create_local_df
from ordermart.sources.bronze import read_bronze
from ordermart.sources.schemas import SOURCE_SCHEMAS
from ordermart.sources.warehouse import Warehouse
from ordermart.storage import exists

GOLD_MODELS: dict[str, Callable[["Mart"], DataFrame]] = {
    "dim_customers": lambda mart: gold.dim_customers(
        mart["stg_customers"], mart["stg_orders"]
    ),
    "dim_products": lambda mart: gold.dim_products(
        mart["stg_products"], mart["stg_product_category"]
    ),
    "dim_date": lambda mart: gold.dim_date(mart.spark),
    "fct_order": lambda mart: gold.fct_order(
        mart["stg_order_items"],
        mart["stg_orders"],
        mart["stg_customers"],
        mart["stg_order_payments"],
        hot=mart.hot_fact_keys,
    ),
}
_OPTIONAL_MODELS: dict[str, Callable[["Mart"], DataFrame]] = {
    "stg_order_updates": lambda mart: stg_order_updates(mart["raw_order_updates"]),
    "dim_sellers": lambda mart: gold.dim_sellers(mart["stg_sellers"]),
}


def get_layer(name: str) -> str:
    return {"raw": "bronze", "stg": "silver"}.get(name.partition("_")[0], "gold")


class Mart:
    """Resolves model names to lazy DataFrames, e.g. `mart["stg_orders"]` or `mart["fct_order"]`.

    A model that is not stored is derived from its inputs, and Spark prunes the columns and joins that a job does not
    use. Every job can therefore run on bronze tables alone, but runs faster on a built warehouse.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame | None]):
        self.spark = spark
        self._stored = loader
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def over(
        cls, spark: SparkSession, bronze_dir: str, gold_dir: str | None = None
    ) -> "Mart":
        """Create a mart from the bronze tables in `bronze_dir` and any gold tables in `gold_dir`."""

        def load_table(name: str) -> DataFrame | None:
            if name in SOURCE_SCHEMAS:
                return read_bronze(spark, bronze_dir, name)
            if (
                gold_dir
                and name in GOLD_MODELS
                and exists(spark, f"{gold_dir}/{name}/_SUCCESS")
            ):
                return spark.read.parquet(f"{gold_dir}/{name}")
            return None

        return cls(spark, load_table)

    @classmethod
    def at(cls, warehouse: Warehouse) -> "Mart":
        """Create a mart that reads a target's tables by path, since catalog names point to the last target built."""
        return cls.over(
            warehouse.spark, f"{warehouse.root}/bronze", f"{warehouse.root}/gold"
        )

    @classmethod
    def published(
        cls, spark: SparkSession, layers: tuple[str, ...] = ("bronze", "silver", "gold")
    ) -> "Mart":
        """Create a mart from the catalog tables and views in `layers`. The other layers are derived."""
        return cls(
            spark,
            lambda name: (
                spark.table(f"{get_layer(name)}.{name}")
                if get_layer(name) in layers
                else None
            ),
        )

    @classmethod
    def of(cls, spark: SparkSession, dataframes: Mapping[str, DataFrame]) -> "Mart":
        """Create a mart from DataFrames keyed by table or model name. Missing bronze tables default to empty."""

        def load_table(name: str) -> DataFrame | None:
            if name in SOURCE_SCHEMAS and name not in dataframes:
                return create_local_df(spark, [], SOURCE_SCHEMAS[name])
            return dataframes.get(name)

        return cls(spark, load_table)

    def using(self, **overrides: DataFrame) -> "Mart":
        """Return a new mart with the given models overridden, e.g. with an incrementally maintained `fct_order`."""
        return Mart(
            self.spark,
            lambda name: overrides[name] if name in overrides else self._stored(name),
        )

    @cached_property
    def hot_fact_keys(self) -> list[list]:
        """The fact table's hot join keys, estimated on first access unless set. They affect its plan, not its result."""
        return find_hot_values(
            *gold.get_fact_join_keys(
                self["stg_order_items"], self["stg_orders"], self["stg_customers"]
            )
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            stored_df = self._stored(name)
            self._frames[name] = self._derive(name) if stored_df is None else stored_df
        return self._frames[name]

    def _derive(self, name: str) -> DataFrame:
        if name in SILVER_MODELS:
            return SILVER_MODELS[name](self[SILVER_MODELS[name].source])
        return (GOLD_MODELS | _OPTIONAL_MODELS)[name](self)


MartSource = str | Mart


def open_mart(spark: SparkSession, source: MartSource) -> Mart:
    """Resolve a job's source, either a mart or the path to a directory of bronze tables, to a `Mart`."""
    return source if isinstance(source, Mart) else Mart.over(spark, source)
