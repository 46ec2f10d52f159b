"""Publish tables and views, with files under one target directory and one catalog namespace per layer."""

import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermart.functions.cleaning import literal
from ordermart.session import side_by_side
from ordermart.sources.swaps import SwapManager
from ordermart.storage import qualify_path, create_scratch_path

BeforeWriteHook = Callable[[str], None]
DuringWriteHook = Callable[[str, DataFrame], DataFrame]
# (table name, layer, schema as JSON, partition columns)
CatalogEntry = tuple[str, str | None, dict, Sequence[str]]

log = logging.getLogger(__name__)


class TableWrite(NamedTuple):
    """A pending table write: the new rows, the table name, and the layout passed to `apply_write_layout`."""

    rows: DataFrame
    name: str
    layer: str | None = None
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()


def apply_write_layout(
    df: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str]
) -> DataFrame:
    """Repartition and sort `df` for writing.

    `partition_by` creates one directory per value; rebalancing yields one file for a small partition and many for a
    skewed one. `cluster_by` sorts rows across and within files, so Parquet statistics allow data skipping. End it
    with a high-cardinality column if the leading columns are skewed.
    """
    if cluster_by:
        sort_columns = [*partition_by, *cluster_by]
        return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    return df.hint("rebalance", *partition_by) if partition_by else df


@dataclass(frozen=True)
class Warehouse:
    """A target folder. Table `gold.fct_order` is an external Parquet table at `<root>/gold/fct_order`."""

    spark: SparkSession
    root: str
    before_write: BeforeWriteHook | None = None
    while_writing: DuringWriteHook | None = None

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        target: str | None,
        before_write: BeforeWriteHook | None = None,
        while_writing: DuringWriteHook | None = None,
    ) -> "Warehouse":
        """Return the warehouse at `target`, or a temporary one in shared scratch space, deleted on application exit.

        `before_write` is called with each table's name before it is written, and can abort the run by raising.
        `while_writing` receives the name and DataFrame just before the write, and may add metrics or conditions.
        """
        root = (
            qualify_path(spark, target)
            if target
            else create_scratch_path(spark, "warehouse", expiring=True)
        )
        return cls(spark, root, before_write, while_writing)

    def location(self, name: str, layer: str | None = None) -> str:
        return f"{self.root}/{_namespace(layer)}/{name}"

    def announce(self, name: str) -> None:
        """Run the `before_write` hook and log progress. Call this before writing a table."""
        if self.before_write:
            self.before_write(name)
        log.info("Writing %s under %s", name, self.root)

    def watched(self, name: str, df: DataFrame) -> DataFrame:
        """Apply the `while_writing` hook, if any. Call this just before writing `df`."""
        return self.while_writing(name, df) if self.while_writing else df

    def publish_table(
        self,
        df: DataFrame,
        name: str,
        layer: str | None = None,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table and return the published table in the column order of `df`.

        If the write fails, the previous version is left intact. Otherwise it is archived under `<root>/replaced`.
        """
        return self.publish_tables(
            [TableWrite(df, name, layer, partition_by, cluster_by)]
        )[0]

    def publish_tables(self, tables: Sequence[TableWrite]) -> list[DataFrame]:
        """Publish tables concurrently, as in `publish_table`. No table is replaced unless all writes succeed."""
        for table in tables:
            self.announce(table.name)
            self._kind(self._qualify(table.name, table.layer))

        def write_to_staging(table_and_path: tuple[TableWrite, str]) -> None:
            table, staging_path = table_and_path
            df = self.watched(
                table.name,
                apply_write_layout(table.rows, table.partition_by, table.cluster_by),
            )
            df.write.parquet(staging_path, partitionBy=list(table.partition_by) or None)

        def read_published(table: TableWrite) -> DataFrame:
            published_df = self.spark.table(f"{_namespace(table.layer)}.{table.name}")
            return published_df.select(
                *(f"`{column}`" for column in table.rows.columns)
            )

        catalog_entries = [
            (
                table.name,
                table.layer,
                table.rows.schema.toNullable().jsonValue(),
                list(table.partition_by),
            )
            for table in tables
        ]
        with self.replacing_all(
            [(table.name, table.layer) for table in tables], catalog_entries
        ) as staging_paths:
            side_by_side(self.spark, write_to_staging, zip(tables, staging_paths))
        return list(map(read_published, tables))

    def replacing_all(
        self,
        tables: Sequence[tuple[str, str | None]],
        catalog_entries: Sequence[CatalogEntry] = (),
    ) -> AbstractContextManager[list[str]]:
        """Yield a staging path per (name, layer) pair. The current versions stay in place until all writes finish."""
        return self._swaps().replacing(_table_folders(tables), catalog_entries)

    def recover(
        self, tables: Sequence[tuple[str, str | None]] | None = None
    ) -> list[str]:
        """Complete table swaps interrupted by killed jobs, and return the affected table directories.

        If `tables` is given, only swaps involving one of them are recovered. No other job may replace those tables
        concurrently.
        """
        return self._swaps().finish_stopped(
            None if tables is None else _table_folders(tables)
        )

    def declare_table(
        self,
        name: str,
        layer: str | None,
        schema: StructType,
        location: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Register existing Parquet files as an external table without modifying them."""
        table = self._qualify(name, layer)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        if object_type := self._kind(table):
            self.spark.sql(f"DROP {object_type} {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION {literal(location)}"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(table)
        return self.spark.table(table)

    def publish_view(
        self, query: str, name: str, layer: str | None = None
    ) -> DataFrame:
        """Create or replace a permanent view. It is not materialized, so it always reflects the current tables."""
        view = self._qualify(name, layer)
        if self._kind(view) == "TABLE":
            self.spark.sql(f"DROP TABLE {view}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        return self.spark.table(view)

    def _swaps(self) -> SwapManager:
        def register_table(entry: CatalogEntry) -> None:
            name, layer, schema, partition_by = entry
            self.declare_table(
                name,
                layer,
                StructType.fromJson(schema),
                self.location(name, layer),
                partition_by,
            )

        return SwapManager(
            self.spark, self.root, partial(side_by_side, self.spark, register_table)
        )

    def _qualify(self, name: str, layer: str | None) -> str:
        namespace = _namespace(layer)
        if not self.spark.catalog.databaseExists(namespace):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {literal(f'{self.root}/{namespace}')}"
            )
        return f"{namespace}.{name}"

    def _kind(self, table: str) -> str | None:
        """Return "TABLE", "VIEW" or None if absent. Raise for a managed table, as replacing it would delete data."""
        catalog = self.spark.catalog
        if not catalog.tableExists(table):
            return None
        if (table_type := catalog.getTable(table).tableType) == "MANAGED":
            raise ValueError(
                f"{table} is a managed table, and replacing it would delete its data"
            )
        return "VIEW" if table_type == "VIEW" else "TABLE"


def _table_folders(tables: Sequence[tuple[str, str | None]]) -> list[str]:
    return [f"{_namespace(layer)}/{name}" for name, layer in tables]


def _namespace(layer: str | None) -> str:
    return layer.strip() if layer else "default"
