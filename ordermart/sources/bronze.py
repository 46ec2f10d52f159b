"""Bronze table storage: one Parquet file or directory per table, under a common base directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from ordermart.session import side_by_side, create_local_df
from ordermart.sources.exports import ManifestEntry, Manifest, get_loaded_rows
from ordermart.sources.schemas import SOURCE_SCHEMAS
from ordermart.sources.warehouse import Warehouse
from ordermart.storage import qualify_path, exists, listing_in_bulk, matching


def resolve_bronze_path(spark: SparkSession, base_dir: str, table: str) -> str:
    """Return `<base_dir>/<table>.parquet` if it exists, otherwise the loader's output path `<base_dir>/<table>`."""
    path = qualify_path(spark, f"{base_dir}/{table}")
    return f"{path}.parquet" if exists(spark, f"{path}.parquet") else path


def read_bronze(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read a bronze table's declared columns across all loaded drops."""
    schema = SOURCE_SCHEMAS[table]
    with listing_in_bulk(spark):
        return (
            spark.read.schema(schema)
            .parquet(resolve_bronze_path(spark, base_dir, table))
            .selectExpr(*schema.names)
        )


def register_source_table(warehouse: Warehouse, base_dir: str, table: str) -> None:
    """Register an existing bronze table in the catalog so that silver views can reference it."""
    spark = warehouse.spark
    location = resolve_bronze_path(spark, base_dir, table)
    if not exists(spark, location):
        raise FileNotFoundError(f"no bronze table at {location}")
    if matching(spark, f"{location}/drop_id=*"):
        register_loaded_table(warehouse, table, SOURCE_SCHEMAS[table], location)
    else:
        warehouse.declare_table(table, "bronze", SOURCE_SCHEMAS[table], location)


def register_loaded_table(
    warehouse: Warehouse, table: str, schema: StructType, location: str
) -> None:
    """Register a table written by the loader, partitioned by `drop_id`."""
    warehouse.declare_table(
        table, "bronze", with_drop_id(schema), location, partition_by=["drop_id"]
    )


def with_drop_id(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("drop_id", LongType())])


def write_drop_partitions(
    warehouse: Warehouse,
    records_df: DataFrame,
    manifest: Manifest,
    loaded_df: DataFrame,
    layer: str,
    after_write: Callable[[ManifestEntry], None] | None = None,
) -> None:
    """Overwrite the partition for each file listed in `loaded_df` (`drop_id`, `table_name`, `rows_loaded`).

    `records_df` is the output of `stage_records`. A table's new partitions replace the old ones only once all of them
    are written, and `after_write` is then called for that table.
    """
    spark = warehouse.spark
    # Recover interrupted table replacements first. Recovering later would discard this load along with the old rows.
    warehouse.recover([(entry.table, layer) for entry in manifest])
    min_rows_by_table = dict(
        loaded_df.groupBy("table_name").min("rows_loaded").collect()
    )

    def overwrite_partitions(entry: ManifestEntry, location: str) -> None:
        df = get_loaded_rows(records_df, entry, loaded_df)
        # Dynamic partition overwrite skips empty drops, so clear any that still have rows from an earlier load.
        if min_rows_by_table.get(entry.table) == 0 and exists(spark, location):
            existing_drops_df = (
                spark.read.schema(df.schema)
                .parquet(location)
                .select("drop_id")
                .distinct()
            )
            empty_drops_df = loaded_df.filter(
                (col("table_name") == entry.table) & (col("rows_loaded") == 0)
            )
            for (drop_id,) in existing_drops_df.join(
                empty_drops_df, "drop_id", "left_semi"
            ).collect():
                create_local_df(spark, [], entry.layout.schema).write.parquet(
                    f"{location}/drop_id={drop_id}", "overwrite"
                )
        writer = warehouse.watched(entry.table, df).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(location, "overwrite", "drop_id")

    def write_table(entry: ManifestEntry) -> None:
        warehouse.announce(entry.table)
        location = warehouse.location(entry.table, layer)
        if entry.table in min_rows_by_table or not exists(spark, location):
            overwrite_partitions(entry, location)
        if after_write:
            after_write(entry)

    side_by_side(spark, write_table, manifest)
