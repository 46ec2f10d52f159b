"""Roll back faulty drops from a built warehouse without the source exports or a full rebuild."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from ordermart.incremental.corrections import CORRECTIONS
from ordermart.models.mart import GOLD_MODELS, Mart, get_layer
from ordermart.operators.differences import count_differences
from ordermart.plans.build import CLUSTER_COLUMNS, build_inventory, publish_silver_views
from ordermart.quality.suite import quality_report
from ordermart.session import side_by_side, create_local_df
from ordermart.sources.bronze import register_source_table, with_drop_id
from ordermart.sources.clustered import Keys
from ordermart.sources.schemas import BRONZE_SCHEMAS
from ordermart.sources.warehouse import BeforeWriteHook, TableWrite, Warehouse
from ordermart.storage import (
    exists,
    matching,
    materialize,
    move,
    generate_version_name,
    working_folder,
)

_SUMMARY_SCHEMA = "table_name string, layer string, rows_before long, rows_after long, deleted_rows long, inserted_rows long"


def withdraw_drops(
    spark: SparkSession,
    target: str,
    drop_ids: Collection[int],
    before_write: BeforeWriteHook | None = None,
) -> DataFrame:
    """Remove the given drops and return the deleted and inserted row counts per table.

    Every table ends up matching a run over the remaining drops, but only the orders, customers and products that
    depend on a withdrawn row are recomputed. The drops' bronze partitions are archived under `withdrawn`, their ids
    are recorded in `bronze.withdrawn_drops`, and the quality checks are rerun. An id that is not in the target changes
    no table, and a later load may restore a withdrawn drop.

    Gold is corrected before the bronze rows are removed, so after a failure at any point, retry with the same ids.
    """
    warehouse = Warehouse.at(spark, target, before_write)
    warehouse.recover()
    if missing_tables := [
        name
        for name in GOLD_MODELS
        if not exists(spark, warehouse.location(name, "gold"))
    ]:
        raise FileNotFoundError(
            f"{warehouse.root} has not been built: it lacks {', '.join(missing_tables)}"
        )
    counts_before = _row_counts(warehouse)
    diff_counts = _apply_gold_corrections(warehouse, drop_ids)
    archive_drop_partitions(warehouse, dict.fromkeys(BRONZE_SCHEMAS, drop_ids))

    mart = Mart.at(warehouse)
    publish_silver_views(warehouse)
    for name in GOLD_MODELS:
        warehouse.declare_table(
            name, "gold", mart[name].schema, warehouse.location(name, "gold")
        )
    warehouse.publish_table(quality_report(spark, mart), "quality_report", "quality")
    # The remaining tables need no diff: bronze only loses whole files, and uncorrected gold tables are unchanged.
    summary_rows = [
        (
            name,
            get_layer(name),
            counts_before[name],
            count_after,
            *diff_counts.get(name, (counts_before[name] - count_after, 0)),
        )
        for name, count_after in _row_counts(warehouse).items()
    ]
    return create_local_df(spark, summary_rows, _SUMMARY_SCHEMA)


def _row_counts(warehouse: Warehouse) -> dict[str, int]:
    return dict(
        build_inventory(Mart.at(warehouse), [*BRONZE_SCHEMAS, *GOLD_MODELS])
        .select("model", "row_count")
        .collect()
    )


def _apply_gold_corrections(
    warehouse: Warehouse, drop_ids: Collection[int]
) -> dict[str, tuple[int, int]]:
    """Publish the corrected gold tables together with the withdrawn ids, and return (deleted, inserted) row counts."""
    spark = warehouse.spark
    old_mart = Mart.at(warehouse)
    bronze_tables = {
        name: spark.read.schema(with_drop_id(schema)).parquet(
            warehouse.location(name, "bronze")
        )
        for name, schema in BRONZE_SCHEMAS.items()
    }
    is_withdrawn = coalesce(col("drop_id").isin(list(drop_ids)), lit(False))
    withdrawn_mart, retained_mart = (
        Mart.of(
            spark, {name: df.filter(condition) for name, df in bronze_tables.items()}
        )
        for condition in (is_withdrawn, ~is_withdrawn)
    )

    def fetch_retained_rows(model: str, keys: Keys) -> DataFrame:
        return keys.among(retained_mart[model])

    with working_folder(spark) as work_dir:

        def prepare_correction(name: str) -> tuple[TableWrite, Keys, DataFrame] | None:
            keys, recomputed_df = CORRECTIONS[name](
                withdrawn_mart, fetch_retained_rows, work_dir
            )
            if keys.is_empty:
                return None
            table = TableWrite(
                keys.not_among(old_mart[name]).unionByName(recomputed_df),
                name,
                "gold",
                (),
                CLUSTER_COLUMNS.get(name, ()),
            )
            return table, keys, materialize(keys.among(old_mart[name]), work_dir)

        def count_changes(
            correction: tuple[TableWrite, Keys, DataFrame],
        ) -> tuple[str, tuple[int, int]]:
            table, keys, old_df = correction
            return table.name, tuple(
                count_differences(
                    old_df, keys.among(Mart.at(warehouse)[table.name])
                ).first()
            )

        corrections = list(
            filter(None, side_by_side(spark, prepare_correction, CORRECTIONS))
        )
        warehouse.publish_tables(
            [
                *(table for table, _, _ in corrections),
                _build_withdrawn_drops_table(warehouse, drop_ids),
            ]
        )
        return dict(side_by_side(spark, count_changes, corrections))


def _build_withdrawn_drops_table(
    warehouse: Warehouse, drop_ids: Collection[int]
) -> TableWrite:
    spark = warehouse.spark
    location = warehouse.location("withdrawn_drops", "bronze")
    new_ids_df = create_local_df(spark, zip(drop_ids), "drop_id long")
    all_ids_df = (
        new_ids_df.union(spark.read.parquet(location))
        if exists(spark, location)
        else new_ids_df
    )
    return TableWrite(all_ids_df.distinct(), "withdrawn_drops", "bronze")


def archive_drop_partitions(
    warehouse: Warehouse, drop_ids: Mapping[str, Collection[int]]
) -> None:
    """Move the partitions for `drop_ids`, keyed by bronze table, to the target's `withdrawn` archive folder."""
    spark = warehouse.spark
    archive_dir = f"{warehouse.root}/withdrawn/{generate_version_name()}"

    def archive_table_partitions(table: str) -> None:
        warehouse.announce(table)
        partitions = {f"drop_id={drop_id}" for drop_id in drop_ids[table]}
        for folder in matching(
            spark, f"{warehouse.location(table, 'bronze')}/drop_id=*"
        ):
            if (partition := folder.rpartition("/")[2]) in partitions:
                move(spark, folder, f"{archive_dir}/{table}/{partition}")
        register_source_table(warehouse, f"{warehouse.root}/bronze", table)

    side_by_side(spark, archive_table_partitions, drop_ids)
