"""All-or-nothing replacement of every table in a live warehouse."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermart.models.mart import GOLD_MODELS, Mart, MartSource, open_mart
from ordermart.plans.build import CLUSTER_COLUMNS, build_inventory, publish_silver_views
from ordermart.sources.exports import (
    MANIFEST,
    MAX_BAD_RECORDS,
    Manifest,
    manifest_glob,
    stage_and_validate,
    get_loaded_rows,
    read_files,
)
from ordermart.sources.schemas import BRONZE_SCHEMAS
from ordermart.sources.warehouse import TableWrite, Warehouse, DuringWriteHook
from ordermart.storage import working_folder


@dataclass(frozen=True)
class PreparedExports:
    """Pending table writes built from export files that have already been parsed and validated."""

    tables: Sequence[TableWrite]


def import_bronze(spark: SparkSession, source: MartSource, target: str) -> None:
    """Copy the source's nine bronze tables into the target, replacing either all of its bronze tables or none."""
    mart = open_mart(spark, source)
    Warehouse.at(spark, target).publish_tables(
        [TableWrite(mart[name], name, "bronze") for name in BRONZE_SCHEMAS]
    )


@contextmanager
def prepare_exports(
    spark: SparkSession,
    exports: str,
    manifest: Manifest = MANIFEST,
    max_bad_records: int = MAX_BAD_RECORDS,
) -> Iterator[PreparedExports]:
    """Snapshot an export folder once, for reuse across any number of `replace_warehouse` attempts within the block."""
    with working_folder(spark) as work_dir:
        files = read_files(spark, exports, manifest_glob(manifest), work_dir)
        records, report = stage_and_validate(
            exports, files, manifest, max_bad_records, work_dir
        )
        loaded_tables = {
            entry.table: get_loaded_rows(
                records, entry, report.filter("status = 'loaded'")
            )
            for entry in manifest
        }
        mart = Mart.of(spark, loaded_tables)
        bronze_writes = [
            TableWrite(
                mart[name], name, "bronze", ["drop_id"] if name in loaded_tables else []
            )
            for name in BRONZE_SCHEMAS
        ]
        gold_writes = [
            TableWrite(
                mart[name], name, "gold", cluster_by=CLUSTER_COLUMNS.get(name, ())
            )
            for name in GOLD_MODELS
        ]
        yield PreparedExports(
            [*bronze_writes, *gold_writes, TableWrite(report, "load_report", "bronze")]
        )


def replace_warehouse(
    spark: SparkSession,
    exports: str | PreparedExports,
    target: str | None = None,
    manifest: Manifest = MANIFEST,
    max_bad_records: int = MAX_BAD_RECORDS,
    while_writing: DuringWriteHook | None = None,
) -> DataFrame:
    """Fully refresh the target from `exports`, and return an inventory of its nine bronze and four gold tables.

    Unlike a load, this removes all earlier drops, and a table with no data in any drop becomes empty. The thirteen
    tables and the load report are staged alongside the live ones and swapped in only after every write completes. If
    any write fails, its error is raised, every table and silver view still returns its old rows, and the job is safe
    to rerun. `while_writing` receives each table's rows during the write and can add a condition that aborts it.

    `exports` is a folder path or, for callers that retry, the result of `prepare_exports`. In the latter case, pass
    `manifest` and `max_bad_records` to `prepare_exports` instead.
    """
    warehouse = Warehouse.at(spark, target, while_writing=while_writing)
    warehouse.recover()
    with ExitStack() as stack:
        if not isinstance(exports, PreparedExports):
            exports = stack.enter_context(
                prepare_exports(spark, exports, manifest, max_bad_records)
            )
        warehouse.publish_tables(exports.tables)
    publish_silver_views(warehouse)
    return build_inventory(Mart.at(warehouse), [*BRONZE_SCHEMAS, *GOLD_MODELS])
