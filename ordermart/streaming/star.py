"""Incrementally maintain a star schema from incoming CSV exports."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from ordermart.incremental.star import IncrementalStarSchema
from ordermart.plans.withdraw import archive_drop_partitions
from ordermart.reports.sales import sales_and_payments
from ordermart.session import create_local_df
from ordermart.sources.batches import BatchLog
from ordermart.sources.exports import MANIFEST, MAX_BAD_RECORDS, Manifest
from ordermart.sources.schemas import BRONZE_SCHEMAS
from ordermart.sources.warehouse import BeforeWriteHook, Warehouse
from ordermart.streaming.files import run_ingestion_stream
from ordermart.streaming.running import StreamConfig
from ordermart.storage import generate_version_name

_FILE_LOG = "star_file_log"


def stream_star(
    spark: SparkSession,
    exports_folder: str,
    target: str | None = None,
    pace: StreamConfig = StreamConfig(),
    manifest: Manifest = MANIFEST,
    max_bad_records: int = MAX_BAD_RECORDS,
) -> DataFrame:
    """Ingest exports, update the star schema after each batch, and return the sales and payments report.

    Files are validated and loaded as in `stream_ingest_files`, and may arrive in any order: a line enters the fact
    table once its header and customer row exist, and late-arriving payments, customer rows, products and translations
    update the stored rows. Reports can query `gold.fct_order` and the three dimensions by name while the stream runs.
    """
    warehouse = Warehouse.at(spark, target)
    star = IncrementalStarSchema(warehouse)
    if star.is_started():
        _complete_pending_withdrawal(star)
        star.publish()
    run_ingestion_stream(
        warehouse,
        "star",
        _FILE_LOG,
        exports_folder,
        pace,
        manifest,
        max_bad_records,
        star.apply,
    )
    if not star.is_started():
        star.apply("empty", {})
    return sales_and_payments(spark, star.mart())


def withdraw_streamed_drops(
    spark: SparkSession,
    target: str,
    drop_ids: Collection[int],
    before_write: BeforeWriteHook | None = None,
) -> DataFrame:
    """Retract drops from the star schema maintained by `stream_star`, and return the updated sales and payments report.

    The stream must not be running. It needs no checkpoint reset and does not reload the withdrawn files; a file that
    arrives later in a withdrawn drop is loaded normally. Only the affected orders, customers and products are read and
    written. The bronze partitions are archived under `withdrawn`. Unknown or already withdrawn drops are ignored.

    The files are first recorded in `bronze/star_withdrawals` as a write-ahead log, so an interrupted withdrawal is
    completed by the next withdrawal or stream start.
    """
    star = IncrementalStarSchema(Warehouse.at(spark, target, before_write))
    file_log = BatchLog(spark, star.warehouse.location(_FILE_LOG, "bronze"))
    withdrawal_log = _get_withdrawal_log(star)
    if not file_log.is_started():
        raise FileNotFoundError(f"no stream has loaded a star at {star.warehouse.root}")
    _complete_pending_withdrawal(star)
    if star.unfinished():
        raise RuntimeError(
            "the stream was stopped within a batch: let it catch up before withdrawing"
        )
    loaded_df = file_log.read().filter(
        col("drop_id").isin(list(drop_ids)) & (col("rows_loaded") > 0)
    )
    files_df = loaded_df.select("table_name", "drop_id")
    # Safe to collect: at most one row per bronze table and requested drop.
    if pending_files := (
        files_df.subtract(withdrawal_log.read())
        if withdrawal_log.is_started()
        else files_df
    ).collect():
        withdrawal_log.append(
            f"withdrawal-{generate_version_name()}",
            create_local_df(spark, pending_files, files_df.schema).coalesce(1),
        )
        _complete_pending_withdrawal(star)
    return sales_and_payments(spark, star.mart())


def _get_withdrawal_log(star: IncrementalStarSchema) -> BatchLog:
    return BatchLog(star.spark, star.warehouse.location("star_withdrawals", "bronze"))


def _complete_pending_withdrawal(star: IncrementalStarSchema) -> None:
    """Finish the last logged withdrawal, updating the star schema before archiving the bronze partitions."""
    log = _get_withdrawal_log(star)
    if (batch_id := log.last_batch_id()) is None:
        return
    drop_ids_by_table = dict(
        log.read([batch_id]).groupBy("table_name").agg(collect_set("drop_id")).collect()
    )

    def read_withdrawn_rows(table: str) -> DataFrame:
        paths = (
            f"{star.warehouse.location(table, 'bronze')}/drop_id={drop_id}"
            for drop_id in drop_ids_by_table[table]
        )
        return star.spark.read.schema(BRONZE_SCHEMAS[table]).parquet(
            *paths, recursiveFileLookup=True
        )

    star.retract(
        batch_id,
        (
            {}
            if star.finished.has(batch_id)
            else {table: read_withdrawn_rows(table) for table in drop_ids_by_table}
        ),
    )
    archive_drop_partitions(star.warehouse, drop_ids_by_table)
