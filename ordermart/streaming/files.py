"""Streaming ingestion of CSV exports into the bronze layer."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, expr

from ordermart.session import create_local_df, union_all
from ordermart.sources.batches import BatchLog
from ordermart.sources.csv import CsvFiles, scan_lines
from ordermart.sources.exports import (
    DROP_NAME_PATTERN,
    MANIFEST,
    MAX_BAD_RECORDS,
    Manifest,
    stage_records,
    drop_id,
    manifest_glob,
    get_loaded_rows,
    count_records,
)
from ordermart.sources.loader import write_and_register_tables
from ordermart.sources.warehouse import Warehouse
from ordermart.storage import qualify_path, materialize, working_folder
from ordermart.streaming.running import StreamConfig, run_batches

_SUMMARY_COLUMNS = ("files_loaded", "files_rejected", "rows_loaded", "bad_records")


def stream_ingest_files(
    spark: SparkSession,
    exports_folder: str,
    target: str | None = None,
    pace: StreamConfig = StreamConfig(),
    manifest: Manifest = MANIFEST,
    max_bad_records: int = MAX_BAD_RECORDS,
) -> DataFrame:
    """Ingest files from numbered drop directories and return a load summary per bronze table.

    Files must be complete when they arrive. A file that exceeds `max_bad_records` is rejected entirely without blocking
    other files. `bronze/file_log` records each file's load status. Each file maps to exactly one table partition, so a
    replayed batch overwrites its own rows.
    """
    warehouse = Warehouse.at(spark, target)
    log = run_ingestion_stream(
        warehouse,
        "bronze_files",
        "file_log",
        exports_folder,
        pace,
        manifest,
        max_bad_records,
    )
    if not log.is_started():
        tables_df = create_local_df(
            spark, [(entry.table,) for entry in manifest], "table_name string"
        )
        return tables_df.selectExpr(
            "table_name", *(f"0L AS {name}" for name in _SUMMARY_COLUMNS)
        )
    load_stats_df = (
        log.read()
        .groupBy("table_name")
        .agg(
            count_if("is_loaded").alias("files_loaded"),
            count_if(~col("is_loaded")).alias("files_rejected"),
            F.sum("bad_records").alias("bad_records"),
        )
    )
    row_counts_df = union_all(
        spark.read.schema(entry.layout.schema)
        .parquet(warehouse.location(entry.table, "bronze"))
        .selectExpr(f"'{entry.table}' AS table_name", "count(*) AS rows_loaded")
        for entry in manifest
    )
    return (
        row_counts_df.join(load_stats_df, "table_name", "left")
        .fillna(0)
        .select("table_name", *_SUMMARY_COLUMNS)
    )


def run_ingestion_stream(
    warehouse: Warehouse,
    name: str,
    log_name: str,
    exports_folder: str,
    pace: StreamConfig,
    manifest: Manifest,
    max_bad_records: int,
    on_batch_loaded: Callable[[int, Mapping[str, DataFrame]], None] | None = None,
) -> BatchLog:
    """Run the stream `name`, which loads incoming files into bronze, and return the log of file load statuses.

    `on_batch_loaded` receives each batch's ID and new rows, keyed by table, before the batch is committed. It must be
    idempotent.
    """
    spark = warehouse.spark
    log = BatchLog(warehouse.spark, warehouse.location(log_name, "bronze"))
    tables_df = create_local_df(
        spark,
        [(entry.file_name, entry.table) for entry in manifest],
        "file_name string, table_name string",
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if log.has(batch_id):
            return
        with working_folder(spark) as work_dir:
            files = CsvFiles.of(batch_df, work_dir)
            records = stage_records(files, manifest, work_dir)
            new_files_df = files.listing.select(drop_id("folder"), "file_name").join(
                tables_df, "file_name"
            )
            counts_df = new_files_df.join(
                count_records(records), ["drop_id", "file_name"], "left"
            ).fillna(0)
            status_df = counts_df.selectExpr(
                "drop_id",
                "table_name",
                f"bad_records <= {max_bad_records} AS is_loaded",
                "records - bad_records AS rows_loaded",
                "bad_records",
            )
            status_df = materialize(status_df, work_dir)
            write_and_register_tables(
                warehouse, records, manifest, status_df.filter("is_loaded")
            )
            if on_batch_loaded:
                loaded_df = status_df.filter("is_loaded AND rows_loaded > 0")
                (table_names,) = loaded_df.agg(collect_set("table_name")).first()
                entries = (entry for entry in manifest if entry.table in table_names)
                on_batch_loaded(
                    batch_id,
                    {
                        entry.table: get_loaded_rows(records, entry, loaded_df)
                        for entry in entries
                    },
                )
            log.append(
                batch_id,
                status_df.withColumn(
                    "rows_loaded", expr("if(is_loaded, rows_loaded, 0)")
                ),
            )

    lines_df = scan_lines(
        pace.reader(spark),
        f"{qualify_path(spark, exports_folder)}/[-0-9]*",
        manifest_glob(manifest),
    )
    run_batches(
        warehouse,
        name,
        lines_df.filter(col("path").rlike(f"/{DROP_NAME_PATTERN}/[^/]*$")),
        load_batch,
        pace,
    )
    return log
