"""Load CSV exports into bronze tables.

Every file is validated before anything is written, so a file that exceeds the bad-record threshold never affects
existing rows. Bronze tables are partitioned by `drop_id`, so reloading a drop overwrites only its own partition.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from ordermart.session import side_by_side, create_local_df, union_all
from ordermart.sources.bronze import register_loaded_table, write_drop_partitions
from ordermart.sources.csv import CsvFiles, CsvLayout, filter_valid_rows, scan_lines
from ordermart.sources.evolution import TEXT_LAYER, load_as_text
from ordermart.sources.exports import (
    MANIFEST,
    MAX_BAD_RECORDS,
    ManifestEntry,
    Manifest,
    stage_records,
    get_staged_rows,
    manifest_glob,
    stage_and_validate,
    list_drops,
    read_files,
    validate_records,
    summarize_files,
)
from ordermart.sources.inference import infer_schema
from ordermart.sources.progress import RunCheckpoint
from ordermart.sources.warehouse import BeforeWriteHook, Warehouse
from ordermart.storage import exists, matching, materialize, working_folder


class TooManyBadRecords(ValueError):
    """Raised before anything is written when an input exceeds the bad-record threshold."""


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the valid records of a CSV file, folder or glob. Without a schema, types are inferred from all values."""
    files = CsvFiles.of(scan_lines(spark.read, path))
    return filter_valid_rows(
        files.typed(CsvLayout(schema or infer_schema(files)))
    ).drop("_record")


def load_csv(
    warehouse: Warehouse,
    path: str,
    table: str,
    schema: StructType | None = None,
    max_bad_records: int = MAX_BAD_RECORDS,
) -> DataFrame:
    """Overwrite one bronze table with the valid records of a CSV file, folder or glob, and return the table."""
    with working_folder(warehouse.spark) as work_dir:
        files = CsvFiles.of(scan_lines(warehouse.spark.read, path), work_dir)
        records_df = files.typed(CsvLayout(schema or infer_schema(files)))
        bad_record_count = records_df.filter("_record.defect IS NOT NULL").count()
        if bad_record_count > max_bad_records:
            raise TooManyBadRecords(
                f"{path} has {bad_record_count} bad records, and the budget is {max_bad_records}"
            )
        return warehouse.publish_table(
            filter_valid_rows(records_df).drop("_record"), table, "bronze"
        )


def validate_exports(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    manifest: Manifest = MANIFEST,
    max_bad_records: int = MAX_BAD_RECORDS,
) -> DataFrame:
    """Count each file's short and bad records without loading it, and keep the bad ones in `quarantine.bad_records`."""
    warehouse = Warehouse.at(spark, target)
    files = read_files(spark, folder, manifest_glob(manifest))
    validated_df = validate_records(files, manifest).withColumn(
        "text", expr("CASE WHEN defect IS NOT NULL THEN text END")
    )
    validated_df = materialize(validated_df.drop("texts"))
    bad_records_df = validated_df.filter("defect IS NOT NULL")
    quarantine_df = bad_records_df.selectExpr(
        "drop_id", "file_name", "line_no", "defect AS reason", "text AS record"
    )
    warehouse.publish_table(quarantine_df, "bad_records", "quarantine")
    present_df = summarize_files(spark, folder, validated_df, manifest).filter(
        "is_present"
    )
    return present_df.select(
        "drop_id",
        "file_name",
        "records",
        "short_records",
        "extra_field_records",
        (col("bad_records") - col("extra_field_records")).alias("bad_number_records"),
        (col("bad_records") <= max_bad_records).alias("within_budget"),
    )


def ingest_bronze(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    manifest: Manifest = MANIFEST,
    max_bad_records: int = MAX_BAD_RECORDS,
    before_write: BeforeWriteHook | None = None,
    detect_types: bool = False,
) -> DataFrame:
    """Add every drop to bronze, and return the report kept in `bronze.load_report`: a row per drop and table.

    A loaded file replaces what the same drop loaded before. Skipped, failed and not-run files change nothing. With
    `detect_types`, a table has the columns of all its files' headers so far, and the types that fit all their values.
    """
    load_fn = load_as_text if detect_types else load_declared
    return load_fn(
        Warehouse.at(spark, target, before_write), folder, manifest, max_bad_records
    )


def load_declared(
    warehouse: Warehouse,
    folder: str,
    manifest: Manifest,
    max_bad_records: int,
    progress: RunCheckpoint | None = None,
) -> DataFrame:
    """Load every drop using the manifest's schemas. With `progress`, resume an interrupted load from its checkpoint."""
    if exists(warehouse.spark, warehouse.location("column_history", "bronze")):
        raise ValueError(
            f"{warehouse.root} holds tables of detected types under {TEXT_LAYER}; keep detecting them"
        )
    if progress and (report_df := progress.kept_report()) is not None:
        return _resume_load(warehouse, folder, manifest, report_df, progress)
    with working_folder(warehouse.spark) as work_dir:
        files = read_files(warehouse.spark, folder, manifest_glob(manifest), work_dir)
        records_df, report_df = stage_and_validate(
            folder, files, manifest, max_bad_records, work_dir
        )
        if progress:
            progress.keep_report(report_df)
        write_and_register_tables(
            warehouse,
            records_df,
            manifest,
            report_df.filter("status = 'loaded'"),
            progress,
        )
        return warehouse.publish_table(report_df, "load_report", "bronze")


def _resume_load(
    warehouse: Warehouse,
    folder: str,
    manifest: Manifest,
    report_df: DataFrame,
    progress: RunCheckpoint,
) -> DataFrame:
    """Resume a load, reading only the files of pending tables, since `report_df` already has every file's status."""
    completed_entries = [entry for entry in manifest if entry.table in progress.stored]
    side_by_side(
        warehouse.spark, partial(_register_table, warehouse), completed_entries
    )
    if pending_entries := [
        entry for entry in manifest if entry not in completed_entries
    ]:
        with working_folder(warehouse.spark) as work_dir:
            records_df = stage_records(
                read_files(
                    warehouse.spark, folder, manifest_glob(pending_entries), work_dir
                ),
                manifest,
                work_dir,
            )
            write_and_register_tables(
                warehouse,
                records_df,
                pending_entries,
                report_df.filter("status = 'loaded'"),
                progress,
            )
    return warehouse.publish_table(report_df, "load_report", "bronze")


def all_loaded(report_df: DataFrame) -> bool:
    """Return whether the load report has no failed files. A missing file is not a failure."""
    return report_df.filter("status = 'failed'").isEmpty()


def write_and_register_tables(
    warehouse: Warehouse,
    records_df: DataFrame,
    manifest: Manifest,
    loaded_files_df: DataFrame,
    progress: RunCheckpoint | None = None,
) -> None:
    """Write drop partitions to bronze, recording each table in the catalog and any checkpoint once it is written."""

    def on_table_written(entry: ManifestEntry) -> None:
        _register_table(warehouse, entry)
        if progress:
            progress.note(entry.table)

    write_drop_partitions(
        warehouse, records_df, manifest, loaded_files_df, "bronze", on_table_written
    )


def _register_table(warehouse: Warehouse, entry: ManifestEntry) -> None:
    register_loaded_table(
        warehouse,
        entry.table,
        entry.layout.schema,
        warehouse.location(entry.table, "bronze"),
    )


def load_with_inferred_schema(
    spark: SparkSession, folder: str, table: str, target: str | None = None
) -> DataFrame:
    """Load one table's file from every drop with detected types, under the bad-record budget, and return the table."""
    ingest_bronze(
        spark,
        folder,
        target,
        [entry for entry in MANIFEST if entry.table == table],
        detect_types=True,
    )
    return spark.table(f"bronze.{table}").drop("drop_id")


def reload_bronze(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    manifest: Manifest = MANIFEST,
    max_bad_records: int = MAX_BAD_RECORDS,
) -> DataFrame:
    """Run a full refresh, treating the drops as successive snapshots where each loaded file overwrites its whole table.

    Only a table's latest loadable file is written, since it would overwrite the earlier ones. Returns each table's
    current drop id, row count and `is_stale` flag, which is true when the table is behind the latest drop.
    """
    warehouse = Warehouse.at(spark, target)
    with working_folder(spark) as work_dir:
        files = read_files(spark, folder, manifest_glob(manifest), work_dir)
        records_df, report_df = stage_and_validate(
            folder, files, manifest, max_bad_records, work_dir
        )
        latest_drop_by_table = dict(
            report_df.filter("status = 'loaded'")
            .groupBy("table_name")
            .agg(F.max("drop_id"))
            .collect()
        )

        def replace_table(entry: ManifestEntry) -> None:
            drop_id = latest_drop_by_table[entry.table]
            snapshot_df = (
                get_staged_rows(records_df, entry)
                .filter(col("drop_id") == drop_id)
                .drop("drop_id")
            )
            warehouse.announce(entry.table)
            with warehouse.replacing_all([(entry.table, "bronze")]) as (staging_path,):
                snapshot_df.write.parquet(f"{staging_path}/drop_id={drop_id}")
            register_loaded_table(
                warehouse,
                entry.table,
                entry.layout.schema,
                warehouse.location(entry.table, "bronze"),
            )

        side_by_side(
            spark,
            replace_table,
            [entry for entry in manifest if entry.table in latest_drop_by_table],
        )

    latest_drop_id = max(list_drops(spark, folder).values(), default=None)
    return union_all(
        _summarize_table_state(warehouse, entry, latest_drop_id) for entry in manifest
    )


def _summarize_table_state(
    warehouse: Warehouse, entry: ManifestEntry, latest_drop_id: int | None
) -> DataFrame:
    spark = warehouse.spark
    location = warehouse.location(entry.table, "bronze")
    current_drop_id = max(
        (
            int(path.rpartition("=")[2])
            for path in matching(spark, f"{location}/drop_id=*")
        ),
        default=None,
    )
    if current_drop_id is None:
        row_count_df = create_local_df(spark, [(None,)], "row_count long")
    else:
        row_count_df = (
            spark.read.schema(entry.layout.schema)
            .parquet(location)
            .selectExpr("count(*) AS row_count")
        )
    return row_count_df.select(
        lit(entry.table).alias("table_name"),
        lit(current_drop_id).cast("long").alias("drop_id"),
        "row_count",
        lit(current_drop_id is None or current_drop_id != latest_drop_id).alias(
            "is_stale"
        ),
    )
