"""Discovery and validation of CSV export drops against a manifest of expected files.

A drop is a folder of CSV files. Its id is the folder name if that is numeric, and 0 otherwise; higher ids are newer.
An export folder either contains numbered drops or is a single drop itself.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from ordermart.functions.cleaning import literal
from ordermart.session import create_local_df
from ordermart.sources.csv import (
    EXTRA_FIELD,
    CsvFiles,
    CsvLayout,
    filter_valid_rows,
    scan_lines,
    cast_text_fields,
)
from ordermart.sources.inference import infer_column_types
from ordermart.sources.schemas import BRONZE_SCHEMAS
from ordermart.storage import (
    qualify_path,
    exists,
    listing_in_bulk,
    matching,
    materialize,
)

MAX_BAD_RECORDS = 1
DROP_NAME_PATTERN = r"-?[0-9]+"


@dataclass(frozen=True)
class ManifestEntry:
    """A file expected in each drop, and the bronze table it is loaded into."""

    table: str
    file_name: str
    layout: CsvLayout


Manifest = Sequence[ManifestEntry]

# The category translation file's header does not match the table's column names, so it is mapped by position.
MANIFEST = tuple(
    ManifestEntry(
        table,
        f"{table.removeprefix('raw_')}.csv",
        CsvLayout(schema, by_position=table == "raw_product_category"),
    )
    for table, schema in BRONZE_SCHEMAS.items()
)


def manifest_glob(manifest: Manifest) -> str:
    """Return a glob pattern matching the manifest's files."""
    return "{" + ",".join(entry.file_name for entry in manifest) + "}"


def drop_id(folder: str) -> Column:
    return coalesce(col(folder).try_cast("long"), lit(0)).alias("drop_id")


def list_drops(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return a mapping of path to drop id for each drop in an export folder."""
    root = qualify_path(spark, folder)
    if not exists(spark, root):
        raise FileNotFoundError(f"no export folder at {root}")
    children = matching(spark, f"{root}/[!._]*")
    numbered_drops = {
        path: drop_id
        for path in children
        if (drop_id := _parse_drop_id(path)) is not None
    }
    return numbered_drops or ({root: _parse_drop_id(root) or 0} if children else {})


def _parse_drop_id(path: str) -> int | None:
    name = path.rpartition("/")[2]
    return int(name) if re.fullmatch(DROP_NAME_PATTERN, name) else None


def read_files(
    spark: SparkSession, folder: str, names: str, within: str | None = None
) -> CsvFiles:
    """Read the files matching the `names` glob from all drops."""
    return CsvFiles.of(_scan_drops(spark, folder, names), within)


def _scan_drops(spark: SparkSession, folder: str, names: str) -> DataFrame:
    with listing_in_bulk(spark):
        return scan_lines(spark.read, list(list_drops(spark, folder)) or folder, names)


def parse_table_rows(
    files: CsvFiles, entry: ManifestEntry, only_short: bool = False
) -> DataFrame:
    """Return the valid records of a manifest entry's files, with `drop_id` and the table's columns."""
    valid_df = filter_valid_rows(files.named(entry.file_name).typed(entry.layout))
    return (valid_df.filter("_record.is_short") if only_short else valid_df).select(
        drop_id("_record.folder"), *entry.layout.schema.names
    )


def validate_records(files: CsvFiles, manifest: Manifest) -> DataFrame:
    """Return every record of the manifest's files with its `defect` (null if valid) and `is_short` flag."""
    validated_df = files.judged({entry.file_name: entry.layout for entry in manifest})
    return validated_df.select(drop_id("folder"), "*").drop("folder")


def stage_records(files: CsvFiles, manifest: Manifest, within: str) -> DataFrame:
    """Materialize `validate_records` partitioned by file name.

    File-level validation then needs only an aggregation, and each table reads only its own partition.
    """
    return materialize(
        validate_records(files, manifest).drop("line_no", "text"),
        within,
        partition_by="file_name",
    )


def get_staged_rows(records_df: DataFrame, entry: ManifestEntry) -> DataFrame:
    """Return the same rows as `parse_table_rows`, read from the output of `stage_records`."""
    valid_df = records_df.filter(
        (col("file_name") == entry.file_name) & col("defect").isNull()
    )
    return valid_df.select("drop_id", *cast_text_fields(entry.layout))


def get_loaded_rows(
    records_df: DataFrame, entry: ManifestEntry, loaded_files_df: DataFrame
) -> DataFrame:
    """Filter `get_staged_rows` to the files listed in `loaded_files_df` by `drop_id` and `table_name`.

    The drop ids, one per listed folder, are collected into a filter. A join would re-read `loaded_files_df` every time
    the result is used.
    """
    loaded_drops = (
        loaded_files_df.filter(col("table_name") == entry.table)
        .select("drop_id")
        .collect()
    )
    return get_staged_rows(records_df, entry).filter(
        col("drop_id").isin([drop_id for (drop_id,) in loaded_drops])
    )


def count_records(validated_df: DataFrame) -> DataFrame:
    """Count total, short, extra-field and bad records per drop and file. Files without records are omitted."""
    defect = col("defect")
    return validated_df.groupBy("drop_id", "file_name").agg(
        count("*").alias("records"),
        count_if(defect.isNull() & col("is_short")).alias("short_records"),
        count_if(defect == EXTRA_FIELD).alias("extra_field_records"),
        count(defect).alias("bad_records"),
    )


def summarize_files(
    spark: SparkSession, folder: str, validated_df: DataFrame, manifest: Manifest
) -> DataFrame:
    """Return one row per drop and manifest entry, with its `position`, `is_present` flag and record counts.

    Presence is taken from Spark's file listing so that empty files still count as present.
    """
    listed_files = [
        unquote(path).split("/")[-2:]
        for path in _scan_drops(spark, folder, manifest_glob(manifest)).inputFiles()
    ]
    present_df = create_local_df(
        spark, listed_files, "folder string, file_name string"
    ).select(drop_id("folder"), "file_name")
    entry_exprs = (
        f"({position}, {literal(entry.table)}, {literal(entry.file_name)})"
        for position, entry in enumerate(manifest)
    )
    drops_df = create_local_df(
        spark, zip(list_drops(spark, folder).values()), "drop_id long"
    )
    expected_df = drops_df.selectExpr(
        "drop_id",
        f"inline(array({', '.join(entry_exprs)})) AS (position, table_name, file_name)",
    )
    join_keys = ["drop_id", "file_name"]
    flagged_df = expected_df.join(
        present_df.distinct().withColumn("is_present", lit(True)), join_keys, "left"
    ).fillna(False)
    return flagged_df.join(count_records(validated_df), join_keys, "left").fillna(0)


def compute_load_statuses(summary_df: DataFrame, max_bad_records: int) -> DataFrame:
    """Compute each file's load status in manifest order.

    Missing files are skipped, and a failure aborts the rest of its drop.
    """
    exceeds_threshold = col("bad_records") > max_bad_records
    preceding_window = (
        Window.partitionBy("drop_id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    status = (
        when(F.max(exceeds_threshold).over(preceding_window), "not_run")
        .when(~col("is_present"), "skipped")
        .when(exceeds_threshold, "failed")
        .otherwise("loaded")
    )
    return summary_df.withColumn("status", status).selectExpr(
        "drop_id",
        "table_name",
        "status",
        "if(status = 'loaded', records - bad_records, NULL) AS rows_loaded",
        "if(status IN ('loaded', 'failed'), bad_records, NULL) AS bad_records",
    )


def stage_and_validate(
    folder: str, files: CsvFiles, manifest: Manifest, max_bad_records: int, within: str
) -> tuple[DataFrame, DataFrame]:
    """Return an export folder's staged records and load statuses, both materialized in the working folder `within`."""
    records_df = stage_records(files, manifest, within)
    summary_df = summarize_files(records_df.sparkSession, folder, records_df, manifest)
    return records_df, materialize(
        compute_load_statuses(summary_df, max_bad_records), within
    )


def read_export(
    spark: SparkSession, folder: str, table: str, only_short: bool = False
) -> DataFrame:
    """Read one bronze table's valid records from every drop, without applying the bad-record threshold or publishing.

    `only_short` returns just the records missing trailing fields, which a load pads with nulls and does not report.
    """
    (entry,) = (entry for entry in MANIFEST if entry.table == table)
    return parse_table_rows(
        read_files(spark, folder, entry.file_name), entry, only_short
    )


def detect_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the type, inferred from values alone, and null count of each column of every CSV file in every drop."""
    root = qualify_path(spark, folder)
    if hidden_files := matching(spark, f"{root}/{{[._]*.csv,[-0-9]*/[._]*.csv}}"):
        raise ValueError(
            f"Spark cannot read files whose names begin with '_' or '.', such as {hidden_files[0]}"
        )
    column_types_df = infer_column_types(read_files(spark, folder, "*.csv"))
    return column_types_df.select(drop_id("folder"), "*").drop("folder")
