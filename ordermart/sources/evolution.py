"""Schema evolution for bronze tables without a declared schema: later exports can add columns and widen types.

Raw field values are stored as strings under `bronze_text`, and `bronze.<table>` is a view that applies the current
column names and types. Schema changes are therefore lossless and rewrite no data: when a numeric column widens to
string, `01037` still reads `01037`. Per-drop column metadata is stored in `bronze.column_history`. The current schemas
and the `bronze.schema_changes` log are derived from it, so a load never has to read an earlier drop.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import replace
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, lag, posexplode, struct
from pyspark.sql.types import StringType, StructField, StructType

from ordermart.functions.cleaning import literal
from ordermart.models.mart import Mart
from ordermart.session import side_by_side, create_local_df, union_all
from ordermart.sources.bronze import with_drop_id, write_drop_partitions
from ordermart.sources.csv import CsvFiles, cast_field_sql, text_fields_array
from ordermart.sources.exports import (
    MANIFEST,
    MAX_BAD_RECORDS,
    ManifestEntry,
    Manifest,
    drop_id,
    manifest_glob,
    stage_and_validate,
    read_files,
)
from ordermart.sources.inference import VALUE_KIND_SQL, INFERRED_TYPE_SQL, SPARK_TYPES
from ordermart.sources.schemas import BRONZE_SCHEMAS
from ordermart.sources.warehouse import TableWrite, Warehouse
from ordermart.storage import exists, materialize, working_folder

TEXT_LAYER = "bronze_text"

_COLUMN_KEY = ["table_name", "column_name"]
_FILE_KEY = ["drop_id", "table_name"]


class _ColumnSpec(NamedTuple):
    """A column's exact header text (`name`), SQL alias (`label`) and type name (`kind`)."""

    name: str
    label: str
    kind: str

    def value(self) -> str:
        return cast_field_sql(_encode_column_name(self.name), SPARK_TYPES[self.kind])


def evolve_bronze(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    manifest: Manifest = MANIFEST,
    max_bad_records: int = MAX_BAD_RECORDS,
) -> DataFrame:
    """Add a folder of drops to bronze tables of detected types, and return `schema_changes` over all drops so far."""
    warehouse = Warehouse.at(spark, target)
    load_as_text(warehouse, folder, manifest, max_bad_records)
    return schema_changes(spark, warehouse.root)


def load_as_text(
    warehouse: Warehouse, folder: str, manifest: Manifest, max_bad_records: int
) -> DataFrame:
    """Load every drop as strings and return the load report. The usual validation applies, except for type checks.

    Each distinct header name in a loaded file becomes a column, which is null for files that lack it. Files mapped by
    position use `string_field_0` and so on. A column's type is the first of bigint, double and timestamp that fits all
    its values across all drops, falling back to string. Drops can be loaded in any order and over any number of runs;
    reloading a drop overwrites its previous data.
    """
    spark = warehouse.spark
    if declared_tables := [
        entry.table
        for entry in manifest
        if exists(spark, warehouse.location(entry.table, "bronze"))
    ]:
        raise ValueError(
            f"{warehouse.root} holds {declared_tables[0]} in declared types; load detected ones elsewhere"
        )
    with working_folder(spark) as work_dir:
        files = read_files(spark, folder, manifest_glob(manifest), work_dir)
        headers_df = _get_header_columns(files, manifest)
        names_by_table = defaultdict(list)
        for table, name, _ in sorted(
            headers_df.groupBy(*_COLUMN_KEY).min("position").collect(),
            key=lambda row: row[::-1],
        ):
            names_by_table[table].append(name)
        text_manifest = [
            _with_string_schema(
                entry, names_by_table[entry.table] or entry.layout.schema.names
            )
            for entry in manifest
        ]
        records_df, report_df = stage_and_validate(
            folder, files, text_manifest, max_bad_records, work_dir
        )
        loaded_files_df = report_df.filter("status = 'loaded'")

        history_df = _with_value_kinds(
            headers_df.join(loaded_files_df, _FILE_KEY, "left_semi"),
            records_df,
            text_manifest,
        )
        if exists(
            spark, history_path := warehouse.location("column_history", "bronze")
        ):
            history_df = history_df.unionByName(
                spark.read.parquet(history_path).join(
                    loaded_files_df, _FILE_KEY, "left_anti"
                )
            )
        history_df = materialize(history_df, work_dir)
        encoded_manifest = [
            _with_string_schema(
                entry, map(_encode_column_name, entry.layout.schema.names)
            )
            for entry in text_manifest
        ]
        write_drop_partitions(
            warehouse, records_df, encoded_manifest, loaded_files_df, TEXT_LAYER
        )
        log_tables = {
            "column_history": history_df,
            "schema_changes": _detect_type_changes(history_df),
            "load_report": report_df,
        }
        *_, report_df = warehouse.publish_tables(
            [TableWrite(df, name, "bronze") for name, df in log_tables.items()]
        )
    columns_by_table = _get_current_columns(warehouse)
    side_by_side(
        spark,
        lambda entry: _publish_typed_view(
            warehouse, entry, columns_by_table[entry.table]
        ),
        manifest,
    )
    return report_df


def schema_changes(spark: SparkSession, target: str) -> DataFrame:
    """Return a row per column addition (`old_type` is null) or type change, with the volume of data in earlier drops.

    `earlier_values` counts the column's non-null values in earlier drops, read with its current type.
    `earlier_chars` is their total length if the column became a string.
    """
    warehouse = Warehouse.at(spark, target)
    changes_df = spark.read.parquet(warehouse.location("schema_changes", "bronze"))
    stats_dfs = [
        create_local_df(
            spark,
            [],
            "table_name string, held_in long, column_name string, filled long, chars long",
        )
    ]
    for table, columns in _get_current_columns(warehouse).items():
        stats_sql = ", ".join(
            f"named_struct('column_name', {literal(column.name)}, 'filled', count({column.value()}), "
            f"'chars', sum({f'length({column.value()})' if column.kind == 'string' else 0}))"
            for column in columns
        )
        by_drop = _read_text_table(
            warehouse, table, [column.name for column in columns]
        ).groupBy("drop_id")
        drop_stats_df = by_drop.agg(expr(f"array({stats_sql}) AS measures"))
        stats_dfs.append(
            drop_stats_df.selectExpr(
                f"{literal(table)} AS table_name",
                "drop_id AS held_in",
                "inline(measures)",
            )
        )
    joined_df = changes_df.join(union_all(stats_dfs), _COLUMN_KEY, "left")
    return joined_df.groupBy(*changes_df.columns).agg(
        expr(
            "coalesce(sum(filled) FILTER (WHERE held_in < drop_id), 0) AS earlier_values"
        ),
        expr(
            "coalesce(sum(chars) FILTER (WHERE held_in < drop_id AND new_type = 'string'), 0) AS earlier_chars"
        ),
    )


def as_declared(spark: SparkSession, target: str) -> Mart:
    """Return the target's tables cast to the declared schemas that the models expect. Failed casts become null."""
    warehouse = Warehouse.at(spark, target)

    def read_with_declared_schema(table: str) -> DataFrame:
        cast_exprs = (
            f"{cast_field_sql(_encode_column_name(field.name), field.dataType)} AS {field.name}"
            for field in BRONZE_SCHEMAS[table]
        )
        return _read_text_table(
            warehouse, table, BRONZE_SCHEMAS[table].names
        ).selectExpr(*cast_exprs)

    existing_tables = [
        table
        for table in BRONZE_SCHEMAS
        if exists(spark, warehouse.location(table, TEXT_LAYER))
    ]
    return Mart.of(
        spark, {table: read_with_declared_schema(table) for table in existing_tables}
    )


def _encode_column_name(name: str) -> str:
    """Hash arbitrary header text into a deterministic column name that is valid in Parquet and any catalog."""
    return f"text_{sha256(name.encode()).hexdigest()[:24]}"


def _string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _with_string_schema(entry: ManifestEntry, names: Iterable[str]) -> ManifestEntry:
    return replace(entry, layout=replace(entry.layout, schema=_string_schema(names)))


def _read_text_table(
    warehouse: Warehouse, table: str, names: Sequence[str]
) -> DataFrame:
    reader = warehouse.spark.read.schema(
        with_drop_id(_string_schema(map(_encode_column_name, names)))
    )
    return reader.parquet(warehouse.location(table, TEXT_LAYER))


def _get_header_columns(files: CsvFiles, manifest: Manifest) -> DataFrame:
    """Return each header's `column_name` and `position` per drop and table. Duplicate names keep the first position."""
    entries = [
        (entry.file_name, entry.table, entry.layout.by_position) for entry in manifest
    ]
    tables_df = create_local_df(
        files.headers.sparkSession,
        entries,
        "file_name string, table_name string, is_bare boolean",
    )
    fields_df = files.headers.join(tables_df, "file_name").select(
        "*", posexplode("names").alias("position", "name")
    )
    name_col = expr(
        "if(is_bare, concat('string_field_', position), name) AS column_name"
    )
    return fields_df.groupBy(drop_id("folder"), "table_name", name_col).agg(
        F.min("position").alias("position")
    )


def _with_value_kinds(
    columns_df: DataFrame, records_df: DataFrame, manifest: Manifest
) -> DataFrame:
    """Add `kinds`, a bitmask of the value types found in each column's valid records."""
    slot_rows = [
        (entry.file_name, slot, entry.table, name)
        for entry in manifest
        for slot, name in enumerate(entry.layout.schema.names)
    ]
    schema = "file_name string, slot int, table_name string, column_name string"
    slots_df = create_local_df(columns_df.sparkSession, slot_rows, schema)
    exploded_fields = posexplode(text_fields_array(records_df)).alias("slot", "value")
    values_df = records_df.filter("defect IS NULL").select(
        "drop_id", "file_name", exploded_fields
    )
    slot_kinds_df = values_df.groupBy("drop_id", "file_name", "slot").agg(
        bit_or(expr(VALUE_KIND_SQL)).alias("kinds")
    )
    column_kinds_df = slot_kinds_df.join(slots_df, ["file_name", "slot"]).drop(
        "file_name", "slot"
    )
    return columns_df.join(column_kinds_df, ["drop_id", *_COLUMN_KEY], "left").fillna(
        {"kinds": 0}
    )


def _detect_type_changes(history_df: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_COLUMN_KEY).orderBy("drop_id")
    typed_df = history_df.withColumn("kinds", bit_or("kinds").over(window)).withColumn(
        "new_type", expr(INFERRED_TYPE_SQL)
    )
    transitions_df = typed_df.select(
        *_COLUMN_KEY,
        "drop_id",
        lag("new_type").over(window).alias("old_type"),
        "new_type",
    )
    return transitions_df.filter("old_type IS DISTINCT FROM new_type")


def _get_current_columns(warehouse: Warehouse) -> dict[str, list[_ColumnSpec]]:
    """Return each table's columns in order of first appearance.

    SQL identifiers are case-insensitive, so underscores are appended to a label until it no longer collides with an
    earlier label or with `drop_id`.
    """
    history_by_column = warehouse.spark.read.parquet(
        warehouse.location("column_history", "bronze")
    ).groupBy(*_COLUMN_KEY)
    summary_df = history_by_column.agg(
        F.min(struct("drop_id", "position")).alias("first"),
        bit_or("kinds").alias("kinds"),
    )
    columns_by_table = defaultdict(list)
    for _, table, name, type_name in sorted(
        summary_df.selectExpr("first", *_COLUMN_KEY, INFERRED_TYPE_SQL).collect()
    ):
        reserved_labels = {
            "",
            "drop_id",
            *(column.label.lower() for column in columns_by_table[table]),
        }
        # Prevent Spark SQL from applying variable substitution to `${...}`.
        label = name.replace("${", "$_{")
        while label.lower() in reserved_labels:
            label += "_"
        columns_by_table[table].append(_ColumnSpec(name, label, type_name))
    return columns_by_table


def _publish_typed_view(
    warehouse: Warehouse, entry: ManifestEntry, columns: Sequence[_ColumnSpec]
) -> None:
    """Register the raw text table and its typed view, using the manifest's columns until a header has been loaded."""
    columns = columns or [
        _ColumnSpec(name, name, "string") for name in entry.layout.schema.names
    ]
    schema = with_drop_id(
        _string_schema(_encode_column_name(column.name) for column in columns)
    )
    warehouse.declare_table(
        entry.table,
        TEXT_LAYER,
        schema,
        warehouse.location(entry.table, TEXT_LAYER),
        ["drop_id"],
    )
    select_list = ", ".join(
        f"{column.value()} AS `{column.label.replace('`', '``')}`" for column in columns
    )
    warehouse.publish_view(
        f"SELECT {select_list}, drop_id FROM {TEXT_LAYER}.{entry.table}",
        entry.table,
        "bronze",
    )
