"""Helpers for building small inputs and comparing results."""

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField

from ordermart.models.mart import Mart
from ordermart.sources.schemas import SOURCE_SCHEMAS

# Make a few hundred rows exercise the code paths of a large job: shuffle joins, and many slices and partitions.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


def get_data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the shuffle bytes written across all its stages."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def count_scanned_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the number of rows read from files across all its stages."""
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    group_id = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    # Long sessions evict skipped stages from the status store first. They read no rows, so they are safe to ignore.
    retained_stages = filter(tracker.getStageInfo, stages)
    return sum(
        context._jsc.sc().statusStore().lastStageAttempt(stage).inputRecords()
        for stage in retained_stages
    )


def make_synthetic_mart(spark: SparkSession, num_rows: int) -> Mart:
    """Build a mart with `num_rows` rows per bronze table and one line item, payment and customer per order."""
    ids_df = spark.range(0, num_rows, numPartitions=4).selectExpr(
        "md5(string(id)) AS text"
    )

    def build_column_expr(field: StructField) -> str:
        is_id = field.name.endswith("_id") and field.dataType.typeName() == "string"
        value = (
            "text"
            if field.name == "order_id"
            else f"md5(concat(text, '{field.name}'))" if is_id else "1"
        )
        return f"CAST({value} AS {field.dataType.simpleString()}) AS {field.name}"

    return Mart.of(
        spark,
        {
            name: ids_df.selectExpr(*map(build_column_expr, schema))
            for name, schema in SOURCE_SCHEMAS.items()
        },
    )


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build a bronze Arrow table from dicts. Omitted columns are null, and decimals may be given as strings."""
    schema = to_arrow_schema(SOURCE_SCHEMAS[name])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    typed_records = [
        {
            key: (
                Decimal(value)
                if key in decimal_columns and value is not None
                else value
            )
            for key, value in record.items()
        }
        for record in records
    ]
    assert all(set(record) <= set(schema.names) for record in typed_records)
    return pa.Table.from_pylist(typed_records, schema)


def bronze(spark: SparkSession, name: str, records: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, records), SOURCE_SCHEMAS[name])


def make_mart(spark: SparkSession, **tables: Iterable[Mapping]) -> Mart:
    return Mart.of(
        spark, {name: bronze(spark, name, records) for name, records in tables.items()}
    )


def records(columns: str, *values: Sequence) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def write_landing_file(folder: Path, table: pa.Table) -> None:
    """Add one Parquet file to a streaming source folder."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / f"part-{len(list(folder.iterdir()))}.parquet")


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view over each source table in `folder`."""
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def make_duckdb_database(tables: Mapping[str, pa.Table]) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection over in-memory bronze tables. Omitted tables are registered as empty."""
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        connection.register(
            name, tables[name] if name in tables else make_arrow_table(name, [])
        )
    return connection


def delete_last_commit(target: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the batch was written, so Spark replays it."""
    (commits_dir,) = target.glob("checkpoints/*/commits")
    last_commit = max(
        (path for path in commits_dir.iterdir() if path.name.isdigit()),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def make_failing_write_hook(*tables: str) -> Callable[[str], None]:
    """Return a `before_write` hook that raises OSError for any of the given tables."""

    def inject_failure(table: str) -> None:
        if table in tables:
            raise OSError(f"made-up failure before {table}")

    return inject_failure


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return tuple(
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        )

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, converting timestamps to naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()

    def normalize_value(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return sort_rows(
        zip(
            *(
                [normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def assert_same_rows(actual: Sequence[tuple], expected: Iterable[Sequence]) -> None:
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for actual_value, expected_value in zip(actual_row, expected_row, strict=True):
            if isinstance(actual_value, float) and isinstance(expected_value, float):
                assert math.isclose(
                    actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-8
                ), (actual_row, expected_row)
            else:
                assert actual_value == expected_value, (actual_row, expected_row)


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    expected_schema = connection.execute(f"DESCRIBE {query}").fetchall()
    assert df.dtypes == [
        (name, _DUCKDB_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in expected_schema
    ]
    assert_same_rows(collect_sorted_rows(df), connection.execute(query).fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
