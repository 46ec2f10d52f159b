"""Column types detected from every value of a file, for exports that come without a declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count_if, expr
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ordermart.functions.cleaning import matches, safe_timestamp
from ordermart.sources.csv import CsvFiles

TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
    "string": StringType(),
}

# A value's kind is a bit, so that the kinds seen in a column combine by OR in any order.
_INTEGER, _FRACTION, _TIME, _TEXT = 1, 2, 4, 8
_WHOLE = r"-?\d+"
_DECIMAL = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
KIND_OF_VALUE = (
    "CASE WHEN value IS NULL THEN 0 "
    f"WHEN {matches('value', _WHOLE)} AND try_cast(value AS BIGINT) IS NOT NULL THEN {_INTEGER} "
    f"WHEN {matches('value', _DECIMAL)} THEN {_FRACTION} "
    f"WHEN {safe_timestamp('value')} IS NOT NULL THEN {_TIME} ELSE {_TEXT} END"
)
TYPE_OF_KINDS = (
    f"CASE WHEN kinds = {_INTEGER} THEN 'bigint' WHEN kinds IN ({_FRACTION}, {_INTEGER | _FRACTION}) THEN 'double' "
    f"WHEN kinds = {_TIME} THEN 'timestamp' ELSE 'string' END"
)


def column_types(files: CsvFiles) -> DataFrame:
    """Per file and header field: `column_position` (from 1), `column_name`, `inferred_type` and `null_count`.

    The type is the first of bigint, double and timestamp that fits all values, untrimmed; otherwise, and for a column
    without values, it is string. Records with more fields than the header are ignored.
    """
    return _profile(files).selectExpr(
        "folder",
        "file_name",
        "bigint(position + 1) AS column_position",
        "column_name",
        f"{TYPE_OF_KINDS} AS inferred_type",
        "coalesce(null_count, 0) AS null_count",
    )


def infer_schema(files: CsvFiles) -> StructType:
    """One schema that fits all the files, with their columns matched by name."""
    by_name = _profile(files).groupBy("column_name")
    columns = by_name.agg(
        F.min("position").alias("position"), bit_or("kinds").alias("kinds")
    )
    found = sorted(
        columns.selectExpr("position", "column_name", TYPE_OF_KINDS).collect()
    )
    return StructType([StructField(name, TYPES[kind]) for _, name, kind in found])


def _profile(files: CsvFiles) -> DataFrame:
    records = files.fields().filter("field_count <= header_width AND NOT is_unclosed")
    values = records.selectExpr("file", "posexplode(fields) AS (position, value)")
    seen = values.groupBy("file", "position").agg(
        bit_or(expr(KIND_OF_VALUE)).alias("kinds"),
        count_if(col("value").isNull()).alias("null_count"),
    )
    columns = files.headers.selectExpr(
        "file", "folder", "file_name", "posexplode(names) AS (position, column_name)"
    )
    return columns.join(seen, ["file", "position"], "left")
