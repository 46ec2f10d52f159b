"""Projections, filters and deduplication."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, coalesce, col, explode, lit, row_number, when


def project_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select only the given columns, in order, each defined by a source column name or a SQL expression."""
    return df.selectExpr(
        *(f"{expression} AS {name}" for name, expression in columns.items())
    )


def not_null_predicate(columns: Sequence[str]) -> str:
    """Build a SQL predicate that requires all given columns to be non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns) or "true"


def minimums_predicate(minimums: Mapping[str, float]) -> str:
    """Build a SQL predicate that requires each column to be at least its minimum. Nulls never pass."""
    return (
        " AND ".join(f"{column} >= {minimum}" for column, minimum in minimums.items())
        or "true"
    )


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.filter(not_null_predicate(columns))


def filter_by_minimums(df: DataFrame, minimums: Mapping[str, float]) -> DataFrame:
    return df.filter(minimums_predicate(minimums))


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with default values, preserving each column's type."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: coalesce(name, lit(value).cast(dtypes[name]))
            for name, value in defaults.items()
        }
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, with their row number in `rank_col`.

    For `n` below `spark.sql.optimizer.windowGroupLimitThreshold` (1000), each task keeps only its local top `n` rows
    per key before the shuffle, so hot keys do not cause skew.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to `order_by`."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, treating nulls as equal. Duplicates are combined map-side before the shuffle."""
    return df.distinct()


def label_rows(
    df: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with the condition name in a leading `label_col`, in a single scan."""
    labels = array(*(when(condition, name) for name, condition in conditions.items()))
    matched = df.filter(reduce(or_, conditions.values()))
    return matched.select(explode(labels).alias(label_col), "*").filter(
        col(label_col).isNotNull()
    )
