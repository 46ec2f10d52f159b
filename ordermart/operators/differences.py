"""Table diffs with multiset semantics: equal rows are matched one to one, and comparisons are null-safe.

Columns are matched by name and compared in their common type; a missing column is treated as null. Values are compared
directly, never hashed or cast to strings. Every step uses partial aggregation before the shuffle, so the rows of a hot
key or a heavily duplicated record are never collected in one task, even if they make up a third of the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count_if,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from ordermart.operators.joins import lookup
from ordermart.storage import materialize

_OLD, _NEW = 1, 2


def count_differences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row of unmatched row counts: `deleted_rows` from `old_df` and `inserted_rows` from `new_df`."""
    combined, _ = _union_sides(old_df, new_df)
    return _compute_row_count_deltas(combined).agg(*_diff_count_columns())


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key that has unmatched rows. Keys may be duplicated or null.

    `old_rows` and `new_rows` count all rows for the key; `deleted_rows` and `inserted_rows` count the unmatched ones.
    `change` is 'added' if there are no old rows, 'removed' if there are no new rows, and 'changed' otherwise.
    `changed_columns` is set only for 'changed' keys and lists the columns whose sets of values differ, comma-separated
    and in column order. It is empty if values were only swapped between rows or only the row count changed.
    """
    combined, names = _union_sides(old_df, new_df)
    if not keys or not set(keys) <= set(names):
        raise ValueError(
            f"the keys must be some of the columns {names}, not {list(keys)}"
        )
    key_cols = [combined.columns[names.index(key)] for key in keys]
    # Materialize so that a small result is broadcast and the second pass shuffles only rows with differing keys.
    diffs = materialize(
        _compute_row_count_deltas(combined)
        .groupBy(*key_cols)
        .agg(*_diff_count_columns())
    )
    stats = _aggregate_by_key(
        lookup(
            combined, diffs.select(*key_cols), key_cols, "left_semi", match_nulls=True
        ),
        key_cols,
    )
    change = expr(
        "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END"
    )
    changed_columns = array_join(
        transform(sort_array("places"), lambda index: get(lit(names), index)), ","
    )
    return lookup(diffs, stats, key_cols, "inner", match_nulls=True).select(
        *(col(column).alias(key) for column, key in zip(key_cols, keys)),
        change.alias("change"),
        "old_rows",
        "new_rows",
        "deleted_rows",
        "inserted_rows",
        when(change == "changed", changed_columns).alias("changed_columns"),
    )


def _union_sides(old_df: DataFrame, new_df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the union of both tables, with positional column names and a `side` tag, and the original names."""
    names = [
        *old_df.columns,
        *(name for name in new_df.columns if name not in old_df.columns),
    ]
    sides = [
        df.toDF(*(f"column_{names.index(name)}" for name in df.columns)).withColumn(
            "side", lit(side)
        )
        for df, side in ((old_df, _OLD), (new_df, _NEW))
    ]
    combined = sides[0].unionByName(sides[1], allowMissingColumns=True)
    return (
        combined.select(*(f"column_{index}" for index in range(len(names))), "side"),
        names,
    )


def _compute_row_count_deltas(combined: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between the tables, with `surplus` as new count minus old count."""
    delta = F.sum(when(col("side") == _NEW, 1).otherwise(-1))
    return (
        combined.groupBy(*combined.columns[:-1])
        .agg(delta.alias("surplus"))
        .filter("surplus != 0")
    )


def _diff_count_columns() -> list[Column]:
    return [
        expr("coalesce(sum(greatest(-surplus, 0)), 0) AS deleted_rows"),
        expr("coalesce(sum(greatest(surplus, 0)), 0) AS inserted_rows"),
    ]


def _aggregate_by_key(combined: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each key's row count per side and the indices (`places`) of columns with a value on only one side."""
    schema = combined.drop("side").schema.toNullable()
    dtypes = list(dict.fromkeys(field.dataType for field in schema))

    def cell_struct(index: int) -> Column:
        # Use one slot per data type so that all columns can be unpivoted without casting their values.
        field = schema[index]
        slots = (
            col(field.name) if dtype == field.dataType else lit(None).cast(dtype)
            for dtype in dtypes
        )
        return struct(
            lit(index).alias("place"),
            *(slot.alias(f"slot_{i}") for i, slot in enumerate(slots)),
        )

    unpivoted = combined.select(
        *key_cols, inline(array(*map(cell_struct, range(len(schema))))), "side"
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns[:-1]).agg(
        count_if(col("side") == _OLD).alias("old_rows"),
        count_if(col("side") == _NEW).alias("new_rows"),
    )
    return value_counts.groupBy(*key_cols).agg(
        expr("sum(old_rows) FILTER (WHERE place = 0) AS old_rows"),
        expr("sum(new_rows) FILTER (WHERE place = 0) AS new_rows"),
        # The set holds column indices, so its size is bounded by the number of columns.
        expr(
            "collect_set(place) FILTER (WHERE old_rows = 0 OR new_rows = 0) AS places"
        ),
    )
