"""Skew-resistant joins that distribute the rows of a hot key across multiple tasks."""

import zlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from ordermart.session import union_all

_MAX_SKETCH_SIZE = 1_000_000


def common_type(*column_dfs: DataFrame) -> str:
    """Return the SQL type that Spark coerces these single-column DataFrames to for comparison."""
    return reduce(lambda acc, df: acc.union(df), column_dfs).dtypes[0][1]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an equi-join that stays eligible for skew splitting next to an aggregation on the same keys.

    Spark splits a skewed join partition only if both sides read directly from a shuffle and no downstream step relies
    on the join's partitioning. An aggregation on the join keys, before or after a plain join, shares that partitioning
    and sends all rows of a hot key to one task. Adding a redundant hash of the keys to the condition prevents this.

    No broadcast hint is applied: Spark broadcasts a side only if its measured size is below the threshold.
    With `match_nulls`, keys are compared null-safely. Keys of different types are compared in their common type.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    aliases = {key: f"_table_{key}" for key in keys}
    # Vary the seed by table, or a second lookup on the same keys would reuse the first one's shuffle.
    seed = zlib.crc32(",".join(table.columns).encode())
    hash_inputs = {key: (key, alias) for key, alias in aliases.items()}
    for key in keys:
        if rows.schema[key].dataType != table.schema[key].dataType:
            dtype = common_type(rows.select(key), table.select(key))
            hash_inputs[key] = tuple(
                f"CAST({name} AS {dtype})" for name in hash_inputs[key]
            )
    conditions = [
        " = ".join(
            f"hash({', '.join(side)}, {seed})" for side in zip(*hash_inputs.values())
        )
    ]
    conditions += [
        f"{key} {'<=>' if match_nulls else '='} {alias}"
        for key, alias in aliases.items()
    ]
    return rows.join(
        table.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def plain_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Perform a regular join that shares its shuffle with adjacent steps on the same key. Requires unskewed keys."""
    return rows.join(table, key, how)


def find_hot_values(*column_dfs: DataFrame) -> list[list]:
    """For each single-column DataFrame, return the values estimated to exceed one shuffle partition's share of rows.

    All frequency sketches are computed in one job, with a single scan of each DataFrame.
    """
    num_partitions = int(
        column_dfs[0].sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    indices = range(len(column_dfs))
    # Give each DataFrame its own output column, since their types may differ.
    frequent_items = union_all(
        _approx_frequent_items(df.toDF("key"), "key", num_partitions).selectExpr(
            *(
                f"{'item' if index == df_index else 'NULL'} AS item_{index}"
                for index in indices
            )
        )
        for df_index, df in enumerate(column_dfs)
    ).collect()
    return [
        [row[index] for row in frequent_items if row[index] is not None]
        for index in indices
    ]


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the hot values of a single column. See `find_hot_values`."""
    return find_hot_values(rows.select(key))[0]


def _approx_frequent_items(rows: DataFrame, key: str, num_partitions: int) -> DataFrame:
    sketch = f"approx_top_k({key}, {num_partitions}, {min(20 * num_partitions, _MAX_SKETCH_SIZE)})"
    item_counts = rows.selectExpr(f"{sketch} AS top", "count(*) AS total").selectExpr(
        "total", "inline(top)"
    )
    return item_counts.filter(
        f"item IS NOT NULL AND count > greatest(total / {num_partitions}, 1)"
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    hot: list | None = None,
) -> DataFrame:
    """Perform an inner or left `lookup`, salting the `hot` keys of `rows`. If not given, they are detected in one scan.

    Adaptive query execution measures skew in compressed bytes, so it misses hot keys whose rows are narrow and similar.
    Rows with a hot key are salted by their source partition ID, and the matching `table` rows are replicated per salt.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not (hot := find_hot_keys(rows, key) if hot is None else hot):
        return lookup(rows, table, key, how)
    num_salts = when(col(key).isin(hot), num_partitions).otherwise(1)
    salted = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return lookup(salted, replicated, [key, "_salt"], how).drop("_salt")


def semi_join(
    rows: DataFrame, keys_df: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in `keys_df`, which may contain duplicate keys."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return lookup(rows, keys_df.select(*keys).distinct(), keys, "left_semi")
