"""Exact order statistics computed from histograms, so that no task holds or sorts all values of a group."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, when

from ordermart.operators.joins import lookup
from ordermart.storage import materialize

RankFn = Callable[[Column], Column]


def quantile_rank(numerator: int, denominator: int) -> RankFn:
    """Return a function that computes a quantile's nearest rank: ceil(size * numerator / denominator)."""
    return lambda size: call_function(
        "div", size * numerator + (denominator - 1), lit(denominator)
    )


def upper_median_rank(size: Column) -> Column:
    return call_function("div", size, lit(2)) + 1


def cumulative_count(keys: Sequence[str], value_col: str, count_col: str) -> Column:
    """Return the number of rows per key at or below the current histogram value."""
    return F.sum(count_col).over(
        Window.partitionBy(*keys)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, RankFn],
    bucket_width: int,
) -> DataFrame:
    """Return each key's non-null value count (`size`) and the value at each named rank (1-based, ascending).

    `value_col` must be an integer or decimal column. The first pass counts values per bucket to find the buckets that
    contain the ranks; the second counts individual values within those buckets only. Both passes use partial
    aggregation before the shuffle, and a window partition holds at most one key's buckets or one bucket's distinct
    values. Choose a `bucket_width` close to the square root of the value range.
    """
    bucketed = df.filter(col(value_col).isNotNull()).select(
        *keys,
        value_col,
        call_function("div", col(value_col), lit(bucket_width)).alias("_bucket")
    )
    bucket_counts = bucketed.groupBy(*keys, "_bucket").agg(count("*").alias("_rows"))
    bucket_counts = bucket_counts.withColumns(
        {
            "size": F.sum("_rows").over(Window.partitionBy(*keys)),
            "_below": cumulative_count(keys, "_bucket", "_rows") - col("_rows"),
        }
    )
    local_ranks = {
        name: rank_fn(col("size")) - col("_below") for name, rank_fn in ranks.items()
    }
    targets = bucket_counts.filter(
        reduce(or_, (rank.between(1, col("_rows")) for rank in local_ranks.values()))
    )
    targets = materialize(
        targets.select(
            *keys,
            "_bucket",
            "size",
            *(r.alias(name) for name, r in local_ranks.items())
        )
    )

    candidates = lookup(
        bucketed, targets, [*keys, "_bucket"], "inner", match_nulls=True
    )
    value_counts = candidates.groupBy(*targets.columns, value_col).agg(
        count("*").alias("_rows")
    )
    value_counts = value_counts.withColumn(
        "_through", cumulative_count([*keys, "_bucket"], value_col, "_rows")
    )
    first_rank = col("_through") - col("_rows") + 1
    last_rank = col("_through")
    return value_counts.groupBy(*keys, "size").agg(
        *(
            F.max(when(col(name).between(first_rank, last_rank), col(value_col))).alias(
                name
            )
            for name in ranks
        )
    )
