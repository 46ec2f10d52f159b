"""Skew-resistant running totals, lag/lead and run collapsing over the ordered rows of each key.

A regular window sends all rows of a key to one task. Here rows are range-partitioned on both the key and the sort
columns, so a hot key is split into evenly sized slices. Windows are evaluated within each slice, and the state needed
from other slices (a partial sum or a boundary row) is carried across slice boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from ordermart.storage import materialize

_KEY = "_key"
_SLICE = "_slice"
_CARRIED = "_carried"


@dataclass(frozen=True)
class Ordered:
    """Rows in ascending order within each key, nulls first. `order_by` must be unique within a key."""

    sliced: DataFrame
    order_by: tuple[str, ...]
    edge_keys: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Ordered":
        """Range-partition `df` into slices. Without keys, all rows form a single sequence.

        The slices are materialized because range boundaries are sampled and could change on recomputation.
        """
        partitioned = df.repartitionByRange(*keys, *order_by)
        key = struct(*keys) if keys else lit(0)
        sliced = materialize(
            partitioned.withColumns({_KEY: key, _SLICE: spark_partition_id()})
        )
        key_bounds = sliced.groupBy(_SLICE).agg(
            F.max(_KEY).alias("last"), F.min(_KEY).alias("first")
        )
        return cls(
            sliced,
            tuple(order_by),
            key_bounds.select(explode(array("first", "last")).alias(_KEY)),
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_KEY, _SLICE)

    def running_total(self, name: str, value: Column) -> "Ordered":
        """Add the cumulative sum of the integer `value` within each key, including the current row."""
        preceding_slices = self._across().rowsBetween(Window.unboundedPreceding, -1)
        local_sum = F.sum(value).over(
            self._within().rowsBetween(Window.unboundedPreceding, 0)
        )
        result = local_sum + coalesce(_CARRIED, lit(0))
        return self._carry(
            name, F.sum(value), F.sum(_CARRIED).over(preceding_slices), result
        )

    def numbered(self, name: str) -> "Ordered":
        """Add the 1-based row number within each key."""
        return self.running_total(name, lit(1))

    def previous(self, name: str, value: Column) -> "Ordered":
        """Add `value` from the previous row of the same key (lag), or null for the first row."""
        return self._neighbour(name, value, F.max, lag)

    def following(self, name: str, value: Column) -> "Ordered":
        """Add `value` from the next row of the same key (lead), or null for the last row."""
        return self._neighbour(name, value, F.min, lead)

    def _neighbour(self, name: str, value: Column, agg_fn, offset_fn) -> "Ordered":
        # Wrap the value in a struct to distinguish a null value from having no adjacent row in this slice.
        wrapped = struct(value.alias("value"))
        boundary_value = agg_fn(
            struct(struct(*self.order_by).alias("place"), wrapped.alias("boxed"))
        )["boxed"]
        result = coalesce(offset_fn(wrapped).over(self._within()), _CARRIED)["value"]
        return self._carry(
            name, boundary_value, offset_fn(_CARRIED).over(self._across()), result
        )

    def _carry(
        self, name: str, slice_agg: Column, carry_expr: Column, result: Column
    ) -> "Ordered":
        # Only a slice's first and last keys can span multiple slices, so both broadcasts hold at most two rows
        # per shuffle partition.
        boundary_rows = self.sliced.join(broadcast(self.edge_keys), _KEY, "left_semi")
        summaries = boundary_rows.groupBy(_KEY, _SLICE).agg(slice_agg.alias(_CARRIED))
        carried = broadcast(summaries.withColumn(_CARRIED, carry_expr))
        joined = self.sliced.join(carried, [_KEY, _SLICE], "left")
        return replace(self, sliced=joined.withColumn(name, result).drop(_CARRIED))

    def _within(self) -> WindowSpec:
        return Window.partitionBy(_KEY, _SLICE).orderBy(*self.order_by)

    @staticmethod
    def _across() -> WindowSpec:
        return Window.partitionBy(_KEY).orderBy(_SLICE)


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history per key, with one row per run of consecutive observations with equal `state_cols`.

    The first `order_by` column is the timestamp, and states are compared null-safely. The result has the keys, a
    1-based `version`, the state columns, `valid_from`, `valid_to` (the next run's start, or null for the last run) and
    the `observations` count.
    """
    time_col = order_by[0]
    current_state = struct(*state_cols)
    observation = struct(current_state.alias("state"), col(time_col).alias("at"))
    with_next = Ordered.of(df, keys, order_by).following("_next", observation)
    changes_next = col("_next").isNotNull() & (col("_next.state") != current_state)
    with_change_count = with_next.running_total(
        "_changes", changes_next.cast("long")
    ).rows
    version = col("_changes") - changes_next.cast("long") + 1
    return with_change_count.groupBy(*keys, version.alias("version"), *state_cols).agg(
        F.min(time_col).alias("valid_from"),
        F.max(when(changes_next, col("_next.at"))).alias("valid_to"),
        count("*").alias("observations"),
    )
