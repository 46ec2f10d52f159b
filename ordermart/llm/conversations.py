"""Collect each conversation's turns in order, splitting long conversations into parts of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    element_at,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from ordermart.llm.batches import map_partitions
from ordermart.operators.joins import lookup
from ordermart.operators.ordering import Ordered
from ordermart.storage import materialize

TURNS_PER_PART = 256
PART_KEY = ("conv_id", "part")

_ROWS_PER_BATCH = 256


def collect_turns(
    df: DataFrame, part_size: int = TURNS_PER_PART
) -> tuple[DataFrame, DataFrame | None]:
    """Return conversations of at most `part_size` rows, and longer ones split into parts of that size (None if absent).

    `df` has `conv_id` followed by the sort columns, which must include `text`. Nulls sort first. Both results have
    `conv_id`, `part` (zero-based) and `turns`, a sorted array of structs of the sort columns. `before` and `after` hold
    the adjacent rows of the previous and next parts, without `text`, and are null at conversation boundaries. Rows with
    a null `conv_id` form one conversation.
    """
    sort_cols = df.columns[1:]
    long_ids_df = materialize(
        df.groupBy("conv_id").count().filter(col("count") > part_size).select("conv_id")
    )
    if long_ids_df.isEmpty():
        return _collect_single_part(df, sort_cols), None
    short_df, long_df = (
        lookup(df, long_ids_df, "conv_id", how, match_nulls=True)
        for how in ("left_anti", "left_semi")
    )
    return _collect_single_part(short_df, sort_cols), _split_into_parts(
        long_df, sort_cols, part_size
    )


def fold_parts(
    parts_df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each conversation's parts through `func` in order, and return its output rows with `conv_id` prepended."""

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            (conv_id, *row)
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
            for row in func(group)
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield list(zip(*chunk))

    return map_partitions(
        parts_df.repartition("conv_id").sortWithinPartitions(*PART_KEY),
        fold_partition,
        schema,
    )


def _collect_single_part(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    collected_df = df.groupBy("conv_id").agg(
        sort_array(collect_list(struct(*sort_cols))).alias("turns")
    )
    null_turn = lit(None).cast(df.select(*sort_cols).drop("text").schema.toNullable())
    return collected_df.select(
        "conv_id",
        expr("0L AS part"),
        "turns",
        null_turn.alias("before"),
        null_turn.alias("after"),
    )


def _split_into_parts(
    df: DataFrame, sort_cols: Sequence[str], part_size: int
) -> DataFrame:
    # No sort order can spread identical rows across tasks, so collapse them into a count and expand them per part.
    distinct_df = df.groupBy("conv_id", *sort_cols).agg(count("*").alias("copies"))
    cumulative_df = (
        Ordered.of(distinct_df, ["conv_id"], sort_cols)
        .running_total("stop", col("copies"))
        .rows
    )
    exploded_df = cumulative_df.withColumn(
        "part",
        expr(
            f"explode(sequence((stop - copies) DIV {part_size}, (stop - 1) DIV {part_size}))"
        ),
    )
    copies_in_part = expr(
        f"int(least(stop, (part + 1) * {part_size}) - greatest(stop - copies, part * {part_size})) AS copies"
    )
    runs = sort_array(
        collect_list(struct(struct(*sort_cols).alias("row"), copies_in_part))
    )
    turns = flatten(transform(runs, lambda run: array_repeat(run.row, run.copies)))
    parts_df = result_df = materialize(
        exploded_df.groupBy(*PART_KEY).agg(turns.alias("turns"))
    )
    for col_name, offset in (("before", 1), ("after", -1)):
        boundary_turn = element_at("turns", -offset).dropFields("text").alias(col_name)
        adjacent_df = parts_df.select(
            "conv_id", (col("part") + offset).alias("part"), boundary_turn
        )
        result_df = lookup(result_df, adjacent_df, PART_KEY, match_nulls=True)
    return result_df
