"""Sharing whole amounts in proportion to weights, so that the shares are whole too and add up exactly.

This is the method of largest remainders: each row gets its exact share rounded down, and the units left over go one
each to the rows that lost most by that. All arithmetic is on integers of up to 28 digits.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from ordermart.operators.joins import find_hot_keys
from ordermart.operators.ordering import Ordered
from ordermart.storage import materialize

UNITS_TYPE = "DECIMAL(28, 0)"


def apportion(
    rows: DataFrame,
    amounts: DataFrame,
    key: str,
    weights: Sequence[str],
    ties: Sequence[str],
    hot: Sequence | None = None,
) -> DataFrame:
    """`rows` with their `share` of their key's `amount` in `amounts`. Nothing may be negative, and null counts as 0.

    A key is shared by the first of the `weights` columns that is not 0 on all its rows, and evenly if there is none. Of
    rows that lost equally, the first by the `ties` columns gains, nulls last. A key with an amount but no rows gets one
    row of nulls, which takes it all.

    Each key is settled in one window, except the `hot` ones, whose rows stay spread over many tasks. A sketch of `rows`
    finds those unless they are given. The shares are the same either way.
    """
    given = amounts.select(key, col("amount").alias("_given"))
    both = rows.withColumn("_row", lit(1)).unionByName(given, allowMissingColumns=True)
    if not (hot := find_hot_keys(rows, key) if hot is None else list(hot)):
        shared = _allocate_shares(both, _WindowStrategy(key), weights, ties)
    else:
        both = materialize(both)
        is_hot = coalesce(col(key).isin(hot), lit(False))
        ordinary = _allocate_shares(
            both.filter(~is_hot), _WindowStrategy(key), weights, ties
        )
        shared = ordinary.unionByName(
            _allocate_shares(
                both.filter(is_hot), _SkewedKeyStrategy(key), weights, ties
            )
        )
    return shared.select(*rows.columns, "share")


def multiply_divmod(amount: str, weight: str, whole: str) -> Column:
    """The exact `quotient` and `remainder` of amount * weight / whole, where `weight` is at most `whole`.

    The product can have 56 digits and a decimal only 38. Where it outgrows 64 bits, `amount` is therefore multiplied in
    nine digits at a time, dividing at each step as one would on paper.
    """

    def pair(quotient: str, remainder: str) -> str:
        return f"named_struct('quotient', CAST({quotient} AS {UNITS_TYPE}), 'remainder', CAST({remainder} AS {UNITS_TYPE}))"

    product = (
        f"try_multiply(try_cast({amount} AS BIGINT), try_cast({weight} AS BIGINT))"
    )
    divisor = f"try_cast({whole} AS BIGINT)"
    digits = f"CAST(substr(lpad(string({amount}), 36, '0'), place, 9) AS DECIMAL(9, 0))"
    carried = f"(done.remainder * 1000000000 + {digits} * {weight})"
    step = pair(
        f"done.quotient * 1000000000 + {carried} DIV {whole}", f"{carried} % {whole}"
    )
    on_paper = (
        f"aggregate(array(1, 10, 19, 28), {pair('0', '0')}, (done, place) -> {step})"
    )
    at_once = pair(f"{product} DIV {divisor}", f"{product} % {divisor}")
    return expr(f"if({product} IS NULL OR {divisor} IS NULL, {on_paper}, {at_once})")


class _WindowStrategy:
    """Sums and places within each key, by windows that all share one shuffle."""

    def __init__(self, key: str):
        self.window = Window.partitionBy(key)

    def summed(self, rows: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        return rows.withColumns(
            {
                name: _to_units(F.sum(value).over(self.window))
                for name, value in values.items()
            }
        )

    def placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "_place", row_number().over(self.window.orderBy("_claim"))
        )


class _SkewedKeyStrategy:
    """The same for a few very large keys, by partial sums and range slices."""

    def __init__(self, key: str):
        self.key = key

    def summed(self, rows: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        sums = rows.groupBy(self.key).agg(
            *(_to_units(F.sum(value)).alias(name) for name, value in values.items())
        )
        # One row for each hot key, of which there are fewer than shuffle partitions.
        return rows.join(broadcast(sums), self.key)

    def placed(self, rows: DataFrame) -> DataFrame:
        return Ordered.of(rows, [self.key], ["_claim"]).numbered("_place").rows


def _to_units(value: Column) -> Column:
    return coalesce(value, lit(0)).cast(UNITS_TYPE)


def _allocate_shares(
    both: DataFrame,
    per_key: _WindowStrategy | _SkewedKeyStrategy,
    weights: Sequence[str],
    ties: Sequence[str],
) -> DataFrame:
    wholes = {f"_whole_{weight}": _to_units(col(weight)) for weight in weights}
    summed = per_key.summed(
        both, {"_amount": _to_units(col("_given")), "_rows": col("_row"), **wholes}
    )
    weight, whole = lit(1), greatest("_rows", lit(1))
    for name, own in reversed(wholes.items()):
        is_usable = col(name) > 0
        weight, whole = when(is_usable, own).otherwise(weight), when(
            is_usable, col(name)
        ).otherwise(whole)
    weighed = summed.filter("_row = 1 OR _rows = 0").withColumns(
        {"_weight": _to_units(weight), "_whole": _to_units(whole)}
    )
    exact = inline(array(multiply_divmod("_amount", "_weight", "_whole"))).alias(
        "_floor", "_lost"
    )
    rounded = per_key.summed(weighed.select("*", exact), {"_floors": col("_floor")})
    claim = struct(
        -col("_lost"), *(part for tie in ties for part in (isnull(tie), col(tie)))
    )
    placed = per_key.placed(rounded.withColumn("_claim", claim))
    return placed.withColumn(
        "share", _to_units(expr("_floor + int(_place <= _amount - _floors)"))
    )
