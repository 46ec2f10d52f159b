"""Exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

MONEY_TOTAL_TYPE = "decimal(28,2)"


def total_cost(price: str, freight: str) -> Column:
    return col(price) + col(freight)


def to_money_total(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TOTAL_TYPE`, replacing null with zero."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning zero if there are no non-null values."""
    return to_money_total(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when `denominator` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
