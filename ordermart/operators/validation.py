"""Opt-in rules that validate or standardize values without dropping rows."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from ordermart.functions.cleaning import city_name, normalize_code, state_code


class BoundingBox(NamedTuple):
    """Inclusive latitude and longitude bounds, in degrees."""

    south: float
    north: float
    west: float
    east: float


GLOBAL_BOUNDS = BoundingBox(-90, 90, -180, 180)


def within_bounds(
    lat: Column, lng: Column, bbox: BoundingBox = GLOBAL_BOUNDS
) -> Column:
    return lat.between(bbox.south, bbox.north) & lng.between(bbox.west, bbox.east)


def range_status(value: Column, low: float, high: float) -> Column:
    """Classify a value as 'missing' (null), 'valid' (`low` to `high` inclusive) or 'out_of_range'."""
    return (
        when(value.isNull(), "missing")
        .when(value.between(low, high), "valid")
        .otherwise("out_of_range")
    )


def is_known_code(code: Column, known_codes: Sequence[str]) -> Column:
    """Return whether `code` is in `known_codes`, or false if it is null."""
    return coalesce(code.isin(*known_codes), lit(False))


def standardize_code(
    df: DataFrame, column: str, default: str, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Normalize a code column to lower snake case, then apply the `aliases` mapping to the normalized values."""
    normalized = df.withColumn(column, expr(normalize_code(column, default)))
    return normalized.replace(dict(aliases), subset=[column]) if aliases else normalized


def format_address(df: DataFrame, city_col: str, state_col: str) -> DataFrame:
    return df.withColumns(
        {city_col: expr(city_name(city_col)), state_col: expr(state_code(state_col))}
    )


def cast_measures(
    df: DataFrame, columns: Sequence[str], precision: int = 38, scale: int = 9
) -> DataFrame:
    """Cast numeric columns to a common decimal type. Values that cannot be cast become null."""
    return df.withColumns(
        {name: col(name).try_cast(f"decimal({precision},{scale})") for name in columns}
    )
