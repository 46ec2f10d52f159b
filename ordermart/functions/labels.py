"""Surrogate keys and categorical labels for dimension tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

from ordermart.functions.cleaning import literal, or_default

NULL_KEY_PART = "_null_"


def surrogate_key(*columns: str, separator: str = "-") -> Column:
    """Return the hex MD5 hash of a natural key. Facts and dimensions use the same hash, so no key lookup is needed."""
    parts = (or_default(f"string({column})", NULL_KEY_PART) for column in columns)
    return expr(f"md5(concat_ws({literal(separator)}, {', '.join(parts)}))")


def first_matching_label(
    cases: Sequence[tuple[Column, str]], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if none match."""
    (condition, label), *remaining_cases = cases
    case_expr = when(condition, label)
    for condition, label in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def bucketize(column: str, lower_bounds: Mapping[str, int], default: str) -> Column:
    """Return the label with the highest lower bound that is less than or equal to the column value."""
    sorted_labels = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    return _case_when(
        {label: f"{column} >= {lower_bounds[label]}" for label in sorted_labels},
        default,
    )


def map_codes_to_groups(
    column: str, groups: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Map each code to the name of the group that contains it, using exact matching."""
    return _case_when(
        {
            name: f"{column} IN ({', '.join(map(literal, codes))})"
            for name, codes in groups.items()
        },
        default,
    )


def _case_when(conditions: Mapping[str, str], default: str) -> Column:
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return expr(f"CASE {branches} ELSE {literal(default)} END")


def coalesce_with_default(*columns: str, default: str) -> Column:
    return coalesce(*columns, lit(default))
