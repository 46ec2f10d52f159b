"""Check that join keys of different types follow the same type coercion as a regular join."""

from decimal import Decimal

import pytest

from ordermart.operators.joins import lookup, salted_lookup
from ordermart.quality.checks import Relationship, evaluate_checks
from ordermart.session import create_local_df
from tests.support import collect_sorted_rows

TYPE_PAIRS = [("int", "bigint"), ("bigint", "decimal(18,2)")]


def keys(spark, data_type, *values):
    return create_local_df(spark, zip(values), "k int").selectExpr(
        f"CAST(k AS {data_type}) AS k"
    )


@pytest.mark.parametrize("join", [lookup, salted_lookup])
@pytest.mark.parametrize(("own", "other"), TYPE_PAIRS)
def test_lookup_matches_regular_join(spark, join, own, other):
    lookup_df = keys(spark, other, 1, 3).selectExpr("k", "'found' AS v")
    assert collect_sorted_rows(join(keys(spark, own, 1, 1, 2), lookup_df, "k")) == [
        (1, "found"),
        (1, "found"),
        (2, None),
    ]


@pytest.mark.parametrize(("own", "other"), TYPE_PAIRS)
def test_relationship_failure_count_matches_violations(spark, own, other):
    tables = {"child": keys(spark, own, 1, 2, 2), "parent": keys(spark, other, 1, 3)}
    check = Relationship("child", "k", "parent", "k")
    assert collect_sorted_rows(evaluate_checks(tables, [check]), "failures") == [(2,)]
    assert collect_sorted_rows(check.violations(tables)) == [(Decimal(2), 2)]
