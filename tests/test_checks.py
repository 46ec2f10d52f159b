import pytest

from ordermart.quality.checks import (
    AcceptedValues,
    SatisfiesPredicate,
    NotNegative,
    NotNull,
    Relationship,
    Unique,
    all_passed,
    evaluate_checks,
    get_failing_rows,
)
from ordermart.session import create_local_df
from tests.support import collect_sorted_rows

# Maps each check to its expected (failure count, number of rows returned by `violations`).
CHECKS = {
    NotNull("child", "code"): (2, 2),
    NotNegative("child", "amount"): (2, 2),
    SatisfiesPredicate("child", "amount", "amount < 5"): (1, 1),
    Unique("child", "code"): (2, 2),
    AcceptedValues("child", "code", ("a", "it's")): (2, 2),
    Relationship("child", "code", "parent", "name"): (3, 1),
}


@pytest.fixture
def parent(spark):
    return create_local_df(
        spark, [("a",), ("a",), ("",), ("it's",), (None,)], "name string"
    )


@pytest.fixture
def failing(spark, parent):
    rows = [
        ("a", 0),
        ("a", -1),
        ("b", 5),
        ("b", None),
        ("b", 1),
        ("", 1),
        (None, -2),
        (None, None),
    ]
    return {
        "child": create_local_df(spark, rows, "code string, amount long"),
        "parent": parent,
    }


def test_each_check_type_reports_expected_failure_count(failing):
    expected = [
        (check.model, check.column, check.name, failures, False)
        for check, (failures, _) in CHECKS.items()
    ]
    assert collect_sorted_rows(evaluate_checks(failing, list(CHECKS))) == sorted(
        expected
    )


@pytest.mark.parametrize("check", CHECKS, ids=lambda check: check.name)
def test_violations_returns_expected_row_count(failing, check):
    assert check.violations(failing).count() == CHECKS[check][1]


@pytest.mark.parametrize(
    "rows", [[], [("a", 0), ("it's", None)]], ids=["empty", "clean"]
)
def test_all_check_types_pass_on_empty_or_valid_data(spark, parent, rows):
    report = evaluate_checks(
        {
            "child": create_local_df(spark, rows, "code string, amount long"),
            "parent": parent,
        },
        list(CHECKS),
    )
    assert report.count() == len(CHECKS) and all_passed(report)


def test_failing_rows_are_listed_once_per_failed_check(failing):
    checks = {
        "no code": NotNull("child", "code"),
        "negative": NotNegative("child", "amount"),
    }
    assert collect_sorted_rows(get_failing_rows(failing, "why", checks)) == [
        ("negative", "a", -1),
        ("negative", None, -2),
        ("no code", None, -2),
        ("no code", None, None),
    ]
