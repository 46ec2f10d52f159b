from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col, expr, lit

from ordermart.functions import cleaning
from ordermart.functions.geo import haversine_km
from ordermart.functions.labels import surrogate_key
from ordermart.functions.times import date_key, days_between
from ordermart.models.gold import state_to_region, order_count_to_segment
from ordermart.operators.validation import standardize_code
from ordermart.session import create_local_df
from tests.support import at, collect_sorted_rows, settings


def evaluate_expression(spark, expression, inputs, data_type="string"):
    """Evaluate the expression with each input in column `x` and return a dict mapping inputs to results."""
    column = expr(expression) if isinstance(expression, str) else expression
    input_df = create_local_df(spark, enumerate(inputs), f"n int, x {data_type}")
    return dict(
        zip(
            inputs,
            (value for _, value in collect_sorted_rows(input_df.select("n", column))),
        )
    )


TIMESTAMP_PARSE_CASES = {
    "2018-01-02 03:04:05": at("2018-01-02 03:04:05"),
    "2018-01-02": at("2018-01-02"),
    "  2018-01-02T03:04:05.25Z ": at("2018-01-02 03:04:05.25"),
    "2018-01-02T03:04:05-03:00": at("2018-01-02 06:04:05"),
    "2018-01-02 03:04:05+0530": at("2018-01-01 21:34:05"),
    "2018-11-04 00:30:00": at("2018-11-04 00:30:00"),
    "1969-12-31 23:59:59": at("1969-12-31 23:59:59"),
    **dict.fromkeys(
        [
            "2018",
            "2018-01",
            "10:30:00",
            "2018-02-30",
            "2017-13-01",
            "17/03/2018",
            "1514800800",
            "n/a",
        ]
    ),
    **dict.fromkeys(
        [
            "",
            " ",
            None,
            "0000-01-01",
            "2018-01-02 03:04",
            "2018-01-02 24:00:00",
            "2018-01-02 junk",
        ]
    ),
    **dict.fromkeys(
        ["2018-01-02\n", "2018-01-02 03:04:05 UTC", "12018-01-02", "now", "epoch"]
    ),
}


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Kiritimati"])
def test_timestamp_parsing_is_independent_of_session_time_zone(spark, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamp_col = expr(cleaning.safe_timestamp("x"))
        assert (
            evaluate_expression(spark, timestamp_col, list(TIMESTAMP_PARSE_CASES))
            == TIMESTAMP_PARSE_CASES
        )
        assert evaluate_expression(
            spark, date_key(timestamp_col), list(TIMESTAMP_PARSE_CASES)
        ) == {
            text: timestamp and timestamp.date()
            for text, timestamp in TIMESTAMP_PARSE_CASES.items()
        }


def test_safe_decimal_parses_valid_input_or_returns_null(spark):
    expected = {
        "-23.5456212811": Decimal("-23.545621281"),
        "-1.0000000005": Decimal("-1.000000001"),
        " +.5 ": Decimal("0.5"),
        "-1.030254e+01": Decimal("-10.30254"),
        "999": Decimal(999),
        **dict.fromkeys(
            [
                "x",
                "NaN",
                "Infinity",
                "-9,5",
                "",
                "1e40",
                "1 2",
                "1d",
                "١٢",
                "1e999999999999",
                None,
            ]
        ),
        **dict.fromkeys(["1e-999999999", "1e-10000", "0e50"], 0),
        "1e00001": 10,
    }
    assert (
        evaluate_expression(spark, cleaning.safe_decimal("x"), list(expected))
        == expected
    )


def test_parse_exact_decimal_returns_exact_value_or_null_for_any_exponent(spark):
    mantissas = [
        "0",
        "-0.00",
        ".0",
        "1",
        "-12.5",
        "+.125",
        "9" * 18,
        "1" + "0" * 45,
        "0." + "0" * 45 + "7",
    ]
    magnitudes = (0, 1, 2, 3, 15, 16, 44, 50, 400, 10**9 - 1, 2**31, 10**30)
    exponents = [sign * magnitude for sign in (1, -1) for magnitude in magnitudes]
    expected = {}
    for mantissa, exponent in product(mantissas, exponents):
        cents = Fraction(mantissa) * Fraction(10) ** max(min(exponent, 999), -999) * 100
        is_representable = cents.denominator == 1 and abs(cents) < 10**18
        expected[f"{mantissa}e{exponent}"] = (
            Decimal(cents.numerator) / 100 if is_representable else None
        )
    assert (
        evaluate_expression(
            spark, cleaning.parse_exact_decimal("x", 18, 2), list(expected)
        )
        == expected
    )


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    expected = {
        " \t a b\r\n\xa0": "a b",
        "  ": "",
        "\fa": "\fa",
        "trn0": "trn0",
        None: None,
    }
    assert evaluate_expression(spark, cleaning.strip("x"), list(expected)) == expected


def test_sql_literals_escape_quotes_and_backslashes(spark):
    text = "it's a \\ 'test' \\n of ${spark.master}"
    assert evaluate_expression(spark, cleaning.or_default("x", text), [None, ""]) == {
        None: text,
        "": "",
    }


def test_recase_rejects_unsupported_functions():
    with pytest.raises(ValueError):
        cleaning.recase("x", "md5")


def test_standardize_code_is_idempotent_and_applies_aliases(spark):
    input_df = create_local_df(
        spark,
        [(" Credit  Card",), ("CREDIT-CARD",), ("cc",), (" ",), (None,)],
        "kind string",
    )
    standardized_df = standardize_code(
        input_df, "kind", "none", aliases={"cc": "credit_card"}
    )
    assert (
        collect_sorted_rows(standardized_df) == [("credit_card",)] * 3 + [("none",)] * 2
    )
    assert collect_sorted_rows(
        standardize_code(standardized_df, "kind", "none")
    ) == collect_sorted_rows(standardized_df)


def test_segment_boundaries(spark):
    expected = {
        0: "New",
        1: "Casual",
        2: "Casual",
        3: "Regular",
        5: "Regular",
        6: "Loyal",
        10: "Loyal",
        11: "VIP",
    }
    assert (
        evaluate_expression(spark, order_count_to_segment("x"), list(expected), "long")
        == expected
    )


def test_state_to_region_requires_exact_match(spark):
    expected = {
        "DF": "Central-West",
        "TO": "North",
        "sp": "Unknown",
        " SP": "Unknown",
        None: "Unknown",
    }
    assert evaluate_expression(spark, state_to_region("x"), list(expected)) == expected


def test_surrogate_key_distinguishes_null_positions(spark):
    keys = collect_sorted_rows(
        create_local_df(spark, [("a", None), (None, "a")], "x string, y string").select(
            surrogate_key("x", "y")
        )
    )
    assert len(set(keys)) == 2 and (None,) not in keys


def test_days_between_truncates_toward_zero_or_counts_calendar_days(spark):
    end_times = [
        "2018-01-03 01:00:00",
        "2018-01-02 21:00:00",
        "2018-01-01 11:00:00",
        "2018-01-03 22:59:59.999999",
        None,
    ]
    start = expr("timestamp'2018-01-02 23:00:00Z'")
    end = expr(cleaning.safe_timestamp("x"))
    assert list(
        evaluate_expression(spark, days_between(start, end), end_times).values()
    ) == [0, 0, -1, 0, None]
    assert list(
        evaluate_expression(
            spark, days_between(start, end, "calendar"), end_times
        ).values()
    ) == [1, 0, -1, 1, None]


def test_great_circle_distances(spark):
    distances_km = evaluate_expression(
        spark,
        haversine_km(lit(0.0), lit(0.0), lit(0.0), col("x")),
        [0.0, 90.0, 180.0, None],
        "double",
    )
    assert distances_km == {
        0.0: 0.0,
        90.0: pytest.approx(10_007.543),
        180.0: pytest.approx(20_015.087),
        None: None,
    }


def test_date_key_floors_pre_epoch_timestamps(spark):
    timestamp_col = expr("timestamp'1969-12-31 23:59:59.5Z'")
    assert collect_sorted_rows(spark.range(1).select(date_key(timestamp_col))) == [
        (date(1969, 12, 31),)
    ]
