"""Date spine generation and date dimension attributes.

Standard weeks start on Sunday (day 1), and days before a year's first Sunday fall in week 0. ISO weeks start on Monday.
Prior-year weeks use a 364-day offset to preserve the weekday; prior-year months use the same calendar month.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

YEAR_OVER_YEAR_DAYS = 364


def date_spine(
    spark: SparkSession, start: date, end: date, inclusive: bool = False
) -> DataFrame:
    """Return one row per `date_day` from `start` to `end`, excluding `end` unless `inclusive` is set."""
    days = spark.range(0, max((end - start).days + inclusive, 0), numPartitions=1)
    return days.select(date_add(lit(start), col("id").cast("int")).alias("date_day"))


def _with_sql_columns(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return rows.selectExpr(
        "*", *(f"{expression} AS {name}" for name, expression in columns.items())
    )


def _prior_year_date(day: str) -> str:
    return f"add_months({day}, -12)"


def _prior_year_same_weekday(day: str) -> str:
    return f"date_sub({day}, {YEAR_OVER_YEAR_DAYS})"


def with_offsets(rows: DataFrame, day: str) -> DataFrame:
    """Add the previous and next day, and the prior year's same date (28 February for the 29th) and same weekday."""
    return _with_sql_columns(
        rows,
        {
            "prior_date_day": f"date_sub({day}, 1)",
            "next_date_day": f"date_add({day}, 1)",
            "prior_year_date_day": _prior_year_date(day),
            "prior_year_over_year_date_day": _prior_year_same_weekday(day),
        },
    )


def with_day_parts(rows: DataFrame, day: str) -> DataFrame:
    return _with_sql_columns(
        rows,
        {
            "day_of_week": f"bigint(dayofweek({day}))",
            "day_of_week_iso": f"bigint(weekday({day}) + 1)",
            "day_of_week_name": f"date_format({day}, 'EEEE')",
            "day_of_week_name_short": f"dayname({day})",
            "day_of_month": f"bigint(dayofmonth({day}))",
            "day_of_year": f"bigint(dayofyear({day}))",
        },
    )


def with_weeks(rows: DataFrame, day: str) -> DataFrame:
    def week_columns(prefix: str, date_expr: str) -> dict[str, str]:
        return {
            f"{prefix}week_start_date": f"date_sub({date_expr}, dayofweek({date_expr}) - 1)",
            f"{prefix}week_end_date": f"date_add({date_expr}, 7 - dayofweek({date_expr}))",
            f"{prefix}week_of_year": f"(dayofyear({date_expr}) + 7 - dayofweek({date_expr})) div 7",
        }

    return _with_sql_columns(
        rows,
        week_columns("", day)
        | week_columns("prior_year_", _prior_year_same_weekday(day)),
    )


def with_iso_weeks(rows: DataFrame, day: str) -> DataFrame:
    def week_columns(prefix: str, date_expr: str) -> dict[str, str]:
        return {
            f"{prefix}iso_week_start_date": f"trunc({date_expr}, 'week')",
            f"{prefix}iso_week_end_date": f"date_add(trunc({date_expr}, 'week'), 6)",
            f"{prefix}iso_week_of_year": f"bigint(weekofyear({date_expr}))",
        }

    return _with_sql_columns(
        rows,
        week_columns("", day)
        | week_columns("prior_year_", _prior_year_same_weekday(day)),
    )


def with_months(rows: DataFrame, day: str) -> DataFrame:
    return _with_sql_columns(
        rows,
        {
            "month_of_year": f"bigint(month({day}))",
            "month_name": f"date_format({day}, 'MMMM')",
            "month_name_short": f"monthname({day})",
            "month_start_date": f"trunc({day}, 'month')",
            "month_end_date": f"last_day({day})",
            "prior_year_month_start_date": f"trunc({_prior_year_date(day)}, 'month')",
            "prior_year_month_end_date": f"last_day({_prior_year_date(day)})",
        },
    )


def with_quarters_years(rows: DataFrame, day: str) -> DataFrame:
    return _with_sql_columns(
        rows,
        {
            "quarter_of_year": f"bigint(quarter({day}))",
            "quarter_start_date": f"trunc({day}, 'quarter')",
            "quarter_end_date": f"last_day(add_months(trunc({day}, 'quarter'), 2))",
            "year_number": f"bigint(year({day}))",
            "year_start_date": f"trunc({day}, 'year')",
            "year_end_date": f"make_date(year({day}), 12, 31)",
        },
    )
