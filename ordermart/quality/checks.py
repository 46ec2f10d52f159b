"""Declarative data quality checks on model columns, evaluated in a single job.

Nulls fail only `NotNull`; they pass every other check type.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, count_if, lit, when

from ordermart.functions.cleaning import literal
from ordermart.models.mart import Mart
from ordermart.operators.joins import common_type, find_hot_keys, salted_lookup
from ordermart.operators.rows import label_rows
from ordermart.session import create_local_df, union_all
from ordermart.storage import materialize

Tables = Mart | Mapping[str, DataFrame]

FAILED_CHECKS_COLUMN = "broken_assertions"


class CountSpec(NamedTuple):
    """A row count required by a check: the model, plus a filter condition and grouping key as SQL expressions."""

    model: str
    condition: str
    key: str = "NULL"
    is_parent: bool = False


@dataclass(frozen=True)
class Check(ABC):
    """Base class for data quality checks.

    `name` is the check type shown in reports. `failures` is a SQL expression over one key's `rows` and `parents` counts.
    """

    model: str
    column: str
    name: ClassVar[str]
    failures: ClassVar[str]

    @abstractmethod
    def probes(self) -> list[CountSpec]:
        """Return the count specs needed to compute the number of failures."""

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return the failing rows or values for inspection. The result is empty if the check passes."""

    def blame(
        self,
        df: DataFrame,
        tables: Tables,
        flag_column: str,
        work_dir: str | None = None,
    ) -> DataFrame:
        """Add `flag_column` to the model's rows in `df`, set to true where the value violates the check."""
        # Materialize the violations so they are broadcast when small. Otherwise, hot keys are salted to avoid skew.
        violations_df = materialize(
            self.violations(tables).select(self.column, lit(True).alias(flag_column)),
            work_dir,
        )
        return salted_lookup(
            df,
            violations_df,
            self.column,
            hot=find_hot_keys(tables[self.model], self.column),
        )


class RowCheck(Check):
    """A check that is evaluated on each row independently."""

    failures = "rows"

    @abstractmethod
    def violated(self) -> str:
        """Return a SQL predicate that is true for failing rows."""

    def probes(self) -> list[CountSpec]:
        return [CountSpec(self.model, self.violated())]

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.model].filter(self.violated())

    def blame(
        self,
        df: DataFrame,
        tables: Tables,
        flag_column: str,
        work_dir: str | None = None,
    ) -> DataFrame:
        return df.withColumn(flag_column, F.expr(self.violated()))


class NotNull(RowCheck):
    name = "not_null"

    def violated(self) -> str:
        return f"{self.column} IS NULL"


class NotNegative(RowCheck):
    name = "not_negative"

    def violated(self) -> str:
        return f"{self.column} < 0"


@dataclass(frozen=True)
class SatisfiesPredicate(RowCheck):
    """Check that a SQL `predicate` is true or null for every row."""

    predicate: str
    name = "expression_is_true"

    def violated(self) -> str:
        return f"NOT ({self.predicate})"


class Unique(Check):
    """Check that values are unique. Each duplicated value counts as one failure, regardless of its row count."""

    name = "unique"
    failures = "int(rows > 1)"

    def probes(self) -> list[CountSpec]:
        return [CountSpec(self.model, f"{self.column} IS NOT NULL", self.column)]

    def violations(self, tables: Tables) -> DataFrame:
        grouped = tables[self.model].dropna(subset=self.column).groupBy(self.column)
        return grouped.agg(count("*").alias("occurrences")).filter("occurrences > 1")


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that every value is in `values`. Each unlisted value counts as one failure, regardless of its row count."""

    values: Sequence[str]
    name = "accepted_values"
    failures = "1"

    def probes(self) -> list[CountSpec]:
        return [CountSpec(self.model, self._unlisted(), self.column)]

    def violations(self, tables: Tables) -> DataFrame:
        return (
            tables[self.model]
            .filter(self._unlisted())
            .groupBy(self.column)
            .agg(count("*").alias("row_count"))
        )

    def _unlisted(self) -> str:
        return f"{self.column} NOT IN ({', '.join(map(literal, self.values))})"


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity against a column of the parent model. Each orphan row counts as one failure."""

    parent: str
    parent_column: str
    name = "relationships"
    failures = "if(key IS NOT NULL AND parents = 0, rows, 0)"

    def probes(self) -> list[CountSpec]:
        return [
            CountSpec(self.model, "true", self.column),
            CountSpec(
                self.parent,
                f"{self.parent_column} IS NOT NULL",
                self.parent_column,
                is_parent=True,
            ),
        ]

    def violations(self, tables: Tables) -> DataFrame:
        grouped = tables[self.model].dropna(subset=self.column).groupBy(self.column)
        child_counts = grouped.agg(count("*").alias("child_rows"))
        parent_keys = (
            tables[self.parent]
            .select(col(self.parent_column).alias(self.column))
            .distinct()
        )
        return child_counts.join(parent_keys, self.column, "left_anti")


def count_check_rows(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Count the matching `rows` and `parents` for each `check` (its index in `checks`) and `key`.

    Each model is scanned once, regardless of how many checks it has, and all checks share one shuffle. Counts are
    partially aggregated before the shuffle and there are no joins, so hot keys and duplicate parents add no cost.
    """
    exprs_by_model = defaultdict(list)
    for index, check in enumerate(checks):
        specs = check.probes()
        # Keys are compared as strings, so cast child and parent keys to a common type first to format them identically.
        key_type = (
            common_type(*(tables[spec.model].selectExpr(spec.key) for spec in specs))
            if specs[1:]
            else None
        )
        for spec in specs:
            key = f"CAST({spec.key} AS {key_type})" if key_type else spec.key
            struct_expr = f"named_struct('check', {index}, 'key', string({key}), 'is_parent', {spec.is_parent})"
            exprs_by_model[spec.model].append(
                f"CASE WHEN {spec.condition} THEN {struct_expr} END"
            )
    exploded_df = union_all(
        tables[model].selectExpr(f"inline(array({', '.join(exprs)}))")
        for model, exprs in exprs_by_model.items()
    )
    return (
        exploded_df.dropna(subset="check")
        .groupBy("check", "key")
        .agg(
            count_if(~col("is_parent")).alias("rows"),
            count_if("is_parent").alias("parents"),
        )
    )


def describe(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """Return one row of metadata per check, keyed by the same index that `count_check_rows` uses."""
    rows = [
        (index, check.model, check.column, check.name)
        for index, check in enumerate(checks)
    ]
    return create_local_df(
        spark, rows, "check int, model string, column_name string, check_name string"
    )


def evaluate_checks(
    tables: Tables,
    checks: Sequence[Check],
    known_failures: Mapping[Check, int] | None = None,
) -> DataFrame:
    """Return one row per check with its `failures` count and `passed` flag. Failing checks are reported, not raised.

    Checks with a count in `known_failures`, such as one observed during a write, are reported without scanning data.
    """
    known_failures, reports = known_failures or {}, []
    if pending := [check for check in checks if check not in known_failures]:
        indexes_by_expr = defaultdict(list)
        for index, check in enumerate(pending):
            indexes_by_expr[check.failures].append(str(index))
        cases = " ".join(
            f"WHEN check IN ({', '.join(indexes)}) THEN {expr}"
            for expr, indexes in indexes_by_expr.items()
        )
        failures_df = (
            count_check_rows(tables, pending)
            .groupBy("check")
            .agg(F.expr(f"sum(CASE {cases} END) AS failures"))
        )
        reports.append(
            describe(failures_df.sparkSession, pending)
            .join(failures_df, "check", "left")
            .drop("check")
        )
    if precomputed_rows := [
        (check.model, check.column, check.name, known_failures[check])
        for check in checks
        if check in known_failures
    ]:
        schema = "model string, column_name string, check_name string, failures long"
        reports.append(
            create_local_df(
                tables[checks[0].model].sparkSession, precomputed_rows, schema
            )
        )
    return (
        union_all(reports)
        .fillna({"failures": 0})
        .withColumn("passed", col("failures") == 0)
    )


def with_failed_checks(
    tables: Tables, model: str, checks: Sequence[Check], work_dir: str | None = None
) -> DataFrame:
    """Return each of a model's rows once, with the `checks` it fails in `broken_assertions`, e.g. 'unique(order_id)'.

    The rows with an empty array must pass all checks as a set, so a uniqueness check flags every row that shares a value.
    """
    df = tables[model]
    checks_by_flag = {f"_breaks_{index}": check for index, check in enumerate(checks)}
    for flag, check in checks_by_flag.items():
        df = check.blame(df, tables, flag, work_dir)
    labels = array(
        *(
            when(col(flag), f"{check.name}({check.column})")
            for flag, check in checks_by_flag.items()
        )
    )
    return df.withColumn(
        FAILED_CHECKS_COLUMN, array_compact(labels.cast("array<string>"))
    ).drop(*checks_by_flag)


def all_passed(report: DataFrame) -> bool:
    return report.filter("NOT passed").isEmpty()


def get_failing_rows(
    tables: Tables, label_column: str, checks: Mapping[str, RowCheck]
) -> DataFrame:
    """Return a single model's failing rows, once per failed check, with the check's name in `label_column`."""
    (model,) = {check.model for check in checks.values()}
    return label_rows(
        tables[model],
        label_column,
        {name: F.expr(check.violated()) for name, check in checks.items()},
    )
