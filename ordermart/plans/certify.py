"""Write-audit-publish: publish only data that passes its quality checks.

Each run writes all thirteen models, and their quarantined rows, to a new folder under `releases`. The checks are then
evaluated on those files. A single marker file certifies the release, so its models are published atomically, nothing
is renamed or overwritten, and readers of an earlier release are unaffected.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, size, when

from ordermart.models.mart import GOLD_MODELS, Mart, MartSource, get_layer, open_mart
from ordermart.models.silver import SILVER_MODELS
from ordermart.plans.build import CLUSTER_COLUMNS
from ordermart.quality.checks import (
    FAILED_CHECKS_COLUMN,
    Check,
    Relationship,
    RowCheck,
    evaluate_checks,
    with_failed_checks,
)
from ordermart.quality.suite import STANDARD_CHECKS
from ordermart.session import side_by_side, create_local_df, union_all
from ordermart.sources.warehouse import BeforeWriteHook, Warehouse, apply_write_layout
from ordermart.storage import (
    qualify_path,
    exists,
    matching,
    materialize,
    working_folder,
    write_bytes,
)

MODELS = (*SILVER_MODELS, *GOLD_MODELS)

_CERTIFIED_MARKER = "_CERTIFIED"
_DISPOSITIONS = _PUBLISHED, _QUARANTINED = "published", "quarantined"


@dataclass(frozen=True)
class Release:
    """The output folder of a single run, whether or not it was certified."""

    spark: SparkSession
    folder: str

    @classmethod
    def certified(cls, spark: SparkSession, target: str) -> "Release":
        """Return the target's latest certified release."""
        if not (
            markers := matching(
                spark, f"{qualify_path(spark, target)}/releases/*/{_CERTIFIED_MARKER}"
            )
        ):
            raise FileNotFoundError(f"no release has been certified at {target}")
        return cls(spark, markers[-1].rpartition("/")[0])

    def location(self, model: str, disposition: str) -> str:
        return f"{self.folder}/{model}/fate={disposition}"

    def mart(self) -> Mart:
        """Return the release's thirteen models as a `Mart` for use in reports and checks."""

        def read_model(name: str) -> DataFrame | None:
            return (
                self.spark.read.parquet(self.location(name, _PUBLISHED)).drop(
                    FAILED_CHECKS_COLUMN
                )
                if name in MODELS
                else None
            )

        return Mart(self.spark, read_model)

    def quarantine(self, model: str) -> DataFrame:
        """Return a model's quarantined rows, each listed once with its `broken_assertions`."""
        return self.spark.read.parquet(self.location(model, _QUARANTINED))

    def report(self) -> DataFrame:
        """Return the quality report, with every check evaluated on the non-quarantined rows."""
        return self.spark.read.parquet(f"{self.folder}/quality_report")


class CertificationError(ValueError):
    """Raised when a `release` fails its audit. It is kept for inspection, and the previous release stays published."""

    def __init__(self, release: Release, failed_checks: Sequence[str]):
        super().__init__(
            f"{release.folder} was not published, because it fails {', '.join(failed_checks)}"
        )
        self.release = release


def certified_star(
    spark: SparkSession,
    source: MartSource,
    target: str | None = None,
    checks: Sequence[Check] = STANDARD_CHECKS,
    gates: Sequence[Check] = (),
    before_write: BeforeWriteHook | None = None,
) -> DataFrame:
    """Publish the silver and gold rows that pass every check, quarantine the rest, and return row counts per model.

    Exact duplicates are removed from silver first. Rows that fail one of their model's `checks` are then quarantined;
    for a uniqueness check, that is every row that still shares a value. Gold is built from the valid rows and split
    the same way. `gates` are blocking checks that quarantine no rows: if one fails, `CertificationError` is raised and
    nothing is published.

    For each model, the result's `repeat_rows`, `quarantined_rows` and `published_rows` add up to `rows_in`. The models
    are published under their usual names, and quarantined rows as `quarantine.<model>`.
    """
    mart = open_mart(spark, source)
    warehouse = Warehouse.at(spark, target, before_write)
    levels = _group_by_dependency_level(checks)
    release_numbers = (
        int(folder.rpartition("/")[2])
        for folder in matching(spark, f"{warehouse.root}/releases/[0-9]*")
    )
    release = Release(
        spark, f"{warehouse.root}/releases/{max(release_numbers, default=0) + 1:08d}"
    )
    split_results: dict[str, _SplitResult] = {}

    def get_valid_mart() -> Mart:
        return Mart.of(
            spark,
            {
                model: result.stored[_PUBLISHED]
                for model, result in split_results.items()
            },
        )

    def split_model(model: str) -> _SplitResult:
        warehouse.announce(model)
        df = mart[model] if model in SILVER_MODELS else get_valid_mart()[model]
        return _split_and_write(
            release,
            model,
            df,
            [check for check in checks if check.model == model],
            get_valid_mart(),
        )

    for level in levels:
        split_results.update(zip(level, side_by_side(spark, split_model, level)))

    evaluate_checks(get_valid_mart(), [*checks, *gates]).write.parquet(
        f"{release.folder}/quality_report"
    )
    report = release.report()
    if failed_checks := report.filter("NOT passed").collect():
        raise CertificationError(
            release,
            sorted(
                f"{row.check_name}({row.model}.{row.column_name})"
                for row in failed_checks
            ),
        )
    write_bytes(spark, f"{release.folder}/{_CERTIFIED_MARKER}", b"")

    def register_tables(model: str) -> None:
        for disposition, layer in (
            (_PUBLISHED, get_layer(model)),
            (_QUARANTINED, "quarantine"),
        ):
            warehouse.declare_table(
                model,
                layer,
                split_results[model].stored[disposition].schema,
                release.location(model, disposition),
            )

    side_by_side(spark, register_tables, MODELS)
    warehouse.declare_table(
        "quality_report", "quality", report.schema, f"{release.folder}/quality_report"
    )
    return _build_audit_summary(spark, split_results)


@dataclass(frozen=True)
class _SplitResult:
    """A model's stored rows keyed by disposition, and the row counts observed during the write."""

    stored: Mapping[str, DataFrame]
    rows_in: int
    repeat_rows: int


def _group_by_dependency_level(checks: Sequence[Check]) -> list[list[str]]:
    """Group the models into levels whose members can run in parallel: gold after silver, and children after parents."""
    dependencies = {
        model: set(SILVER_MODELS) if model in GOLD_MODELS else set() for model in MODELS
    }
    for check in checks:
        if isinstance(check, Relationship):
            dependencies[check.model].add(check.parent)
    levels, resolved = [], set()
    while ready := [
        model
        for model in MODELS
        if model not in resolved and dependencies[model] <= resolved
    ]:
        levels.append(ready)
        resolved.update(ready)
    if unresolved := sorted(set(MODELS) - resolved):
        raise ValueError(
            f"{unresolved} wait for parents that cannot be finished first; make such relationships gates"
        )
    return levels


def _split_and_write(
    release: Release,
    model: str,
    df: DataFrame,
    checks: Sequence[Check],
    parent_mart: Mart,
) -> _SplitResult:
    """Write a model's published and quarantined rows in one pass."""
    spark, observation = release.spark, Observation()
    if model in SILVER_MODELS:
        df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    else:
        df = df.withColumn("_copies", lit(1))
    with working_folder(spark) as work_dir:
        if not all(isinstance(check, RowCheck) for check in checks):
            df = materialize(df, work_dir)
        checked_df = with_failed_checks(
            parent_mart.using(**{model: df}), model, checks, work_dir
        )
        labeled_df = checked_df.withColumn(
            "fate",
            when(size(FAILED_CHECKS_COLUMN) == 0, _PUBLISHED).otherwise(_QUARANTINED),
        )
        if model in CLUSTER_COLUMNS:
            labeled_df = apply_write_layout(
                labeled_df, ["fate"], CLUSTER_COLUMNS[model]
            )
        observed_df = labeled_df.observe(
            observation,
            F.sum("_copies").alias("rows_in"),
            count("_copies").alias("distinct_rows"),
        )
        observed_df.drop("_copies").write.parquet(
            f"{release.folder}/{model}", partitionBy="fate"
        )

    schemas = {
        _QUARANTINED: checked_df.drop("_copies").schema,
        _PUBLISHED: checked_df.drop("_copies", FAILED_CHECKS_COLUMN).schema,
    }
    for disposition, schema in schemas.items():
        # A partitioned write creates no folder for a disposition with no rows.
        if not exists(spark, release.location(model, disposition)):
            create_local_df(spark, [], schema).write.parquet(
                release.location(model, disposition)
            )
    stored = {
        disposition: spark.read.schema(schemas[disposition]).parquet(
            release.location(model, disposition)
        )
        for disposition in _DISPOSITIONS
    }
    rows_in = observation.get["rows_in"] or 0
    return _SplitResult(stored, rows_in, rows_in - observation.get["distinct_rows"])


def _build_audit_summary(
    spark: SparkSession, split_results: Mapping[str, _SplitResult]
) -> DataFrame:
    input_counts = [
        (model, result.rows_in, result.repeat_rows)
        for model, result in split_results.items()
    ]
    stored_df = union_all(
        df.selectExpr(f"'{model}' AS model", f"'{disposition}' AS fate")
        for model, result in split_results.items()
        for disposition, df in result.stored.items()
    )
    count_exprs = (
        count_if(col("fate") == disposition).alias(f"{disposition}_rows")
        for disposition in (_QUARANTINED, _PUBLISHED)
    )
    input_counts_df = create_local_df(
        spark, input_counts, "model string, rows_in long, repeat_rows long"
    )
    return input_counts_df.join(
        stored_df.groupBy("model").agg(*count_exprs), "model", "left"
    ).fillna(0)
