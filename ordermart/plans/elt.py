"""End-to-end ELT pipeline from CSV exports to a tested star schema."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermart.models.mart import GOLD_MODELS, Mart
from ordermart.plans.build import build_models
from ordermart.quality.checks import all_passed, evaluate_checks
from ordermart.quality.observed import WriteMetrics
from ordermart.quality.suite import STANDARD_CHECKS
from ordermart.sources.exports import MANIFEST, MAX_BAD_RECORDS, Manifest, list_drops
from ordermart.sources.loader import load_declared
from ordermart.sources.progress import RunCheckpoint, archive_checkpoint
from ordermart.sources.schemas import BRONZE_SCHEMAS
from ordermart.sources.warehouse import BeforeWriteHook, Warehouse


@dataclass(frozen=True)
class EltResult:
    """A run's published mart, its stored load and quality reports, and the number of rows written per table."""

    mart: Mart
    load_report: DataFrame
    quality_report: DataFrame
    rows_written: Mapping[str, int]

    @property
    def passed(self) -> bool:
        return all_passed(self.quality_report)


def run_elt(
    spark: SparkSession,
    exports: str,
    target: str | None = None,
    manifest: Manifest = MANIFEST,
    max_bad_records: int = MAX_BAD_RECORDS,
    before_write: BeforeWriteHook | None = None,
) -> EltResult:
    """Load every drop into bronze, publish silver and gold, and run the quality checks.

    Failed files and failing checks are reported without stopping the run. Any other error propagates to the caller.
    Every step overwrites its own previous output, so an interrupted run is recovered by rerunning it on the same target.
    Checkpointed tables are reused and counted as written, unless they or their inputs have since changed.

    Row counts and the fact table's row-level checks are computed as part of the writes.
    """
    metrics = WriteMetrics(STANDARD_CHECKS)
    warehouse = Warehouse.at(spark, target, before_write, metrics)
    tables = [entry.table for entry in manifest]
    settings = (*manifest, max_bad_records)
    bronze_checkpoint = RunCheckpoint(
        warehouse,
        "bronze",
        tables,
        list_drops(spark, exports),
        metrics.rows_written_to,
        settings,
    )
    load_report = load_declared(
        warehouse, exports, manifest, max_bad_records, bronze_checkpoint
    )
    bronze_paths = [warehouse.location(name, "bronze") for name in BRONZE_SCHEMAS]
    gold_checkpoint = RunCheckpoint(
        warehouse, "gold", GOLD_MODELS, bronze_paths, metrics.rows_written_to
    )
    build_models(warehouse, gold_checkpoint)
    mart = Mart.at(warehouse)
    report = warehouse.publish_table(
        evaluate_checks(mart, STANDARD_CHECKS, metrics.failures()),
        "quality_report",
        "quality",
    )
    archive_checkpoint(warehouse)
    rows_written = (
        dict.fromkeys(tables, 0)
        | bronze_checkpoint.stored
        | gold_checkpoint.stored
        | metrics.rows_written()
    )
    return EltResult(mart, load_report, report, rows_written)
