"""Test retries of tasks that fail partway through a partition, as happens on executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql.types import StructType

from ordermart.definitions import get_definition_sql
from ordermart.models.mart import Mart
from ordermart.models.orders import order_status_history
from ordermart.sources.batches import BatchLog
from ordermart.sources.csv import CsvFiles, CsvLayout, scan_lines
from tests.support import assert_matches_sql, collect_sorted_rows, settings, write_files


@pytest.fixture
def flaky(spark, tmp_path):
    """Yield a DataFrame wrapper that makes each task's first attempt fail after emitting some rows."""
    failure_dir = tmp_path / "failures"
    failure_dir.mkdir()

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch in batches:
            if task_context.attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                (failure_dir / str(task_context.taskAttemptId())).touch()
                raise OSError("made-up loss of an executor")
            yield batch

    yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert any(failure_dir.iterdir())


def test_retry_preserves_csv_line_numbers_and_records(spark, tmp_path, flaky):
    text = "n,note\n" + "".join(
        f'{n},"first line\nsecond, of {n}"\n' for n in range(60)
    )
    folder = write_files(tmp_path / "data", {"notes.csv": text})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        files = CsvFiles.of(flaky(scan_lines(spark.read, folder)))
    records_df = files.typed(CsvLayout(StructType.fromDDL("n long, note string")))
    expected = [(2 * n + 2, n, f"first line\nsecond, of {n}") for n in range(60)]
    assert collect_sorted_rows(records_df, "_record.line_no", "n", "note") == expected


def test_retry_preserves_status_history_across_slices(
    spark, as_if_large, awkward, awkward_sql, flaky
):
    mart = Mart.of(
        spark,
        {"raw_order_updates": flaky(Mart.over(spark, awkward)["raw_order_updates"])},
    )
    assert_matches_sql(
        order_status_history(spark, mart),
        awkward_sql,
        get_definition_sql("order_status_history"),
    )


def test_batch_excludes_rows_from_failed_attempts(spark, tmp_path, flaky):
    log = BatchLog(spark, str(tmp_path / "log"))
    log.append(0, flaky(spark.range(0, 100, numPartitions=4)))
    assert collect_sorted_rows(log.read()) == [(n,) for n in range(100)]
