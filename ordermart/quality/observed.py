"""Table metrics collected during writes with Spark observations, avoiding a second scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit

from ordermart.quality.checks import Check, RowCheck


class WriteMetrics:
    """A warehouse `while_writing` hook that counts each table's rows and row-check failures.

    Metrics are computed by the write tasks. Spark accepts one result per task, so retries are not double-counted.
    Read the results only after the writes have succeeded.
    """

    def __init__(self, checks: Sequence[Check] = ()):
        self._checks = {
            f"check_{index}": check
            for index, check in enumerate(checks)
            if isinstance(check, RowCheck)
        }
        self._observations: dict[str, Observation] = {}

    def __call__(self, table: str, rows: DataFrame) -> DataFrame:
        table_checks = {
            label: check
            for label, check in self._checks.items()
            if check.model == table
        }
        failure_counts = (
            count_if(expr(check.violated())).alias(label)
            for label, check in table_checks.items()
        )
        observation = self._observations[table] = Observation()
        return rows.observe(observation, F.count(lit(1)).alias("rows"), *failure_counts)

    def rows_written(self) -> dict[str, int]:
        return {
            table: observation.get["rows"]
            for table, observation in self._observations.items()
        }

    def rows_written_to(self, table: str) -> int:
        """Return one table's row count, or 0 if it was not written. Safe to call while other writes are running."""
        return (
            self._observations[table].get["rows"] if table in self._observations else 0
        )

    def failures(self) -> dict[Check, int]:
        """Return the number of failing rows for each row check whose model was written."""
        metrics = (
            metric
            for observation in self._observations.values()
            for metric in observation.get.items()
        )
        return {
            self._checks[label]: count
            for label, count in metrics
            if label in self._checks
        }
