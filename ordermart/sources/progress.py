"""Checkpoints that let an interrupted run resume without rewriting the tables it already completed.

Each completed table gets a marker file whose path contains digests of the run's inputs and of the table's own files. If
either changes, the marker is no longer found and the table is rewritten. A finished run archives its markers, so the
next run starts from scratch.
"""

from collections.abc import Callable, Collection, Iterable
from hashlib import sha256

from pyspark.sql import DataFrame

from ordermart.sources.warehouse import Warehouse
from ordermart.storage import (
    exists,
    list_file_stats,
    move,
    generate_version_name,
    read_bytes,
    write_bytes,
)

_OPEN = "_progress/open"
_FINISHED = "_progress/finished"


class RunCheckpoint:
    """Tracks a run's progress in building one layer's `tables` from `source_dirs` with the given `settings`.

    Create it before reading the sources. `stored` maps each completed table to the number of rows written.
    `get_rows_written` is called for that count when a table is marked complete.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        tables: Collection[str],
        source_dirs: Iterable[str],
        get_rows_written: Callable[[str], int],
        settings: object = None,
    ):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._layer = layer
        self._rows_written = get_rows_written
        # Recover interrupted swaps first; doing it later could modify a table after it was found to be unchanged.
        warehouse.recover([(table, layer) for table in tables])
        input_digest = _digest(
            settings,
            {
                source_dir: list_file_stats(self._spark, source_dir)
                for source_dir in source_dirs
            },
        )
        self._folder = f"{warehouse.root}/{_OPEN}/{layer}-{input_digest}"
        self.stored: dict[str, int] = {}
        if exists(self._spark, self._folder):
            for table in tables:
                if exists(self._spark, marker_path := self._note_of(table)):
                    self.stored[table] = int(read_bytes(self._spark, marker_path))

    def note(self, table: str) -> None:
        """Mark a table as complete. Call this only after the table is fully written."""
        if not exists(self._spark, marker_path := self._note_of(table)):
            write_bytes(
                self._spark,
                temp_path := self._draft(),
                str(self._rows_written(table)).encode(),
            )
            move(self._spark, temp_path, marker_path)

    def keep_report(self, report_df: DataFrame) -> None:
        """Save a small report about the sources in the checkpoint."""
        report_df.write.parquet(temp_path := self._draft())
        move(self._spark, temp_path, f"{self._folder}/report")

    def kept_report(self) -> DataFrame | None:
        path = f"{self._folder}/report"
        return self._spark.read.parquet(path) if exists(self._spark, path) else None

    def _draft(self) -> str:
        """Return a unique temporary path. Files are written there and renamed, so readers never see a partial write."""
        return f"{self._folder}/draft-{generate_version_name()}"

    def _note_of(self, table: str) -> str:
        file_stats = list_file_stats(
            self._spark, self._warehouse.location(table, self._layer)
        )
        return f"{self._folder}/{table}-{_digest(file_stats)}"


def archive_checkpoint(warehouse: Warehouse) -> None:
    """End a run by moving its checkpoint to `<root>/_progress/finished`, which later runs ignore."""
    move(
        warehouse.spark,
        f"{warehouse.root}/{_OPEN}",
        f"{warehouse.root}/{_FINISHED}/{generate_version_name()}",
    )


def _digest(*values: object) -> str:
    return sha256(repr(values).encode()).hexdigest()
