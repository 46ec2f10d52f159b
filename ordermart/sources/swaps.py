"""All-or-nothing replacement of live folders, recoverable even if the application is killed mid-swap.

New versions are staged next to the live folders. Once all are complete, a write-ahead record is saved under
`<root>/_swaps`, and only then is anything renamed. An error rolls back the renames. If a crash prevents the rollback,
the record remains and guarantees that the staged folders are complete, so a later run rolls the swap forward. Each
folder must have only one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from ordermart.storage import (
    delete_paths,
    exists,
    matching,
    move,
    generate_version_name,
    read_bytes,
    write_bytes,
)

log = logging.getLogger(__name__)

# Threads publishing tables concurrently may all try to recover the same interrupted swap.
_finalize_lock = Lock()


class _SwapRecord(NamedTuple):
    """A swap's write-ahead record. Folders are relative to the root, so the record stays valid in a copy of the root."""

    version: str
    folders: Sequence[str]
    declarations: Sequence


class _SwapPaths(NamedTuple):
    live: str
    draft: str
    archive: str


@dataclass(frozen=True)
class SwapManager:
    """Manages the swaps under one `root`. Each swap ends by passing its JSON-serializable declarations to `declare`."""

    spark: SparkSession
    root: str
    declare: Callable[[Sequence], None]

    @contextmanager
    def replacing(
        self, folders: Sequence[str], declarations: Sequence = ()
    ) -> Iterator[list[str]]:
        """Yield a staging path for each folder under the root, and swap them all in if the block succeeds.

        Previous versions are archived under `<root>/replaced`. Any interrupted swap involving these folders is
        completed first.
        """
        self.finish_stopped(folders)
        swap = _SwapRecord(generate_version_name(), folders, declarations)
        record_path = self._record_of(swap)
        staging_paths = [paths.draft for paths in self._places(swap)]
        try:
            yield staging_paths
            if missing_paths := [
                path for path in staging_paths if not exists(self.spark, path)
            ]:
                raise FileNotFoundError(f"nothing was written to {missing_paths[0]}")
            # Write to a temporary file and rename it, so readers never see a partial record.
            write_bytes(
                self.spark, f"{record_path}.part", json.dumps(swap._asdict()).encode()
            )
            move(self.spark, f"{record_path}.part", record_path)
            self._move_in(swap)
        except BaseException:
            if exists(self.spark, record_path):
                self._move_back(swap)
            # Delete the record first: it must never outlive any of its staged folders.
            delete_paths(self.spark, record_path, f"{record_path}.part", *staging_paths)
            raise
        self.declare(declarations)
        delete_paths(self.spark, record_path)

    def finish_stopped(
        self, target_folders: Collection[str] | None = None
    ) -> list[str]:
        """Complete all interrupted swaps, or only those involving `target_folders`, and return the replaced folders.

        Safe to retry if recovery is itself interrupted. The records are archived under `<root>/_swaps/finished`.
        """
        replaced_folders = []
        with _finalize_lock:
            for swap in self._recorded():
                if target_folders is None or not set(target_folders).isdisjoint(
                    swap.folders
                ):
                    log.warning(
                        "Completing the stopped replacement of %s under %s",
                        ", ".join(swap.folders),
                        self.root,
                    )
                    self._move_in(swap)
                    self.declare(swap.declarations)
                    move(
                        self.spark,
                        self._record_of(swap),
                        f"{self.root}/_swaps/finished/{swap.version}.json",
                    )
                    replaced_folders += swap.folders
        return replaced_folders

    def _record_of(self, swap: _SwapRecord) -> str:
        return f"{self.root}/_swaps/{swap.version}.json"

    def _recorded(self) -> Iterator[_SwapRecord]:
        for record_path in matching(self.spark, f"{self.root}/_swaps/*.json"):
            try:
                yield _SwapRecord(**json.loads(read_bytes(self.spark, record_path)))
            except Py4JJavaError:
                # A concurrent swap of other folders may have finished and deleted its record since the listing.
                if exists(self.spark, record_path):
                    raise

    def _places(self, swap: _SwapRecord) -> Iterator[_SwapPaths]:
        for index, folder in enumerate(swap.folders):
            live_path = f"{self.root}/{folder}"
            # Readers ignore names that start with an underscore, unless they look like a partition directory.
            staging_path = (
                f"{live_path.rpartition('/')[0]}/_draft-{swap.version}-{index}"
            )
            yield _SwapPaths(
                live_path, staging_path, f"{self.root}/replaced/{folder}/{swap.version}"
            )

    def _move_in(self, swap: _SwapRecord) -> None:
        """Roll the swap forward. This and `_move_back` check on-disk state, so either can resume after the other."""
        for live_path, staging_path, archive_path in self._places(swap):
            if exists(self.spark, staging_path):
                if exists(self.spark, live_path):
                    move(self.spark, live_path, archive_path)
                move(self.spark, staging_path, live_path)

    def _move_back(self, swap: _SwapRecord) -> None:
        for live_path, staging_path, archive_path in self._places(swap):
            if not exists(self.spark, staging_path):
                move(self.spark, live_path, staging_path)
            if exists(self.spark, archive_path):
                move(self.spark, archive_path, live_path)
