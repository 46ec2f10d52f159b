"""Parquet tables written batch by batch, for incremental and streaming jobs.

Each batch is a regular Spark write to its own directory and is committed once Spark writes the `_SUCCESS` marker. Batch
writes are therefore atomic and idempotent, and committed files are immutable. An empty directory under `_attempts`
records where each batch was written, so a batch can be found without listing earlier ones. Concurrent writers are not
supported.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ordermart.operators.joins import lookup
from ordermart.session import create_local_df, union_all
from ordermart.sources.clustered import (
    ROWS_PER_BUCKET,
    Keys,
    is_bucketed,
    split_by_bloom_filter,
    sorted_writer,
    write_clustered,
)
from ordermart.storage import make_folder, matching

BatchId = int | str
_SNAPSHOT = "snapshot"


class _Commit(NamedTuple):
    sequence: int
    name: str
    path: str


def _list_commits(spark: SparkSession, pattern: str) -> list[_Commit]:
    """List the committed `<sequence>/<name>` directories that match a glob, oldest first."""
    paths = (
        marker.removesuffix("/_SUCCESS")
        for marker in matching(spark, f"{pattern}/_SUCCESS")
    )
    return [
        _Commit(int(path.split("/")[-2]), path.split("/")[-1], path) for path in paths
    ]


def _get_commit(spark: SparkSession, root: str, sequence: int) -> _Commit | None:
    """Return the commit at `sequence`, or None. Sequence numbers are contiguous, with one committed directory each."""
    return next(iter(_list_commits(spark, f"{root}/{sequence:010d}/*")), None)


def _count_commits(spark: SparkSession, root: str) -> int:
    """Count commits using exponential and binary search, to avoid listing a long history."""
    high = 1
    while _get_commit(spark, root, high - 1):
        high *= 2
    return bisect_left(
        range(high),
        True,
        high // 2,
        high - 1,
        key=lambda seq: not _get_commit(spark, root, seq),
    )


def _batch_name(batch_id: BatchId) -> str:
    if not re.fullmatch(r"[\w.-]+", str(batch_id), re.ASCII):
        raise ValueError(
            f"a batch id may hold only letters, digits, '_', '.' and '-', not {batch_id!r}"
        )
    return f"batch-{batch_id}"


@dataclass(frozen=True)
class BatchLog:
    """An append-only table that commits each batch exactly once."""

    spark: SparkSession
    root: str

    def is_started(self) -> bool:
        return _get_commit(self.spark, self.root, 0) is not None

    def batch_ids(self) -> list[str]:
        """Return the batch IDs in commit order. This lists the entire history."""
        return [
            commit.name.removeprefix("batch-")
            for commit in self._history()
            if commit.name != _SNAPSHOT
        ]

    def last_batch_id(self) -> str | None:
        sequences_desc = reversed(range(_count_commits(self.spark, self.root)))
        names = (
            _get_commit(self.spark, self.root, sequence).name
            for sequence in sequences_desc
        )
        return next(
            (name.removeprefix("batch-") for name in names if name != _SNAPSHOT), None
        )

    def has(self, batch_id: BatchId) -> bool:
        return self._find(batch_id) is not None

    def append(self, batch_id: BatchId, rows: DataFrame) -> bool:
        """Commit a batch. Return False, without evaluating `rows`, if it was already committed."""
        if self.has(batch_id):
            return False
        self._commit(_batch_name(batch_id), rows)
        return True

    def read(self, batch_ids: Collection[BatchId] | None = None) -> DataFrame:
        """Read all batches, or only those in `batch_ids`."""
        commits = (
            self._history()
            if batch_ids is None
            else [commit for commit in map(self._find, batch_ids) if commit]
        )
        return self._read(commits).drop("_sequence")

    def _history(self) -> list[_Commit]:
        return _list_commits(self.spark, f"{self.root}/[0-9]*/*")

    def _find(self, batch_id: BatchId) -> _Commit | None:
        name = _batch_name(batch_id)
        attempts = (
            int(path.rpartition("/")[2])
            for path in matching(self.spark, f"{self.root}/_attempts/{name}/*")
        )
        commits = (
            _get_commit(self.spark, self.root, sequence) for sequence in attempts
        )
        return next(
            (commit for commit in commits if commit and commit.name == name), None
        )

    def _commit(
        self,
        name: str,
        rows: DataFrame,
        write_fn: Callable[[DataFrame, _Commit], None] | None = None,
    ) -> None:
        sequence = _count_commits(self.spark, self.root)
        if name != _SNAPSHOT:
            make_folder(self.spark, f"{self.root}/_attempts/{name}/{sequence}")
        sequenced_df = rows.withColumn("_sequence", lit(sequence).cast("long"))
        (write_fn or self._write)(
            sequenced_df, _Commit(sequence, name, f"{self.root}/{sequence:010d}/{name}")
        )

    def _write(self, rows: DataFrame, commit: _Commit) -> None:
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(commit.path, "overwrite")

    def _read(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"no batch has been stored at {self.root}")
        return self.spark.read.parquet(
            *(commit.path for commit in commits), recursiveFileLookup=True
        )


@dataclass(frozen=True)
class KeyedLog(BatchLog):
    """An append-only table that supports lookups on its first key column without a full scan.

    The table consists of the latest full snapshot, clustered by that key, plus the batches committed since. A new
    snapshot is written once there are more than `compact_after` such batches, which bounds the files a lookup opens.
    """

    keys: Sequence[str]
    compact_after: int = 32
    rows_per_bucket: int = ROWS_PER_BUCKET

    def start(self, rows: DataFrame, joined_on: Sequence[DataFrame] = ()) -> None:
        """Write the initial snapshot, unless the table already exists. See `write_clustered` for `joined_on`."""
        if not self.is_started():
            self._commit(_SNAPSHOT, rows, partial(self._write, joined_on=joined_on))

    def append(self, batch_id: BatchId, rows: DataFrame) -> bool:
        committed = super().append(batch_id, rows)
        if committed and len(self._since_snapshot()[1]) > self.compact_after:
            self.compact()
        return committed

    def keys_of(self, batch_id: BatchId) -> DataFrame:
        """Return the distinct keys changed by a committed batch."""
        return super().read([batch_id]).select(*self.keys).distinct()

    def read(self) -> DataFrame:
        """Return the current state of the table, excluding superseded rows."""
        return self.current()

    def current(self) -> DataFrame:
        """Return the current state of the table."""
        return self._merged(self._read)

    def fetch(self, lookup_keys: Keys, exact: bool = True) -> DataFrame:
        """Return the current rows for `lookup_keys`. Unless `exact`, any stored rows for other keys may be included."""
        return self._merged(
            lambda commits: lookup_keys.read(
                *(commit.path for commit in commits), exact=exact
            )
        )

    def current_or_empty(self, schema: StructType) -> DataFrame:
        """Like `current`, but return an empty DataFrame if nothing has been committed yet."""
        return (
            self.current()
            if self.is_started()
            else create_local_df(self.spark, [], schema)
        )

    def compact(self) -> None:
        """Write a new snapshot. Files from earlier commits are not read again, except by `keys_of` on a retry."""
        self._commit(_SNAPSHOT, self.current())

    def _merged(self, read_fn: Callable[[Sequence[_Commit]], DataFrame]) -> DataFrame:
        return union_all(
            read_fn(commits) for commits in self._since_snapshot() if commits
        ).drop("_sequence")

    def _write(
        self, rows: DataFrame, commit: _Commit, joined_on: Sequence[DataFrame] = ()
    ) -> None:
        if commit.name == _SNAPSHOT:
            write_clustered(
                rows, commit.path, self.keys[0], self.rows_per_bucket, joined_on
            )
        else:
            sorted_writer(rows, self.keys[0]).parquet(commit.path, "overwrite")

    def _since_snapshot(self) -> tuple[list[_Commit], list[_Commit]]:
        batches = []
        for sequence in reversed(range(_count_commits(self.spark, self.root))):
            commit = _get_commit(self.spark, self.root, sequence)
            if commit.name == _SNAPSHOT:
                return [commit], batches
            batches.append(commit)
        if not batches:
            raise FileNotFoundError(f"no batch has been stored at {self.root}")
        return [], batches


@dataclass(frozen=True)
class KeyedTable(KeyedLog):
    """A merge-on-read table in which each batch replaces all rows for its keys. Keys may be non-unique or null.

    Write cost is proportional to the size of the change. Reads merge each key's latest batch into the latest snapshot.
    """

    def replace(
        self, batch_id: BatchId, rows: DataFrame, cleared: DataFrame | None = None
    ) -> bool:
        """Replace all rows for the keys in `rows`. Keys in `cleared` are deleted even if they have no new rows."""
        changes_df = rows.withColumn("_is_row", lit(True))
        if cleared is not None:
            tombstones_df = cleared.select(*self.keys, lit(False).alias("_is_row"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return self.append(batch_id, changes_df)

    def add(self, batch_id: BatchId, totals_df: DataFrame) -> bool:
        """Add a batch's totals (one row per key) to the stored totals, summing every non-key column."""
        if self.has(batch_id):
            return False
        if not self.is_started():
            return self.replace(batch_id, totals_df)
        union_df = totals_df.withColumn("_is_new", lit(True)).unionByName(
            self.current(), allowMissingColumns=True
        )
        sums = (
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in totals_df.dtypes
            if name not in self.keys
        )
        summed_df = union_df.groupBy(*self.keys).agg(
            F.max("_is_new").alias("_is_new"), *sums
        )
        return self.replace(
            batch_id, summed_df.filter("_is_new").select(*totals_df.columns)
        )

    def current(self) -> DataFrame:
        """Return the current state of the table. In a large snapshot, only possibly replaced rows are shuffled."""
        return self._merged(self._read, is_whole=True)

    def view_query(self, without: Collection[str] = ()) -> str:
        """Return SQL for a permanent view of the table's current state. The view does not reflect later batches."""
        snapshot, batches = self._since_snapshot()
        columns = ", ".join(
            self._read((batches + snapshot)[:1])
            .drop("_sequence", "_is_row", *without)
            .columns
        )
        selects = [
            f"SELECT {columns}, _sequence FROM parquet.`{commit.path}`"
            for commit in snapshot
        ]
        if not batches:
            return f"SELECT {columns} FROM ({selects[0]})"
        selects.append(f"SELECT {columns}, _sequence FROM changes WHERE _is_row")
        batch_dirs = ",".join(
            f"{commit.sequence:010d}/{commit.name}" for commit in batches
        )
        key_match = " AND ".join(f"held.{key} <=> newest.{key}" for key in self.keys)
        return (
            f"WITH changes AS (SELECT * FROM parquet.`{self.root}/{{{batch_dirs}}}`),\n"
            f"newest AS (SELECT {', '.join(self.keys)}, max(_sequence) AS _sequence FROM changes GROUP BY ALL),\n"
            f"held AS ({' UNION ALL '.join(selects)})\n"
            f"SELECT {columns} FROM held LEFT ANTI JOIN newest ON {key_match} AND held._sequence < newest._sequence"
        )

    def _merged(
        self, read_fn: Callable[[Sequence[_Commit]], DataFrame], is_whole: bool = False
    ) -> DataFrame:
        snapshot, batches = self._since_snapshot()
        if not batches:
            return read_fn(snapshot).drop("_sequence")
        changes_df = read_fn(batches)
        latest_df = changes_df.groupBy(*self.keys).agg(
            F.max("_sequence").alias("_sequence")
        )
        if len(batches) > 1:
            # The last batch cannot be superseded, so only rows from earlier batches need the join.
            is_last = col("_sequence") == batches[0].sequence
            earlier_df = lookup(
                changes_df.filter(~is_last),
                latest_df,
                [*self.keys, "_sequence"],
                "left_semi",
                match_nulls=True,
            )
            changes_df = changes_df.filter(is_last).unionByName(earlier_df)
        merged_df = changes_df.filter("_is_row").drop("_is_row")
        if snapshot:
            snapshot_df = read_fn(snapshot)
            changed_keys_df = latest_df.select(*self.keys)
            if is_whole and is_bucketed(self.spark, snapshot[0].path):
                snapshot_df, unchanged_df = split_by_bloom_filter(
                    snapshot_df, read_fn(batches), self.keys[0]
                )
                merged_df = unchanged_df.unionByName(merged_df)
            merged_df = lookup(
                snapshot_df, changed_keys_df, self.keys, "left_anti", match_nulls=True
            ).unionByName(merged_df)
        return merged_df.drop("_sequence")
