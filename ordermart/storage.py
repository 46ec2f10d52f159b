"""Utilities for Hadoop-compatible file systems, and shared scratch space that survives executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so the catalog and all executors resolve it identically."""
    fs, hadoop_path = _get_fs_and_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_file_stats(
    spark: SparkSession, folder: str
) -> list[tuple[str, int, int]] | None:
    """Recursively list files as sorted (path, size, modification time) tuples. Return None if `folder` is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return None
    file_stats, pending_dirs = [], [hadoop_path]
    while pending_dirs:
        for status in fs.listStatus(pending_dirs.pop()):
            if status.isDirectory():
                pending_dirs.append(status.getPath())
            else:
                file_stats.append(
                    (
                        status.getPath().toString(),
                        status.getLen(),
                        status.getModificationTime(),
                    )
                )
    return sorted(file_stats)


@contextmanager
def listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing parallelism to one task per core, unless the session already configures it.

    By default Spark launches one task per directory, and the task overhead far exceeds the listing time.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_KEY)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a file or directory within one file system. The destination must not exist."""
    (fs, source), (_, target) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, destination
    )
    if (
        fs.exists(target)
        or not fs.mkdirs(target.getParent())
        or not fs.rename(source, target)
    ):
        raise OSError(f"cannot move {path} to {destination}")


def delete_paths(spark: SparkSession, *paths: str) -> None:
    """Recursively delete paths in order, ignoring missing ones. Only use on paths the caller created in this run."""
    for path in paths:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
            raise OSError(f"cannot remove {path}")


def generate_version_name() -> str:
    """Generate a unique directory name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def create_scratch_path(
    spark: SparkSession, prefix: str, expiring: bool = False
) -> str:
    """A new, unique path under the shared folder named by `spark.checkpoint.dir`.

    Only a local session may go without that setting; it then uses its warehouse directory. An `expiring` folder is
    created at once, and removed when the application ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch")
        root = sc.getCheckpointDir()
    scratch_dir = qualify_path(spark, f"{root}/{prefix}-{uuid.uuid4().hex}")
    if expiring:
        fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory and delete it when the context exits."""
    work_dir = create_scratch_path(spark, "work")
    try:
        yield work_dir
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, work_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def bucketed(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield `rows` as a temporary table bucketed and sorted by `key`, so joins on `key` do not reshuffle it."""
    spark = rows.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with working_folder(spark) as work_dir:
        writer = (
            rows.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(table_name, "parquet", path=work_dir)
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def materialize(
    rows: DataFrame, work_dir: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to Parquet in shared scratch space and read them back.

    This truncates the lineage, survives executor loss, preserves column pruning, and gives the planner an accurate size
    for broadcast decisions. The files are deleted along with `work_dir` if given, otherwise on application exit.
    """
    spark = rows.sparkSession
    path = f"{work_dir or create_scratch_path(spark, 'step', expiring=True)}/{uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)
