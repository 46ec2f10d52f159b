"""Utilities for running NumPy code on Arrow batches inside Spark tasks."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart.storage import create_scratch_path, write_bytes

# Intermediate arrays are tens of times larger than the input text, so batches are sliced to about this much text.
SLICE_BYTES = 1 << 20
# A batch sent to Python is copied several times off-heap, and Spark's default limit is 64 MB per batch.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_sessions_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was already submitted as an archive with --py-files."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _sessions_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{create_scratch_path(spark, 'code', expiring=True)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _sessions_with_package.add(sc)


def select_texts(documents_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents_df.select(
        col("doc_id").cast("long"), coalesce(col("text"), lit("")).alias("text")
    )


def arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""
    columns = [
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        for column in columns
    ]
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `target_bytes` of `text` each."""
    for batch in batches:
        if batch.num_rows:
            # Add a fixed per-row overhead so that batches with many empty texts are also split.
            slice_ids = (
                np.cumsum(
                    pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 512,
                    dtype=np.int64,
                )
                // target_bytes
            )
            bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
            yield from (
                batch.slice(start, stop - start)
                for start, stop in zip(bounds, bounds[1:])
            )


def get_stage_cache() -> dict:
    """Return this worker's cache for the current stage. The first task of a different stage resets it."""
    return _get_cache_for_stage(TaskContext.get().stageId())


@lru_cache(maxsize=1)
def _get_cache_for_stage(stage: int) -> dict:
    return {}


def _release_memory() -> None:
    """Free stale caches and unused Arrow memory, which a reused worker would otherwise retain across jobs."""
    get_stage_cache()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _configure_session(spark: SparkSession) -> None:
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition. It takes the partition's batches and yields lists of output columns."""
    _configure_session(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_memory()
        yield from (
            to_record_batch(columns, output_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    grouped: GroupedData,
    func: Callable[..., Sequence],
    schema: str,
    beside: GroupedData | None = None,
) -> DataFrame:
    """Apply `func` to each group. It takes one table, or two if cogrouped with `beside`, and returns output columns.

    Each group is loaded into memory, so callers must bound its size.
    """
    _configure_session(grouped.session)
    output_schema = arrow_schema(schema)

    def process_group(*tables: pa.Table) -> pa.Table:
        if not get_stage_cache().get("is_released"):
            _release_memory()
            get_stage_cache()["is_released"] = True
        return pa.Table.from_batches([to_record_batch(func(*tables), output_schema)])

    if beside is None:
        return grouped.applyInArrow(lambda table: process_group(table), schema)
    return grouped.cogroup(beside).applyInArrow(
        lambda left, right: process_group(left, right), schema
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str | StructType
) -> DataFrame:
    """Apply `func` to each batch slice of `df`, which must have a `text` column. `func` returns the output columns."""
    return map_partitions(df, lambda batches: map(func, slice_batches(batches)), schema)


def get_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's concatenated bytes, and the offsets of its values."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a binary array holding the raw bytes of each segment of `values` between consecutive `offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(
    values: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary array into values and offsets. This is the inverse of `to_binary_array`."""
    data, offsets = get_byte_buffer(
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    )
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    return np.unique(values, return_counts=True)


def positions_within_runs(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    indices = np.arange(len(group_ids))
    is_run_start = np.append(True, group_ids[1:] != group_ids[:-1])[: len(group_ids)]
    return indices - np.maximum.accumulate(indices * is_run_start)
