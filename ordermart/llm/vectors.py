"""Represent embeddings as integer vectors, so that sums and comparisons are exact regardless of evaluation order."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, transform


class VectorStats(NamedTuple):
    """Row count, maximum vector length and maximum absolute component value of a set of vectors."""

    rows: int
    length: int
    largest: int


def quantize_embeddings(
    embeddings: DataFrame, scale: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Return `vec_id`, `components` quantized as floor(scale * x), and the passthrough columns listed in `carry`.

    Rows whose `embedding` is null or contains a null or non-finite component are dropped.
    """
    # Spark treats NaN as greater than infinity, so a single comparison filters out both.
    valid_df = embeddings.filter(
        "forall(embedding, x -> abs(double(x)) < double('inf'))"
    )
    components = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return valid_df.select(
        col("vec_id").cast("long"), components.alias("components"), *carry
    )


def compute_extent(vectors_df: DataFrame) -> VectorStats:
    row_count, max_length, min_value, max_value = vectors_df.selectExpr(
        "count(*)",
        "max(size(components))",
        "min(array_min(components))",
        "max(array_max(components))",
    ).first()
    return VectorStats(
        row_count, max(max_length or 0, 1), max(-(min_value or 0), max_value or 0)
    )


def pad_vectors(vectors_df: DataFrame, length: int) -> DataFrame:
    """Zero-pad or truncate each vector to exactly `length` components."""
    return vectors_df.withColumn(
        "components",
        expr(f"slice(components || array_repeat(0L, {length}), 1, {length})"),
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return list_array.flatten().to_numpy().reshape(-1, length)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. This is the inverse of `to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def select_exact_dtype(length: int, max_abs_value: int) -> type:
    """Return the fastest dtype that exactly represents dot products and squared distances within the given bounds."""
    max_squared_distance = length * (2 * max_abs_value) ** 2
    for bits, dtype in ((24, np.float32), (53, np.float64), (63, np.int64)):
        if max_squared_distance < 1 << bits:
            return dtype
    raise OverflowError(
        f"distances between scaled components as large as {max_abs_value} do not fit 64 bits"
    )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances. Both inputs must use the dtype from `select_exact_dtype`."""
    distances = left @ (-2 * right.T)
    distances += squared_norms(left)[:, None]
    distances += squared_norms(right)
    return distances
