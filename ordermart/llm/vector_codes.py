"""Compress embeddings to one byte per subvector with product quantization, using exact integer arithmetic.

Each vector is split into subvectors (`parts`), and each subvector is replaced by the index of the nearest centroid in
the codebook for its position. The distinct subvectors, sorted lexicographically, form the leaves of a trie. In a
depth-first traversal, a node's distances to all centroids are its parent's plus the contribution of one dimension, so
subvectors with a common prefix share that computation and duplicates add no cost.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    expr,
    posexplode,
    raise_error,
    size,
    when,
)
from pyspark.sql.types import StructType

from ordermart.llm.batches import to_binary_array, from_binary_array, map_partitions
from ordermart.llm.vectors import (
    to_list_array,
    to_matrix,
    select_exact_dtype,
    compute_extent,
    quantize_embeddings,
    squared_distances,
    pad_vectors,
)
from ordermart.storage import materialize, working_folder

MAX_CODEBOOK_ENTRIES = 256
# Adjacent subtrees are traversed in batches, sized so that their distances fit in the CPU cache.
SUBTREES_PER_STEP = 128


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks. `entries[position, index]` is a centroid, quantized as floor(scale * x)."""

    entries: np.ndarray
    scale: int

    @property
    def width(self) -> int:
        return self.entries.shape[2]

    @property
    def length(self) -> int:
        return len(self.entries) * self.width


def train_codebooks(
    embeddings: DataFrame,
    parts: int = 4,
    entries: int = MAX_CODEBOOK_ENTRIES,
    rounds: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Train a codebook for each of `parts` subvector positions on all rows (`vec_id`, `embedding`), using k-means.

    Centroids are initialized from the vectors with the `entries` smallest ids. Each round of Lloyd's algorithm assigns
    every subvector to its nearest centroid, breaking ties by lowest index, and updates the centroid of each non-empty
    cluster to the floor of the cluster mean.

    Vectors that are null or contain a null or non-finite component are skipped. Shorter vectors, including empty ones,
    are zero-padded to a common length that is a multiple of `parts`. Duplicate rows are all counted. Rows with the same
    id are ordered by their components, and null ids sort last. With fewer rows than `entries`, each codebook has one
    centroid per row, so empty input produces none. Other columns are ignored. Raises OverflowError if components are
    too large for 64-bit distances.
    """
    if not 0 < entries <= MAX_CODEBOOK_ENTRIES:
        raise ValueError(
            f"one byte tells 1 to {MAX_CODEBOOK_ENTRIES} entries apart, not {entries}"
        )
    vectors_df = quantize_embeddings(embeddings, scale)
    stats = compute_extent(vectors_df)
    width = -(-stats.length // parts)
    select_exact_dtype(parts * width, stats.largest)
    vectors_df = pad_vectors(vectors_df, parts * width)
    seeds = (
        vectors_df.orderBy(asc_nulls_last("vec_id"), "components")
        .limit(entries)
        .collect()
    )
    initial_centroids = np.array([seed.components for seed in seeds], np.int64).reshape(
        -1, parts, width
    )
    codebooks = Codebooks(initial_centroids.swapaxes(0, 1), scale)
    with working_folder(embeddings.sparkSession) as work_dir:
        subvectors_df = materialize(
            _distinct_subvectors(vectors_df, parts, width), work_dir
        )
        for _ in range(rounds):
            codebooks = _update_centroids(codebooks, subvectors_df)
    return codebooks


def encode_vectors(
    embeddings: DataFrame, codebooks: Codebooks, carry: Sequence[str] = ()
) -> DataFrame:
    """Return `vec_id`, `code` (one byte per subvector), the squared `error` and the `carry` columns for each row.

    Each task traverses a trie of its own subvectors, so no shuffle is needed. As in `train_codebooks`, invalid vectors
    are dropped and shorter ones are zero-padded. A vector longer than the codebooks raises an error. Duplicate rows and
    rows with a null id are all encoded, and empty input produces no rows.
    """
    vectors_df = quantize_embeddings(embeddings, codebooks.scale, carry)
    size_check = when(
        size("components") > codebooks.length,
        raise_error("a vector is longer than the codebooks"),
    )
    passthrough_fields = [vectors_df.schema[name] for name in carry]
    schema = StructType(
        [
            *StructType.fromDDL("vec_id long, code binary, error long"),
            *passthrough_fields,
        ]
    )
    padded_df = pad_vectors(
        vectors_df.withColumn("components", size_check.otherwise(col("components"))),
        codebooks.length,
    )
    return map_partitions(padded_df, partial(_encode_batches, codebooks), schema)


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return `vec_id` and the `embedding` reconstructed from each `code`. Rows with a null code are dropped."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        positions = np.arange(len(codebooks.entries))
        for batch in batches:
            centroid_indices = from_binary_array(batch["code"], np.uint8)[0].reshape(
                -1, len(positions)
            )
            components = codebooks.entries[positions, centroid_indices].reshape(
                -1, codebooks.length
            )
            yield [batch["vec_id"], to_list_array(components / codebooks.scale)]

    valid_df = codes.select("vec_id", "code").dropna(subset="code")
    return map_partitions(
        valid_df, decode_partition, "vec_id long, embedding array<double>"
    )


def walk_trie(
    parts: np.ndarray, codebook: np.ndarray, subtrees_per_step: int = SUBTREES_PER_STEP
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Traverse the trie of sorted, distinct subvectors (`parts`) depth-first, computing each node's distances once.

    Yields batches of leaves as tuples of their row indices, the depth of the deepest node they share with another
    subvector, and the squared distances from that node's prefix to the corresponding prefix of every centroid.
    """
    lcp_lengths = np.zeros(len(parts) + 1, np.int64)
    lcp_lengths[1:-1] = (parts[1:] != parts[:-1]).argmax(axis=1)
    branch_depths = np.maximum(lcp_lengths[:-1], lcp_lengths[1:])
    root_distances = np.zeros((1, len(codebook)), codebook.dtype)
    # Each stack item is (depth, leaves under a batch of nodes at that depth, node index per leaf, distances per node).
    stack = [(0, np.arange(len(parts)), np.zeros(len(parts), np.int64), root_distances)]
    while stack:
        depth, leaves, nodes, distances = stack.pop()
        is_child_start = lcp_lengths[leaves] <= depth
        if len(
            split_points := np.flatnonzero(is_child_start)[
                subtrees_per_step::subtrees_per_step
            ]
        ):
            chunks = zip(np.split(leaves, split_points), np.split(nodes, split_points))
            stack.extend(reversed([(depth, *chunk, distances) for chunk in chunks]))
            continue
        is_singleton = branch_depths[leaves] == depth
        if is_singleton.any():
            yield leaves[is_singleton], depth, distances[nodes[is_singleton]]
        if not is_singleton.all():
            children = is_child_start & ~is_singleton
            child_dists = (
                distances[nodes[children]]
                + (parts[leaves[children], depth, None] - codebook[:, depth]) ** 2
            )
            stack.append(
                (
                    depth + 1,
                    leaves[~is_singleton],
                    np.cumsum(children)[~is_singleton] - 1,
                    child_dists,
                )
            )


def find_nearest_entries(
    parts: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the nearest centroid and the squared distance to it for each subvector in `parts`.

    `parts` must be sorted and distinct. Ties are broken by lowest index.
    """
    dtype = select_exact_dtype(
        parts.shape[1],
        int(max(np.abs(parts).max(initial=0), np.abs(codebook).max(initial=0))),
    )
    parts = parts.astype(dtype)
    codebook = codebook.astype(dtype)
    nearest, errors = np.empty((2, len(parts)), np.int64)
    for leaves, depth, distances in walk_trie(parts, codebook):
        distances += squared_distances(parts[leaves, depth:], codebook[:, depth:])
        nearest[leaves], errors[leaves] = distances.argmin(axis=1), distances.min(
            axis=1
        )
    return nearest, errors


def _distinct_subvectors(vectors_df: DataFrame, parts: int, width: int) -> DataFrame:
    """Count `copies` per `position` and `part`, range-partitioned and sorted so each task has a contiguous trie range."""
    subvectors = array(
        *(
            F.slice("components", position * width + 1, width)
            for position in range(parts)
        )
    )
    grouped = vectors_df.select(
        posexplode(subvectors).alias("position", "part")
    ).groupBy("position", "part")
    counts_df = grouped.agg(F.count("*").alias("copies"))
    return counts_df.repartitionByRange("position", "part").sortWithinPartitions(
        "position", "part"
    )


def _update_centroids(codebooks: Codebooks, subvectors_df: DataFrame) -> Codebooks:
    """Run one k-means iteration. Tasks emit partial sums per centroid, and the driver collects only the totals."""
    schema = "position int, entry int, copies long, sums array<long>"
    grouped = map_partitions(
        subvectors_df, partial(_weighted_sums, codebooks), schema
    ).groupBy("position", "entry")
    sum_exprs = ", ".join(
        f"sum(sums[{dimension}])" for dimension in range(codebooks.width)
    )
    centroids = codebooks.entries.copy()
    for position, index, count, totals in grouped.agg(
        F.sum("copies"), expr(f"array({sum_exprs})")
    ).collect():
        centroids[position, index] = np.array(totals) // count
    return replace(codebooks, entries=centroids)


def _weighted_sums(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    sums = np.zeros(codebooks.entries.shape, np.int64)
    counts = np.zeros(codebooks.entries.shape[:2], np.int64)
    for batch in batches:
        positions = batch["position"].to_numpy()
        weights = batch["copies"].to_numpy()
        subvectors = to_matrix(batch["part"], codebooks.width)
        for position in np.unique(positions):
            mask = positions == position
            nearest, _ = find_nearest_entries(
                subvectors[mask], codebooks.entries[position]
            )
            np.add.at(sums[position], nearest, subvectors[mask] * weights[mask, None])
            np.add.at(counts[position], nearest, weights[mask])
    non_empty = np.nonzero(counts)
    yield [*non_empty, counts[non_empty], to_list_array(sums[non_empty])]


def _encode_batches(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    num_positions = len(codebooks.entries)
    for batch in batches:
        subvectors = to_matrix(batch["components"], codebooks.length).reshape(
            -1, num_positions, codebooks.width
        )
        codes = np.empty((len(subvectors), num_positions), np.uint8)
        errors = np.zeros(len(subvectors), np.int64)
        for position, codebook in enumerate(codebooks.entries):
            unique_subvectors, inverse = np.unique(
                subvectors[:, position], axis=0, return_inverse=True
            )
            nearest, distances = find_nearest_entries(unique_subvectors, codebook)
            codes[:, position] = nearest[inverse]
            errors += distances[inverse]
        packed_codes = to_binary_array(
            codes.ravel(), np.arange(len(codes) + 1) * num_positions
        )
        yield [batch["vec_id"], packed_codes, errors, *batch.columns[2:]]
