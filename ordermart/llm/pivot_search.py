"""Exact top-k inner product search, pruned with precomputed vector-to-pivot distances.

By the triangle inequality, the distance between two vectors is at least the difference of their distances to any pivot.
Since 2 q.x = |q|^2 + |x|^2 - |q - x|^2, the largest such difference gives an upper bound on their inner product.
Candidates are scored in descending order of that bound, until it falls below the k-th best score.

The same bound applies to a whole cell (all rows with the same nearest pivot). Each query first searches one block of
its own cell to get a score threshold, and is then shuffled only to the cells whose upper bound reaches that threshold.

Pruning depends on the data: it skips most of the work for clustered vectors or low intrinsic dimensionality, and almost
none for uniformly distributed high-dimensional vectors. The result is exact either way.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ordermart.llm.batches import map_groups, map_partitions
from ordermart.llm.vectors import (
    VectorStats,
    to_list_array,
    to_matrix,
    select_exact_dtype,
    compute_extent,
    quantize_embeddings,
    squared_distances,
    squared_norms,
    pad_vectors,
)
from ordermart.operators.rows import top_n_per_key
from ordermart.storage import materialize, working_folder

# Bounds are relaxed by more than the rounding error of float32 distances and float64 norms.
_DISTANCE_ERROR, _NORM_ERROR = 2.0**-21, 2.0**-48
_NO_SCORE = np.iinfo(np.int64).min

_DISTANCES_SCHEMA = "vec_id long, components array<long>, distances array<float>"
_MATCHES_SCHEMA = "ids array<long>, scores array<long>"


class RegionLayout(NamedTuple):
    """The cell-to-region mapping (`of_cell`) and the number of hash partitions per region (`blocks`)."""

    of_cell: np.ndarray
    blocks: list[int]


@dataclass(frozen=True)
class CellStats:
    """Per-cell row count (`rows`) and minimum (`least`) and maximum (`most`) distance to every pivot."""

    rows: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def upper_bounds(self, queries: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and cell. Empty cells get negative infinity."""
        tolerance = _DISTANCE_ERROR * (self.most.max() + distances.max(initial=0))
        lower_bounds = np.zeros((len(queries), len(self.rows)))
        for cell_min, cell_max, distance in zip(
            self.least.T, self.most.T, distances.T[:, :, None]
        ):
            lower_bounds = np.maximum(
                lower_bounds,
                np.maximum(cell_min - distance, distance - cell_max) - tolerance,
            )
        # The first pivot is the origin.
        norms = (self.most[:, 0] + tolerance) ** 2 + squared_norms(queries).astype(
            np.float64
        )[:, None]
        return (norms * (1 + _NORM_ERROR) - lower_bounds**2) / 2

    def regions(self, rows_per_block: int) -> RegionLayout:
        """Assign each cell its own region, merging cells too small to search separately into one shared region."""
        region_keys = np.where(
            self.rows * 8 >= rows_per_block, np.arange(len(self.rows)), -1
        )
        cell_to_region = np.unique(region_keys, return_inverse=True)[1]
        return RegionLayout(
            cell_to_region,
            [
                max(-(-int(rows) // rows_per_block), 1)
                for rows in np.bincount(cell_to_region, self.rows)
            ],
        )


@dataclass(frozen=True)
class PivotTable:
    """A pivot index. Its materialized `rows` hold `vec_id`, integer `components`, pivot `distances` and `cell`."""

    rows: DataFrame
    pivots: np.ndarray
    cells: CellStats
    extent: VectorStats
    scale: int


class SearchResult(NamedTuple):
    """A query's top candidates by descending score, and the number of candidates scored."""

    ids: np.ndarray
    scores: np.ndarray
    scored: int


def build_pivot_table(
    embeddings: DataFrame, scale: int = 256, num_pivots: int = 32, sample: int = 2048
) -> PivotTable:
    """Build a pivot index over (`vec_id`, `embedding`) rows, quantizing each component x to floor(scale * x).

    Pivots are selected from at most `sample` rows. They affect search speed but never the results.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Shorter vectors, including empty ones, are zero-padded. Other columns
    are ignored. Components too large for 64-bit distances raise OverflowError.
    """
    with working_folder(embeddings.sparkSession) as work_dir:
        vectors = materialize(_quantize_and_deduplicate(embeddings, scale), work_dir)
        extent = compute_extent(vectors)
        dtype = select_exact_dtype(extent.length, extent.largest)
        vectors = pad_vectors(vectors, extent.length)
        downsampled = vectors.filter(
            pmod(xxhash64("vec_id"), lit(max(extent.rows // sample, 1))) == 0
        )
        sample_table = (
            downsampled.orderBy(F.hash("vec_id"), "vec_id").limit(sample).toArrow()
        )
        pivots = select_farthest_first_pivots(
            to_matrix(sample_table["components"], extent.length).astype(dtype),
            num_pivots,
        )
        indexed_df = materialize(_with_pivot_distances(vectors, pivots))
    return PivotTable(
        indexed_df, pivots, _compute_cell_stats(indexed_df, len(pivots)), extent, scale
    )


def top_inner_products(
    table: PivotTable,
    queries: DataFrame,
    k: int = 5,
    candidates_per_tile: int = 8192,
    queries_per_tile: int = 16384,
) -> DataFrame:
    """Return each query's `k` highest inner products as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Ties are broken by the smaller `vec_id`, and the row with the query's own id is excluded. If there are fewer than `k`
    candidates, all are returned; with no candidates or no queries the result is empty. `queries` are preprocessed as in
    `build_pivot_table`.

    Within a region, both sides are hash-partitioned into blocks by id, so duplicate vectors do not cause skew. Neither
    side is collected or broadcast. Each task searches one block of candidates for one block of queries.
    """
    matches = find_matches_per_tile(
        table, queries, k, candidates_per_tile, queries_per_tile
    )
    scored = matches.selectExpr("query_id", "inline(arrays_zip(ids, scores))").toDF(
        "query_id", "vec_id", "score"
    )
    top_k = top_n_per_key(scored, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", col("rank").cast("int"), "vec_id", "score")


def find_matches_per_tile(
    table: PivotTable,
    queries: DataFrame,
    k: int,
    candidates_per_tile: int,
    queries_per_tile: int,
) -> DataFrame:
    """Return one row per query and searched block: `query_id`, and the `ids` and `scores` that may be in its top k."""
    num_dims = table.extent.length
    cells = table.cells
    regions = table.cells.regions(candidates_per_tile)
    # Components beyond the table's dimensionality would be multiplied by zero, so they can be truncated.
    query_df = materialize(
        pad_vectors(_quantize_and_deduplicate(queries, table.scale), num_dims)
    )
    dtype = select_exact_dtype(
        num_dims, max(compute_extent(query_df).largest, table.extent.largest)
    )
    pivots = table.pivots.astype(dtype)
    query_df = _assign_blocks(
        materialize(_with_pivot_distances(query_df, pivots)), regions
    ).withColumn("to_beat", lit(_NO_SCORE))
    candidates = _assign_blocks(table.rows, regions)

    def to_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = to_matrix(rows["components"], num_dims).astype(dtype)
        return (
            rows["vec_id"].to_numpy(),
            vectors,
            to_matrix(rows["distances"], len(pivots)),
        )

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> list:
        block = CandidateBlock(*to_arrays(candidate_rows))
        min_scores = query_rows["to_beat"].to_numpy()
        results = [
            block.search(*query, k, min_score)
            for *query, min_score in zip(*to_arrays(query_rows), min_scores)
        ]
        return [
            query_rows["vec_id"],
            [result.ids for result in results],
            [result.scores for result in results],
        ]

    def search_initial_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> list:
        _, ids, scores = search_tile(query_rows, candidate_rows)
        min_scores = np.array(
            [
                top_scores[-1] if len(top_scores) == k else _NO_SCORE
                for top_scores in scores
            ],
            np.int64,
        )
        cell_masks = (
            cells.upper_bounds(*to_arrays(query_rows)[1:]) >= min_scores[:, None]
        )
        probe_regions = [np.unique(regions.of_cell[mask]) for mask in cell_masks]
        passthrough = query_rows.select(
            ["vec_id", "components", "distances", "region", "block"]
        ).columns
        return [*passthrough, ids, scores, min_scores, probe_regions]

    # The first pass spreads a region's queries over its blocks. In the second, a query probes all blocks of a region.
    queries_per_block = [
        -(-count // num_blocks)
        for count, num_blocks in zip(
            _count_per_region(query_df, regions), regions.blocks
        )
    ]
    query_tiles, candidate_tiles = _build_tiles(
        query_df, candidates, queries_per_block, regions, queries_per_tile
    )
    schema = f"{_DISTANCES_SCHEMA}, home_region int, home_block int, {_MATCHES_SCHEMA}, to_beat long, onward array<int>"
    first_pass = materialize(
        map_groups(query_tiles, search_initial_tile, schema, beside=candidate_tiles)
    )

    region_probes = first_pass.withColumn("region", explode("onward"))
    probes = region_probes.withColumn(
        "block", explode(sequence(lit(0), _lookup_by_region(regions.blocks) - 1))
    )
    probes = probes.filter("region != home_region OR block != home_block")
    probes = probes.select(
        "vec_id", "components", "distances", "to_beat", "region", "block"
    )
    probe_tiles, candidate_tiles = _build_tiles(
        probes,
        candidates,
        _count_per_region(region_probes, regions),
        regions,
        queries_per_tile,
    )
    second_pass = map_groups(
        probe_tiles,
        search_tile,
        f"query_id long, {_MATCHES_SCHEMA}",
        beside=candidate_tiles,
    )
    return second_pass.union(first_pass.select("vec_id", "ids", "scores"))


class CandidateBlock:
    """One block of the pivot table in memory."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.by_pivot = np.ascontiguousarray(distances.T)
        self.norms = squared_norms(vectors).astype(np.float64)
        self.farthest = float(distances.max(initial=0))

    def upper_bounds(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's inner product with the query."""
        differences = self.by_pivot - distances[:, None]
        max_differences = (
            np.abs(differences, out=differences).max(axis=0).astype(np.float64)
        )
        lower_bounds = np.maximum(
            max_differences
            - _DISTANCE_ERROR * (self.farthest + float(distances.max())),
            0,
        )
        return (
            (self.norms + float(query @ query)) * (1 + _NORM_ERROR) - lower_bounds**2
        ) / 2

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        min_score: int = _NO_SCORE,
    ) -> SearchResult:
        """Score candidates by descending bound, in batches of doubling size, until no other can reach the k-th score.

        `min_score` is a score that `k` candidates in other blocks are known to reach.
        """
        bounds = self.upper_bounds(query, distances)
        order = np.flatnonzero((bounds >= min_score) & (self.ids != query_id))
        order = order[np.argsort(-bounds[order])]
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        num_scored = 0
        while num_scored < len(order) and bounds[order[num_scored]] >= min_score:
            batch = order[num_scored : 2 * num_scored + 4 * k]
            num_scored += len(batch)
            products = (self.vectors.take(batch, axis=0) @ query).astype(np.int64)
            if (qualifies := products >= min_score).any():
                ids = np.append(ids, self.ids[batch[qualifies]])
                scores = np.append(scores, products[qualifies])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                min_score = scores[-1] if len(top_k) == k else min_score
        return SearchResult(ids, scores, num_scored)


def select_farthest_first_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to `max_pivots` pivots by farthest-first traversal. The first is the origin, which bounds norms."""
    pivots = [np.zeros(sample.shape[1], sample.dtype)]
    min_sq_distances = squared_norms(sample)
    while len(pivots) < max_pivots and min_sq_distances.any():
        pivots.append(sample[min_sq_distances.argmax()])
        min_sq_distances = np.minimum(
            min_sq_distances, squared_norms(sample - pivots[-1])
        )
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        squared_distances(vectors.astype(pivots.dtype), pivots), dtype=np.float64
    ).astype(np.float32)


def _quantize_and_deduplicate(embeddings: DataFrame, scale: int) -> DataFrame:
    vectors = quantize_embeddings(embeddings, scale).dropna(subset="vec_id")
    return vectors.groupBy("vec_id").agg(F.min("components").alias("components"))


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            distances = pivot_distances(
                to_matrix(batch["components"], pivots.shape[1]), pivots
            )
            yield [*batch.columns, to_list_array(distances), distances.argmin(axis=1)]

    return map_partitions(vectors, compute_distances, f"{_DISTANCES_SCHEMA}, cell int")


def _compute_cell_stats(df: DataFrame, num_pivots: int) -> CellStats:
    """Aggregate per-cell statistics. At most one row per pivot is collected, regardless of table size."""
    ranges = (
        array(*(agg_fn(col("distances")[i]) for i in range(num_pivots)))
        for agg_fn in (F.min, F.max)
    )
    cells = CellStats(
        np.zeros(num_pivots, np.int64),
        np.full((num_pivots, num_pivots), np.inf),
        np.zeros((num_pivots, num_pivots)),
    )
    for cell, *summary in df.groupBy("cell").agg(F.count("*"), *ranges).collect():
        cells.rows[cell], cells.least[cell], cells.most[cell] = summary
    return cells


def _lookup_by_region(values: Sequence[int]) -> Column:
    return lit(list(values))[col("region")]


def _assign_blocks(df: DataFrame, regions: RegionLayout) -> DataFrame:
    with_region = df.withColumn(
        "region", lit(regions.of_cell.tolist())[col("cell")]
    ).drop("cell")
    return with_region.withColumn(
        "block", pmod(xxhash64("vec_id"), _lookup_by_region(regions.blocks)).cast("int")
    )


def _count_per_region(df: DataFrame, regions: RegionLayout) -> list[int]:
    counts = dict(df.groupBy("region").count().collect())
    return [counts.get(region, 0) for region in range(len(regions.blocks))]


def _build_tiles(
    probes: DataFrame,
    candidates: DataFrame,
    queries_per_block: Sequence[int],
    regions: RegionLayout,
    queries_per_tile: int,
) -> tuple[GroupedData, GroupedData]:
    """Salt each block's queries and replicate its candidates per salt. Regions without queries are not shuffled."""
    salt_counts = [
        -(-num_queries // queries_per_tile) for num_queries in queries_per_block
    ]
    probes = probes.withColumn(
        "share", pmod(F.hash("vec_id"), _lookup_by_region(salt_counts))
    )
    probed_candidates = candidates.filter(_lookup_by_region(salt_counts) > 0)
    probed_candidates = probed_candidates.withColumn(
        "share", explode(sequence(lit(0), _lookup_by_region(salt_counts) - 1))
    )
    # Tiles are small but CPU-intensive, so set the partition count explicitly to stop AQE from coalescing them by size.
    max_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        min(max_partitions, 4 * int(np.dot(salt_counts, regions.blocks))), 1
    )
    tile_keys = ("region", "block", "share")
    return probes.repartition(num_partitions, *tile_keys).groupBy(
        *tile_keys
    ), probed_candidates.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
