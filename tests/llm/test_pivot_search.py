from operator import mul

import numpy as np
import pytest

from ordermart.llm.pivot_search import (
    CandidateBlock,
    CellStats,
    build_pivot_table,
    select_farthest_first_pivots,
    pivot_distances,
    find_matches_per_tile,
    top_inner_products,
)
from ordermart.llm.queries import best_matches
from ordermart.llm.vectors import select_exact_dtype
from tests.llm.support import (
    INVALID_VECTORS,
    make_embeddings_df,
    load_sample_rows,
    quantize_vectors,
)
from tests.support import get_data_folder, collect_sorted_rows


def reference_search(
    rows: list[tuple], queries: list[tuple], k: int = 5
) -> list[tuple]:
    def index_by_id(input_rows: list[tuple]) -> dict:
        return dict(
            sorted(
                (
                    row
                    for row in quantize_vectors(input_rows, 256, 0)
                    if row[0] is not None
                ),
                reverse=True,
            )
        )

    results, candidates = [], index_by_id(rows)
    for query_id, query in sorted(index_by_id(queries).items()):
        scored = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates.items()
        )
        top_k = [(vec_id, -score) for score, vec_id in scored if vec_id != query_id][:k]
        results += [(query_id, rank, *match) for rank, match in enumerate(top_k, 1)]
    return results


def build_in_memory_candidates(
    vectors: np.ndarray,
) -> tuple[CandidateBlock, np.ndarray]:
    vectors = vectors.astype(
        select_exact_dtype(vectors.shape[1], int(np.abs(vectors).max()))
    )
    distances = pivot_distances(vectors, select_farthest_first_pivots(vectors, 32))
    return CandidateBlock(np.arange(len(vectors)), vectors, distances), distances


@pytest.mark.parametrize("largest", [3, 5000, 10**8])
@pytest.mark.parametrize("length", [1, 2, 40])
def test_candidate_upper_bounds_hold_even_when_tight(length, largest):
    vectors = np.random.default_rng(length).integers(-largest, largest, (300, length))
    candidates, distances = build_in_memory_candidates(vectors)
    for row in range(len(vectors)):
        bounds = candidates.upper_bounds(candidates.vectors[row], distances[row])
        assert all(
            bound >= score
            for bound, score in zip(bounds.tolist(), (vectors @ vectors[row]).tolist())
        )


@pytest.mark.parametrize("largest", [3, 5000, 10**8])
@pytest.mark.parametrize("length", [1, 2, 40])
def test_cell_upper_bounds_hold_for_all_members(length, largest):
    vectors = np.random.default_rng(length).integers(-largest, largest, (60, length))
    candidates, distances = build_in_memory_candidates(vectors)
    members = [
        np.flatnonzero(distances.argmin(axis=1) == cell)
        for cell in np.unique(distances.argmin(axis=1))
    ]
    mins, maxs = (
        np.array([agg(distances[indices], axis=0) for indices in members], float)
        for agg in (np.min, np.max)
    )
    bounds = CellStats(np.array(list(map(len, members))), mins, maxs).upper_bounds(
        candidates.vectors, distances
    )
    max_scores = np.column_stack(
        [(vectors @ vectors[indices].T).max(axis=1) for indices in members]
    )
    assert all(
        bound >= score
        for bound, score in zip(bounds.ravel().tolist(), max_scores.ravel().tolist())
    )


def test_search_on_clustered_data_prunes_most_blocks_and_stays_exact(spark):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(20, 24))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    rows = list(
        enumerate(
            (
                centroids[rng.integers(20, size=3000)] + rng.normal(0, 0.01, (3000, 24))
            ).tolist()
        )
    )
    queries = [
        *rows[::60],
        (5000, (centroids[0] + centroids[1]).tolist()),
        (5001, (-centroids[2]).tolist()),
    ]
    table = build_pivot_table(make_embeddings_df(spark, rows))
    queries_df = make_embeddings_df(spark, queries)
    assert collect_sorted_rows(
        top_inner_products(table, queries_df, 5, 60, 2)
    ) == reference_search(rows, queries)
    assert (
        find_matches_per_tile(table, queries_df, 5, 60, 100).count()
        < len(queries) * (len(rows) // 60) / 5
    )


def test_most_clustered_candidates_are_pruned_before_scoring():
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(25, 64))
    centroids *= 256 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = np.floor(
        centroids[rng.integers(25, size=5000)] + rng.normal(0, 3, (5000, 64))
    ).astype(np.int64)
    candidates, distances = build_in_memory_candidates(vectors)
    for row in range(0, 5000, 100):
        result = candidates.search(row, candidates.vectors[row], distances[row], 5)
        expected = [
            other
            for other in np.argsort(-(vectors @ vectors[row]), kind="stable")
            if other != row
        ]
        assert result.ids.tolist() == expected[:5] and result.scored < 500


@pytest.mark.parametrize(
    "tile", [{}, {"candidates_per_tile": 40, "queries_per_tile": 15}]
)
def test_ties_duplicates_and_edge_cases_match_brute_force(spark, as_if_large, tile):
    rng = np.random.default_rng(4)
    rows = [
        (vec_id, (rng.integers(-2, 3, 6) * rng.choice([0.01, 1, 50])).tolist())
        for vec_id in range(400)
    ]
    rows += [(vec_id, [100.0] * 6) for vec_id in range(400, 600)]
    edge_cases = [*INVALID_VECTORS, rows[1], (2, [-900.0] * 6), (None, [999.0] * 6)]
    edge_cases += [(700, []), (701, [0.0] * 6), (702, [7.0])]
    queries = [*rows[::12], *edge_cases, (800, [1.0] * 9)]
    table = build_pivot_table(make_embeddings_df(spark, rows + edge_cases), sample=100)
    assert collect_sorted_rows(
        top_inner_products(table, make_embeddings_df(spark, queries), **tile)
    ) == reference_search(rows + edge_cases, queries)


def test_sample_table_matches_brute_force(spark):
    rows = load_sample_rows("embeddings", "vec_id", "embedding", scale="sf0.1")
    matches_df = best_matches(spark, get_data_folder("sf0.1"))
    assert matches_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_rows(matches_df) == reference_search(
        rows, [row for row in rows if row[0] % 50 == 0]
    )


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    two_rows_df = make_embeddings_df(spark, [(1, [1.0]), (2, [-1.0])])
    empty_df = make_embeddings_df(spark, [])
    table = build_pivot_table(two_rows_df)
    assert collect_sorted_rows(top_inner_products(table, two_rows_df)) == [
        (1, 1, 2, -65536),
        (2, 1, 1, -65536),
    ]
    assert top_inner_products(table, empty_df).count() == 0
    assert top_inner_products(build_pivot_table(empty_df), two_rows_df).count() == 0
