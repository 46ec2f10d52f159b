import math

import numpy as np
import pytest

from ordermart.llm import neighbours
from ordermart.llm.neighbours import (
    NNDescentConfig,
    RecallError,
    find_embedding_duplicates,
)
from ordermart.session import create_local_df
from tests.llm.support import find_connected_components
from tests.support import sort_rows, collect_sorted_rows

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_embeddings_df(spark, rows):
    return create_local_df(
        spark, rows, "vec_id long, embedding array<float>"
    ).selectExpr("*", "0 AS node", "0 AS vector")


def brute_force_components(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def make_clustered_vectors() -> np.ndarray:
    """Build unrelated vectors, pairs near the threshold, loose and tight clusters, exact duplicates, and a chain."""
    rng = np.random.default_rng(10)
    base = rng.normal(size=(1500, 32))
    perturbed = base[:300] + rng.normal(size=(300, 32)) * 0.32
    clusters = [
        base[-i] + rng.normal(size=(size, 32)) * noise
        for i, (size, noise) in enumerate(
            [(400, 0.05), (150, 0.2), (12, 0.1), (30, 0)], 1
        )
    ]
    chain = np.outer(np.cos(np.arange(12) * 0.25), np.eye(32)[0]) + np.outer(
        np.sin(np.arange(12) * 0.25), np.eye(32)[1]
    )
    return rng.permutation(
        np.concatenate([base, perturbed * 3, *clusters, chain])
    ).astype(np.float32)


def test_clustered_vectors_match_brute_force(spark):
    vectors = make_clustered_vectors()
    config = NNDescentConfig(tile_size=128, audited=len(vectors), least_recall=1.0)
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, enumerate(vectors.tolist())), config
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == brute_force_components(vectors)


def make_bridged_clusters() -> np.ndarray:
    """Build three pairs of large clusters, each joined by one edge, plus outliers adjacent to one cluster member."""
    rng, vectors = np.random.default_rng(3), []
    for x_axis, y_axis, z_axis in np.eye(32)[:9].reshape(3, 3, 32):
        left_centre, left_bridge, right_bridge, right_centre = (
            math.cos(angle) * x_axis + math.sin(angle) * y_axis
            for angle in (0, 0.12, 0.43, 0.55)
        )
        border_point, outlier = (
            math.cos(angle) * x_axis + math.sin(angle) * z_axis
            for angle in (0.12, 0.43)
        )
        vectors += [
            centre + rng.normal(size=(300, 32)) * 0.005
            for centre in (left_centre, right_centre)
        ]
        vectors.append(
            [left_bridge, right_bridge, right_bridge, border_point, outlier, outlier]
        )
    return rng.permutation(np.concatenate(vectors)).astype(np.float32)


def test_preserves_bridge_edges_from_large_clusters(spark):
    vectors = make_bridged_clusters()
    expected = brute_force_components(vectors)
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        NNDescentConfig(tile_size=128),
    )
    assert (
        sum(row[3] for row in collect_sorted_rows(result_df, *COLUMNS))
        == sum(row[3] for row in expected)
        == 3
    )
    assert collect_sorted_rows(result_df, *COLUMNS, "recall") == [
        (*row, 1.0) for row in expected
    ]


@pytest.mark.parametrize(
    ("copies", "pairs", "audited"),
    [(1900, 20, 2048), (0, 300, 0)],
    ids=["crowd", "unseen"],
)
def test_search_continues_until_isolated_pairs_are_found(spark, copies, pairs, audited):
    rng = np.random.default_rng(4)
    planes = np.linalg.qr(rng.normal(size=(pairs, 32, 2)))[0]
    cluster = rng.normal(size=32) + rng.normal(size=(copies, 32)) * 0.001
    vectors = np.concatenate(
        [planes[:, :, 0], planes @ [math.cos(0.31), math.sin(0.31)], cluster]
    )
    config = NNDescentConfig(seedings=2, cell_size=48, neighbours=1, audited=audited)
    actual = collect_sorted_rows(
        find_embedding_duplicates(
            make_embeddings_df(spark, enumerate(vectors.tolist())), config
        ),
        *COLUMNS
    )
    assert sum(row[1] for row in actual[: 2 * pairs]) >= 0.98 * 2 * pairs


def test_nn_descent_finds_edges_missed_by_seeding(spark, monkeypatch):
    vectors = np.random.default_rng(5).normal(size=(1500, 6)).astype(np.float32)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    expected = brute_force_components(vectors)
    config = NNDescentConfig(seedings=3, cell_size=8, neighbours=10, max_passes=1)
    actual = collect_sorted_rows(
        find_embedding_duplicates(embeddings_df, config), *COLUMNS
    )
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row[1] for row in actual) >= 0.99 * sum(row[1] for row in expected) > 1000
    )

    monkeypatch.setattr(
        neighbours, "_refine", lambda points, graph, config: graph.limit(0)
    )
    with pytest.raises(RecallError, match=r"only 0\.[0-8]"):
        find_embedding_duplicates(embeddings_df, config)


def test_probes_measure_recall_without_edges_and_do_not_affect_output(spark):
    vectors = np.random.default_rng(6).normal(size=(800, 32)).astype(np.float32)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    assert collect_sorted_rows(
        find_embedding_duplicates(embeddings_df, NNDescentConfig(audited=100)), *COLUMNS
    ) == brute_force_components(vectors)
    with pytest.raises(RecallError, match="audited recall"):
        find_embedding_duplicates(
            embeddings_df,
            NNDescentConfig(
                audited=100, seedings=1, cell_size=8, neighbours=2, max_passes=1
            ),
        )


def test_low_recall_raises_instead_of_returning_incomplete_graph(spark):
    config = NNDescentConfig(seedings=1, cell_size=8, neighbours=2, max_passes=1)
    with pytest.raises(RecallError, match="audited recall"):
        find_embedding_duplicates(
            make_embeddings_df(spark, enumerate(make_clustered_vectors().tolist())),
            config,
        )


def test_adjacent_components_come_only_from_regions_and_neighbour_list(spark):
    members_df = spark.range(1000).selectExpr("id AS node", "id % 50 AS component")
    non_members_df = create_local_df(
        spark, [(-1, 7), (-2, 50)], "node long, region long"
    )
    graph_df = create_local_df(spark, [(-2, 9), (-2, -1)], "node long, other long")
    adjacent_df = neighbours._find_adjacent_components(
        members_df, graph_df, non_members_df.union(members_df)
    )
    assert collect_sorted_rows(adjacent_df) == sort_rows(
        [(-1, 7), (-2, 9), *collect_sorted_rows(members_df)]
    )


def test_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 0.0],
    ]
    similar_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [3e38, 3e38]),
        (22, [1e-40, 1e-40]),
        (None, [1.0, 1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))] + [
        (n, 2, 20, n == 20) for n in (20, 21, 22)
    ]
    assert collect_sorted_rows(
        find_embedding_duplicates(
            make_embeddings_df(spark, [*enumerate(invalid_vectors), *similar_rows])
        ),
        *COLUMNS
    ) == sort_rows(expected)


def test_empty_input(spark):
    assert find_embedding_duplicates(make_embeddings_df(spark, [])).count() == 0
