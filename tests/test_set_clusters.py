"""Test that sparse k-means converges to a fixed point of dense k-means and recovers known clusters."""

import random

import numpy as np

from ordermart.operators.set_clusters import cluster_sets
from ordermart.session import create_local_df

SCHEMA = "words array<string>, uses long"


def test_assigns_sets_to_nearest_dense_centroid_and_recovers_known_clusters(spark):
    rng, sets = random.Random(1), set()
    for group in rng.choices("abcd", k=900):
        rare_words = [f"{group}{number}" for number in rng.sample(range(40), 2)]
        sets.add((group, *sorted(rare_words), *["shared"] * (rng.random() < 1 / 3)))
    df = create_local_df(
        spark, [(words, rng.randint(1, 9)) for words in sorted(sets)], SCHEMA
    )
    assignments = cluster_sets(df, "words", "uses", k=4, candidates=60).collect()
    assert sorted(tuple(row.words) for row in assignments) == sorted(sets)

    vocabulary = sorted(set().union(*sets))
    unit_vectors = np.array(
        [[word in row.words for word in vocabulary] for row in assignments], float
    )
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    clusters, weights = (
        np.array([row[name] for row in assignments]) for name in ("cluster", "uses")
    )
    centroids = np.array(
        [(weights * (clusters == cluster_id)) @ unit_vectors for cluster_id in range(4)]
    )
    assert (
        np.argmax(
            unit_vectors @ centroids.T / np.linalg.norm(centroids, axis=1), axis=1
        )
        == clusters
    ).all()
    assert (
        len({(row.words[0], row.cluster) for row in assignments})
        == len(set(clusters))
        == 4
    )


def test_centroids_expand_via_shared_items_and_unmatched_sets_get_separate_cluster(
    spark,
):
    rows = [
        (["a"], 50),
        (["a", "b"], 3),
        (["b", "c"], 2),
        (["x"], 4),
        ([], 70),
        (None, 80),
    ]
    assignments = cluster_sets(
        create_local_df(spark, rows, SCHEMA), "words", "uses", k=1
    ).collect()
    assert {row.uses: row.cluster for row in assignments} == {
        50: 0,
        3: 0,
        2: 0,
        4: 1,
        70: 1,
        80: 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert cluster_sets(
        create_local_df(spark, [], SCHEMA), "words", "uses", k=3
    ).isEmpty()
