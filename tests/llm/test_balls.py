import numpy as np

from ordermart.llm import balls
from ordermart.session import create_local_df
from tests.support import collect_sorted_rows


def test_count_links_is_exact_and_prunes_most_pairs_in_wide_component(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(2)
    # Tight clusters along an arc, some fully and some partially linked, plus a chain of points connecting them all.
    angles = np.concatenate(
        [np.repeat([0, 0.2, 0.8, 1.117, 1.7, 1.9, 2.4, 3], 250), np.linspace(0, 3, 16)]
    )
    vectors = rng.normal(size=(len(angles), 8)) * 0.002
    vectors[:, :2] += np.column_stack([np.cos(angles), np.sin(angles)])
    weights = rng.integers(1, 4, len(angles))
    rows = [
        (node, -7, vector, int(weights[node]))
        for node, vector in enumerate(vectors.tolist())
    ]
    members_df = create_local_df(
        spark, rows, "node long, component long, vector array<double>, weight long"
    )
    members_df = balls.with_centroid_angle(
        members_df, balls.compute_centroids(members_df, "component"), "component"
    )

    comparison_counts = []
    original_compare = balls._compare

    def spy_compare(members_df, pairs_df, *args):
        comparison_counts.extend(
            row.size * row.partner_size * (1 + (row.ball != row.partner))
            for row in pairs_df.collect()
        )
        return original_compare(members_df, pairs_df, *args)

    monkeypatch.setattr(balls, "_compare", spy_compare)
    actual = collect_sorted_rows(
        balls.count_links(members_df, 0.95, 150, str(tmp_path))
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert actual == list(
        enumerate(((unit_vectors @ unit_vectors.T >= 0.95) @ weights).tolist())
    )
    assert 0 < sum(comparison_counts) < len(angles) ** 2 / 4
