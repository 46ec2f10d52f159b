import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ordermart.llm import jaccard
from ordermart.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from ordermart.llm.queries import similar_documents
from ordermart.llm.shingles import max_missing_shingles, compute_signatures
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_random_words,
    load_sample_rows,
    find_connected_components,
    tokenize_words,
)
from tests.support import get_data_folder, sort_rows, collect_sorted_rows


def brute_force_jaccard_clusters(
    rows: list[tuple], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    texts = {
        doc_id: text or ""
        for doc_id, text in sorted(rows, key=lambda row: row[1] or "")
        if doc_id is not None
    }
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = tokenize_words(text, r"[^\x20\x09-\x0D]+")
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    roots = find_connected_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, pair))
        ),
    )
    return sort_rows(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    )


def make_borderline_corpus() -> list[tuple]:
    """Build clusters near the threshold, a sliding-window chain, and short texts dominated by a shared passage."""
    rng, texts = random.Random(1), []
    for length, num_copies, max_edits in (
        (30, 40, 1),
        (120, 90, 4),
        (400, 40, 12),
        (6, 10, 1),
    ):
        original = generate_random_words(rng, length)
        for _ in range(num_copies):
            edited = original[: length - rng.randrange(length // 8 + 1)]
            for _ in range(rng.randint(0, max_edits)):
                edited[rng.randrange(len(edited))] = f"edit{rng.randrange(3)}"
            texts.append(edited)
    chain_words = generate_random_words(rng, 500)
    shared_passage = generate_random_words(rng, 60)
    texts += [chain_words[start : start + 100] for start in range(0, 400, 7)]
    texts += [
        shared_passage + generate_random_words(rng, rng.randint(1, 14))
        for _ in range(80)
    ]
    rng.shuffle(texts)
    return [(doc_id - 20, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_sample_documents_match_brute_force(spark):
    expected = brute_force_jaccard_clusters(
        load_sample_rows("documents", "doc_id", "text", scale="sf0.01"), 4, 85
    )
    assert (
        collect_sorted_rows(similar_documents(spark, get_data_folder("sf0.01")))
        == expected
    )
    assert sum(doc_id != root for doc_id, _, root in expected) > 50


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_borderline_and_edge_case_rows_match_brute_force_across_blocks_and_tiles(
    spark, as_if_large, size, percent
):
    short_rows = [
        (9100, "Two Words"),
        (9101, "two\twords"),
        (9102, "words two"),
        (9103, "É"),
        (9104, "é"),
        (9100, "A lesser"),
    ]
    rows = make_borderline_corpus() + EDGE_CASE_ROWS + short_rows
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows),
        size,
        percent / 100,
        block_bytes=200_000,
        tile_shingles=20_000,
    )
    assert collect_sorted_rows(clusters_df) == brute_force_jaccard_clusters(
        rows, size, percent
    )


def test_large_cluster_resolves_without_tiling_when_initial_leader_is_outlier(
    spark, monkeypatch
):
    words = generate_random_words(random.Random(13), 100)
    captured_groups = []
    rows = [(doc_id, " ".join([*words, f"own{doc_id}"])) for doc_id in range(200)] + [
        (999, " ".join(words[:80]))
    ]
    original_crossing_links = jaccard._crossing_links

    def spy(sets, groups, *args):
        captured_groups.extend(collect_sorted_rows(groups.select("group").distinct()))
        return original_crossing_links(sets, groups, *args)

    monkeypatch.setattr(jaccard, "_crossing_links", spy)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), 4, 0.85, tile_shingles=20_000
    )
    assert (
        collect_sorted_rows(clusters_df) == brute_force_jaccard_clusters(rows, 4, 85)
        and len(captured_groups) == 2
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(103)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:88])), (3, " ".join(words[16:]))]
    assert collect_sorted_rows(
        cluster_near_duplicates(make_documents_df(spark, rows), 4, 0.85)
    ) == [(1, 100, 1), (2, 85, 1), (3, 84, 3)]


@pytest.mark.parametrize(
    "threshold", [Fraction(17, 20), Fraction(4, 5), Fraction(1, 2), Fraction(1)]
)
def test_similar_sets_always_share_a_signature(threshold):
    rng = np.random.default_rng(2)
    for _ in range(600):
        union_size = int(rng.choice([1, 2, 3, 5, 9, 17, 40, 70, 150, 600]))
        shingles = rng.integers(0, 2**63, union_size).astype(np.uint64)
        levels = rng.choice(rng.choice([2, 3, 7, 12], 2), union_size).astype(np.uint8)
        # The sets differ in their rarest shingles, which is the worst case for prefix filtering.
        order = np.lexsort((shingles, levels))
        num_differing = max_missing_shingles(union_size, threshold)
        split = rng.integers(0, num_differing + 1)
        left_indices, right_indices = np.delete(order, range(split)), np.delete(
            order, range(split, num_differing)
        )
        left_signatures, right_signatures = (
            compute_signatures(
                shingles[indices], levels[indices], len(indices), threshold
            )
            for indices in (left_indices, right_indices)
        )
        assert np.intersect1d(left_signatures, right_signatures).size


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = [
        (3, "a b c d e f"),
        (2, "A b c d e f"),
        (2, "A b c d e f"),
        (4, None),
        (5, None),
        (None, "a b c d e f"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (2, "A b c d e f"),
        (4, None),
        (5, None),
        (None, "a b c d e f"),
    ]


def test_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).count() == 0
