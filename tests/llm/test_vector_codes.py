from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from ordermart.llm.queries import vector_codes
from ordermart.llm.vector_codes import (
    decode_vectors,
    encode_vectors,
    find_nearest_entries,
    train_codebooks,
    walk_trie,
)
from ordermart.session import create_local_df
from tests.llm.support import (
    INVALID_VECTORS,
    make_embeddings_df,
    load_sample_rows,
    quantize_vectors,
)
from tests.support import sort_rows, collect_sorted_rows


def reference_vector_codes(
    rows: list[tuple], dim: int, entries: int = 256
) -> tuple[np.ndarray, list[tuple]]:
    """Return codebooks and encoded rows from brute-force Lloyd's k-means, comparing each subvector to every entry."""
    ids, vectors = zip(
        *sort_rows(
            (vec_id, tuple(vector))
            for vec_id, vector in quantize_vectors(rows, 1024, dim)
        )
    )
    subvectors = np.array(vectors).reshape(len(ids), 4, -1).swapaxes(0, 1)
    codebooks = subvectors[:, :entries].copy()

    def compute_distances() -> np.ndarray:
        return ((subvectors[:, :, None] - codebooks[:, None]) ** 2).sum(axis=3)

    for _ in range(4):
        for subspace, nearest in enumerate(compute_distances().argmin(axis=2)):
            for entry in set(nearest):
                codebooks[subspace, entry] = (
                    subvectors[subspace, nearest == entry].sum(axis=0)
                    // (nearest == entry).sum()
                )
    codes = [bytes(code) for code in compute_distances().argmin(axis=2).T.tolist()]
    return codebooks, sort_rows(
        zip(ids, codes, compute_distances().min(axis=2).sum(axis=0).tolist())
    )


@pytest.mark.parametrize("largest", [2, 600, 10**8])
def test_trie_finds_nearest_entry_and_breaks_ties_by_lowest_index(largest):
    rng = np.random.default_rng(largest)
    subvectors = np.unique(
        rng.choice([-largest, -1, 0, largest - 1], (3000, 7)), axis=0
    )
    codebook = np.tile(subvectors[rng.integers(len(subvectors), size=20)], (2, 1))
    expected = ((subvectors[:, None] - codebook) ** 2).sum(axis=2)
    nearest, errors = find_nearest_entries(subvectors, codebook)
    assert (nearest == expected.argmin(axis=1)).all() and (
        errors == expected.min(axis=1)
    ).all()


@pytest.mark.parametrize("subtrees_per_step", [1, 3, 128])
def test_trie_leaves_reuse_distances_of_longest_shared_prefix(subtrees_per_step):
    rng = np.random.default_rng(1)
    subvectors = np.unique(rng.integers(3, size=(200, 6)), axis=0)
    codebook = rng.integers(9, size=(5, 6))
    visited = []
    for leaves, depth, distances in walk_trie(subvectors, codebook, subtrees_per_step):
        assert (
            distances
            == ((subvectors[leaves, None, :depth] - codebook[:, :depth]) ** 2).sum(
                axis=2
            )
        ).all()
        for leaf in leaves:
            others = np.delete(subvectors, leaf, axis=0)
            assert depth == (others != subvectors[leaf]).argmax(axis=1).max()
        visited.extend(leaves)
    assert (visited if subtrees_per_step == 1 else sorted(visited)) == list(
        range(len(subvectors))
    )


def test_edge_cases_and_skewed_vectors_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(2)
    rows = [(vec_id, (rng.integers(-3, 3, 10) / 7).tolist()) for vec_id in range(400)]
    rows += [(vec_id, rows[5][1]) for vec_id in range(400, 600)]
    rows += [
        *INVALID_VECTORS,
        rows[1],
        (2, [-9.0] * 10),
        (None, [0.3] * 10),
        (3, []),
        (700, [-1e-9, 900.0]),
    ]
    embeddings_df = make_embeddings_df(spark, rows)
    codebooks = train_codebooks(embeddings_df, entries=16)
    expected_codebooks, expected_rows = reference_vector_codes(rows, 12, entries=16)
    assert (codebooks.entries == expected_codebooks).all()
    assert (
        collect_sorted_rows(encode_vectors(embeddings_df, codebooks)) == expected_rows
    )


def test_reconstruction_error_equals_reported_error(spark):
    rows = load_sample_rows("embeddings", "vec_id", "embedding")
    embeddings_df = make_embeddings_df(spark, rows)
    codebooks = train_codebooks(embeddings_df, parts=8, entries=32, rounds=1)
    codes_df = encode_vectors(embeddings_df, codebooks)
    decoded = (
        np.array(
            [
                row.embedding
                for row in sorted(decode_vectors(codes_df, codebooks).collect())
            ]
        )
        * 1024
    )
    original = np.array(
        [vector for _, vector in sorted(quantize_vectors(rows, 1024, 64))]
    )
    assert ((decoded - original) ** 2).sum(axis=1).tolist() == [
        error for *_, error in collect_sorted_rows(codes_df)
    ]
    with pytest.raises(Exception, match="longer than the codebooks"):
        encode_vectors(
            make_embeddings_df(spark, [(1, [0.0] * 65)]), codebooks
        ).collect()


def test_report_sums_errors_by_label_including_null_group(spark, tmp_path):
    rows = load_sample_rows("embeddings", "vec_id", "embedding")
    labels = {vec_id: vec_id % 3 or None for vec_id, _ in rows}
    labelled_rows = [(vec_id, vector, labels[vec_id]) for vec_id, vector in rows]
    embeddings_df = create_local_df(
        spark, labelled_rows, "vec_id long, embedding array<float>, label int"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    codebooks, encoded_rows = reference_vector_codes(rows, 64)
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    error_by_label = Counter()
    for vec_id, _, error in encoded_rows:
        error_by_label[labels[vec_id]] += error
    assert collect_sorted_rows(vector_codes(spark, str(tmp_path))) == [
        (vec_id, code.hex(), error, error_by_label[labels[vec_id]], digest)
        for vec_id, code, error in encoded_rows
    ]


def test_handles_small_and_empty_inputs_and_raises_on_overflow(spark):
    small_df = make_embeddings_df(spark, [(1, [0.5] * 4), (2, [0.25] * 4)])
    assert collect_sorted_rows(
        encode_vectors(small_df, train_codebooks(small_df, rounds=1))
    ) == [(1, bytes(4), 0), (2, b"\1" * 4, 0)]
    for rows in ([], INVALID_VECTORS):
        embeddings_df = make_embeddings_df(spark, rows)
        assert (
            encode_vectors(
                embeddings_df, train_codebooks(embeddings_df, rounds=1)
            ).count()
            == 0
        )
    with pytest.raises(OverflowError):
        train_codebooks(make_embeddings_df(spark, [(1, [1e12] * 4)]))
