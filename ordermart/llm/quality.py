"""Document quality scoring by weighted k-nearest-neighbour voting in a latent semantic (LSA) space.

A document's features are its hashed words, its word shapes, and counts of repeated words and n-grams. The TF-IDF
vectors are reduced with a truncated SVD. The labelled vectors are broadcast, each task computes cosine similarities
against all of them in blocks, and the nearest neighbours vote with a weight that increases with the similarity.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import (
    to_binary_array,
    from_binary_array,
    map_texts,
    select_texts,
)
from ordermart.llm.labelled import sample_labelled_documents
from ordermart.llm.words import CASE_SENSITIVE_WHITESPACE_TABLE, Words

NUM_WORD_BUCKETS = 256
NGRAM_SIZES = (2, 6)
_ROWS_PER_MATMUL = 256

# Byte classes for word shapes. All remaining bytes fall into one additional class.
_NAMED_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(128, 256)),
    b".,;:?'\"()-",
)
_NUM_BYTE_CLASSES = len(_NAMED_BYTE_CLASSES) + 1
_BYTE_CLASS = np.array(
    [
        [*(byte in members for members in _NAMED_BYTE_CLASSES), True].index(True)
        for byte in range(256)
    ]
)
_NUM_CLASS_TRIGRAMS = _NUM_BYTE_CLASSES**3
_NUM_TERMS = NUM_WORD_BUCKETS + _NUM_CLASS_TRIGRAMS + 2 + len(NGRAM_SIZES)


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the square root of each term's count, normalized for length by the word count."""
    words = Words.of(texts, CASE_SENSITIVE_WHITESPACE_TABLE)
    text_indices = words.owners
    last_offsets = words.starts + words.lengths - 1

    def count_terms(terms: np.ndarray, num_buckets: int) -> np.ndarray:
        return np.bincount(
            text_indices * num_buckets + terms, minlength=len(texts) * num_buckets
        ).reshape(-1, num_buckets)

    first, middle, last = (
        _BYTE_CLASS[words.data[offsets]]
        for offsets in (words.starts, (words.starts + last_offsets) // 2, last_offsets)
    )
    repeat_text_indices = text_indices[1:][
        (words.hashes[1:] == words.hashes[:-1]) & words.whole(2)
    ]
    counts = np.column_stack(
        [
            count_terms(
                (words.hashes % NUM_WORD_BUCKETS).view(np.int64), NUM_WORD_BUCKETS
            ),
            count_terms(
                (first * _NUM_BYTE_CLASSES + middle) * _NUM_BYTE_CLASSES + last,
                _NUM_CLASS_TRIGRAMS,
            ),
            np.bincount(repeat_text_indices, minlength=len(texts)),
            *(_count_repeated_ngrams(words, size) for size in NGRAM_SIZES),
            words.counts == 0,
        ]
    )
    return np.sqrt(counts / np.maximum(words.counts, 1)[:, None], dtype=np.float32)


def _count_repeated_ngrams(words: Words, size: int) -> np.ndarray:
    is_complete = words.whole(size)
    keys = np.sort(
        words.owners[: len(is_complete)][is_complete] << 44
        | (words.grams(size)[is_complete] >> 20).view(np.int64)
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 44, minlength=len(words.counts)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model. `projection` maps term frequencies to the latent space of the labelled unit vectors, `examples`."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    @classmethod
    def fit(
        cls,
        frequencies: np.ndarray,
        labels: np.ndarray,
        dimensions: int = 32,
        neighbours: int = 15,
        sharpness: float = 8,
    ) -> "QualityModel":
        # Deduplicate identical examples and average their labels, so that duplicates cannot dominate the vote.
        keys = [hash(row.tobytes()) for row in frequencies]
        _, first_indices, inverse, counts = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )
        frequencies, labels = (
            frequencies[np.sort(first_indices)],
            (np.bincount(inverse, labels) / counts)[np.argsort(first_indices)],
        )
        weights = 1 + np.log(
            (len(labels) + 1) / (np.count_nonzero(frequencies, axis=0) + 1),
            dtype=np.float32,
        )
        # Word features are numerous and mostly reflect language and topic, so weight them below shapes and repetition.
        weights[:NUM_WORD_BUCKETS] *= 0.25
        tfidf = _l2_normalize(frequencies * weights)
        components = np.linalg.eigh((tfidf.T @ tfidf).astype(float))[1][:, -dimensions:]
        # The empty-text indicator (the last term) is too rare for the top components, so it gets its own dimension.
        projection = np.column_stack(
            [weights[:, None] * components, np.eye(_NUM_TERMS)[-1]]
        ).astype(np.float32)
        return cls(
            projection,
            _l2_normalize(frequencies @ projection),
            labels.astype(np.float32),
            neighbours,
            sharpness,
        )

    def scores(self, frequencies: np.ndarray) -> np.ndarray:
        prior = (self.labels.sum(dtype=float) + 1) / (len(self.labels) + 2)
        vectors = _l2_normalize(frequencies @ self.projection)
        scores = np.full(len(frequencies), prior)
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(vectors) if k else 0, _ROWS_PER_MATMUL):
            block = slice(start, start + _ROWS_PER_MATMUL)
            cosines = vectors[block] @ self.examples.T
            cutoffs = np.maximum(np.partition(cosines, -k, axis=1)[:, -k], 1e-6)
            rows, nearest = np.divmod(
                np.flatnonzero(cosines >= cutoffs[:, None]), len(self.labels)
            )
            weights = cosines[rows, nearest].astype(float) ** self.sharpness
            positive_votes, total_votes = (
                np.bincount(rows, votes, len(cosines))
                for votes in (weights * self.labels[nearest], weights)
            )
            np.divide(
                positive_votes, total_votes, out=scores[block], where=total_votes > 0
            )
        return scores


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_labelled: int = 16_000,
) -> QualityModel:
    """Train on at most `max_labelled` labelled documents, which bounds both training cost and broadcast size."""

    def extract_features(batch: pa.RecordBatch) -> list:
        frequencies = term_frequencies(batch["text"])
        return [
            batch["doc_id"],
            batch["label"],
            to_binary_array(frequencies, np.arange(batch.num_rows + 1) * _NUM_TERMS),
        ]

    sample = sample_labelled_documents(documents, labels, label, max_labelled)
    features = map_texts(
        sample, extract_features, "doc_id long, label int, terms binary"
    )
    table = (
        features.groupBy("doc_id", "label")
        .agg(F.min("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    return QualityModel.fit(
        from_binary_array(table["terms"], np.float32)[0].reshape(-1, _NUM_TERMS),
        table["label"].to_numpy(),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for every input row, including rows with null or duplicate ids.

    All labelled documents tied with the k-th neighbour also vote. Null, empty and blank texts only match other such
    texts. A text with no neighbours gets the prior: the smoothed fraction of positive labels, or 0.5 without labels.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            broadcast_model.value.scores(term_frequencies(batch["text"])),
        ]

    return map_texts(select_texts(documents), score_batch, "doc_id long, score double")
