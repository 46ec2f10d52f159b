"""Score toxicity with a factorization machine over hashed terms (Rendle, "Factorization Machines", 2010).

Each term has a linear weight and a small latent vector, and each pair of terms in a text contributes the dot product
of their vectors. This lets the model learn that a harsh word combined with the name of a group is toxic, even though
each is harmless on its own.

Terms are hashes of words and word prefixes. Spark counts them over the labelled sample. The vocabulary includes every
term significantly associated with the label, with no size limit, plus the most frequent terms, which may matter only
in interactions. The remaining terms are uninformative on their own and are hashed into a fixed number of buckets with
no linear weight, so every term can still contribute to pairwise interactions.
Weights are regularized less for terms more strongly associated with one label (based on Wang and Manning, "Baselines
and Bigrams", 2012), so that with few labelled texts the model learns their insults rather than their ordinary words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, log, when, xxhash64

from ordermart.llm.batches import (
    to_binary_array,
    distinct,
    from_binary_array,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    select_texts,
)
from ordermart.llm.labelled import sample_labelled_documents
from ordermart.llm.words import ALPHANUMERIC_TABLE, Words
from ordermart.storage import materialize, working_folder

STEM_BYTES = range(4, 9)
NUM_COMMON_TERMS = 128
NUM_HASH_BUCKETS = 4096
# G-test threshold for feature selection. About 1 in 2,000 terms reaches it by chance.
MIN_TERM_EVIDENCE = 12

_TERM_BITS = 44
_TERM_MASK = (1 << _TERM_BITS) - 1
_FILTER_MASK = (1 << 20) - 1


def term_occurrences(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and term hashes of all occurrences, first for full words, then for each prefix length."""
    yield words.owners, words.hashes.view(np.int64) & _TERM_MASK
    for prefix_length in STEM_BYTES:
        has_prefix = words.lengths >= prefix_length
        yield words.owners[has_prefix], words.stems(prefix_length)[has_prefix].view(
            np.int64
        ) & _TERM_MASK


class ModelInputs(NamedTuple):
    """Features for a batch of texts, in coordinate (COO) format.

    Entry `i` holds the `linear` and `paired` (interaction) values of feature `columns[i]` in text `rows[i]`.
    `buckets` has one multi-hot row per text, and `scales` holds the interaction value of that text's active buckets.
    """

    rows: np.ndarray
    columns: np.ndarray
    linear: np.ndarray
    paired: np.ndarray
    buckets: np.ndarray
    scales: np.ndarray


@dataclass(frozen=True)
class SparseRows:
    """Term counts in CSR layout: row `i` consists of the (column, count) pairs in `cells[offsets[i]:offsets[i + 1]]`.

    The last column holds the word count. Each row's `buckets` are bit-packed.
    """

    cells: np.ndarray
    offsets: np.ndarray
    width: int
    buckets: np.ndarray

    def inputs(self, indices: np.ndarray) -> ModelInputs:
        """Build model inputs for the given rows, normalizing interaction values so they don't grow with text length."""
        row_sizes = self.offsets[indices + 1] - self.offsets[indices]
        offsets = lengths_to_offsets(row_sizes)
        rows = offsets_to_segment_ids(offsets)
        columns, counts = self.cells[
            np.arange(len(rows)) + (self.offsets[indices] - offsets[:-1])[rows]
        ].T
        linear = np.where(
            columns == self.width - 1, np.sqrt(counts) / 16, np.log1p(counts)
        )
        packed_buckets = self.buckets[indices]
        # Normalize terms and buckets separately, or a text's many out-of-vocabulary terms would dominate.
        scales = np.maximum(np.bitwise_count(packed_buckets).sum(axis=1), 1) ** -0.5
        buckets = np.unpackbits(packed_buckets, axis=1).astype(np.float32)
        return ModelInputs(
            rows, columns, linear, 1 / np.sqrt(row_sizes[rows]), buckets, scales
        )


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the terms that have their own weight and latent vector."""

    terms: np.ndarray

    @cached_property
    def _filter(self) -> np.ndarray:
        return np.bincount(self.terms & _FILTER_MASK, minlength=_FILTER_MASK + 1) > 0

    def describe(self, words: Words) -> SparseRows:
        """Vectorize each text into term counts, a word count, and hash buckets for its out-of-vocabulary terms."""
        width = len(self.terms) + 1
        buckets = np.zeros((len(words.counts), NUM_HASH_BUCKETS), bool)
        flat_indices = [words.owners * width + width - 1]
        for rows, terms in term_occurrences(words):
            candidates = np.flatnonzero(self._filter[terms & _FILTER_MASK])
            columns = np.minimum(
                np.searchsorted(self.terms, terms[candidates]), len(self.terms) - 1
            )
            in_vocab = self.terms[columns] == terms[candidates]
            flat_indices.append(rows[candidates[in_vocab]] * width + columns[in_vocab])
            buckets.reshape(-1)[
                np.delete(
                    rows * NUM_HASH_BUCKETS + terms % NUM_HASH_BUCKETS,
                    candidates[in_vocab],
                )
            ] = True
        unique_indices, counts = distinct(np.concatenate(flat_indices))
        cells = np.column_stack([unique_indices % width, counts]).astype(np.int32)
        offsets = np.searchsorted(unique_indices, np.arange(len(buckets) + 1) * width)
        return SparseRows(cells, offsets, width, np.packbits(buckets, axis=1))


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters. `factors` holds one latent vector per weighted column, followed by one per hash bucket."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, inputs: ModelInputs) -> np.ndarray:
        return self._evaluate(inputs)[0]

    def gradients(
        self, inputs: ModelInputs, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        rows, columns, linear, paired, buckets, scales = inputs
        probabilities, factor_sums = self._evaluate(inputs)
        errors = (probabilities - labels) / len(labels)
        width = len(self.weights)
        dtype = self.factors.dtype

        def sum_by_column(values: np.ndarray, power: int) -> np.ndarray:
            bucket_sums = np.einsum(
                "t,tb->b", (values * scales**power).astype(dtype), buckets
            )
            return np.concatenate(
                [
                    np.bincount(columns, values[rows] * paired**power, width),
                    bucket_sums,
                ],
                dtype=dtype,
            )

        cross_terms = np.column_stack(
            [sum_by_column(errors * component, 1) for component in factor_sums]
        )
        weight_grad = np.bincount(columns, errors[rows] * linear, width)
        return (
            errors.sum(keepdims=True),
            weight_grad,
            cross_terms - sum_by_column(errors, 2)[:, None] * self.factors,
        )

    def _evaluate(self, inputs: ModelInputs) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, returning each text's probability and the sum of its scaled latent vectors."""
        rows, columns, linear, paired, buckets, scales = inputs

        def sum_by_text(values: np.ndarray, power: int) -> np.ndarray:
            # Use einsum because these products are too small to justify BLAS threading overhead.
            bucket_sums = np.einsum("tb,b->t", buckets, values[len(self.weights) :])
            return (
                np.bincount(rows, values[columns] * paired**power, len(scales))
                + bucket_sums * scales**power
            )

        components = np.ascontiguousarray(self.factors.T)
        factor_sums = np.array([sum_by_text(component, 1) for component in components])
        # Sum all pairwise interactions in linear time: (square of the sum - sum of the squares) / 2.
        pairwise_term = (
            np.square(factor_sums).sum(axis=0)
            - sum_by_text(np.square(components).sum(axis=0), 2)
        ) / 2
        linear_term = np.bincount(rows, self.weights[columns] * linear, len(scales))
        return (
            0.5 + 0.5 * np.tanh((self.bias + linear_term + pairwise_term) / 2),
            factor_sums,
        )

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        labels: np.ndarray,
        rank: int = 8,
        steps: int = 1200,
        batch_size: int = 128,
    ):
        """Minimize the L2-regularized log loss with Adam, sampling mini-batches with a fixed seed."""
        rng = np.random.default_rng(0)
        num_positives = labels.sum()
        model = cls(
            np.array(
                [np.log((num_positives + 1) / (len(labels) - num_positives + 2))],
                np.float32,
            ),
            np.zeros(features.width, np.float32),
            rng.normal(0, 0.05, (features.width + NUM_HASH_BUCKETS, rank)).astype(
                np.float32
            ),
        )
        parameters = (model.bias, model.weights, model.factors)
        penalty = 1 / max(len(labels), 1)
        weight_penalty = (
            0.3 * penalty / np.square(_log_ratio_weights(features, labels) + 0.1)
        )
        first_moments, second_moments = (
            [np.zeros_like(param) for param in parameters] for _ in range(2)
        )
        for step in range(1, steps + 1 if len(labels) else 0):
            indices = rng.integers(len(labels), size=batch_size)
            bias_grad, weight_grad, factor_grad = model.gradients(
                features.inputs(indices), labels[indices]
            )
            gradients = (
                bias_grad,
                weight_grad + weight_penalty * model.weights,
                factor_grad + penalty * model.factors,
            )
            learning_rate = (
                0.05
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for param, grad, first_moment, second_moment in zip(
                parameters, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (np.square(grad) - second_moment)
                param -= (
                    np.float32(learning_rate)
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-4)
                )
        return model


def _log_ratio_weights(features: SparseRows, labels: np.ndarray) -> np.ndarray:
    """Return each term's absolute log ratio of per-word frequency between classes, and 1 for the word count column."""
    is_toxic = np.repeat(labels == 1, np.diff(features.offsets))
    counts = np.array(
        [
            np.bincount(*features.cells[mask].T, features.width)
            for mask in (is_toxic, ~is_toxic)
        ],
        float,
    )
    class_shares = (counts[:, -1:] + 1) / (counts[:, -1].sum() + 2)
    # Additive smoothing: give every term two pseudo-counts, split in proportion to each class's share of words.
    log_toxic, log_clean = np.log(counts / class_shares + 2)
    return np.append(np.abs(log_toxic - log_clean)[:-1], 1).astype(np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = self.vocabulary.describe(Words.of(texts, ALPHANUMERIC_TABLE))
        return self.machine.probabilities(features.inputs(np.arange(len(texts))))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_labelled: int = 30_000,
) -> ToxicityModel:
    """Train a toxicity model on at most `max_labelled` labelled documents, deduplicated by text and label.

    The driver collects one sparse row per document, holding its vocabulary term counts and `NUM_HASH_BUCKETS` bits.
    """
    with working_folder(documents.sparkSession) as work_dir:
        sample_df = materialize(
            sample_labelled_documents(documents, labels, label, max_labelled), work_dir
        )
        hashed_df = sample_df.withColumn("content", xxhash64("text"))
        hash_per_id_df = hashed_df.groupBy("doc_id", "label").agg(
            F.min("content").alias("content")
        )
        dedup_keys_df = hash_per_id_df.groupBy("content", "label").agg(
            F.min("doc_id").alias("doc_id")
        )
        dedup_keys_df = materialize(dedup_keys_df, work_dir)
        sample_df = hashed_df.join(
            broadcast(dedup_keys_df), ["doc_id", "content", "label"], "left_semi"
        )
        sample_df = sample_df.repartition(
            documents.sparkSession.sparkContext.defaultParallelism, "doc_id"
        )
        sample_df = materialize(sample_df.dropDuplicates(["doc_id"]), work_dir)
        vocabulary = _select_vocabulary(
            sample_df, dict(dedup_keys_df.groupBy("label").count().collect())
        )

        def vectorize_batch(batch: pa.RecordBatch) -> list:
            vectors = vocabulary.describe(Words.of(batch["text"], ALPHANUMERIC_TABLE))
            bucket_bits = to_binary_array(
                vectors.buckets, np.arange(batch.num_rows + 1) * (NUM_HASH_BUCKETS // 8)
            )
            return [
                batch["doc_id"],
                batch["label"],
                to_binary_array(vectors.cells, 2 * vectors.offsets),
                bucket_bits,
            ]

        features_df = map_texts(
            sample_df,
            vectorize_batch,
            "doc_id long, label int, cells binary, buckets binary",
        )
        table = features_df.toArrow().sort_by("doc_id")
    cells, offsets = from_binary_array(table["cells"], np.int32)
    buckets = from_binary_array(table["buckets"], np.uint8)[0].reshape(
        -1, NUM_HASH_BUCKETS // 8
    )
    features = SparseRows(
        cells.reshape(-1, 2), offsets // 2, len(vocabulary.terms) + 1, buckets
    )
    return ToxicityModel(
        vocabulary, FactorizationMachine.fit(features, table["label"].to_numpy())
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` between 0 and 1 for every input row, including rows with null or duplicate ids.

    Null or empty texts are scored using only the bias. A model trained without labels scores every text below 0.5.
    Long texts are not truncated, other columns are ignored, and empty input produces no rows.
    """

    def score_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], model.scores(batch["text"])]

    return map_texts(select_texts(documents), score_batch, "doc_id long, score double")


def _select_vocabulary(
    sample_df: DataFrame, label_counts: dict[int, int]
) -> Vocabulary:
    def count_terms(batch: pa.RecordBatch) -> list:
        occurrences = term_occurrences(Words.of(batch["text"], ALPHANUMERIC_TABLE))
        text_term_keys = distinct(
            np.concatenate([rows << _TERM_BITS | terms for rows, terms in occurrences])
        )[0]
        labels = batch["label"].to_numpy()[text_term_keys >> _TERM_BITS]
        term_label_keys, doc_counts = distinct(
            (text_term_keys & _TERM_MASK) << 1 | labels
        )
        return [term_label_keys >> 1, doc_counts * (term_label_keys & 1), doc_counts]

    partial_counts_df = map_texts(
        sample_df, count_terms, "term long, toxic long, texts long"
    )
    counts_df = partial_counts_df.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )
    toxic = col("toxic")
    texts = col("texts")
    n_toxic = label_counts.get(1, 0)
    n_texts = sum(label_counts.values())

    def log_likelihood(positives: Column, total: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / total)).otherwise(0)
            for n in (positives, total - positives)
        )

    split_log_likelihood = log_likelihood(toxic, texts) + log_likelihood(
        n_toxic - toxic, n_texts - texts
    )
    g_statistic = 2 * (
        split_log_likelihood - log_likelihood(lit(n_toxic), lit(n_texts))
    )
    with working_folder(sample_df.sparkSession) as work_dir:
        scored_df = materialize(
            counts_df.filter("texts > 1").withColumn("evidence", g_statistic), work_dir
        )
        significant_df = scored_df.filter(col("evidence") >= MIN_TERM_EVIDENCE)
        frequent_df = scored_df.orderBy(desc("texts"), "term")
        selected_terms = (
            significant_df.union(frequent_df.limit(NUM_COMMON_TERMS))
            .select("term")
            .toArrow()
        )
    return Vocabulary(np.unique(selected_terms["term"].to_numpy()))
