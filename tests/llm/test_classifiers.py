"""The texts generated in this file, including the abusive ones, are synthetic test data."""

import random
import string
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ordermart.llm.labelled import sample_labelled_documents
from ordermart.llm.quality import (
    QualityModel,
    score_quality,
    term_frequencies,
    train_quality,
)
from ordermart.llm.queries import quality_scores, toxicity_scores
from ordermart.llm.toxicity import (
    FactorizationMachine,
    SparseRows,
    score_toxicity,
    train_toxicity,
)
from ordermart.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_random_words,
    load_sample_rows,
)
from tests.support import get_data_folder, collect_sorted_rows

CLASSIFIERS = [(train_quality, score_quality), (train_toxicity, score_toxicity)]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int").selectExpr(
        "*", "toxic AS quality", "7 AS label", "'' AS text"
    )


@pytest.mark.parametrize(
    ("query", "label", "least_f1"),
    [(quality_scores, "quality", 0.99), (toxicity_scores, "toxic", 0.93)],
)
def test_held_out_f1_meets_threshold(spark, query, label, least_f1):
    true_labels = dict(load_sample_rows("labels", "doc_id", label, scale="sf0.1"))
    scored_rows = collect_sorted_rows(query(spark, get_data_folder("sf0.1")))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0) and 0 <= score <= 1
        for doc_id, held_out, score, _ in scored_rows
    )
    eval_pairs = [
        (predicted, true_labels[doc_id])
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in true_labels
    ]
    assert (
        len(scored_rows) == 10_000
        and 2 * eval_pairs.count((1, 1)) / sum(map(sum, eval_pairs)) >= least_f1
    )


def test_toxicity_learns_xor_term_interaction(spark):
    rng, rows, label_rows = random.Random(11), [], []
    for doc_id in range(1500):
        target = rng.choice(["martians", "kitchens"])
        word = rng.choice(["filthy", "spotless"])
        rows.append(
            (
                doc_id,
                " ".join([*generate_random_words(rng, 8, 300), target, "are", word]),
            )
        )
        label_rows.append((doc_id, int((target == "martians") == (word == "filthy"))))
    model = train_toxicity(
        make_documents_df(spark, rows), labels(spark, label_rows[:1200])
    )
    scores = collect_sorted_rows(
        score_toxicity(make_documents_df(spark, rows[1200:]), model)
    )
    assert (
        np.mean([(score >= 0.5) == label_rows[doc_id][1] for doc_id, score in scores])
        >= 0.98
    )


def test_toxicity_learns_interaction_with_infrequent_non_discriminative_term(spark):
    rng, rows, label_rows = random.Random(12), [], []
    targets = ["martians", "venusians", "plutonians", "kitchens", "carpets", "windows"]
    for doc_id in range(2400):
        target_index = doc_id % 6
        word = ["filthy", "spotless"][doc_id // 6 % 2]
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        *generate_random_words(rng, 60, 150),
                        targets[target_index],
                        "are",
                        word,
                    ]
                ),
            )
        )
        label_rows.append((doc_id, int((target_index < 3) == (word == "filthy"))))
    model = train_toxicity(
        make_documents_df(spark, rows), labels(spark, label_rows[:2100])
    )
    scores = collect_sorted_rows(
        score_toxicity(make_documents_df(spark, rows[2100:]), model)
    )
    assert (
        np.mean([(score >= 0.5) == label_rows[doc_id][1] for doc_id, score in scores])
        >= 0.98
    )


def test_toxicity_learns_rare_insults_from_few_labels(spark):
    rng, rows, label_rows = random.Random(5), [], []
    insults = [
        f"{stem}{suffix}"
        for stem in ("grub", "snik", "blor")
        for suffix in ("o", "ish", "er", "ling", "ard")
    ]
    for doc_id in range(700):
        is_toxic = doc_id % 8 == 0
        words = generate_random_words(rng, rng.randint(20, 600), 400) + rng.choices(
            insults, k=3 * is_toxic
        )
        rows.append((doc_id, " ".join(words)))
        label_rows.append((doc_id, int(is_toxic)))
    model = train_toxicity(
        make_documents_df(spark, rows), labels(spark, label_rows[:120])
    )
    scores = collect_sorted_rows(
        score_toxicity(make_documents_df(spark, rows[120:]), model)
    )
    flagged_labels = [label_rows[doc_id][1] for doc_id, score in scores if score >= 0.5]
    assert all(flagged_labels) and len(flagged_labels) >= 0.8 * sum(
        toxic for _, toxic in label_rows[120:]
    )


def test_toxicity_learns_large_insult_vocabulary(spark):
    rng = random.Random(6)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(1000)]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(24_000)]
    rows = [
        (
            doc_id,
            " ".join(
                generate_random_words(rng, 12, 300)
                + [insults[doc_id // 2 % 1000]] * toxic
            ),
        )
        for doc_id, toxic in label_rows
    ]
    model = train_toxicity(
        make_documents_df(spark, rows), labels(spark, label_rows[:22_000])
    )
    is_flagged = model.scores(pa.array([text for _, text in rows[22_000:]])) >= 0.5
    assert is_flagged[1::2].mean() >= 0.95 and is_flagged[::2].mean() <= 0.01


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradients():
    rng = np.random.default_rng(7)
    entries = np.array([[0, 2], [2, 1], [3, 40], [1, 5], [3, 9]])
    bucket_bits = np.array([[0b10110000], [0], [0b101]], np.uint8)
    inputs = SparseRows(entries, np.array([0, 3, 3, 5]), 4, bucket_bits).inputs(
        np.array([2, 0, 1, 0])
    )
    y_true = np.array([1, 0, 0, 1])
    parameters = (
        rng.normal(size=1),
        rng.normal(size=4) / 4,
        rng.normal(size=(12, 3)) / 2,
    )
    model = FactorizationMachine(*parameters)
    for row, probability in enumerate(model.probabilities(inputs)):
        row_mask = inputs.rows == row
        buckets = inputs.buckets[row] * inputs.scales[row]
        values = [
            *zip(inputs.columns[row_mask], inputs.paired[row_mask]),
            *enumerate(buckets, 4),
        ]
        pairwise_sum = sum(
            x * y * model.factors[i] @ model.factors[j]
            for (i, x), (j, y) in combinations(values, 2)
        )
        logit = (
            model.bias[0]
            + inputs.linear[row_mask] @ model.weights[inputs.columns[row_mask]]
            + pairwise_sum
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-logit)))

    def compute_loss() -> float:
        return -np.log(np.abs(1 - y_true - model.probabilities(inputs))).mean()

    for values, gradient in zip(parameters, model.gradients(inputs, y_true)):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


@pytest.mark.parametrize("empty_label", [0, 1])
def test_quality_scores_empty_and_duplicate_texts_by_mean_label(empty_label):
    sample_texts = [
        text for (text,) in load_sample_rows("documents", "text") if text.strip()
    ]
    texts = [*sample_texts, "", " ", *["$$ $$ $$"] * 100]
    y_train = [1] * len(sample_texts) + [empty_label] * 2 + [1] + [0] * 99
    model = QualityModel.fit(
        term_frequencies(pa.array(texts)), np.array(y_train), neighbours=1
    )
    scores = model.scores(term_frequencies(pa.array(["", None, "\n", "$$ $$ $$"])))
    assert scores == pytest.approx([empty_label] * 3 + [0.01])


def test_quality_score_matches_exact_weighted_knn():
    texts = [text for (text,) in load_sample_rows("documents", "text", scale="sf0.01")]
    frequencies = term_frequencies(pa.array(texts))
    y_train = np.arange(300) % 2
    model = QualityModel.fit(frequencies[:300], y_train)
    for row, score in zip(frequencies[300:], model.scores(frequencies[300:])):
        vector = row @ model.projection
        cosines = model.examples @ (vector / np.linalg.norm(vector))
        nearest = np.argsort(-cosines)[: model.neighbours + 1]
        if cosines[nearest[-2]] - cosines[nearest[-1]] > 1e-5:
            assert score == pytest.approx(
                np.average(
                    model.labels[nearest[:-1]], weights=cosines[nearest[:-1]] ** 8
                ),
                abs=1e-4,
            )


def test_sampling_respects_limit_and_ignores_invalid_labels(spark):
    docs_df = make_documents_df(spark, [(doc_id, "text") for doc_id in range(50)])
    assert (
        sample_labelled_documents(
            docs_df, labels(spark, [(doc_id, 1) for doc_id in range(50)]), "toxic", 10
        ).count()
        == 10
    )
    dirty_labels_df = labels(
        spark, [(1, 0), (1, 1), (2, None), (3, 5), (None, 1), (99, 1), (4, 0), (4, 0)]
    )
    assert collect_sorted_rows(
        sample_labelled_documents(docs_df, dirty_labels_df, "toxic", 10),
        "doc_id",
        "label",
    ) == [(1, 1), (4, 0)]


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_trains_on_and_scores_edge_case_rows(spark, train, score):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    model = train(
        docs_df, labels(spark, [(doc_id, doc_id % 2) for doc_id in range(9001, 9008)])
    )
    scores = collect_sorted_rows(score(docs_df, model))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= value <= 1 for _, value in scores
    )
    assert scores[0][1] == scores[1][1] == scores[2][1]


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_empty_tables(spark, train, score):
    model = train(make_documents_df(spark, []), labels(spark, []))
    assert score(make_documents_df(spark, []), model).count() == 0
    ((_, value),) = collect_sorted_rows(
        score(make_documents_df(spark, [(1, "some text")]), model)
    )
    assert value == 0.5 if train is train_quality else value < 0.5


def test_term_selection_counts_duplicate_rows_once(spark):
    docs_df = make_documents_df(
        spark, [(1, "calm words"), (1, "calm words"), (2, "rude")]
    )
    model = train_toxicity(docs_df, labels(spark, [(1, 0), (2, 1)]))
    assert len(collect_sorted_rows(score_toxicity(docs_df, model))) == 3
