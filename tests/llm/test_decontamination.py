import random
from hashlib import sha256

from ordermart.llm import decontamination
from ordermart.llm.decontamination import find_contamination
from ordermart.llm.queries import contamination_report
from ordermart.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_random_words,
    load_sample_rows,
    tokenize_words,
)
from tests.support import get_data_folder, sort_rows, collect_sorted_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_decontaminate(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text, WORD_PATTERN)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    result = []
    for doc_id, text in rows:
        words = tokenize_words(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids),
                bool(hit_positions),
            )
        )
    return result


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string").selectExpr(
        "*", "0 AS length", "0 AS doc_id"
    )


def test_sample_report_matches_brute_force(spark):
    rows, items = (
        load_sample_rows(*table, "text", scale="sf0.01")
        for table in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in brute_force_decontaminate(
            rows, items
        )
    ]
    assert collect_sorted_rows(
        contamination_report(spark, get_data_folder("sf0.01"))
    ) == sort_rows(expected)
    assert any(row[-1] for row in expected)


def test_short_items_and_edge_cases_match_brute_force_with_saturated_bitmap(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(decontamination, "LARGEST_BITMAP_BITS", 64)
    rng = random.Random(3)
    texts = [
        generate_random_words(rng, length, 30)
        for length in (2, 3, 5, 9, 10, 11, 40, 80)
    ] + [["w1"] * 25]
    items = [
        *enumerate(map(" ".join, texts)),
        (7, " ".join(texts[7])),
        (20, None),
        (21, "..."),
        (None, "Without AN id"),
    ]
    rows = list(EDGE_CASE_ROWS)
    for doc_id in range(150):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        passage = source[start : start + rng.randint(8, 30)] if doc_id % 3 else source
        rows.append(
            (
                doc_id,
                ", ".join(
                    generate_random_words(rng, doc_id % 4, 30)
                    + passage
                    + generate_random_words(rng, doc_id % 5, 30)
                ).upper(),
            )
        )
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == sort_rows(brute_force_decontaminate(rows, items))


def test_adjacent_spans_merge_and_ngrams_do_not_cross_documents(spark):
    rows = [(1, "x a b c d x x c d"), (2, "x a"), (3, "b x")]
    result_df = find_contamination(
        make_documents_df(spark, rows, 1),
        make_benchmark_df(spark, [(1, "a b"), (2, "c d")]),
    )
    spans = {
        row.doc_id: [tuple(span) for span in row.spans] for row in result_df.collect()
    }
    assert spans == {1: [(1, 5), (7, 9)], 2: [], 3: []}


def test_handles_many_disjoint_matches_in_one_document(spark):
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b x " * 500_000)], 1),
        make_benchmark_df(spark, [(1, "a b")]),
    )
    assert collect_sorted_rows(
        result_df.selectExpr("n_words", "n_hit", "size(spans)")
    ) == [(1_500_000, 1_000_000, 500_000)]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
        ).count()
        == 0
    )
    assert collect_sorted_rows(
        find_contamination(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        )
    ) == [(1, 2, 0, [], [], False)]
