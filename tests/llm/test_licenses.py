import random

from ordermart.llm import licenses
from ordermart.llm.licenses import MatchConfig, load_common_notices, find_licenses
from ordermart.llm.notices import HEADERS, PROPRIETARY_LICENSE_ID, NOTICES
from ordermart.llm.queries import license_report
from ordermart.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_random_words,
    load_sample_rows,
    tokenize_words,
)
from tests.support import (
    get_data_folder,
    get_final_plan,
    sort_rows,
    collect_sorted_rows,
)


def brute_force_license_matches(text: str | None, templates) -> list[str]:
    def make_shingles(content: str | None) -> list[tuple]:
        words = tokenize_words(content, r"[^\W_]+")
        return list(zip(words, words[1:], words[2:]))

    doc_shingles = make_shingles(text)
    matched_licenses = set()
    for name, template_text in templates:
        if (
            name
            and (template_shingles := make_shingles(template_text))
            and set(template_shingles) & set(doc_shingles)
        ):
            stride = 1 << (len(template_shingles) - 1).bit_length()
            windows = (
                set(doc_shingles[start : start + 2 * stride])
                for start in range(0, len(doc_shingles), stride)
            )
            if any(
                len(window & set(template_shingles))
                >= 0.8 * len(set(template_shingles))
                for window in windows
            ):
                matched_licenses.add(name)
    return sorted(matched_licenses)


def test_sample_documents_match_brute_force_without_python_udfs(spark):
    report_df = license_report(spark, get_data_folder("sf0.01"))
    expected = [
        (doc_id, brute_force_license_matches(text, NOTICES))
        for doc_id, text in load_sample_rows(
            "documents", "doc_id", "text", scale="sf0.01"
        )
    ]
    assert collect_sorted_rows(report_df, "doc_id", "candidates") == sort_rows(expected)
    assert {name for _, names in expected for name in names} >= {
        "MIT",
        "Apache-2.0",
        "GPL-3.0",
        "CC-BY-NC-4.0",
    }
    assert "Python" not in get_final_plan(report_df) and "Arrow" not in get_final_plan(
        report_df
    )


def test_edited_notices_at_any_offset_match_brute_force_without_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(licenses, "BROADCAST_SHINGLES", 0)
    rng = random.Random(9)
    texts = [
        generate_random_words(rng, length, 40) for length in (3, 4, 7, 18, 19, 60, 200)
    ]
    templates = [(f"L{len(words)}", " ".join(words)) for words in texts] + [
        ("short", "w1 w2"),
        (None, "a b c"),
        ("null", None),
    ]
    rows = list(EDGE_CASE_ROWS)
    for doc_id in range(250):
        notice = [
            word if rng.random() > 0.06 else "edited" for word in rng.choice(texts)
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    generate_random_words(rng, rng.randrange(300), 40)
                    + notice
                    + generate_random_words(rng, doc_id % 9, 40)
                ),
            )
        )
    result_df = find_licenses(
        make_documents_df(spark, rows),
        create_local_df(
            spark, templates + templates[:2], "license string, text string"
        ),
    )
    assert collect_sorted_rows(result_df, "doc_id", "candidates") == sort_rows(
        (doc_id, brute_force_license_matches(text, templates)) for doc_id, text in rows
    )


def test_distinguishes_license_versions_and_variants(spark):
    rows = [
        (1, "x y Licensed under CC BY-NC 4.0."),
        (2, "GNU GENERAL PUBLIC\nLICENSE version 2"),
        (3, "the MIT campus"),
    ]
    results_by_id = {
        row.doc_id: row
        for row in find_licenses(
            make_documents_df(spark, rows), load_common_notices(spark)
        ).collect()
    }
    assert [tuple(match) for match in results_by_id[1].matches] == [
        (1.0, "CC-BY-NC-4.0", 4)
    ]
    assert (
        results_by_id[2].licenses,
        results_by_id[3].licenses,
        results_by_id[3].license,
    ) == (["GPL-2.0"], [], None)


def test_each_standard_notice_matches_only_its_own_license(spark):
    def wrap_in_comment(notice: str) -> str:
        lines = [
            "Copyright (c) 2019 A Made-Up Holder. All Rights Reserved.",
            *notice.splitlines(),
        ]
        return "".join(f" * {line.strip()}\n" for line in lines) + "int main() {}"

    cases = [(wrap_in_comment(text), [name]) for name, text in HEADERS.items()]
    cases += [(f"# SPDX-License-Identifier: {name}", [name]) for name in HEADERS]
    cases += [
        (wrap_in_comment(""), [PROPRIETARY_LICENSE_ID]),
        ("Photo: CC BY-NC-ND 4.0", ["CC-BY-NC-ND-4.0"]),
        (
            wrap_in_comment(HEADERS["LGPL-2.1"].replace("program", "library")),
            ["LGPL-2.1"],
        ),
        (
            wrap_in_comment(
                HEADERS["BSD-3-Clause"].replace("the copyright holder", "Made-Up Inc.")
            ),
            ["BSD-3-Clause"],
        ),
        (
            HEADERS["GPL-2.0"] + HEADERS["LGPL-3.0"] + HEADERS["MIT"],
            ["GPL-2.0", "LGPL-3.0", "MIT"],
        ),
    ]
    result_df = find_licenses(
        make_documents_df(spark, enumerate(text for text, _ in cases)),
        load_common_notices(spark),
    )
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == list(
        enumerate(names for _, names in cases)
    )


def test_lsh_bands_bound_miss_rate_at_min_similarity():
    config = MatchConfig()
    min_similarity = 0.8 * 8 / (32 + 0.2 * 8)
    assert (1 - min_similarity**config.rows_per_band) ** config.bands(
        8 / 32
    ) <= config.miss_rate


def test_empty_tables(spark):
    assert (
        find_licenses(make_documents_df(spark, []), load_common_notices(spark)).count()
        == 0
    )
    assert collect_sorted_rows(
        find_licenses(
            make_documents_df(spark, [(1, "a b c")]),
            load_common_notices(spark).limit(0),
        )
    ) == [(1, [], None, [], [])]
