"""All conversations in this file, including their defects, are synthetic test data."""

import random
import re
from collections import defaultdict
from functools import cache
from hashlib import sha256
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from ordermart.llm import trails
from ordermart.llm.conversation_repair import (
    EditCosts,
    cheapest_routes,
    repair_conversations,
    build_repair_report,
)
from ordermart.llm.trails import Trail
from ordermart.session import create_local_df
from tests.support import sort_rows, collect_sorted_rows

ROLES = ["user", "user", "assistant", "assistant", "system", "tool", "agent", None]
TEXTS = [
    "Yes.",
    "No!\n",
    "Why? \t",
    "cut off",
    "so. and",
    " ",
    "é\U0001f600.",
    " \v\r",
    "",
    None,
]


def make_turns_df(spark, rows):
    df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    conflicting_columns = (
        "part",
        "turns",
        "copies",
        "count",
        "before",
        "entry",
        "firsts",
        "audit",
    )
    return df.selectExpr(
        "*", *(f"0 AS {name}" for name in conflicting_columns)
    ).repartition(3)


def reference_repair(rows: list[tuple]) -> tuple[int, str, tuple]:
    """Return the cost, audit and lines for (role, text, fault) rows by trying every edit and comparing full strings."""

    @cache
    def find_best_repair(position: int, prev_role: str, num_inserted: int) -> tuple:
        def try_edit(
            edit_cost: int, edit: str, role: str, text: str, *next_state: int
        ) -> list:
            if prev_role + role[:1] not in ("^s", "^u", "su", "ua", "au"):
                return []
            cost, audit, lines = find_best_repair(next_state[0], role[0], next_state[1])
            return [(edit_cost + cost, edit + audit, (f"{role}:{text}", *lines))]

        candidates = [
            (0 if position == len(rows) and prev_role in "^a" else 10**9, "", ())
        ]
        for role in ("user", "assistant") if num_inserted < 3 else ():
            candidates += try_edit(5, "I", role, "", position, num_inserted + 1)
        if position < len(rows):
            original_role, text, fault = rows[position]
            cost, audit, lines = find_best_repair(position + 1, prev_role, 0)
            candidates.append((cost + 2, "D" + audit, lines))
            for edit_cost, edit, role in (
                (0, "K", original_role),
                (1, "R", "user"),
                (1, "R", "assistant"),
            ):
                if fault in (None, "truncated"):
                    candidates += try_edit(
                        edit_cost + 5 * bool(fault), edit, role, text, position + 1, 0
                    )
        return min(candidates)

    return find_best_repair(0, "^", 0)


def reference_report(rows: list[tuple], expected_ids: tuple = ()) -> list[tuple]:
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    report = []
    for conv_id, turns in conversations.items():
        messages, classified_turns = [
            (role, text) for *_, role, text in sorted(turns)
        ], []
        for position, (role, text) in enumerate(messages):
            non_space_chars = re.findall(r"[^\x20\x09-\x0D]", text)
            faults = {
                "blank": not non_space_chars,
                "duplicate": (role, text) in messages[:position],
            }
            faults["truncated"] = non_space_chars and non_space_chars[-1] not in ".!?"
            classified_turns.append(
                (
                    role,
                    text,
                    next((name for name, detected in faults.items() if detected), None),
                )
            )
        turn_numbers = {turn for has_number, turn, *_ in turns if has_number}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            sum(fault == kind for *_, fault in classified_turns)
            for kind in ("blank", "duplicate", "truncated")
        ]
        illegal_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(messages)
        )
        cost, audit, lines = reference_repair(classified_turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
        report.append(
            (
                conv_id,
                gaps,
                *fault_counts,
                illegal_transitions,
                cost,
                audit,
                sha256("\n".join(lines).encode()).hexdigest(),
            )
        )
    return sort_rows(report)


@pytest.mark.parametrize("modulus", [trails.MODULUS, 3, 1])
def test_trails_compare_lexicographically_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(trails, "MODULUS", modulus)
    rng = random.Random(modulus)
    sample_trails = [Trail(), Trail()]
    for _ in range(250):
        sample_trails.append(Trail(rng.choice(sample_trails[-4:]), rng.choice("DK")))
    trails_with_letters = [(trail, trail.letters()) for trail in sample_trails]
    for (left, left_letters), (right, right_letters) in product(
        trails_with_letters, repeat=2
    ):
        assert (left < right) == (left_letters < right_letters)


def test_short_conversations_get_lexicographically_smallest_min_cost_audit():
    turn_types = [*product("suat", (None, "truncated")), ("u", "blank")]
    for length in range(5):
        for turns in product(turn_types, repeat=length):
            (route,) = cheapest_routes(turns)
            assert (route.cost, route.audit) == reference_repair(
                [(role, "", fault) for role, fault in turns]
            )[:2]


def test_repairs_turns_with_custom_edit_costs(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi?"),
        (1, 4, "user", "Hello."),
        (1, 5, "user", "More?"),
    ]
    (repaired,) = repair_conversations(
        make_turns_df(spark, rows), EditCosts(insert=1)
    ).collect()
    assert (repaired.audit, repaired.cost, repaired.gaps, repaired.illegal) == (
        "KKIKR",
        2,
        2,
        2,
    )
    assert [tuple(turn) for turn in repaired.turns[2:]] == [
        (None, "assistant", ""),
        (4, "user", "Hello."),
        (5, "assistant", "More?"),
    ]
    assert cheapest_routes((("s", None),), costs=EditCosts(9, 9, 1))[0].audit == "KII"
    with pytest.raises(ValueError):
        EditCosts(insert=0)


@pytest.mark.parametrize("turns_per_part", [1, 3, 256])
def test_malformed_conversations_match_brute_force_for_any_part_size(
    spark, as_if_large, turns_per_part
):
    rng = random.Random(13)

    def make_random_text() -> str | None:
        return rng.choice(TEXTS) if rng.random() < 0.5 else f"{rng.random()}."

    conv_ids = rng.choices([None, *range(150)], k=1200) + [7] * 120
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-3, 25)]),
            rng.choice(ROLES),
            make_random_text(),
        )
        for conv_id in conv_ids
    ]
    rows += [
        *rows[:60],
        *rows[:1] * 9,
        (200, None, "user", "long " * 200_000 + "."),
        (200, None, "user", "z."),
    ]
    expected_ids_df = create_local_df(spark, [(7,), (999,), (999,)], "conv_id long")
    report_df = build_repair_report(
        repair_conversations(make_turns_df(spark, rows), turns_per_part=turns_per_part),
        expected_ids_df,
    )
    assert collect_sorted_rows(report_df) == reference_report(rows, (999,))


def test_repairs_large_conversation_with_many_ties_in_bounded_parts(spark):
    turns_df = spark.range(20_001).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "id || '.' AS text"
    )
    duplicates_df = spark.range(10_000).selectExpr("1", "30000", "'user'", "'0.'")
    repaired_df = repair_conversations(turns_df.union(duplicates_df))
    assert repaired_df.agg(F.max(F.length("audit"))).first()[0] == 256
    (report,) = build_repair_report(repaired_df).collect()
    assert (report.audit, report.duplicate, report.gaps) == (
        "D" + "KR" * 10_000 + "D" * 10_000,
        10_000,
        9_999,
    )


def test_empty_input(spark):
    assert (
        build_repair_report(repair_conversations(make_turns_df(spark, []))).count() == 0
    )
