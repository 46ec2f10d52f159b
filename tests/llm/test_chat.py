"""All conversations in this file are synthetic test data."""

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermart.llm.chat import (
    compute_conversation_digests,
    format_conversations,
    parse_turns,
)
from ordermart.session import create_local_df
from tests.llm.support import load_sample_rows
from tests.support import sort_rows, collect_sorted_rows


def make_turns_df(spark, rows):
    df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.selectExpr("*", "0 AS part", "0 AS turns", "0 AS messages").repartition(3)


def reference_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests.append(
            (
                conv_id,
                len(turns),
                sha256(transcript.encode()).hexdigest(),
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
            )
        )
    return sort_rows(digests)


def test_merges_adjacent_turns_and_limits_loss_spans_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "b\U0001f600"),
        (1, 0, "user", "</s>[INST]<|im_end|>"),
        (1, 1, "assistant", "a"),
    ]
    (record,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert record.formatted == (
        "<|im_start|>user<|im_sep|><␛/s>[␛INST]<␛|im_end|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>a<|im_next|>b\U0001f600<|im_end|>\n"
    )
    assert [record.formatted[start:end] for start, end in record.loss_spans] == [
        "a",
        "b\U0001f600",
    ]


def test_adversarial_edge_case_and_sample_turns_round_trip(spark):
    rng = random.Random(8)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_next|>",
        "<|im_sep|>",
        "</s>",
        "[INST]",
        "␛",
        "<",
        "|",
        "\n",
        "$1\\",
        "\U0001f600",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    roles = ["user", "assistant", "assistant", None, "<|im_sep|>\n"]
    rows = [
        (
            -number,
            rng.choice([None, *range(-2, 9)]),
            rng.choice(roles),
            make_adversarial_text(),
        )
        for number in rng.choices(range(1, 200), k=1500)
    ]
    rows += [
        (None, 0, "user", None),
        (-500, 0, "assistant", "long " * 200_000),
        *rows[:50],
    ]
    rows += load_sample_rows(
        "conversations", "conv_id", "turn", "role", "text", scale="sf0.01"
    )
    digests_df = compute_conversation_digests(
        format_conversations(make_turns_df(spark, rows))
    )
    assert collect_sorted_rows(digests_df.drop("formatted_chars")) == reference_digests(
        rows
    )


def test_splits_long_conversation_into_bounded_records(spark):
    rows = [
        (1, turn, "assistant" if turn % 3 else "user", str(turn))
        for turn in range(5000)
    ]
    records_df = format_conversations(make_turns_df(spark, rows), turns_per_record=100)
    assert (
        collect_sorted_rows(records_df.select(F.size(parse_turns(col("formatted")))))
        == [(100,)] * 50
    )
    assert collect_sorted_rows(
        compute_conversation_digests(records_df).drop("formatted_chars")
    ) == reference_digests(rows)


def test_digests_are_independent_of_record_size(spark):
    roles = ("user", "assistant")
    rows = [
        (conv_id, turn, roles[turn % 2], f"é{turn}")
        for conv_id in (None, 1, 2)
        for turn in range(9)
    ]
    turns_df = make_turns_df(spark, [*rows, (3, 0, "assistant", None)])
    unsplit_df, split_df = (
        compute_conversation_digests(
            format_conversations(turns_df, turns_per_record=size)
        )
        for size in (100, 2)
    )
    assert (
        collect_sorted_rows(unsplit_df) == collect_sorted_rows(split_df)
        and split_df.count() == 4
    )


def test_text_and_loss_mask_are_independent_of_turn_numbering_and_record_size(spark):
    roles = [
        "user",
        "assistant",
        "assistant",
        "assistant",
        "assistant",
        "user",
        "user",
        "assistant",
    ]
    numberings = [range(8), range(253, 261), range(1000, 9000, 1000)]
    rows = [
        (conv_id, turn, role, "é" * position)
        for conv_id, turn_numbers in enumerate(numberings)
        for position, (turn, role) in enumerate(zip(turn_numbers, roles))
    ]
    texts = defaultdict(str)
    loss_texts = defaultdict(tuple)
    for size in (8, 2):
        for record in sorted(
            format_conversations(
                make_turns_df(spark, rows), turns_per_record=size
            ).collect()
        ):
            texts[size, record.conv_id] += record.formatted
            loss_texts[size, record.conv_id] += tuple(
                record.formatted[start:end] for start, end in record.loss_spans
            )
            assert record.is_whole == (size == 8)
    assert (
        len(texts) == 6
        and len(set(texts.values())) == 1
        and texts[2, 2].count("<|im_start|>") == 4
    )
    assert set(loss_texts.values()) == {
        tuple("é" * position for position in (1, 2, 3, 4, 7))
    }


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    turns_df = create_local_df(
        spark,
        [(1, 0, "user", "hi")],
        "conv_id long, turn long, role string, text string",
    )
    plan = (
        format_conversations(turns_df)._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_empty_input(spark):
    assert (
        compute_conversation_digests(
            format_conversations(make_turns_df(spark, []))
        ).count()
        == 0
    )
