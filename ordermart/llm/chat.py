"""Format conversations and build loss masks for fine-tuning, using only native Spark expressions.

A record is a sequence of messages, each `<|im_start|>role<|im_sep|>text<|im_end|>` plus a newline. Consecutive turns
with the same role are merged into one message, delimited by `<|im_next|>`. Control strings inside roles and texts are
escaped, so user content cannot inject a turn and every record can be parsed back losslessly.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from ordermart.llm.conversations import TURNS_PER_PART, fold_parts, collect_turns

_SPANS_TYPE = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format markers. Each needs two or more characters, none of them `escape`, and must not start with another's suffix."""

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    next_turn: str = "<|im_next|>"
    end: str = "<|im_end|>\n"
    # Control strings from other common templates, which a tokenizer may also treat as special tokens.
    reserved: tuple[str, ...] = (
        "<|",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    escape: str = "\u241b"

    def escaped(self, text: Column) -> Column:
        """Double the escape character, and insert one after the first character of every control string."""
        control_strings = (
            self.start,
            self.separator,
            self.next_turn,
            self.end.rstrip(),
            *self.reserved,
        )
        prefix_pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in control_strings
        )
        return regexp_replace(
            text,
            f"{re.escape(self.escape)}|{prefix_pattern}",
            "$0" + self.escape.replace("\\", "\\\\"),
        )

    def unescaped(self, text: Column) -> Column:
        return regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_record: int = TURNS_PER_PART,
) -> DataFrame:
    """Format turns (`conv_id`, `turn`, `role`, `text`) as records with `conv_id`, `part`, `formatted` and `loss_spans`.

    `loss_spans` holds the `start` and exclusive `end` offsets, in code points, of each text from `trained_role`.
    Conversations with more than `turns_per_record` rows are split into parts of that size, so that no task collects a
    very long one; `is_whole` is true only for unsplit conversations. Concatenating the parts in order gives exactly the
    unsplit text, so a part may start mid-message, in which case `open_role` holds that message's role.

    Null roles and texts become empty strings, and text is never truncated. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are kept. Rows with a null `conv_id` form one conversation. Extra columns are
    ignored, and empty input returns no records.
    """
    role, text = (coalesce(col(name), lit("")).alias(name) for name in ("role", "text"))
    normalized_df = turns_df.select(
        "conv_id", isnull("turn").alias("is_unnumbered"), "turn", role, text
    )
    whole_df, split_df = collect_turns(normalized_df, turns_per_record)
    records_df = whole_df.withColumn("is_whole", lit(True))
    if split_df is not None:
        records_df = records_df.unionByName(split_df.withColumn("is_whole", lit(False)))
    starts_mid_message = expr("before.role <=> turns[0].role")
    ends_mid_message = expr("after.role <=> element_at(turns, -1).role")
    escaped_messages = transform(
        "turns",
        lambda turn: _message_struct(turn.role, array(template.escaped(turn.text))),
    )
    records_df = records_df.withColumn(
        "messages", _merge_adjacent_messages(escaped_messages)
    )

    def render_header(message: Column) -> Column:
        return concat(
            lit(template.start), template.escaped(message.role), lit(template.separator)
        )

    def render_message(message: Column, index: Column) -> Column:
        prefix = when((index == 0) & starts_mid_message, template.next_turn).otherwise(
            render_header(message)
        )
        suffix = when((index == size("messages") - 1) & ends_mid_message, "").otherwise(
            template.end
        )
        return concat(prefix, array_join(message.texts, template.next_turn), suffix)

    def accumulate_message(acc: Column, message: Column) -> Column:
        def accumulate_text(cursor: Column, text: Column) -> Column:
            end = cursor.position + length(text)
            span = struct(cursor.position.alias("start"), end.alias("end"))
            spans = when(
                message.role == trained_role, array_append(cursor.spans, span)
            ).otherwise(cursor.spans)
            return _cursor_struct(end + len(template.next_turn), spans)

        def finish_message(cursor: Column) -> Column:
            return _cursor_struct(
                cursor.position - len(template.next_turn) + len(template.end),
                cursor.spans,
            )

        body_cursor = _cursor_struct(
            acc.position + length(render_header(message)), acc.spans
        )
        return aggregate(message.texts, body_cursor, accumulate_text, finish_message)

    # The cursor adds a header length for every message, so offset its start when the first message has no header.
    start = when(
        starts_mid_message,
        len(template.next_turn) - length(render_header(col("turns")[0])),
    ).otherwise(0)
    spans = aggregate(
        "messages",
        _cursor_struct(start, array().cast(_SPANS_TYPE)),
        accumulate_message,
        lambda acc: acc.spans,
    )
    return records_df.select(
        "conv_id",
        "part",
        array_join(transform("messages", render_message), "").alias("formatted"),
        spans.alias("loss_spans"),
        when(starts_mid_message, col("before.role")).alias("open_role"),
        "is_whole",
    )


def parse_turns(
    formatted: Column,
    template: ChatTemplate = ChatTemplate(),
    open_role: Column | None = None,
) -> Column:
    """Parse a record back into an array of `role` and `text` structs. Turns before the first header use `open_role`."""

    def parse_message(message: Column) -> Column:
        header = substring_index(message, template.separator, 1)
        has_header = message.startswith(template.start)
        header_role = template.unescaped(substring_index(header, template.start, -1))
        role = when(has_header, header_role).otherwise(open_role)
        body = when(has_header, substring_index(message, template.separator, -1))
        body = body.otherwise(substr(message, lit(len(template.next_turn) + 1)))
        texts = split(body, re.escape(template.next_turn))
        return transform(
            texts,
            lambda text: struct(
                role.alias("role"), template.unescaped(text).alias("text")
            ),
        )

    messages = F.filter(
        split(formatted, re.escape(template.end)), lambda message: message != ""
    )
    return flatten(transform(messages, parse_message))


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated."""
    texts = transform(
        spans,
        lambda span: template.unescaped(
            formatted.substr(span.start + 1, span.end - span.start)
        ),
    )
    return array_join(texts, "")


def compute_conversation_digests(
    records_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each conversation from its records, and compute the size and SHA-256 of its turns and its loss text.

    Single-record conversations are hashed without a shuffle. Partial digests cannot be merged, so multi-record
    conversations are shuffled and streamed through the hash in order, one batch at a time. Rows with a null `conv_id`
    form one conversation.
    """
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parsed_df = records_df.withColumn(
        "turns", parse_turns(col("formatted"), template, col("open_role"))
    ).select(
        "conv_id",
        "part",
        "is_whole",
        size("turns").cast("long").alias("n_turns"),
        array_join(lines, "").alias("lines"),
        extract_loss_text(col("formatted"), col("loss_spans"), template).alias("loss"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    whole_df = parsed_df.filter("is_whole").select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    return whole_df.union(
        fold_parts(
            parsed_df.filter("NOT is_whole"),
            _digest_parts,
            whole_df.schema.toNullable(),
        )
    )


def _digest_parts(parts: Iterator[dict]) -> Iterator[tuple]:
    turns_hash = sha256()
    loss_hash = sha256()
    sizes = Counter()
    for part in parts:
        turns_hash.update(part["lines"].encode())
        loss_hash.update(part["loss"].encode())
        sizes.update(
            turns=part["n_turns"],
            loss=len(part["loss"]),
            formatted=part["formatted_chars"],
        )
    yield sizes["turns"], turns_hash.hexdigest(), sizes[
        "loss"
    ], loss_hash.hexdigest(), sizes["formatted"]


def _message_struct(role: Column, texts: Column) -> Column:
    return struct(role.alias("role"), texts.alias("texts"))


def _cursor_struct(position: Column, spans: Column) -> Column:
    return struct(position.alias("position"), spans.alias("spans"))


def _merge_adjacent_messages(messages: Column) -> Column:
    def merge_message(acc: Column, message: Column) -> Column:
        last_message = try_element_at(acc, lit(-1))
        merged_message = _message_struct(
            message.role, concat(last_message.texts, message.texts)
        )
        merged_acc = array_append(F.slice(acc, 1, size(acc) - 1), merged_message)
        return when(last_message.role == message.role, merged_acc).otherwise(
            array_append(acc, message)
        )

    return aggregate(
        messages,
        array().cast("array<struct<role:string,texts:array<string>>>"),
        merge_message,
    )
