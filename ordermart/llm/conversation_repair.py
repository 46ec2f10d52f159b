"""Repair conversations with minimum-cost edits, leaving an optional system turn and alternating user/assistant turns.

A row is kept (K), relabelled with the expected role (R) or deleted (D), and an empty turn may be inserted (I). These
edit codes form the audit string, and cost ties are broken by the smallest audit in ASCII order. The optimal edit script
is found by dynamic programming over the states of the role pattern.

Long conversations are split into parts that are solved in parallel for every possible entry state. Only a few costs per
part are shuffled to a single task, where the same search selects among them. The result matches an unsplit search.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import lru_cache, partial
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    lit,
    sha2,
    transform,
)

from ordermart.llm.batches import map_partitions
from ordermart.llm.conversations import (
    PART_KEY,
    TURNS_PER_PART,
    fold_parts,
    collect_turns,
)
from ordermart.llm.trails import Trail, SearchPath, relax_state
from ordermart.operators.joins import lookup
from ordermart.storage import materialize

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITESPACE, _SENTENCE_ENDS = " \t\n\v\f\r", ".!?"
_VALID_ROLE_PAIRS = ("su", "ua", "au")

# State machine for (s?(ua)+)? over role initials. _AFTER_USER is last so that one ordered pass can chain insertions.
_STATES = _START, _AFTER_SYSTEM, _AFTER_ASSISTANT, _AFTER_USER = range(4)
_TRANSITIONS = {
    _START: {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    _AFTER_SYSTEM: {"u": _AFTER_USER},
    _AFTER_ASSISTANT: {"u": _AFTER_USER},
    _AFTER_USER: {"a": _AFTER_ASSISTANT},
}
_ACCEPTING_STATES = (_START, _AFTER_ASSISTANT)

_REPAIRED_SCHEMA = (
    "conv_id long, part long, turns array<struct<turn:long,role:string,text:string>>, audit string, "
    + ", ".join(f"{name} long" for name in COUNT_COLUMNS)
)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for a truncated row that is not deleted. Keeping a row has no base cost."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class EditScript(NamedTuple):
    """The edits for one part, with their total cost and exit state."""

    audit: str
    cost: int
    exit: int


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair turns (`conv_id`, `turn`, `role`, `text`), returning one row per part of up to `turns_per_part` turns.

    The output has `conv_id`, `part` (zero-based), the repaired `turns` (inserted turns have a null number), `audit`,
    `cost` and `is_whole`, which is true for unsplit conversations. It also counts missing turn numbers (`gaps`), invalid
    adjacent role pairs (`illegal`), and each row's first fault: `blank`, `duplicate` (same role and text as an earlier
    row) or `truncated` (not ending in one of `.!?`). Blank and duplicate rows are always deleted. Concatenating or
    summing a conversation's parts gives the same result for any `turns_per_part`.

    Null roles and texts become empty strings, and texts of any length are read in full. Null turn numbers sort first
    and ties are broken by role and text, so a repeated row counts as a duplicate. Rows with a null `conv_id` form one
    conversation. Extra columns are ignored, and empty input returns no rows.
    """
    normalized_df = turns_df.selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    whole_df, split_df = collect_turns(normalized_df, turns_per_part)

    def repair_parts(parts: DataFrame, is_whole: bool) -> DataFrame:
        return map_partitions(
            parts, partial(_repair_batches, costs), _REPAIRED_SCHEMA
        ).withColumn("is_whole", lit(is_whole))

    result_df = repair_parts(
        whole_df.withColumns({"entry": lit(_START), "choice": lit(0)}), True
    )
    if split_df is None:
        return result_df
    split_df = lookup(
        split_df,
        materialize(_find_first_occurrences(split_df, turns_per_part)),
        PART_KEY,
        match_nulls=True,
    )
    split_df = split_df.withColumn("firsts", coalesce("firsts", array()))
    options_schema = (
        "conv_id long, part long, routes array<array<struct<cost:long,exit:int>>>"
    )
    options_df = map_partitions(
        split_df, partial(_compute_script_options, costs), options_schema
    )
    choices_df = fold_parts(
        options_df,
        _choose_edit_scripts,
        "conv_id long, part long, entry int, choice int",
    )
    return result_df.union(
        repair_parts(
            lookup(split_df, choices_df, PART_KEY, "inner", match_nulls=True), False
        )
    )


def build_repair_report(
    repaired_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Summarize `repair_conversations` output per conversation: counts, `audit`, and SHA-256 of the `role:text` lines.

    Any `conv_id` found only in `expected_df` is reported with zero counts, an empty audit and the empty-string digest.
    Partial digests cannot be merged, so the parts of a long conversation are streamed through the hash in order.
    """
    lines = array_join(
        transform("turns", lambda turn: concat_ws(":", turn.role, turn.text)), "\n"
    )
    parts_df = repaired_df.withColumn("lines", lines).drop("turns")
    report_df = parts_df.filter("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )
    report_df = report_df.union(
        fold_parts(
            parts_df.filter("NOT is_whole"),
            _summarize_parts,
            report_df.schema.toNullable(),
        )
    )
    if expected_df is None:
        return report_df
    expected_ids_df = expected_df.selectExpr(
        "bigint(conv_id) AS expected_id"
    ).distinct()
    joined_df = report_df.join(expected_ids_df, expr("conv_id <=> expected_id"), "full")
    joined_df = joined_df.withColumn(
        "conv_id", coalesce("conv_id", "expected_id")
    ).drop("expected_id")
    return joined_df.fillna(
        {
            **dict.fromkeys(COUNT_COLUMNS, 0),
            "audit": "",
            "repaired_sha256": sha256().hexdigest(),
        }
    )


@lru_cache(maxsize=1024)
def cheapest_routes(
    shape: tuple[tuple[str, str | None], ...],
    entry: int = _START,
    is_last: bool = True,
    costs: EditCosts = EditCosts(),
) -> list[EditScript]:
    """Return the cheapest edit script per exit state, sorted by audit. `shape` holds each row's role initial and fault.

    For the last part of a conversation, only the best script ending in an accepting state is returned. In other parts,
    an insertion belongs to the row that follows it. No audit of a part is therefore a prefix of another, so their sort
    order is preserved when later parts are appended.
    """
    best_paths = {entry: SearchPath(0, Trail())}
    for role_initial, fault in shape:
        next_paths = {}
        penalty = costs.truncated if fault == TRUNCATED else 0
        for state, path in _with_insertions(best_paths, costs).items():
            relax_state(next_paths, state, path, "D", costs.delete)
            if fault not in (BLANK, DUPLICATE):
                if role_initial in _TRANSITIONS[state]:
                    relax_state(
                        next_paths,
                        _TRANSITIONS[state][role_initial],
                        path,
                        "K",
                        penalty,
                    )
                relax_state(
                    next_paths,
                    _state_after_expected_role(state),
                    path,
                    "R",
                    costs.rerole + penalty,
                )
        best_paths = next_paths
    if is_last:
        final_state = min(
            (
                state
                for state in _with_insertions(best_paths, costs)
                if state in _ACCEPTING_STATES
            ),
            key=best_paths.get,
        )
        best_paths = {final_state: best_paths[final_state]}
    return sorted(
        EditScript("".join(path.trail.letters()), path.cost, state)
        for state, path in best_paths.items()
    )


def _expected_role(state: int) -> str:
    return "assistant" if state == _AFTER_USER else "user"


def _state_after_expected_role(state: int) -> int:
    return _TRANSITIONS[state][_expected_role(state)[0]]


def _with_insertions(
    best_paths: dict[int, SearchPath], costs: EditCosts
) -> dict[int, SearchPath]:
    for state in _STATES:
        if state in best_paths:
            relax_state(
                best_paths,
                _state_after_expected_role(state),
                best_paths[state],
                "I",
                costs.insert,
            )
    return best_paths


def _find_first_occurrences(parts: DataFrame, part_size: int) -> DataFrame:
    """Return `firsts` per part: the indices of rows whose role and text do not occur earlier in the conversation."""
    exploded_df = parts.selectExpr(*PART_KEY, "posexplode(turns) AS (place, row)")
    by_content = exploded_df.groupBy("conv_id", "row.role", sha2("row.text", 256))
    first_positions_df = by_content.agg(
        F.min(col("part") * part_size + col("place")).alias("position")
    )
    by_part = first_positions_df.groupBy(
        "conv_id", expr(f"position DIV {part_size}").alias("part")
    )
    return by_part.agg(collect_list(col("position") % part_size).alias("firsts"))


def _part_signature(part: dict) -> tuple[tuple[str, str | None], ...]:
    """Return each row's role initial and first fault. Unsplit conversations compute their first occurrences locally."""
    indexed_rows = list(enumerate(part["turns"]))
    if "firsts" in part:
        first_indices = set(part["firsts"])
    else:
        first_indices = set(
            {
                (row["role"], row["text"]): index
                for index, row in reversed(indexed_rows)
            }.values()
        )

    def detect_fault(index: int, text: str) -> str | None:
        if not (last_char := text.rstrip(_WHITESPACE)[-1:]):
            return BLANK
        if index not in first_indices:
            return DUPLICATE
        return None if last_char in _SENTENCE_ENDS else TRUNCATED

    return tuple(
        (row["role"][:1], detect_fault(index, row["text"]))
        for index, row in indexed_rows
    )


def _compute_script_options(
    costs: EditCosts, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Compute the cost and exit state of each candidate edit script, for every part and entry state."""

    def compute_part_options(part: dict) -> list:
        find_scripts = partial(
            cheapest_routes,
            _part_signature(part),
            is_last=part["after"] is None,
            costs=costs,
        )
        return [
            [(script.cost, script.exit) for script in find_scripts(entry)]
            for entry in _STATES
        ]

    return (
        [
            batch["conv_id"],
            batch["part"],
            list(map(compute_part_options, batch.to_pylist())),
        ]
        for batch in batches
    )


def _choose_edit_scripts(parts: Iterator[dict]) -> Iterator[tuple[int, int, int]]:
    """Choose each part's entry state and edit script. Candidates are sorted by audit, so their index breaks ties."""
    best_paths = {_START: SearchPath(0, Trail())}
    for part in parts:
        next_paths = {}
        for state, path in best_paths.items():
            for choice, script in enumerate(part["routes"][state]):
                relax_state(
                    next_paths, script["exit"], path, (choice, state), script["cost"]
                )
        best_paths = next_paths
    return (
        (part, entry, choice)
        for part, (choice, entry) in enumerate(min(best_paths.values()).trail.letters())
    )


def _repair_batches(
    costs: EditCosts, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    def repair_part(part: dict) -> tuple:
        signature = _part_signature(part)
        script = cheapest_routes(
            signature, part["entry"], part["after"] is None, costs
        )[part["choice"]]
        rows = [row for row in (part["before"], *part["turns"]) if row]
        turn_numbers = [row["turn"] for row in rows if row["turn"] is not None]
        gap_count = sum(
            max(curr - prev - 1, 0) for prev, curr in pairwise(turn_numbers)
        )
        fault_counts = (
            sum(fault == fault_type for _, fault in signature) for fault_type in FAULTS
        )
        illegal_count = sum(
            prev["role"][:1] + curr["role"][:1] not in _VALID_ROLE_PAIRS
            for prev, curr in pairwise(rows)
        )
        repaired_turns = list(_apply_edits(part["turns"], script.audit, part["entry"]))
        return (
            part["conv_id"],
            part["part"],
            repaired_turns,
            script.audit,
            gap_count,
            *fault_counts,
            illegal_count,
            script.cost,
        )

    return (
        list(zip(*map(repair_part, batch.to_pylist())))
        for batch in batches
        if batch.num_rows
    )


def _apply_edits(rows: Sequence[dict], audit: str, state: int) -> Iterator[dict]:
    row_iter = iter(rows)
    for edit in audit:
        row = {"turn": None, "text": ""} if edit == "I" else next(row_iter)
        if edit != "D":
            row = row if edit == "K" else {**row, "role": _expected_role(state)}
            state = _TRANSITIONS[state][row["role"][0]]
            yield row


def _summarize_parts(parts: Iterator[dict]) -> Iterator[tuple]:
    counts, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        sha256(),
        b"",
    )
    for part in parts:
        counts = {name: count + part[name] for name, count in counts.items()}
        audits.append(part["audit"])
        if part["lines"]:
            digest.update(separator + part["lines"].encode())
            separator = b"\n"
    yield *counts.values(), "".join(audits), digest.hexdigest()
