"""Pack documents into fixed-length training sequences with minimal padding.

Chunks of equal length are interchangeable, so the packing plan is computed from the length histogram alone, whose size
is bounded by the sequence length rather than the corpus size. Spark then numbers the chunks of each length and joins
them to their slots in the plan.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from ordermart.llm.batches import (
    to_binary_array,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    select_texts,
)
from ordermart.llm.tokens import make_encoder_factory
from ordermart.operators.ordering import Ordered
from ordermart.session import create_local_df
from ordermart.storage import materialize

SEQUENCE_LENGTH = 2048

# A sequence layout as (chunk length, chunk count) pairs, and the number of sequences that use it.
PackingPattern = tuple[tuple[tuple[int, int], ...], int]


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into chunks: `doc_id`, `piece`, `start`, `length` and `ids`.

    Only documents longer than `capacity` are split, and only their first chunk may be shorter than that. `ids` holds
    token ids as little-endian unsigned 32-bit integers. Null or empty text yields only `end_id`. Duplicate rows and
    rows with a null id are processed like any other. Other columns are ignored, and empty input returns no rows.
    """
    get_encoder = make_encoder_factory(documents.sparkSession, tokenizer_file)

    def chunk_batch(batch: pa.RecordBatch) -> list:
        ids, token_offsets = get_encoder().encode(batch["text"], end_id)
        doc_lengths = np.diff(token_offsets)
        chunk_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
        doc_index = offsets_to_segment_ids(chunk_offsets)
        stop = (
            doc_lengths[doc_index]
            - (chunk_offsets[doc_index + 1] - 1 - np.arange(len(doc_index))) * capacity
        )
        start = np.maximum(stop - capacity, 0)
        chunk_index = np.arange(len(doc_index)) - chunk_offsets[doc_index]
        return [
            batch["doc_id"].take(doc_index),
            chunk_index,
            start,
            stop - start,
            to_binary_array(ids, lengths_to_offsets(stop - start)),
        ]

    return map_texts(
        select_texts(documents),
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`. Sequences are filled contiguously from 0.

    `chunks` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises ValueError. Other
    columns are passed through, but existing `sequence_id` and `offset` columns are replaced. Every row gets its own
    slot, including duplicates. Empty input returns no rows.
    """
    row = struct("*").alias("row")
    tiebreaker = monotonically_increasing_id().alias("tie")
    staged = materialize(
        chunks.drop("sequence_id", "offset").select(
            "length", "doc_id", "piece", tiebreaker, row
        )
    )
    if not staged.filter(
        ~coalesce(col("length").between(1, capacity), lit(False))
    ).isEmpty():
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    patterns = plan_sequences(
        dict(staged.groupBy("length").count().collect()), capacity
    )
    schema = "length long, first long, stop long, each long, sequence long, place long"
    # Safe to broadcast: the plan scales with the number of distinct lengths (at most `capacity`), not the chunk count.
    slots = broadcast(create_local_df(chunks.sparkSession, _places(patterns), schema))
    numbered = (
        Ordered.of(staged, ["length"], ["doc_id", "piece", "tie"])
        .numbered("number")
        .rows
    )
    return (
        numbered.join(slots, "length")
        .filter("number >= first AND number < stop")
        .selectExpr(
            "row.*",
            "sequence + (number - first) DIV each AS sequence_id",
            "place + (number - first) % each * length AS offset",
        )
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the chunks from `tokenize_and_chunk`, including `ids`, with `sequence_id` and `offset` from `pack_chunks`.

    Texts are tokenized once, and the chunks are materialized in `work_dir` if given, or else in scratch space. Edge
    cases and empty input are handled as in those two functions.
    """
    chunks = tokenize_and_chunk(documents, tokenizer_file, end_id, capacity)
    chunks = materialize(
        chunks.withColumn("piece_key", monotonically_increasing_id()), work_dir
    )
    # Drop the token ids before packing, so the sorts shuffle only a few numbers per chunk.
    placements = pack_chunks(chunks.drop("ids"), capacity).select(
        "piece_key", "sequence_id", "offset"
    )
    return chunks.join(placements, "piece_key").drop("piece_key")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks with `ids` into one row per sequence: `sequence_id`, `ids`, `lengths` and `doc_ids`."""
    parts = sort_array(collect_list(struct("offset", "length", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    grouped = packed.groupBy("sequence_id").agg(parts)
    lengths = col("parts.length").alias("lengths")
    doc_ids = col("parts.doc_id").alias("doc_ids")
    return grouped.select("sequence_id", ids.alias("ids"), lengths, doc_ids)


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build a packing plan from exact fills first, then pack the remaining chunks with best-fit decreasing.

    Exact fills can use up short chunks needed to pair with long ones, so plain best-fit decreasing is used instead if
    it produces fewer sequences.
    """
    inventory = _LengthInventory(histogram, capacity)
    exact_fills = list(_find_exact_fills(inventory, capacity))
    remaining = {
        int(length): int(inventory.counts[length])
        for length in np.flatnonzero(inventory.counts)
    }
    plans = exact_fills + _best_fit_decreasing(
        remaining, capacity
    ), _best_fit_decreasing(histogram, capacity)
    return min(plans, key=lambda plan: sum(num_sequences for _, num_sequences in plan))


class _LengthInventory:
    """Remaining chunk counts by length, with an index of how many lengths, pairs and triples add up to each sum."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        singles = (self.counts > 0).astype(np.int64)
        pairs = np.convolve(singles, singles)[: capacity + 1]
        triples = np.convolve(pairs, singles)[: capacity + 1]
        self.sums = [
            (np.arange(capacity + 1) == 0).astype(np.int64),
            singles,
            pairs,
            triples,
        ]

    def complement(
        self, gap: int, num_chunks: int, reserved: Counter, min_length: int = 1
    ) -> list[int] | None:
        """Find `num_chunks` lengths that sum to `gap`, excluding `reserved` chunks, or return None.

        Longer chunks are preferred, to save short ones for later.
        """
        if num_chunks == 0:
            return [] if gap == 0 else None
        if not self.sums[num_chunks][gap]:
            return None
        lengths = np.arange(gap // num_chunks, min_length - 1, -1)
        for length in lengths[
            (self.counts[lengths] > 0) & (self.sums[num_chunks - 1][gap - lengths] > 0)
        ].tolist():
            if self.counts[length] > reserved[length]:
                rest = self.complement(
                    gap - length, num_chunks - 1, reserved + Counter([length]), length
                )
                if rest is not None:
                    return [length, *rest]
        return None

    def consume(self, layout: Counter) -> PackingPattern:
        """Fill as many sequences as possible with `layout` and remove their chunks from the inventory."""
        num_sequences = min(
            int(self.counts[length]) // per_sequence
            for length, per_sequence in layout.items()
        )
        for length, per_sequence in layout.items():
            self.counts[length] -= per_sequence * num_sequences
            if not self.counts[length]:
                self._forget(length)
        return tuple(layout.items()), num_sequences

    def _forget(self, length: int) -> None:
        # Subtract the ordered tuples that contain `length` once, twice or three times from the sum index.
        for size, coefficients in ((1, (1,)), (2, (2, 1)), (3, (3, 3, 1))):
            for occurrences, coefficient in enumerate(coefficients, 1):
                shifted = self.sums[size][occurrences * length :]
                shifted -= coefficient * self.sums[size - occurrences][: len(shifted)]


def _find_exact_fills(
    inventory: _LengthInventory, capacity: int
) -> Iterator[PackingPattern]:
    for length in range(capacity, 0, -1):
        while inventory.counts[length]:
            # Start with several chunks of this length if it is too short for three more to fill the sequence.
            layout = Counter(
                {
                    length: min(
                        max(capacity // length - 3, 1), int(inventory.counts[length])
                    )
                }
            )
            gap = capacity - length * layout[length]
            fills = (
                inventory.complement(gap, num_chunks, layout) for num_chunks in range(4)
            )
            fill = next((lengths for lengths in fills if lengths is not None), None)
            if fill is None:
                break
            yield inventory.consume(layout + Counter(fill))


def _best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing over groups of sequences with the same layout, sorted by free space."""
    groups = [(capacity, (), sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            free_space, layout, num_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, count)
            num_filled = min(num_sequences, count // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    (*layout, (length, per_sequence)),
                    num_filled,
                ),
            )
            if num_filled < num_sequences:
                insort(groups, (free_space, layout, num_sequences - num_filled))
            count -= per_sequence * num_filled
    return [(layout, num_sequences) for _, layout, num_sequences in groups if layout]


def _places(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a row per pattern and length that maps a range of per-length row numbers to sequence ids and offsets."""
    assigned_counts, sequence_id = defaultdict(int), 0
    for layout, num_sequences in patterns:
        offset = 0
        for length, per_sequence in layout:
            first_row = assigned_counts[length] + 1
            assigned_counts[length] += per_sequence * num_sequences
            yield length, first_row, assigned_counts[
                length
            ] + 1, per_sequence, sequence_id, offset
            offset += length * per_sequence
        sequence_id += num_sequences
