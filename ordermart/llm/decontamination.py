"""Detect benchmark contamination in training documents using winnowing.

The fingerprint of a window of words is the minimum hash of its n-grams. Adjacent windows usually share a fingerprint,
so there are few distinct ones, and identical windows always do, so no match of at least a window's length is missed
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003).

Document fingerprints are prefiltered against a bitmap of benchmark fingerprints. Those that pass are expanded to their
candidate windows, which are joined with the benchmark windows. The bitmap's size is capped, so a very large benchmark
only raises the false positive rate and sends more candidates to the regular join.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
    zip_with,
)

from ordermart.llm.batches import map_texts, select_texts
from ordermart.llm.words import ALPHANUMERIC_TABLE, Words
from ordermart.operators.joins import salted_lookup
from ordermart.storage import materialize

BITS_PER_FINGERPRINT = 512
LARGEST_BITMAP_BITS = 1 << 28

_SPANS_TYPE = "array<struct<start:long,stop:long>>"


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 10,
    ngram_size: int = 5,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A word is a hit if it is
    inside an exact match of `window_size` consecutive words of a benchmark item (`item_id`, `text`), or of an entire
    shorter item. `spans` holds the ranges of hits as zero-based word indices with an exclusive stop. Windows are
    compared by two 64-bit hashes.

    Null and empty texts have no words and never match. Every input row produces one output row, even if its ID is null
    or duplicated. Duplicate items count once, and items with a null ID produce hits but are omitted from `item_ids`.
    Runtime for a very long text is proportional to its hits. Extra columns are ignored, and empty input returns no rows.
    """
    item_windows_df = materialize(
        _build_benchmark_windows(benchmark_df, window_size, ngram_size).distinct()
    )
    window_lengths = [
        row.length for row in item_windows_df.select("length").distinct().collect()
    ]
    bitmap_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        _build_fingerprint_bitmap(item_windows_df)
    )

    def prefilter_batch(batch: pa.RecordBatch) -> list:
        words = Words.of(batch["text"], ALPHANUMERIC_TABLE)
        return [
            batch["doc_id"],
            words.counts,
            _find_candidate_windows(
                words, window_lengths, ngram_size, bitmap_broadcast.value
            ),
        ]

    candidate_type = "struct<start:long,length:long,fingerprint:long,content:long>"
    candidates_df = map_texts(
        select_texts(documents_df),
        prefilter_batch,
        f"doc_id long, n_words long, suspects array<{candidate_type}>",
    )
    candidates_df = materialize(
        candidates_df.withColumn("row", monotonically_increasing_id())
    )
    lookup_df = item_windows_df.withColumnsRenamed(
        {"fingerprint": "item_fingerprint", "length": "item_length"}
    )
    hits_df = salted_lookup(
        candidates_df.select("row", inline("suspects")), lookup_df, "content", "inner"
    )
    hit_windows = collect_set(struct("start", "length"))
    word_indices = flatten(
        transform(
            hit_windows,
            lambda hit: sequence(hit["start"], hit["start"] + hit["length"] - 1),
        )
    )
    matches_df = (
        hits_df.filter("fingerprint = item_fingerprint AND length = item_length")
        .groupBy("row")
        .agg(
            sort_array(array_distinct(word_indices)).alias("words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    matches_df = matches_df.select(
        "row", _consecutive_ranges(col("words")).alias("spans"), "item_ids"
    )
    spans = coalesce("spans", array().cast(_SPANS_TYPE))
    return candidates_df.join(matches_df, "row", "left").select(
        "doc_id",
        "n_words",
        aggregate(
            spans, lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
        ).alias("n_hit"),
        spans.alias("spans"),
        coalesce(
            "item_ids", array().cast(matches_df.schema["item_ids"].dataType)
        ).alias("item_ids"),
        col("spans").isNotNull().alias("contaminated"),
    )


def _winnow(
    words: Words,
    length: int,
    ngram_size: int,
    predicate: Callable[[np.ndarray], np.ndarray] | None = None,
) -> tuple:
    """Return the start, fingerprint and content hash of each `length`-word window whose fingerprint passes `predicate`."""
    ngram_size, num_windows = min(ngram_size, length), max(
        len(words.starts) - length + 1, 0
    )
    ngram_hashes = words.grams(ngram_size)
    fingerprints = reduce(
        np.minimum,
        (
            ngram_hashes[shift : shift + num_windows]
            for shift in range(length - ngram_size + 1)
        ),
    )
    mask = words.whole(length)
    if predicate and num_windows:
        run_starts = np.flatnonzero(
            np.append(True, fingerprints[1:] != fingerprints[:-1])
        )
        mask &= np.repeat(
            predicate(fingerprints[run_starts]), np.diff(run_starts, append=num_windows)
        )
    starts = np.flatnonzero(mask)
    return (
        starts,
        fingerprints[starts].view(np.int64),
        words.grams_at(starts, length).view(np.int64),
    )


def _build_benchmark_windows(
    benchmark_df: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    def extract_windows(batch: pa.RecordBatch) -> list:
        words = Words.of(batch["text"], ALPHANUMERIC_TABLE)
        window_lengths = np.minimum(words.counts, window_size)
        chunks = []
        for length in {window_size, *window_lengths.tolist()} - {0}:
            starts, fingerprints, content_hashes = _winnow(words, length, ngram_size)
            row_indices = words.owners[starts]
            chunk = np.stack(
                [
                    row_indices,
                    np.full(len(row_indices), length),
                    fingerprints,
                    content_hashes,
                ]
            )
            chunks.append(chunk[:, window_lengths[row_indices] == length])
        row_indices, *window_columns = np.concatenate(chunks, axis=1)
        return [batch["item_id"].take(row_indices), *window_columns]

    id_type = benchmark_df.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, length long, fingerprint long, content long"
    return map_texts(benchmark_df.select("item_id", "text"), extract_windows, schema)


def _build_fingerprint_bitmap(items: DataFrame) -> np.ndarray:
    num_bits = min(
        1 << (max(items.count(), 1) * BITS_PER_FINGERPRINT).bit_length(),
        LARGEST_BITMAP_BITS,
    )
    bit_indices_df = items.select(
        col("fingerprint").bitwiseAND(num_bits - 1).alias("bit")
    )
    cells_df = bit_indices_df.groupBy(expr("bit DIV 64 AS cell")).agg(
        expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    )
    nonzero_cells = cells_df.toArrow()
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _find_candidate_windows(
    words: Words, window_lengths: list[int], ngram_size: int, bitmap: np.ndarray
) -> pa.Array:
    def is_in_bitmap(fingerprints: np.ndarray) -> np.ndarray:
        bit_indices = fingerprints.view(np.int64) & (len(bitmap) * 8 - 1)
        return (bitmap[bit_indices >> 3] >> (bit_indices & 7)) & 1 == 1

    chunks = [np.empty((4, 0), np.int64)]
    for length in window_lengths:
        starts, fingerprints, content_hashes = _winnow(
            words, length, ngram_size, is_in_bitmap
        )
        chunks.append(
            np.stack(
                [starts, np.full(len(starts), length), fingerprints, content_hashes]
            )
        )
    windows = np.concatenate(chunks, axis=1)
    starts, *window_columns = np.ascontiguousarray(windows[:, np.argsort(windows[0])])
    columns = [starts - words.offsets[words.owners[starts]], *window_columns]
    candidates = pa.StructArray.from_arrays(
        columns, ["start", "length", "fingerprint", "content"]
    )
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(starts, words.offsets), pa.int32()), candidates
    )


def _consecutive_ranges(numbers: Column) -> Column:
    """Return the `start` and exclusive `stop` of each consecutive run in an array of distinct, ascending numbers."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            numbers,
            lambda number, index: ~get(numbers, index + step).eqNullSafe(number + step),
        )

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("stop")),
    )
