"""Shingle sets and prefix-filtering signatures. Similar sets are guaranteed to share at least one signature.

The signatures follow Wang et al., "Local Similarity Search for Unstructured Text" (2016). Shingles are ordered by
ascending document frequency. A set missing at most `m` of another's shingles must contain one of its first `m + 1`.
Rare shingles in that prefix are indexed individually. Frequent ones would generate too many candidate pairs, so they
are indexed in combinations of `k`, and the prefix is extended by the `k - 1` shingles per class that can be shared
without forming a combination.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa

from ordermart.llm.batches import lengths_to_offsets, slice_batches
from ordermart.llm.words import WHITESPACE_TABLE, Words, combine_hashes, mix64

# A shingle's level is the bit length of its document frequency. These are the minimum levels at which shingles are
# indexed in pairs and in triples.
COMBINATION_LEVEL_THRESHOLDS = (6, 10)
_SHINGLES_PER_CLASS = 3


def compute_shingle_sets(
    texts: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes in one flat array, along with per-text offsets."""
    shingle_sets = []
    for batch in slice_batches(texts.to_batches()):
        words = Words.of(batch["text"], WHITESPACE_TABLE)
        ngrams = words.grams(shingle_size)
        for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if stop - start >= shingle_size:
                hashes = np.sort(ngrams[start : stop - shingle_size + 1])
                shingle_sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
            else:
                shingle_sets.append(
                    words.grams_at(np.array([start]), stop - start)
                    if stop > start
                    else ngrams[:0]
                )
    return np.concatenate([np.empty(0, np.uint64), *shingle_sets]), lengths_to_offsets(
        [len(hashes) for hashes in shingle_sets]
    )


def max_missing_shingles(set_size: int, threshold: Fraction) -> int:
    """Return how many of a set's shingles another set can be missing while still meeting the similarity threshold."""
    return set_size - math.ceil(threshold * set_size)


def compute_signatures(
    shared_shingles: np.ndarray, levels: np.ndarray, set_size: int, threshold: Fraction
) -> np.ndarray:
    """Compute a set's signatures from `shared_shingles` (those also in other sets) and their frequency `levels`.

    Shingles unique to the set sort first and need no signature. The partitioning of frequent shingles into classes
    depends on the smaller set of a pair, so signatures are generated for every size scale that set could have.
    """
    required_hits = (
        max_missing_shingles(set_size, threshold)
        + 1
        - (set_size - len(shared_shingles))
    )
    order = np.lexsort((shared_shingles, levels))
    scales = range(
        math.ceil(threshold * set_size).bit_length() - 1, set_size.bit_length()
    )
    signatures = [
        part
        for scale in scales
        for part in _prefix_signatures(
            shared_shingles[order], levels[order], required_hits, 1 << scale, threshold
        )
    ]
    return np.unique(np.concatenate(signatures)).view(np.int64)


def _prefix_signatures(
    sorted_shingles: np.ndarray,
    levels: np.ndarray,
    required_hits: int,
    scale: int,
    threshold: Fraction,
) -> Iterator[np.ndarray]:
    # Larger sets use more classes to limit the number of combinations, but the prefix must fit in the minimum overlap.
    extension_per_class = sum(range(1, len(COMBINATION_LEVEL_THRESHOLDS) + 1))
    target_classes = math.ceil((1 - threshold) * scale / _SHINGLES_PER_CLASS)
    num_classes = min(
        target_classes, (math.ceil(threshold * scale) - 1) // extension_per_class
    )
    prefix_length = required_hits + num_classes * extension_per_class
    sorted_shingles = sorted_shingles[:prefix_length]
    widths = 1 + np.searchsorted(
        COMBINATION_LEVEL_THRESHOLDS, levels[:prefix_length], "right"
    ) * (num_classes > 0)
    shingles_by_class, rare_shingles = {}, []
    for shingle, width in zip(sorted_shingles.tolist(), widths.tolist()):
        group = (
            shingles_by_class.setdefault((width, shingle % num_classes), [])
            if width > 1
            else rare_shingles
        )
        group.append(shingle)
        required_hits -= len(group) >= width
        if not required_hits:
            break
    yield mix64(np.array(rare_shingles, np.uint64))
    for (width, _), group in shingles_by_class.items():
        if len(group) >= width:
            yield combine_hashes(
                np.array(group, np.uint64)[_combination_indices(len(group), width)]
            )


@cache
def _combination_indices(count: int, width: int) -> np.ndarray:
    return np.array(list(combinations(range(count), width))).T
