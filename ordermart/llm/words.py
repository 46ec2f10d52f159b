"""Vectorized tokenization and 64-bit word and n-gram hashing for text batches, with no Python object per word."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from ordermart.llm.batches import offsets_to_segment_ids, get_byte_buffer

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_THRESHOLD = 48


def _build_translation_table(separators: str, lower: bool) -> bytes:
    uppercase = string.ascii_uppercase if lower else ""
    return bytes.maketrans(
        (separators + uppercase).encode(),
        (" " * len(separators) + uppercase.lower()).encode(),
    )


# Translation tables for tokenization. Only A-Z are lowercased, and non-ASCII characters are never separators.
WHITESPACE_TABLE = _build_translation_table(string.whitespace, lower=True)
CASE_SENSITIVE_WHITESPACE_TABLE = _build_translation_table(
    string.whitespace, lower=False
)
ALPHANUMERIC_TABLE = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), lower=True
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(hash_arrays) -> np.ndarray:
    """Combine equal-length hash arrays element-wise. The result depends on the order of the arrays."""
    combined = None
    for hashes in hash_arrays:
        combined = hashes if combined is None else combined * _HASH_MULTIPLIER + hashes
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts stored as flat arrays. Text `i` spans word indices `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        buffer, byte_offsets = get_byte_buffer(texts)
        # Insert a space before each text and after the last, then pad so an 8-byte read from any word stays in bounds.
        data = np.frombuffer(
            np.insert(buffer, byte_offsets, _SPACE)
            .tobytes()
            .translate(translation_table)
            + b" " * 8,
            np.uint8,
        )
        is_word_byte = data != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[0::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, byte_offsets + np.arange(len(byte_offsets))),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        return offsets_to_segment_ids(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        hashes = self.stems(8) + self.lengths.astype(np.uint64) * _HASH_MULTIPLIER
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_THRESHOLD, 8):
            hashes[pending] = mix64(
                hashes[pending]
                ^ self._read(
                    self.starts[pending] + offset, self.lengths[pending] - offset
                )
            )
            pending = pending[self.lengths[pending] > offset + 8]
        for word_index, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + length]
            )
        return hashes

    def stems(self, prefix_length: int) -> np.ndarray:
        """Hash the first `prefix_length` bytes of each word, up to a maximum of 8."""
        return mix64(self._read(self.starts, np.minimum(self.lengths, prefix_length)))

    def grams(self, n: int) -> np.ndarray:
        """Hash every word n-gram, indexed by its first word. Use `whole` to mask out those that span multiple texts."""
        num_ngrams = max(len(self.starts) - n + 1, 0)
        return combine_hashes(
            self.hashes[shift : shift + num_ngrams] for shift in range(n)
        )

    def grams_at(self, positions: np.ndarray, n: int) -> np.ndarray:
        return combine_hashes(self.hashes[positions + shift] for shift in range(n))

    def whole(self, n: int) -> np.ndarray:
        num_ngrams = max(len(self.starts) - n + 1, 0)
        return self.owners[:num_ngrams] == self.owners[n - 1 : n - 1 + num_ngrams]

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(
            (len(self.data) - 7,), "<u8", self.data, strides=(1,)
        )
        return unaligned_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
