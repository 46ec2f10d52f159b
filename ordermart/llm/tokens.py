"""Tokenize text using a `tokenizers` file, with a per-worker cache so that each distinct word is encoded only once.

Common tokenizers never merge across certain boundaries, such as the position before a space. Texts are split at those
boundaries, only uncached words are passed to the tokenizer, and the resulting ids are concatenated. The output is the
same as encoding the full text. For tokenizers without this property, texts are encoded unsplit.
"""

import os
import string
import uuid
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ordermart.llm.batches import (
    to_binary_array,
    from_binary_array,
    get_byte_buffer,
    get_stage_cache,
)

# Word cache capacity. Each entry takes about 150 bytes and stays in memory until the worker runs another stage.
REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 128

_PROBE_TEXT = "It's  a\n\n test,don't (x1.5%)!\tÉté \u00a0 ça,  \n世界 'll we'LL 12 345 a\u0301. \n"


def _build_flag_table(*groups: tuple[int, bytes]) -> bytes:
    return bytes(
        sum(flag for flag, members in groups if byte in members) for byte in range(256)
    )


_GAP, _MARK, _SPACE = 1, 2, 4
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_NON_WHITESPACE_BYTES = _VISIBLE_ASCII + bytes(
    lead for lead in range(0xC3, 0xF5) if lead not in b"\xe1\xe2\xe3\xef"
)
# Per-byte lookup tables: the byte's own class, and the classes of next and previous byte that may start a new word.
_BYTE_KIND_FLAGS = _build_flag_table(
    (_GAP, b" \n"), (_MARK, string.punctuation.encode()), (_SPACE, b" ")
)
_NEXT_BYTE_SPLIT_FLAGS = _build_flag_table(
    (_GAP, _VISIBLE_ASCII), (_MARK, string.ascii_letters.encode())
)
_PREVIOUS_BYTE_SPLIT_FLAGS = _build_flag_table((_SPACE, _NON_WHITESPACE_BYTES))


class TokenEncoder:
    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism, since Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._added = [
            token.content.encode()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self._divider = f"\x01{uuid.uuid4().hex}".encode()
        self.tokenizer.add_special_tokens([self._divider.decode()])
        self._known: dict[bytes, bytes] = {}
        self._cuttable = True
        expected_ids = self.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._cuttable = (
            self.encode(pa.array([_PROBE_TEXT]), 0)[0][:-1].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids, with `end_id` after each text, and the offsets of the texts."""
        data, text_offsets = get_byte_buffer(texts)
        word_offsets = self._cuts(data.tobytes(), text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        lookup = pa.array(
            [
                *self._ids_of(_to_bytes_list(words.dictionary)),
                end_id.to_bytes(4, "little"),
            ],
            pa.large_binary(),
        )
        first_words = np.searchsorted(word_offsets, text_offsets)
        ids, offsets = from_binary_array(
            lookup.take(np.insert(words.indices, first_words[1:], len(lookup) - 1)),
            "<u4",
        )
        return ids, offsets[first_words + np.arange(len(text_offsets))]

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuttable:
            tables = (
                _BYTE_KIND_FLAGS,
                _NEXT_BYTE_SPLIT_FLAGS,
                _PREVIOUS_BYTE_SPLIT_FLAGS,
            )
            kind, split_after, split_before = (
                np.frombuffer(data.translate(table), np.uint8) for table in tables
            )
            is_boundary[1:-2] = kind[1:-1] & (split_after[:-2] | split_before[2:]) != 0
            is_boundary[text_offsets - 1] = False
            # The tokenizer matches added tokens before pre-tokenization, so texts that contain one must not be split.
            for added_token in self._added:
                match_pos = data.find(added_token)
                while match_pos >= 0:
                    next_text_index = np.searchsorted(text_offsets, match_pos, "right")
                    is_boundary[
                        text_offsets[next_text_index - 1] : text_offsets[
                            next_text_index
                        ]
                    ] = False
                    match_pos = data.find(added_token, text_offsets[next_text_index])
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        if len(self._known) > REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so evict the newer half.
            for _ in range(REMEMBERED_WORDS // 2):
                self._known.popitem()
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for i, ids in zip(
                indices, self._from_library([words[i] for i in indices]), strict=True
            ):
                encoded[i] = ids
                if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[words[i]] = ids
        return encoded

    def _from_library(self, words: list[bytes]) -> list[bytes]:
        """Encode many words in one call, using a separator token so that the tokenizer encodes each independently."""
        joined = b"".join(word + self._divider for word in words).decode(
            errors="replace"
        )
        ids = np.array(
            self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids,
            "<u4",
        )
        is_separator = ids == self.vocabulary_size
        offsets = np.append(0, np.flatnonzero(is_separator) - np.arange(len(words)))
        return _to_bytes_list(to_binary_array(ids[~is_separator], offsets))


def _to_bytes_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _get_cached_encoder(tokenizer_json: str) -> TokenEncoder:
    cache = get_stage_cache()
    if tokenizer_json not in cache:
        cache[tokenizer_json] = TokenEncoder(tokenizer_json)
    return cache[tokenizer_json]


def make_encoder_factory(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], TokenEncoder]:
    """Return a function that tasks call to get their worker's cached encoder.

    The tokenizer file (a few megabytes) is broadcast, so executors do not need access to it.
    """
    broadcast_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    return lambda: _get_cached_encoder(broadcast_json.value)
