"""Tests for encoding, sequence packing and token files, using full-text tokenization as the reference."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from ordermart.llm import tokens
from ordermart.llm.packing import (
    _best_fit_decreasing,
    tokenize_and_chunk,
    assemble_sequences,
    pack_chunks,
    plan_sequences,
)
from ordermart.llm.queries import (
    packed_documents,
    token_file_round_trip,
    resolve_tokenizer_path,
)
from ordermart.llm.token_files import TokenFile, read_token_files, write_token_files
from ordermart.session import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, load_sample_rows
from tests.support import get_data_folder, sort_rows, collect_sorted_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_token_ids(name: str, text: str | None, end_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(4)
    alphabet = [
        *" \n\t\r'sltdaZ1.,!|<>é世  \u0085́\x1c\x00\x01Σİ",
        "'s",
        "'ll",
        "<|endoftext|>",
        "  ",
    ]
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 14))) for _ in range(count)]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_word_cache_matches_full_text_encoding_after_eviction(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 500)
    encoder = tokens.TokenEncoder(tokenizer(name).to_str())
    texts = generate_edge_case_texts(20_000)
    for batch in (texts[:10_000], texts[10_000:], [], [""]):
        ids, offsets = encoder.encode(pa.array(batch, pa.string()), 7)
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == [encode_token_ids(name, t, 7) for t in batch]


def test_falls_back_to_full_text_when_tokenizer_merges_across_words():
    no_split_tokenizer = Tokenizer.from_str(tokenizer(BYTES).to_str())
    no_split_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    for text in ("one,two\nthree", "a.b"):
        ids, _ = tokens.TokenEncoder(no_split_tokenizer.to_str()).encode(
            pa.array([text]), 0
        )
        assert (
            ids[:-1].tolist()
            == no_split_tokenizer.encode(text, add_special_tokens=False).ids
        )


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = encode_token_ids(BYTES, text, 0)
        for chunk_index, stop in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(stop - capacity, 0)
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    stop - start,
                    token_ids_to_bytes(ids[start:stop]),
                )
            )
    return chunks


def get_sequence_sizes(packed_df) -> list[int]:
    sizes = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    return list(sizes.values())


def test_packing_sample_documents_is_lossless_and_near_optimal(spark):
    packed_df = packed_documents(spark, get_data_folder("sf0.01"))
    chunks = expected_pieces(
        load_sample_rows("documents", "doc_id", "text", scale="sf0.01"), 2048
    )
    expected = sort_rows((*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks)
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    sizes = get_sequence_sizes(packed_df)
    assert max(sizes) <= 2048 and len(sizes) <= math.ceil(sum(sizes) / 2048) + 1


def test_packs_and_assembles_edge_cases_and_skewed_lengths(spark, as_if_large):
    rows = (
        EDGE_CASE_ROWS
        + [(doc_id, "same length") for doc_id in range(300)]
        + [(500, " a" * 63), (501, " a" * 64)]
    )
    packed_df = pack_chunks(
        tokenize_and_chunk(
            make_documents_df(spark, rows), resolve_tokenizer_path(BYTES), 0, 64
        ).selectExpr("*", "1 AS offset", "2 AS first"),
        64,
    )
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(expected_pieces(rows, 64))
    assert max(get_sequence_sizes(packed_df)) == 64
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset : 4 * offset + len(ids)] == ids


def test_exact_fit_uses_fewer_sequences_than_best_fit_decreasing():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert sum(count for _, count in plan_sequences(histogram, 100)) == 900
    assert sum(count for _, count in _best_fit_decreasing(histogram, 100)) == 1100


def test_plan_assigns_each_chunk_exactly_once():
    rng = random.Random(5)
    for _ in range(300):
        capacity = rng.choice([1, 2, 7, 32, 100])
        histogram = {
            rng.randint(1, capacity): rng.choice([1, 1, 2, 3, 1000])
            for _ in range(rng.randint(0, 20))
        }
        assigned_counts = Counter()
        for pattern, num_sequences in plan_sequences(histogram, capacity):
            assert (
                num_sequences > 0
                and sum(length * count for length, count in pattern) <= capacity
            )
            for length, count in pattern:
                assigned_counts[length] += count * num_sequences
        assert assigned_counts == histogram


@pytest.mark.parametrize("length", [0, 2049, None])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 2048"):
        pack_chunks(
            create_local_df(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            )
        )


def expected_documents(rows: list[tuple]) -> list[tuple]:
    documents, start = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = encode_token_ids(WORDS, text, 2)
        documents.append((doc_id, start, len(ids), token_ids_to_bytes(ids)))
        start += len(ids)
    return documents


def test_sample_documents_round_trip_through_token_files(spark):
    expected = expected_documents(load_sample_rows("documents", "doc_id", "text"))
    assert collect_sorted_rows(
        token_file_round_trip(spark, get_data_folder("sf0.001"))
    ) == [(*row[:3], zlib.crc32(row[3])) for row in expected]


def test_token_files_support_random_access_and_ignore_orphaned_files(
    spark, as_if_large, tmp_path
):
    # '#' encodes to id 2, which is also the end id, so document boundaries cannot be inferred from token ids alone.
    rows = (
        EDGE_CASE_ROWS
        + [(doc_id, f"#{'a ' * (doc_id % 40)}##") for doc_id in range(200)]
        + [(9500, "long " * 500_000), (9501, "")]
    )
    manifest = write_token_files(
        make_documents_df(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(WORDS),
        2,
        sequence_length=16,
    )
    (tmp_path / "tokens-000000-lost.arrows").write_bytes(
        b"what a lost task might leave"
    )
    expected = expected_documents(rows)
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == sort_rows(
        expected
    )

    shards = manifest.orderBy("shard").collect()
    token_stream = []
    assert len(shards) > 1
    for shard in shards:
        sequences = TokenFile(str(Path(tmp_path, shard.file)))
        assert len(sequences) == shard.n_sequences
        for ids, mask in map(sequences.__getitem__, range(len(sequences))):
            assert len(ids) == len(mask) == 16 and not ids.flags.owndata
            token_stream.append(ids[mask])
    assert np.concatenate(token_stream).astype("<u4").tobytes() == b"".join(
        row[3] for row in expected
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        pack_chunks(
            tokenize_and_chunk(
                make_documents_df(spark, []), resolve_tokenizer_path(BYTES), 0
            )
        ).count()
        == 0
    )
    assert (
        write_token_files(
            make_documents_df(spark, []),
            str(tmp_path),
            resolve_tokenizer_path(WORDS),
            2,
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
