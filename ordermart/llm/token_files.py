"""Store token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map and index.

An output folder contains one shard per `doc_id` range and a Parquet `manifest` that lists the shards in order. Each
row of a shard is one sequence:

- `input_ids`: a fixed-size list of 16-bit token ids, or 32-bit ids for larger vocabularies;
- `mask`: a fixed-size list of booleans, false only for the padding in a shard's last sequence;
- `doc_ids` and `doc_ends`: the documents that end in this sequence and their exclusive end offsets.

Each task attempt writes to a unique file name, and Spark commits the manifest. Orphaned files from lost executors are
therefore never listed or read.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, xxhash64

from ordermart.llm.batches import (
    to_binary_array,
    from_binary_array,
    map_partitions,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_batches,
    select_texts,
)
from ordermart.llm.packing import SEQUENCE_LENGTH, assemble_sequences, pack_documents
from ordermart.llm.tokens import make_encoder_factory
from ordermart.storage import qualify_path, working_folder

_MANIFEST_SCHEMA = (
    "shard int, file string, n_documents long, n_tokens long, n_sequences long"
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Write each document's token ids, followed by `end_id`, in ascending `doc_id` order and return the manifest.

    `folder` must be new and on a file system that pyarrow can access from every executor. Null or empty texts produce
    only `end_id`. Rows with a null id sort first. Rows with duplicate ids are all written, ordered by text hash. Long
    texts span multiple sequences. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    folder, get_encoder = qualify_path(spark, folder), make_encoder_factory(
        spark, tokenizer_file
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        chunks = slice_batches(batches)
        if (first := next(chunks, None)) is None:
            return
        dtype = _token_id_dtype(max(get_encoder().vocabulary_size - 1, end_id))
        encoded = (
            (chunk["doc_id"], *get_encoder().encode(chunk["text"], end_id))
            for chunk in chain([first], chunks)
        )
        yield _write_shard(folder, _sequence_batches(encoded, sequence_length, dtype))

    hashed_df = select_texts(documents).withColumn("tie", xxhash64("text"))
    sorted_df = hashed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    map_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def write_packed_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Like `write_token_files`, but use best-fit packing so that only documents longer than a sequence are split.

    Any sequence may end in masked padding, and `doc_ids` and `doc_ends` describe every document chunk in it. Sequence
    order is unspecified. Read the files with `TokenFile`.
    """
    spark = documents.sparkSession
    folder, get_encoder = qualify_path(spark, folder), make_encoder_factory(
        spark, tokenizer_file
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        if (first := next(batches, None)) is None:
            return
        dtype = _token_id_dtype(max(get_encoder().vocabulary_size - 1, end_id))
        yield _write_shard(
            folder,
            (
                _pad_sequences(batch, sequence_length, dtype)
                for batch in chain([first], batches)
            ),
        )

    with working_folder(spark) as work_dir:
        packed_df = pack_documents(
            documents, tokenizer_file, end_id, sequence_length, work_dir
        )
        map_partitions(
            assemble_sequences(packed_df), write_partition, _MANIFEST_SCHEMA
        ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, adding `start`, the total token count of all preceding shards."""
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest_df.withColumn(
        "start", coalesce(F.sum("n_tokens").over(preceding_shards), lit(0))
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with `doc_id`, `start`, `n_tokens` and `ids` (little-endian 32-bit integers)."""
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _extract_documents(
                _open_stream(f"{folder}/{entry['file']}"), entry["start"]
            )

    manifest_df = read_manifest(spark, folder)
    files_df = manifest_df.select("file", "start").repartition(
        max(manifest_df.count(), 1)
    )
    return map_partitions(
        files_df, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for one shard. For local files, token ids are zero-copy views of the memory-mapped file."""

    def __init__(self, path: str):
        self._batches = list(_open_stream(path))
        self._starts = lengths_to_offsets([batch.num_rows for batch in self._batches])

    def __len__(self) -> int:
        return int(self._starts[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and mask of the sequence at `index`."""
        index = range(len(self))[index]
        batch_index = np.searchsorted(self._starts, index, "right") - 1
        batch = self._batches[batch_index]
        row = index - self._starts[batch_index]
        return batch["input_ids"][row].values.to_numpy(), batch["mask"][
            row
        ].values.to_numpy(zero_copy_only=False)


def _resolve_filesystem(path: str) -> tuple[pa.fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return pa.fs.LocalFileSystem(use_mmap=True), "/" + path.removeprefix(
            "file:"
        ).lstrip("/")
    return pa.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _open_stream(path: str) -> pa.RecordBatchStreamReader:
    filesystem, fs_path = _resolve_filesystem(path)
    return pa.ipc.open_stream(filesystem.open_input_file(fs_path))


def _token_id_dtype(max_token_id: int) -> type:
    return np.uint16 if max_token_id < 1 << 16 else np.uint32


def _write_shard(folder: str, batches: Iterator[pa.RecordBatch]) -> list[list]:
    """Write the current task's shard and return its manifest row as a list of columns."""
    shard = TaskContext.get().partitionId()
    file_name = f"tokens-{shard:06}-{uuid.uuid4().hex}.arrows"
    return [
        [value]
        for value in (
            shard,
            file_name,
            *_write_stream(f"{folder}/{file_name}", batches),
        )
    ]


def _write_stream(path: str, batches: Iterator[pa.RecordBatch]) -> list[int]:
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    first = next(batches)
    totals = np.zeros(3, np.int64)
    with filesystem.open_output_stream(fs_path) as sink, pa.ipc.new_stream(
        sink, first.schema
    ) as writer:
        for batch in chain([first], batches):
            writer.write_batch(batch)
            totals += (
                len(batch["doc_ids"].values),
                batch["mask"].values.true_count,
                batch.num_rows,
            )
    return totals.tolist()


def _sequence_batches(
    encoded: Iterable[tuple], length: int, dtype
) -> Iterator[pa.RecordBatch]:
    """Split the token stream into fixed-length sequences, buffering the remainder until more tokens arrive."""
    ids = np.empty(0, dtype)
    doc_ids = pa.array([], pa.int64())
    ends = np.empty(0, np.int64)
    for new_doc_ids, new_ids, offsets in encoded:
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        ends = np.concatenate([ends, offsets[1:] + len(ids)])
        ids = np.concatenate([ids, new_ids.astype(dtype)])
        if flush_size := len(ids) // length * length:
            num_docs = int(np.searchsorted(ends, flush_size, "right"))
            yield _build_sequence_batch(
                ids[:flush_size], doc_ids[:num_docs], ends[:num_docs], length
            )
            ids = ids[flush_size:]
            doc_ids = doc_ids[num_docs:]
            ends = ends[num_docs:] - flush_size
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, ends, length)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray, length: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % length)
    list_offsets = pa.array(
        np.searchsorted(ends, np.arange(0, len(ids) + length, length), "right"),
        pa.int32(),
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                np.pad(ids, padding), length
            ),
            "mask": pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(ids), bool), padding), length
            ),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                list_offsets, pa.array((ends - 1) % length + 1, pa.int32())
            ),
        }
    )


def _pad_sequences(sequences: pa.RecordBatch, length: int, dtype) -> pa.RecordBatch:
    """Pad the rows from `assemble_sequences` to `length` and convert them to the shard schema."""
    ids, offsets = from_binary_array(sequences["ids"], "<u4")
    mask = np.arange(length) < np.diff(offsets)[:, None]
    padded_ids = np.zeros(mask.shape, dtype)
    padded_ids[mask] = ids
    chunk_offsets = lengths_to_offsets(sequences["lengths"].value_lengths().to_numpy())
    ends = (
        np.cumsum(sequences["lengths"].flatten().to_numpy())
        - offsets[offsets_to_segment_ids(chunk_offsets)]
    )
    list_offsets = pa.array(chunk_offsets, pa.int32())
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded_ids.ravel(), length),
            "mask": pa.FixedSizeListArray.from_arrays(mask.ravel(), length),
            "doc_ids": pa.ListArray.from_arrays(
                list_offsets, sequences["doc_ids"].flatten()
            ),
            "doc_ends": pa.ListArray.from_arrays(
                list_offsets, pa.array(ends, pa.int32())
            ),
        }
    )


def _extract_documents(batches: Iterable[pa.RecordBatch], start: int) -> Iterator[list]:
    remainder = np.empty(0, "<u4")
    for batch in batches:
        sequences = batch["input_ids"]
        doc_ends = batch["doc_ends"]
        rows = offsets_to_segment_ids(doc_ends.offsets.to_numpy())
        offsets = np.append(
            0,
            len(remainder)
            + rows * sequences.type.list_size
            + doc_ends.flatten().to_numpy(),
        )
        ids = np.concatenate([remainder, sequences.flatten().to_numpy()], dtype="<u4")
        yield [
            batch["doc_ids"].flatten(),
            start + offsets[:-1],
            np.diff(offsets),
            to_binary_array(ids, offsets),
        ]
        start = start + offsets[-1]
        remainder = ids[offsets[-1] :]
