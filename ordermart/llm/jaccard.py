"""Near-duplicate clustering using an exact Jaccard similarity join on word shingles.

1. Documents are hash-partitioned into blocks of bounded text size. Shingles are counted per block and summed per bucket
   across the corpus. Each block then receives the frequencies of its shingles that also occur in other documents.
2. Prefix signatures (see `shingles`) are computed for documents with enough shared shingles. Identical sets are
   deduplicated.
3. Each document is verified against one leader among those that share a signature with it, so a group of near
   duplicates of any size takes one comparison per member. If many documents fail to match a leader, they are reassigned.
4. Signatures that still span several groups are resolved exactly, in tiles of bounded size that are verified by matrix
   multiplication. A tile returns only the edges needed to connect its documents.

No step enumerates all pairs in a group, and no connectivity is lost. Shingles are compared as 64-bit hashes.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from ordermart.llm.batches import (
    to_binary_array,
    distinct,
    from_binary_array,
    map_groups,
    map_partitions,
    lengths_to_offsets,
    offsets_to_segment_ids,
    select_texts,
)
from ordermart.llm.shingles import (
    max_missing_shingles,
    compute_shingle_sets,
    compute_signatures,
)
from ordermart.operators.components import connected_components
from ordermart.operators.joins import semi_join, lookup
from ordermart.operators.ordering import Ordered
from ordermart.storage import materialize, working_folder

BLOCK_BYTES = 6 << 20
TILE_SHINGLES = 1 << 18
LEADER_PASSES = 3

# Fixed per-document overhead when sizing a block or tile, added to the document's text size or shingle count.
_ROW_OVERHEAD = 512
_COLUMNS_PER_MATMUL = 4096
# Above this limit, each task processes several blocks or buckets sequentially.
_MAX_TASKS = 100_000
_PROFILE_SCHEMA = "doc_id long, n_shingles long, digest binary, typicality double, signatures array<long>, shared binary"


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingle set is its distinct n-grams of
    `shingle_words` words, or a single shingle of all its words if it has fewer. Two documents share an edge if their
    Jaccard similarity is at least `threshold`. The last two arguments control task size and do not affect the result.

    A null or empty text has an empty set and no edges. Rows with the same id are deduplicated to one row, using the
    maximum text. Rows with a null id are dropped. Long texts are not truncated, other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_jaccard = Fraction(str(threshold))
    texts = select_texts(documents).filter(col("doc_id").isNotNull())
    with working_folder(documents.sparkSession) as folder:
        profiles = materialize(
            _build_profiles(texts, shingle_words, min_jaccard, block_bytes), folder
        )
        candidates = profiles.filter(col("digest").isNotNull())
        min_ids = materialize(
            candidates.groupBy("digest").agg(F.min("doc_id").alias("first")), folder
        )
        duplicates = lookup(
            candidates.select("doc_id", "digest"), min_ids, "digest", "inner"
        ).filter("doc_id != first")
        duplicates = materialize(duplicates.select("doc_id", "first"), folder)
        canonical_ids = min_ids.select(col("first").alias("doc_id"))
        sets = materialize(
            candidates.drop("digest").join(canonical_ids, "doc_id", "left_semi"), folder
        )

        groups = _group_by_leader(
            sets, min_jaccard, tile_shingles // _ROW_OVERHEAD, folder
        )
        cross_group_edges = _crossing_links(
            sets, groups, min_jaccard, tile_shingles, folder
        )
        edges = (
            duplicates.union(groups.select("doc_id", "group"))
            .union(cross_group_edges)
            .toDF("one", "other")
        )
        components = connected_components(edges, "one", "other").withColumnRenamed(
            "node", "doc_id"
        )
        labelled = profiles.select("doc_id", "n_shingles").join(
            components, "doc_id", "left"
        )
        return materialize(
            labelled.select(
                "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
            )
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all its columns. Rows with a null id are all kept."""
    clusters = cluster_near_duplicates(documents, shingle_words, threshold)
    canonical_ids = clusters.filter("doc_id = component_id").select("doc_id")
    keyed = documents.select("doc_id", struct("*").alias("row")).filter(
        col("doc_id").isNotNull()
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    deduplicated = (
        keyed.join(canonical_ids, "doc_id", "left_semi")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return deduplicated.select("row.*").union(documents.filter(col("doc_id").isNull()))


def _build_profiles(
    texts: DataFrame, shingle_words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_OVERHEAD)).first()[0] or 0
    num_blocks = math.ceil(total_bytes / block_bytes) or 1
    num_buckets = np.uint64(math.ceil(num_blocks / 2))

    def shingle_block(block: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        if len(distinct(block["doc_id"].to_numpy())[0]) < block.num_rows:
            block = (
                block.group_by("doc_id")
                .aggregate([("text", "max")])
                .rename_columns({"text_max": "text"})
            )
        return block["doc_id"], *compute_shingle_sets(block, shingle_words)

    def to_count_keys(shingles: np.ndarray) -> np.ndarray:
        # Bucket id plus 32 hash bits. Collisions only inflate frequencies, which adds work but never drops an edge.
        return (shingles >> 32) % num_buckets << 32 | shingles & 0xFFFFFFFF

    def count_shingles(block: pa.Table) -> list:
        keys, counts = distinct(to_count_keys(shingle_block(block)[1]))
        bucket_ids, sizes = distinct(keys >> 32)
        packed = (
            to_binary_array(values, lengths_to_offsets(sizes))
            for values in (keys.astype("<u4"), counts.astype("<u4"))
        )
        return [
            np.full(len(bucket_ids), block["block"][0].as_py()),
            bucket_ids,
            *packed,
        ]

    def aggregate_counts(bucket: pa.Table) -> list:
        (keys, offsets), (counts, _) = (
            from_binary_array(bucket[name], "<u4") for name in ("keys", "counts")
        )
        order = np.sort(
            keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
        )
        run_starts = np.flatnonzero(
            np.append(True, order[1:] >> 32 != order[:-1] >> 32)
        )
        order = (order & 0xFFFFFFFF).view(np.int64)
        log_freqs = np.empty(len(keys), np.uint8)
        totals = np.add.reduceat(counts[order], run_starts, dtype=np.int64)
        log_freqs[order] = np.repeat(
            np.frexp(totals)[1], np.diff(run_starts, append=len(keys))
        )
        shared = np.flatnonzero(log_freqs > 1)
        packed = (
            to_binary_array(values[shared], np.searchsorted(shared, offsets))
            for values in (keys, log_freqs)
        )
        return [bucket["block"], bucket["bucket"], *packed]

    def profile_block(block: pa.Table, freqs: pa.Table) -> list:
        doc_ids, shingles, offsets = shingle_block(block)
        freqs = freqs.sort_by("bucket")
        keys, key_offsets = from_binary_array(freqs["keys"], "<u4")
        keys = (
            freqs["bucket"]
            .to_numpy()
            .astype(np.uint64)[offsets_to_segment_ids(key_offsets)]
            << 32
            | keys
        )
        log_freqs = _lookup_sorted(
            keys,
            from_binary_array(freqs["levels"], np.uint8)[0],
            to_count_keys(shingles),
        )
        spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
        profiles = [
            _profile_shingle_set(shingles[start:stop], log_freqs[start:stop], threshold)
            for start, stop in spans
        ]
        return [
            doc_ids,
            np.diff(offsets),
            *([row[field] for row in profiles] for field in range(4)),
        ]

    # Both passes reuse the same shuffle of the texts.
    num_tasks = min(num_blocks, _MAX_TASKS)
    blocks = texts.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(num_blocks))
    ).repartition(num_tasks, "block")
    block_counts = map_groups(
        blocks.groupBy("block"),
        count_shingles,
        "block long, bucket long, keys binary, counts binary",
    )
    by_bucket = block_counts.repartition(
        min(int(num_buckets), num_tasks), "bucket"
    ).groupBy("bucket")
    freqs = map_groups(
        by_bucket,
        aggregate_counts,
        "block long, bucket long, keys binary, levels binary",
    )
    freqs = freqs.filter(length("keys") > 0).repartition(num_tasks, "block")
    return map_groups(
        blocks.groupBy("block"),
        profile_block,
        _PROFILE_SCHEMA,
        beside=freqs.groupBy("block"),
    )


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Look up `queries` in the sorted `keys`, returning 0 if absent. A bitmap of low bits avoids most searches."""
    bitmap = np.zeros(1 << 22, bool)
    result = np.zeros(len(queries), values.dtype)
    bitmap[keys.view(np.int64) % len(bitmap)] = True
    candidates = np.flatnonzero(bitmap[queries.view(np.int64) % len(bitmap)])
    positions = np.minimum(np.searchsorted(keys, queries[candidates]), len(keys) - 1)
    result[candidates] = values[positions] * (keys[positions] == queries[candidates])
    return result


def _profile_shingle_set(
    shingles: np.ndarray, log_freqs: np.ndarray, threshold: Fraction
) -> tuple:
    size, is_shared = len(shingles), log_freqs > 0
    if not size or size - np.count_nonzero(is_shared) > max_missing_shingles(
        size, threshold
    ):
        return None, None, None, None
    signatures = compute_signatures(
        shingles[is_shared], log_freqs[is_shared], size, threshold
    )
    return (
        xxhash.xxh3_128_digest(shingles),
        log_freqs.mean(),
        signatures,
        shingles[is_shared].tobytes(),
    )


def _explode_signatures(sets: DataFrame, *extra_cols: str) -> DataFrame:
    return sets.select("doc_id", *extra_cols, explode("signatures").alias("signature"))


def _group_by_leader(
    sets: DataFrame, threshold: Fraction, max_unmatched: int, folder: str
) -> DataFrame:
    """Run `_assign_leaders`, retrying unmatched documents so a poor leader doesn't send a whole group to the tiles."""
    groups = materialize(_assign_leaders(sets, threshold), folder)
    for _ in range(LEADER_PASSES - 1):
        unmatched = groups.filter("group != leader")
        poor_leaders = (
            unmatched.groupBy("leader").count().filter(col("count") > max_unmatched)
        )
        if poor_leaders.isEmpty():
            break
        retry_sets = sets.join(
            semi_join(unmatched, poor_leaders, "leader").select("doc_id"),
            "doc_id",
            "left_semi",
        )
        regrouped = materialize(
            _assign_leaders(materialize(retry_sets, folder), threshold), folder
        )
        groups = materialize(
            groups.join(regrouped, "doc_id", "left_anti").unionByName(regrouped), folder
        )
    return groups


def _assign_leaders(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each document's `leader` and `group`: the leader's id if the pair meets the threshold, else its own id.

    Among documents that share a signature with it, the leader has the highest `typicality` (mean log shingle frequency).
    """
    top_doc = F.max(struct("typicality", "doc_id")).alias("leader")
    leaders = (
        _explode_signatures(sets, "typicality")
        .groupBy("signature")
        .agg(top_doc, count("*").alias("members"))
    )
    candidates = lookup(
        _explode_signatures(sets),
        leaders.filter("members > 1").drop("members"),
        "signature",
        "inner",
    )
    assigned = candidates.groupBy("doc_id").agg(
        F.max("leader")["doc_id"].alias("leader")
    )
    leader_sets = sets.selectExpr(
        "doc_id AS leader", "n_shingles AS size", "shared AS theirs"
    )
    pairs = lookup(
        assigned.join(sets.select("doc_id", "n_shingles", "shared"), "doc_id"),
        leader_sets,
        "leader",
        "inner",
    )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            (left, left_offsets), (right, right_offsets) = (
                from_binary_array(batch[name], np.uint64)
                for name in ("shared", "theirs")
            )
            set_pairs = zip(
                np.split(left, left_offsets[1:-1]), np.split(right, right_offsets[1:-1])
            )
            overlap = np.array(
                [len(np.intersect1d(a, b, assume_unique=True)) for a, b in set_pairs]
            )
            is_match = _meets_jaccard_threshold(
                overlap,
                batch["n_shingles"].to_numpy() + batch["size"].to_numpy(),
                threshold,
            )
            yield [
                batch["doc_id"],
                batch["leader"],
                np.where(is_match, batch["leader"], batch["doc_id"]),
            ]

    return map_partitions(pairs, verify_pairs, "doc_id long, leader long, group long")


def _meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _crossing_links(
    sets: DataFrame,
    groups: DataFrame,
    threshold: Fraction,
    tile_shingles: int,
    folder: str,
) -> DataFrame:
    """Return enough cross-group edges to give the same connected components as the full edge set."""
    # `stray` flags documents outside a signature's largest group. Only pairs that include one still need verification.
    postings = _explode_signatures(
        sets.select("doc_id", "signatures").join(groups, "doc_id"), "leader", "group"
    )
    sizes = postings.groupBy("signature", "group").count()
    largest = sizes.groupBy("signature").agg(
        expr("max(struct(count, group)).group AS main"), count("*").alias("n")
    )
    unresolved = lookup(
        postings, largest.filter("n > 1").drop("n"), "signature", "inner"
    )
    postings = materialize(
        unresolved.withColumn("stray", col("group") != col("main")).drop("main"), folder
    )
    if postings.isEmpty():
        return postings.select("doc_id", "group")

    # Sort so that similar documents are adjacent, then split them into chunks. A tile is a pair of chunks.
    candidates = (
        postings.select("doc_id", "leader", "group").distinct().join(sets, "doc_id")
    )
    weighted = candidates.selectExpr(
        "doc_id", "leader", "group", f"length(shared) DIV 8 + {_ROW_OVERHEAD} AS weight"
    )
    cumulative = (
        Ordered.of(weighted, [], ["leader", "group", "doc_id"])
        .running_total("filled", col("weight"))
        .rows
    )
    chunks = cumulative.selectExpr(
        "doc_id", "group", f"(filled - weight) DIV {tile_shingles} AS chunk"
    )
    # Index the documents within each chunk so that any subset fits in a bitset of a few 64-bit words.
    bit_index = F.row_number().over(Window.partitionBy("chunk").orderBy("doc_id")) - 1
    bitset_cols = {"word": expr("seat DIV 64"), "bit": expr("shiftleft(1L, seat % 64)")}
    chunks = materialize(
        chunks.withColumn("seat", bit_index).withColumns(bitset_cols).drop("seat"),
        folder,
    )
    chunk_postings = postings.select("doc_id", "signature", "stray").join(
        chunks, "doc_id"
    )
    bitsets = chunk_postings.groupBy("signature", "stray", "chunk", "word").agg(
        bit_or("bit").alias("bits")
    )

    # Compare `stray` rows with every chunk that has their signature, and other rows with chunks where a `stray` has it.
    sig_chunks = bitsets.groupBy("signature", col("chunk").alias("facing")).agg(
        F.max("stray").alias("has_stray")
    )
    targets = sig_chunks.withColumn(
        "stray", expr("explode(array_distinct(array(true, NOT has_stray)))")
    )
    chunk_pairs = lookup(bitsets, targets, ["signature", "stray"], "inner")
    masks = chunk_pairs.groupBy("chunk", "word", "facing").agg(
        bit_or("bits").alias("bits")
    )
    members = (
        masks.join(chunks, ["chunk", "word"])
        .filter("bits & bit != 0")
        .select("doc_id", "group", "chunk", "facing")
    )
    tile_key = (
        least("chunk", "facing").alias("low"),
        greatest("chunk", "facing").alias("high"),
    )
    tiles = members.join(
        sets.select("doc_id", "n_shingles", "shared"), "doc_id"
    ).select("*", *tile_key)
    return map_groups(
        tiles.groupBy("low", "high"),
        partial(_verify_tile, threshold=threshold),
        "one long, other long",
    )


def _verify_tile(tile: pa.Table, threshold: Fraction) -> list:
    chunk_ids, sizes, groups = (
        tile[name].to_numpy() for name in ("chunk", "n_shingles", "group")
    )
    rows, columns = (
        np.flatnonzero(chunk_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    overlap = _intersection_sizes(
        *(
            from_binary_array(tile["shared"].take(side), np.uint64)
            for side in (rows, columns)
        )
    )
    is_match = _meets_jaccard_threshold(
        overlap, sizes[rows, None] + sizes[columns], threshold
    )
    labels, edges = groups.copy(), []
    for row in np.flatnonzero(is_match.any(axis=1)):
        label = labels[rows[row]]
        neighbor_labels = np.setdiff1d(labels[columns[is_match[row]]], label)
        labels[np.isin(labels, neighbor_labels)] = label
        edges += [(label, neighbor) for neighbor in neighbor_labels]
    return list(np.array(edges, np.int64).reshape(-1, 2).T.copy())


def _intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of every left and right set by multiplying binary matrices in column batches."""
    common = np.intersect1d(
        distinct(left[0])[0], distinct(right[0])[0], assume_unique=True
    )
    overlap = np.zeros((len(left[1]) - 1, len(right[1]) - 1), np.int64)
    sides = [
        (shingles, offsets_to_segment_ids(offsets))
        for shingles, offsets in (left, right)
    ]
    for start in range(0, len(common), _COLUMNS_PER_MATMUL):
        batch = common[start : start + _COLUMNS_PER_MATMUL]
        matrices = []
        for (shingles, set_ids), num_rows in zip(sides, overlap.shape):
            in_range = np.flatnonzero((shingles >= batch[0]) & (shingles <= batch[-1]))
            positions = np.searchsorted(batch, shingles[in_range])
            in_batch = batch[positions] == shingles[in_range]
            matrices.append(np.zeros((num_rows, len(batch)), np.float32))
            matrices[-1][set_ids[in_range[in_batch]], positions[in_batch]] = 1
        overlap += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlap
