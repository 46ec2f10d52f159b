"""Exact cosine-similarity neighbour counts within groups of vectors, without materialising the neighbour pairs.

Each set of vectors is bounded by a ball with a centroid and an angular radius. A pair of balls is resolved at once if
the triangle inequality shows that all or none of their member pairs meet the threshold. Otherwise large balls are
bisected recursively, as in the dual-tree algorithm of Gray and Moore, "N-Body Problems in Statistical Learning". Only
unresolved pairs are compared directly. A tight cluster therefore costs one pass, and a chain of them little more.
A group whose similarities lie close to the threshold requires pairwise comparison.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    when,
)

from ordermart.llm.batches import map_groups, map_partitions
from ordermart.operators.joins import semi_join, lookup
from ordermart.session import union_all
from ordermart.storage import materialize

# Upper bound on the floating-point error in an angle, in radians.
ANGLE_TOLERANCE = 1e-6
# Ball pairs still unresolved after this many splits are compared pairwise regardless of size.
_MAX_SPLIT_DEPTH = 32


def unit_vectors_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and double-precision unit vectors for each distinct vector dimension."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        matrix = (
            pc.list_flatten(vectors.take(indices))
            .to_numpy()
            .astype(float)
            .reshape(-1, dimension)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_centroids(members: DataFrame, key: str) -> DataFrame:
    """Return the mean `vector` per key as `centre`."""
    values_df = members.select(key, posexplode("vector").alias("axis", "value"))
    means_df = values_df.groupBy(key, "axis").agg(avg("value").alias("value"))
    return means_df.groupBy(key).agg(
        expr("sort_array(collect_list(struct(axis, value))).value AS centre")
    )


def with_centroid_angle(
    members: DataFrame, centroids_df: DataFrame, key: str, name: str = "angle"
) -> DataFrame:
    """Add the angle between each `vector` and its key's `centre`, or pi if either is a zero vector."""

    def compute_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            cosines = np.zeros(batch.num_rows)
            with np.errstate(invalid="ignore"):
                for (indices, unit_vectors), (_, unit_centroids) in zip(
                    unit_vectors_by_dimension(batch["vector"]),
                    unit_vectors_by_dimension(batch["centre"]),
                ):
                    cosines[indices] = (unit_vectors * unit_centroids).sum(axis=1)
            yield [
                *batch.columns[:-1],
                np.arccos(np.clip(np.nan_to_num(cosines, nan=-1), -1, 1)),
            ]

    schema = members.withColumn(name, lit(0.0)).schema.toNullable()
    return map_partitions(
        lookup(members, centroids_df, key, "inner"), compute_angles, schema
    )


def count_links(
    members: DataFrame, threshold: float, tile_size: int, work_dir: str
) -> DataFrame:
    """Sum the `weight` within the threshold of each `node` in its `component`, including its own, as `counted`.

    `members` also needs a `vector` and its `angle` to the component centroid. The result reads files in `work_dir`.
    """
    max_angle = math.acos(threshold)
    is_core = col("angle") <= max_angle / 2 - ANGLE_TOLERANCE
    core_df = members.filter(is_core).select("node", "component", "weight")
    core_totals_df = core_df.groupBy("component").agg(F.sum("weight").alias("counted"))
    partial_counts = [
        lookup(core_df, core_totals_df, "component", "inner").select("node", "counted")
    ]

    # A ball ID is its component, then c (core) or f (fringe), then one digit per split.
    fringe_components_df = (
        members.filter(~is_core)
        .select("component")
        .distinct()
        .withColumn("part", explode(lit(["c", "f"])))
    )
    pairs = fringe_components_df.selectExpr(
        "concat(component, part) AS ball", "concat(component, 'f') AS partner"
    )
    ball_id = concat("component", when(is_core, "c").otherwise("f"))
    members = members.select("node", "vector", "weight", ball_id.alias("ball"))
    is_large = least("size", "partner_size") > tile_size
    for depth in range(_MAX_SPLIT_DEPTH + 1):
        sizes_df = members.groupBy("ball").agg(
            count("*").alias("size"), F.sum("weight").alias("total")
        )
        pairs = materialize(_join_pair_attributes(pairs, sizes_df), work_dir)
        if depth == _MAX_SPLIT_DEPTH or pairs.filter(is_large).isEmpty():
            break
        members = semi_join(members, _symmetrize_pairs(pairs), "ball")
        centroids_df = materialize(compute_centroids(members, "ball"), work_dir)
        members = materialize(
            with_centroid_angle(members, centroids_df, "ball"), work_dir
        )
        candidates_df = materialize(
            _prune_ball_pairs(pairs, members, centroids_df, max_angle), work_dir
        )
        fully_linked_df = _symmetrize_pairs(
            candidates_df.filter("is_whole")
        ).selectExpr("ball", "partner_total AS counted")
        ball_counts_df = fully_linked_df.groupBy("ball").agg(
            F.sum("counted").alias("counted")
        )
        unresolved_df = candidates_df.filter("NOT is_whole")
        partial_counts.append(
            lookup(members, ball_counts_df, "ball", "inner").select("node", "counted")
        )
        partial_counts.append(
            _compare(members, unresolved_df.filter(~is_large), threshold, tile_size)
        )
        members = materialize(_bisect_balls(members), work_dir)
        pairs = _expand_to_child_pairs(unresolved_df.filter(is_large))
    partial_counts.append(_compare(members, pairs, threshold, tile_size))
    return (
        union_all(partial_counts).groupBy("node").agg(F.sum("counted").alias("counted"))
    )


def _join_pair_attributes(pairs: DataFrame, balls_df: DataFrame) -> DataFrame:
    """Inner join `balls_df` to both sides of each pair, prefixing the partner's columns with `partner_`."""
    partners_df = balls_df.toDF(
        *(
            "partner" if name == "ball" else f"partner_{name}"
            for name in balls_df.columns
        )
    )
    return lookup(
        lookup(pairs, balls_df, "ball", "inner"), partners_df, "partner", "inner"
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    forward_df = pairs.select(
        "ball", "partner", "size", "partner_size", "partner_total"
    )
    return forward_df.union(
        pairs.filter("ball != partner").select(
            "partner", "ball", "partner_size", "size", "total"
        )
    )


def _prune_ball_pairs(
    pairs: DataFrame, members: DataFrame, centroids_df: DataFrame, max_angle: float
) -> DataFrame:
    """Keep ball pairs that may contain neighbours. `is_whole` marks those whose member pairs are all neighbours."""
    radii_df = members.groupBy("ball").agg(F.max("angle").alias("radius"))
    bounds_df = lookup(
        _join_pair_attributes(pairs, radii_df),
        centroids_df.toDF("partner", "vector"),
        "partner",
        "inner",
    )
    combined_radius = col("radius") + col("partner_radius") + ANGLE_TOLERANCE
    candidates_df = (
        with_centroid_angle(bounds_df, centroids_df, "ball")
        .drop("vector")
        .filter(col("angle") - combined_radius <= max_angle)
    )
    return candidates_df.withColumn(
        "is_whole", col("angle") + combined_radius <= max_angle
    )


def _bisect_balls(members: DataFrame) -> DataFrame:
    """Split each ball with a hyperplane through its centroid, perpendicular to the direction of its farthest member."""
    by_ball = members.groupBy("ball")
    farthest_df = by_ball.agg(max_by("vector", "angle").alias("centre"))
    radii_df = by_ball.agg(F.max("angle").alias("radius"))
    angles_df = with_centroid_angle(
        lookup(members, radii_df, "ball", "inner"), farthest_df, "ball", "away"
    )
    child_ball_expr = "concat(ball, int(cos(away) > cos(angle) * cos(radius))) AS ball"
    return angles_df.selectExpr("node", "vector", "weight", child_ball_expr)


def _expand_to_child_pairs(pairs: DataFrame) -> DataFrame:
    expanded_df = pairs.selectExpr(
        "ball", "partner", "stack(4, 0, 0, 0, 1, 1, 0, 1, 1) AS (own, other)"
    )
    return expanded_df.selectExpr(
        "concat(ball, own) AS ball", "concat(partner, other) AS partner"
    ).filter("ball <= partner")


def _compare(
    members: DataFrame, pairs: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return each member's neighbour weight per tile, where a tile pairs a chunk of a ball with one of its partner."""

    def count_tile_links(tile: pa.Table) -> list:
        ((_, unit_vectors),) = unit_vectors_by_dimension(tile["vector"])
        weights = tile["weight"].to_numpy()
        neighbor_weights = np.zeros(tile.num_rows, np.int64)
        low_mask, high_mask = (
            pc.equal(tile["chunk"], tile[side]).to_numpy() for side in ("low", "high")
        )
        adjacency = unit_vectors[low_mask] @ unit_vectors[high_mask].T >= threshold
        neighbor_weights[low_mask], neighbor_weights[high_mask] = (
            adjacency @ weights[high_mask],
            weights[low_mask] @ adjacency,
        )
        return [tile["node"], neighbor_weights]

    partner_chunk_index = expr(
        f"explode(sequence(0, ceil(partner_size / {tile_size}) - 1))"
    )
    replicated_df = lookup(
        members, _symmetrize_pairs(pairs), "ball", "inner"
    ).withColumn("facing", partner_chunk_index)
    chunk = expr(f"concat(ball, '#', pmod(xxhash64(node), ceil(size / {tile_size})))")
    partner_chunk = expr("concat(partner, '#', facing)")
    tiles_df = replicated_df.select(
        "node",
        "vector",
        "weight",
        chunk,
        least(chunk, partner_chunk),
        greatest(chunk, partner_chunk),
    )
    by_tile = tiles_df.toDF("node", "vector", "weight", "chunk", "low", "high").groupBy(
        "low", "high"
    )
    return map_groups(by_tile, count_tile_links, "node long, counted long")
