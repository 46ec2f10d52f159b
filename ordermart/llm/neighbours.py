"""Near-duplicate embeddings by NN-descent (Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction").

Each vector keeps a short list of its nearest neighbours, seeded from random-hyperplane LSH buckets. Each NN-descent
iteration then compares a vector's new neighbours with its other neighbours, until an iteration adds almost no links
(pairs whose cosine similarity meets the threshold). A list that contains only links is saturated and may grow.

Recall is measured against brute-force ground truth for a sample, stratified into low-degree and high-degree vectors.
If the sample has too few links for a reliable estimate, probes are injected: synthetic neighbours right at the
threshold, which are searched like any other vector and excluded from the result. If the descent converges with recall
below the target, another pass adds more seed edges.

Neighbour lists cannot hold a large cluster of near-duplicates. When a list fills up even after growing, its whole
connected component is processed instead, counting the links exactly without materializing them (see `balls`).

A full list may also have dropped a link to another component. Any outside vector that shares an LSH bucket with a
member, or has one as a neighbour, is therefore compared with all members, unless the component's centroid and radius
rule it out. Components are merged if a link is found between them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    expr,
    forall,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import FloatType

from ordermart.llm.balls import (
    ANGLE_TOLERANCE,
    unit_vectors_by_dimension,
    compute_centroids,
    count_links,
    with_centroid_angle,
)
from ordermart.llm.batches import map_groups, map_partitions, positions_within_runs
from ordermart.llm.words import mix64
from ordermart.operators.components import connected_components
from ordermart.operators.joins import semi_join, lookup, salted_lookup
from ordermart.session import create_local_df, union_all
from ordermart.storage import materialize, working_folder

# Links rank above any cosine similarity and are ordered by a deterministic hash, so large clusters stay well connected.
_LINK_RANK = 2.0
_EDGE_SCHEMA = "node long, other long, rank double"


class RecallError(RuntimeError):
    """Raised when recall is still below the target after the maximum number of passes."""


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for the NN-descent search.

    `cell_size`, `tile_size` and `audited` limit the number of vectors in a seed cell, on each side of a tile and in the
    recall sample. At most `probes` probes are injected. Each pass uses `seedings` sets of hyperplanes and runs one
    descent, which converges when the fraction of new links is at most `settled`.
    """

    threshold: float = 0.95
    neighbours: int = 6
    enlarged: int = 24
    seedings: int = 8
    cell_size: int = 256
    tile_size: int = 1024
    audited: int = 2048
    probes: int = 1024
    settled: float = 0.02
    least_recall: float = 0.99
    max_passes: int = 12


def find_embedding_duplicates(
    embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id`, `kept` and `recall` for each input vector (`vec_id`, `embedding`).

    Every link has a cosine similarity of at least the threshold in double precision. `component_id` is the smallest id
    in the connected component, and `kept` flags that vector. `recall` is the minimum of the recall estimates. Raises
    RecallError if it is still below `least_recall` after the last pass.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. Rows are deduplicated by id, keeping the greatest vector, and rows with a null id are
    dropped. Other columns are ignored, and empty input returns no rows.
    """
    is_float32 = embeddings.schema["embedding"].dataType.elementType == FloatType()
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    by_id = embeddings.filter(col("vec_id").isNotNull()).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    with working_folder(embeddings.sparkSession) as work_dir:
        vectors = materialize(by_id.agg(F.max(vector).alias("vector")), work_dir)
        is_finite = forall(
            "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
        )
        valid_vectors = vectors.filter(
            is_finite & exists("vector", lambda value: value != 0)
        )
        # Collapse identical vectors into a single node, weighted by their count.
        nodes = valid_vectors.groupBy("vector").agg(
            F.min("vec_id").alias("node"), count("*").alias("weight")
        )
        nodes = materialize(nodes, work_dir)
        node_stats, recall = _search_until_target_recall(nodes, config, work_dir)
        labelled = lookup(
            vectors,
            node_stats.drop("weight").join(nodes.select("node", "vector"), "node"),
            "vector",
        )
        component = coalesce("component", "vec_id")
        return materialize(
            labelled.select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component.alias("component_id"),
                (col("vec_id") == component).alias("kept"),
                lit(recall).alias("recall"),
            )
        )


def _search_until_target_recall(
    nodes: DataFrame, config: NNDescentConfig, work_dir: str
) -> tuple[DataFrame, float]:
    """Run passes until the target recall is reached, then return the per-node statistics and the recall."""
    num_nodes = nodes.count()
    ground_truth = materialize(_compute_ground_truth(nodes, config), work_dir)
    num_low_degree = ground_truth.filter(col("links") < config.enlarged).count()
    # Rule of three: zero misses in a sample of n only bounds the miss rate below 3/n.
    needs_probes = (
        num_nodes > config.audited and num_low_degree * (1 - config.least_recall) < 3
    )
    probes = materialize(
        _generate_probes(nodes, config.probes if needs_probes else 0, config), work_dir
    )
    points = nodes.select("node", "vector").union(probes.select("node", "vector"))
    num_bits = min(math.ceil(math.log2(max(2 * num_nodes / config.cell_size, 1))), 40)
    graph = create_local_df(nodes.sparkSession, [], f"{_EDGE_SCHEMA}, is_new boolean")
    bucket_dfs = []
    recall = 0.0
    for pass_index in range(config.max_passes):
        bucket_dfs.append(
            materialize(_place(points, num_bits, pass_index, config), work_dir)
        )
        # A node gets at most one neighbour list per hyperplane set, so deduplication and ranking can share one shuffle.
        edges = graph.union(
            _generate_seed_edges(points, bucket_dfs[-1], pass_index, config)
        ).repartition("node")
        graph = _run_nn_descent(
            points,
            materialize(_top_neighbours(_merged(edges), config), work_dir),
            config,
            work_dir,
        )
        links = materialize(_extract_links(graph, probes), work_dir)
        probe_recall = _probe_recall(links, probes, config) if needs_probes else 1.0
        recall = min(_neighbour_list_recall(links, ground_truth, config), probe_recall)
        if recall < config.least_recall:
            continue
        node_stats = materialize(
            _describe_nodes(
                nodes, graph, links, union_all(bucket_dfs), config, work_dir
            ),
            work_dir,
        )
        node_recall = (col("n_links") + 1 - col("weight")) / col("reached")
        recall = min(
            _min_stratum_recall(
                node_stats.join(broadcast(ground_truth), "node"), node_recall, config
            ),
            probe_recall,
        )
        if recall >= config.least_recall:
            return node_stats, recall
    raise RecallError(
        f"the audited recall is only {recall:.3f}: allow more passes, seedings or neighbours"
    )


def _run_nn_descent(
    points: DataFrame, graph: DataFrame, config: NNDescentConfig, work_dir: str
) -> DataFrame:
    """Refine the graph until it converges. This always terminates, since a full neighbour list accepts no new links."""
    while True:
        edges = graph.withColumn("is_new", lit(False)).union(
            _refine(points, graph, config)
        )
        graph = materialize(_top_neighbours(_merged(edges), config), work_dir)
        links_by_node = graph.filter(col("rank") >= _LINK_RANK).groupBy("node")
        link_counts = links_by_node.agg(
            count_if("is_new").alias("new"), count("*").alias("held")
        )
        # Exclude full lists, or one large cluster would mask the progress of all other vectors.
        num_new, num_links = (
            link_counts.filter(col("held") < config.enlarged)
            .agg(F.sum("new"), F.sum("held"))
            .first()
        )
        if not num_new or num_new <= config.settled * num_links:
            return graph


def _neighbour_list_recall(
    links: DataFrame, ground_truth: DataFrame, config: NNDescentConfig
) -> float:
    """Return the recall of the sampled nodes' neighbour lists, capping the expected links at the list capacity."""
    links_by_node = links.join(broadcast(ground_truth), "node").groupBy("node")
    link_counts = links_by_node.agg(
        count("*").alias("listed"), count_if(~col("is_probe")).alias("found")
    )
    found_fraction = coalesce("found", lit(0)) / least("links", lit(config.enlarged))
    node_recall = when(col("listed") >= config.enlarged, 1.0).otherwise(found_fraction)
    return _min_stratum_recall(
        ground_truth.join(link_counts, "node", "left"), node_recall, config
    )


def _probe_recall(
    links: DataFrame, probes: DataFrame, config: NNDescentConfig
) -> float:
    """Return the fraction of probes linked to their origin node.

    Origins with a full neighbour list are excluded, since they may have had no room for the probe.
    """
    pairs = probes.selectExpr("origin AS node", "node AS probe")
    links_by_node = links.join(broadcast(pairs), "node").groupBy("node")
    link_counts = links_by_node.agg(
        count("*").alias("listed"),
        count_if(col("other") == col("probe")).alias("found"),
    )
    eligible = (
        pairs.join(link_counts, "node", "left")
        .fillna(0)
        .filter(col("listed") < config.enlarged)
    )
    return eligible.agg(coalesce(avg("found"), lit(1.0))).first()[0]


def _min_stratum_recall(
    audited: DataFrame, node_recall: Column, config: NNDescentConfig
) -> float:
    """Return the lower mean `node_recall` of two strata: nodes with enough `links` to fill a list, and the rest."""
    means = audited.groupBy(col("links") < config.enlarged).agg(
        avg(least(node_recall, lit(1.0))).alias("mean")
    )
    return min((row.mean for row in means.collect()), default=1.0)


def _tile_slices(num_rows: int, config: NNDescentConfig) -> list[slice]:
    return [
        slice(start, start + config.tile_size)
        for start in range(0, num_rows, config.tile_size)
    ]


def _compute_ground_truth(nodes: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Return the exact number of `links` and total linked weight (`reached`) for each sampled node that has links."""
    sample = nodes.orderBy(xxhash64("node")).limit(config.audited).toArrow()
    sample_by_dim = {
        units.shape[1]: (sample["node"].to_numpy()[rows], units)
        for rows, units in unit_vectors_by_dimension(sample["vector"])
    }
    sample_broadcast = nodes.sparkSession.sparkContext.broadcast(sample_by_dim)

    def count_sample_links(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for rows, units in unit_vectors_by_dimension(batch["vector"]):
                ids, sample_units = sample_broadcast.value.get(
                    units.shape[1], (rows[:0], units[:0])
                )
                other_ids, weights = (
                    batch[name].to_numpy()[rows] for name in ("node", "weight")
                )
                link_counts, linked_weights = np.zeros((2, len(ids)), np.int64)
                for tile in _tile_slices(len(rows), config):
                    is_linked = (sample_units @ units[tile].T >= config.threshold) & (
                        ids[:, None] != other_ids[tile]
                    )
                    link_counts += is_linked.sum(axis=1)
                    linked_weights += is_linked @ weights[tile]
                yield [
                    ids[link_counts > 0],
                    link_counts[link_counts > 0],
                    linked_weights[link_counts > 0],
                ]

    partial_counts = map_partitions(
        nodes, count_sample_links, "node long, links long, reached long"
    )
    return partial_counts.groupBy("node").agg(
        F.sum("links").alias("links"), F.sum("reached").alias("reached")
    )


def _generate_probes(
    nodes: DataFrame, num_probes: int, config: NNDescentConfig
) -> DataFrame:
    """Sample `num_probes` nodes (`origin`) and rotate each `vector` to just inside the threshold, as a new `node`."""
    angle = max(math.acos(config.threshold) - 10 * ANGLE_TOLERANCE, 0.0)

    def rotate_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rng = np.random.default_rng(num_probes)
        for batch in batches:
            for rows, units in unit_vectors_by_dimension(batch["vector"]):
                orthogonal = rng.normal(size=units.shape)
                orthogonal -= units * (orthogonal * units).sum(axis=1, keepdims=True)
                orthogonal /= np.maximum(
                    np.linalg.norm(orthogonal, axis=1, keepdims=True), ANGLE_TOLERANCE
                )
                yield [
                    batch["node"].take(rows),
                    (math.cos(angle) * units + math.sin(angle) * orthogonal).tolist(),
                ]

    sample = nodes.orderBy(xxhash64("node")).limit(num_probes)
    rotated = map_partitions(
        sample, rotate_vectors, f"origin long, vector {dict(nodes.dtypes)['vector']}"
    )
    return rotated.withColumn("node", xxhash64("origin")).join(
        nodes, "node", "left_anti"
    )


def _place(
    points: DataFrame, num_bits: int, pass_index: int, config: NNDescentConfig
) -> DataFrame:
    """Assign each node one LSH bucket (`region`) per hyperplane set in this pass. Sets never share a bucket id."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for rows, units in unit_vectors_by_dimension(batch["vector"]):
                for set_index in range(config.seedings):
                    planes = np.random.default_rng([pass_index, set_index]).normal(
                        size=(units.shape[1], num_bits)
                    )
                    hashes = (units @ planes > 0) @ (1 << np.arange(num_bits))
                    yield [
                        batch["node"].take(rows),
                        hashes | (pass_index * config.seedings + set_index) << num_bits,
                    ]

    return map_partitions(points, assign_buckets, "node long, region long")


def _generate_seed_edges(
    points: DataFrame, buckets: DataFrame, pass_index: int, config: NNDescentConfig
) -> DataFrame:
    """Find initial neighbours within each LSH bucket. Oversized buckets are salted into smaller cells."""
    with_sizes = lookup(buckets, buckets.groupBy("region").count(), "region", "inner")
    salt = pmod(
        xxhash64("node", "region", lit(pass_index)),
        ceil(col("count") / config.cell_size),
    )
    members = with_sizes.select(
        "node", xxhash64("region", salt).alias("cell"), lit(True).alias("is_new")
    )
    return _compare_within_cells(
        members, points.withColumn("bar", lit(-math.inf)), config
    )


def _refine(points: DataFrame, graph: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Run the local join: compare each node's new neighbours with all its forward and top reverse neighbours."""
    min_rank, degree = F.min("rank"), count("*")
    cutoff = when(degree >= config.enlarged, math.inf).when(
        degree >= config.neighbours, least(min_rank, lit(1.0))
    )
    cutoffs = graph.groupBy("node").agg(coalesce(cutoff, lit(-math.inf)).alias("bar"))
    reverse_edges = _top_neighbours(
        graph.selectExpr("other AS node", "node AS other", "rank", "is_new"), config
    )
    # Skip nodes whose enlarged list is full, since their whole component is searched later.
    neighbourhoods = graph.union(reverse_edges).join(
        cutoffs.filter(col("bar") == math.inf), "node", "left_anti"
    )
    cells = neighbourhoods.selectExpr(
        "node AS cell", "other AS node", "is_new"
    ).repartition("cell")
    members = cells.groupBy("cell", "node").agg(F.max("is_new").alias("is_new"))
    changed = members.withColumn(
        "is_due", F.max("is_new").over(Window.partitionBy("cell"))
    ).filter("is_due")
    return _compare_within_cells(
        changed.drop("is_due"), points.join(cutoffs, "node"), config
    )


def _compare_within_cells(
    members: DataFrame, vectors: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return each member's top neighbours within its cell that rank above its cutoff (`bar`).

    Cells are expected to be small. At least one node in each pair must be new.
    """

    def compare_cells(table: pa.Table) -> Iterator[list]:
        for rows, units in unit_vectors_by_dimension(table["vector"]):
            cells, ids, cutoffs = (
                table[name].to_numpy()[rows] for name in ("cell", "node", "bar")
            )
            is_old = ~table["is_new"].to_numpy()[rows]
            starts = np.flatnonzero(positions_within_runs(cells) == 0)
            sizes = np.diff(starts, append=len(cells))
            for size in np.unique(sizes):
                # Stack cells of equal size into one batched matrix multiplication.
                indices = starts[sizes == size, None] + np.arange(size)
                cosines = units[indices] @ units[indices].transpose(0, 2, 1)
                already_compared = (
                    is_old[indices][:, :, None] & is_old[indices][:, None, :]
                )
                ranks = np.where(
                    np.eye(size, dtype=bool) | already_compared, -np.inf, cosines
                )
                cell, row, column = np.nonzero(ranks >= config.threshold)
                pair_hash = mix64(ids[indices[cell, row]].view(np.uint64)) + mix64(
                    ids[indices[cell, column]].view(np.uint64)
                )
                ranks[cell, row, column] = _LINK_RANK + mix64(pair_hash) / 2.0**64
                sorted_ranks = np.sort(ranks, axis=2)
                kth_base, kth_enlarged = (
                    sorted_ranks[:, :, -min(k, size)]
                    for k in (config.neighbours, config.enlarged)
                )
                min_rank = np.maximum(kth_enlarged, np.minimum(kth_base, _LINK_RANK))
                cell, row, column = np.nonzero(
                    (ranks >= min_rank[:, :, None])
                    & (ranks > cutoffs[indices][:, :, None])
                )
                yield [
                    ids[indices[cell, row]],
                    ids[indices[cell, column]],
                    ranks[cell, row, column],
                ]

    def compare_complete_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        buffered = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            last_cell_start = int(
                np.searchsorted(table["cell"].to_numpy(), table["cell"][-1].as_py())
            )
            yield from compare_cells(table.slice(0, last_cell_start))
            buffered = table.slice(last_cell_start).to_batches()
        if buffered:
            yield from compare_cells(pa.Table.from_batches(buffered))

    cells = (
        lookup(members, vectors, "node", "inner")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return map_partitions(cells, compare_complete_cells, _EDGE_SCHEMA).withColumn(
        "is_new", lit(True)
    )


def _merged(edges: DataFrame) -> DataFrame:
    """Deduplicate edges. An edge that was already in the graph is not marked as new."""
    return edges.groupBy("node", "other").agg(
        F.max("rank").alias("rank"), F.min("is_new").alias("is_new")
    )


def _top_neighbours(edges: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Keep the top `neighbours` edges per node, or up to `enlarged` if they are all links."""
    row_number = F.row_number().over(
        Window.partitionBy("node").orderBy(desc("rank"), "other")
    )
    top_edges = edges.withColumn("place", row_number).filter(
        col("place") <= config.enlarged
    )
    return top_edges.filter(
        (col("place") <= config.neighbours) | (col("rank") >= _LINK_RANK)
    ).drop("place")


def _extract_links(graph: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the symmetrized links (`node`, `other`) of non-probe nodes, with `is_probe` set if `other` is a probe."""
    links = graph.filter(col("rank") >= _LINK_RANK).selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    probe_flags = broadcast(probes.selectExpr("node AS other", "true AS is_probe"))
    real_node_links = links.join(
        broadcast(probes.select("node")), "node", "left_anti"
    ).distinct()
    return real_node_links.join(probe_flags, "other", "left").fillna(False)


def _describe_nodes(
    nodes: DataFrame,
    graph: DataFrame,
    links: DataFrame,
    buckets: DataFrame,
    config: NNDescentConfig,
    work_dir: str,
) -> DataFrame:
    """Return each node's `weight`, `component` and `n_links`. The link count includes identical vectors."""
    roots = connected_components(links.filter("NOT is_probe"), "node", "other")
    # A probe occupies a slot in a neighbour list but has no weight.
    weighted_links = lookup(links, nodes.selectExpr("node AS other", "weight"), "other")
    degrees = weighted_links.groupBy("node").agg(
        count("*").alias("listed"), F.sum("weight").alias("reached")
    )
    base_stats = (
        nodes.select("node", "weight")
        .join(roots, "node", "left")
        .join(degrees, "node", "left")
    )
    base_stats = materialize(
        base_stats.withColumn("component", coalesce("root", "node")).drop("root"),
        work_dir,
    )

    full_list_nodes = base_stats.filter(col("listed") >= config.enlarged)
    listed_weight = col("weight") + coalesce("reached", lit(0))
    if full_list_nodes.isEmpty():
        return base_stats.select(
            "node", "weight", "component", (listed_weight - 1).alias("n_links")
        )
    members = semi_join(
        base_stats.select("node", "component"), full_list_nodes, "component"
    ).join(nodes, "node")
    members = materialize(members, work_dir)
    centroids = materialize(compute_centroids(members, "component"), work_dir)
    members = materialize(
        with_centroid_angle(members, centroids, "component"), work_dir
    )
    exact_counts = count_links(members, config.threshold, config.tile_size, work_dir)
    node_stats = base_stats.join(exact_counts, "node", "left").withColumn(
        "n_links", coalesce("counted", listed_weight) - 1
    )

    adjacent = _find_adjacent_components(
        members.select("node", "component"), graph, buckets
    )
    candidates = materialize(
        _find_cross_component_candidates(
            adjacent.join(nodes, "node"), base_stats, members, centroids, config
        ),
        work_dir,
    )
    if not candidates.isEmpty():
        cross_links = materialize(
            _count_cross_component_links(
                members, candidates.join(nodes, "node"), config
            ),
            work_dir,
        )
        merged_roots = connected_components(
            cross_links, "home", "component"
        ).withColumnRenamed("node", "component")
        cross_counts = cross_links.groupBy("node").agg(
            F.sum("counted").alias("crossed")
        )
        node_stats = lookup(
            node_stats.join(cross_counts, "node", "left"), merged_roots, "component"
        ).withColumns(
            {
                "component": coalesce("root", "component"),
                "n_links": expr("n_links + coalesce(crossed, 0)"),
            }
        )
    return node_stats.select("node", "weight", "component", "n_links")


def _find_adjacent_components(
    members: DataFrame, graph: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Pair each `node` with every `component` in `members` that appears in its neighbour list or its LSH buckets.

    Components are deduplicated per bucket before the join, so a large cluster does not cause fan-out.
    """
    bucket_components = (
        buckets.join(members, "node").select("region", "component").distinct()
    )
    by_bucket = salted_lookup(buckets, bucket_components, "region", "inner")
    by_neighbour = lookup(
        graph, members.withColumnRenamed("node", "other"), "other", "inner"
    )
    return union_all(
        pairs.select("node", "component") for pairs in (by_bucket, by_neighbour)
    ).distinct()


def _find_cross_component_candidates(
    adjacent: DataFrame,
    node_stats: DataFrame,
    members: DataFrame,
    centroids: DataFrame,
    config: NNDescentConfig,
) -> DataFrame:
    """Pair each `node` (from component `home`) with every other adjacent dense `component` that it could link to.

    A component is dense if any member has a full neighbour list. A candidate's angle to the centroid must be at most
    the component's radius plus the threshold angle. Between two dense components, only the one with the higher id
    supplies candidates, so no pair is compared twice.
    """
    max_angle = F.max("angle") + math.acos(config.threshold) + ANGLE_TOLERANCE
    bounds = members.groupBy("component").agg(
        max_angle.alias("reach"), F.max(F.size("vector")).alias("length")
    )
    dense_flags = members.selectExpr("node", "true AS is_crowded")
    source_components = node_stats.selectExpr("node", "component AS home").join(
        dense_flags, "node", "left"
    )
    pairs = adjacent.join(source_components, "node").filter(
        "is_crowded IS NULL OR home > component"
    )
    comparable = lookup(pairs, bounds, "component", "inner").filter(
        "size(vector) = length"
    )
    return (
        with_centroid_angle(comparable, centroids, "component")
        .filter("angle <= reach")
        .select("node", "home", "component")
    )


def _count_cross_component_links(
    members: DataFrame, candidates: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Compare each `component`'s members with its candidates, tile by tile.

    Returns one row per tile for each node with a cross-component link, with the total linked weight as `counted`.
    """

    def count_tile_links(tile: pa.Table) -> list:
        ((_, units),) = unit_vectors_by_dimension(tile["vector"])
        weights = tile["weight"].to_numpy()
        counts = np.zeros(tile.num_rows, np.int64)
        member_mask = tile["home"].to_numpy() == tile["component"].to_numpy()
        is_linked = units[member_mask] @ units[~member_mask].T >= config.threshold
        counts[member_mask], counts[~member_mask] = (
            is_linked @ weights[~member_mask],
            weights[member_mask] @ is_linked,
        )
        return [
            values[counts > 0]
            for values in (*(tile[name].to_numpy() for name in key_columns), counts)
        ]

    key_columns = ("node", "home", "component")
    combined = (
        members.drop("angle")
        .withColumn("home", col("component"))
        .unionByName(candidates)
    )
    is_member = col("home") == col("component")
    chunk_counts = combined.groupBy("component").agg(
        ceil(count_if(is_member) / config.tile_size).alias("hosting"),
        ceil(count_if(~is_member) / config.tile_size).alias("visiting"),
    )
    with_counts = lookup(
        combined, chunk_counts.filter("visiting > 0"), "component", "inner"
    )
    chunked = with_counts.withColumn(
        "chunk", expr("pmod(xxhash64(node), if(home = component, hosting, visiting))")
    )
    chunked = chunked.withColumn(
        "facing",
        expr("explode(sequence(0, if(home = component, visiting, hosting) - 1))"),
    )
    tile_id = expr(
        "if(home = component, chunk * visiting + facing, facing * visiting + chunk)"
    )
    tiles = chunked.select(
        *key_columns, "weight", "vector", tile_id.alias("tile")
    ).groupBy("component", "tile")
    return map_groups(
        tiles, count_tile_links, "node long, home long, component long, counted long"
    )
