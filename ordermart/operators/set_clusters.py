"""Cosine k-means over item sets, with sparse centroids stored in a distributed DataFrame.

Each centroid is a group of (`cluster`, `item`, `weight`) rows, one per item in the cluster's sets. Neither the driver
nor any task holds all distinct items, so their number is unbounded. Each iteration joins set items to the centroids.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    md5,
    struct,
    to_json,
    unhex,
)

from ordermart.operators.joins import find_hot_keys, salted_lookup
from ordermart.session import create_local_df
from ordermart.storage import materialize, working_folder


def cluster_sets(
    sets: DataFrame,
    items_col: str,
    weight_col: str,
    k: int,
    candidates: int = 512,
    max_iterations: int = 20,
) -> DataFrame:
    """Assign a `cluster` ID to each set. Sets must be distinct arrays of unique items, each with a positive weight.

    Up to `k` initial centroids are chosen from the top `candidates` sets by weight. Each set is then assigned to its
    nearest centroid, with ties going to the lower cluster ID, until convergence or `max_iterations`. Null or empty sets
    and sets that share no item with any centroid are assigned to cluster `k`.
    """
    with working_folder(sets.sparkSession) as temp_dir:
        item_sets = sets.select(
            col(items_col).alias("items"), col(weight_col).alias("uses")
        )
        item_sets = materialize(
            item_sets.withColumn("id", unhex(md5(to_json(struct("items"))))), temp_dir
        )
        non_empty = item_sets.filter("size(items) > 0")
        terms = non_empty.selectExpr(
            "id", "uses / sqrt(size(items)) AS mass", "explode(items) AS item"
        )
        hot = find_hot_keys(terms, "item")
        assignments = _select_seeds(non_empty, k, candidates)
        for _ in range(max_iterations):
            previous, assignments = assignments, materialize(
                _assign_clusters(terms, _compute_centroids(terms, assignments), hot),
                temp_dir,
            )
            if assignments.join(previous, ["id", "cluster"], "left_anti").isEmpty():
                break
        cluster = coalesce("cluster", lit(k))
        labelled = item_sets.join(assignments, "id", "left").select(
            "items", "uses", cluster
        )
        return materialize(labelled.toDF(items_col, weight_col, "cluster"))


def _select_seeds(sets: DataFrame, k: int, candidates: int) -> DataFrame:
    """Greedily pick one seed per cluster, maximizing the candidates' weighted gain in similarity to the nearest seed."""
    top_rows = sets.orderBy(desc("uses"), "id").take(candidates)
    item_sets = [frozenset(row["items"]) for row in top_rows]
    weights = np.array([row.uses for row in top_rows], float)
    similarities = np.array(
        [
            [len(a & b) / math.sqrt(len(a) * len(b)) for b in item_sets]
            for a in item_sets
        ]
    )
    max_similarity = np.zeros(len(item_sets))
    seeds = []
    for cluster in range(min(k, len(item_sets))):
        best_index = int(
            np.argmax(np.maximum(similarities - max_similarity, 0) @ weights)
        )
        max_similarity = np.maximum(max_similarity, similarities[best_index])
        seeds.append((bytes(top_rows[best_index].id), cluster))
    return create_local_df(sets.sparkSession, seeds, "id binary, cluster int")


def _compute_centroids(terms: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each centroid as the L2-normalized weighted sum of its cluster's unit vectors."""
    sums = (
        terms.join(assignments, "id")
        .groupBy("cluster", "item")
        .agg(F.sum("mass").alias("total"))
    )
    # Safe to broadcast: one row per cluster.
    norms = broadcast(
        sums.groupBy("cluster").agg(expr("sqrt(sum(total * total)) AS length"))
    )
    return sums.join(norms, "cluster").selectExpr(
        "item", "cluster", "total / length AS weight"
    )


def _assign_clusters(terms: DataFrame, centroids: DataFrame, hot: list) -> DataFrame:
    # Round so that floating-point summation order does not affect tie-breaking.
    score = F.round(F.sum("weight"), 9).alias("score")
    scores = (
        salted_lookup(terms, centroids, "item", "inner", hot)
        .groupBy("id", "cluster")
        .agg(score)
    )
    return scores.groupBy("id").agg(
        expr("max_by(cluster, struct(score, -cluster)) AS cluster")
    )
