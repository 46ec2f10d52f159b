"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic
in the length of the longest chain, the edge list never grows, and no step collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from ordermart.operators.joins import lookup
from ordermart.storage import materialize, working_folder


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node in its component. Roots get no row of their own."""
    non_loop_edges = edges.filter(col(src_col) != col(dst_col))
    oriented = non_loop_edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    with working_folder(edges.sparkSession) as temp_dir:
        current_edges = materialize(oriented.distinct(), temp_dir)
        while not _has_converged(current_edges):
            current_edges = materialize(
                _small_star(_large_star(current_edges)), temp_dir
            )
        return materialize(current_edges)


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each edge's larger endpoint to the minimum neighbour of its smaller endpoint."""
    min_neighbours = _min_neighbour(edges).withColumnRenamed("node", "root")
    return lookup(edges, min_neighbours, "root").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined = lookup(edges, _min_neighbour(edges), "node", "inner")
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(new_node.alias("node"), col("lowest").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_node)")
    degrees = endpoints.groupBy("id").agg(
        count_if("is_node").alias("roots"), count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").isEmpty()
