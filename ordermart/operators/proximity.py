"""Exact nearest-neighbour distance and total site weight within a radius, without cross-joining points and sites."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, inline, lit, struct, when

from ordermart.functions.geo import EARTH_RADIUS_KM, chord_to_arc_km, to_cartesian
from ordermart.storage import materialize

# Cell edge length in km per grid level. The first splits the globe into octants; each is 1/8 of the previous one.
CELL_EDGES_KM = (8192, 1024, 128, 16, 2)
_AXES = ("x", "y", "z")


def compute_proximity(
    points: DataFrame, sites: DataFrame, key: str, radius_km: float
) -> DataFrame:
    """Return `key`, `nearest_km` and `weight_within` for points (`key`, `lat`, `lng`) and sites (`lat`, `lng`, `weight`).

    Sites are aggregated into a hierarchical grid index with a total weight and bounding box per cell, which each point
    traverses using equi-joins. A cell fully inside the radius is counted without being expanded. A cell is expanded
    only if it partially overlaps the radius or may still contain the nearest site, so a dense city costs a few cells
    per point rather than one row per site. The result is empty if there are no sites.
    """
    chord_radius = (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
    grid_index = materialize(_build_grid_index(sites))
    octants = array(
        *(
            _cell_struct(*map(lit, (x, y, z)))
            for x in (-1, 0)
            for y in (-1, 0)
            for z in (-1, 0)
        )
    )
    frontier = points.withColumns(to_cartesian("lat", "lng")).select(
        key,
        *_AXES,
        explode(octants).alias("cell"),
        lit(True).alias("uncounted"),
        lit(0).alias("weight_within"),
    )
    point_window = Window.partitionBy(key)
    for depth in range(len(CELL_EDGES_KM)):
        children = grid_index.filter(col("depth") == depth).drop("depth")
        expanded = frontier.withColumnRenamed("cell", "parent").join(children, "parent")
        expanded = expanded.selectExpr(
            "*",
            _norm_sql("greatest(low_{0} - {0}, {0} - high_{0}, 0D)") + " AS near",
            _norm_sql("greatest({0} - low_{0}, high_{0} - {0})") + " AS far",
        )
        uncounted = col("uncounted")
        min_dist = col("near")
        max_dist = col("far")
        enclosed_weight = when(
            uncounted & (max_dist <= chord_radius), col("weight")
        ).otherwise(0)
        frontier = expanded.select(
            key,
            *_AXES,
            "cell",
            "near",
            (uncounted & (min_dist <= chord_radius) & (max_dist > chord_radius)).alias(
                "uncounted"
            ),
            (col("weight_within") + F.sum(enclosed_weight).over(point_window)).alias(
                "weight_within"
            ),
            F.min(max_dist).over(point_window).alias("bound"),
        )
        frontier = frontier.filter(uncounted | (min_dist <= col("bound"))).drop("near")
        frontier = (
            frontier if depth == len(CELL_EDGES_KM) - 1 else frontier.drop("bound")
        )
    return frontier.groupBy(key).agg(
        chord_to_arc_km(F.min("bound")).alias("nearest_km"),
        F.max("weight_within").alias("weight_within"),
    )


def _cell_struct(x: Column, y: Column, z: Column) -> Column:
    return struct(
        *(value.cast("double").alias(axis) for axis, value in zip(_AXES, (x, y, z)))
    )


def _norm_sql(offset_template: str) -> str:
    return (
        "sqrt("
        + " + ".join(f"pow({offset_template.format(axis)}, 2)" for axis in _AXES)
        + ")"
    )


def _build_grid_index(sites: DataFrame) -> DataFrame:
    """Return one row per non-empty cell below the octant level. Leaf cells are the exact site positions."""
    cell_path = [
        _cell_struct(*(floor(col(axis) / edge_km) for axis in _AXES))
        for edge_km in CELL_EDGES_KM
    ]
    cell_path.append(_cell_struct(*map(col, _AXES)))
    levels = [
        struct(lit(depth).alias("depth"), parent.alias("parent"), cell.alias("cell"))
        for depth, (parent, cell) in enumerate(zip(cell_path, cell_path[1:]))
    ]
    site_cells = sites.withColumns(to_cartesian("lat", "lng")).select(
        *_AXES, "weight", inline(array(*levels))
    )
    return site_cells.groupBy("depth", "parent", "cell").agg(
        F.sum("weight").alias("weight"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )
