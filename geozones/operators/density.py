"""Density-based zones (DBSCAN) and chain components on a grid, without listing the pairs of dense places.

Cells are half the radius wide, so all points of a cell are near each other. A
cell with enough points needs no test: all its points are core. Only points of
the other, sparse cells are compared one by one, and there are few in each.
Neighbouring cells are linked in two steps. First, a few representatives of
each cell are compared, which links nearly all that belong together. Then,
points are compared only where different groups come close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geozones.operators.components import components
from geozones.operators.neighbours import Grid, contraction_cell, near_positions, radius_pairs, weighted_positions
from geozones.session import written


def _node_links(pairs: DataFrame) -> DataFrame:
    """Pairs of points as links between the nodes that they belong to."""
    return pairs.select(F.least("src_node", "dst_node").alias("src"), F.greatest("src_node", "dst_node").alias("dst")) \
        .where(F.col("src") != F.col("dst")).distinct()


def linked_cells(pos: DataFrame, radius_km: float, grid: Grid, strict: bool) -> DataFrame:
    """``(node, component)``: cells of positions joined by chains of steps within ``radius_km``.

    ``pos`` has ``pid``, ``lat``, ``long`` and ``node``, the least ``pid`` of the position's cell.
    """
    places = pos.groupBy("node", contraction_cell("lat", "long", radius_km / 4, grid).alias("part")) \
        .agg(F.min("pid").alias("pid"), F.min_by(F.struct("lat", "long"), "pid").alias("at")) \
        .select("node", "pid", "at.lat", "at.long")
    nodes = pos.select("node").distinct()
    found = components(nodes, _node_links(
        radius_pairs(places, radius_km, "pid", strict=strict, carry=["node"], grid=grid)), "node")
    placed = written(pos.join(found, "node").select(
        "pid", "lat", "long", "component", grid.wide_cell(radius_km).alias("cell")), "grouped-positions")
    held = placed.select("cell", "component").distinct()
    around = held.select(F.explode(grid.cells_around(F.col("cell"), radius_km)).alias("cell"), F.col("component").alias("other"))
    border = held.join(around, "cell").where(F.col("component") != F.col("other")).select("cell", "component").distinct()
    border = placed.join(border, ["cell", "component"]).select("pid", "lat", "long", "component")
    close = near_positions(border, border, radius_km, grid, strict, F.col("component") < F.col("near_component"))
    links = close.select(F.col("component").alias("src"), F.col("near_component").alias("dst")).distinct()
    links = written(links, "group-links")
    if links.isEmpty():
        return found
    groups = found.select(F.col("component").alias("group")).distinct()
    merged = components(groups, links, "group").toDF("component", "merged")
    return found.join(merged, "component").select("node", F.col("merged").alias("component"))


def gridded_positions(points: DataFrame, id_col: str, radius_km: float) -> tuple[DataFrame, Grid]:
    """Distinct positions with their weight ``w``, least id ``pid`` and ``cell``, written once, and their grid."""
    pos = written(weighted_positions(points, id_col), "positions")
    grid = Grid.of(pos)
    return pos.withColumn("cell", contraction_cell("lat", "long", radius_km, grid)), grid


def density_zones(points: DataFrame, id_col: str, radius_km: float, min_points: int) -> DataFrame:
    """``points`` with ``is_core``, ``zone`` and ``n_members``.

    A point is core if at least ``min_points`` points, itself included, lie
    within ``radius_km``. Core points that a chain of such steps links share a
    zone, named by their least id. Any other point joins the zone of the
    closest core point within the radius (ties: the least id); without one, it
    is noise, with null ``zone`` and ``n_members``. Ids must be unique.
    """
    pos, grid = gridded_positions(points.select(id_col, "lat", "long"), id_col, radius_km)
    totals = pos.groupBy("cell").agg(F.sum("w").alias("total"))
    pos = written(pos.join(totals, "cell").withColumn("dense", F.col("total") >= min_points).drop("total"), "positions")
    sparse = pos.where(~F.col("dense")).select("pid", "lat", "long")
    near = written(near_positions(sparse, pos.select("pid", "lat", "long", "w"), radius_km, grid, strict=False)
                   .select("pid", "near_pid", "near_w", "km"), "sparse-neighbours")
    counted = near.groupBy("pid").agg(F.sum("near_w").alias("around")).where(F.col("around") >= min_points).select("pid")
    core = pos.where("dense").select("pid", "lat", "long", "cell").unionByName(
        pos.select("pid", "lat", "long", "cell").join(counted, "pid"))
    nodes = core.groupBy("cell").agg(F.min("pid").alias("node"))
    core = written(core.join(nodes, "cell").select("pid", "lat", "long", "node"), "core-positions")
    core_zones = written(core.join(linked_cells(core, radius_km, grid, strict=False), "node")
                         .select("pid", F.col("component").alias("zone")), "core-zones")
    beside = near.join(core_zones.withColumnRenamed("pid", "near_pid"), "near_pid").join(core_zones, "pid", "left_anti") \
        .groupBy("pid").agg(F.min_by("zone", F.struct("km", "near_pid")).alias("zone"))
    zoned = core_zones.withColumn("is_core", F.lit(True)).unionByName(beside.withColumn("is_core", F.lit(False)))
    by_place = written(pos.select("pid", "lat", "long", "w").join(zoned, "pid", "left"), "zoned-positions")
    sizes = by_place.where(F.col("zone").isNotNull()).groupBy("zone").agg(F.sum("w").alias("n_members"))
    by_place = by_place.join(sizes, "zone", "left").select(
        "lat", "long", F.coalesce("is_core", F.lit(False)).alias("is_core"), "zone", "n_members")
    return points.join(by_place, ["lat", "long"])
