"""Polygons that share a stretch of border."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.functions.geometry import BOUNDARY_EPS, point_distance_m
from civitas.operators.spatial import Grid
from civitas.sources.sinks import cut_lineage

#: Edges of blocks are mostly short, so the finest cells are about 50 metres wide. Longer ones take a cell of about their own
#: length, because every further cell is a further copy to shuffle.
EDGE_GRID = Grid(base=0.0005, span=1)
#: The stretch that two edges have in common, as shares of the longer one (p): both ends of the shorter one (q) must lie on its line.
_STRETCH = f"""CASE WHEN abs((qx1 - px1) * pdy - (qy1 - py1) * pdx) <= {BOUNDARY_EPS} * sqrt(l2)
                     AND abs((qx2 - px1) * pdy - (qy2 - py1) * pdx) <= {BOUNDARY_EPS} * sqrt(l2)
    THEN transform(array(struct(((qx1 - px1) * pdx + (qy1 - py1) * pdy) / l2 AS a, ((qx2 - px1) * pdx + (qy2 - py1) * pdy) / l2 AS b)),
                   t -> struct(greatest(0D, least(t.a, t.b)) AS a, least(1D, greatest(t.a, t.b)) AS b))[0] END"""


def edge_box(mark: str = "") -> dict[str, Column]:
    """Bounds of the edge in the columns ``x1`` to ``y2``, whose names may begin with a ``mark``."""
    ends = lambda axis: (f"{mark}{axis}1", f"{mark}{axis}2")
    return {f"{mark}b{axis}{i}": bound for axis in "xy"
            for i, bound in enumerate((F.least(*ends(axis)) - BOUNDARY_EPS, F.greatest(*ends(axis)) + BOUNDARY_EPS))}


def edge_cells(polygons: DataFrame, key: str, grid: Grid) -> DataFrame:
    """Edges of the polygons in the cells that they touch, once on each level in use from their own upwards.

    An edge's own level is the one where its box spans few cells. Two edges meet on the coarser of their own levels.
    """
    spread = polygons.select(F.col(key).alias("key"), "edges").repartition("key")  # few files can hold very many edges
    edges = spread.select("key", F.explode("edges").alias("e")).select("key", "e.*").where("x1 <> x2 OR y1 <> y2")
    box = edge_box()
    own = cut_lineage(edges.withColumn("own", grid.level_of(box["bx1"] - box["bx0"], box["by1"] - box["by0"])))
    levels = own.select(F.col("own").alias("level")).distinct()  # as many as the pyramid is high
    cell = lambda c: F.floor(box[c] / grid.size(F.col("level"))).cast("long")
    return (own.join(F.broadcast(levels), F.col("level") >= F.col("own"))
            .withColumn("cx", F.explode(F.sequence(cell("bx0"), cell("bx1"))))
            .withColumn("cy", F.explode(F.sequence(cell("by0"), cell("by1")))))


def shared_borders(polygons: DataFrame, key: str, grid: Grid = EDGE_GRID) -> DataFrame:
    """``a``, ``b`` and ``metres`` for every two polygons whose borders run together over some length, once with ``a < b``.

    ``polygons`` has ``key`` and ``edges``. Borders need not have corners in common, and touching in single points doesn't
    count. Edges are joined by grid cell, and a pair that shares several cells counts only in the one with the lower
    left corner of what their boxes have in common.
    """
    cells = edge_cells(polygons, key, grid)
    names = ["key", "x1", "y1", "x2", "y2", "own"]  # boxes are worked out again after the shuffle, which is cheaper than moving them
    side = lambda edges, mark: edges.select("level", "cx", "cy", *[F.col(c).alias(f"{mark}_{c}") for c in names])
    size = grid.size(F.col("level"))
    a, b = edge_box("a_"), edge_box("b_")
    corner = lambda axis: F.floor(F.greatest(a[f"a_b{axis}0"], b[f"b_b{axis}0"]) / size) == F.col(f"c{axis}")
    # One edge is on its own level, so the many short ones don't meet each other in large cells.
    pairs = (side(cells.where("level = own"), "a").join(side(cells, "b"), ["level", "cx", "cy"])
             .where((F.col("a_key") != F.col("b_key")) & ((F.col("b_own") < F.col("a_own")) | (F.col("a_key") < F.col("b_key")))
                    & (a["a_bx0"] <= b["b_bx1"]) & (b["b_bx0"] <= a["a_bx1"])
                    & (a["a_by0"] <= b["b_by1"]) & (b["b_by0"] <= a["a_by1"]) & corner("x") & corner("y")))
    length = lambda side: F.hypot(F.col(f"{side}_x2") - F.col(f"{side}_x1"), F.col(f"{side}_y2") - F.col(f"{side}_y1"))
    a_longer = length("a") >= length("b")
    ends = ("x1", "y1", "x2", "y2")
    # Written, so that what follows reads these columns instead of working each of them out many times over.
    sides = cut_lineage(pairs.select(F.least("a_key", "b_key").alias("a"), F.greatest("a_key", "b_key").alias("b"), *[F.when(a_longer, F.col(f"a_{c}")).otherwise(F.col(f"b_{c}")).alias(f"p{c}") for c in ends],
                          *[F.when(a_longer, F.col(f"b_{c}")).otherwise(F.col(f"a_{c}")).alias(f"q{c}") for c in ends]))
    sides = (sides
             .withColumns({"pdx": F.col("px2") - F.col("px1"), "pdy": F.col("py2") - F.col("py1")})
             .withColumn("l2", F.expr("pdx * pdx + pdy * pdy")).withColumn("t", F.expr(_STRETCH))
             .where(f"t.a < t.b AND (t.b - t.a) * sqrt(l2) > {BOUNDARY_EPS}"))
    at = lambda t: (F.col("px1") + F.col(f"t.{t}") * F.col("pdx"), F.col("py1") + F.col(f"t.{t}") * F.col("pdy"))
    metres = point_distance_m(*at("a"), *at("b"))
    middle = [F.round((F.col(f"p{c}1") + (F.col("t.a") + F.col("t.b")) / 2 * F.col(f"pd{c}")), 8).alias(f"m{c}") for c in "xy"]
    return (sides.select("a", "b", *middle, metres.alias("metres"))
            .groupBy("a", "b", "mx", "my").agg(F.max("metres").alias("metres"))  # a border that a polygon follows twice counts once
            .groupBy("a", "b").agg(F.sum("metres").alias("metres")))
