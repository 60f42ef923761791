"""Distributed spatial joins on a multi-level grid.

Spark plans a join without an equality as a nested loop, so every spatial join here is turned into
an equi-join on grid cells:

* A *feature* (polygon, or a point with a search radius) is given the cells its (padded) bounding
  box touches, on the coarsest-needed level of a pyramid of grids: level L has cells of
  ``base * 2**L`` degrees and a feature uses the lowest level at which its box spans at most
  ``span + 1`` cells per axis. Large rural blocks therefore do not explode into thousands of cells.
* A point gets exactly one cell on each level in use (a handful of levels, a tiny broadcast).
* Join on (level, cell), keep pairs whose point lies in the padded box, then run the exact test.
  A point has one cell per level and a feature uses one level, so no pair is produced twice.

Both sides are shuffled on the cell key; hot cells (a dense city centre) are split by AQE's skew
join handling. Points are deduplicated by location before joining and counted rows are joined back
by location, so a stop served by many routes is tested once.

Distance joins first meet a *cell summary* (one representative point and the box of the cell's
points) instead of every point: a representative within reach settles a coverage test, and the
best representative bounds the nearest search, so only cells that can still win are expanded to
their points. Inputs read more than once are checkpointed into the session's checkpoint folder.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.geometry import (DEG, WGS84_A, WGS84_E2, degree_padding, point_distance_m,
                                        with_ground_distance, with_planar_relation)
from civitas.session import scratch_path
from civitas.sources.sinks import cut_lineage, remove_scratch, write_table


@dataclass(frozen=True)
class Grid:
    base: float = 0.01  # finest cell edge, degrees (about 1 km)
    span: int = 4       # a feature's box spans at most span + 1 cells per axis at its level

    def level_of(self, width: Column, height: Column) -> Column:
        extent = F.greatest(width, height) / F.lit(self.base * self.span)
        return F.when(extent <= 1, F.lit(0)).otherwise(F.ceil(F.log2(extent))).cast("int")

    def size(self, level: Column) -> Column:
        return F.lit(self.base) * F.pow(F.lit(2.0), level)


DEFAULT_GRID = Grid()


def _cover(features: DataFrame, grid: Grid) -> DataFrame:
    """Explode features (with ``_bx0.._by1`` padded boxes) into their cells ``(_lvl, _cx, _cy)``."""
    lvl = grid.level_of(F.col("_bx1") - F.col("_bx0"), F.col("_by1") - F.col("_by0"))
    with_level = features.withColumn("_lvl", lvl)
    size = grid.size(F.col("_lvl"))
    return (with_level
            .withColumn("_cx", F.explode(F.sequence(F.floor(F.col("_bx0") / size).cast("long"),
                                                    F.floor(F.col("_bx1") / size).cast("long"))))
            .withColumn("_cy", F.explode(F.sequence(F.floor(F.col("_by0") / size).cast("long"),
                                                    F.floor(F.col("_by1") / size).cast("long")))))


def _point_cells(points: DataFrame, levels: DataFrame, grid: Grid, x: str, y: str) -> DataFrame:
    size = grid.size(F.col("_lvl"))
    return (points.crossJoin(F.broadcast(levels))
            .withColumn("_cx", F.floor(F.col(x) / size).cast("long"))
            .withColumn("_cy", F.floor(F.col(y) / size).cast("long")))


def _padded(features: DataFrame, pad_x: Column | None, pad_y: Column | None) -> DataFrame:
    px = pad_x if pad_x is not None else F.lit(0.0)
    py = pad_y if pad_y is not None else F.lit(0.0)
    return (features.where(F.col("min_x").isNotNull())
            .withColumns({"_bx0": F.col("min_x") - px, "_bx1": F.col("max_x") + px,
                          "_by0": F.col("min_y") - py, "_by1": F.col("max_y") + py}))


def _levels(boxed: DataFrame, grid: Grid) -> DataFrame:
    return boxed.select(grid.level_of(F.col("_bx1") - F.col("_bx0"),
                                      F.col("_by1") - F.col("_by0")).alias("_lvl")).distinct()


def _in_box(x: str, y: str) -> Column:
    return (F.col(x).between(F.col("_bx0"), F.col("_bx1"))
            & F.col(y).between(F.col("_by0"), F.col("_by1")))


_CELL = ["_lvl", "_cx", "_cy"]
_BOX = ["_bx0", "_bx1", "_by0", "_by1"]


def candidate_pairs(features: DataFrame, points: DataFrame, x: str = "x", y: str = "y",
                    pad_x: Column | None = None, pad_y: Column | None = None,
                    grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Every (feature, point) pair with the point inside the feature's box padded by (pad_x, pad_y).

    ``features`` needs ``min_x, min_y, max_x, max_y``; ``points`` needs columns ``x`` and ``y``.
    Feature rows with a NULL box and points with NULL coordinates pair with nothing.
    """
    boxed = _padded(features, pad_x, pad_y)
    cells = _cover(boxed, grid)
    pts = _point_cells(points.where(F.col(x).isNotNull() & F.col(y).isNotNull()), _levels(boxed, grid),
                       grid, x, y)
    return cells.join(pts, _CELL).where(_in_box(x, y)).drop(*_CELL, *_BOX)


def _cell_summaries(point_cells: DataFrame, rep: list[str]) -> DataFrame:
    """Per non-empty cell: one representative point (smallest by ``rep``) and the points' box."""
    return (point_cells.groupBy(*_CELL)
            .agg(F.min(F.struct(*rep)).alias("_rep"),
                 F.min("x").alias("_qx0"), F.max("x").alias("_qx1"),
                 F.min("y").alias("_qy0"), F.max("y").alias("_qy1")))


def _box_gap() -> Column:
    """Planar gap in degrees between a feature's box and a cell's point box (0 when they meet)."""
    dx = F.greatest(F.lit(0.0), F.col("_qx0") - F.col("max_x"), F.col("min_x") - F.col("_qx1"))
    dy = F.greatest(F.lit(0.0), F.col("_qy0") - F.col("max_y"), F.col("min_y") - F.col("_qy1"))
    return F.sqrt(dx * dx + dy * dy)


def _boxes_meet() -> Column:
    return ((F.col("_qx1") >= F.col("_bx0")) & (F.col("_qx0") <= F.col("_bx1"))
            & (F.col("_qy1") >= F.col("_by0")) & (F.col("_qy0") <= F.col("_by1")))


def polygon_point_pairs(polygons: DataFrame, points: DataFrame, x: str = "x", y: str = "y",
                        grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Pairs where the point is inside the polygon or on its boundary (``edges`` column needed)."""
    pairs = with_planar_relation(candidate_pairs(polygons, points, x, y, grid=grid), "edges", x, y)
    return pairs.where(F.col("_g_covers")).drop("_g_covers", "_g_dist")


def count_points_in_polygons(polygons: DataFrame, key: str, points: DataFrame,
                             x: str = "x", y: str = "y", out: str = "point_rows",
                             grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``(key, out)`` for every polygon row: point rows inside or on it, 0 when none.

    Point rows are first counted per location (map-side combined), the distinct locations are
    tested, and the location counts are summed per polygon.
    """
    located = cut_lineage(points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
                          .groupBy(F.col(x).alias("x"), F.col(y).alias("y"))
                          .agg(F.count(F.lit(1)).alias("_rows")))
    shapes = cut_lineage(polygons.select(key, "min_x", "min_y", "max_x", "max_y", "edges"))
    hits = (polygon_point_pairs(shapes, located, grid=grid)
            .groupBy(key).agg(F.sum("_rows").alias("_hits")))
    return (shapes.select(key).join(hits, key, "left")
            .select(key, F.coalesce(F.col("_hits"), F.lit(0)).cast("bigint").alias(out)))


def polygons_within_planar_distance(polygons: DataFrame, key: str, points: DataFrame, r_deg: float,
                                    x: str = "x", y: str = "y", out: str = "within",
                                    grid: Grid | None = None) -> DataFrame:
    """``(key, out)``: whether any point lies within ``r_deg`` planar degrees of the polygon (0 inside)."""
    return _polygons_near(polygons, key, points, r_deg, "degrees", x, y, out, grid or Grid(base=max(1e-3, r_deg)))


def polygons_within_distance(polygons: DataFrame, key: str, points: DataFrame, r_m: float,
                             x: str = "x", y: str = "y", out: str = "within",
                             grid: Grid | None = None) -> DataFrame:
    """``(key, out)``: whether any point lies within ``r_m`` metres of the polygon (0 inside)."""
    return _polygons_near(polygons, key, points, r_m, "metres", x, y, out,
                          grid or Grid(base=max(0.001, 4 * r_m / 111_000.0)))


def _polygons_near(polygons: DataFrame, key: str, points: DataFrame, r: float, metric: str, x: str, y: str,
                   out: str, grid: Grid) -> DataFrame:
    """``(key, out)``: whether any point lies within ``r`` (in ``metric``) of the polygon.

    Two passes over the grid join. First each non-empty cell near the polygon is tested through one
    representative point; a polygon within reach of a representative is settled without looking at
    the cell's other points. Only the rest meet the individual points of their cells, so a block in
    a dense centre, or any block under a very wide radius, costs one test per cell rather than one
    per stop.
    """
    located = cut_lineage(points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
                          .select(F.col(x).alias("x"), F.col(y).alias("y")).distinct())
    shapes = cut_lineage(polygons.select(key, "min_x", "min_y", "max_x", "max_y", "edges"))
    pads = (F.lit(r), F.lit(r)) if metric == "degrees" else degree_padding(r, F.col("min_y"), F.col("max_y"))
    # Edges can be long lists: each polygon's meet its cells only after those out of reach have been dropped.
    edges = shapes.select(key, "edges")
    boxed = _padded(shapes.drop("edges"), *pads)
    cells = _cover(boxed, grid)
    point_cells = _point_cells(located, _levels(boxed, grid), grid, "x", "y")
    near_cells = (cells.join(_cell_summaries(point_cells, ["x", "y"]), _CELL).where(_boxes_meet())
                  .withColumns({"_rx": F.col("_rep.x"), "_ry": F.col("_rep.y")}).join(edges, key))
    near_cells = cut_lineage(_measured(near_cells, "_rx", "_ry", "_rep_d", metric)
                             .select(key, "_rep_d", *_CELL, *_BOX))
    by_rep = near_cells.where(F.col("_rep_d") <= r).select(key).distinct()
    rest = near_cells.join(by_rep, key, "left_anti")
    pairs = rest.join(point_cells, _CELL).where(_in_box("x", "y")).join(edges, key)
    by_point = _measured(pairs, "x", "y", "_d", metric).where(F.col("_d") <= r).select(key).distinct()
    near = by_rep.unionByName(by_point).withColumn("_near", F.lit(True))
    return (shapes.select(key).join(near, key, "left")
            .select(key, F.coalesce(F.col("_near"), F.lit(False)).alias(out)))


def polygon_point_pairs_within(polygons: DataFrame, points: DataFrame, r_m: float, x: str = "x", y: str = "y",
                               grid: Grid | None = None) -> DataFrame:
    """Pairs with the point within ``r_m`` metres of the polygon (0 inside); ``edges`` column needed."""
    grid = grid or Grid(base=max(0.001, 4 * r_m / 111_000.0))
    pad_x, pad_y = degree_padding(r_m, F.col("min_y"), F.col("max_y"))
    pairs = candidate_pairs(cut_lineage(polygons), points, x, y, pad_x, pad_y, grid)
    return with_ground_distance(pairs, "edges", x, y, "_metres").where(F.col("_metres") <= r_m).drop("_metres")


def points_within_distance(centres: DataFrame, key: str, cx: str, cy: str, points: DataFrame,
                           r_m: float, x: str = "x", y: str = "y", out: str = "within",
                           grid: Grid | None = None) -> DataFrame:
    """``(key, out)``: whether any point lies within ``r_m`` metres of the centre (cx, cy)."""
    grid = grid or Grid(base=max(0.001, 4 * r_m / 111_000.0))
    located = cut_lineage(points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
                          .select(F.col(x).alias("x"), F.col(y).alias("y")).distinct())
    centres = cut_lineage(centres.select(key, cx, cy))
    boxes = (centres.where(F.col(cx).isNotNull() & F.col(cy).isNotNull())
             .select(key, F.col(cx).alias("_px"), F.col(cy).alias("_py"),
                     F.col(cx).alias("min_x"), F.col(cx).alias("max_x"),
                     F.col(cy).alias("min_y"), F.col(cy).alias("max_y")))
    pad_x, pad_y = degree_padding(r_m, F.col("min_y"), F.col("max_y"))
    pairs = candidate_pairs(boxes, located, pad_x=pad_x, pad_y=pad_y, grid=grid)
    near = (pairs.where(point_distance_m(F.col("_px"), F.col("_py"), F.col("x"), F.col("y")) <= r_m)
            .select(key).distinct().withColumn("_near", F.lit(True)))
    return (centres.select(key).join(near, key, "left")
            .select(key, F.coalesce(F.col("_near"), F.lit(False)).alias(out)))


def nearest_points(spark: SparkSession, polygons: DataFrame, key: str, points: DataFrame,
                   point_id: str, x: str = "x", y: str = "y", start_deg: float | None = None,
                   growth: float = 2.0, metric: str = "degrees", out_path: str | None = None) -> DataFrame:
    """For each polygon, the nearest point (0 inside or on), ties by ``point_id``.

    ``metric='degrees'`` ranks by planar longitude/latitude distance; ``'metres'`` by ground
    distance on WGS84. Returns ``(key, point_id, x, y, planar_distance)``, where the distance is in
    the chosen metric, for polygons that have a nearest point.

    With metres a polygon settles when its best ground distance is at most ``r_k`` times the least
    metres per degree anywhere in its padded box, so every point outside the box is farther.

    Widening search: round k looks at the points within ``r_k`` of each unresolved polygon's box,
    expanding only the grid cells whose representative-point bound says they can hold the nearest
    one (``_pruned_candidates``). A polygon is settled when its best candidate is within ``r_k``:
    any point not seen is outside the padded box and therefore farther. The rest go to the next
    round with ``r_k * growth``; once ``r_k`` spans every polygon and point, every remaining polygon
    has all points in reach, so the loop always ends with an exact answer. Each round's results and
    the unresolved set are written to a scratch folder, which cuts the lineage of the loop. With
    ``out_path`` the answer is written there and the scratch folder is removed.
    """
    # Points at one location tie, and ties go to the smallest id: keep one row per location.
    pts = cut_lineage(points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
                      .groupBy(F.col(x).alias("x"), F.col(y).alias("y"))
                      .agg(F.min(F.col(point_id)).alias("_pid")))
    shapes = polygons.where(F.col("min_x").isNotNull()).select(key, "min_x", "min_y", "max_x",
                                                               "max_y", "edges")
    stats = (pts.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("px0"), F.max("x").alias("px1"),
                     F.min("y").alias("py0"), F.max("y").alias("py1"))
             .crossJoin(shapes.agg(F.min("min_x").alias("sx0"), F.max("max_x").alias("sx1"),
                                   F.min("min_y").alias("sy0"), F.max("max_y").alias("sy1")))
             .first())
    schema = (f"`{key}` string, `{point_id}` string, x double, y double, planar_distance double")
    if not stats["n"] or stats["sx0"] is None:
        return spark.createDataFrame([], schema)
    xs = [stats["px0"], stats["px1"], stats["sx0"], stats["sx1"]]
    ys = [stats["py0"], stats["py1"], stats["sy0"], stats["sy1"]]
    span = math.hypot(max(xs) - min(xs), max(ys) - min(ys))
    if start_deg is None:
        area = max((stats["px1"] - stats["px0"]) * (stats["py1"] - stats["py0"]), 1e-12)
        start_deg = max(1e-4, 2 * math.sqrt(area / stats["n"]))
    root = scratch_path(spark, "nearest")
    remaining = write_table(shapes, f"{root}/remaining-0")
    radius = start_deg
    round_no = 0
    while True:
        final = radius >= span
        grid = Grid(base=max(radius / 2, 1e-4))
        pairs = _pruned_candidates(remaining, key, pts, radius, grid, metric)
        best = (_measured(pairs, "x", "y", "_d", metric)
                .groupBy(key).agg(F.min(F.struct("_d", "_pid", "x", "y")).alias("b"),
                                  F.first("_reach").alias("_reach"))
                .select(key, F.col("b._pid").alias(point_id), "b.x", "b.y",
                        F.col("b._d").alias("planar_distance"), "_reach"))
        if not final:
            best = best.where(F.col("planar_distance") <= F.col("_reach"))
        best = best.drop("_reach")
        settled = write_table(best, f"{root}/settled/round={round_no}")
        if final:
            break
        remaining = write_table(remaining.join(settled.select(key), key, "left_anti"),
                                f"{root}/remaining-{round_no + 1}")
        if remaining.limit(1).count() == 0:
            break
        radius *= growth
        round_no += 1
    answer = spark.read.parquet(f"{root}/settled").select(key, point_id, "x", "y", "planar_distance")
    if out_path is None:
        return answer
    written = write_table(answer, out_path)
    remove_scratch(spark, root)
    return written


def _min_metres_per_degree(radius: float) -> Column:
    """Least metres per degree (either axis) anywhere in a box padded by ``radius`` degrees."""
    poleward = F.least(F.greatest(F.abs(F.col("min_y") - radius), F.abs(F.col("max_y") + radius)),
                       F.lit(90.0))
    east_west = F.lit(WGS84_A * DEG) * F.cos(poleward * DEG)
    return F.least(east_west, F.lit(WGS84_A * (1 - WGS84_E2) * DEG))


def _measured(df: DataFrame, px: str, py: str, out: str, metric: str) -> DataFrame:
    if metric == "degrees":
        return with_planar_relation(df, "edges", px, py, prefix="_m").withColumnRenamed("_m_dist", out) \
            .drop("_m_covers")
    if metric == "metres":
        return with_ground_distance(df, "edges", px, py, out)
    raise ValueError(f"unknown metric {metric!r}")


def _pruned_candidates(shapes: DataFrame, key: str, pts: DataFrame, radius: float, grid: Grid,
                       metric: str = "degrees") -> DataFrame:
    """(polygon, point) pairs that can hold the polygon's nearest point within reach of ``radius``.

    Every non-empty cell in reach gives an upper bound (the distance to its representative point);
    a cell whose point box lies farther than the polygon's best bound holds no point nearer than
    that representative, so only cells with gap <= bound are expanded to their points. The nearest
    point and every point tied with it lie in such cells, so the answer stays exact. ``_reach`` is
    the distance within which the round's answer is final (``radius`` in the chosen metric).
    """
    edges = shapes.select(key, "edges")  # joined only to the cells in reach
    boxed = _padded(shapes.drop("edges"), F.lit(radius), F.lit(radius))
    scale = F.lit(1.0) if metric == "degrees" else _min_metres_per_degree(radius)
    boxed = boxed.withColumn("_scale", scale).withColumn("_reach", F.lit(radius) * F.col("_scale"))
    cells = _cover(boxed, grid)
    point_cells = _point_cells(pts, _levels(boxed, grid), grid, "x", "y")
    near_cells = (cells.join(_cell_summaries(point_cells, ["x", "y", "_pid"]), _CELL)
                  .where(_boxes_meet())
                  .withColumns({"_gap": _box_gap() * F.col("_scale"), "_rx": F.col("_rep.x"),
                                "_ry": F.col("_rep.y")})
                  .where(F.col("_gap") <= F.col("_reach")).join(edges, key))
    bounded = cut_lineage(_measured(near_cells, "_rx", "_ry", "_r_dist", metric)
                          .select(key, "_gap", "_r_dist", "_reach", *_CELL, *_BOX))
    bound = bounded.groupBy(key).agg(F.min("_r_dist").alias("_bound"))
    kept = (bounded.join(bound, key).where(F.col("_gap") <= F.col("_bound"))
            .select(key, "_reach", *_CELL, *_BOX))
    return kept.join(point_cells, _CELL).where(_in_box("x", "y")).drop(*_CELL, *_BOX).join(edges, key)
