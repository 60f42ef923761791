"""Randomised polygons and points (made up for the test): grid joins equal brute force."""

from __future__ import annotations

import random

import pytest

from civitas.functions.geometry import edges_of, parse_multipolygon, with_bounds
from civitas.operators.spatial import Grid, count_points_in_polygons, nearest_points, polygons_within_distance
from tests import spatial_reference as ref


def _world(seed: int):
    rnd = random.Random(seed)
    shapes = []
    for i in range(25):
        x, y = 144.0 + rnd.uniform(0, 0.5), -38.0 + rnd.uniform(0, 0.5)
        w, h = rnd.uniform(0.001, 0.05), rnd.uniform(0.001, 0.05)
        if i % 3 == 0:  # triangle
            wkt = f"POLYGON(({x:.6f} {y:.6f}, {x + w:.6f} {y:.6f}, {x:.6f} {y + h:.6f}, {x:.6f} {y:.6f}))"
        else:
            wkt = (f"MULTIPOLYGON((({x:.6f} {y:.6f}, {x + w:.6f} {y:.6f}, {x + w:.6f} {y + h:.6f}, "
                   f"{x:.6f} {y + h:.6f}, {x:.6f} {y:.6f})))")
        shapes.append((f"b{i:02d}", wkt))
    pts = []
    for j in range(300):  # dense cluster
        pts.append((f"s{j:03d}", round(144.1 + rnd.gauss(0, 0.01), 6), round(-37.9 + rnd.gauss(0, 0.01), 6)))
    for j in range(300, 330):  # sparse scatter
        pts.append((f"s{j:03d}", round(144.0 + rnd.uniform(0, 0.6), 6), round(-38.0 + rnd.uniform(0, 0.6), 6)))
    pts.append(("s999", pts[0][1], pts[0][2]))  # a second id at one location
    return shapes, pts


def _frames(spark, shapes, pts):
    df = spark.createDataFrame(shapes, "code string, wkt string").select(
        "code", parse_multipolygon("wkt").alias("polygons"))
    polys = with_bounds(df).withColumn("edges", edges_of("polygons"))
    return polys, spark.createDataFrame(pts, "id string, x double, y double")


@pytest.mark.parametrize("seed", [1, 2])
def test_random_world(spark, seed):
    shapes, pts = _world(seed)
    polys, points = _frames(spark, shapes, pts)
    parsed = {c: ref.parse_wkt(w) for c, w in shapes}
    fr = {i: (ref.Fraction(repr(x)), ref.Fraction(repr(y))) for i, x, y in pts}
    for grid in (Grid(0.002, 2), Grid(0.05, 4)):
        counts = {r.code: r.point_rows for r in count_points_in_polygons(polys, "code", points, grid=grid).collect()}
        assert counts == {c: sum(ref.covers(p, q) for q in fr.values()) for c, p in parsed.items()}
    got = {r.code: (r.id, r.planar_distance) for r in nearest_points(spark, polys, "code", points, "id").collect()}
    for code, parts in parsed.items():
        best = min((ref.planar_distance(parts, q), i) for i, q in fr.items())
        assert got[code][0] == best[1] and got[code][1] == pytest.approx(best[0], abs=1e-12)
    flags = {r.code: r.within for r in polygons_within_distance(polys, "code", points, 400.0).collect()}
    for code, parts in parsed.items():
        near = [ref.ground_distance(parts, q) for q in fr.values() if ref.planar_distance(parts, q) < 0.02]
        d = min(near, default=float("inf"))
        if abs(d - 400) > 0.5:
            assert flags[code] == (d <= 400), (code, d)
