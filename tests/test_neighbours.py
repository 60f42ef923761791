"""Shared borders and access clusters against plain Python over every pair of blocks."""

import math
from collections import defaultdict
from fractions import Fraction
from statistics import fmean, pstdev

import pyarrow.parquet as pq
import pytest

from civitas.operators.borders import EDGE_GRID, edge_cells, shared_borders
from civitas.plans import neighbours
from civitas.plans.transit import block_shapes
from tests import spatial_reference as ref
from tests.conftest import data_dir


def common_metres(a, b):
    """Length of the stretches on which two edges run together."""
    (x1, y1), (x2, y2) = a
    dx, dy = x2 - x1, y2 - y1
    far = [abs((x - x1) * dy - (y - y1) * dx) for x, y in b]
    if not (dx or dy) or max(far) > Fraction(1, 10**9) * Fraction(math.hypot(dx, dy)):
        return 0.0
    t = sorted(((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy) for x, y in b)
    low, high = max(t[0], 0), min(t[1], 1)
    if (high - low) * Fraction(math.hypot(dx, dy)) <= Fraction(1, 10**9):
        return 0.0
    return ref.vincenty(*(float(v) for t in (low, high) for v in (x1 + t * dx, y1 + t * dy)))


def plain_borders(blocks):
    sides = {code: [(a, b) for a, b in ref.edges(parts) if a != b] for code, parts in blocks.items() if parts}
    boxes = {c: [f(p[k] for e in s for p in e) for k in (0, 1) for f in (min, max)] for c, s in sides.items()}
    found = {}
    for a in sides:
        for b in sides:
            (ax0, ax1, ay0, ay1), (bx0, bx1, by0, by1) = boxes[a], boxes[b]
            if a < b and ax0 <= bx1 and bx0 <= ax1 and ay0 <= by1 and by0 <= ay1:
                length = sum(common_metres(*sorted((e, g), key=lambda s: -math.dist(*[[float(v) for v in p] for p in s])))
                             for e in sides[a] for g in sides[b]
                             if min(e[0][0], e[1][0]) <= max(g[0][0], g[1][0]) and min(g[0][0], g[1][0]) <= max(e[0][0], e[1][0])
                             and min(e[0][1], e[1][1]) <= max(g[0][1], g[1][1]) and min(g[0][1], g[1][1]) <= max(e[0][1], e[1][1]))
                if length > 0.01:
                    found[a, b] = found[b, a] = length
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_neighbours_equal_brute_force(spark, scale):
    table = pq.read_table(f"{data_dir(scale)}/mesh_blocks.parquet").to_pylist()
    expected = plain_borders({b["mb_code21"]: ref.parse_wkt(b["geom_wkt"]) for b in table})
    found = {(r[0], r[1]): r[2] for r in neighbours.block_neighbours_job(spark, data_dir(scale)).collect()}
    assert {k for k, v in found.items() if v > 0.01} == set(expected) and expected
    assert all(found[k] == pytest.approx(v, rel=1e-3, abs=0.01) and found[k] == found[k[::-1]] for k, v in expected.items())


def test_partly_shared_and_touching_borders(spark):
    box = lambda x0, y0, x1, y1: f"POLYGON (({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0}))"
    rows = [("a", box(0, 0, 1, 1)), ("b", box(1, 0.5, 1.001, 3)), ("c", box(1, 0, 2, 0.5)), ("d", box(-1, -1, 0, 0)),  # d touches a in a corner
            ("e", "POLYGON ((10 10, 20 10, 20 20, 10 20, 10 10), (14 14, 14 15, 15 15, 15 14, 14 14))"), ("f", box(14, 14, 15, 15)),  # f fills e's hole
            ("g", box(0.2, 1, 0.3, 1.1)), ("h", None), ("i", "MULTIPOLYGON EMPTY")]
    shapes = block_shapes(spark.createDataFrame(rows, "mb_code21 string, geom_wkt string"))
    found = {(r.a, r.b): r.metres for r in shared_borders(shapes, "mb_code21").collect()}
    assert set(found) == {("a", "b"), ("a", "c"), ("a", "g"), ("e", "f"), ("b", "c")}
    assert found["a", "b"] == pytest.approx(ref.vincenty(1, 0.5, 1, 1), rel=1e-3)
    assert found["b", "c"] == pytest.approx(ref.vincenty(1, 0.5, 1.001, 0.5), rel=1e-3)
    assert found["e", "f"] == pytest.approx(sum(ref.vincenty(*p) for p in (
        (14, 14, 15, 14), (14, 15, 15, 15), (14, 14, 14, 15), (15, 14, 15, 15))), rel=1e-3)


def test_edges_take_few_cells(spark):
    # A row of squares whose sides are about 400 metres long and lie across the grid.
    box = lambda x, y, s: f"POLYGON (({x} {y}, {x + s} {y}, {x + s} {y + s}, {x} {y + s}, {x} {y}))"
    rows = [(str(i), box(140.0001 + i * 0.0038, -38.0001, 0.0038)) for i in range(50)]
    shapes = block_shapes(spark.createDataFrame(rows, "mb_code21 string, geom_wkt string"))
    assert edge_cells(shapes, "mb_code21", EDGE_GRID).count() <= 2 * 4 * len(rows)


def test_hot_spots(spark):
    # Scores made up for the test: a row of blocks, good at one end and poor at the other.
    scores = {i: 0.95 if i < 5 else 0.05 if i > 34 else 0.5 + 0.01 * (i % 3) for i in range(40)} | {40: None}
    pairs = [(i, j) for i in range(41) for j in (i - 1, i + 1) if 0 <= j < 41]
    table = spark.createDataFrame([(str(i), s) for i, s in scores.items()], "mb_code21 string, access_score double")
    near = spark.createDataFrame([(str(a), str(b), 1.0) for a, b in pairs], "mb_code21 string, neighbour_code21 string, shared_border_m double")
    found = {int(r.mb_code21): r for r in neighbours.access_hot_spots(table, near).collect()}
    known = {i: s for i, s in scores.items() if s is not None}
    around = defaultdict(list)
    for a, b in pairs:
        if b in known:
            around[a].append(known[b])
    n, m, s = len(known), fmean(known.values()), pstdev(known.values())
    assert set(found) == set(known)
    for i, own in known.items():
        k = len(around[i]) + 1
        z = (own + sum(around[i]) - k * m) / (s * math.sqrt((n * k - k * k) / (n - 1)))
        assert found[i].z_score == pytest.approx(z) and found[i].neighbours == k - 1
        assert found[i].spot == ("hot" if z >= 1.96 else "cold" if z <= -1.96 else "none")
    assert {r.spot for r in found.values()} == {"hot", "cold", "none"}
    same = neighbours.access_hot_spots(table.where("mb_code21 = '1'"), near).collect()
    assert [(r.z_score, r.spot) for r in same] == [(None, "none")]
