"""Hand-built polygons and points (made up for the test) against brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civitas.functions.geometry import edges_of, parse_multipolygon, with_bounds, with_centroid, with_planar_relation
from civitas.operators.spatial import (Grid, count_points_in_polygons, nearest_points,
                                       polygons_within_distance)
from civitas.plans.transit import plain_decimal_text
from tests import spatial_reference as ref

SHAPES = {
    # concave "U"
    "u": "MULTIPOLYGON(((0 0, 3 0, 3 3, 2 3, 2 1, 1 1, 1 3, 0 3, 0 0)))",
    # square with a square hole
    "hole": "MULTIPOLYGON(((10 0, 14 0, 14 4, 10 4, 10 0), (11 1, 11 3, 13 3, 13 1, 11 1)))",
    # two parts
    "multi": "MULTIPOLYGON(((20 0, 21 0, 21 1, 20 1, 20 0)), ((22 0, 23 0, 23 1, 22 1, 22 0)))",
    # plain POLYGON text, a triangle with a slanted edge
    "tri": "POLYGON((30 0, 32 0, 30 2, 30 0))",
    "none": None,
}

POINTS = [
    (1.5, 2.0), (1.5, 0.5), (0.0, 0.0), (2.0, 2.0), (3.0, 1.5), (1.0, 3.0),  # u: hole of U, inside, vertex, edge
    (12.0, 2.0), (11.0, 2.0), (10.5, 0.5), (13.0, 3.0),                     # hole: inside hole, hole edge, ring
    (20.5, 0.5), (21.5, 0.5), (22.0, 0.5),                                  # multi: part, gap, edge of part 2
    (31.0, 1.0), (30.5, 0.5), (31.0, 1.1),                                  # tri: on slanted edge, inside, outside
]


@pytest.fixture(scope="module")
def shapes(spark):
    df = spark.createDataFrame(list(SHAPES.items()), "code string, wkt string")
    polys = df.select("code", parse_multipolygon("wkt").alias("polygons"))
    return with_bounds(polys).withColumn("edges", edges_of("polygons"))


def test_parse_and_bounds(shapes):
    rows = {r.code: r for r in shapes.collect()}
    assert rows["none"].polygons is None and rows["none"].n_points == 0 and rows["none"].min_x is None
    assert len(rows["hole"].polygons[0]) == 2 and len(rows["multi"].polygons) == 2
    assert (rows["tri"].min_x, rows["tri"].max_y, rows["tri"].n_points) == (30.0, 2.0, 4)


@pytest.mark.parametrize("grid", [Grid(0.001, 2), Grid(0.5, 1), Grid(5.0, 4)])
def test_point_in_polygon_any_grid(spark, shapes, grid):
    pts = spark.createDataFrame(POINTS, "x double, y double")
    got = {r.code: r.point_rows for r in count_points_in_polygons(shapes, "code", pts, grid=grid).collect()}
    want = {}
    for code, wkt in SHAPES.items():
        parts = ref.parse_wkt(wkt)
        want[code] = 0 if parts is None else sum(
            ref.covers(parts, (ref.Fraction(repr(x)), ref.Fraction(repr(y)))) for x, y in POINTS)
    assert got == want


def test_centroid_outside_concave_shape(spark, shapes):
    rows = {r.code: r.centroid for r in with_centroid(shapes).collect()}
    for code, wkt in SHAPES.items():
        parts = ref.parse_wkt(wkt)
        want = ref.centroid(parts) if parts else None
        if want is None:
            assert rows[code] is None
        else:
            assert rows[code].x == pytest.approx(want[0]) and rows[code].y == pytest.approx(want[1])
    # the U's centroid lies in its notch, outside the shape
    assert not ref.covers(ref.parse_wkt(SHAPES["u"]), (ref.Fraction(rows["u"].x), ref.Fraction(rows["u"].y)))


def test_within_distance_at_the_radius(spark):
    # A block near Melbourne and stops due east of its edge at about 399 m and 401 m.
    wkt = "MULTIPOLYGON(((144.9 -37.81, 144.91 -37.81, 144.91 -37.8, 144.9 -37.8, 144.9 -37.81)))"
    parts = ref.parse_wkt(wkt)
    shapes = with_bounds(spark.createDataFrame([("b", wkt)], "code string, wkt string")
                         .select("code", parse_multipolygon("wkt").alias("polygons"))
                         ).withColumn("edges", edges_of("polygons"))
    lat = -37.805
    per_degree = ref.vincenty(144.91, lat, 144.92, lat) / 0.01
    for metres, expected in [(399.0, True), (401.0, False)]:
        x = 144.91 + metres / per_degree
        assert abs(ref.ground_distance(parts, (ref.Fraction(repr(x)), ref.Fraction(repr(lat)))) - metres) < 0.05
        pts = spark.createDataFrame([(x, lat)], "x double, y double")
        flag = polygons_within_distance(shapes, "code", pts, 400.0).collect()[0].within
        assert flag is expected


def test_nearest_far_away_and_ties(spark, shapes):
    pts = spark.createDataFrame([("b", 100.0, 50.0), ("a", 100.0, 50.0), ("c", 60.0, -40.0)],
                                "id string, x double, y double")
    got = {r.code: (r.id, r.planar_distance) for r in
           nearest_points(spark, shapes, "code", pts, "id", start_deg=0.01).collect()}
    assert set(got) == {"u", "hole", "multi", "tri"}
    for code, (pid, dist) in got.items():
        parts = ref.parse_wkt(SHAPES[code])
        cands = sorted((ref.planar_distance(parts, (ref.Fraction(repr(x)), ref.Fraction(repr(y)))), i)
                       for i, x, y in [("b", 100.0, 50.0), ("a", 100.0, 50.0), ("c", 60.0, -40.0)])
        assert pid == cands[0][1] and dist == pytest.approx(cands[0][0])


def test_nearest_without_points(spark, shapes):
    pts = spark.createDataFrame([], "id string, x double, y double")
    assert nearest_points(spark, shapes, "code", pts, "id").count() == 0


def test_plain_decimal_text(spark):
    values = [140.1, -38.6, 140.0, 1.5e-05, -0.000123, 144.123456]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(plain_decimal_text(F.col("v")).alias("t")).collect()]
    assert got == ["140.1", "-38.6", "140", "0.000015", "-0.000123", "144.123456"]
    assert [float(t) for t in got] == values


def test_planar_degree_coverage(spark, shapes):
    from civitas.operators.spatial import polygons_within_planar_distance
    pts = spark.createDataFrame([(1.5, 2.0), (40.0, 0.0)], "x double, y double")
    got = {r.code: r.within for r in polygons_within_planar_distance(shapes, "code", pts, 1.0).collect()}
    assert got == {"u": True, "hole": False, "multi": False, "tri": False, "none": False}
    wide = {r.code: r.within for r in polygons_within_planar_distance(shapes, "code", pts, 400.0).collect()}
    assert wide == {"u": True, "hole": True, "multi": True, "tri": True, "none": False}


def test_wide_radius_does_not_test_every_point(spark, shapes, monkeypatch):
    from civitas.operators import spatial
    tested, measure = [], spatial.with_planar_relation

    def counted(pairs, *args, **kwargs):
        tested.append(pairs.count())
        return measure(pairs, *args, **kwargs)

    monkeypatch.setattr(spatial, "with_planar_relation", counted)
    pts = spark.range(500).selectExpr("10 + id / 100 AS x", "10 + id % 7 AS y")
    got = {r.code: r.within for r in spatial.polygons_within_planar_distance(shapes, "code", pts, 400.0).collect()}
    assert got == {"u": True, "hole": True, "multi": True, "tri": True, "none": False}
    assert 0 < sum(tested) < 20


def test_planar_coverage_equals_brute_force_at_the_edge_of_cells(spark, shapes):
    from civitas.operators.spatial import polygons_within_planar_distance
    pts = spark.createDataFrame([(8.0 + i % 9, -3.0 + i // 9) for i in range(90)], "x double, y double")
    measured = with_planar_relation(shapes.where("min_x IS NOT NULL").crossJoin(pts), "edges", "x", "y")
    nearest = {r[0]: r[1] for r in measured.groupBy("code").agg(F.min("_g_dist")).collect()}
    for radius in (0.5, 2.0, 4.0, 7.5):
        got = {r.code: r.within for r in polygons_within_planar_distance(shapes, "code", pts, radius).collect()}
        assert got == {"none": False} | {code: d <= radius for code, d in nearest.items()}


def test_nearest_by_metres_differs_from_degrees(spark):
    # At 38 degrees south a degree of longitude is shorter than a degree of latitude: stop "e"
    # (east) is nearer on the ground, stop "n" (north) is nearer in degrees.
    wkt = "MULTIPOLYGON(((145.0 -38.0, 145.001 -38.0, 145.001 -37.999, 145.0 -37.999, 145.0 -38.0)))"
    shapes = with_bounds(spark.createDataFrame([("b", wkt)], "code string, wkt string")
                         .select("code", parse_multipolygon("wkt").alias("polygons"))
                         ).withColumn("edges", edges_of("polygons"))
    pts = spark.createDataFrame([("e", 145.011, -37.9995), ("n", 145.0005, -37.9905)],
                                "id string, x double, y double")
    parts = ref.parse_wkt(wkt)
    deg = {i: ref.planar_distance(parts, (ref.Fraction(repr(x)), ref.Fraction(repr(y)))) for i, x, y in
           [("e", 145.011, -37.9995), ("n", 145.0005, -37.9905)]}
    met = {i: ref.ground_distance(parts, (ref.Fraction(repr(x)), ref.Fraction(repr(y)))) for i, x, y in
           [("e", 145.011, -37.9995), ("n", 145.0005, -37.9905)]}
    assert min(deg, key=deg.get) == "n" and min(met, key=met.get) == "e"
    by_deg = nearest_points(spark, shapes, "code", pts, "id", start_deg=0.001).collect()[0]
    by_m = nearest_points(spark, shapes, "code", pts, "id", start_deg=0.001, metric="metres").collect()[0]
    assert by_deg.id == "n" and by_m.id == "e"
    assert by_m.planar_distance == pytest.approx(met["e"], rel=1e-3)
