"""Spatial jobs against brute force over every (block, stop) pair, on whole test tables."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from civitas.plans import accessibility, transit
from civitas.sources.tables import Sources
from tests import spatial_reference as ref
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _blocks(scale):
    t = pq.read_table(f"{data_dir(scale)}/mesh_blocks.parquet").to_pylist()
    return {b["mb_code21"]: (b, ref.parse_wkt(b["geom_wkt"])) for b in t}


def _bbox(parts):
    xs = [p[0] for rings in parts for ring in rings for p in ring]
    ys = [p[1] for rings in parts for ring in rings for p in ring]
    return min(xs), min(ys), max(xs), max(ys)


def _pairs(blocks, points):
    """(code, point index) for every point inside or on a block."""
    out = []
    for code, (_, parts) in blocks.items():
        if parts is None:
            continue
        x0, y0, x1, y1 = _bbox(parts)
        for i, p in enumerate(points):
            if p is not None and x0 <= p[0] <= x1 and y0 <= p[1] <= y1 and ref.covers(parts, p):
                out.append((code, i))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_block_stop_counts_and_pairs(spark, scale):
    blocks = _blocks(scale)
    stops = pq.read_table(f"{data_dir(scale)}/stops.parquet").to_pylist()
    points = [ref.point_of(s["stop_lon"], s["stop_lat"]) for s in stops]
    pairs = _pairs(blocks, points)
    expected = Counter(code for code, _ in pairs)
    got = {r["mb_code21"]: r["stop_rows"] for r in transit.block_stop_counts_job(spark, data_dir(scale)).collect()}
    assert set(got) == set(blocks)
    assert {k: v for k, v in got.items() if v} == dict(expected)
    got_pairs = Counter((r["stop_id"], r["stop_name"], r["mb_code21"])
                        for r in transit.points_in_blocks_job(spark, data_dir(scale)).collect())
    want_pairs = Counter((stops[i]["stop_id"], stops[i]["stop_name"], code) for code, i in pairs)
    assert got_pairs == want_pairs


@pytest.mark.parametrize("scale", SCALES)
def test_block_centroids(spark, scale):
    blocks = _blocks(scale)
    got = {r["mb_code21"]: r for r in transit.block_centroids_job(spark, data_dir(scale)).collect()}
    for code, (_, parts) in blocks.items():
        want = ref.centroid(parts) if parts else None
        if want is None:
            assert got[code]["centroid_x"] is None
        else:
            assert got[code]["centroid_x"] == pytest.approx(want[0], abs=1e-9)
            assert got[code]["centroid_y"] == pytest.approx(want[1], abs=1e-9)


@pytest.fixture(scope="module")
def access(spark):
    return {scale: accessibility.Accessibility.from_sources(spark, data_dir(scale)) for scale in SCALES}


@pytest.mark.parametrize("scale", SCALES)
def test_clip_and_density(spark, access, scale):
    a = access[scale]
    blocks = _blocks(scale)
    metro = {c: v for c, v in blocks.items() if v[0]["gcc_name21"].lower().startswith("greater melbourne")}
    src = Sources(spark, data_dir(scale))
    feed = transit.typed_feed(src)
    routes_by_stop = transit.stop_routes(feed["stops"], feed["stop_times"], feed["trips"], feed["routes"]).collect()
    points = [None if r["point"] is None else ref.point_of(r["point"]["x"], r["point"]["y"]) for r in routes_by_stop]
    pairs = _pairs(metro, points)
    want = Counter((routes_by_stop[i]["stop_id"], routes_by_stop[i]["stop_name"],
                    routes_by_stop[i]["route_number"], routes_by_stop[i]["route_name"]) for _, i in pairs)
    got = Counter((r["stop_id"], r["stop_name"], r["route_number"], r["route_name"]) for r in a.stops.collect())
    assert got == want
    located = [ref.point_of(r["stop_lon"], r["stop_lat"]) for r in a.stops.collect()]
    targets = {c: v for c, v in metro.items() if v[0]["mb_cat21"] in ("Industrial", "Primary Production")}
    counts = Counter(code for code, _ in _pairs(targets, located))
    density = {r["mb_code21"]: r for r in a.density().collect()}
    assert set(density) == set(targets)
    for code, (b, _) in targets.items():
        assert density[code]["stop_count"] == counts.get(code, 0)
        if b["areasqkm21"] == 0:
            assert density[code]["stop_density_per_km2"] is None
        else:
            assert density[code]["stop_density_per_km2"] == pytest.approx(counts.get(code, 0) / b["areasqkm21"])


def _near_radius(d, r):
    return abs(d - r) <= max(0.001 * r, 0.5)


@pytest.mark.parametrize("scale", SCALES)
def test_coverage_and_nearest(spark, access, scale):
    a = access[scale]
    blocks = _blocks(scale)
    stops = a.stops.collect()
    located = sorted({(r["stop_id"], r["stop_lon"], r["stop_lat"]) for r in stops})
    cover = {r["mb_code21"]: r["covered_400m"] for r in a.coverage().collect()}
    centroid_cover = {r["mb_code21"]: r["covered_400m"] for r in a.centroid_coverage().collect()}
    nearest = {r["mb_code21"]: r["nearest_stop_m"] for r in a.nearest().collect()}
    assert set(cover) == set(nearest) == set(centroid_cover)
    for code in cover:
        parts = blocks[code][1]
        if parts is None or not located:
            assert cover[code] is False and nearest[code] is None and centroid_cover[code] is False
            continue
        pts = [(sid, ref.point_of(x, y)) for sid, x, y in located]
        # nearest in degrees, ties by stop id; then metres to that stop
        best = min(((ref.planar_distance(parts, p), sid, p) for sid, p in pts), key=lambda t: (t[0], t[1]))
        want = ref.ground_distance(parts, best[2])
        assert nearest[code] == pytest.approx(want, rel=1e-3, abs=0.5), code
        # boundary coverage: any stop within 400 m of the polygon
        dists = []
        for _, p in pts:
            approx = ref.planar_distance(parts, p) * 111_000
            if approx < 2000:
                dists.append(ref.ground_distance(parts, p))
        d = min(dists) if dists else math.inf
        if not _near_radius(d, 400):
            assert cover[code] == (d <= 400), (code, d)
        c = ref.centroid(parts)
        if c is None:
            assert centroid_cover[code] is False
        else:
            dc = min(ref.vincenty(c[0], c[1], float(p[0]), float(p[1])) for _, p in pts)
            if not _near_radius(dc, 400):
                assert centroid_cover[code] == (dc <= 400), (code, dc)
