"""The choice of stop sites against choosing one at a time, on coverage made up for the tests and on whole tables."""

import random
from collections import defaultdict

import pytest

from civitas.operators.stats import with_running_total
from civitas.plans import sites
from civitas.plans.accessibility import Accessibility
from civitas.plans.transit import shape_centroids
from tests import spatial_reference as ref
from tests.conftest import data_dir


def plain_greedy(serves):
    left, found = {s: set(b) for s, b in serves.items()}, []
    while any(left.values()):
        site = min(left, key=lambda s: (-len(left[s]), s))
        new = set(left[site])
        found.append((site, len(new)))
        left = {s: b - new for s, b in left.items()}
    return found


@pytest.mark.parametrize("seed", range(3))
def test_greedy_choice_in_rounds(spark, seed):
    rng = random.Random(seed)
    serves = defaultdict(set)
    for s in range(60):
        for _ in range(rng.choice([1, 3, 8])):
            serves[f"s{s}"].add((s + rng.randrange(12)) % 60)
    rows = [(s, str(b)) for s, blocks in serves.items() for b in blocks]
    chosen = sites.greedy_cover(spark.createDataFrame(rows, "site string, block string"))
    ranked = with_running_total(chosen, [chosen.new_blocks.desc(), chosen.site.asc()], "new_blocks", "rank", "total")
    found = sorted((r["rank"], r.site, r.new_blocks, r.total) for r in ranked.collect())
    expected = plain_greedy(serves)
    assert [f[1:3] for f in found] == expected
    assert [(f[0], f[3]) for f in found] == [(i + 1, sum(n for _, n in expected[:i + 1])) for i in range(len(expected))]


def test_nothing_to_serve(spark):
    assert sites.greedy_cover(spark.createDataFrame([], "site string, block string")).count() == 0


def test_sites_of_whole_tables(spark):
    a = Accessibility.from_sources(spark, data_dir("sf0.01"))
    found = sites.plan_stop_sites(a.coverage(), a.targets).collect()
    waiting = {r.mb_code21 for r in a.coverage().collect() if not r.covered_400m}
    shapes = {r.mb_code21: ref.parse_wkt(r.geom_wkt) for r in a.targets.select("mb_code21", "geom_wkt").collect() if r.mb_code21 in waiting}
    shapes = {c: s for c, s in shapes.items() if s}
    centres = {r.mb_code21: (r.centroid_x, r.centroid_y) for r in shape_centroids(a.targets).collect() if r.centroid_x is not None}

    def metres(block, point):
        xs, ys = ([float(p[k]) for rings in shapes[block] for ring in rings for p in ring] for k in (0, 1))
        far = max(min(xs) - point[0], point[0] - max(xs), min(ys) - point[1], point[1] - max(ys)) > 0.01  # over 800 m
        return 9e9 if far else ref.ground_distance(shapes[block], [ref.Fraction(repr(v)) for v in point])

    serves = {s: {b for b in shapes if metres(b, centres[s]) <= 400} for s in shapes if s in centres}
    assert [(r.mb_code21, r.new_blocks) for r in sorted(found, key=lambda r: r.site_rank)] == plain_greedy(serves) and found
    assert all((r.site_lon, r.site_lat) == centres[r.mb_code21] for r in found)
    assert len(sites.plan_stop_sites(a.coverage(), a.targets, most_sites=2).collect()) == 2
