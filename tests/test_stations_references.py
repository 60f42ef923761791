"""Stations, found references and completed stop times against plain Python over whole tables."""

import random
import re
from collections import Counter, defaultdict

import pytest

from civitas.plans import references, stations
from civitas.sources.tables import SCHEMAS, Sources
from tests.conftest import data_dir
from tests.spatial_reference import point_of, vincenty

SCALES = ["sf0.001", "odd"]


def plain_stations(stops, r=50.0, least=3):
    """``stops`` are distinct (id, lon, lat)."""
    near = defaultdict(dict)
    for a in stops:
        for b in stops:
            if abs(a[1] - b[1]) < 0.002 and abs(a[2] - b[2]) < 0.002 and (m := vincenty(*a[1:], *b[1:])) <= r:
                near[a][b] = m
    cores = {s for s in stops if len(near[s]) >= least}
    station = {}
    for core in cores:
        if core not in station:
            group, open_ = {core}, [core]
            while open_:
                new = {b for b in near[open_.pop()] if b in cores} - group
                group |= new
                open_ += new
            station |= dict.fromkeys(group, min(s[0] for s in group))
    nearest = {s: min(((round(m, 6), b[0], b) for b, m in near[s].items() if b in cores), default=None) for s in stops}
    return {(*s, station[s] if s in cores else nearest[s] and station[nearest[s][2]], s in cores) for s in stops}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stations_of_whole_tables(spark, scale):
    stops = {(r.stop_id, r.stop_lon, r.stop_lat) for r in Sources(spark, data_dir(scale)).stops.collect() if point_of(r.stop_lon, r.stop_lat)}
    found = {tuple(r) for r in stations.group_stops_into_stations_job(spark, data_dir(scale)).collect()}
    assert found == plain_stations(sorted(stops))


def test_stations_across_cell_borders(spark):
    rng = random.Random(2)
    stops = {(f"s{i}", round(145 + rng.random() / 150, 6), round(-38 + rng.random() / 150, 6)) for i in range(250)}
    stops |= {(f"line{i}", 145.02 + i * 0.0004, -38.0) for i in range(30)} | {(f"same{i}", 145.1, -38.1) for i in range(3)}
    table = spark.createDataFrame(sorted(stops), "stop_id string, x double, y double")
    found = {tuple(r) for r in stations.group_stops(table).collect()}
    assert found == plain_stations(sorted(stops)) and len({s[3] for s in found}) > 5


@pytest.mark.parametrize("scale", SCALES)
def test_references_of_whole_tables(spark, scale):
    src, columns, keys = Sources(spark, data_dir(scale)), {}, set()
    for name in SCHEMAS:
        df = src.table(name)
        rows = df.collect()
        for c, kind in df.dtypes:
            if kind in ("string", "int", "bigint") and (values := Counter(r[c] for r in rows if r[c] is not None)):
                columns[f"{name}.{c}"] = kind == "string", values
                if len(values) >= 0.9 * len(set(rows)):
                    keys.add(f"{name}.{c}")
    expected = {}
    for child, (text, values) in columns.items():
        for parent in keys - {child}:
            if columns[parent][0] == text:
                shared = values.keys() & columns[parent][1].keys()
                if (match := sum(values[v] for v in shared) / values.total()) >= 0.9:
                    expected[child, parent] = match, len(shared) / len(columns[parent][1])
    found = {(r.child, r.parent): (r.match_share, r.parent_use) for r in references.find_references_job(spark, data_dir(scale)).collect()}
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(v) for k, v in expected.items())
    assert {("trips.route_id", "routes.route_id"), ("purchases.equipment_id", "equipment.equipment_id")} <= found.keys()


def plain_times(calls):
    """Calls of a trip in order: arrival, departure, distance."""
    read = lambda t: sum(int(v) * f for v, f in zip(t.split(":"), (3600, 60, 1), strict=True)) if re.fullmatch(r"\d{1,2}:[0-5]\d:[0-5]\d", t or "") else None
    times = [(read(a), read(d)) for a, d, _ in calls]
    times = [(d if a is None else a, a if d is None else d) for a, d in times]
    for i, (arrival, _) in enumerate(times):
        p = next((j for j in range(i - 1, -1, -1) if times[j][0] is not None), None)
        q = next((j for j in range(i + 1, len(calls)) if times[j][0] is not None), None)
        if arrival is not None or p is None or q is None:
            yield *times[i], False
            continue
        way = [calls[j][2] for j in range(p, q + 1)]
        by_distance = None not in way and way == sorted(way) and way[-1] > way[0]
        share = (way[i - p] - way[0]) / (way[-1] - way[0]) if by_distance else (i - p) / (q - p)
        yield *[times[p][1] + share * (times[q][0] - times[p][1])] * 2, True
