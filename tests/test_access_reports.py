"""Values of the accessibility reports on small made-up tables with ties, NULLs, thresholds and rounding cases."""

import pytest

from civitas.plans import accessibility as acc

DENSITY = "mb_code21 string, mb_cat21 string, areasqkm21 double, stop_count bigint, stop_density_per_km2 double"


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def metro(spark):
    """Blocks a0.. lie in suburb A, b0.. in B, c0.. in C; x0 has no suburb."""
    blocks = [(f"{s}{i}", "Industrial" if i % 2 else "Primary Production", 0.125, s.upper()) for s in "abc" for i in range(8)]
    return spark.createDataFrame(blocks + [("x0", "Industrial", 1.0, None), ("a9", "Parkland", 9.0, "A")],
                                 "mb_code21 string, mb_cat21 string, areasqkm21 double, sal_name21 string")


def density(spark, values):
    return spark.createDataFrame([(k, "Industrial", 1.0, n, d) for k, (n, d) in values.items()], DENSITY)


def nearest(spark, values):
    return spark.createDataFrame([(k, "Industrial", 1.0, 0, d, m) for k, (d, m) in values.items()],
                                 DENSITY + ", nearest_stop_m double")


def test_industrial_suburbs(metro):
    assert rows(acc.industrial_suburbs(metro, min_blocks=8, k=2)) == [("A", 8, 1.0), ("B", 8, 1.0)]
    assert rows(acc.industrial_suburbs(metro, min_blocks=9)) == []


def test_density_ranking(spark):
    table = density(spark, {"a0": (1, 5.0), "b0": (0, None), "a1": (1, 5.0), "c0": (9, 9.0), "c1": (0, 0.0)})
    assert [(r.rank, r.mb_code21) for r in acc.density_ranking(table, k=4).collect()] == [(1, "b0"), (2, "c0"), (3, "a0"), (4, "a1")]


def test_density_bands(spark, metro):
    high = density(spark, {"a0": (1, 10.0), "a1": (2, 10.5), "a2": (3, 11.0), "a3": (4, 12.125), "b0": (1, 99.0), "b1": (1, 99.0),
                           "c0": (1, 20.0), "c1": (1, 20.0), "c2": (1, 20.0), "x0": (1, 50.0), "b2": (0, None)})
    assert rows(acc.high_density_suburbs(high, metro)) == [("C", 3, 20.0, 20.0, 3), ("A", 3, 11.21, 12.13, 9)]
    mid = density(spark, {"a0": (1, 3.0), "a1": (2, 8.0), "a2": (3, 4.0), "a3": (9, 8.01), "a4": (9, 2.99), "b0": (1, 5.0), "b1": (1, 5.0)})
    assert rows(acc.mid_density_suburbs(mid, metro)) == [("A", 3, 5.0, 6)]
    low = density(spark, {"a0": (0, 0.0), "a1": (1, 1.0), "a2": (1, 1.99), "a3": (5, 2.0), "b0": (0, 0.0), "b1": (0, 0.0), "b2": (0, 0.0),
                          "b3": (1, 0.5), "c0": (0, 0.0), "c1": (0, None), "c2": (0, 0.0)})
    assert rows(acc.low_density_suburbs(low, metro)) == [("B", 4, 0.13, 3), ("A", 3, 1.0, 1)]


def test_coverage_reports(spark, metro):
    flags = [(f"a{i}", i > 4) for i in range(8)] + [(f"b{i}", i > 5) for i in range(8)] + [(f"c{i}", i > 3) for i in range(8)] + [("x0", False)]
    table = spark.createDataFrame(flags, "mb_code21 string, covered_400m boolean")
    assert rows(acc.coverage_summary(table)) == [(25, 9, 16, 0.36, 36.0)]
    assert rows(acc.centroid_coverage_summary(table)) == [(25, 9, 16, 36.0)]
    third = table.where("mb_code21 IN ('a4', 'a5', 'a3')")
    assert rows(acc.coverage_summary(third)) == [(3, 1, 2, 0.3333, 33.33)]
    expected = [("B", 8, 6, 75.0), ("A", 8, 5, 62.5)]
    assert rows(acc.uncovered_suburbs(table, metro)) == rows(acc.centroid_uncovered_suburbs(table, metro)) == expected
    assert rows(acc.uncovered_suburbs(table, metro, k=1)) == expected[:1]


def test_distance_reports(spark, metro):
    table = nearest(spark, {"a0": (1.25, 800.0), "a1": (0.35, 800.5), "a2": (None, 1000.0), "b0": (0.0, 2000.125), "b1": (0.0, None),
                            "x0": (2.0, 5000.0), "c0": (2.0, 0.0), "c1": (1.0, 2000.125)})
    assert rows(acc.distance_stats(table)) == [(8, 1657.25, 1000.0, 0.0, 5000.0)]
    assert [(r.rank, r.mb_code21) for r in acc.most_remote_blocks(table, k=4).collect()] == [(1, "b1"), (2, "x0"), (3, "b0"), (4, "c1")]
    assert rows(acc.most_remote_blocks_by_suburb(table, metro, k=5))[1:] == [
        (2, "b0", 2000.0, 0.0, "B"), (3, "c1", 2000.0, 1.0, "C"), (4, "a2", 1000.0, None, "A"), (5, "a1", 801.0, 0.4, "A")]
    assert rows(acc.remote_suburbs(table, metro)) == [("A", 2, 900.25, 1000.0), ("B", 1, 2000.13, 2000.13), ("C", 1, 2000.13, 2000.13)]
    bands = rows(acc.distance_bands(table))
    assert sum(r[1] for r in bands) == 8 and [r[2] for r in bands if r[2] is not None] == sorted(r[2] for r in bands if r[2] is not None)


def test_limits_of_distance_bands(spark):
    metres = [0.0, 200.0, 200.01, 400.0, 400.01, 600.0, 600.01, 800.0, 800.01, 9000.0]
    found = rows(acc.distance_bands(nearest(spark, {str(i): (1.0, m) for i, m in enumerate(metres)})))
    assert [(r[1], r[2]) for r in found] == [(2, 100.0), (2, 300.01), (2, 500.01), (2, 700.01), (2, 4900.01)]
    assert [r[0].split("m")[0] for r in found[:4]] == ["0-200", "200-400", "400-600", "600-800"]


def test_access_scores(spark, metro):
    table = nearest(spark, {"a0": (0.0, 1000.0), "a1": (10.0, 0.0), "a2": (5.0, 250.0), "b0": (None, 10.0), "b1": (1.0, 1000.0)})
    scores = acc.access_score(table)
    assert {r.mb_code21: r.access_score for r in scores.collect()} == {"a0": 0.0, "a1": 1.0, "a2": 0.625, "b0": None, "b1": 0.05}
    assert rows(acc.suburb_access_scores(scores, metro)) == [("A", 3, 0.5417, 0.0, 1.0)]
    assert rows(acc.top_access_blocks(scores, metro, k=3)) == [(1, "b0", None, "B", None, 10.0), (2, "a1", 1.0, "A", 10.0, 0.0),
                                                             (3, "a2", 0.625, "A", 5.0, 250.0)]
    level = acc.access_score(nearest(spark, {"a0": (1.0, 5.0), "a1": (1.0, 9.0)}))
    assert [r.access_score for r in level.collect()] == [None, None]


def test_council_report(spark):
    blocks = spark.createDataFrame(
        [("1", 2, True, 100.0, 0.5), ("2", 3, False, 200.125, None), ("3", 0, False, None, 0.25), ("4", 1, True, 5.0, 0.9), ("5", 1, True, 5.0, 0.9)],
        "mb_code21 string, stop_count bigint, covered_400m boolean, nearest_stop_m double, access_score double")
    councils = spark.createDataFrame([("1", "10", "Z"), ("2", "10", "M"), ("3", "10", None), ("4", "20", None), ("9", "30", "Far")],
                                     "mb_code_2021 string, lga_code_2021 string, lga_name_2021 string")
    assert set(rows(acc.council_accessibility(blocks, councils))) == {
        ("10", "M", 3, 5, 2, 66.7, 150.06, 0.375), ("20", None, 1, 1, 0, 0.0, 5.0, 0.9)}
