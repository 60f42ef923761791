"""Public-transport accessibility of industrial and primary-production metro blocks.

Stages: located metro bus stops -> stop density per target block -> 400 m coverage (from the
boundary and from the centroid) -> nearest stop -> access score, plus the suburb, band and ranking
reports. Density, coverage, nearest and score are written tables; reports read them.

Suburb reports join blocks to their suburb *name* (several codes can share one name) and group by
it. Top-k reports sort with an explicit NULL order (NULL first: an unknown value ranks as the
largest) and a key tie-breaker, then take k rows (``TakeOrderedAndProject``); ranks
are numbered over those k rows only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.geometry import with_ground_distance
from civitas.functions.labels import distance_band
from civitas.functions.numeric import exact_ratio, round_double
from civitas.operators.stats import exact_median
from civitas.operators.spatial import (count_points_in_polygons, nearest_points,
                                       points_within_distance, polygons_within_distance,
                                       polygons_within_planar_distance)
from civitas.plans.transit import locate_metro_bus_stops, metro_blocks, shape_centroids
from civitas.sources.sinks import run_concurrently, write_work_table, write_work_tables
from civitas.session import scratch_path
from civitas.sources.tables import Sources

TARGET_CATEGORIES = ("Industrial", "Primary Production")
COVER_RADIUS_M = 400.0
REMOTE_M = 800.0


def target_blocks(metro: DataFrame, categories=TARGET_CATEGORIES) -> DataFrame:
    return metro.where(F.col("mb_cat21").isin(list(categories)))


def _suburbs(metro: DataFrame) -> DataFrame:
    return metro.where(F.col("sal_name21").isNotNull()).select("mb_code21", "sal_name21")


def _top(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """First ``k`` rows in ``order`` with ``rank`` 1..k (window over the k rows only)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- density

def industrial_block_density(targets: DataFrame, stops: DataFrame, distinct_stops: bool = False) -> DataFrame:
    """Stop rows inside or on each target block, and that count per stored km² (NULL for area 0).

    A stop served by two routes is two rows and counts twice; ``distinct_stops=True`` counts each
    (stop id, location) once instead.
    """
    if distinct_stops:
        stops = stops.select("stop_id", "stop_lon", "stop_lat").distinct()
    counts = count_points_in_polygons(targets, "mb_code21", stops, x="stop_lon", y="stop_lat",
                                      out="stop_count")
    density = F.when(F.col("areasqkm21") != 0, F.col("stop_count") / F.col("areasqkm21"))
    return (targets.select("mb_code21", "mb_cat21", "areasqkm21").join(counts, "mb_code21")
            .select("mb_code21", "mb_cat21", "areasqkm21", "stop_count",
                    density.cast("double").alias("stop_density_per_km2")))


def industrial_suburbs(metro: DataFrame, min_blocks: int = 10, k: int = 20) -> DataFrame:
    grouped = (target_blocks(metro).where(F.col("sal_name21").isNotNull())
               .groupBy(F.col("sal_name21").alias("suburb_name"))
               .agg(F.count_distinct("mb_code21").alias("industrial_blocks"),
                    round_double(F.sum("areasqkm21"), 2).alias("area_km2"))
               .where(F.col("industrial_blocks") >= min_blocks))
    return (grouped.orderBy(F.col("industrial_blocks").desc(), "suburb_name").limit(k)
            .select("suburb_name", F.col("industrial_blocks").cast("bigint"), "area_km2"))


def density_ranking(density: DataFrame, k: int = 10) -> DataFrame:
    ranked = _top(density, k, F.col("stop_density_per_km2").desc_nulls_first(), F.col("mb_code21"))
    return ranked.select("rank", "mb_code21", "mb_cat21", "areasqkm21", "stop_count",
                         "stop_density_per_km2")


def _with_suburb(df: DataFrame, metro: DataFrame) -> DataFrame:
    return df.join(_suburbs(metro), "mb_code21")


def high_density_suburbs(density: DataFrame, metro: DataFrame, above: float = 10.0,
                         min_blocks: int = 3, k: int = 15) -> DataFrame:
    d = F.col("stop_density_per_km2")
    grouped = (_with_suburb(density.where(d > above), metro)
               .groupBy(F.col("sal_name21").alias("suburb_name"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("industrial_blocks"),
                    round_double(F.avg(d), 2).alias("avg_density"),
                    round_double(F.max(d), 2).alias("max_density"),
                    F.sum("stop_count").cast("bigint").alias("total_stops"))
               .where(F.col("industrial_blocks") >= min_blocks))
    return grouped.orderBy(F.col("avg_density").desc(), "suburb_name").limit(k)


def mid_density_suburbs(density: DataFrame, metro: DataFrame, lo: float = 3.0, hi: float = 8.0,
                        min_blocks: int = 3) -> DataFrame:
    d = F.col("stop_density_per_km2")
    return (_with_suburb(density.where(d.between(lo, hi)), metro)
            .groupBy(F.col("sal_name21").alias("suburb_name"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("industrial_blocks"),
                 round_double(F.avg(d), 2).alias("avg_density"),
                 F.sum("stop_count").cast("bigint").alias("total_stops"))
            .where(F.col("industrial_blocks") >= min_blocks)
            .orderBy(F.col("avg_density").desc(), "suburb_name"))


def low_density_suburbs(density: DataFrame, metro: DataFrame, below: float = 2.0,
                        min_blocks: int = 3, k: int = 20) -> DataFrame:
    d = F.col("stop_density_per_km2")
    grouped = (_with_suburb(density.where(d < below), metro)
               .groupBy(F.col("sal_name21").alias("suburb_name"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("industrial_blocks"),
                    round_double(F.avg(d), 2).alias("avg_density"),
                    F.count_if(F.col("stop_count") == 0).cast("bigint").alias("blocks_with_zero_stops"))
               .where(F.col("industrial_blocks") >= min_blocks))
    return grouped.orderBy(F.col("industrial_blocks").desc(), "suburb_name").limit(k)


# ---------------------------------------------------------------- coverage

def block_coverage(density: DataFrame, targets: DataFrame, stops: DataFrame,
                   r: float = COVER_RADIUS_M, metric: str = "metres") -> DataFrame:
    """Whether a stop lies within ``r`` of each target block's polygon (0 inside).

    ``metric='metres'`` measures on the WGS84 ellipsoid; ``'degrees'`` takes ``r`` in planar
    longitude/latitude degrees, for comparison with tests run on unprojected coordinates.
    """
    shapes = targets.join(density.select("mb_code21"), "mb_code21", "left_semi")
    if metric == "degrees":
        return polygons_within_planar_distance(shapes, "mb_code21", stops, r, x="stop_lon",
                                               y="stop_lat", out="covered_400m")
    if metric != "metres":
        raise ValueError(f"unknown metric {metric!r}")
    return polygons_within_distance(shapes, "mb_code21", stops, r, x="stop_lon", y="stop_lat",
                                    out="covered_400m")


def coverage_summary(flags: DataFrame) -> DataFrame:
    agg = flags.agg(F.count(F.lit(1)).cast("bigint").alias("total_blocks"),
                    F.count_if(F.col("covered_400m")).cast("bigint").alias("covered_blocks"),
                    F.count_if(~F.col("covered_400m")).cast("bigint").alias("uncovered_blocks"))

    return agg.select(
        "total_blocks", "covered_blocks", "uncovered_blocks",
        exact_ratio("covered_blocks", "total_blocks", 4, 0, 0).alias("coverage_rate"),
        exact_ratio("covered_blocks", "total_blocks", 2, 0, 0, factor=100)
        .alias("coverage_rate_percent"))


def uncovered_suburbs(flags: DataFrame, metro: DataFrame, min_uncovered: int = 5, k: int = 15) -> DataFrame:

    grouped = (_with_suburb(flags, metro).groupBy(F.col("sal_name21").alias("suburb_name"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("total_blocks"),
                    F.count_if(~F.col("covered_400m")).cast("bigint").alias("uncovered_blocks"))
               .where(F.col("uncovered_blocks") >= min_uncovered))
    return (grouped.orderBy(F.col("uncovered_blocks").desc(), "suburb_name").limit(k)
            .withColumn("uncovered_rate_percent",
                        exact_ratio("uncovered_blocks", "total_blocks", 1, 0, 0, factor=100)))


def centroid_coverage(density: DataFrame, targets: DataFrame, stops: DataFrame,
                      r_m: float = COVER_RADIUS_M) -> DataFrame:
    """Whether a stop lies within ``r_m`` metres of each target block's planar centroid."""
    shapes = targets.join(density.select("mb_code21"), "mb_code21", "left_semi")
    centres = shape_centroids(shapes)
    return points_within_distance(centres, "mb_code21", "centroid_x", "centroid_y", stops, r_m,
                                  x="stop_lon", y="stop_lat", out="covered_400m")


def centroid_uncovered_suburbs(flags: DataFrame, metro: DataFrame, min_uncovered: int = 5,
                               k: int = 15) -> DataFrame:
    """Suburbs with the most target blocks lacking a stop within 400 m of the block centroid."""
    return uncovered_suburbs(flags, metro, min_uncovered, k)


def centroid_coverage_summary(flags: DataFrame) -> DataFrame:

    agg = flags.agg(F.count(F.lit(1)).cast("bigint").alias("total_blocks"),
                    F.count_if(F.col("covered_400m")).cast("bigint").alias("covered_blocks"),
                    F.count_if(~F.col("covered_400m")).cast("bigint").alias("uncovered_blocks"))
    return agg.select("total_blocks", "covered_blocks", "uncovered_blocks",
                      exact_ratio("covered_blocks", "total_blocks", 2, 0, 0, factor=100)
                      .alias("coverage_rate_percent"))


# ---------------------------------------------------------------- nearest stop

def nearest_stop_distance(spark: SparkSession, density: DataFrame, targets: DataFrame,
                          stops: DataFrame, choose_by: str = "degrees",
                          search_path: str | None = None) -> DataFrame:
    """Density columns plus metres to the nearest stop (ties: smallest stop id).

    ``choose_by='degrees'`` picks the stop nearest in planar degree terms, which can skip a stop
    that is nearer on the ground; ``'metres'`` picks the stop nearest on the ground.
    """
    shapes = targets.join(density.select("mb_code21"), "mb_code21", "left_semi")
    best = nearest_points(spark, shapes, "mb_code21", stops.select("stop_id", "stop_lon", "stop_lat"),
                          "stop_id", x="stop_lon", y="stop_lat", metric=choose_by,
                          out_path=search_path)
    metres = with_ground_distance(best.join(shapes.select("mb_code21", "edges"), "mb_code21"),
                                  "edges", "x", "y", "nearest_stop_m").select("mb_code21", "nearest_stop_m")
    return density.join(metres, "mb_code21", "left").select(
        "mb_code21", "mb_cat21", "areasqkm21", "stop_count", "stop_density_per_km2", "nearest_stop_m")


def distance_stats(nearest: DataFrame) -> DataFrame:
    """Count, mean, exact median, min and max of the known distances (rounded to 2 places).

    The median comes from ``exact_median`` (distributed selection), not a one-task percentile.
    """
    m = F.col("nearest_stop_m")
    median = exact_median(nearest, "nearest_stop_m")
    return nearest.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_blocks"),
        round_double(F.avg(m), 2).alias("mean_distance_m"),
        round_double(F.lit(median).cast("double"), 2).alias("median_distance_m"),
        round_double(F.min(m), 2).alias("min_distance_m"),
        round_double(F.max(m), 2).alias("max_distance_m"))


def most_remote_blocks(nearest: DataFrame, k: int = 10) -> DataFrame:
    ranked = _top(nearest, k, F.col("nearest_stop_m").desc_nulls_first(), F.col("mb_code21"))
    return ranked.select("rank", "mb_code21", "nearest_stop_m", "stop_density_per_km2")


def most_remote_blocks_by_suburb(nearest: DataFrame, metro: DataFrame, k: int = 10) -> DataFrame:
    ranked = _top(_with_suburb(nearest, metro), k, F.col("nearest_stop_m").desc_nulls_first(),
                  F.col("mb_code21"))
    return ranked.select("rank", "mb_code21", round_double(F.col("nearest_stop_m"), 0).alias("distance_m"),
                         round_double(F.col("stop_density_per_km2"), 1).alias("stop_density"),
                         F.col("sal_name21").alias("location"))


def remote_suburbs(nearest: DataFrame, metro: DataFrame, beyond_m: float = REMOTE_M) -> DataFrame:
    m = F.col("nearest_stop_m")
    return (_with_suburb(nearest.where(m > beyond_m), metro)
            .groupBy(F.col("sal_name21").alias("suburb_name"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("blocks_beyond_800m"),
                 round_double(F.avg(m), 2).alias("avg_distance_m"),
                 round_double(F.max(m), 2).alias("max_distance_m"))
            .orderBy(F.col("blocks_beyond_800m").desc(), "suburb_name"))


def distance_bands(nearest: DataFrame) -> DataFrame:
    m = F.col("nearest_stop_m")
    return (nearest.groupBy(distance_band(m).alias("distance_category"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("block_count"),
                 round_double(F.avg(m), 2).alias("avg_distance_m"))
            .orderBy(F.col("avg_distance_m").asc_nulls_last(), "distance_category"))


# ---------------------------------------------------------------- score

def access_score(nearest: DataFrame) -> DataFrame:
    d, m = F.col("stop_density_per_km2"), F.col("nearest_stop_m")
    ranges = nearest.agg(F.min(d).alias("d_min"), F.max(d).alias("d_max"),
                         F.min(m).alias("m_min"), F.max(m).alias("m_max"))
    d_span = F.col("d_max") - F.col("d_min")
    m_span = F.col("m_max") - F.col("m_min")
    d_norm = F.when(d_span != 0, (d - F.col("d_min")) / d_span)
    m_norm = F.when(m_span != 0, F.lit(1.0) - (m - F.col("m_min")) / m_span)
    scored = (nearest.crossJoin(F.broadcast(ranges))
              .withColumn("d_norm", d_norm).withColumn("m_norm", m_norm))
    return scored.select("mb_code21", "mb_cat21", "stop_density_per_km2", "nearest_stop_m", "d_norm",
                         "m_norm", round_double((F.col("d_norm") + F.col("m_norm")) / 2, 4)
                         .alias("access_score"))


def suburb_access_scores(scores: DataFrame, metro: DataFrame, min_blocks: int = 3,
                         k: int = 15) -> DataFrame:
    s = F.col("access_score")
    grouped = (_with_suburb(scores, metro).groupBy(F.col("sal_name21").alias("suburb_name"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("block_count"),
                    round_double(F.avg(s), 4).alias("avg_score"),
                    round_double(F.min(s), 4).alias("min_score"),
                    round_double(F.max(s), 4).alias("max_score"))
               .where(F.col("block_count") >= min_blocks))
    return grouped.orderBy(F.col("avg_score").desc_nulls_first(), "suburb_name").limit(k)


def top_access_blocks(scores: DataFrame, metro: DataFrame, k: int = 10) -> DataFrame:
    ranked = _top(_with_suburb(scores, metro), k, F.col("access_score").desc_nulls_first(),
                  F.col("mb_code21"))
    return ranked.select("rank", "mb_code21", F.col("access_score").alias("score"),
                         F.col("sal_name21").alias("suburb"),
                         round_double(F.col("stop_density_per_km2"), 2).alias("density"),
                         round_double(F.col("nearest_stop_m"), 0).alias("distance_m"))


def council_accessibility(combined: DataFrame, councils: DataFrame) -> DataFrame:
    """Bus access of the target blocks per council; councils are told apart by code, not by name.

    ``combined`` has the density, coverage, distance and score of each target block. Blocks that the lookup
    doesn't know are left out, and means skip blocks without a value.
    """
    lookup = councils.select(F.col("mb_code_2021").alias("mb_code21"), F.col("lga_code_2021").alias("lga_code"),
                             F.col("lga_name_2021").alias("name"))
    grouped = (combined.join(lookup, "mb_code21").where(F.col("lga_code").isNotNull()).groupBy("lga_code")
               .agg(F.min("name").alias("lga_name"), F.count("*").alias("target_blocks"),
                    F.sum("stop_count").cast("bigint").alias("total_stops"),
                    F.count_if(~F.col("covered_400m")).alias("uncovered_blocks"),
                    round_double(F.avg("nearest_stop_m"), 2).alias("avg_distance_m"),
                    round_double(F.avg("access_score"), 4).alias("avg_score")))
    return grouped.select("lga_code", "lga_name", "target_blocks", "total_stops", "uncovered_blocks",
                          exact_ratio("uncovered_blocks", "target_blocks", 1, 0, 0, factor=100)
                          .alias("uncovered_rate_percent"), "avg_distance_m", "avg_score")


# ---------------------------------------------------------------- the pipeline

def degree_based_coverage(density: DataFrame, targets: DataFrame, stops: DataFrame, radius_degrees: float = 400,
                          radius_metres: float = 400) -> DataFrame:
    """Coverage of each target block with a radius in planar degrees, beside that with one in metres.

    It shows what happens when a radius meant in metres is applied to unprojected coordinates: with the
    default radii nearly every block counts as covered in degrees.
    """
    degrees = block_coverage(density, targets, stops, radius_degrees, metric="degrees")
    metres = block_coverage(density, targets, stops, radius_metres)
    return (degrees.select("mb_code21", F.col("covered_400m").alias("covered_degrees"))
            .join(metres.select("mb_code21", F.col("covered_400m").alias("covered_metres")), "mb_code21"))


def coverage_totals(coverage: DataFrame) -> DataFrame:
    """Covered and uncovered blocks by either measure: ``measure``, ``covered``, ``uncovered``."""
    by_measure = F.create_map(F.lit("degrees"), F.col("covered_degrees"), F.lit("metres"), F.col("covered_metres"))
    return (coverage.select(F.explode(by_measure).alias("measure", "is_covered")).groupBy("measure")
            .agg(F.count_if("is_covered").alias("covered"), F.count_if(~F.col("is_covered")).alias("uncovered")))


@dataclass
class Accessibility:
    spark: SparkSession
    area: str
    metro: DataFrame
    targets: DataFrame
    stops: DataFrame
    _density: DataFrame | None = None
    _coverage: DataFrame | None = None
    _centroid: DataFrame | None = None
    _nearest: DataFrame | None = None
    _scores: DataFrame | None = None

    @classmethod
    def from_sources(cls, spark: SparkSession, source_dir: str) -> "Accessibility":
        src = Sources(spark, source_dir)
        located = locate_metro_bus_stops(spark, src)
        metro = located["metro_blocks"]
        return cls(spark, src.area, metro, target_blocks(metro), located["stops"])

    def _write(self, df: DataFrame, name: str) -> DataFrame:
        return write_work_table(self.spark, df, self.area, "accessibility", name)

    def density(self) -> DataFrame:
        if self._density is None:
            self._density = self._write(industrial_block_density(self.targets, self.stops), "density")
        return self._density

    def coverage(self) -> DataFrame:
        if self._coverage is None:
            self._coverage = self._write(block_coverage(self.density(), self.targets, self.stops),
                                         "coverage_400m")
        return self._coverage

    def centroid_coverage(self) -> DataFrame:
        if self._centroid is None:
            self._centroid = self._write(centroid_coverage(self.density(), self.targets, self.stops),
                                         "centroid_coverage_400m")
        return self._centroid

    def nearest(self) -> DataFrame:
        if self._nearest is None:
            chosen = scratch_path(self.spark, "nearest-choice")
            self._nearest = self._write(
                nearest_stop_distance(self.spark, self.density(), self.targets, self.stops,
                                      search_path=chosen), "nearest")
        return self._nearest

    def scores(self) -> DataFrame:
        if self._scores is None:
            self._scores = self._write(access_score(self.nearest()), "score")
        return self._scores

    def combined(self) -> DataFrame:
        cover = self.coverage()
        centroid = self.centroid_coverage().withColumnRenamed("covered_400m", "centroid_covered_400m")
        return (self.density().select("mb_code21", "mb_cat21", "stop_count", "stop_density_per_km2")
                .join(cover, "mb_code21", "left").join(centroid, "mb_code21", "left")
                .join(self.nearest().select("mb_code21", "nearest_stop_m"), "mb_code21", "left")
                .join(self.scores().select("mb_code21", "access_score"), "mb_code21", "left"))

    def reports(self) -> dict[str, DataFrame]:
        return {
            "industrial_suburbs": industrial_suburbs(self.metro),
            "density_ranking": density_ranking(self.density()),
            "high_density_suburbs": high_density_suburbs(self.density(), self.metro),
            "mid_density_suburbs": mid_density_suburbs(self.density(), self.metro),
            "low_density_suburbs": low_density_suburbs(self.density(), self.metro),
            "coverage_summary": coverage_summary(self.coverage()),
            "uncovered_suburbs": uncovered_suburbs(self.coverage(), self.metro),
            "centroid_coverage_summary": centroid_coverage_summary(self.centroid_coverage()),
            "distance_stats": distance_stats(self.nearest()),
            "most_remote_blocks": most_remote_blocks(self.nearest()),
            "most_remote_blocks_by_suburb": most_remote_blocks_by_suburb(self.nearest(), self.metro),
            "remote_suburbs": remote_suburbs(self.nearest(), self.metro),
            "distance_bands": distance_bands(self.nearest()),
            "suburb_access_scores": suburb_access_scores(self.scores(), self.metro),
            "top_access_blocks": top_access_blocks(self.scores(), self.metro),
        }


def _job(build):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return build(Accessibility.from_sources(spark, source_dir))
    job.__name__ = build.__name__
    return job


def industrial_suburbs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return industrial_suburbs(metro_blocks(Sources(spark, source_dir).mesh_blocks))


industrial_block_density_job = _job(lambda a: a.density())
density_ranking_job = _job(lambda a: density_ranking(a.density()))
high_density_suburbs_job = _job(lambda a: high_density_suburbs(a.density(), a.metro))
mid_density_suburbs_job = _job(lambda a: mid_density_suburbs(a.density(), a.metro))
low_density_suburbs_job = _job(lambda a: low_density_suburbs(a.density(), a.metro))
block_coverage_400m_job = _job(lambda a: a.coverage())
coverage_summary_job = _job(lambda a: coverage_summary(a.coverage()))
uncovered_suburbs_job = _job(lambda a: uncovered_suburbs(a.coverage(), a.metro))
centroid_coverage_400m_job = _job(lambda a: a.centroid_coverage())
centroid_coverage_summary_job = _job(lambda a: centroid_coverage_summary(a.centroid_coverage()))
centroid_uncovered_suburbs_job = _job(lambda a: centroid_uncovered_suburbs(a.centroid_coverage(), a.metro))
nearest_stop_distance_job = _job(lambda a: a.nearest())
distance_stats_job = _job(lambda a: distance_stats(a.nearest()))
most_remote_blocks_job = _job(lambda a: most_remote_blocks(a.nearest()))
most_remote_blocks_by_suburb_job = _job(lambda a: most_remote_blocks_by_suburb(a.nearest(), a.metro))
remote_suburbs_job = _job(lambda a: remote_suburbs(a.nearest(), a.metro))
distance_bands_job = _job(lambda a: distance_bands(a.nearest()))
access_score_job = _job(lambda a: a.scores())
suburb_access_scores_job = _job(lambda a: suburb_access_scores(a.scores(), a.metro))
top_access_blocks_job = _job(lambda a: top_access_blocks(a.scores(), a.metro))


def degree_based_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write both coverages of each target block and their totals; returns the coverages."""
    a = Accessibility.from_sources(spark, source_dir)
    coverage = write_work_table(spark, degree_based_coverage(a.density(), a.targets, a.stops), a.area,
                                "accessibility", "coverage_by_measure")
    write_work_table(spark, coverage_totals(coverage), a.area, "accessibility", "coverage_by_measure_totals")
    return coverage


def accessibility_scoring_job(spark: SparkSession, source_dir: str) -> DataFrame:
    a = Accessibility.from_sources(spark, source_dir)
    a.density()
    # Coverage, centroid coverage and nearest only share the density table: run them side by side.
    run_concurrently({"coverage": a.coverage, "centroid": a.centroid_coverage, "nearest": a.nearest})
    a.scores()
    write_work_tables(spark, {f"report_{name}": report for name, report in a.reports().items()},
                      a.area, "accessibility")
    return a.combined()


def council_accessibility_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return council_accessibility(accessibility_scoring_job(spark, source_dir), Sources(spark, source_dir).block_councils)
