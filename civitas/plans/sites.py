"""Where new bus stops would serve the most blocks that have none nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.spatial import polygon_point_pairs_within
from civitas.operators.stats import with_running_total
from civitas.plans.accessibility import COVER_RADIUS_M, Accessibility
from civitas.plans.transit import shape_centroids
from civitas.session import scratch_path
from civitas.sources.sinks import remove_scratch, write_table


def greedy_cover(serves: DataFrame) -> DataFrame:
    """Greedy choice of sites: ``site`` and ``new_blocks``, the blocks that it is the first to serve.

    ``serves`` has a row for each ``site`` and ``block`` that it would serve. Choosing one site at a time always takes
    the one with the most blocks still unserved, ties to the smallest site. A site that beats all those with which it
    shares such a block will be taken with just these blocks, whatever happens elsewhere. So each round takes
    all of these at once, and the sites of all rounds, in order of ``new_blocks``, are the greedy sequence.
    """
    spark, rounds, last = serves.sparkSession, [], None
    unserved = write_table(serves.select("site", "block").distinct(), last := scratch_path(spark, "sites-open"))
    while not unserved.isEmpty():
        gains = unserved.groupBy("site").agg(F.count("*").alias("gain"))
        offers = unserved.join(gains, "site")
        best = offers.groupBy("block").agg(F.min(F.struct((-F.col("gain")).alias("less"), "site")).alias("best"))
        wins = best.groupBy(F.col("best.site").alias("site"), (-F.col("best.less")).alias("new_blocks")).agg(F.count("*").alias("won"))
        chosen = write_table(wins.where("won = new_blocks").select("site", "new_blocks"), scratch_path(spark, "sites-chosen"))
        rounds.append(chosen)
        served = unserved.join(chosen, "site", "left_semi").select("block").distinct()
        before, last = last, scratch_path(spark, "sites-open")
        unserved = write_table(unserved.join(served, "block", "left_anti").select("site", "block"), last)
        remove_scratch(spark, before)
    found = unserved.select("site", F.lit(0).cast("bigint").alias("new_blocks"))
    for chosen in rounds:
        found = found.union(chosen)
    return found


def plan_stop_sites(coverage: DataFrame, shapes: DataFrame, r_m: float = COVER_RADIUS_M, most_sites: int | None = None) -> DataFrame:
    """Sites for new stops, the most useful first, until no site serves another block, or only the first ``most_sites``.

    Blocks that ``coverage`` marks as not covered are to be served, and their centroids are the candidates. A site serves
    the blocks whose polygon is within ``r_m`` metres.
    """
    waiting = shapes.join(coverage.where(~F.col("covered_400m")).select("mb_code21"), "mb_code21", "left_semi").where("min_x IS NOT NULL")
    candidates = shape_centroids(waiting).where("centroid_x IS NOT NULL").toDF("site", "site_lon", "site_lat")
    boxes = waiting.select(F.col("mb_code21").alias("block"), "min_x", "min_y", "max_x", "max_y", "edges")
    chosen = greedy_cover(polygon_point_pairs_within(boxes, candidates, r_m, "site_lon", "site_lat").select("site", "block"))
    ranked = with_running_total(chosen, [F.desc("new_blocks"), F.asc("site")], "new_blocks", "site_rank", "served_blocks")
    ranked = ranked if most_sites is None else ranked.where(F.col("site_rank") <= most_sites)
    return (ranked.join(candidates, "site")
            .select("site_rank", F.col("site").alias("mb_code21"), "site_lon", "site_lat", "new_blocks", "served_blocks"))


def plan_stop_sites_job(spark: SparkSession, source_dir: str) -> DataFrame:
    a = Accessibility.from_sources(spark, source_dir)
    return plan_stop_sites(a.coverage(), a.targets)
