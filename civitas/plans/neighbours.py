"""Which mesh blocks border each other, and where blocks with good or poor bus access lie together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.borders import shared_borders
from civitas.plans.accessibility import Accessibility
from civitas.plans.transit import block_shapes
from civitas.sources.sinks import write_work_table
from civitas.sources.tables import Sources

#: Standard deviations from which a cluster is unlikely to be chance (95 %).
UNUSUAL = 1.96


def block_neighbours(shapes: DataFrame) -> DataFrame:
    """Two rows for each border, one from either side: ``mb_code21``, ``neighbour_code21``, ``shared_border_m``."""
    borders = shared_borders(shapes, "mb_code21")
    columns = ("mb_code21", "neighbour_code21", "shared_border_m")
    return borders.toDF(*columns).union(borders.select("b", "a", "metres"))


def access_hot_spots(scores: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Getis-Ord Gi* of each block's access score: how far the sum over it and its neighbours is from what chance gives.

    Blocks without a score take no part. The statistic is NULL if all scores are equal or every block is a neighbour.
    """
    scored = scores.where("access_score IS NOT NULL").select("mb_code21", "access_score")
    near = (neighbours.select("mb_code21", "neighbour_code21")
            .join(scored.toDF("neighbour_code21", "score"), "neighbour_code21")
            .groupBy("mb_code21").agg(F.count("*").alias("neighbours"), F.sum("score").alias("around")))
    overall = scored.agg(F.count("*").alias("n"), F.avg("access_score").alias("m"), F.stddev_pop("access_score").alias("s"))
    divisor = F.expr("CASE WHEN n > 1 AND n > k THEN s * sqrt((n * k - k * k) / (n - 1)) END")
    z = F.when(F.col("divisor") > 0, (F.col("access_score") + F.coalesce("around", F.lit(0.0)) - F.col("k") * F.col("m")) / F.col("divisor"))
    return (scored.join(near, "mb_code21", "left").crossJoin(F.broadcast(overall))
            .withColumn("neighbours", F.coalesce("neighbours", F.lit(0)).cast("bigint")).withColumn("k", F.col("neighbours") + 1)
            .withColumn("divisor", divisor).withColumn("z_score", z)
            .select("mb_code21", "access_score", "neighbours", "z_score",
                    F.when(F.col("z_score") >= UNUSUAL, "hot").when(F.col("z_score") <= -UNUSUAL, "cold").otherwise("none").alias("spot")))


def block_neighbours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return write_work_table(spark, block_neighbours(block_shapes(src.mesh_blocks)), src.area, "transit", "block_neighbours")


def access_hot_spots_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Only borders between target blocks matter here, since no other block has a score."""
    a = Accessibility.from_sources(spark, source_dir)
    return write_work_table(spark, access_hot_spots(a.scores(), block_neighbours(a.targets)), a.area, "accessibility", "hot_spots")
