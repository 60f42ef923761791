"""Stations, made of stops that stand close together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.geometry import degree_padding, point_distance_m
from civitas.operators.components import connected_components
from civitas.operators.spatial import Grid, candidate_pairs
from civitas.plans.transit import stop_points
from civitas.sources.sinks import scratch_table, write_work_table
from civitas.sources.tables import Sources


def near_places(places: DataFrame, r_m: float) -> DataFrame:
    """Every two places (``x``, ``y``) within ``r_m`` metres, each with itself too: ``a``, ``b`` and ``metres``."""
    boxes = places.select(F.struct("x", "y").alias("a"), *[F.col(c).alias(f"{m}_{c}") for m in ("min", "max") for c in "xy"])
    pad_x, pad_y = degree_padding(r_m, F.col("min_y"), F.col("max_y"))
    pairs = candidate_pairs(boxes, places.select("x", "y"), pad_x=pad_x, pad_y=pad_y, grid=Grid(base=max(0.0005, 2 * r_m / 111_000)))
    return (pairs.select("a", F.struct("x", "y").alias("b"), point_distance_m(F.col("a.x"), F.col("a.y"), F.col("x"), F.col("y")).alias("metres"))
            .where(F.col("metres") <= r_m))


def group_stops(stops: DataFrame, r_m: float = 50.0, min_stops: int = 3) -> DataFrame:
    """Density clusters of stops (``stop_id``, ``x``, ``y``): the ``station_id`` of each and whether it ``is_core``.

    A stop is a core if ``min_stops`` stops, itself included, are within ``r_m`` metres. Cores that follow on each other at
    that distance are one station, named after its first core. Other stops join the station of their nearest core
    within reach, or none. Stops at one place share their fate, so places are compared, however many stops they have.
    """
    places = scratch_table(stops.groupBy("x", "y").agg(F.count("*").alias("stops"), F.min("stop_id").alias("first")), "stop-places")
    near = scratch_table(near_places(places, r_m), "near-places")
    known = places.select(F.struct("x", "y").alias("b"), "stops", "first")
    cores = scratch_table(near.join(known, "b").groupBy("a").agg(F.sum("stops").alias("around")).where(F.col("around") >= min_stops)
                          .select(F.col("a").alias("core")), "core-places")
    links = near.join(cores.toDF("a"), "a", "left_semi").join(cores.toDF("b"), "b", "left_semi")
    rooted = (cores.join(connected_components(links), F.col("core") == F.col("node"), "left")
              .select(F.col("core").alias("b"), F.coalesce("root", "core").alias("root")).join(known, "b"))
    names = rooted.groupBy("root").agg(F.min("first").alias("station_id"))
    named = scratch_table(rooted.join(names, "root").select("b", "first", "station_id"), "named-cores")
    # A core's nearest core is itself.
    joined = near.join(named, "b").groupBy("a").agg(
        F.min(F.struct("metres", "first", "station_id")).alias("nearest"), F.max(F.col("a") == F.col("b")).alias("is_core"))
    return (stops.join(joined.select("a.x", "a.y", "nearest.station_id", "is_core"), ["x", "y"], "left")
            .select("stop_id", F.col("x").alias("stop_lon"), F.col("y").alias("stop_lat"), "station_id",
                    F.coalesce("is_core", F.lit(False)).alias("is_core")))


def group_stops_into_stations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    stops = stop_points(src.stops).select("stop_id", "point.x", "point.y").where("x IS NOT NULL").distinct()
    return write_work_table(spark, group_stops(stops), src.area, "transit", "stations")
