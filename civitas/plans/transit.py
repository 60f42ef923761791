"""Transit feed loading and the location of metropolitan bus stops.

The stop-route step is the large join: stop_times (the biggest table) meets trips on trip_id, is
reduced to distinct (stop_id, route_id) pairs with a map-side combine (so the interchange stop that
holds a tenth of all rows collapses to one row per route before any shuffle of stops), and only
then picks up route names and stop points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.geometry import edges_of, parse_multipolygon, with_bounds, with_centroid
from civitas.functions.labels import vehicle_name
from civitas.operators.keys import count_duplicate_key_rows, count_fk_violations, count_null_rows
from civitas.operators.spatial import count_points_in_polygons, polygon_point_pairs
from civitas.sources.gtfs import GTFS_SCHEMAS, TRIPS_FILE_ORDER, read_area_lookup, read_gtfs, stage_stop_times
from civitas.sources.sinks import cut_lineage, row_counts, write_work_table, write_work_tables
from civitas.sources.tables import Sources

METRO_PREFIX = "Greater Melbourne"
BUS = 3


# ---------------------------------------------------------------- feed

def typed_feed(src: Sources) -> dict[str, DataFrame]:
    """routes, trips and stops read with their declared schemas; stop_times typed from text."""
    spark = src.spark
    out = {}
    for name in ("routes", "trips", "stops"):
        schema = GTFS_SCHEMAS[name]
        relaxed = schema.__class__([f.__class__(f.name, f.dataType, True) for f in schema.fields])
        out[name] = spark.read.schema(relaxed).parquet(f"{src.source_dir.rstrip('/')}/{name}.parquet")
    out["stop_times"] = stage_stop_times(src.stop_times)
    return out


def gtfs_key_check(routes: DataFrame, trips: DataFrame, stops: DataFrame,
                   stop_times: DataFrame) -> DataFrame:
    """Seven counts: duplicate keys, NULL sequences and dangling references."""
    def named(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), F.col("violations").cast("bigint"))

    checks = [
        named("pk:routes", count_duplicate_key_rows(routes, "route_id")),
        named("pk:trips", count_duplicate_key_rows(trips, "trip_id")),
        named("pk:stop_times", count_duplicate_key_rows(
            stop_times, ["trip_id", "stop_sequence"], require=F.col("stop_sequence").isNotNull())),
        named("notnull:stop_times.stop_sequence", count_null_rows(stop_times, "stop_sequence")),
        named("fk:trips.route_id", count_fk_violations(trips, "route_id", routes, "route_id")),
        named("fk:stop_times.trip_id", count_fk_violations(stop_times, "trip_id", trips, "trip_id")),
        named("fk:stop_times.stop_id", count_fk_violations(stop_times, "stop_id", stops, "stop_id")),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def feed_key_check(feed: dict[str, DataFrame]) -> DataFrame:
    """Violations of the declared keys and references of all tables of a loaded feed."""
    checks = gtfs_key_check(*(feed[name] for name in ("routes", "trips", "stops", "stop_times")))
    further = {"pk:agency": count_duplicate_key_rows(feed["agency"], "agency_id"),
               "pk:calendar": count_duplicate_key_rows(feed["calendar"], "service_id"),
               "pk:calendar_dates": count_duplicate_key_rows(feed["calendar_dates"], ["service_id", "date"]),
               "pk:stops": count_duplicate_key_rows(feed["stops"], "stop_id"),
               "pk:shapes": count_duplicate_key_rows(feed["shapes"], ["shape_id", "shape_pt_sequence"]),
               "fk:routes.agency_id": count_fk_violations(feed["routes"], "agency_id", feed["agency"], "agency_id"),
               "fk:trips.shape_id": count_fk_violations(feed["trips"], "shape_id", feed["shapes"], "shape_id")}
    for name, found in further.items():
        checks = checks.unionByName(found.select(F.lit(name).alias("check_name"), F.col("violations").cast("bigint")))
    return checks


def content_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table its rows, NULL values and characters of text."""
    out = None
    for name, df in tables.items():
        nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
        chars = sum((F.coalesce(F.sum(F.length(c)), F.lit(0)) for c, kind in df.dtypes if kind == "string"), F.lit(0))
        row = df.agg(F.count("*").alias("row_count"), nulls.cast("bigint").alias("null_count"),
                     chars.cast("bigint").alias("text_chars")).select(F.lit(name).alias("table_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def load_feed_files(spark: SparkSession, feed_dir: str, councils: str, area: str) -> DataFrame:
    """Load a feed's text files and the council lookup into typed tables; returns what arrived in each.

    The tables replace those of an earlier load only when all files have loaded. Violated keys and references
    are reported in a table beside them.
    """
    feed = read_gtfs(spark, feed_dir, trips_file_columns=TRIPS_FILE_ORDER, multiline=None)
    feed["block_councils"] = read_area_lookup(spark, councils, "lga", multiline=None)
    written = write_work_tables(spark, feed, area, "feed")
    write_work_table(spark, feed_key_check(written), area, "feed", "_key_check")
    return content_counts(written)


def label_vehicle_types(routes: DataFrame) -> DataFrame:
    return routes.select("route_id", "route_type", vehicle_name(F.col("route_type")).alias("vehicle"))


# ---------------------------------------------------------------- points and blocks

def valid_point(lon: Column, lat: Column) -> Column:
    return (lon.isNotNull() & lat.isNotNull() & lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0))


def stop_points(stops: DataFrame) -> DataFrame:
    """Each stop with ``point`` = (lon, lat), NULL for missing or out-of-range coordinates.

    Source and target datums are treated as the same, so coordinates are not shifted.
    """
    lon, lat = F.col("stop_lon"), F.col("stop_lat")
    point = F.when(valid_point(lon, lat), F.struct(lon.alias("x"), lat.alias("y")))
    return stops.select("stop_id", "stop_name", "stop_lon", "stop_lat", point.alias("point"))


def metro_blocks(blocks: DataFrame, prefix: str = METRO_PREFIX) -> DataFrame:
    """Blocks whose region name starts with ``prefix``, ignoring case (no trimming)."""
    return blocks.where(F.lower(F.col("gcc_name21")).startswith(prefix.lower()))


def block_polygons(blocks: DataFrame) -> DataFrame:
    polys = blocks.select("mb_code21", parse_multipolygon("geom_wkt").alias("polygons"))
    return with_bounds(polys).select("mb_code21", "polygons", "min_x", "min_y", "max_x", "max_y",
                                     "n_points")


def block_shapes(blocks: DataFrame) -> DataFrame:
    """All block columns plus parsed polygons, bounds and the flattened edge list."""
    return (with_bounds(blocks.withColumn("polygons", parse_multipolygon("geom_wkt")))
            .withColumn("edges", edges_of("polygons")))


def block_centroids(blocks: DataFrame) -> DataFrame:
    """Planar area-weighted centroid of each block, in degrees (NULL without area)."""
    polys = blocks.select("mb_code21", parse_multipolygon("geom_wkt").alias("polygons"))
    return shape_centroids(polys)


def shape_centroids(shapes: DataFrame) -> DataFrame:
    """Centroids from an already parsed ``polygons`` column."""
    c = with_centroid(shapes.select("mb_code21", "polygons"), out="c")
    return c.select("mb_code21", F.col("c.x").alias("centroid_x"), F.col("c.y").alias("centroid_y"))


def _located_points(stops: DataFrame) -> DataFrame:
    return stop_points(stops).select("stop_id", "stop_name", F.col("point.x").alias("x"),
                                     F.col("point.y").alias("y"))


def points_in_blocks(stops: DataFrame, blocks: DataFrame) -> DataFrame:
    """(stop row, block) pairs with the stop's point inside or on the block; repeats kept."""
    pts = _located_points(stops)
    locations = pts.select("x", "y").where(F.col("x").isNotNull()).distinct()
    shapes = cut_lineage(block_shapes(blocks).select("mb_code21", "min_x", "min_y", "max_x", "max_y", "edges"))
    pairs = polygon_point_pairs(shapes, locations).select("mb_code21", "x", "y")
    return pts.join(pairs, ["x", "y"]).select("stop_id", "stop_name", "mb_code21")


def block_stop_counts(stops: DataFrame, blocks: DataFrame) -> DataFrame:
    pts = _located_points(stops)
    return count_points_in_polygons(block_shapes(blocks), "mb_code21", pts, out="stop_rows")


# ---------------------------------------------------------------- stop routes and clipping

def stop_routes(stops: DataFrame, stop_times: DataFrame, trips: DataFrame, routes: DataFrame,
                route_type: int = BUS) -> DataFrame:
    """Distinct (stop, name, point, route number, route name, vehicle type) for served stops."""
    chosen = routes.where(F.col("route_type") == route_type).select(
        "route_id", F.col("route_short_name").alias("route_number"),
        F.col("route_long_name").alias("route_name"), F.col("route_type").alias("vehicle_type"))
    trip_routes = trips.select("trip_id", "route_id").join(chosen.select("route_id"), "route_id",
                                                           "left_semi")
    served = (stop_times.select("trip_id", "stop_id").join(trip_routes, "trip_id")
              .select("stop_id", "route_id").distinct())
    named = served.join(chosen, "route_id")
    return (stop_points(stops).select("stop_id", "stop_name", "point").join(named, "stop_id")
            .select("stop_id", "stop_name", "point", "route_number", "route_name", "vehicle_type")
            .distinct())


def clip_stops_to_metro(routes_by_stop: DataFrame, metro: DataFrame) -> DataFrame:
    """One row per (stop-route row, metro block) with the point inside or on the block."""
    rows = routes_by_stop.withColumn("x", F.col("point.x")).withColumn("y", F.col("point.y"))
    locations = (rows.where(F.col("point").isNotNull()).select("x", "y").distinct())
    shapes = metro.select("mb_code21", "min_x", "min_y", "max_x", "max_y", "edges")
    pairs = polygon_point_pairs(shapes, locations).select("x", "y")
    return rows.join(pairs, ["x", "y"]).select(*routes_by_stop.columns)


def final_stop_table(clipped: DataFrame) -> DataFrame:
    return clipped.select("stop_id", "stop_name", F.col("point.x").alias("stop_lon"),
                          F.col("point.y").alias("stop_lat"), "route_number", "route_name",
                          vehicle_name(F.col("vehicle_type")).alias("vehicle"))


def plain_decimal_text(col: Column) -> Column:
    """Shortest round-tripping decimal text of a double, without exponent or trailing zeros."""
    s = col.cast("string")
    digits = F.regexp_replace(F.regexp_replace(F.regexp_extract(s, r"([0-9.]+)E", 1), r"\.", ""), r"0+$", "")
    zeros = F.regexp_extract(s, r"E-([0-9]+)$", 1).try_cast("int") - 1
    small = F.concat(F.when(col < 0, "-").otherwise(""), F.lit("0."), F.repeat(F.lit("0"), zeros), digits)
    large = F.regexp_replace(s.try_cast("decimal(38,0)").cast("string"), r"\.$", "")
    return (F.when(s.contains("E-"), small).when(s.contains("E"), large)
            .otherwise(F.regexp_replace(s, r"\.0$", "")))


def stops_wkt(final: DataFrame) -> DataFrame:
    geom = F.concat(F.lit("POINT("), plain_decimal_text(F.col("stop_lon")), F.lit(" "),
                    plain_decimal_text(F.col("stop_lat")), F.lit(")"))
    return final.select("stop_id", "stop_name", geom.alias("geom"), "route_number", "route_name",
                        "vehicle")


# ---------------------------------------------------------------- the stop-location job

def locate_metro_bus_stops(spark: SparkSession, src: Sources, route_type: int = BUS,
                           prefix: str = METRO_PREFIX) -> dict[str, DataFrame]:
    """Write metro blocks (with parsed shapes), the stop-route table and the final stop table.

    Returns the written tables: ``metro_blocks``, ``stop_routes``, ``stops`` and ``counts``.
    """
    feed = typed_feed(src)
    metro = write_work_table(spark, block_shapes(metro_blocks(src.mesh_blocks, prefix)),
                             src.area, "transit", "metro_blocks")
    by_stop = write_work_table(spark, stop_routes(feed["stops"], feed["stop_times"], feed["trips"],
                                                  feed["routes"], route_type),
                               src.area, "transit", "stop_routes")
    final = write_work_table(spark, final_stop_table(clip_stops_to_metro(by_stop, metro)),
                             src.area, "transit", "metro_bus_stops")
    counts = write_work_table(spark, row_counts(spark, {
        "metro_blocks": metro, "stop_routes": by_stop, "metro_bus_stops": final}), src.area, "transit",
        "_counts")
    return {"metro_blocks": metro, "stop_routes": by_stop, "stops": final, "counts": counts}


# ---------------------------------------------------------------- jobs (spark, source_dir)

def load_gtfs_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    feed = typed_feed(src)
    written = write_work_tables(spark, feed, src.area, "gtfs")
    write_work_table(spark, gtfs_key_check(**written), src.area, "gtfs", "_key_check")
    return row_counts(spark, written)


def stage_stop_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_stop_times(Sources(spark, source_dir).stop_times)


def gtfs_key_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return gtfs_key_check(**typed_feed(Sources(spark, source_dir)))


def label_vehicle_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return label_vehicle_types(Sources(spark, source_dir).routes)


def stop_points_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stop_points(Sources(spark, source_dir).stops)


def metro_blocks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return metro_blocks(Sources(spark, source_dir).mesh_blocks)


def block_polygons_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return block_polygons(Sources(spark, source_dir).mesh_blocks)


def block_centroids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return block_centroids(Sources(spark, source_dir).mesh_blocks)


def points_in_blocks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return points_in_blocks(src.stops, src.mesh_blocks)


def block_stop_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return block_stop_counts(src.stops, src.mesh_blocks)


def stop_routes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = typed_feed(Sources(spark, source_dir))
    return stop_routes(feed["stops"], feed["stop_times"], feed["trips"], feed["routes"])


def clip_stops_to_metro_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    feed = typed_feed(src)
    by_stop = stop_routes(feed["stops"], feed["stop_times"], feed["trips"], feed["routes"])
    return clip_stops_to_metro(by_stop, block_shapes(metro_blocks(src.mesh_blocks)))


def locate_metro_bus_stops_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return locate_metro_bus_stops(spark, Sources(spark, source_dir))["stops"]


def stops_wkt_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stops_wkt(locate_metro_bus_stops(spark, Sources(spark, source_dir))["stops"])
