"""GTFS transit feed: declared schemas, CSV readers, and typing of the text-staged stop times.

CSV files bind a schema by position, so a file whose header orders columns differently (trips, in
some feeds) is read in file order and then projected into the table's order. Empty text reads as
NULL. A value that cannot be cast fails the read (``FAILFAST``) instead of becoming NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


GTFS_SCHEMAS: dict[str, T.StructType] = {
    "agency": _schema(("agency_id", S, False), ("agency_name", S, False), ("agency_url", S, False),
                      ("agency_timezone", S, False), ("agency_lang", S, True)),
    "routes": _schema(("route_id", S, False), ("agency_id", S, True), ("route_short_name", S, True),
                      ("route_long_name", S, True), ("route_type", I, False), ("route_color", S, True),
                      ("route_text_color", S, True)),
    "calendar": _schema(("service_id", S, False), *[(d, I, False) for d in (
        "monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")],
        ("start_date", T.DateType(), False), ("end_date", T.DateType(), False)),
    "calendar_dates": _schema(("service_id", S, False), ("date", T.DateType(), False),
                              ("exception_type", I, False)),
    "stops": _schema(("stop_id", S, False), ("stop_name", S, False), ("stop_lat", D, False),
                     ("stop_lon", D, False)),
    "trips": _schema(("trip_id", S, False), ("route_id", S, False), ("service_id", S, False),
                     ("trip_headsign", S, True), ("direction_id", I, True), ("shape_id", S, True)),
    "shapes": _schema(("shape_id", S, False), ("shape_pt_lat", D, False), ("shape_pt_lon", D, False),
                      ("shape_pt_sequence", I, False), ("shape_dist_traveled", D, True)),
    "stop_times": _schema(("trip_id", S, False), ("arrival_time", S, True), ("departure_time", S, True),
                          ("stop_id", S, False), ("stop_sequence", I, False), ("stop_headsign", S, True),
                          ("pickup_type", I, True), ("drop_off_type", I, True),
                          ("shape_dist_traveled", D, True)),
}
STOP_TIMES_COLUMNS = [f.name for f in GTFS_SCHEMAS["stop_times"].fields]
STOP_TIMES_TEXT_SCHEMA = T.StructType([T.StructField(n, S, True) for n in STOP_TIMES_COLUMNS])

# Census area lookups: mesh block -> council (LGA) or suburb (SAL), one CSV per level.
AREA_LEVELS = ("lga", "sal")


def area_lookup_schema(level: str) -> T.StructType:
    """``mb_code_2021, <level>_code_2021, <level>_name_2021, state..., area_albers_sqkm, uri``."""
    if level not in AREA_LEVELS:
        raise ValueError(f"unknown area level {level!r}")
    names = ["mb_code_2021", f"{level}_code_2021", f"{level}_name_2021", "state_code_2021",
             "state_name_2021", "aus_code_2021", "aus_name_2021"]
    return T.StructType([T.StructField(n, S, True) for n in names]
                        + [T.StructField("area_albers_sqkm", D, True),
                           T.StructField("asgs_loci_uri_2021", S, True)])


def read_area_lookup(spark: SparkSession, path: str, level: str, multiline: bool | None = False) -> DataFrame:
    """Typed block-to-area lookup CSV (codes stay text to keep leading zeros)."""
    return read_csv(spark, path, area_lookup_schema(level), multiline=multiline)


# Column order of a trips file that lists route and service first.
TRIPS_FILE_ORDER = ("route_id", "service_id", "trip_id", "shape_id", "trip_headsign", "direction_id")


def has_inner_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a line of a text file may end within a field: it has an open quote, or a carriage return before its end."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path)
    return not lines.where((quotes % 2 == 1) | F.col("value").rlike("(?s)\r.")).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             file_columns: Sequence[str] | None = None, multiline: bool | None = False) -> DataFrame:
    """Read a headed CSV with a declared schema; ``file_columns`` gives the file's column order.

    Fields are read as text and then cast, so text that isn't of its column's type stops the job.
    ``multiline`` allows line breaks within quotes, but then a file can't be split between tasks. With None the file
    is searched for such breaks first, and only one that may have them is read whole.
    """
    if multiline is None:
        multiline = has_inner_line_breaks(spark, path)
    names = file_columns or schema.names
    df = (spark.read.schema(T.StructType([T.StructField(c, S, True) for c in names]))
          .option("header", True).option("escape", '"').option("mode", "FAILFAST").option("multiLine", multiline)
          .csv(path))
    return df.select(*[typed_text(_blank_to_null(F.col(f.name)), f).alias(f.name) for f in schema.fields])


def read_gtfs(spark: SparkSession, feed_dir: str, tables: Sequence[str] | None = None,
              trips_file_columns: Sequence[str] | None = None, multiline: bool | None = False) -> dict[str, DataFrame]:
    """Typed frames of a GTFS folder (``<table>.txt`` files); stop_times is staged as text, then typed."""
    out = {}
    for name in tables or GTFS_SCHEMAS:
        path = f"{feed_dir.rstrip('/')}/{name}.txt"
        if name == "stop_times":
            out[name] = stage_stop_times(read_csv(spark, path, STOP_TIMES_TEXT_SCHEMA, multiline=multiline))
        elif name == "trips":
            out[name] = read_csv(spark, path, GTFS_SCHEMAS[name], trips_file_columns, multiline)
        else:
            out[name] = read_csv(spark, path, GTFS_SCHEMAS[name], multiline=multiline)
    return out


#: Numbers as text files write them. Spark's own casts also take type suffixes and hexadecimal numbers.
NUMBER_TEXT = {"int": r"^\s*[+-]?[0-9]+\s*$",
               "double": r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"}


def strict_cast(col: Column, to: str, label: str) -> Column:
    """Cast text to ``to``; text that does not parse stops the job instead of turning NULL."""
    parsed = F.when(col.rlike(NUMBER_TEXT[to]), col.try_cast(to))
    return F.when(col.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot cast {label} value to {to}: "), col))
                  ).otherwise(parsed).cast(to)


def typed_text(col: Column, field: T.StructField) -> Column:
    """Text as the type of ``field``: text, a whole number, a number or a date (``yyyyMMdd``)."""
    if field.dataType == S:
        return col
    if field.dataType == T.DateType():
        iso = F.regexp_replace(col, r"^([0-9]{4})([0-9]{2})([0-9]{2})$", "$1-$2-$3")
        date = F.when(col.rlike("^[0-9]{8}$"), iso.try_cast("date"))
        return F.when(col.isNotNull() & date.isNull(), F.raise_error(F.concat(F.lit(f"no date in {field.name}: "), col))) \
            .otherwise(date).cast("date")
    return strict_cast(col, field.dataType.simpleString(), field.name)


def _blank_to_null(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def stage_stop_times(raw: DataFrame) -> DataFrame:
    """Type text stop times: empty text is NULL, one edge quote pair is stripped from distances."""
    c = F.col
    distance = _blank_to_null(F.regexp_replace(c("shape_dist_traveled"), r'^"|"$', ""))
    return raw.select(
        c("trip_id").cast("string"), c("arrival_time").cast("string"),
        c("departure_time").cast("string"), c("stop_id").cast("string"),
        strict_cast(_blank_to_null(c("stop_sequence")), "int", "stop_sequence").alias("stop_sequence"),
        _blank_to_null(c("stop_headsign")).alias("stop_headsign"),
        strict_cast(_blank_to_null(c("pickup_type")), "int", "pickup_type").alias("pickup_type"),
        strict_cast(_blank_to_null(c("drop_off_type")), "int", "drop_off_type").alias("drop_off_type"),
        strict_cast(distance, "double", "shape_dist_traveled").alias("shape_dist_traveled"),
    )
