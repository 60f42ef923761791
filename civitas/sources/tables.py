"""Access to the raw operational tables of a source folder.

Every table is one Parquet dataset named ``<name>.parquet`` inside the folder. Tables are read with
their declared schema, so a job never depends on schema inference and a changed file fails loudly.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

D2 = T.DecimalType(18, 2)
#: In the order of Spark's ``weekday`` function, from 0.
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

SCHEMAS: dict[str, T.StructType] = {
    "categories": T.StructType([
        T.StructField("category_id", T.LongType()),
        T.StructField("category_description", T.StringType()),
    ]),
    "customer_types": T.StructType([
        T.StructField("customer_type_id", T.LongType()),
        T.StructField("description", T.StringType()),
    ]),
    "customer_accounts": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_type_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("suburb", T.StringType()),
        T.StructField("postcode", T.StringType()),
    ]),
    "equipment": T.StructType([
        T.StructField("equipment_id", T.LongType()),
        T.StructField("equipment_name", T.StringType()),
        T.StructField("category_id", T.LongType()),
    ]),
    "staff": T.StructType([
        T.StructField("staff_id", T.LongType()),
        T.StructField("company_branch", T.StringType()),
    ]),
    "purchases": T.StructType([
        T.StructField("purchase_id", T.LongType()),
        T.StructField("purchase_date", T.TimestampNTZType()),
        T.StructField("equipment_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("staff_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", D2),
        T.StructField("total_price", D2),
    ]),
    "hires": T.StructType([
        T.StructField("hire_id", T.LongType()),
        T.StructField("start_date", T.TimestampNTZType()),
        T.StructField("end_date", T.TimestampNTZType()),
        T.StructField("equipment_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("staff_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_hire_price", D2),
        T.StructField("total_hire_price", D2),
    ]),
    "routes": T.StructType([
        T.StructField("route_id", T.StringType()),
        T.StructField("agency_id", T.StringType()),
        T.StructField("route_short_name", T.StringType()),
        T.StructField("route_long_name", T.StringType()),
        T.StructField("route_type", T.IntegerType()),
        T.StructField("route_color", T.StringType()),
        T.StructField("route_text_color", T.StringType()),
    ]),
    "trips": T.StructType([
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("service_id", T.StringType()),
        T.StructField("trip_headsign", T.StringType()),
        T.StructField("direction_id", T.IntegerType()),
        T.StructField("shape_id", T.StringType()),
    ]),
    "stop_times": T.StructType([
        T.StructField(name, T.StringType())
        for name in ("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence",
                     "stop_headsign", "pickup_type", "drop_off_type", "shape_dist_traveled")
    ]),
    "stops": T.StructType([
        T.StructField("stop_id", T.StringType()),
        T.StructField("stop_name", T.StringType()),
        T.StructField("stop_lat", T.DoubleType()),
        T.StructField("stop_lon", T.DoubleType()),
    ]),
    "mesh_blocks": T.StructType([
        T.StructField("mb_code21", T.StringType()),
        T.StructField("mb_cat21", T.StringType()),
        T.StructField("gcc_name21", T.StringType()),
        T.StructField("areasqkm21", T.DoubleType()),
        T.StructField("sal_code21", T.StringType()),
        T.StructField("sal_name21", T.StringType()),
        T.StructField("geom_wkt", T.StringType()),
    ]),
    "block_councils": T.StructType([
        *[T.StructField(name, T.StringType())
          for name in ("mb_code_2021", "lga_code_2021", "lga_name_2021", "state_code_2021", "state_name_2021",
                       "aus_code_2021", "aus_name_2021")],
        T.StructField("area_albers_sqkm", T.DoubleType()),
        T.StructField("asgs_loci_uri_2021", T.StringType()),
    ]),
    "calendar": T.StructType([
        T.StructField("service_id", T.StringType()),
        *[T.StructField(day, T.IntegerType()) for day in WEEKDAYS],
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]),
    "calendar_dates": T.StructType([
        T.StructField("service_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("exception_type", T.IntegerType()),
    ]),
    "shapes": T.StructType([
        T.StructField("shape_id", T.StringType()),
        T.StructField("shape_pt_lat", T.DoubleType()),
        T.StructField("shape_pt_lon", T.DoubleType()),
        T.StructField("shape_pt_sequence", T.IntegerType()),
        T.StructField("shape_dist_traveled", T.DoubleType()),
    ]),
}

SALES_TABLES = ("categories", "customer_types", "customer_accounts", "equipment", "staff",
                "purchases", "hires")
TRANSIT_TABLES = ("routes", "trips", "stop_times", "stops", "mesh_blocks")
ALL_TABLES = SALES_TABLES + TRANSIT_TABLES


def table_location(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (columns bind by name)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_location(source_dir, name))


class Sources:
    """The raw tables of one source folder, read lazily by name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    @property
    def area(self) -> str:
        """Name of this source's folder in the work area, so two sources never share tables."""
        norm = self.source_dir.rstrip("/")
        digest = hashlib.sha1(norm.encode()).hexdigest()[:8]
        return f"{os.path.basename(norm) or 'source'}-{digest}"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
