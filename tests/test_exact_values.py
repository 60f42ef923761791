"""Values at the edges of their range: number text, large totals, flat polygons, medians, small coordinates."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from civitas.functions.geometry import parse_multipolygon, with_centroid
from civitas.operators.stats import exact_median
from civitas.plans.cleaning import repair_hire_totals
from civitas.plans.transit import plain_decimal_text
from civitas.sources.gtfs import strict_cast


@pytest.mark.parametrize("text", ["12.5d", "3f", "0x1p3", "1e", "NaN", "--1"])
def test_text_that_is_no_number_fails(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    with pytest.raises(Exception, match="cannot cast"):
        df.select(strict_cast(F.col("t"), "double", "t")).collect()


def test_number_text(spark):
    df = spark.createDataFrame([("12.5",), (" 3 ",), ("-.5e1",), ("7.",), (None,)], "t string")
    assert [r[0] for r in df.select(strict_cast(F.col("t"), "double", "t")).collect()] == [12.5, 3.0, -5.0, 7.0, None]


def test_large_hire_total_is_exact(spark):
    day, price = datetime.datetime(2020, 1, 1), Decimal("99999999999999.97")
    df = spark.createDataFrame([(1, day, day + datetime.timedelta(days=1), 1, 1, 1, 1, price, Decimal("1.00"))],
                               """hire_id bigint, start_date timestamp, end_date timestamp, equipment_id bigint,
                               customer_id bigint, staff_id bigint, quantity bigint, unit_hire_price decimal(18,2),
                               total_hire_price decimal(18,2)""")
    repaired, _ = repair_hire_totals(df)
    assert repaired.first()["total_hire_price"] == price


def test_flat_polygon_has_no_centroid(spark):
    flat = ["MULTIPOLYGON(((145.1 -37.1,145.2 -37.2,145.3 -37.3,145.1 -37.1)))",
            "MULTIPOLYGON(((144.123 -37.7,144.456 -37.7,144.789 -37.7,144.123 -37.7)))",
            "MULTIPOLYGON(((145 -37,145.00001 -37,145.00001 -37.00001,145 -37.00001,145 -37)))"]
    shapes = spark.createDataFrame([(w,) for w in flat], "geom_wkt string")
    df = with_centroid(shapes.withColumn("polygons", parse_multipolygon("geom_wkt")))
    assert [r["centroid"] is None for r in df.collect()] == [True, True, False]


@pytest.mark.parametrize("values", [[-1.7e308, 1.0, 1.7e308], [5e-324, 1e-323, 1.5e-323], [1.0, 1.0000000000000002, 3.0],
                                    [2.0, 2.0, 2.0]])
def test_median_of_any_range(spark, values):
    assert exact_median(spark.createDataFrame([(v,) for v in values], "v double"), "v") == sorted(values)[1]


def test_small_coordinates_keep_their_digits(spark):
    values = [1.2345678901234567e-12, -3e-5, 0.0, 145.25, -37.0, 1.5e7]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    found = [r[0] for r in df.select(plain_decimal_text(F.col("v"))).collect()]
    assert [float(t) for t in found] == values and not any("E" in t for t in found)
