"""Fixed code lists of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# GTFS basic route_type codes and their vehicle names; any other code is 'Other'.
VEHICLE_NAMES = {
    0: "Tram/Light rail",
    1: "Subway/Metro",
    2: "Rail",
    3: "Bus",
    4: "Ferry",
    5: "Cable tram",
    6: "Aerial lift",
    7: "Funicular",
    11: "Trolleybus",
    12: "Monorail",
}

# Walking-distance bands in metres, upper bound inclusive; beyond the last bound (or unknown) is
# the final label.
DISTANCE_BANDS = [
    (200, "0-200m (Excellent)"),
    (400, "200-400m (Good)"),
    (600, "400-600m (Moderate)"),
    (800, "600-800m (Poor)"),
]
DISTANCE_BAND_BEYOND = "800m+ (Very Poor)"

# Purchase price bands: LOW below 5,000; MED from 5,000 to 10,000 inclusive; HIGH above.
PRICE_LOW_BELOW = 5000
PRICE_HIGH_ABOVE = 10000
PRICE_SCALES = [
    ("LOW", f"Sales below {PRICE_LOW_BELOW:,}"),
    ("MED", f"Sales from {PRICE_LOW_BELOW:,} to {PRICE_HIGH_ABOVE:,}"),
    ("HIGH", f"Sales above {PRICE_HIGH_ABOVE:,}"),
]


def vehicle_name(route_type: Column) -> Column:
    expr = None
    for code, name in VEHICLE_NAMES.items():
        expr = (F.when(route_type == code, F.lit(name)) if expr is None
                else expr.when(route_type == code, F.lit(name)))
    return expr.otherwise(F.lit("Other"))


def distance_band(metres: Column) -> Column:
    expr = None
    for bound, name in DISTANCE_BANDS:
        expr = (F.when(metres <= bound, F.lit(name)) if expr is None
                else expr.when(metres <= bound, F.lit(name)))
    return expr.otherwise(F.lit(DISTANCE_BAND_BEYOND))


def price_scale(total: Column) -> Column:
    return (F.when(total < PRICE_LOW_BELOW, F.lit("LOW"))
            .when(total <= PRICE_HIGH_ABOVE, F.lit("MED"))
            .otherwise(F.lit("HIGH")))


def price_scale_order(scale: Column) -> Column:
    """Sort key LOW, MED, HIGH, then anything else."""
    return (F.when(scale == "LOW", 1).when(scale == "MED", 2).when(scale == "HIGH", 3)
            .otherwise(4))
