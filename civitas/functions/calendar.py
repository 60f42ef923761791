"""Calendar keys of the star schema: ``yyyymm`` month ids and southern-hemisphere seasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_id(ts: Column) -> Column:
    """``year * 100 + month`` as an int."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def season_of_month(month: Column) -> Column:
    """Spring 9-11, Summer 12-2 (December counts in its own year), Autumn 3-5, Winter 6-8."""
    return (F.when(month.isin(9, 10, 11), F.lit("Spring"))
            .when(month.isin(12, 1, 2), F.lit("Summer"))
            .when(month.isin(3, 4, 5), F.lit("Autumn"))
            .when(month.isin(6, 7, 8), F.lit("Winter")))


def year_of_month_id(mid: Column) -> Column:
    return F.floor(mid / 100).cast("int")


def month_of_month_id(mid: Column) -> Column:
    return (mid % 100).cast("int")
