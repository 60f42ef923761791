"""Exact order statistics and running totals without gathering the values in one task.

``percentile`` keeps every distinct value in one aggregation buffer, which does not scale. Here the
k-th smallest value is found by histogram refinement: count the values per bucket of the current
range (one small distributed aggregate, at most ``buckets`` groups), keep the bucket holding rank k,
and repeat on that bucket's own [min, max]. Bucket indices grow monotonically with the value, so a
bucket's [min, max] holds no value of any other bucket and the counts below stay exact. A bucket of
equal values (a hot value holding many rows) ends the search at once.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.sources.sinks import cut_lineage


def kth_smallest(values: DataFrame, column: str, k: int, lo: float, hi: float,
                 buckets: int = 4096) -> float:
    """The k-th smallest (0-based) non-NULL value of ``column``, all of which lie in [lo, hi]."""
    below = 0
    v = F.col(column)
    while lo < hi:
        # Halves keep the widest range finite. A range too narrow to divide holds a few doubles, which
        # are then buckets themselves.
        width = (hi / 2 - lo / 2) / buckets
        index = F.least(F.floor((v / 2 - F.lit(lo / 2)) / F.lit(width)).cast("int"), F.lit(buckets - 1)) \
            if width > sys.float_info.min else v
        rows = (values.where(v.between(lo, hi)).groupBy(index.alias("b"))
                .agg(F.count(F.lit(1)).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"))
                .orderBy("b").collect())
        for row in rows:
            if below + row["n"] > k:
                lo, hi = row["lo"], row["hi"]
                break
            below += row["n"]
        else:
            raise ValueError("rank outside the values")
    return lo


def exact_median(values: DataFrame, column: str) -> float | None:
    """Interpolated 50th percentile (mean of the two middle values for an even count)."""
    v = F.col(column)
    stats = values.where(v.isNotNull()).agg(F.count(F.lit(1)).alias("n"), F.min(v).alias("lo"),
                                            F.max(v).alias("hi")).first()
    n = stats["n"]
    if not n:
        return None
    present = values.where(v.isNotNull())
    low = kth_smallest(present, column, (n - 1) // 2, stats["lo"], stats["hi"])
    high = low if n % 2 else kth_smallest(present, column, n // 2, stats["lo"], stats["hi"])
    return (low + high) / 2


def with_running_total(df: DataFrame, order: list[Column], value: str, rank: str, total: str) -> DataFrame:
    """``df`` with the place of each row in ``order``, from 1, and the sum of ``value`` up to it.

    Rows are dealt to tasks by ranges of the order. Each task numbers its own, and adds what the ranges before hold,
    so no window spans the whole table. The order must leave no ties.
    """
    ranges = cut_lineage(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("_range").agg(F.count("*").alias("_n"), F.sum(value).alias("_sum"))  # a row for each task
              .select("_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_n", "_sum")]))
    return (ranges.withColumns({rank: F.row_number().over(within), total: F.sum(value).over(within)})
            .join(starts, "_range")
            .withColumns({rank: F.col(rank) + F.col("_n_before"), total: F.col(total) + F.col("_sum_before")})
            .drop("_range", "_n_before", "_sum_before"))
