"""Revenue over time: what hires earn month by month, lasting shifts of a series, and indicators for every combination."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.calendar import month_id, month_of_month_id, season_of_month, year_of_month_id
from civitas.functions.numeric import exact_ratio
from civitas.plans.cleaning import clean_all
from civitas.plans.warehouse import normalised_branch, positive_hires, star_schema
from civitas.sources.sinks import write_work_table
from civitas.sources.tables import Sources

CUBE_KEYS = ("year", "season", "company_branch", "category_id", "customer_type_id")


def earned_hire_revenue(hires: DataFrame, staff: DataFrame) -> DataFrame:
    """Per branch and month, the revenue ``booked`` by hires that start, that ``earned`` while they last, and what is still unearned.

    A hire earns its total evenly over its time. What it has earned by the end of a month is rounded down to the cent, and
    the month gets the difference from the month before, so the months of a hire add up to its total exactly.
    """
    branches = staff.select("staff_id", normalised_branch(F.col("company_branch")).alias("company_branch"))
    rows = (positive_hires(hires).join(branches, "staff_id")
            .select("company_branch", "start_date", F.col("total_hire_price").alias("total"),
                    F.expr("CASE WHEN end_date > start_date THEN end_date END").alias("end"))
            .groupBy("company_branch", "start_date", "end", "total").agg(F.count("*").alias("n")))
    whole = "timestampdiff(MICROSECOND, start_date, end)"
    until = lambda t: f"least({whole}, greatest(0L, timestampdiff(MICROSECOND, start_date, {t})))"
    cents = lambda t: f"(cast(total * 100 AS decimal(19,0)) * cast({until(t)} AS decimal(18,0))) div cast({whole} AS decimal(18,0))"
    first = F.expr("trunc(cast(start_date AS date), 'MM')")
    last = F.expr("trunc(cast(coalesce(end - INTERVAL '0.000001' SECOND, start_date) AS date), 'MM')")
    months = (rows.withColumn("month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))
              .withColumns({"from": F.expr("cast(month AS timestamp_ntz)"), "to": F.expr("cast(add_months(month, 1) AS timestamp_ntz)")}))
    earned = F.expr(f"CASE WHEN end IS NULL THEN total ELSE cast({cents('to')} - {cents('`from`')} AS decimal(38,0)) / 100 END")
    money = lambda c: c.cast("decimal(38,2)")
    sums = (months.select("company_branch", month_id(F.col("month")).alias("month_id"), money(earned * F.col("n")).alias("earned"),
                          money(F.when(F.col("month") == first, F.col("total") * F.col("n")).otherwise(0)).alias("booked"))
            .groupBy("company_branch", "month_id").agg(*[money(F.sum(c)).alias(f"{c}_revenue") for c in ("booked", "earned")]))
    so_far = Window.partitionBy("company_branch").orderBy("month_id").rowsBetween(Window.unboundedPreceding, 0)  # a row a month
    return sums.withColumn("unearned_revenue", money(F.sum(F.col("booked_revenue") - F.col("earned_revenue")).over(so_far)))


def best_runs(values: np.ndarray, least: int) -> list[int]:
    """Where the runs of a series begin, if it is cut so that squares within runs plus a charge for each run are least.

    The charge is twice the series' variance times the logarithm of its length. A run has ``least`` values or more.
    Of cuts that cost the same, those with the fewest runs win, then the earliest.
    """
    n = len(values)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values - values.mean(), (values - values.mean()) ** 2))
    charge, close = 2 * squares[-1] / n * math.log(n), 1e-9 * squares[-1]
    best: list[tuple[float, tuple[int, ...]] | None] = [(0.0, ())] + [None] * n
    for end in range(1, n + 1):
        for start in range(end):
            if best[start] is None or end - start < least and end - start < n:
                continue
            cost = best[start][0] + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start) + charge
            cuts = (*best[start][1], start)
            old = best[end]
            if old is None or cost < old[0] - close or cost <= old[0] + close and (len(cuts), cuts) < (len(old[1]), old[1]):
                best[end] = cost, cuts
    return list(best[n][1])


def revenue_breaks(purchases: DataFrame, hires: DataFrame, min_months: int = 3) -> DataFrame:
    """The runs of months over which the revenue of a branch and category keeps its level, from both facts.

    Every series spans all months that the facts have, with 0 where there is no revenue. A series has one value a month, so
    each is cut in one piece.
    """
    series = ["company_branch", "category_id"]
    values = (purchases.select(*series, "month_id", F.col("sales_revenue").alias("revenue"))
              .unionByName(hires.select(*series, "month_id", F.col("hire_revenue").alias("revenue")))
              .groupBy(*series, "month_id").agg(F.sum("revenue").cast("double").alias("revenue")))
    span = values.agg(F.min("month_id").alias("first"), F.max("month_id").alias("last"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        number = lambda m: m // 100 * 12 + m % 100 - 1
        first, last = (number(int(rows[c].iloc[0])) for c in ("first", "last"))
        months = np.zeros(last - first + 1)
        months[number(rows["month_id"].to_numpy()) - first] = rows["revenue"]
        begins = best_runs(months, min_months)
        ends = [*begins[1:], len(months)]
        means = [months[a:b].mean() for a, b in zip(begins, ends, strict=True)]
        named = lambda k: (first + k) // 12 * 100 + (first + k) % 12 + 1
        return pd.DataFrame({"company_branch": rows["company_branch"].iloc[0], "category_id": rows["category_id"].iloc[0],
                             "first_month": [named(a) for a in begins], "last_month": [named(b - 1) for b in ends],
                             "mean_revenue": means, "change": [None, *np.diff(means)]})

    return values.crossJoin(F.broadcast(span)).groupBy(*series).applyInPandas(
        run, "company_branch string, category_id bigint, first_month int, last_month int, mean_revenue double, change double")


def kpi_cube(purchases: DataFrame, hires: DataFrame, min_count: int = 10) -> DataFrame:
    """The six indicators for every combination of the CUBE_KEYS, totals included; ``level`` names the keys that a row has.

    Cells of fewer than ``min_count`` transactions are left out, but count in every larger cell.
    """
    sides = [purchases.drop("price_scale"), hires]
    keys = [year_of_month_id(F.col("month_id")).alias("year"), season_of_month(month_of_month_id(F.col("month_id"))).alias("season"), *CUBE_KEYS[2:]]
    sums = ["hire_revenue", "units_hired", "hire_count", "sales_revenue", "units_sold", "sales_count"]
    rows = sides[0].unionByName(sides[1], allowMissingColumns=True).select(*keys, *sums)
    level = F.concat_ws(",", *[F.when(F.grouping(k) == 0, k) for k in CUBE_KEYS])
    cells = (rows.groupBy(*CUBE_KEYS).agg(*[F.sum(c).alias(c) for c in sums]).cube(*CUBE_KEYS)
             .agg(level.alias("level"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
             .withColumn("txn_count", F.col("hire_count") + F.col("sales_count")).where(F.col("txn_count") >= min_count))
    return cells.select("level", *CUBE_KEYS, F.col("hire_revenue").cast("decimal(38,2)").alias("hire_revenue"),
                        exact_ratio("hire_revenue", "hire_count", 2, 2, 0).alias("avg_hire_rev_per_txn"),
                        F.col("units_hired").alias("num_equip_hired"), F.col("sales_revenue").cast("decimal(38,2)").alias("sales_revenue"),
                        exact_ratio("sales_revenue", "sales_count", 2, 2, 0).alias("avg_sale_rev_per_txn"),
                        F.col("units_sold").alias("num_equip_sold"), "txn_count")


def earned_hire_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_all(Sources(spark, source_dir))
    return earned_hire_revenue(clean.hires, clean.staff)


def revenue_breaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = star_schema(spark, source_dir)
    return revenue_breaks(star.fact_purchases_agg, star.fact_hires_agg)


def kpi_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = star_schema(spark, source_dir)
    return write_work_table(spark, kpi_cube(star.fact_purchases_agg, star.fact_hires_agg), Sources(spark, source_dir).area, "star", "kpi_cube")
