"""Customers who both buy and hire: their last purchase before a hire, and how many there are per period and branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.calendar import month_id, month_of_month_id, season_of_month, year_of_month_id
from civitas.plans.cleaning import CleanTables, clean_all
from civitas.plans.warehouse import normalised_branch
from civitas.sources.sinks import write_work_table
from civitas.sources.tables import Sources

#: Customers that a summary holds exactly, as a power of two. With more, a count is off by 0.6 % of all of them on average.
SUMMARY_SIZE = 15


def last_purchase_before_hire(hires: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each hire with its customer's latest purchase up to that time; among equal times, the greatest id.

    Customers are split by day, so one with very many transactions isn't sorted in a single task. Within a day the last
    purchase is carried along in order of time. What earlier days leave behind is worked out from one row a day.
    """
    bought = (purchases.where("customer_id IS NOT NULL AND purchase_date IS NOT NULL")
              .groupBy("customer_id", F.col("purchase_date").alias("at")).agg(F.max("purchase_id").alias("id"))
              .select("customer_id", F.to_date("at").alias("day"), "at", F.struct("at", "id").alias("bought")))
    hired = hires.select("customer_id", F.to_date("start_date").alias("day"), F.col("start_date").alias("at"), "hire_id")
    kind = bought.schema["bought"].dataType
    events = (bought.withColumns({"hire_id": F.lit(None).cast("bigint"), "is_hire": F.lit(False)})
              .unionByName(hired.withColumns({"bought": F.lit(None).cast(kind), "is_hire": F.lit(True)})))
    so_far = Window.partitionBy("customer_id", "day").orderBy("at", "is_hire").rowsBetween(Window.unboundedPreceding, 0)
    same_day = events.withColumn("today", F.last("bought", ignorenulls=True).over(so_far)).where("is_hire")
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy("customer_id", "day").agg(F.max("bought").alias("last"))
            .select(F.col("customer_id").alias("c"), F.col("day").alias("d"), F.max("last").over(earlier).alias("before")))
    found = same_day.join(days, F.col("customer_id").eqNullSafe(F.col("c")) & F.col("day").eqNullSafe(F.col("d")), "left") \
        .withColumn("last", F.coalesce("today", "before"))
    since = F.expr("timestampdiff(MICROSECOND, last.at, at) / 86400000000D")
    return found.select("hire_id", "customer_id", F.col("at").alias("start_date"), F.col("last.id").alias("last_purchase_id"),
                        F.col("last.at").alias("last_purchase_date"), since.alias("days_since"))


def customer_summaries(clean: CleanTables) -> DataFrame:
    """Per month and branch a summary of the ``buyers`` and one of the ``hirers``, which can be combined over any cells.

    Summaries are theta sketches: sets of customers that keep a sample once they grow large. Only rows with a positive
    total, a known customer and a known staff member count.
    """
    staff = clean.staff.select("staff_id", normalised_branch(F.col("company_branch")).alias("company_branch")).distinct()
    known = clean.customer_accounts.select("customer_id").distinct()

    def seen(rows: DataFrame, at: str, total: str, column: str) -> DataFrame:
        return (rows.where(F.col(total) > 0).select(month_id(F.col(at)).alias("month_id"), "staff_id", "customer_id").distinct()
                .join(staff, "staff_id").join(known, "customer_id", "left_semi").withColumn(column, F.col("customer_id")))

    rows = (seen(clean.purchases, "purchase_date", "total_price", "buyer")
            .unionByName(seen(clean.hires, "start_date", "total_hire_price", "hirer"), allowMissingColumns=True))
    return rows.groupBy("month_id", "company_branch").agg(
        F.theta_sketch_agg("buyer", SUMMARY_SIZE).alias("buyers"), F.theta_sketch_agg("hirer", SUMMARY_SIZE).alias("hirers"))


def customers_buying_and_hiring(summaries: DataFrame) -> DataFrame:
    """Buyers, hirers and customers who are both, for each month, season of a year and all time, by branch and overall."""
    month = F.col("month_id")
    season = F.concat_ws(" ", year_of_month_id(month).cast("string"), season_of_month(month_of_month_id(month)))
    cells = summaries.withColumn("period", F.explode(F.array(month.cast("string"), season, F.lit("all"))))
    both = [F.theta_union_agg(c, SUMMARY_SIZE).alias(c) for c in ("buyers", "hirers")]
    by_branch = cells.groupBy("period", "company_branch").agg(*both).withColumn("all_branches", F.lit(False))
    overall = (by_branch.groupBy("period").agg(*both)
               .withColumns({"company_branch": F.lit(None).cast("string"), "all_branches": F.lit(True)}))
    count = lambda c: F.theta_sketch_estimate(c).cast("bigint")
    return by_branch.unionByName(overall).select(
        "period", "all_branches", "company_branch", count("buyers").alias("buyers"), count("hirers").alias("hirers"),
        count(F.theta_intersection("buyers", "hirers")).alias("buyers_and_hirers"))


def last_purchase_before_hire_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_all(Sources(spark, source_dir))
    return last_purchase_before_hire(clean.hires, clean.purchases)


def customers_buying_and_hiring_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the summaries, so that other periods can be counted from them, and count the usual ones."""
    src = Sources(spark, source_dir)
    return customers_buying_and_hiring(write_work_table(spark, customer_summaries(clean_all(src)), src.area, "star", "customer_summaries"))
