"""Warehouse reports over the star schema.

Each fact is aggregated on its own before facts are combined (joining facts first would multiply
measures). Shares of a grand total are taken over the rows of the finished report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.labels import price_scale_order
from civitas.functions.numeric import exact_quotient, exact_ratio
from civitas.plans.cleaning import clean_all
from civitas.plans.warehouse import Star, star_schema
from civitas.sources.tables import Sources


def _zero_money(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)")


def _zero_count(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("bigint")


def _hire_sums(fact: DataFrame, *keys) -> DataFrame:
    return fact.groupBy(*keys).agg(F.sum("hire_revenue").alias("hire_revenue"),
                                   F.sum("units_hired").alias("units_hired"),
                                   F.sum("hire_count").alias("hire_count"))


def _sale_sums(fact: DataFrame, *keys) -> DataFrame:
    return fact.groupBy(*keys).agg(F.sum("sales_revenue").alias("sales_revenue"),
                                   F.sum("units_sold").alias("units_sold"),
                                   F.sum("sales_count").alias("sales_count"))


def _six_kpis() -> list[F.Column]:
    """hire and sales revenue (0 when absent), rounded exact means, unit sums (0 when absent)."""
    return [
        _zero_money("hire_revenue").alias("hire_revenue"),
        exact_ratio("hire_revenue", "hire_count", 2, 2, 0).alias("avg_hire_rev_per_txn"),
        _zero_count("units_hired").alias("num_equip_hired"),
        _zero_money("sales_revenue").alias("sales_revenue"),
        exact_ratio("sales_revenue", "sales_count", 2, 2, 0).alias("avg_sale_rev_per_txn"),
        _zero_count("units_sold").alias("num_equip_sold"),
    ]


def _with_share(df: DataFrame, value: str, name: str, places: int = 1) -> DataFrame:
    """Add ``name`` = 100 x value / (sum of value over all rows), exact, rounded (SQL ``value``).

    The rows are those of a finished report, a few at most, so one window takes their total without another scan.
    """
    total = F.sum(F.expr(value)).over(Window.partitionBy())
    return (df.withColumn("_share_total", total)
            .withColumn(name, exact_ratio(value, "_share_total", places, 2, 2, factor=100))
            .drop("_share_total"))


# ---------------------------------------------------------------- one-number questions

def sales_revenue_in_month(star: Star, month: int = 202001) -> DataFrame:
    months = star.dim_month.select("month_id").where(F.col("month_id") == month)
    return (star.fact_purchases_agg.where(F.col("month_id") == month).join(months, "month_id", "left_semi")
            .agg(F.sum("sales_revenue").cast("decimal(38,2)").alias("total_sales")))


def units_sold_in_season(star: Star, year: int = 2018, season: str = "Winter") -> DataFrame:
    months = star.dim_month.where((F.col("year") == year) & (F.col("season") == season))
    return (star.fact_purchases_agg.join(months.select("month_id"), "month_id")
            .agg(F.sum("units_sold").cast("bigint").alias("units_sold")))


def _types_matching(star: Star, word: str) -> DataFrame:
    return (star.dim_customer_type
            .where(F.upper(F.col("description")).contains(word.upper()))
            .select("customer_type_id"))


def units_hired_by_customer_type(star: Star, word: str = "BUSINESS") -> DataFrame:
    """Units hired by customer types whose description contains ``word`` (case-blind)."""
    return (star.fact_hires_agg.join(_types_matching(star, word), "customer_type_id")
            .agg(F.sum("units_hired").cast("bigint").alias("units_hired")))


def hire_revenue_of_branch(star: Star, branch: str = "EASTFIELD") -> DataFrame:
    return (star.fact_hires_agg.where(F.col("company_branch") == branch)
            .agg(F.sum("hire_revenue").cast("decimal(38,2)").alias("hire_revenue")))


def units_hired_slice(star: Star, season: str = "Summer", category: str = "TRAILERS",
                      word: str = "INDIVIDUAL") -> DataFrame:
    joined = (star.fact_hires_agg
              .join(star.dim_month.select("month_id", "season"), "month_id")
              .join(star.dim_category, "category_id")
              .join(star.dim_customer_type, "customer_type_id"))
    return (joined.where((F.col("season") == season)
                         & (F.upper(F.col("category_description")) == category.upper())
                         & F.upper(F.col("description")).contains(word.upper()))
            .agg(F.sum("units_hired").cast("bigint").alias("units_hired")))


def avg_sale_by_year_category(star: Star, year: int = 2019, category: str = "LIGHTING") -> DataFrame:
    joined = (star.fact_purchases_agg.join(star.dim_month.select("month_id", "year"), "month_id")
              .join(star.dim_category, "category_id"))
    sums = (joined.where((F.col("year") == year)
                         & (F.upper(F.col("category_description")) == category.upper()))
            .agg(F.sum("sales_revenue").alias("r"), F.sum("sales_count").alias("n")))
    return sums.select(exact_quotient(F.col("r"), F.col("n")).alias("avg_sale"))


def avg_hire_by_category_type(star: Star, category: str = "VEHICLES", word: str = "INDIVIDUAL") -> DataFrame:
    joined = (star.fact_hires_agg.join(star.dim_category, "category_id")
              .join(star.dim_customer_type, "customer_type_id"))
    sums = (joined.where((F.upper(F.col("category_description")) == category.upper())
                         & F.upper(F.col("description")).contains(word.upper()))
            .agg(F.sum("hire_revenue").alias("r"), F.sum("hire_count").alias("n")))
    return sums.select(exact_quotient(F.col("r"), F.col("n")).alias("avg_hire"))


def sales_revenue_season_band(star: Star, season: str = "Summer", band: str = "HIGH") -> DataFrame:
    return (star.fact_purchases_agg.join(star.dim_month.select("month_id", "season"), "month_id")
            .where((F.col("season") == season) & (F.col("price_scale") == band))
            .agg(F.sum("sales_revenue").cast("decimal(38,2)").alias("revenue")))


# ---------------------------------------------------------------- drill-through

def drill_category_purchases(purchases: DataFrame, equipment: DataFrame, category_id: int = 8) -> DataFrame:
    ids = equipment.where(F.col("category_id") == category_id).select("equipment_id")
    return purchases.join(ids, "equipment_id", "left_semi").select(*purchases.columns)


def drill_category_hires(hires: DataFrame, equipment: DataFrame, category_id: int = 14) -> DataFrame:
    ids = equipment.where(F.col("category_id") == category_id).select("equipment_id")
    return hires.join(ids, "equipment_id", "left_semi").select(*hires.columns)


def drill_high_summer_purchases(purchases: DataFrame, above: int = 10000) -> DataFrame:
    return (purchases.where((F.col("total_price") > above)
                            & F.month("purchase_date").isin(12, 1, 2))
            .select("purchase_id", "purchase_date", "total_price"))


# ---------------------------------------------------------------- KPI reports

def core_kpis(star: Star) -> DataFrame:
    h = star.fact_hires_agg.agg(F.sum("hire_revenue").alias("hr"), F.sum("units_hired").alias("hu"),
                                F.sum("hire_count").alias("hn"))
    s = star.fact_purchases_agg.agg(F.sum("sales_revenue").alias("sr"), F.sum("units_sold").alias("su"),
                                    F.sum("sales_count").alias("sn"))
    return h.crossJoin(s).select(
        F.col("hr").cast("decimal(38,2)").alias("total_hire_revenue"),
        F.col("sr").cast("decimal(38,2)").alias("total_sales_revenue"),
        F.col("hu").cast("bigint").alias("num_equip_hired"),
        F.col("su").cast("bigint").alias("num_equip_sold"),
        exact_quotient(F.col("hr"), F.col("hn")).alias("avg_hire_rev_per_txn"),
        exact_quotient(F.col("sr"), F.col("sn")).alias("avg_sale_rev_per_txn"))


def monthly_trend(star: Star, lo: int = 201804, hi: int = 202012) -> DataFrame:
    months = star.dim_month.where(F.col("month_id").between(lo, hi))
    hire = _hire_sums(star.fact_hires_agg.where(F.col("month_id").between(lo, hi)), "month_id")
    sale = _sale_sums(star.fact_purchases_agg.where(F.col("month_id").between(lo, hi)), "month_id")
    return (months.join(hire, "month_id", "left").join(sale, "month_id", "left")
            .select("month_id", "year", "season", *_six_kpis())
            .orderBy("month_id"))


def seasonal_trend(star: Star) -> DataFrame:
    seasons = star.dim_month.select("month_id", "season")
    hire = _hire_sums(star.fact_hires_agg.join(seasons, "month_id"), "season")
    sale = _sale_sums(star.fact_purchases_agg.join(seasons, "month_id"), "season")
    out = hire.join(sale, "season", "full").select("season", *_six_kpis())
    out = _with_share(out, "hire_revenue + sales_revenue", "total_rev_share_pct")
    return out.orderBy("season")


def branch_performance(star: Star) -> DataFrame:
    hire = _hire_sums(star.fact_hires_agg, "company_branch").withColumnRenamed("company_branch", "hb")
    sale = _sale_sums(star.fact_purchases_agg, "company_branch").withColumnRenamed("company_branch", "sb")
    joined = hire.join(sale, F.col("hb") == F.col("sb"), "full")
    return (joined.select(
        F.coalesce("hb", "sb").alias("company_branch"),
        _zero_money("hire_revenue").alias("hire_revenue"),
        _zero_money("sales_revenue").alias("sales_revenue"),
        (_zero_money("hire_revenue") + _zero_money("sales_revenue")).cast("decimal(38,2)").alias("total_revenue"),
        exact_ratio("hire_revenue", "hire_count", 2, 2, 0).alias("avg_hire_rev_per_txn"),
        exact_ratio("sales_revenue", "sales_count", 2, 2, 0).alias("avg_sale_rev_per_txn"))
        .orderBy(F.col("total_revenue").desc(), F.col("company_branch").asc_nulls_last()))


def category_performance(star: Star) -> DataFrame:
    hire = _hire_sums(star.fact_hires_agg, "category_id")
    sale = _sale_sums(star.fact_purchases_agg, "category_id")
    out = (star.dim_category.join(hire, "category_id", "left").join(sale, "category_id", "left")
           .select("category_id", "category_description", *_six_kpis()))
    out = _with_share(out, "hire_revenue + sales_revenue", "total_rev_share_pct")
    return out.orderBy(F.col("total_rev_share_pct").desc_nulls_last(), "category_id")


def customer_type_performance(star: Star) -> DataFrame:
    hire = _hire_sums(star.fact_hires_agg, "customer_type_id")
    sale = _sale_sums(star.fact_purchases_agg, "customer_type_id")
    return (star.dim_customer_type.join(hire, "customer_type_id", "left")
            .join(sale, "customer_type_id", "left")
            .select("customer_type_id", F.col("description").alias("customer_type"), *_six_kpis())
            .orderBy("customer_type", "customer_type_id"))


def price_scale_mix(star: Star) -> DataFrame:
    sums = (star.fact_purchases_agg.groupBy("price_scale")
            .agg(F.sum("sales_revenue").cast("decimal(38,2)").alias("sales_revenue"),
                 F.sum("sales_count").cast("bigint").alias("sales_txn")))
    out = sums.withColumn("avg_sale_rev_per_txn",
                          exact_ratio("sales_revenue", "sales_txn", 2, 2, 0))
    out = _with_share(out, "sales_revenue", "rev_share_pct")
    return (out.select("price_scale", "sales_revenue", "sales_txn", "avg_sale_rev_per_txn", "rev_share_pct")
            .orderBy(price_scale_order(F.col("price_scale")), "price_scale"))


def yearly_growth(star: Star) -> DataFrame:
    years = star.dim_month.select("month_id", "year")
    hire = (star.fact_hires_agg.join(years, "month_id").groupBy("year")
            .agg(F.sum("hire_revenue").alias("hire_revenue")))
    sale = (star.fact_purchases_agg.join(years, "month_id").groupBy("year")
            .agg(F.sum("sales_revenue").alias("sales_revenue")))
    out = hire.join(sale, "year", "full").select(
        "year", _zero_money("hire_revenue").alias("hire_rev"), _zero_money("sales_revenue").alias("sales_rev"))
    out = out.withColumn("total_rev", (F.col("hire_rev") + F.col("sales_rev")).cast("decimal(38,2)"))
    # One row per year: the ordered window holds only as many rows as there are years.
    prev = F.lag("total_rev").over(Window.orderBy("year"))
    out = out.withColumn("_prev", prev)
    return (out.select(
        "year", "hire_rev", "sales_rev", "total_rev",
        (F.col("total_rev") - F.col("_prev")).cast("decimal(38,2)").alias("yoy_change"),
        exact_ratio("total_rev - _prev", "_prev", 1, 2, 2, factor=100)
        .alias("yoy_growth_pct"))
        .orderBy("year"))


def price_band_trend(star: Star) -> DataFrame:
    """Per month of the month dimension and price band: revenue, count, mean sale and the band's
    share of that month's sales revenue (percent, 1 place)."""
    months = star.dim_month.select("month_id", "year", "season")
    bands = (star.fact_purchases_agg.groupBy("month_id", "price_scale")
             .agg(F.sum("sales_revenue").cast("decimal(38,2)").alias("sales_revenue"),
                  F.sum("sales_count").cast("bigint").alias("sales_txn")))
    monthly = bands.groupBy("month_id").agg(F.sum("sales_revenue").alias("_month_total"))
    return (bands.join(months, "month_id").join(monthly, "month_id")
            .select("month_id", "year", "season", "price_scale", "sales_revenue", "sales_txn",
                    exact_ratio("sales_revenue", "sales_txn", 2, 2, 0).alias("avg_sale_rev_per_txn"),
                    exact_ratio("sales_revenue", "_month_total", 1, 2, 2, factor=100)
                    .alias("month_share_pct"))
            .orderBy("month_id", price_scale_order(F.col("price_scale"))))


def year_summary(star: Star, year: int = 2020) -> DataFrame:
    in_year = F.floor(F.col("month_id") / 100) == year
    sales = star.fact_purchases_agg.where(in_year).agg(
        F.count_if(F.col("price_scale") == "HIGH").cast("bigint").alias("high_sales_cells"),
        F.count(F.lit(1)).cast("bigint").alias("sales_cells"),
        F.sum("units_sold").cast("bigint").alias("units_sold"))
    hires = star.fact_hires_agg.where(in_year).agg(F.sum("units_hired").cast("bigint").alias("units_hired"))
    return sales.crossJoin(hires)


# ---------------------------------------------------------------- jobs (spark, source_dir)

def _star_job(report, **params):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return report(star_schema(spark, source_dir), **params)
    job.__name__ = report.__name__ + "_job"
    job.__doc__ = report.__doc__
    return job


sales_revenue_in_month_job = _star_job(sales_revenue_in_month)
units_sold_in_season_job = _star_job(units_sold_in_season)
units_hired_by_customer_type_job = _star_job(units_hired_by_customer_type)
hire_revenue_of_branch_job = _star_job(hire_revenue_of_branch)
units_hired_slice_job = _star_job(units_hired_slice)
avg_sale_by_year_category_job = _star_job(avg_sale_by_year_category)
avg_hire_by_category_type_job = _star_job(avg_hire_by_category_type)
sales_revenue_season_band_job = _star_job(sales_revenue_season_band)
core_kpis_job = _star_job(core_kpis)
monthly_trend_job = _star_job(monthly_trend)
seasonal_trend_job = _star_job(seasonal_trend)
branch_performance_job = _star_job(branch_performance)
category_performance_job = _star_job(category_performance)
customer_type_performance_job = _star_job(customer_type_performance)
price_scale_mix_job = _star_job(price_scale_mix)
yearly_growth_job = _star_job(yearly_growth)
year_summary_job = _star_job(year_summary)
price_band_trend_job = _star_job(price_band_trend)


def drill_category_purchases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_all(Sources(spark, source_dir))
    return drill_category_purchases(clean.purchases, clean.equipment)


def drill_category_hires_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_all(Sources(spark, source_dir))
    return drill_category_hires(clean.hires, clean.equipment)


def drill_high_summer_purchases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return drill_high_summer_purchases(clean_all(Sources(spark, source_dir)).purchases)
