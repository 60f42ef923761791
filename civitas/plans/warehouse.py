"""Star schema: five dimensions and two aggregate facts built from the cleaned tables.

Each lookup is reduced to (key, attribute, multiplicity). The facts replace equipment and staff by their
category and branch, sum per customer, and only then join the customers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.calendar import month_id, month_of_month_id, season_of_month, year_of_month_id
from civitas.functions.labels import PRICE_SCALES, price_scale
from civitas.operators.keys import count_fk_violations
from civitas.plans.cleaning import CleanTables, clean_all, write_clean_tables
from civitas.sources.sinks import row_counts, write_work_table, write_work_tables
from civitas.sources.tables import Sources

FACT_PURCHASE_KEYS = ["month_id", "company_branch", "category_id", "customer_type_id", "price_scale"]
FACT_HIRE_KEYS = ["month_id", "company_branch", "category_id", "customer_type_id"]


def normalised_branch(col: Column) -> Column:
    """Trimmed, upper-cased branch; blank becomes NULL."""
    return F.nullif(F.upper(F.trim(col)), F.lit(""))


def trimmed_text(col: Column) -> Column:
    return F.nullif(F.trim(col), F.lit(""))


# ---------------------------------------------------------------- dimensions

def dim_month(purchases: DataFrame, hires: DataFrame) -> DataFrame:
    months = (purchases.select(month_id(F.col("purchase_date")).alias("month_id"))
              .union(hires.select(month_id(F.col("start_date")).alias("month_id")))
              .distinct())
    return months.select(
        "month_id",
        year_of_month_id(F.col("month_id")).alias("year"),
        season_of_month(month_of_month_id(F.col("month_id"))).alias("season"))


def dim_category(categories: DataFrame) -> DataFrame:
    return categories.select(
        "category_id", trimmed_text(F.col("category_description")).alias("category_description")
    ).distinct()


def dim_branch(staff: DataFrame) -> DataFrame:
    return (staff.select(normalised_branch(F.col("company_branch")).alias("company_branch"))
            .where(F.col("company_branch").isNotNull()).distinct())


def dim_customer_type(types: DataFrame) -> DataFrame:
    return types.select("customer_type_id",
                        trimmed_text(F.col("description")).alias("description")).distinct()


def dim_price_scale(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PRICE_SCALES, "price_scale string, scale_desc string")


# ---------------------------------------------------------------- facts

def purchase_price_scale(purchases: DataFrame) -> DataFrame:
    """Positive-total purchases with their price band."""
    return (purchases.where(F.col("total_price") > 0)
            .withColumn("price_scale", price_scale(F.col("total_price"))))


@dataclass
class FactLookups:
    """The fact attributes of each lookup key with their multiplicity (matching lookup rows)."""

    equipment: DataFrame  # equipment_id, category_id, _m_equipment (over distinct equipment rows)
    customers: DataFrame  # customer_id, customer_type_id, _m_customer (cleaned customers)
    staff: DataFrame      # staff_id, company_branch (normalised), _m_staff

    def tables(self) -> dict[str, DataFrame]:
        return {"equipment": self.equipment, "customers": self.customers, "staff": self.staff}


def fact_lookups(equipment: DataFrame, customers: DataFrame, staff: DataFrame) -> FactLookups:
    return FactLookups(
        equipment=(equipment.distinct().groupBy("equipment_id", "category_id")
                   .agg(F.count(F.lit(1)).alias("_m_equipment"))),
        customers=(customers.groupBy("customer_id", "customer_type_id")
                   .agg(F.count(F.lit(1)).alias("_m_customer"))),
        staff=(staff.select("staff_id", normalised_branch(F.col("company_branch")).alias("company_branch"))
               .groupBy("staff_id", "company_branch").agg(F.count(F.lit(1)).alias("_m_staff"))))


def _fact(rows: DataFrame, lookups: FactLookups, keys: list[str], measures: dict[str, str]) -> DataFrame:
    """Sum the measures of transactions by ``keys``.

    Equipment and staff give way to their category and branch first. What is then left of a customer, even one
    with a large share of all transactions, is at most a row per month, category, branch and band, so the
    join with the customers stays even. A transaction counts once for every combination of lookup rows.
    """
    times = F.col("_m_equipment") * F.col("_m_staff")
    per_customer = (rows.join(lookups.equipment, "equipment_id").join(lookups.staff, "staff_id")
                    .groupBy(*[k for k in keys if k != "customer_type_id"], "customer_id")
                    .agg(*[F.sum(F.col(src) * times).alias(out) for out, src in measures.items()]))
    return (per_customer.join(lookups.customers, "customer_id").groupBy(*keys)
            .agg(*[F.sum(F.col(out) * F.col("_m_customer")).alias(out) for out in measures]))


def fact_purchases_agg(banded: DataFrame, equipment: DataFrame | None = None,
                       customers: DataFrame | None = None, staff: DataFrame | None = None,
                       lookups: FactLookups | None = None) -> DataFrame:
    """Revenue, units and count by month, branch, category, customer type and price band.

    Pass the three lookup tables, or ``lookups`` already reduced by ``fact_lookups``.
    """
    lookups = lookups or fact_lookups(equipment, customers, staff)
    rows = banded.select(month_id(F.col("purchase_date")).alias("month_id"), "equipment_id", "customer_id", "staff_id",
                         "price_scale", F.col("total_price").alias("_rev"), F.col("quantity").alias("_units"),
                         F.lit(1).alias("_n"))
    fact = _fact(rows, lookups, FACT_PURCHASE_KEYS,
                 {"sales_revenue": "_rev", "units_sold": "_units", "sales_count": "_n"})
    return fact.select(*FACT_PURCHASE_KEYS,
                       F.col("sales_revenue").cast("decimal(38,2)").alias("sales_revenue"),
                       F.col("units_sold").cast("bigint").alias("units_sold"),
                       F.col("sales_count").cast("bigint").alias("sales_count"))


def positive_hires(hires: DataFrame) -> DataFrame:
    return hires.where(F.col("total_hire_price") > 0)


def fact_hires_agg(hires: DataFrame, equipment: DataFrame, customers: DataFrame,
                   staff: DataFrame) -> DataFrame:
    """Revenue, units and count of positive-total hires by start month, branch, category, type."""
    rows = positive_hires(hires).select(month_id(F.col("start_date")).alias("month_id"), "equipment_id", "customer_id",
                                        "staff_id", F.col("total_hire_price").alias("_rev"),
                                        F.col("quantity").alias("_units"), F.lit(1).alias("_n"))
    fact = _fact(rows, fact_lookups(equipment, customers, staff), FACT_HIRE_KEYS,
                 {"hire_revenue": "_rev", "units_hired": "_units", "hire_count": "_n"})
    return fact.select(*FACT_HIRE_KEYS,
                       F.col("hire_revenue").cast("decimal(38,2)").alias("hire_revenue"),
                       F.col("units_hired").cast("bigint").alias("units_hired"),
                       F.col("hire_count").cast("bigint").alias("hire_count"))


# ---------------------------------------------------------------- the star

class Star:
    """The five dimensions and two facts, each built on first use from the cleaned tables."""

    TABLES = ("dim_month", "dim_category", "dim_branch", "dim_customer_type", "dim_price_scale",
              "fact_purchases_agg", "fact_hires_agg")

    def __init__(self, spark: SparkSession, clean: CleanTables | None = None, **tables: DataFrame):
        self.spark = spark
        self.clean = clean
        for name, df in tables.items():
            setattr(self, name, df)

    @cached_property
    def dim_month(self) -> DataFrame:
        return dim_month(self.clean.purchases, self.clean.hires)

    @cached_property
    def dim_category(self) -> DataFrame:
        return dim_category(self.clean.categories)

    @cached_property
    def dim_branch(self) -> DataFrame:
        return dim_branch(self.clean.staff)

    @cached_property
    def dim_customer_type(self) -> DataFrame:
        return dim_customer_type(self.clean.customer_types)

    @cached_property
    def dim_price_scale(self) -> DataFrame:
        return dim_price_scale(self.spark)

    @cached_property
    def fact_purchases_agg(self) -> DataFrame:
        c = self.clean
        return fact_purchases_agg(purchase_price_scale(c.purchases), c.equipment, c.customer_accounts,
                                  c.staff)

    @cached_property
    def fact_hires_agg(self) -> DataFrame:
        c = self.clean
        return fact_hires_agg(c.hires, c.equipment, c.customer_accounts, c.staff)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.TABLES}


def star_from_clean(spark: SparkSession, clean: CleanTables) -> Star:
    return Star(spark, clean)


def star_schema(spark: SparkSession, source_dir: str) -> Star:
    """The star as lazy frames over the raw tables (used by the reports; nothing is written)."""
    return star_from_clean(spark, clean_all(Sources(spark, source_dir)))


def star_foreign_key_check(star: Star) -> DataFrame:
    """14 rows: NULL-or-repeated dimension keys, and fact keys NULL or absent from the dimension."""
    def pk(name: str, key: str) -> DataFrame:
        dim = getattr(star, name)
        repeated = (dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                    .where(F.col("_n") >= 2).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("v")))
        nulls = dim.agg(F.count_if(F.col(key).isNull()).alias("w"))
        return (repeated.crossJoin(nulls)
                .select(F.lit(f"pk:{name}").alias("check_name"),
                        (F.col("v") + F.col("w")).cast("bigint").alias("violations")))

    def fk(fact: str, column: str, dim: str) -> DataFrame:
        f = getattr(star, fact)
        absent = count_fk_violations(f, column, getattr(star, dim), column)
        nulls = f.agg(F.count_if(F.col(column).isNull()).alias("w"))
        return (absent.crossJoin(nulls)
                .select(F.lit(f"fk:{fact}.{column}").alias("check_name"),
                        (F.col("violations") + F.col("w")).cast("bigint").alias("violations")))

    checks = [pk("dim_month", "month_id"), pk("dim_category", "category_id"),
              pk("dim_branch", "company_branch"), pk("dim_customer_type", "customer_type_id"),
              pk("dim_price_scale", "price_scale")]
    dims = {"month_id": "dim_month", "company_branch": "dim_branch", "category_id": "dim_category",
            "customer_type_id": "dim_customer_type", "price_scale": "dim_price_scale"}
    checks += [fk("fact_purchases_agg", c, dims[c]) for c in FACT_PURCHASE_KEYS]
    checks += [fk("fact_hires_agg", c, dims[c]) for c in FACT_HIRE_KEYS]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def write_star(spark: SparkSession, source_dir: str) -> Star:
    """Clean, then write the five dimensions and the two facts (facts partitioned by month_id)."""
    src = Sources(spark, source_dir)
    clean_written = write_clean_tables(spark, src)
    clean = clean_all(src)
    for name, df in clean_written.items():
        setattr(clean, name, df)
    star = star_from_clean(spark, clean)
    lazy = star.tables()
    written = write_work_tables(spark, lazy, src.area, "star",
                                partition_by={"fact_purchases_agg": ["month_id"],
                                              "fact_hires_agg": ["month_id"]})
    return Star(spark, **{name: written[name].select(*lazy[name].columns) for name in Star.TABLES})


# ---------------------------------------------------------------- jobs (spark, source_dir)

def _clean(spark: SparkSession, source_dir: str) -> CleanTables:
    return clean_all(Sources(spark, source_dir))


def dim_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _clean(spark, source_dir)
    return dim_month(c.purchases, c.hires)


def dim_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_category(_clean(spark, source_dir).categories)


def dim_branch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_branch(Sources(spark, source_dir).staff)


def dim_customer_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_customer_type(_clean(spark, source_dir).customer_types)


def purchase_price_scale_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchase_price_scale(_clean(spark, source_dir).purchases)


def fact_purchases_agg_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).fact_purchases_agg


def fact_hires_agg_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).fact_hires_agg


def build_star_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = write_star(spark, source_dir)
    write_work_table(spark, star_foreign_key_check(star), Sources(spark, source_dir).area, "star",
                     "_key_check")
    return row_counts(spark, star.tables())


def star_foreign_key_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_foreign_key_check(star_schema(spark, source_dir))
