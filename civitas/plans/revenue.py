"""Where revenue goes between the cleaned transactions and the facts, and how much equipment is out at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.plans.cleaning import clean_all
from civitas.sources.tables import Sources

OUTCOMES = ("no positive total", "unknown equipment", "unknown customer", "unknown staff", "counted once", "counted repeatedly")


def _matches(lookup: DataFrame, key: str, out: str) -> DataFrame:
    """Rows per non-NULL key of a lookup."""
    return lookup.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(out))


def revenue_outcomes(rows: DataFrame, total: str, equipment: DataFrame, customers: DataFrame, staff: DataFrame) -> DataFrame:
    """Rows, revenue and fact revenue by ``outcome``, the first of OUTCOMES that applies to a row.

    Each lookup key gives way to its number of matching rows as soon as that is known, so what is left of a
    customer or staff member with very many transactions is a few rows when their turn comes.
    """
    left = rows.groupBy("equipment_id", "staff_id", "customer_id", (F.coalesce(F.col(total), F.lit(0)) > 0).alias("positive")) \
        .agg(F.count("*").alias("n"), F.sum(total).cast("decimal(38,2)").alias("revenue"))
    state = ["positive"]
    for key, lookup in (("equipment_id", equipment.distinct()), ("staff_id", staff), ("customer_id", customers)):
        found = f"{key}_rows"
        state.append(found)
        keys = [c for c in left.columns if c.endswith("_id") and c != key]
        left = (left.join(_matches(lookup, key, found), key, "left").groupBy(*keys, *state)
                .agg(F.sum("n").alias("n"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")))
    times = F.col("equipment_id_rows") * F.col("customer_id_rows") * F.col("staff_id_rows")
    tests = (~F.col("positive"), *[F.col(f"{k}_id_rows").isNull() for k in ("equipment", "customer", "staff")], times == 1)
    outcome = F.lit(OUTCOMES[-1])
    for name, test in reversed(list(zip(OUTCOMES, tests, strict=False))):
        outcome = F.when(test, name).otherwise(outcome)
    fact = F.when(F.col("positive"), F.col("revenue") * times.cast("decimal(18,0)"))
    return (left.withColumn("fact", fact.cast("decimal(38,2)")).groupBy(outcome.alias("outcome"))
            .agg(F.sum("n").alias("row_count"), F.sum("revenue").alias("revenue"), F.sum("fact").alias("fact_revenue")))


def revenue_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcomes of the cleaned purchases and hires, those without rows included."""
    clean = clean_all(Sources(spark, source_dir))
    lookups = clean.equipment, clean.customer_accounts, clean.staff
    found = [revenue_outcomes(rows, total, *lookups).withColumn("source", F.lit(source))
             for source, rows, total in (("purchases", clean.purchases, "total_price"), ("hires", clean.hires, "total_hire_price"))]
    every = spark.createDataFrame([(s, o) for s in ("purchases", "hires") for o in OUTCOMES], "source string, outcome string")
    return (every.join(found[0].unionByName(found[1]), ["source", "outcome"], "left")
            .select("source", "outcome", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,2)").alias(c) for c in ("revenue", "fact_revenue")]))


def peak_units_on_hire(hires: DataFrame) -> DataFrame:
    """Per piece of equipment, the most units out on hire at one instant and when that was first reached.

    A hire is out from its start up to, but not including, its end; one that ends when it starts is out at
    that instant only. Changes are summed up per day first. The running total of the days then starts off
    that within each day, so no window holds more than the changes of a day or one row for each day.
    """
    used = hires.where("quantity > 0 AND end_date IS NOT NULL").select(
        "equipment_id", "start_date", "end_date", "quantity", (F.col("start_date") == F.col("end_date")).alias("instant"))
    q, none = F.col("quantity"), F.lit(0).cast("bigint")
    starts = used.select("equipment_id", F.col("start_date").alias("at"), F.when(~F.col("instant"), q).otherwise(none).alias("change"),
                         F.when(F.col("instant"), q).otherwise(none).alias("instant"), F.lit(1).alias("hires"))
    ends = used.where(~F.col("instant")).select("equipment_id", F.col("end_date").alias("at"), (-q).alias("change"),
                                                none.alias("instant"), F.lit(0).alias("hires"))
    changes = (starts.unionByName(ends).groupBy("equipment_id", F.to_date("at").alias("day"), "at")
               .agg(*[F.sum(c).alias(c) for c in ("change", "instant", "hires")]))
    earlier = Window.partitionBy("equipment_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (changes.groupBy("equipment_id", "day").agg(F.sum("change").alias("change"))
            .select("equipment_id", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("out_before")))
    so_far = Window.partitionBy("equipment_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    level = F.col("out_before") + F.col("within") + F.col("instant")
    return (changes.withColumn("within", F.sum("change").over(so_far))
            .join(days, ["equipment_id", "day"])
            .groupBy("equipment_id")
            .agg(F.sum("hires").alias("hire_count"), F.min(F.struct((-level).alias("less"), "at")).alias("peak"))
            .select("equipment_id", F.col("hire_count").cast("bigint"), (-F.col("peak.less")).cast("bigint").alias("peak_units"),
                    F.col("peak.at").alias("peak_from")))


def peak_units_on_hire_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return peak_units_on_hire(clean_all(Sources(spark, source_dir)).hires)
