"""Bringing the stored facts up to date from what has changed, without building them anew."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.plans.cleaning import clean_customer_accounts, clean_hires, clean_purchases
from civitas.plans.warehouse import FACT_HIRE_KEYS, FACT_PURCHASE_KEYS, fact_hires_agg, fact_purchases_agg, purchase_price_scale
from civitas.session import scratch_path, table_path
from civitas.sources.sinks import remove_scratch, write_table, write_work_table

MEASURES = ("revenue", "units", "txn_count")
KEYS = {"purchases": FACT_PURCHASE_KEYS, "hires": FACT_HIRE_KEYS}
IDS = {"purchases": "purchase_id", "hires": "hire_id"}


@dataclass
class SalesTables:
    """The raw tables behind the facts, at one point in time."""

    purchases: DataFrame
    hires: DataFrame
    equipment: DataFrame
    customer_accounts: DataFrame
    staff: DataFrame

    @cached_property
    def customers(self) -> DataFrame:
        return clean_customer_accounts(self.customer_accounts)

    def fact(self, kind: str, rows: DataFrame) -> DataFrame:
        """The fact that some raw rows of a kind make with these lookups, its measures named MEASURES."""
        lookups = self.equipment, self.customers, self.staff
        fact = (fact_purchases_agg(purchase_price_scale(clean_purchases(rows)[0]), *lookups) if kind == "purchases" else
                fact_hires_agg(clean_hires(rows, self.customers, self.staff)[0], *lookups))
        return fact.toDF(*KEYS[kind], *MEASURES)


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The ``key`` of every row that isn't equally often in both tables."""
    sides = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    return sides.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0").select(key).distinct()


def fact_changes(kind: str, before: SalesTables, after: SalesTables) -> DataFrame:
    """What to add to each fact cell to get from one state to the other; cells without a change are left out.

    A transaction counts differently only if it has changed itself or if one of its lookup keys has. Just these are
    aggregated, with the lookups of both states; what they gave before is taken off what they give after.
    """
    keys = {IDS[kind]: changed_keys(getattr(before, kind), getattr(after, kind), IDS[kind]),
            "customer_id": changed_keys(before.customers, after.customers, "customer_id"),
            "staff_id": changed_keys(before.staff, after.staff, "staff_id"),
            "equipment_id": changed_keys(before.equipment.distinct(), after.equipment.distinct(), "equipment_id")}
    keys = {key: write_table(found, scratch_path(found.sparkSession, f"changed-{key}")) for key, found in keys.items()}

    def share(state: SalesTables, sign: int) -> DataFrame:
        rows = getattr(state, kind)
        marked = reduce(lambda r, k: r.join(keys[k].withColumn(f"_changed_{k}", F.lit(True)), k, "left"), keys, rows)
        affected = marked.where(F.coalesce(*[F.col(f"_changed_{k}") for k in keys], F.lit(False))).select(*rows.columns)
        return state.fact(kind, affected).withColumns({m: F.col(m) * sign for m in MEASURES})

    sums = share(before, -1).unionByName(share(after, 1)).groupBy(*KEYS[kind]).agg(*[F.sum(m).alias(m) for m in MEASURES])
    return sums.where(" OR ".join(f"{m} <> 0" for m in MEASURES))


def read_fact(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored fact. A month that has lost all its cells keeps some with a count of 0, which are left out."""
    return spark.read.schema(schema).parquet(path).where("txn_count > 0")


def refresh_fact(changes: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Add ``changes`` to the fact stored at ``path``, and return the changed cells with their old and new measures.

    Only months with a changed cell are rewritten. They are computed in full before the first is replaced.
    """
    spark = changes.sparkSession
    schema = ", ".join(f"{k} {t}" for k, t in changes.dtypes if k in keys) + ", revenue decimal(38,2), units bigint, txn_count bigint"
    changes = write_table(changes, scratch := scratch_path(spark, "fact-changes"))
    stored = read_fact(spark, path, schema).join(changes.select("month_id").distinct(), "month_id", "left_semi")
    none = {f"old_{m}": F.lit(0) for m in MEASURES}
    cells = (stored.withColumns({f"old_{m}": F.col(m) for m in MEASURES}).unionByName(changes.withColumns(none))
             .groupBy(*keys).agg(*[F.sum(m).cast(t).alias(m) for p in ("", "old_") for m, t in
                                   ((f"{p}revenue", "decimal(38,2)"), (f"{p}units", "bigint"), (f"{p}txn_count", "bigint"))]))
    cells = write_table(cells, scratch_path(spark, "fact-months"))
    alive = cells.where("txn_count > 0").select("month_id").distinct()
    months = cells.where("txn_count > 0").unionByName(cells.join(alive, "month_id", "left_anti"))
    (months.select(*keys, *MEASURES).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month_id").parquet(path))
    remove_scratch(spark, scratch)
    exists = lambda m, count: F.when(F.col(count) > 0, F.col(m)).alias(m)
    return (cells.where(" OR ".join(f"{m} <> old_{m}" for m in MEASURES))
            .select(*keys, *[exists(m, "txn_count") for m in MEASURES], *[exists(f"old_{m}", "old_txn_count") for m in MEASURES]))


def refresh_facts(spark: SparkSession, before: SalesTables, after: SalesTables, area: str) -> DataFrame:
    """Store both facts as of ``before``, bring them to ``after`` and list every cell that has changed.

    Hires are dropped if their customer or staff id isn't in the respective table. As in SQL, a NULL id in such a table
    keeps them all, and an empty table drops them all: when a table gets into or out of such a state, build the facts
    anew.
    """
    found = []
    for kind, keys in KEYS.items():
        path = table_path(spark, area, "refreshed", f"fact_{kind}")
        write_table(before.fact(kind, getattr(before, kind)), path, ["month_id"])
        changed = refresh_fact(fact_changes(kind, before, after), path, keys).withColumn("fact", F.lit(kind))
        found.append(changed if kind == "purchases" else changed.withColumn("price_scale", F.lit(None).cast("string")))
    every = found[0].unionByName(found[1])
    return write_work_table(spark, every.select("fact", *FACT_PURCHASE_KEYS, *MEASURES, *[f"old_{m}" for m in MEASURES]),
                            area, "refreshed", "changed_cells")
