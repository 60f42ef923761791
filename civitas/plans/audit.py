"""Read-only audits of the raw tables: row counts, column profiles, NULL keys, repeated keys,
value domains, orphans and constraint violations. None of them changes a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.keys import (count_duplicate_key_rows, count_fk_violations, count_null_rows,
                                    duplicate_keys, orphan_rows)
from civitas.operators.profile import column_profile, null_counts, value_domains
from civitas.plans.cleaning import clean_customer_accounts, clean_customer_types
from civitas.sources.sinks import row_counts, write_work_tables
from civitas.sources.tables import ALL_TABLES, SALES_TABLES, Sources

# The key and address columns the cleaning audit inspects for NULLs.
NULL_AUDIT_COLUMNS = [
    ("categories", "category_id"), ("customer_types", "customer_type_id"),
    ("customer_accounts", "customer_id"), ("customer_accounts", "customer_type_id"),
    ("customer_accounts", "postcode"), ("equipment", "equipment_id"), ("equipment", "category_id"),
    ("staff", "staff_id"), ("purchases", "purchase_id"), ("purchases", "total_price"),
    ("hires", "hire_id"), ("hires", "end_date"), ("hires", "total_hire_price"),
]

# Tables whose first column is meant to be a key, for the repeated-key report.
DUPLICATE_AUDIT_KEYS = [
    ("categories", "category_id"), ("customer_accounts", "customer_id"),
    ("equipment", "equipment_id"), ("staff", "staff_id"), ("purchases", "purchase_id"),
    ("hires", "hire_id"),
]

# (child table, foreign key, parent table, parent key) of the raw sales-side schema.
FOREIGN_KEYS = [
    ("customer_accounts", "customer_type_id", "customer_types", "customer_type_id"),
    ("equipment", "category_id", "categories", "category_id"),
    ("purchases", "customer_id", "customer_accounts", "customer_id"),
    ("hires", "customer_id", "customer_accounts", "customer_id"),
    ("purchases", "staff_id", "staff", "staff_id"),
    ("hires", "staff_id", "staff", "staff_id"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_keys(tables[t], k).select(F.lit(t).alias("table_name"), "key_value",
                                                        "row_count", "distinct_rows")
                   for t, k in DUPLICATE_AUDIT_KEYS])


def orphan_report(src: Sources) -> DataFrame:
    """Child rows naming no parent, over the six sales-side relationships."""
    customers = clean_customer_accounts(src.customer_accounts)
    types = clean_customer_types(src.customer_types)
    relations = [
        ("customer_accounts.customer_type_id", customers, "customer_type_id", "customer_id",
         types, "customer_type_id"),
        ("equipment.category_id", src.equipment, "category_id", "equipment_id",
         src.categories, "category_id"),
        ("hires.customer_id", src.hires, "customer_id", "hire_id", customers, "customer_id"),
        ("purchases.customer_id", src.purchases, "customer_id", "purchase_id", customers, "customer_id"),
        ("hires.staff_id", src.hires, "staff_id", "hire_id", src.staff, "staff_id"),
        ("purchases.staff_id", src.purchases, "staff_id", "purchase_id", src.staff, "staff_id"),
    ]
    return _union([
        orphan_rows(child, fk, parent, pk).select(
            F.lit(name).alias("relationship"), F.col(child_key).cast("bigint").alias("child_key"),
            F.col(fk).cast("bigint").alias("fk_value"))
        for name, child, fk, child_key, parent, pk in relations])


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """20 counts: pk and notnull for each table's first column, and six foreign keys."""
    checks = []
    for name in SALES_TABLES:
        df = tables[name]
        key = df.columns[0]
        checks.append(count_duplicate_key_rows(df, key).select(F.lit(f"pk:{name}").alias("constraint"),
                                                               "violations"))
        checks.append(count_null_rows(df, key).select(F.lit(f"notnull:{name}").alias("constraint"),
                                                      "violations"))
    for child, fk, parent, pk in FOREIGN_KEYS:
        checks.append(count_fk_violations(tables[child], fk, tables[parent], pk)
                      .select(F.lit(f"fk:{child}.{fk}").alias("constraint"), "violations"))
    return _union(checks).select("constraint", F.col("violations").cast("bigint"))


def catalog_row_counts(spark: SparkSession, database: str | None = None,
                       include_temporary: bool = True) -> DataFrame:
    """Row counts of every table (and, optionally, temporary view) of a catalog database."""
    tables = {t.name: spark.table(f"`{t.database}`.`{t.name}`" if t.database and not t.isTemporary
                                  else f"`{t.name}`")
              for t in spark.catalog.listTables(database)
              if include_temporary or not t.isTemporary}
    return row_counts(spark, dict(sorted(tables.items())))


# ---------------------------------------------------------------- jobs (spark, source_dir)

def _tables(src: Sources, names) -> dict[str, DataFrame]:
    return {name: src.table(name) for name in names}


def table_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return row_counts(spark, _tables(Sources(spark, source_dir), ALL_TABLES))


def column_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_profile(spark, _tables(Sources(spark, source_dir), ALL_TABLES))


def null_key_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return null_counts(spark, _tables(Sources(spark, source_dir), SALES_TABLES), NULL_AUDIT_COLUMNS)


def duplicate_key_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_key_report(_tables(Sources(spark, source_dir), SALES_TABLES))


def value_domains_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return value_domains(spark, [("customer_accounts", "gender", src.customer_accounts),
                                 ("customer_accounts", "suburb", src.customer_accounts),
                                 ("equipment", "equipment_name", src.equipment)])


def orphan_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_report(Sources(spark, source_dir))


def constraint_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return constraint_violations(_tables(Sources(spark, source_dir), SALES_TABLES))


def write_audit_reports(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Write the reports on the raw sales-side tables: NULL keys, repeated keys, value domains, orphans."""
    return write_work_tables(spark, {
        "null_keys": null_key_report_job(spark, source_dir),
        "duplicate_keys": duplicate_key_report_job(spark, source_dir),
        "value_domains": value_domains_job(spark, source_dir),
        "orphans": orphan_report_job(spark, source_dir),
    }, Sources(spark, source_dir).area, "audit")
