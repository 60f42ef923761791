"""Audit and repair of the sales-and-hire operational tables.

The repairs keep SQL's UPDATE/DELETE rule (a NULL predicate touches nothing) and its NOT IN rule
for orphans (a parent holding a NULL removes nothing; an empty parent removes everything). Each
table's repairs are one ordered rule chain (``civitas.operators.rules``), so a cleaned table and the
audit of every rule are one projection over the raw rows plus the key joins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.keys import orphan_rows, with_not_in_flag
from civitas.operators.rewrite import delete_where, update_where
from civitas.operators.rules import Rule, apply_rules, audit_rows, kept_rows, run_rules
from civitas.session import scratch_path
from civitas.sources.sinks import (remove_scratch, row_counts, scratch_table, snapshot, write_table, write_work_table,
                                   write_work_tables)
from civitas.sources.tables import SALES_TABLES, SCHEMAS, Sources

HIRE_COLUMNS = [f.name for f in SCHEMAS["hires"].fields]
PURCHASE_COLUMNS = [f.name for f in SCHEMAS["purchases"].fields]

MICROS_PER_DAY = 86_400_000_000
PLACEHOLDER_TEXT = "null"
PLACEHOLDER_REPLACEMENT = "Unknown"
DUPLICATE_CUSTOMER_TYPE = "business"


# ---------------------------------------------------------------- small tables

def clean_customer_types(types: DataFrame, duplicate: str = DUPLICATE_CUSTOMER_TYPE) -> DataFrame:
    """Drop the lower-case duplicate type (exact, case-sensitive match; NULL descriptions stay)."""
    return delete_where(types, F.col("description") == duplicate)


def repair_category_placeholder(categories: DataFrame, equipment: DataFrame,
                                placeholder: str = PLACEHOLDER_TEXT,
                                replacement: str = PLACEHOLDER_REPLACEMENT) -> tuple[DataFrame, DataFrame]:
    """Relabel the literal placeholder description; report equipment rows in those categories."""
    hit = F.col("category_description") == placeholder
    repaired = update_where(categories, hit, {"category_description": F.lit(replacement)})
    ids = categories.where(hit).select("category_id").distinct()
    report = (equipment.join(ids, "category_id", "left_semi")
              .agg(F.count(F.lit(1)).alias("equipment_rows")))
    return repaired, report


def clean_customer_accounts(customers: DataFrame) -> DataFrame:
    """Distinct whole rows, minus rows without a customer id (filtering first is equivalent)."""
    return customers.where(F.col("customer_id").isNotNull()).distinct()


# ---------------------------------------------------------------- hires

HIRE_MICROS = "timestampdiff(MICROSECOND, {start_date}, {end_date})"

# days x unit x quantity, exactly, in units of (cent x microsecond-of-a-day)
HIRE_PRODUCT = (f"(CAST({HIRE_MICROS} AS DECIMAL(38,0)) * CAST({{unit_hire_price}} * 100 AS DECIMAL(38,0))"
                f" * CAST({{quantity}} AS DECIMAL(38,0)))")

HIRE_TOTAL_MISMATCH = ("{end_date} IS NOT NULL AND {total_hire_price} IS NOT NULL AND "
                       f"CAST({{total_hire_price}} * 100 AS DECIMAL(38,0)) * CAST({MICROS_PER_DAY} AS DECIMAL(38,0))"
                       f" != {HIRE_PRODUCT}")

# the exact product rounded half away from zero to whole cents, as money
HIRE_TOTAL_REPAIRED = (f"CAST(CAST(CASE WHEN {HIRE_PRODUCT} < 0 THEN -1 ELSE 1 END * ((abs({HIRE_PRODUCT}) * 2 + "
                       f"{MICROS_PER_DAY}) div {2 * MICROS_PER_DAY}) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))")

SAME_DAY_PRICE = "CAST(floor({unit_hire_price} * {quantity} * 0.5) AS DECIMAL(18,2))"

RULE_REPAIR_HIRE_TOTAL = Rule("repair_hire_total", HIRE_TOTAL_MISMATCH,
                              assign={"total_hire_price": HIRE_TOTAL_REPAIRED})
RULE_DROP_REVERSED = Rule("drop_reversed_period", "{end_date} < {start_date}", delete=True)
RULE_SAME_DAY = Rule("price_same_day", "{end_date} = {start_date}",
                     assign={"total_hire_price": SAME_DAY_PRICE})


def _orphan_rules(df: DataFrame, customers: DataFrame, staff: DataFrame,
                  ) -> tuple[DataFrame, list[Rule]]:
    flagged = with_not_in_flag(df, "customer_id", customers, "customer_id", "_orphan_customer")
    flagged = with_not_in_flag(flagged, "staff_id", staff, "staff_id", "_orphan_staff")
    rules = [Rule("orphan_customer", "{_orphan_customer}", delete=True),
             Rule("orphan_staff", "{_orphan_staff}", delete=True)]
    return flagged, rules


def drop_hire_orphans(hires: DataFrame, customers: DataFrame, staff: DataFrame,
                      ) -> tuple[DataFrame, DataFrame]:
    flagged, rules = _orphan_rules(hires, customers, staff)
    annotated = apply_rules(flagged, rules, HIRE_COLUMNS)
    return kept_rows(annotated, HIRE_COLUMNS), audit_rows(annotated)


def repair_hire_totals(hires: DataFrame) -> tuple[DataFrame, DataFrame]:
    return run_rules(hires.select(*HIRE_COLUMNS), [RULE_REPAIR_HIRE_TOTAL])


def drop_reversed_hires(hires: DataFrame) -> tuple[DataFrame, DataFrame]:
    return run_rules(hires.select(*HIRE_COLUMNS), [RULE_DROP_REVERSED])


def price_same_day_hires(hires: DataFrame) -> tuple[DataFrame, DataFrame]:
    return run_rules(hires.select(*HIRE_COLUMNS), [RULE_SAME_DAY])


def clean_hires(hires: DataFrame, customers: DataFrame, staff: DataFrame,
                stored: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Orphans (customer, then staff), totals, reversed periods, same-day price, in that order.

    ``customers`` is the cleaned customer table. Returns (cleaned hires, audit). ``stored`` can write the
    annotated rows from which both are taken, so that they are computed only once.
    """
    flagged, rules = _orphan_rules(hires, customers, staff)
    rules += [RULE_REPAIR_HIRE_TOTAL, RULE_DROP_REVERSED, RULE_SAME_DAY]
    annotated = apply_rules(flagged, rules, HIRE_COLUMNS)
    annotated = stored(annotated) if stored else annotated
    return kept_rows(annotated, HIRE_COLUMNS), audit_rows(annotated)


# ---------------------------------------------------------------- purchases

PURCHASE_PRODUCT = "CAST({unit_price} * {quantity} AS DECIMAL(18,2))"

RULE_NEGATIVE_QUANTITY = Rule("negate_negative_quantity", "{quantity} < 0",
                              assign={"quantity": "-{quantity}"})
RULE_REPAIR_PURCHASE_TOTAL = Rule(
    "repair_purchase_total",
    "{total_price} IS NOT NULL AND {total_price} != {unit_price} * {quantity}",
    assign={"total_price": PURCHASE_PRODUCT})


def _drop_ids_rule(drop_ids: Sequence[int]) -> list[Rule]:
    ids = list(drop_ids)
    if not ids:
        return []
    listed = ", ".join(str(int(i)) for i in ids)
    return [Rule("drop_listed_purchase", f"{{purchase_id}} IN ({listed})", delete=True)]


def fix_negative_quantities(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    return run_rules(purchases.select(*PURCHASE_COLUMNS), [RULE_NEGATIVE_QUANTITY])


def repair_purchase_totals(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    return run_rules(purchases.select(*PURCHASE_COLUMNS), [RULE_REPAIR_PURCHASE_TOTAL])


def clean_purchases(purchases: DataFrame, drop_ids: Sequence[int] = ()) -> tuple[DataFrame, DataFrame]:
    """Negate negative quantities, repair totals, delete listed ids. Returns (cleaned, audit)."""
    rules = [RULE_NEGATIVE_QUANTITY, RULE_REPAIR_PURCHASE_TOTAL, *_drop_ids_rule(drop_ids)]
    return run_rules(purchases.select(*PURCHASE_COLUMNS), rules)


def purchase_orphans(purchases: DataFrame, customers: DataFrame, staff: DataFrame) -> DataFrame:
    """Purchases naming an unknown (cleaned) customer or staff member; reported, not removed."""
    by_customer = orphan_rows(purchases, "customer_id", customers, "customer_id")
    by_staff = orphan_rows(purchases, "staff_id", staff, "staff_id")
    return (by_customer.select(F.lit("customer_id").alias("relationship"), *PURCHASE_COLUMNS)
            .unionByName(by_staff.select(F.lit("staff_id").alias("relationship"), *PURCHASE_COLUMNS)))


# ---------------------------------------------------------------- whole tables

class CleanTables:
    """The cleaned sales-side tables of one source, built lazily (nothing is written).

    Each table's plan is built on first use, so a report that reads one fact does not pay for
    building the others. Assigning an attribute replaces a table (e.g. with its written copy).
    """

    def __init__(self, src: Sources, drop_ids: Sequence[int] = ()):
        self.src = src
        self.drop_ids = tuple(drop_ids)

    @cached_property
    def customer_types(self) -> DataFrame:
        return clean_customer_types(self.src.customer_types)

    @cached_property
    def _categories(self) -> tuple[DataFrame, DataFrame]:
        return repair_category_placeholder(self.src.categories, self.src.equipment)

    @cached_property
    def categories(self) -> DataFrame:
        return self._categories[0]

    @cached_property
    def category_report(self) -> DataFrame:
        return self._categories[1]

    @cached_property
    def customer_accounts(self) -> DataFrame:
        return clean_customer_accounts(self.src.customer_accounts)

    @cached_property
    def equipment(self) -> DataFrame:
        return self.src.equipment

    @cached_property
    def staff(self) -> DataFrame:
        return self.src.staff

    @cached_property
    def _hires(self) -> tuple[DataFrame, DataFrame]:
        return clean_hires(self.src.hires, self.customer_accounts, self.staff)

    @cached_property
    def hires(self) -> DataFrame:
        return self._hires[0]

    @cached_property
    def hire_audit(self) -> DataFrame:
        return self._hires[1]

    @cached_property
    def _purchases(self) -> tuple[DataFrame, DataFrame]:
        return clean_purchases(self.src.purchases, self.drop_ids)

    @cached_property
    def purchases(self) -> DataFrame:
        return self._purchases[0]

    @cached_property
    def purchase_audit(self) -> DataFrame:
        return self._purchases[1]

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SALES_TABLES}


def clean_all(src: Sources, drop_ids: Sequence[int] = ()) -> CleanTables:
    """The cleaned sales-side tables as lazy frames (nothing is written)."""
    return CleanTables(src, drop_ids)


# ---------------------------------------------------------------- jobs (spark, source_dir)

def clean_customer_accounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_customer_accounts(Sources(spark, source_dir).customer_accounts)


def clean_customer_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_customer_types(Sources(spark, source_dir).customer_types)


def repair_category_placeholder_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    repaired, report = repair_category_placeholder(src.categories, src.equipment)
    write_work_table(spark, report, src.area, "audit", "category_placeholder_equipment")
    return repaired


def _write_audit(src: Sources, audit: DataFrame, name: str) -> DataFrame:
    return write_work_table(src.spark, audit, src.area, "audit", name)


def drop_hire_orphans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    kept, removed = drop_hire_orphans(src.hires, clean_customer_accounts(src.customer_accounts),
                                      src.staff)
    _write_audit(src, removed, "hire_orphans")
    return kept


def repair_hire_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    repaired, report = repair_hire_totals(src.hires)
    _write_audit(src, report, "hire_total_mismatch")
    return repaired


def drop_reversed_hires_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    kept, report = drop_reversed_hires(src.hires)
    _write_audit(src, report, "hire_reversed_periods")
    return kept


def price_same_day_hires_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_same_day_hires(Sources(spark, source_dir).hires)[0]


def clean_hires_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    hires, audit = clean_hires(src.hires, clean_customer_accounts(src.customer_accounts), src.staff)
    _write_audit(src, audit, "hires")
    return write_work_table(spark, hires, src.area, "clean", "hires")


def fix_negative_quantities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    fixed, report = fix_negative_quantities(src.purchases)
    _write_audit(src, report, "purchase_negative_quantity")
    return fixed


def repair_purchase_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    repaired, report = repair_purchase_totals(src.purchases)
    _write_audit(src, report, "purchase_total_mismatch")
    return repaired


def clean_purchases_job(spark: SparkSession, source_dir: str, drop_ids: Sequence[int] = ()) -> DataFrame:
    src = Sources(spark, source_dir)
    purchases, audit = clean_purchases(src.purchases, drop_ids)
    _write_audit(src, audit, "purchases")
    _write_audit(src, purchase_orphans(src.purchases, clean_customer_accounts(src.customer_accounts),
                                         src.staff), "purchase_orphans")
    return write_work_table(spark, purchases, src.area, "clean", "purchases")


def write_clean_tables(spark: SparkSession, src: Sources, drop_ids: Sequence[int] = ()) -> dict[str, DataFrame]:
    """Run the audits, then write the seven cleaned tables; returns the written tables.

    Everything is recomputed from the raw tables, so a rerun gives the same tables. The audits are
    written before the cleaned tables, and independent writes run side by side.
    """
    clean = clean_all(src, drop_ids)
    customers = scratch_table(clean.customer_accounts, "clean-customers")
    annotated = scratch_path(spark, "annotated-hires")
    hires, hire_audit = clean_hires(src.hires, customers, src.staff, stored=lambda df: write_table(df, annotated))
    write_work_tables(spark, {
        "hires": hire_audit, "purchases": clean.purchase_audit,
        "category_placeholder_equipment": clean.category_report,
        "purchase_orphans": purchase_orphans(src.purchases, customers, src.staff),
    }, src.area, "audit")
    written = write_work_tables(spark, clean.tables() | {"customer_accounts": customers, "hires": hires}, src.area, "clean")
    remove_scratch(spark, annotated)
    return {name: written[name] for name in SALES_TABLES}


def clean_operational_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the audit reports on the raw tables, then the cleaned tables; returns row counts of both."""
    from civitas.plans.audit import write_audit_reports  # the audits use the cleaning rules above

    src = Sources(spark, source_dir)
    write_audit_reports(spark, source_dir)
    written = write_clean_tables(spark, src)
    rows_in = row_counts(spark, {name: src.table(name) for name in SALES_TABLES}, "rows_in")
    rows_out = row_counts(spark, written, "rows_out")
    return rows_in.join(rows_out, "table_name")


def copy_working_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return snapshot(spark, {name: src.table(name) for name in SALES_TABLES}, src.area, "working")
