"""Reference SQL for the cleaning jobs."""

from civitas.plans.sql.common import (CLEAN_CATEGORIES_CTE, CLEAN_CUSTOMERS_CTE, CLEAN_HIRES_CTES,
                                      CLEAN_PURCHASES_CTES, CLEAN_TYPES_CTE, HIRE_PRODUCT)

CLEAN_CUSTOMER_ACCOUNTS_SQL = f"WITH {CLEAN_CUSTOMERS_CTE} SELECT * FROM clean_customers"
CLEAN_CUSTOMER_TYPES_SQL = f"WITH {CLEAN_TYPES_CTE} SELECT * FROM clean_types"
REPAIR_CATEGORY_PLACEHOLDER_SQL = f"WITH {CLEAN_CATEGORIES_CTE} SELECT * FROM clean_categories"

DROP_HIRE_ORPHANS_SQL = f"WITH {CLEAN_HIRES_CTES} SELECT * FROM h_staff"

REPAIR_HIRE_TOTALS_SQL = f"""
SELECT * REPLACE (
  CASE WHEN end_date IS NOT NULL AND total_hire_price IS NOT NULL
            AND CAST(total_hire_price * 100 AS HUGEINT) * 86400000000 != {HIRE_PRODUCT}
       THEN CAST(CAST(sign({HIRE_PRODUCT}) * ((2 * abs({HIRE_PRODUCT}) + 86400000000)
                                              // 172800000000) AS DECIMAL(18, 0))
                 * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(18, 2))
       ELSE total_hire_price END AS total_hire_price)
FROM hires"""

DROP_REVERSED_HIRES_SQL = "SELECT * FROM hires WHERE NOT coalesce(end_date < start_date, false)"

PRICE_SAME_DAY_HIRES_SQL = """
SELECT * REPLACE (
  CASE WHEN end_date = start_date THEN CAST(floor(unit_hire_price * quantity * 0.5) AS DECIMAL(18, 2))
       ELSE total_hire_price END AS total_hire_price)
FROM hires"""

CLEAN_HIRES_SQL = f"WITH {CLEAN_HIRES_CTES} SELECT * FROM clean_hires"

FIX_NEGATIVE_QUANTITIES_SQL = """
SELECT * REPLACE (CASE WHEN quantity < 0 THEN -quantity ELSE quantity END AS quantity) FROM purchases"""

REPAIR_PURCHASE_TOTALS_SQL = """
SELECT * REPLACE (
  CASE WHEN total_price IS NOT NULL AND total_price != unit_price * quantity
       THEN CAST(unit_price * quantity AS DECIMAL(18, 2)) ELSE total_price END AS total_price)
FROM purchases"""

CLEAN_PURCHASES_SQL = f"WITH {CLEAN_PURCHASES_CTES} SELECT * FROM clean_purchases"

CLEAN_OPERATIONAL_TABLES_SQL = f"""
WITH {CLEAN_HIRES_CTES}, {CLEAN_PURCHASES_CTES}, {CLEAN_TYPES_CTE}, {CLEAN_CATEGORIES_CTE}
SELECT 'categories' AS table_name, (SELECT count(*) FROM categories) AS rows_in,
       (SELECT count(*) FROM clean_categories) AS rows_out
UNION ALL SELECT 'customer_types', (SELECT count(*) FROM customer_types), (SELECT count(*) FROM clean_types)
UNION ALL SELECT 'customer_accounts', (SELECT count(*) FROM customer_accounts),
                 (SELECT count(*) FROM clean_customers)
UNION ALL SELECT 'equipment', (SELECT count(*) FROM equipment), (SELECT count(*) FROM equipment)
UNION ALL SELECT 'staff', (SELECT count(*) FROM staff), (SELECT count(*) FROM staff)
UNION ALL SELECT 'purchases', (SELECT count(*) FROM purchases), (SELECT count(*) FROM clean_purchases)
UNION ALL SELECT 'hires', (SELECT count(*) FROM hires), (SELECT count(*) FROM clean_hires)"""

COPY_WORKING_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("categories", "customer_types", "customer_accounts", "equipment", "staff",
              "purchases", "hires"))

QUERIES = {
    "clean_customer_accounts": CLEAN_CUSTOMER_ACCOUNTS_SQL,
    "clean_customer_types": CLEAN_CUSTOMER_TYPES_SQL,
    "repair_category_placeholder": REPAIR_CATEGORY_PLACEHOLDER_SQL,
    "drop_hire_orphans": DROP_HIRE_ORPHANS_SQL,
    "repair_hire_totals": REPAIR_HIRE_TOTALS_SQL,
    "drop_reversed_hires": DROP_REVERSED_HIRES_SQL,
    "price_same_day_hires": PRICE_SAME_DAY_HIRES_SQL,
    "clean_hires": CLEAN_HIRES_SQL,
    "fix_negative_quantities": FIX_NEGATIVE_QUANTITIES_SQL,
    "repair_purchase_totals": REPAIR_PURCHASE_TOTALS_SQL,
    "clean_purchases": CLEAN_PURCHASES_SQL,
    "clean_operational_tables": CLEAN_OPERATIONAL_TABLES_SQL,
    "copy_working_tables": COPY_WORKING_TABLES_SQL,
}
