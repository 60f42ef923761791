"""Reference SQL for the audits of the raw tables."""

from civitas.plans.sql.common import CLEAN_CUSTOMERS_CTE, CLEAN_TYPES_CTE

_ALL = ("categories", "customer_types", "customer_accounts", "equipment", "staff", "purchases",
        "hires", "routes", "trips", "stop_times", "stops", "mesh_blocks")
_SALES = _ALL[:7]

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in _ALL)

_NULL_COLUMNS = [
    ("categories", "category_id"), ("customer_types", "customer_type_id"),
    ("customer_accounts", "customer_id"), ("customer_accounts", "customer_type_id"),
    ("customer_accounts", "postcode"), ("equipment", "equipment_id"), ("equipment", "category_id"),
    ("staff", "staff_id"), ("purchases", "purchase_id"), ("purchases", "total_price"),
    ("hires", "hire_id"), ("hires", "end_date"), ("hires", "total_hire_price"),
]
NULL_KEY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT)"
    f" AS null_rows FROM {t}" for t, c in _NULL_COLUMNS)

_DUP_KEYS = [("categories", "category_id"), ("customer_accounts", "customer_id"),
             ("equipment", "equipment_id"), ("staff", "staff_id"), ("purchases", "purchase_id"),
             ("hires", "hire_id")]
DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, CAST(sum(n) AS BIGINT) AS row_count, "
    f"CAST(count(*) AS BIGINT) AS distinct_rows "
    f"FROM (SELECT *, count(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY ALL) GROUP BY {k} "
    f"HAVING sum(n) >= 2" for t, k in _DUP_KEYS)

VALUE_DOMAINS_SQL = """
SELECT DISTINCT 'customer_accounts' AS table_name, 'gender' AS column_name, gender AS value FROM customer_accounts
UNION ALL SELECT DISTINCT 'customer_accounts', 'suburb', suburb FROM customer_accounts
UNION ALL SELECT DISTINCT 'equipment', 'equipment_name', equipment_name FROM equipment"""


def _orphans(name: str, child: str, child_key: str, fk: str, parent: str, pk: str) -> str:
    return (f"SELECT '{name}' AS relationship, CAST({child_key} AS BIGINT) AS child_key, "
            f"CAST({fk} AS BIGINT) AS fk_value FROM {child} "
            f"WHERE (SELECT count(*) FROM {parent}) = 0 OR ({fk} IS NOT NULL AND {fk} NOT IN "
            f"(SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL))")


ORPHAN_REPORT_SQL = f"WITH {CLEAN_CUSTOMERS_CTE}, {CLEAN_TYPES_CTE} " + " UNION ALL ".join([
    _orphans("customer_accounts.customer_type_id", "clean_customers", "customer_id", "customer_type_id",
             "clean_types", "customer_type_id"),
    _orphans("equipment.category_id", "equipment", "equipment_id", "category_id", "categories",
             "category_id"),
    _orphans("hires.customer_id", "hires", "hire_id", "customer_id", "clean_customers", "customer_id"),
    _orphans("purchases.customer_id", "purchases", "purchase_id", "customer_id", "clean_customers",
             "customer_id"),
    _orphans("hires.staff_id", "hires", "hire_id", "staff_id", "staff", "staff_id"),
    _orphans("purchases.staff_id", "purchases", "purchase_id", "staff_id", "staff", "staff_id"),
])

_FIRST = {"categories": "category_id", "customer_types": "customer_type_id",
          "customer_accounts": "customer_id", "equipment": "equipment_id", "staff": "staff_id",
          "purchases": "purchase_id", "hires": "hire_id"}
_FKS = [("customer_accounts", "customer_type_id", "customer_types", "customer_type_id"),
        ("equipment", "category_id", "categories", "category_id"),
        ("purchases", "customer_id", "customer_accounts", "customer_id"),
        ("hires", "customer_id", "customer_accounts", "customer_id"),
        ("purchases", "staff_id", "staff", "staff_id"),
        ("hires", "staff_id", "staff", "staff_id")]
CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(
    [f"SELECT 'pk:{t}' AS \"constraint\", CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM {t} "
     f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) >= 2)), 0) AS BIGINT) AS violations"
     for t, k in _FIRST.items()]
    + [f"SELECT 'notnull:{t}', CAST(count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) FROM {t}"
       for t, k in _FIRST.items()]
    + [f"SELECT 'fk:{c}.{f}', CAST(count(*) AS BIGINT) FROM {c} WHERE {f} IS NOT NULL AND {f} NOT IN "
       f"(SELECT {k} FROM {p} WHERE {k} IS NOT NULL)" for c, f, p, k in _FKS])

QUERIES = {
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "null_key_report": NULL_KEY_REPORT_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "value_domains": VALUE_DOMAINS_SQL,
    "orphan_report": ORPHAN_REPORT_SQL,
    "constraint_violations": CONSTRAINT_VIOLATIONS_SQL,
}
