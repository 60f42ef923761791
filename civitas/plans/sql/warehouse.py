"""Reference SQL for the star schema."""

from civitas.plans.sql.common import STAR_CTES

DIM_MONTH_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_month"
DIM_CATEGORY_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_category"
DIM_BRANCH_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_branch"
DIM_CUSTOMER_TYPE_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_customer_type"
PURCHASE_PRICE_SCALE_SQL = f"WITH {STAR_CTES} SELECT * FROM banded"
FACT_PURCHASES_AGG_SQL = f"WITH {STAR_CTES} SELECT * FROM fact_purchases_agg"
FACT_HIRES_AGG_SQL = f"WITH {STAR_CTES} SELECT * FROM fact_hires_agg"

BUILD_STAR_SCHEMA_SQL = f"""
WITH {STAR_CTES}
SELECT 'dim_month' AS table_name, count(*) AS row_count FROM dim_month
UNION ALL SELECT 'dim_category', count(*) FROM dim_category
UNION ALL SELECT 'dim_branch', count(*) FROM dim_branch
UNION ALL SELECT 'dim_customer_type', count(*) FROM dim_customer_type
UNION ALL SELECT 'dim_price_scale', count(*) FROM dim_price_scale
UNION ALL SELECT 'fact_purchases_agg', count(*) FROM fact_purchases_agg
UNION ALL SELECT 'fact_hires_agg', count(*) FROM fact_hires_agg"""


def _pk(dim: str, key: str) -> str:
    return (f"SELECT 'pk:{dim}' AS check_name, CAST((SELECT count(*) FROM {dim} WHERE {key} IS NULL) + "
            f"coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM {dim} WHERE {key} IS NOT NULL "
            f"GROUP BY {key} HAVING count(*) > 1)), 0) AS BIGINT) AS violations")


def _fk(fact: str, col: str, dim: str) -> str:
    return (f"SELECT 'fk:{fact}.{col}', CAST(count(*) AS BIGINT) FROM {fact} "
            f"WHERE {col} IS NULL OR {col} NOT IN (SELECT {col} FROM {dim} WHERE {col} IS NOT NULL)")


_DIMS = {"month_id": "dim_month", "company_branch": "dim_branch", "category_id": "dim_category",
         "customer_type_id": "dim_customer_type", "price_scale": "dim_price_scale"}

STAR_FOREIGN_KEY_CHECK_SQL = f"WITH {STAR_CTES} " + " UNION ALL ".join(
    [_pk(d, k) for k, d in _DIMS.items()]
    + [_fk("fact_purchases_agg", c, _DIMS[c]) for c in
       ("month_id", "company_branch", "category_id", "customer_type_id", "price_scale")]
    + [_fk("fact_hires_agg", c, _DIMS[c]) for c in
       ("month_id", "company_branch", "category_id", "customer_type_id")])

QUERIES = {
    "dim_month": DIM_MONTH_SQL,
    "dim_category": DIM_CATEGORY_SQL,
    "dim_branch": DIM_BRANCH_SQL,
    "dim_customer_type": DIM_CUSTOMER_TYPE_SQL,
    "purchase_price_scale": PURCHASE_PRICE_SCALE_SQL,
    "fact_purchases_agg": FACT_PURCHASES_AGG_SQL,
    "fact_hires_agg": FACT_HIRES_AGG_SQL,
    "build_star_schema": BUILD_STAR_SCHEMA_SQL,
    "star_foreign_key_check": STAR_FOREIGN_KEY_CHECK_SQL,
}
