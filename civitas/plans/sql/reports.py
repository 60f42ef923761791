"""Reference SQL for the warehouse questions and reports."""

from civitas.plans.sql.common import STAR_CTES, exact_ratio_sql

W = f"WITH {STAR_CTES}"


def _mean(rev: str, n: str) -> str:
    return exact_ratio_sql(rev, n, 2, 2, 0)


SIX_KPIS = f"""
  coalesce(h.hire_revenue, 0)::DECIMAL(38, 2) AS hire_revenue,
  {_mean('h.hire_revenue', 'h.hire_count')} AS avg_hire_rev_per_txn,
  coalesce(h.units_hired, 0)::BIGINT AS num_equip_hired,
  coalesce(s.sales_revenue, 0)::DECIMAL(38, 2) AS sales_revenue,
  {_mean('s.sales_revenue', 's.sales_count')} AS avg_sale_rev_per_txn,
  coalesce(s.units_sold, 0)::BIGINT AS num_equip_sold"""

HIRE_SUMS = "sum(hire_revenue) AS hire_revenue, sum(units_hired) AS units_hired, sum(hire_count) AS hire_count"
SALE_SUMS = "sum(sales_revenue) AS sales_revenue, sum(units_sold) AS units_sold, sum(sales_count) AS sales_count"

SALES_REVENUE_IN_MONTH_SQL = f"""{W}
SELECT CAST(sum(sales_revenue) AS DECIMAL(38, 2)) AS total_sales FROM fact_purchases_agg
WHERE month_id = 202001 AND month_id IN (SELECT month_id FROM dim_month)"""

UNITS_SOLD_IN_SEASON_SQL = f"""{W}
SELECT CAST(sum(f.units_sold) AS BIGINT) AS units_sold
FROM fact_purchases_agg f JOIN dim_month m USING (month_id) WHERE m.year = 2018 AND m.season = 'Winter'"""

UNITS_HIRED_BY_CUSTOMER_TYPE_SQL = f"""{W}
SELECT CAST(sum(f.units_hired) AS BIGINT) AS units_hired
FROM fact_hires_agg f JOIN dim_customer_type t USING (customer_type_id)
WHERE contains(upper(t.description), 'BUSINESS')"""

HIRE_REVENUE_OF_BRANCH_SQL = f"""{W}
SELECT CAST(sum(hire_revenue) AS DECIMAL(38, 2)) AS hire_revenue FROM fact_hires_agg
WHERE company_branch = 'EASTFIELD'"""

UNITS_HIRED_SLICE_SQL = f"""{W}
SELECT CAST(sum(f.units_hired) AS BIGINT) AS units_hired
FROM fact_hires_agg f JOIN dim_month m USING (month_id) JOIN dim_category c USING (category_id)
JOIN dim_customer_type t USING (customer_type_id)
WHERE m.season = 'Summer' AND upper(c.category_description) = 'TRAILERS'
  AND contains(upper(t.description), 'INDIVIDUAL')"""

AVG_SALE_BY_YEAR_CATEGORY_SQL = f"""{W}
SELECT CASE WHEN sum(f.sales_count) != 0
            THEN CAST(sum(f.sales_revenue) AS DOUBLE) / CAST(sum(f.sales_count) AS DOUBLE) END AS avg_sale
FROM fact_purchases_agg f JOIN dim_month m USING (month_id) JOIN dim_category c USING (category_id)
WHERE m.year = 2019 AND upper(c.category_description) = 'LIGHTING'"""

AVG_HIRE_BY_CATEGORY_TYPE_SQL = f"""{W}
SELECT CASE WHEN sum(f.hire_count) != 0
            THEN CAST(sum(f.hire_revenue) AS DOUBLE) / CAST(sum(f.hire_count) AS DOUBLE) END AS avg_hire
FROM fact_hires_agg f JOIN dim_category c USING (category_id) JOIN dim_customer_type t USING (customer_type_id)
WHERE upper(c.category_description) = 'VEHICLES' AND contains(upper(t.description), 'INDIVIDUAL')"""

SALES_REVENUE_SEASON_BAND_SQL = f"""{W}
SELECT CAST(sum(f.sales_revenue) AS DECIMAL(38, 2)) AS revenue
FROM fact_purchases_agg f JOIN dim_month m USING (month_id)
WHERE m.season = 'Summer' AND f.price_scale = 'HIGH'"""

DRILL_CATEGORY_PURCHASES_SQL = f"""{W}
SELECT * FROM clean_purchases WHERE equipment_id IN (SELECT equipment_id FROM equipment WHERE category_id = 8)"""

DRILL_CATEGORY_HIRES_SQL = f"""{W}
SELECT * FROM clean_hires WHERE equipment_id IN (SELECT equipment_id FROM equipment WHERE category_id = 14)"""

DRILL_HIGH_SUMMER_PURCHASES_SQL = f"""{W}
SELECT purchase_id, purchase_date, total_price FROM clean_purchases
WHERE total_price > 10000 AND month(purchase_date) IN (12, 1, 2)"""

CORE_KPIS_SQL = f"""{W}
SELECT CAST(h.r AS DECIMAL(38, 2)) AS total_hire_revenue, CAST(s.r AS DECIMAL(38, 2)) AS total_sales_revenue,
       CAST(h.u AS BIGINT) AS num_equip_hired, CAST(s.u AS BIGINT) AS num_equip_sold,
       CASE WHEN h.n != 0 THEN CAST(h.r AS DOUBLE) / CAST(h.n AS DOUBLE) END AS avg_hire_rev_per_txn,
       CASE WHEN s.n != 0 THEN CAST(s.r AS DOUBLE) / CAST(s.n AS DOUBLE) END AS avg_sale_rev_per_txn
FROM (SELECT sum(hire_revenue) r, sum(units_hired) u, sum(hire_count) n FROM fact_hires_agg) h,
     (SELECT sum(sales_revenue) r, sum(units_sold) u, sum(sales_count) n FROM fact_purchases_agg) s"""

MONTHLY_TREND_SQL = f"""{W}
SELECT m.month_id, m.year, m.season, {SIX_KPIS}
FROM dim_month m
LEFT JOIN (SELECT month_id, {HIRE_SUMS} FROM fact_hires_agg GROUP BY month_id) h USING (month_id)
LEFT JOIN (SELECT month_id, {SALE_SUMS} FROM fact_purchases_agg GROUP BY month_id) s USING (month_id)
WHERE m.month_id BETWEEN 201804 AND 202012
ORDER BY m.month_id"""

SEASONAL_TREND_SQL = f"""{W},
h AS (SELECT season, {HIRE_SUMS} FROM fact_hires_agg JOIN dim_month USING (month_id) GROUP BY season),
s AS (SELECT season, {SALE_SUMS} FROM fact_purchases_agg JOIN dim_month USING (month_id) GROUP BY season),
k AS (SELECT coalesce(h.season, s.season) AS season, {SIX_KPIS} FROM h FULL OUTER JOIN s ON h.season = s.season)
SELECT k.*, {exact_ratio_sql('k.hire_revenue + k.sales_revenue', 't.total', 1, 2, 2, factor=100)}
       AS total_rev_share_pct
FROM k, (SELECT sum(hire_revenue + sales_revenue) AS total FROM k) t
ORDER BY season"""

BRANCH_PERFORMANCE_SQL = f"""{W},
h AS (SELECT company_branch, {HIRE_SUMS} FROM fact_hires_agg GROUP BY company_branch),
s AS (SELECT company_branch, {SALE_SUMS} FROM fact_purchases_agg GROUP BY company_branch)
SELECT coalesce(h.company_branch, s.company_branch) AS company_branch,
       coalesce(h.hire_revenue, 0)::DECIMAL(38, 2) AS hire_revenue,
       coalesce(s.sales_revenue, 0)::DECIMAL(38, 2) AS sales_revenue,
       (coalesce(h.hire_revenue, 0) + coalesce(s.sales_revenue, 0))::DECIMAL(38, 2) AS total_revenue,
       {_mean('h.hire_revenue', 'h.hire_count')} AS avg_hire_rev_per_txn,
       {_mean('s.sales_revenue', 's.sales_count')} AS avg_sale_rev_per_txn
FROM h FULL OUTER JOIN s ON h.company_branch = s.company_branch
ORDER BY total_revenue DESC"""

CATEGORY_PERFORMANCE_SQL = f"""{W},
k AS (
  SELECT d.category_id, d.category_description, {SIX_KPIS}
  FROM dim_category d
  LEFT JOIN (SELECT category_id, {HIRE_SUMS} FROM fact_hires_agg GROUP BY category_id) h USING (category_id)
  LEFT JOIN (SELECT category_id, {SALE_SUMS} FROM fact_purchases_agg GROUP BY category_id) s USING (category_id))
SELECT k.*, {exact_ratio_sql('k.hire_revenue + k.sales_revenue', 't.total', 1, 2, 2, factor=100)}
       AS total_rev_share_pct
FROM k, (SELECT sum(hire_revenue + sales_revenue) AS total FROM k) t
ORDER BY total_rev_share_pct DESC NULLS LAST"""

CUSTOMER_TYPE_PERFORMANCE_SQL = f"""{W}
SELECT d.customer_type_id, d.description AS customer_type, {SIX_KPIS}
FROM dim_customer_type d
LEFT JOIN (SELECT customer_type_id, {HIRE_SUMS} FROM fact_hires_agg GROUP BY customer_type_id) h
  USING (customer_type_id)
LEFT JOIN (SELECT customer_type_id, {SALE_SUMS} FROM fact_purchases_agg GROUP BY customer_type_id) s
  USING (customer_type_id)
ORDER BY customer_type"""

PRICE_SCALE_MIX_SQL = f"""{W},
b AS (SELECT price_scale, CAST(sum(sales_revenue) AS DECIMAL(38, 2)) AS sales_revenue,
             CAST(sum(sales_count) AS BIGINT) AS sales_txn
      FROM fact_purchases_agg GROUP BY price_scale)
SELECT b.price_scale, b.sales_revenue, b.sales_txn,
       {exact_ratio_sql('b.sales_revenue', 'b.sales_txn', 2, 2, 0)} AS avg_sale_rev_per_txn,
       {exact_ratio_sql('b.sales_revenue', 't.total', 1, 2, 2, factor=100)} AS rev_share_pct
FROM b, (SELECT sum(sales_revenue) AS total FROM b) t
ORDER BY CASE b.price_scale WHEN 'LOW' THEN 1 WHEN 'MED' THEN 2 WHEN 'HIGH' THEN 3 ELSE 4 END"""

YEARLY_GROWTH_SQL = f"""{W},
h AS (SELECT m.year, sum(f.hire_revenue) AS r FROM fact_hires_agg f JOIN dim_month m USING (month_id) GROUP BY m.year),
s AS (SELECT m.year, sum(f.sales_revenue) AS r FROM fact_purchases_agg f JOIN dim_month m USING (month_id) GROUP BY m.year),
y AS (SELECT coalesce(h.year, s.year) AS year, coalesce(h.r, 0)::DECIMAL(38, 2) AS hire_rev,
             coalesce(s.r, 0)::DECIMAL(38, 2) AS sales_rev,
             (coalesce(h.r, 0) + coalesce(s.r, 0))::DECIMAL(38, 2) AS total_rev
      FROM h FULL OUTER JOIN s ON h.year = s.year),
p AS (SELECT *, lag(total_rev) OVER (ORDER BY year) AS prev FROM y)
SELECT year, hire_rev, sales_rev, total_rev, (total_rev - prev)::DECIMAL(38, 2) AS yoy_change,
       {exact_ratio_sql('total_rev - prev', 'prev', 1, 2, 2, factor=100)} AS yoy_growth_pct
FROM p ORDER BY year"""

YEAR_SUMMARY_SQL = f"""{W}
SELECT (SELECT count(*) FROM fact_purchases_agg WHERE month_id // 100 = 2020 AND price_scale = 'HIGH')
         AS high_sales_cells,
       (SELECT count(*) FROM fact_purchases_agg WHERE month_id // 100 = 2020) AS sales_cells,
       (SELECT CAST(sum(units_sold) AS BIGINT) FROM fact_purchases_agg WHERE month_id // 100 = 2020)
         AS units_sold,
       (SELECT CAST(sum(units_hired) AS BIGINT) FROM fact_hires_agg WHERE month_id // 100 = 2020)
         AS units_hired"""

PRICE_BAND_TREND_SQL = f"""{W},
b AS (SELECT month_id, price_scale, CAST(sum(sales_revenue) AS DECIMAL(38, 2)) AS sales_revenue,
             CAST(sum(sales_count) AS BIGINT) AS sales_txn
      FROM fact_purchases_agg GROUP BY month_id, price_scale),
t AS (SELECT month_id, sum(sales_revenue) AS total FROM b GROUP BY month_id)
SELECT b.month_id, m.year, m.season, b.price_scale, b.sales_revenue, b.sales_txn,
       {exact_ratio_sql('b.sales_revenue', 'b.sales_txn', 2, 2, 0)} AS avg_sale_rev_per_txn,
       {exact_ratio_sql('b.sales_revenue', 't.total', 1, 2, 2, factor=100)} AS month_share_pct
FROM b JOIN dim_month m USING (month_id) JOIN t USING (month_id)
ORDER BY b.month_id"""

QUERIES = {
    "sales_revenue_in_month": SALES_REVENUE_IN_MONTH_SQL,
    "units_sold_in_season": UNITS_SOLD_IN_SEASON_SQL,
    "units_hired_by_customer_type": UNITS_HIRED_BY_CUSTOMER_TYPE_SQL,
    "hire_revenue_of_branch": HIRE_REVENUE_OF_BRANCH_SQL,
    "units_hired_slice": UNITS_HIRED_SLICE_SQL,
    "avg_sale_by_year_category": AVG_SALE_BY_YEAR_CATEGORY_SQL,
    "avg_hire_by_category_type": AVG_HIRE_BY_CATEGORY_TYPE_SQL,
    "sales_revenue_season_band": SALES_REVENUE_SEASON_BAND_SQL,
    "drill_category_purchases": DRILL_CATEGORY_PURCHASES_SQL,
    "drill_category_hires": DRILL_CATEGORY_HIRES_SQL,
    "drill_high_summer_purchases": DRILL_HIGH_SUMMER_PURCHASES_SQL,
    "core_kpis": CORE_KPIS_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "seasonal_trend": SEASONAL_TREND_SQL,
    "branch_performance": BRANCH_PERFORMANCE_SQL,
    "category_performance": CATEGORY_PERFORMANCE_SQL,
    "customer_type_performance": CUSTOMER_TYPE_PERFORMANCE_SQL,
    "price_scale_mix": PRICE_SCALE_MIX_SQL,
    "yearly_growth": YEARLY_GROWTH_SQL,
    "year_summary": YEAR_SUMMARY_SQL,
    "price_band_trend": PRICE_BAND_TREND_SQL,
}
