"""Every job that has reference SQL returns what the SQL returns, on whole tables."""

from __future__ import annotations

import pytest

from civitas.plans import audit, cleaning, reports, transit, warehouse
from civitas.plans.sql import reference_sql
from tests.conftest import data_dir
from tests.oracle import compare, duck

JOBS = {
    "table_row_counts": audit.table_row_counts_job,
    "null_key_report": audit.null_key_report_job,
    "duplicate_key_report": audit.duplicate_key_report_job,
    "value_domains": audit.value_domains_job,
    "orphan_report": audit.orphan_report_job,
    "constraint_violations": audit.constraint_violations_job,
    "clean_customer_accounts": cleaning.clean_customer_accounts_job,
    "clean_customer_types": cleaning.clean_customer_types_job,
    "repair_category_placeholder": cleaning.repair_category_placeholder_job,
    "drop_hire_orphans": cleaning.drop_hire_orphans_job,
    "repair_hire_totals": cleaning.repair_hire_totals_job,
    "drop_reversed_hires": cleaning.drop_reversed_hires_job,
    "price_same_day_hires": cleaning.price_same_day_hires_job,
    "clean_hires": cleaning.clean_hires_job,
    "fix_negative_quantities": cleaning.fix_negative_quantities_job,
    "repair_purchase_totals": cleaning.repair_purchase_totals_job,
    "clean_purchases": cleaning.clean_purchases_job,
    "clean_operational_tables": cleaning.clean_operational_tables_job,
    "copy_working_tables": cleaning.copy_working_tables_job,
    "dim_month": warehouse.dim_month_job,
    "dim_category": warehouse.dim_category_job,
    "dim_branch": warehouse.dim_branch_job,
    "dim_customer_type": warehouse.dim_customer_type_job,
    "purchase_price_scale": warehouse.purchase_price_scale_job,
    "fact_purchases_agg": warehouse.fact_purchases_agg_job,
    "fact_hires_agg": warehouse.fact_hires_agg_job,
    "build_star_schema": warehouse.build_star_schema_job,
    "star_foreign_key_check": warehouse.star_foreign_key_check_job,
    "sales_revenue_in_month": reports.sales_revenue_in_month_job,
    "units_sold_in_season": reports.units_sold_in_season_job,
    "units_hired_by_customer_type": reports.units_hired_by_customer_type_job,
    "hire_revenue_of_branch": reports.hire_revenue_of_branch_job,
    "units_hired_slice": reports.units_hired_slice_job,
    "avg_sale_by_year_category": reports.avg_sale_by_year_category_job,
    "avg_hire_by_category_type": reports.avg_hire_by_category_type_job,
    "sales_revenue_season_band": reports.sales_revenue_season_band_job,
    "drill_category_purchases": reports.drill_category_purchases_job,
    "drill_category_hires": reports.drill_category_hires_job,
    "drill_high_summer_purchases": reports.drill_high_summer_purchases_job,
    "core_kpis": reports.core_kpis_job,
    "monthly_trend": reports.monthly_trend_job,
    "seasonal_trend": reports.seasonal_trend_job,
    "branch_performance": reports.branch_performance_job,
    "category_performance": reports.category_performance_job,
    "customer_type_performance": reports.customer_type_performance_job,
    "price_scale_mix": reports.price_scale_mix_job,
    "yearly_growth": reports.yearly_growth_job,
    "year_summary": reports.year_summary_job,
    "price_band_trend": reports.price_band_trend_job,
    "stage_stop_times": transit.stage_stop_times_job,
    "gtfs_key_check": transit.gtfs_key_check_job,
    "label_vehicle_types": transit.label_vehicle_types_job,
    "stop_points": transit.stop_points_job,
    "stop_routes": transit.stop_routes_job,
    "metro_blocks": transit.metro_blocks_job,
}

SQL = reference_sql()


def test_every_statement_has_a_job():
    assert set(SQL) == set(JOBS)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param, duck(data_dir(request.param))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, scale, name):
    folder, con = scale
    df = JOBS[name](spark, data_dir(folder))
    rows = df.collect()
    result = con.execute(SQL[name])
    assert df.columns == [d[0] for d in result.description]
    assert compare(rows, result.fetchall()) == []
