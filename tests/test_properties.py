"""Laws of the jobs on whole test tables: idempotent cleaning, bounded scores, JVM-only plans."""

from __future__ import annotations

import pytest

from civitas.plans import accessibility, cleaning, reports, transit, warehouse
from civitas.sources.tables import Sources
from tests.conftest import data_dir
from tests.oracle import compare


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cleaning_is_idempotent(spark, scale):
    src = Sources(spark, data_dir(scale))
    customers = cleaning.clean_customer_accounts(src.customer_accounts)
    once, _ = cleaning.clean_hires(src.hires, customers, src.staff)
    twice, audit = cleaning.clean_hires(once, customers, src.staff)
    assert compare(once.collect(), twice.collect()) == []
    assert {r.rule for r in audit.collect()} <= {"repair_hire_total", "price_same_day"}
    p_once, _ = cleaning.clean_purchases(src.purchases)
    p_twice, p_audit = cleaning.clean_purchases(p_once)
    assert compare(p_once.collect(), p_twice.collect()) == [] and p_audit.count() == 0
    assert compare(cleaning.clean_customer_accounts(customers).collect(), customers.collect()) == []


def test_scores_and_flags(spark):
    a = accessibility.Accessibility.from_sources(spark, data_dir("sf0.01"))
    scores = a.scores().collect()
    assert scores
    for r in scores:
        for v in (r.d_norm, r.m_norm, r.access_score):
            assert v is None or 0.0 <= v <= 1.0
    combined = {r.mb_code21: r for r in a.combined().collect()}
    for r in combined.values():
        # a stop inside or on the block is within any radius of it
        if r.stop_count:
            assert r.covered_400m and r.nearest_stop_m == 0.0


PLAN_JOBS = [
    cleaning.clean_hires_job, cleaning.clean_purchases_job, warehouse.fact_purchases_agg_job,
    warehouse.fact_hires_agg_job, reports.category_performance_job, reports.yearly_growth_job,
    transit.stop_routes_job, transit.block_stop_counts_job, transit.clip_stops_to_metro_job,
    accessibility.block_coverage_400m_job, accessibility.access_score_job,
]


@pytest.mark.parametrize("job", PLAN_JOBS, ids=lambda j: j.__name__)
def test_plans_stay_in_the_jvm(spark, job):
    df = job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert banned not in plan


def test_catalog_row_counts(spark):
    from civitas.plans.audit import catalog_row_counts
    spark.range(3).createOrReplaceTempView("three_rows")
    spark.range(0).createOrReplaceTempView("no_rows")
    got = {r.table_name: r.row_count for r in catalog_row_counts(spark).collect()}
    assert got["three_rows"] == 3 and got["no_rows"] == 0


def test_scans_are_pruned_and_filtered(spark):
    fact = warehouse.fact_purchases_agg_job(spark, data_dir("sf0.001"))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    purchase_scan = [line for line in plan.splitlines() if "purchases.parquet" in line or "purchase_date" in line]
    assert purchase_scan and not any("purchase_id" in line for line in purchase_scan if "ReadSchema" in line)
    metro = transit.metro_blocks(Sources(spark, data_dir("sf0.001")).mesh_blocks)
    targets = accessibility.target_blocks(metro).select("mb_code21")
    plan = targets._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(mb_cat21), In(mb_cat21" in plan or "In(mb_cat21" in plan
    assert "ReadSchema: struct<mb_code21:string,mb_cat21:string,gcc_name21:string>" in plan
