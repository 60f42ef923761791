"""Timetable and revenue jobs against plain Python over whole tables, the dirty ones included."""

import datetime as dt
import re
from collections import defaultdict

import pytest

from civitas.plans import revenue
from civitas.plans.cleaning import clean_all
from civitas.plans.warehouse import star_schema
from civitas.sources.tables import Sources
from tests.conftest import data_dir
from tests.spatial_reference import vincenty

SCALES = ["sf0.001", "odd"]


def seconds(text):
    if not text or not re.fullmatch(r"[0-9]{1,2}:[0-9]{2}:[0-9]{2}", text):
        return None
    h, m, s = map(int, text.split(":"))
    return h * 3600 + m * 60 + s


@pytest.mark.parametrize("scale", SCALES)
def test_revenue_is_accounted_for(spark, scale):
    clean, star = clean_all(Sources(spark, data_dir(scale))), star_schema(spark, data_dir(scale))
    found = revenue.revenue_reconciliation_job(spark, data_dir(scale)).collect()
    assert len(found) == 12
    for source, rows, fact, total in (("purchases", clean.purchases, star.fact_purchases_agg, "sales_revenue"),
                                      ("hires", clean.hires, star.fact_hires_agg, "hire_revenue")):
        own = [r for r in found if r.source == source]
        assert sum(r.row_count for r in own) == rows.count()
        assert sum(r.fact_revenue for r in own) == sum(r[total] for r in fact.collect())
        assert all(r.fact_revenue == (r.revenue if r.outcome == "counted once" else 0) for r in own if r.outcome != "counted repeatedly")


@pytest.mark.parametrize("scale", SCALES)
def test_peak_units(spark, scale):
    hires = defaultdict(list)
    for r in clean_all(Sources(spark, data_dir(scale))).hires.collect():
        if r.end_date is not None and r.quantity > 0:
            hires[r.equipment_id].append((r.start_date, r.end_date, r.quantity))
    expected = {}
    for item, own in hires.items():
        at = {t: sum(q for a, b, q in own if a <= t < b or a == b == t) for t, _, _ in own}
        top = max(at.values())
        expected[item] = len(own), top, min(t for t, n in at.items() if n == top)
    assert {r[0]: tuple(r)[1:] for r in revenue.peak_units_on_hire_job(spark, data_dir(scale)).collect()} == expected
