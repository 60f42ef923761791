"""Customer and period jobs against plain Python over whole tables, the dirty ones included."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations
from math import log

import numpy as np
import pytest

from civitas.plans import customers, periods
from civitas.plans.cleaning import clean_all
from civitas.plans.warehouse import star_schema
from civitas.sources.tables import Sources
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]
SEASONS = {m: s for s, months in {"Spring": (9, 10, 11), "Summer": (12, 1, 2), "Autumn": (3, 4, 5), "Winter": (6, 7, 8)}.items() for m in months}


def branch(text):
    return (text or "").strip(" ").upper() or None


@pytest.mark.parametrize("scale", SCALES)
def test_last_purchase_before_hire(spark, scale):
    clean = clean_all(Sources(spark, data_dir(scale)))
    bought = defaultdict(list)
    for p in clean.purchases.collect():
        bought[p.customer_id].append((p.purchase_date, p.purchase_id))
    expected = Counter()
    for h in clean.hires.collect():
        at, last = max((b for b in bought[h.customer_id] if b[0] <= h.start_date), default=(None, None))
        expected[h.hire_id, h.customer_id, h.start_date, last, at, at and (h.start_date - at) / dt.timedelta(days=1)] += 1
    found = Counter(map(tuple, customers.last_purchase_before_hire_job(spark, data_dir(scale)).collect()))
    assert found == expected and any(k[3] for k in expected)


def test_last_purchase_of_equal_times(spark):
    at = [dt.datetime(2020, 5, d, h) for d in (1, 2) for h in (0, 9)]
    bought = spark.createDataFrame([(1, 7, at[1]), (3, 7, at[1]), (2, 7, at[1]), (9, 8, at[0]), (9, 8, at[0])],
                                   "purchase_id bigint, customer_id bigint, purchase_date timestamp_ntz")
    hired = spark.createDataFrame([(1, 7, at[0]), (2, 7, at[1]), (3, 7, at[2]), (3, 7, at[2]), (4, 8, at[3]), (5, 6, at[3])],
                                  "hire_id bigint, customer_id bigint, start_date timestamp_ntz")
    found = customers.last_purchase_before_hire(hired, bought).collect()
    assert sorted((r.hire_id, r.last_purchase_id or 0, r.days_since) for r in found if r.hire_id not in (1, 5)) == [
        (2, 3, 0.0), (3, 3, 0.625), (3, 3, 0.625), (4, 9, 1.375)]
    assert [r.last_purchase_id for r in found if r.hire_id in (1, 5)] == [None, None]


@pytest.mark.parametrize("scale", SCALES)
def test_customers_buying_and_hiring(spark, scale):
    clean = clean_all(Sources(spark, data_dir(scale)))
    known, staff = {r.customer_id for r in clean.customer_accounts.collect()}, {r.staff_id: branch(r.company_branch) for r in clean.staff.collect()}
    cells = defaultdict(lambda: (set(), set()))
    for side, table, at, total in ((0, clean.purchases, "purchase_date", "total_price"), (1, clean.hires, "start_date", "total_hire_price")):
        for r in table.collect():
            if (r[total] or 0) > 0 and r.customer_id in known and r.staff_id in staff:
                for period in (f"{r[at]:%Y%m}", f"{r[at].year} {SEASONS[r[at].month]}", "all"):
                    cells[period, False, staff[r.staff_id]][side].add(r.customer_id)
                    cells[period, True, None][side].add(r.customer_id)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in customers.customers_buying_and_hiring_job(spark, data_dir(scale)).collect()}
    assert found == {k: (len(b), len(h), len(b & h)) for k, (b, h) in cells.items()}


def test_counts_of_many_customers_are_close(spark, monkeypatch):
    """With more customers than a summary holds, counts are off by at most 3 % of them; measured, about 1 %."""
    sides = [spark.range(0, 200_000).toDF("id").selectExpr("202001 AS month_id", "'A' AS company_branch", "id AS buyer", "CAST(NULL AS bigint) AS hirer"),
             spark.range(150_000, 260_000).toDF("id").selectExpr("202002", "'B'", "CAST(NULL AS bigint)", "id")]
    size = customers.SUMMARY_SIZE
    table = sides[0].union(sides[1]).groupBy("month_id", "company_branch").agg(
        customers.F.theta_sketch_agg("buyer", size).alias("buyers"), customers.F.theta_sketch_agg("hirer", size).alias("hirers"))
    found = {(r.period, r.all_branches): tuple(r)[3:] for r in customers.customers_buying_and_hiring(table).collect()}
    assert all(abs(a - b) < 0.03 * 260_000 for a, b in zip(found["all", True], (200_000, 110_000, 50_000), strict=True))


@pytest.mark.parametrize("scale", SCALES)
def test_earned_hire_revenue(spark, scale):
    clean = clean_all(Sources(spark, data_dir(scale)))
    staff = {r.staff_id: branch(r.company_branch) for r in clean.staff.collect()}
    booked, earned = Counter(), Counter()
    for h in clean.hires.collect():
        if (h.total_hire_price or 0) <= 0:
            continue
        place, cents = staff[h.staff_id], int(h.total_hire_price * 100)
        month = h.start_date.year * 12 + h.start_date.month - 1
        booked[place, month] += cents
        end, before = h.end_date or h.start_date, 0
        while True:
            after = dt.datetime((month + 1) // 12, (month + 1) % 12 + 1, 1)
            done = cents if end <= after else cents * ((after - h.start_date) // dt.timedelta(microseconds=1)) // ((end - h.start_date) // dt.timedelta(microseconds=1))
            earned[place, month] += done - before
            before, month = done, month + 1
            if end <= after:
                break
    found = {(r.company_branch, r.month_id): r for r in periods.earned_hire_revenue_job(spark, data_dir(scale)).collect()}
    assert set(found) == {(b, m // 12 * 100 + m % 12 + 1) for b, m in earned}
    left = Counter()
    for b, m in sorted(earned, key=lambda k: k[1]):
        left[b] += booked[b, m] - earned[b, m]
        assert [int(v * 100) for v in found[b, m // 12 * 100 + m % 12 + 1][2:]] == [booked[b, m], earned[b, m], left[b]] and left[b] >= 0
    assert not any(left.values())


def plain_runs(values, least):
    n, v = len(values), np.var(values)
    options = [(0, *cuts) for k in range(n) for cuts in combinations(range(1, n), k)]
    options = [c for c in options if len(c) == 1 or all(b - a >= least for a, b in zip(c, (*c[1:], n), strict=True))]
    cost = lambda c: sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + 2 * v * log(n) for a, b in zip(c, (*c[1:], n), strict=True))
    return list(min(options, key=lambda c: (round(cost(c), 6), len(c), c)))


def test_runs_equal_the_best_of_all_ways_to_cut():
    rng = random.Random(7)
    series = [[rng.choice([0, 100]) * (i > 4) + rng.randint(0, 5) for i in range(12)] for _ in range(30)]
    series += [[0] * 5 + [50] * 5, [3] * 9, [1], [1, 2], [0, 0, 9, 9, 9, 0, 0, 0, 9, 9, 9], [5, 5, 5, 0, 0, 0, 5, 5, 5, 0, 0, 0]]
    for values in series:
        for least in (1, 2, 3):
            assert periods.best_runs(np.array(values, float), least) == plain_runs(np.array(values, float), least)


@pytest.mark.parametrize("scale", SCALES)
def test_revenue_breaks(spark, scale):
    star = star_schema(spark, data_dir(scale))
    money = defaultdict(Counter)
    for fact, column in ((star.fact_purchases_agg, "sales_revenue"), (star.fact_hires_agg, "hire_revenue")):
        for r in fact.collect():
            money[r.company_branch, r.category_id][r.month_id // 100 * 12 + r.month_id % 100 - 1] += float(r[column])
    first, last = (f(m for s in money.values() for m in s) for f in (min, max))
    found = defaultdict(list)
    for r in sorted(periods.revenue_breaks_job(spark, data_dir(scale)).collect(), key=lambda r: r.first_month):
        found[r.company_branch, r.category_id].append(r)
    assert set(found) == set(money)
    for key, runs in found.items():
        at, before = first, None
        for r in runs:
            begin, end = (m // 100 * 12 + m % 100 - 1 for m in (r.first_month, r.last_month))
            mean = sum(money[key][m] for m in range(begin, end + 1)) / (end - begin + 1)
            assert begin == at and r.mean_revenue == pytest.approx(mean) and end - begin >= 2
            assert r.change is None if before is None else r.change == pytest.approx(mean - before, abs=1e-6)
            at, before = end + 1, mean
        assert at == last + 1


@pytest.mark.parametrize("scale", SCALES)
def test_kpi_cube(spark, scale):
    star = star_schema(spark, data_dir(scale))
    cells = defaultdict(lambda: [Decimal(0), 0, 0, Decimal(0), 0, 0])
    for fact, at in ((star.fact_hires_agg, 0), (star.fact_purchases_agg, 3)):
        for r in fact.collect():
            values = r.month_id // 100, SEASONS[r.month_id % 100], r.company_branch, r.category_id, r.customer_type_id
            for mask in range(32):
                names = ",".join(k for i, k in enumerate(periods.CUBE_KEYS) if mask >> i & 1)
                cell = cells[names, *(v if mask >> i & 1 else None for i, v in enumerate(values))]
                for i, v in enumerate(tuple(r)[-3:]):
                    cell[at + i] += v
    mean = lambda total, n: float((total / n).quantize(Decimal("0.01"), ROUND_HALF_UP)) if n else None
    expected = {(*k, hr, mean(hr, hn), hu, sr, mean(sr, sn), su, hn + sn) for k, (hr, hu, hn, sr, su, sn) in cells.items() if hn + sn >= 10}
    assert set(map(tuple, periods.kpi_cube_job(spark, data_dir(scale)).collect())) == expected
