"""Hand-built cases for the NULL rules of UPDATE/DELETE/NOT IN and the order of repairs.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from civitas.operators.keys import orphan_rows, with_not_in_flag
from civitas.operators.rewrite import delete_where, update_where
from civitas.plans import cleaning
from civitas.sources.tables import SCHEMAS

HIRE_SCHEMA = SCHEMAS["hires"]
PURCHASE_SCHEMA = SCHEMAS["purchases"]


def ts(*a):
    return dt.datetime(*a)


def hire(hid, start, end, cust=1, staff=1, qty=1, unit="10.00", total="0.00"):
    return (hid, start, end, 1, cust, staff, qty, Decimal(unit), None if total is None else Decimal(total))


def test_update_and_delete_skip_null_predicates(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 7)], "id int, v int")
    updated = update_where(df, F.col("v") > 6, {"v": F.lit(0)})
    assert sorted(updated.collect()) == [(1, None), (2, 5), (3, 0)]
    kept = delete_where(df, F.col("v") > 6)
    assert sorted(r.id for r in kept.collect()) == [1, 2]


def test_not_in_semantics(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "id int, fk int")
    with_null = spark.createDataFrame([(10,), (None,)], "pk int")
    plain = spark.createDataFrame([(10,)], "pk int")
    empty = spark.createDataFrame([], "pk int")

    def flagged(parent):
        return {r.id: r.f for r in with_not_in_flag(child, "fk", parent, "pk", "f").collect()}

    assert flagged(plain) == {1: False, 2: False, 3: True}
    assert flagged(with_null) == {1: False, 2: False, 3: False}
    assert flagged(empty) == {1: True, 2: True, 3: True}
    assert sorted(r.id for r in orphan_rows(child, "fk", plain, "pk").collect()) == [3]
    assert sorted(r.id for r in orphan_rows(child, "fk", with_null, "pk").collect()) == [3]
    assert sorted(r.id for r in orphan_rows(child, "fk", empty, "pk").collect()) == [1, 2, 3]


def test_hire_repairs_in_order(spark):
    rows = [
        hire(1, ts(2020, 1, 1), ts(2020, 1, 3), qty=2, unit="10.00", total="40.00"),        # correct
        hire(2, ts(2020, 1, 1), ts(2020, 1, 3), qty=2, unit="10.00", total="41.00"),        # wrong total
        hire(3, ts(2020, 1, 1), ts(2020, 1, 1), qty=3, unit="10.05", total="99.00"),        # same day
        hire(4, ts(2020, 1, 5), ts(2020, 1, 1)),                                            # reversed
        hire(5, ts(2020, 1, 1), None, total="5.00"),                                        # open end
        hire(6, ts(2020, 1, 1), ts(2020, 1, 1, 12), qty=1, unit="10.01", total=None),       # NULL total
        hire(7, ts(2020, 1, 1), ts(2020, 1, 1, 12), qty=1, unit="10.01", total="1.00"),     # half day
        hire(8, ts(2020, 1, 1), ts(2020, 1, 2), cust=99),                                   # orphan
        hire(9, ts(2020, 1, 1), ts(2020, 1, 1, 0, 0, 1), qty=1, unit="1.00", total="1.00"),  # 1 second
    ]
    hires = spark.createDataFrame(rows, HIRE_SCHEMA)
    customers = spark.createDataFrame([(1, 1, "F", "A", "3000")], SCHEMAS["customer_accounts"])
    staff = spark.createDataFrame([(1, "X")], SCHEMAS["staff"])
    cleaned, audit = cleaning.clean_hires(hires, customers, staff)
    got = {r.hire_id: r.total_hire_price for r in cleaned.collect()}
    assert got == {1: Decimal("40.00"), 2: Decimal("40.00"), 3: Decimal("15.00"), 5: Decimal("5.00"),
                   6: None, 7: Decimal("5.01"), 9: Decimal("0.00")}
    rules = sorted((r.rule, r.hire_id) for r in audit.collect())
    assert ("orphan_customer", 8) in rules and ("drop_reversed_period", 4) in rules
    assert ("repair_hire_total", 3) in rules and ("price_same_day", 3) in rules
    assert ("repair_hire_total", 6) not in rules


def test_half_cent_rounds_away_from_zero(spark):
    # 0.5 day x 0.01 x 1 = 0.005 -> 0.01; reversed by half a day -> -0.01
    rows = [hire(1, ts(2020, 1, 1), ts(2020, 1, 1, 12), unit="0.01", total="9.00"),
            hire(2, ts(2020, 1, 1, 12), ts(2020, 1, 1), unit="0.01", total="9.00")]
    repaired, _ = cleaning.repair_hire_totals(spark.createDataFrame(rows, HIRE_SCHEMA))
    assert {r.hire_id: r.total_hire_price for r in repaired.collect()} == {1: Decimal("0.01"),
                                                                           2: Decimal("-0.01")}


def test_purchase_order_matters(spark):
    rows = [(1, ts(2020, 1, 1), 1, 1, 1, -2, Decimal("5.00"), Decimal("10.00")),
            (2, ts(2020, 1, 1), 1, 1, 1, 3, Decimal("5.00"), Decimal("16.00")),
            (3, ts(2020, 1, 1), 1, 1, 1, 3, Decimal("5.00"), None)]
    cleaned, audit = cleaning.clean_purchases(spark.createDataFrame(rows, PURCHASE_SCHEMA), drop_ids=[3])
    got = {r.purchase_id: (r.quantity, r.total_price) for r in cleaned.collect()}
    assert got == {1: (2, Decimal("10.00")), 2: (3, Decimal("15.00"))}
    assert sorted((r.rule, r.purchase_id) for r in audit.collect()) == [
        ("drop_listed_purchase", 3), ("negate_negative_quantity", 1), ("repair_purchase_total", 2)]


def test_customer_type_and_category_repairs(spark):
    types = spark.createDataFrame([(1, "Business"), (3, "business"), (4, " business"), (5, None)],
                                  SCHEMAS["customer_types"])
    assert sorted(r.customer_type_id for r in cleaning.clean_customer_types(types).collect()) == [1, 4, 5]
    cats = spark.createDataFrame([(15, "null"), (15, "null"), (2, "NULL"), (3, None)], SCHEMAS["categories"])
    equip = spark.createDataFrame([(1, "a", 15), (2, "b", 15), (3, "c", 2)], SCHEMAS["equipment"])
    repaired, report = cleaning.repair_category_placeholder(cats, equip)
    assert sorted(repaired.collect(), key=str) == sorted(
        [(15, "Unknown"), (15, "Unknown"), (2, "NULL"), (3, None)], key=str)
    assert report.collect()[0].equipment_rows == 2
