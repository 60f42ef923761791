"""Facts brought up to date from changes against facts built anew, after random changes to the raw tables."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civitas.plans import refresh
from civitas.session import table_path
from civitas.sources.tables import Sources
from tests.conftest import data_dir

TABLES = ("purchases", "hires", "equipment", "customer_accounts", "staff")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def randomly_changed(src, seed):
    """A twentieth of the transactions gone and a twentieth dearer; some customers, staff and equipment altered or gone."""
    draw = lambda key: F.pmod(F.xxhash64(F.lit(seed), key), F.lit(40))
    some = lambda df, key, column, value: df.withColumn(column, F.when(draw(key) < 2, value).otherwise(F.col(column)).cast(df.schema[column].dataType))
    return refresh.SalesTables(
        purchases=some(src.purchases.where(draw("purchase_id") < 38), "purchase_id", "total_price", F.col("total_price") * 2),
        hires=some(src.hires.where(draw("hire_id") < 38), "hire_id", "end_date", F.col("start_date")),
        equipment=some(src.equipment, "equipment_id", "category_id", F.lit(3)).where(draw("equipment_id") < 39),
        customer_accounts=some(src.customer_accounts, "customer_id", "customer_type_id", F.lit(2)).where(draw("customer_id") < 39),
        staff=some(src.staff, "staff_id", "company_branch", F.lit(" eastfield ")).where((F.col("staff_id") != 2)))


@pytest.mark.parametrize(("scale", "seed"), [("sf0.001", 1), ("odd", 2)])
def test_refreshed_facts_equal_new_ones(spark, scale, seed):
    src = Sources(spark, data_dir(scale))
    before, after = refresh.SalesTables(**{t: src.table(t) for t in TABLES}), randomly_changed(src, seed)
    found = refresh.refresh_facts(spark, before, after, area := f"refresh-{scale}")
    for kind, keys in refresh.KEYS.items():
        old, new = (state.fact(kind, getattr(state, kind)) for state in (before, after))
        stored = refresh.read_fact(spark, table_path(spark, area, "refreshed", f"fact_{kind}"), new.schema.simpleString()[7:-1].replace(":", " "))
        assert rows(stored.select(*new.columns)) == rows(new)
        old_cells, new_cells = ({tuple(r)[:len(keys)]: tuple(r)[len(keys):] for r in df.collect()} for df in (old, new))
        none = (None, None, None)
        expected = Counter((*k, *new_cells.get(k, none), *old_cells.get(k, none)) for k in old_cells | new_cells
                           if new_cells.get(k) != old_cells.get(k))
        changed = found.where(F.col("fact") == kind).select(*keys, *refresh.MEASURES, *[f"old_{m}" for m in refresh.MEASURES])
        assert rows(changed) == expected and expected


def test_only_changed_months_are_written(spark):
    src = Sources(spark, data_dir("sf0.001"))
    before = refresh.SalesTables(**{t: src.table(t) for t in TABLES})
    month = F.date_format("purchase_date", "yyyyMM")
    gone = src.purchases.where(month != "202005")  # a month that loses all its cells
    after = refresh.SalesTables(**{t: src.table(t) for t in TABLES} | {"purchases": gone})
    fact = before.fact("purchases", before.purchases)
    path = table_path(spark, f"months-{random.random()}", "fact")
    refresh.write_table(fact, path, ["month_id"])
    files = lambda: {(d, f): os.path.getmtime(f"{d}/{f}") for d, _, names in os.walk(path) for f in names if f.startswith("part-")}
    earlier = files()
    changed = refresh.refresh_fact(refresh.fact_changes("purchases", before, after), path, refresh.KEYS["purchases"])
    assert {r.month_id for r in changed.collect()} == {202005}
    assert {d.rpartition("=")[2] for d, _ in set(earlier.items()) ^ set(files().items()) for d in [d[0]]} == {"202005"}
    stored = refresh.read_fact(spark, path, fact.schema.simpleString()[7:-1].replace(":", " "))
    assert rows(stored.select(*fact.columns)) == rows(fact.where("month_id <> 202005"))
