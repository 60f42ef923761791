"""Written tables: stable places, results that stay readable, empty tables and failed loads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from civitas.plans import accessibility, cleaning, warehouse
from civitas.session import table_path, work_dir
from civitas.sources.sinks import write_work_table, write_work_tables
from tests.conftest import data_dir


def test_default_folder_is_the_same_in_every_session(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default=None: default)
    checkpoints = spark.sparkContext.getCheckpointDir()
    assert work_dir(spark) == os.path.dirname(checkpoints) + "/civitas"


def test_earlier_result_stays_readable(spark):
    first = write_work_table(spark, spark.range(3), "swap", "t")
    second = write_work_table(spark, spark.range(5), "swap", "t")
    assert (first.count(), second.count()) == (3, 5)
    assert spark.read.parquet(table_path(spark, "swap", "t")).count() == 5


def test_failed_load_leaves_earlier_tables(spark):
    write_work_tables(spark, {"a": spark.range(1), "b": spark.range(1)}, "load")
    bad = spark.range(2).select(F.raise_error(F.lit("made up for the test")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        write_work_tables(spark, {"a": spark.range(9), "b": bad}, "load")
    assert [spark.read.parquet(table_path(spark, "load", t)).count() for t in "ab"] == [1, 1]


def test_empty_partitioned_table_reads_back(spark):
    empty = spark.range(0).withColumn("month_id", F.lit(1))
    written = write_work_table(spark, empty, "empty", "fact", partition_by=["month_id"])
    assert (written.columns, written.count()) == (["id", "month_id"], 0)


def test_star_schema_without_purchases(spark, tmp_path):
    source = data_dir("sf0.001")
    for name in ("categories", "customer_types", "customer_accounts", "equipment", "staff", "hires"):
        os.symlink(f"{source}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{source}/purchases.parquet").limit(0).write.parquet(str(tmp_path / "purchases.parquet"))
    rows = {r[0]: r[1] for r in warehouse.build_star_schema_job(spark, str(tmp_path)).collect()}
    assert len(rows) == 7 and rows["fact_purchases_agg"] == 0


def test_cleaning_writes_the_audit_reports(spark):
    source = data_dir("sf0.001")
    cleaning.clean_operational_tables_job(spark, source).collect()
    area = cleaning.Sources(spark, source).area
    for report in ("null_keys", "duplicate_keys", "value_domains", "orphans"):
        assert spark.read.parquet(table_path(spark, area, "audit", report)).count() > 0


def test_coverage_in_degrees_and_metres(spark):
    rows = accessibility.degree_based_coverage_job(spark, data_dir("sf0.01")).collect()
    plain = {r[0]: r[1] for r in accessibility.block_coverage_400m_job(spark, data_dir("sf0.01")).collect()}
    assert {r.mb_code21: r.covered_metres for r in rows} == plain
    assert all(r.covered_degrees or not r.covered_metres for r in rows)
