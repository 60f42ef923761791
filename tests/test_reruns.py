"""Jobs that write tables replace them on a rerun instead of appending."""

from __future__ import annotations

from civitas.plans import cleaning, transit, warehouse
from tests.conftest import data_dir


def _counts(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_reruns_replace_written_tables(spark):
    folder = data_dir("sf0.001")
    for job in (cleaning.copy_working_tables_job, cleaning.clean_operational_tables_job,
                warehouse.build_star_schema_job, transit.load_gtfs_feed_job):
        first = _counts(job(spark, folder))
        second = _counts(job(spark, folder))
        assert first == second, job.__name__
