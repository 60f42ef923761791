"""Intermediate tables in the session's shared folder, and the raw tables of a source folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.session import scratch_path

_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work area and return the written table.

    Later steps start from the files: what was computed is computed once, a lost executor costs only
    the tasks it ran, and Spark plans the next joins with the table's real size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    if (paths := _noted.get()) is not None:
        paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def noted_tables() -> Iterator[list[str]]:
    """Note the paths of the tables that ``stored`` writes meanwhile, so that they can be deleted later."""
    paths: list[str] = []
    token = _noted.set(paths)
    try:
        yield paths
    finally:
        _noted.reset(token)


def delete_noted(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables noted by ``noted_tables`` once nothing reads them any more."""
    while paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def possible_matches(rows: DataFrame, key: Column, wanted: Column, others: DataFrame, remainders: int = 1 << 20) -> DataFrame:
    """The ``rows`` whose ``key`` may equal some ``wanted`` one of ``others``, so that a join has less to shuffle.

    Keys are compared by a remainder of their hash. There are few remainders however large the tables are, so the
    set of them can be broadcast. The more keys are wanted, the more other rows pass.
    """
    remainder = lambda c: F.pmod(F.xxhash64(c), F.lit(remainders)).cast("int")
    found = others.select(remainder(wanted).alias("remainder")).distinct()
    return rows.join(F.broadcast(found), remainder(key) == found["remainder"], "left_semi")


def source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")
