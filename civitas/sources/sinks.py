"""Writing tables into the work area and counting rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.session import ensure_checkpoint_dir, scratch_path, table_path


def write_table(df: DataFrame, path: str, partition_by: Iterable[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing what was there) and return the written table.

    Reading the result back cuts the lineage: later steps start from the files, so a lost executor
    recomputes nothing upstream of the write.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a scratch folder of its own and read back."""
    return write_table(df, scratch_path(df.sparkSession, name))


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that this library created earlier in the same run.

    Only ever called with paths from ``civitas.session.scratch_path``, never with a path that came
    from an argument, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into the session's checkpoint folder.

    Used for inputs that a join reads several times (grid cells, level list, final left join), so
    their upstream joins and aggregates run once and a lost executor does not recompute them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_work_table(spark: SparkSession, df: DataFrame, *name: str,
                     partition_by: Iterable[str] | None = None) -> DataFrame:
    """Write ``df`` under the session's work area, e.g. ``("clean", "hires")``."""
    return write_work_tables(spark, {name[-1]: df}, *name[:-1],
                             partition_by={name[-1]: partition_by or ()})[name[-1]]


def run_concurrently(tasks: Mapping[str, Callable[[], DataFrame]], workers: int = 4) -> dict[str, DataFrame]:
    """Run independent write steps from a few threads so their Spark jobs overlap.

    Each task writes one table and returns it; Spark's scheduler runs the jobs side by side,
    which keeps executors busy when single tables are too small to fill the cluster.
    """
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def write_work_tables(spark: SparkSession, tables: Mapping[str, DataFrame], *area: str,
                      partition_by: Mapping[str, Iterable[str]] | None = None) -> dict[str, DataFrame]:
    """Write several tables under ``<work>/<area>/<name>`` concurrently, replacing earlier ones.

    Every table is first computed into a folder of this run. Only when all have succeeded are they copied
    over the earlier tables, so a failure leaves those as they were. The returned tables read the run's own
    folder: they stay readable when a later job replaces the tables, and an empty one keeps its columns.
    """
    parts, run = partition_by or {}, scratch_path(spark, "-".join(area) or "tables")

    def compute(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    done = run_concurrently({name: partial(compute, name, df) for name, df in tables.items()})
    run_concurrently({name: partial(write_table, df, table_path(spark, *area, name), parts.get(name))
                      for name, df in done.items()})
    return done


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame],
               count_column: str = "row_count") -> DataFrame:
    """One row per named table with its row count, as a single lazy result.

    Each count is a global aggregate (partial counts per task, one tiny final merge), so the union of
    them costs one scan per table and never gathers rows anywhere.
    """
    parts = [df.agg(F.count(F.lit(1)).alias(count_column))
             .select(F.lit(name).alias("table_name"), F.col(count_column))
             for name, df in tables.items()]
    if not parts:
        return spark.createDataFrame([], f"table_name string, {count_column} bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def snapshot(spark: SparkSession, tables: Mapping[str, DataFrame], *area: str) -> DataFrame:
    """Copy each table unchanged into ``<work>/<area>/<name>`` and count the written copies."""
    return row_counts(spark, write_work_tables(spark, tables, *area))
