"""Columns that refer to another table's key, found from the values alone."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.sources.sinks import scratch_table
from civitas.sources.tables import SCHEMAS, Sources

#: Texts longer than this are compared by their SHA-256, so that long ones needn't be shuffled.
LONG_TEXT = 64


def column_values(name: str, df: DataFrame) -> DataFrame:
    """How often each value occurs in each text or whole-number column: ``name`` (table.column), ``value`` and ``n``.

    Numbers and texts are marked, so that they never match.
    """
    text = lambda c: F.concat(F.lit("t"), F.when(F.length(c) > LONG_TEXT, F.sha2(c, 256)).otherwise(F.col(c)))
    number = lambda c: F.concat(F.lit("n"), F.col(c).cast("string"))
    columns = [F.struct(F.lit(f"{name}.{c}").alias("name"), (text if kind == "string" else number)(f"`{c}`").alias("value"))
               for c, kind in df.dtypes if kind in ("string", "int", "bigint")]
    return (df.select(F.explode(F.array(*columns)).alias("c")).select("c.*").where("value IS NOT NULL")
            .groupBy("name", "value").agg(F.count("*").alias("n")))


def find_references(tables: Mapping[str, DataFrame], least_match: float = 0.9, least_distinct: float = 0.9) -> DataFrame:
    """Pairs of a ``child`` column and a ``parent`` key that holds nearly all its values, declared or not.

    A column is a key if its distinct values number ``least_distinct`` of the table's distinct rows or more. A child's
    rows with a value must find it in the parent in a share of ``least_match`` (``match_share``). ``parent_use`` is the
    share of the parent's values that the child has.

    All columns are compared at once: each value is brought together with the columns that have it. Values found in the
    same columns are summed up before pairs of columns are formed, so their number doesn't depend on the data.
    """
    values = scratch_table(reduce(DataFrame.union, (column_values(name, df) for name, df in tables.items())), "column-values")
    rows = reduce(DataFrame.union, (df.distinct().agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), "rows")
                                    for name, df in tables.items()))
    sizes = values.groupBy("name").agg(F.count("*").alias("distinct"), F.sum("n").alias("filled"))
    keys = (sizes.join(rows, F.substring_index("name", ".", 1) == F.col("table"))
            .where(F.col("distinct") >= least_distinct * F.col("rows")).select(F.col("name").alias("parent"), F.col("distinct").alias("parent_values")))
    holders = values.groupBy("value").agg(F.sort_array(F.collect_list(F.struct("name", "n"))).alias("found"))
    together = (holders.where(F.size("found") > 1).select(F.col("found.name").alias("parents"), F.explode("found").alias("child"))
                .groupBy("parents", "child.name").agg(F.sum("child.n").alias("matched"), F.count("*").alias("shared")))
    pairs = (together.select(F.col("name").alias("child"), F.explode("parents").alias("parent"), "matched", "shared").where("child <> parent")
             .groupBy("child", "parent").agg(F.sum("matched").alias("matched"), F.sum("shared").alias("shared")))
    return (pairs.join(keys, "parent").join(sizes.select(F.col("name").alias("child"), "filled"), "child")
            .select("child", "parent", (F.col("matched") / F.col("filled")).alias("match_share"),
                    (F.col("shared") / F.col("parent_values")).alias("parent_use"))
            .where(F.col("match_share") >= least_match))


def find_references_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return find_references({name: src.table(name) for name in SCHEMAS})
