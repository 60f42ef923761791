"""Data profiles: per-column NULL counts and longest text, NULL counts of chosen columns,
and distinct value domains.

A profile of a table is one global aggregate (one scan, partial aggregates per task), turned into
one row per column with ``stack``; the tables' profiles are then stacked with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _union_all(spark: SparkSession, frames: list[DataFrame], schema: str) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column: position, short SQL type, NULL count, longest string (code points)."""
    aggs = []
    rows = []
    for pos, field in enumerate(df.schema.fields, start=1):
        col = F.col(f"`{field.name}`")
        aggs.append(F.count_if(col.isNull()).cast("bigint").alias(f"n{pos}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.max(F.char_length(col)).cast("int").alias(f"m{pos}"))
            length = F.col(f"m{pos}")
        else:
            length = F.lit(None).cast("int")
        rows.append(F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(pos).cast("int").alias("column_position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col(f"n{pos}").alias("null_count"),
            length.alias("max_length"),
        ))
    return (df.agg(*aggs)
            .select(F.explode(F.array(*rows)).alias("c"))
            .select(F.lit(name).alias("table_name"), "c.*"))


def column_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union_all(
        spark, [table_profile(name, df) for name, df in tables.items()],
        "table_name string, column_name string, column_position int, data_type string, "
        "null_count bigint, max_length int")


def null_counts(spark: SparkSession, tables: Mapping[str, DataFrame],
                columns: Sequence[tuple[str, str]]) -> DataFrame:
    """NULL row counts for the given (table, column) pairs; one scan per table."""
    by_table: dict[str, list[str]] = {}
    for table, column in columns:
        by_table.setdefault(table, []).append(column)
    frames = []
    for table, cols in by_table.items():
        df = tables[table]
        agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
        frames.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols
        ])).alias("c")).select(F.lit(table).alias("table_name"), "c.column_name", "c.null_rows"))
    return _union_all(spark, frames, "table_name string, column_name string, null_rows bigint")


def value_domains(spark: SparkSession, columns: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Distinct stored values (NULL included once) of each (table, column, frame)."""
    frames = [df.select(F.col(column).cast("string").alias("value")).distinct()
              .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value")
              for table, column, df in columns]
    return _union_all(spark, frames, "table_name string, column_name string, value string")
