"""Key audits: NOT IN membership, orphans, duplicate keys and constraint violation counts.

Every test is an equi-join against the parent keys plus, where SQL's NULL rules need it,
a one-row summary of the parent (row count, whether it holds a NULL). The summary is a global
aggregate, so it is always one row and safe to broadcast whatever the parent's size; the key side
is an ordinary join that Spark may broadcast (by its size statistics) or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _parent_keys(parent: DataFrame, pk: str, alias: str) -> DataFrame:
    """The distinct non-NULL keys with a hit mark.

    They are grouped inside a struct. That way Spark deals them anew for the join instead of keeping the grouping's
    partitions, and only then can it split the rows of a frequent child key.
    """
    return (parent.where(F.col(pk).isNotNull()).groupBy(F.struct(F.col(pk).alias("key")).alias("_of")).agg(F.lit(True).alias(alias + "_hit"))
            .select(F.col("_of.key").alias(alias), alias + "_hit"))


def _parent_summary(parent: DataFrame, pk: str, prefix: str) -> DataFrame:
    return parent.agg(
        F.count(F.lit(1)).alias(prefix + "_rows"),
        F.max(F.col(pk).isNull().cast("int")).alias(prefix + "_nulls"),
    )


def with_not_in_flag(child: DataFrame, fk: str, parent: DataFrame, pk: str, flag: str) -> DataFrame:
    """Add boolean ``flag`` = ``child.fk NOT IN (SELECT pk FROM parent)`` under SQL semantics.

    TRUE for every row when the parent is empty; never TRUE when the parent holds a NULL; NULL
    (so not TRUE) for a NULL child key otherwise; else TRUE exactly when the key is absent.
    """
    tag = "_" + flag
    keys = _parent_keys(parent, pk, tag + "_key")
    summary = _parent_summary(parent, pk, tag)
    joined = (child.join(keys, child[fk] == keys[tag + "_key"], "left")
              .crossJoin(F.broadcast(summary)))
    absent = F.col(tag + "_key_hit").isNull()
    value = ((F.col(tag + "_rows") == 0)
             | ((F.coalesce(F.col(tag + "_nulls"), F.lit(0)) == 0) & F.col(fk).isNotNull() & absent))
    return joined.withColumn(flag, value).drop(tag + "_key", tag + "_key_hit", tag + "_rows",
                                               tag + "_nulls")


def orphan_rows(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL key is absent from the parent's non-NULL keys.

    When the parent is empty every child row is an orphan, NULL keys included.
    """
    tag = "_orphan"
    keys = parent.select(F.col(pk).alias(tag + "_key")).where(F.col(tag + "_key").isNotNull())
    summary = parent.agg(F.count(F.lit(1)).alias(tag + "_rows"))
    missing = child.join(keys, child[fk] == keys[tag + "_key"], "left_anti")
    return (missing.crossJoin(F.broadcast(summary))
            .filter(F.col(fk).isNotNull() | (F.col(tag + "_rows") == 0))
            .drop(tag + "_rows"))


def count_fk_violations(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """One row, ``violations``: child rows with a non-NULL key equal to no non-NULL parent key."""
    keys = parent.select(F.col(pk).alias("_fk_key")).where(F.col("_fk_key").isNotNull())
    return (child.where(F.col(fk).isNotNull())
            .join(keys, child[fk] == keys["_fk_key"], "left_anti")
            .agg(F.count(F.lit(1)).alias("violations")))


def count_duplicate_key_rows(df: DataFrame, key: str | list[str],
                             require: Column | None = None) -> DataFrame:
    """One row, ``violations``: rows whose (non-NULL) key occurs on two or more rows.

    The per-key counts are a partial-then-final aggregate, so a hot key costs one counter per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    base = df.select(*keys)
    if require is not None:
        base = base.where(require)
    else:
        base = base.where(F.col(keys[0]).isNotNull())
    return (base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= 2)
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")))


def count_null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).cast("bigint").alias("violations"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys (non-NULL) on two or more rows: ``key_value``, ``row_count``, ``distinct_rows``.

    The keys alone show which are repeated. Only rows with one of those are then compared as a whole: they are
    counted by a grouping on every column (map-side combined), then regrouped by key.
    """
    repeated = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_rows")).where("_rows > 1")
    whole = (df.join(repeated, F.col(key) == F.col("_key"), "left_semi")
             .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")))
    return (whole.groupBy(F.col(key).alias("key_value"))
            .agg(F.sum("_copies").cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
            .where(F.col("row_count") >= 2))
