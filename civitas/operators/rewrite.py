"""Conditional UPDATE and DELETE over immutable DataFrames.

SQL ``UPDATE ... WHERE p`` and ``DELETE ... WHERE p`` act only on rows where ``p`` is TRUE; a NULL
predicate leaves the row alone. Both operators keep that rule, so a row with a NULL total is neither
repaired nor deleted by a comparison on the total.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_true(cond: Column) -> Column:
    """TRUE only where ``cond`` is TRUE (NULL counts as FALSE)."""
    return F.coalesce(cond, F.lit(False))


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns to new values on rows where ``cond`` is TRUE, in one projection.

    All right-hand sides see the row as it was before the update, as in SQL.
    """
    hit = is_true(cond)
    return df.withColumns({
        name: F.when(hit, value).otherwise(F.col(name)).cast(df.schema[name].dataType)
        for name, value in assignments.items()
    })


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is TRUE."""
    return df.filter(~is_true(cond))
