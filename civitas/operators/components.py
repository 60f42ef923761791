"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.sources.sinks import scratch_table


def connected_components(edges: DataFrame, stored: Callable[[DataFrame, str], DataFrame] = scratch_table) -> DataFrame:
    """Component of every node that has an edge: ``node``, ``root`` (one node of the component).

    ``edges`` has two columns of one type, ``a`` and ``b``; direction, repeats and self-loops don't matter.
    Each round points every node at the first of its neighbourhood (itself included) in a fixed
    random order and replaces the edges by the edges between those representatives. The graph shrinks
    by a constant factor a round on average, and by nearly all of a star at once. Neighbourhoods are
    only ever reduced to a minimum, which Spark combines before the shuffle, so a node with very many
    neighbours is no special case. ``stored`` writes the tables of each round.
    """
    pairs = edges.select("a", "b").where("a <> b")
    pairs = stored(pairs.union(pairs.select("b", "a")).distinct(), "edges")
    steps: list[DataFrame] = []
    while not pairs.isEmpty():
        first = F.min(F.struct(F.xxhash64("b").alias("rank"), F.col("b").alias("id")))
        own = F.struct(F.xxhash64("a").alias("rank"), F.col("a").alias("id"))
        step = stored(pairs.groupBy("a").agg(first.alias("first"))
                      .select(F.col("a").alias("node"), F.least("first", own)["id"].alias("root")), "roots")
        steps.append(step)
        pairs = stored(pairs.join(step.toDF("a", "ra"), "a").join(step.toDF("b", "rb"), "b")
                       .where("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b"))
                       .distinct(), "edges")
    if not steps:
        return pairs.toDF("node", "root")
    found = steps[0]
    for step in steps[1:]:
        found = (found.join(step.toDF("root", "next"), "root", "left")
                 .select("node", F.coalesce("next", "root").alias("root")))
    return found
