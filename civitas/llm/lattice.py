"""Near-duplicate vectors by hashing random projections to the E8 lattice."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.components import connected_components
from civitas.llm.tables import source_table, stored

#: Components of more vectors than this are compared in blocks of about this size.
BLOCK = 2000
#: Numbers in a block when all vectors are compared: few blocks keep the copies low, small ones keep all cores busy.
WIDE_BLOCK, SMALL_BLOCK = 4_000_000, 1_000_000
#: Rows compared at once within a task.
TILE = 2000


@lru_cache(maxsize=1)
def roots() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a lattice point to its neighbours."""
    whole = []
    for (i, j), (a, b) in product(combinations(range(8), 2), product((1, -1), repeat=2)):
        whole.append([a * (k == i) + b * (k == j) for k in range(8)])
    half = [s for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(whole + half)


def nearest_d8(y: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates of even sum: an odd sum is mended where rounding cost most."""
    point = np.rint(y)
    odd, rows = point.sum(1) % 2 != 0, np.arange(len(y))
    worst = np.abs(y - point).argmax(1)
    point[rows, worst] += np.where(odd, np.where(y[rows, worst] >= point[rows, worst], 1, -1), 0)
    return point


def nearest_e8(y: np.ndarray) -> np.ndarray:
    """E8 is D8 and D8 moved by a half in every coordinate; the nearer of both nearest points wins."""
    a, b = nearest_d8(y), nearest_d8(y - 0.5) + 0.5
    return np.where((((y - a) ** 2).sum(1) <= ((y - b) ** 2).sum(1))[:, None], a, b)


def cell_ids(points: np.ndarray) -> np.ndarray:
    """A number for each lattice point."""
    factors = np.random.default_rng(8).integers(1, 2**62, 8) | 1
    return (points * 2).astype(np.int64) @ factors


def lattice_cells(unit: np.ndarray, table: int, scale: float, probes: int, seed: int) -> np.ndarray:
    """Per unit vector, its cell in a table and the ``probes`` neighbouring cells nearest to it."""
    size = unit.shape[1]
    turn = np.linalg.qr(np.random.default_rng([seed, table]).normal(size=(max(size, 8), max(size, 8))))[0][:size, :8]
    y = unit @ turn * (np.sqrt(max(size, 8) / 8) * scale)
    point = nearest_e8(y)
    near = np.argsort(-((y - point) @ roots().T), axis=1, kind="stable")[:, :probes]
    cells = [cell_ids(point)] + [cell_ids(point + roots()[near[:, k]]) for k in range(probes)]
    return np.stack(cells, 1)


def hash_vectors(vectors: DataFrame, tables: int, scale: float, probes: int, seed: int) -> DataFrame:
    """``id``, ``signs`` (64 signs of random projections) and per table ``t`` the ``cells``, its own first."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for size, rows in whole.groupby(whole["v"].map(len)):
                v = np.stack(rows["v"].to_numpy()).astype(float)
                v /= np.abs(v).max(1, keepdims=True)
                v /= np.linalg.norm(v, axis=1, keepdims=True)
                planes = np.random.default_rng([seed, 10_000]).normal(size=(size, 64))
                signs = np.packbits(v @ planes > 0, axis=1).view(">i8").ravel().astype(np.int64)
                for t in range(tables):
                    yield pd.DataFrame({"id": rows["id"].to_numpy(), "signs": signs, "t": t, "size": size,
                                        "cells": list(lattice_cells(v, t, scale, probes, seed))})

    return vectors.mapInPandas(run, "id bigint, signs bigint, t int, size int, cells array<bigint>")


def verified(pairs: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose cosine, in double precision, is at least ``least``."""
    cosine = F.expr("""aggregate(zip_with(va, vb, (x, y) -> x * y), 0D, (s, x) -> s + x)
        / sqrt(aggregate(va, 0D, (s, x) -> s + x * x)) / sqrt(aggregate(vb, 0D, (s, x) -> s + x * x))""")
    doubles = vectors.select("id", F.col("v").cast("array<double>").alias("v"))
    return (pairs.join(doubles.toDF("a", "va"), "a").join(doubles.toDF("b", "vb"), "b")
            .where(cosine >= least).select("a", "b"))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    v = np.stack(vectors.to_numpy()).astype(float)
    v /= np.abs(v).max(1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def block_pairs(members: DataFrame, key: str, blocks: Column) -> DataFrame:
    """``members`` once for every two blocks ``low`` <= ``high`` that take them in; ``part`` is their own block.

    The rows of each ``key`` are cut into ``blocks`` by a hash of the id, so that every two blocks can be compared in a
    task of their own.
    """
    sizes = stored(members.groupBy(key).agg(blocks.cast("int").alias("blocks")), "sizes")
    return (members.join(sizes, key)
            .withColumn("part", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
            .drop("blocks", "other"))


def count_links(members: DataFrame, least: float) -> DataFrame:
    """``id`` and ``n``, its links, for ``members`` (``id``, ``v``, ``root``), by comparing whole components.

    Only counts leave a task, never pairs.
    """
    rows = block_pairs(members.select("root", "id", "v"), "root", F.ceil(F.count("*") / BLOCK))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        v = unit_rows(group["v"])
        low = (group["part"] == group["low"]).to_numpy()
        if low.all():
            linked = v @ v.T >= least
            np.fill_diagonal(linked, False)
            return pd.DataFrame({"id": group["id"], "n": linked.sum(1)})
        linked = v[low] @ v[~low].T >= least
        n = np.zeros(len(group), np.int64)
        n[low], n[~low] = linked.sum(1), linked.sum(0)
        return pd.DataFrame({"id": group["id"], "n": n})

    return (rows.groupBy("root", "low", "high").applyInPandas(run, "id bigint, n bigint")
            .groupBy("id").agg(F.sum("n").alias("n")))


def links_between(members: DataFrame, least: float) -> DataFrame:
    """Links ``a``, ``b`` of cosine ``least`` or more between groups: at least one for every two groups that have any.

    ``members`` has ``id``, ``v`` and the ``root`` of its group. All vectors of a length are compared, in single
    precision first. The work grows with the square of their number, memory does not.
    """
    numbers = F.count("*") * F.first("size")
    rows = block_pairs(members.select("id", "v", "root", F.size("v").alias("size")), "size",
                       F.greatest(F.ceil(numbers / WIDE_BLOCK), F.least(F.lit(8), F.ceil(numbers / SMALL_BLOCK))))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        exact, ids = unit_rows(group["v"]), group["id"].to_numpy()
        rough, roots = exact.astype(np.float32), group["root"].to_numpy()
        own = (group["part"] == group["low"]).to_numpy()
        one, other = np.flatnonzero(own), np.flatnonzero(~own)
        within = not len(other) and group["low"].iloc[0] == group["high"].iloc[0]
        found = {}
        for i in range(0, len(one), TILE):
            a = one[i:i + TILE]
            for j in range(i, len(one), TILE) if within else range(0, len(other), TILE):
                b = (one if within else other)[j:j + TILE]
                near = rough[a] @ rough[b].T
                if near.max() < least - 1e-4 or not ((near >= least - 1e-4) & (roots[a][:, None] != roots[b])).any():
                    continue
                p, q = np.nonzero((exact[a] @ exact[b].T >= least) & (roots[a][:, None] != roots[b]))
                pairs = pd.DataFrame({"a": ids[a[p]], "b": ids[b[q]], "ra": roots[a[p]], "rb": roots[b[q]]})
                for pair in pairs.drop_duplicates(["ra", "rb"]).itertuples(index=False):
                    found.setdefault((min(pair.ra, pair.rb), max(pair.ra, pair.rb)), (pair.a, pair.b))
        return pd.DataFrame(list(found.values()), columns=["a", "b"], dtype="int64")

    return rows.groupBy("size", "low", "high").applyInPandas(run, "a bigint, b bigint")


def near_vectors(vectors: DataFrame, least: float = 0.9, tables: int = 8, scale: float = 2.5, probes: int = 12,
                 most_signs: int = 20, seed: int = 42) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every vector, over links of cosine ``least`` or more.

    In each table a vector lies in the cell of its nearest lattice point, and looks for others there and in
    the nearest neighbouring cells. First every vector is linked to the first one of its cell, which joins
    dense groups without pairing their members. Then cells are searched for members of other groups, one of
    each; pairs with more than ``most_signs`` of 64 random signs different are dropped unseen (at a cosine of
    0.9 nine differ on average). Last, the groups found so far are compared with each other in full, which joins those
    that no cell brought together. Every link is verified. The links of a vector are counted by comparing its
    whole component. ``scale`` sets how fine the cells are: more vectors want a larger one, and more tables.

    Vectors that are NULL, zero, or hold NULL or non-finite components have no links and are their own
    component, and so does a vector among vectors of other lengths. Rows that share a ``vec_id`` count as one.
    """
    rows = stored(vectors.groupBy(F.col("vec_id").cast("bigint").alias("id")).agg(F.min("embedding").alias("v")),
                  "vectors")
    sound = rows.where("""id IS NOT NULL AND v IS NOT NULL AND exists(v, x -> x <> 0)
        AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))""")
    cells = stored(hash_vectors(sound, tables, scale, probes, seed), "cells")
    own = cells.select("id", "signs", "t", "size", F.col("cells")[0].alias("cell"))
    heads = stored(own.groupBy("t", "size", "cell").agg(F.min("id").alias("b")), "heads")
    to_heads = own.join(heads, ["t", "size", "cell"]).where("id <> b").select(F.col("id").alias("a"), "b").distinct()
    links = stored(verified(to_heads, sound, least), "links")
    group = connected_components(links).withColumnRenamed("node", "id")
    grouped = stored(cells.join(group, "id", "left").withColumn("root", F.coalesce("root", "id")), "grouped")
    one = F.min(F.struct("id", "signs")).alias("one")
    there = (grouped.groupBy("t", "size", F.col("cells")[0].alias("cell"), "root").agg(one)
             .select("t", "size", "cell", F.col("root").alias("ra"), F.col("one.id").alias("a"),
                     F.col("one.signs").alias("sa")))
    here = (grouped.withColumn("cell", F.explode("cells")).groupBy("t", "size", "cell", "root").agg(one)
            .select("t", "size", "cell", F.col("root").alias("rb"), F.col("one.id").alias("b"),
                    F.col("one.signs").alias("sb")))
    between = (stored(there, "there").join(stored(here, "here"), ["t", "size", "cell"])
               .where((F.col("ra") != F.col("rb"))
                      & (F.bit_count(F.col("sa").bitwiseXOR(F.col("sb"))) <= most_signs))
               .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = links.unionByName(stored(verified(between, sound, least), "links"))
    found = stored(connected_components(links).withColumnRenamed("node", "id"), "found")
    members = sound.join(found, "id", "left").withColumn("root", F.coalesce("root", "id"))
    missed = stored(links_between(members, least), "links")
    if not missed.isEmpty():
        found = stored(connected_components(links.unionByName(missed)).withColumnRenamed("node", "id"), "found")
    smallest = stored(found.groupBy("root").agg(F.min("id").alias("component")), "smallest")
    counts = count_links(sound.join(found, "id"), least)
    return (rows.select("id").join(found.join(smallest, "root").join(counts, "id"), "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id")))


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding; the one with the smallest id of a group is kept."""
    return (near_vectors(source_table(spark, source_dir, "embeddings"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
