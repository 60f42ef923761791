"""Hard negatives: for an anchor and its best rows of the same label, the best rows of other labels just below them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.llm.tables import stored

#: Anchors and candidates that meet in one task, about.
PART, BLOCK = 4000, 4096
#: Anchors that fit the cluster centres at most, the ones with the smallest hashes.
SAMPLE = 4096
#: Members that walk a list together, and the candidates they look at in a step.
MEMBERS, STEP = 512, 1024
#: Scores count as no larger than this in either direction.
LARGEST = float(1 << 48)
NONE = np.iinfo(np.int64).min


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; a zero vector stays."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def anchor_centres(sample: np.ndarray, clusters: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of the directions in a sample, by spherical k-means."""
    sample = unit(sample)
    centres = sample[:min(clusters, max(1, len(sample) // 8))]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(1)
        centres = unit(np.stack([sample[nearest == k].sum(0) if (nearest == k).any() else c for k, c in enumerate(centres)]))
    return centres


def upper_bounds(candidates: np.ndarray, members: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """What the product of each candidate with any unit vector in the cone of the members is at most.

    The cone around the centre is as wide as the farthest member. A candidate outside is at least its own angle less
    the cone's away from all of them.
    """
    angle = lambda v: np.arccos(np.clip(unit(v) @ centre, -1, 1))
    length = np.linalg.norm(candidates, axis=1)
    return length * np.cos(np.clip(angle(candidates) - angle(members).max(), 0, np.pi)) + 1e-6 * length


def walk(members: np.ndarray, labels: np.ndarray, own: np.ndarray, ranges: np.ndarray, most: int, same: bool,
         vectors: np.ndarray, vector_labels: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The ``most`` best candidates of each member and score range, as keys: the score times the number of candidates, and the place from behind.

    Candidates are in ascending order of id, so of equal scores the earliest has the greatest key. ``own`` is a member's
    own place among them, or -1. All members follow the one list, in order of ``bounds``; a member leaves it once no
    later candidate can reach what it has found in each of its ranges, or their lower ends.
    """
    order = np.argsort(-bounds, kind="stable")
    best = np.full((len(members), ranges.shape[1], most), NONE)
    length, active = np.linalg.norm(members, axis=1), np.arange(len(members))
    for start in range(0, len(order), STEP):
        at = order[start:start + STEP]
        least = np.where(best[active, :, 0] == NONE, -np.inf, best[active, :, 0] // len(order))
        needed = np.maximum(least, ranges[active, :, 0]).min(1)
        active = active[bounds[at[0]] * length[active] + 1e-6 >= needed]
        if not len(active):
            break
        scores = np.clip(members[active] @ vectors[at].T, -LARGEST, LARGEST)
        fits = ((labels[active, None] == vector_labels[at]) == same) & (own[active, None] != at)
        keys = scores.astype(np.int64) * len(order) + (len(order) - 1 - at)
        for r in range(ranges.shape[1]):
            inside = fits & (scores >= ranges[active, r, :1]) & (scores <= ranges[active, r, 1:])
            both = np.hstack([best[active, r], np.where(inside, keys, NONE)])
            best[active, r] = np.sort(np.partition(both, -most, axis=1)[:, -most:], axis=1)
    return best


def matrix(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def search_block(centres: dict[int, np.ndarray], most: int, same: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search a block of candidates for a part of the anchors, cluster by cluster."""
    names = ["anchor", "range", "score", "id"]

    def run(anchors: pa.Table, block: pa.Table) -> pa.Table:
        found = [np.zeros((4, 0), np.int64)]
        if anchors.num_rows and block.num_rows:
            ids, vectors, labels = block["id"].to_numpy(), matrix(block, "v"), block["label"].to_numpy()
            order = np.argsort(ids)
            ids, vectors, labels = ids[order], vectors[order], labels[order]
            anchor, members, ranges = anchors["id"].to_numpy(), matrix(anchors, "v"), matrix(anchors, "ranges")
            place = np.searchsorted(ids, anchor)
            own = np.where(ids[np.minimum(place, len(ids) - 1)] == anchor, place, -1)
            around = centres[members.shape[1]]
            cluster = (members @ around.T).argmax(1)
            for k in np.unique(cluster):
                whole = np.flatnonzero(cluster == k)
                bounds = upper_bounds(vectors, members[whole], around[k])
                for at in range(0, len(whole), MEMBERS):
                    some = whole[at:at + MEMBERS]
                    best = walk(members[some], anchors["label"].to_numpy()[some], own[some],
                                ranges[some].reshape(len(some), -1, 2), most, same, vectors, labels, bounds)
                    m, r, j = np.nonzero(best != NONE)
                    keys = best[m, r, j]
                    found.append(np.stack([anchor[some[m]], r, keys // len(ids), ids[len(ids) - 1 - keys % len(ids)]]))
        return pa.table(list(np.concatenate(found, 1)), names)

    return run


def best_in_ranges(anchors: DataFrame, candidates: DataFrame, centres: dict[int, np.ndarray], most: int, same: bool) -> DataFrame:
    """The ``most`` best candidates in each score range of each anchor: ``anchor``, ``range``, ``rank``, ``score``, ``id``.

    ``anchors`` have ``ranges``, lowest and highest scores in turn. With ``same`` only rows of the anchor's label count,
    otherwise only those of others. Every part of the anchors meets every block of candidates in a task of its own.
    """
    parts, blocks = (max(1, -(-t.count() // size)) for t, size in ((anchors, PART), (candidates, BLOCK // 2)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("part", dealt(parts)).withColumn("block", every(blocks))
    right = candidates.withColumn("block", dealt(blocks)).withColumn("part", every(parts))
    keys = [F.size("v").alias("size"), "part", "block"]
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInArrow(search_block(centres, most, same), "anchor bigint, range bigint, score bigint, id bigint"))
    best = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, lowest: int = 50,
                   highest: int = 95, steps: int = 256, clusters: int = 16) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on ``vec_id``. Components are
    rounded down to whole ``steps`` of one, and a row's score is its product with the anchor, a whole number. Higher scores
    come first, then smaller ids. An anchor's positives are its first ``positives`` other rows of the same label. For
    each, the first ``negatives`` rows of other labels whose score is ``lowest`` to ``highest`` percent of the
    positive's are returned.

    Anchors are clustered around centres fitted on a bounded sample. For each cluster a block's candidates are sorted
    once by a bound on their scores, and all members walk that list until what is left can't change their result. So
    the result is exact; how far they walk depends on the data.

    Rows without id or label take no part, nor do vectors that are NULL, empty or hold NULL or non-finite components. Of rows that
    share an id only the smallest counts. Vectors of different lengths don't meet.
    """
    rows = stored(
        vectors.where("""vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0
            AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))""")
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(F.struct("label", "embedding")).alias("r"))
        .select("vec_id", F.col("r.label").cast("bigint").alias("label"),
                F.expr(f"transform(r.embedding, x -> double(floor({steps}D * x)))").alias("v")), "whole-vectors")
    anchors, candidates = (t.withColumnRenamed("vec_id", "id") for t in (rows.where(is_anchor), rows))
    sample: dict[int, list] = {}
    for r in anchors.select("v").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect():
        sample.setdefault(len(r.v), []).append(r.v)
    centres = {n: anchor_centres(np.array(v), clusters) for n, v in sample.items()}
    missing = anchors.select(F.size("v").alias("n")).distinct().where(~F.col("n").isin(list(centres))).collect() if centres else []
    centres |= {r.n: np.eye(1, r.n) for r in missing}

    anywhere = F.array(F.lit(float("-inf")), F.lit(float("inf")))
    first = stored(best_in_ranges(anchors.withColumn("ranges", anywhere), candidates, centres, positives, True), "positives")
    limits = F.expr(f"array(double(ceil({lowest} * score / 100)), double(floor({highest} * score / 100)))")
    ranges = first.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", limits.alias("r")))).alias("ranges"))
    # Every anchor has as many ranges; those of missing positives are empty.
    empty = F.array_repeat(F.array(F.lit(1.0), F.lit(0.0)), positives)
    filled = F.flatten(F.slice(F.concat("ranges.r", empty), 1, positives)).alias("ranges")
    asking = stored(anchors.join(ranges.withColumnRenamed("anchor", "id"), "id").select("id", "label", "v", filled), "asking")
    second = best_in_ranges(asking, candidates, centres, negatives, False)
    return (second.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
            .join(first.select("anchor", (F.col("rank") - 1).alias("range"), F.col("id").alias("positive_id"),
                               F.col("score").alias("positive_score")), ["anchor", "range"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
