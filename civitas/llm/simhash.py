"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.components import connected_components
from civitas.llm.tables import source_table, stored

BITS = 64
MAX_BITS = 2


def simhash(text: bytes, width: int = 3, seed: int = 42) -> int:
    """Fingerprint of a text: bit i is set if it is set in over half of the shingles' hashes.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; shingles are ``width`` words
    joined by spaces, repeats included. A shorter text is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - width + 1)
    last = ends[width - 1:] if len(words) >= width else ends[-1:]
    hashed = np.array([xxhash.xxh64_intdigest(line[a:b], seed) for a, b in
                       zip(starts[:n].tolist(), last.tolist(), strict=True)], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, 1 << 14):
        ones += np.unpackbits(hashed[at:at + (1 << 14)].view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, width: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed 64-bit number; NULL text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_buffer().to_pybytes() if t.is_valid else b"", width, seed) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.int64())], ["doc_id", "fp"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, fp bigint")


def _flips(bits: range) -> F.Column:
    """No change, or one of the given bits changed."""
    masks = [0] + [(1 << b) - (1 << BITS if b == BITS - 1 else 0) for b in bits]
    return F.array(*[F.lit(m).cast("bigint") for m in masks])


def _keys(start: int, mask: int, flips: F.Column) -> F.Column:
    """The chain's bits after each of the changes, marked with the chain's first segment."""
    bits = F.lit(mask).cast("bigint")
    return F.transform(flips, lambda flip: F.struct(
        F.lit(start).alias("start"), F.col("fp").bitwiseXOR(flip).bitwiseAND(bits).alias("bits")))


def chain_candidates(prints: DataFrame, segments: int, length: int) -> DataFrame:
    """Of distinct fingerprints ``fp``, those that could have a partner by a chain of ``length`` segments.

    The bits form a ring of ``segments`` segments. If two fingerprints differ in at most k bits, then
    from some segment on, every chain of l consecutive segments holds at most ``k * l / segments``
    differences. With a budget of 0 the chain's bits themselves must be shared; with a budget of 1 the
    partners share them after changing at most one bit of the part that the previous budget left open.
    Either way it is enough to know that a key has two different fingerprints, so no pairs are built.
    """
    edges = [round(i * BITS / segments) for i in range(segments + 1)]
    exact = (segments - 1) // MAX_BITS
    keys = []
    for start in range(segments):
        chain = [b for s in range(start, start + length) for b in range(edges[s % segments], edges[s % segments + 1])]
        free = [b for s in range(start + exact, start + length)
                for b in range(edges[s % segments], edges[s % segments + 1])]
        mask = sum(1 << b for b in chain)
        mask -= (1 << BITS) if mask >> (BITS - 1) else 0
        keys.append(_keys(start, mask, _flips(free)))
    keyed = prints.select("fp", F.explode(F.flatten(F.array(*keys))).alias("key")).select("fp", "key.*")
    shared = (keyed.groupBy("start", "bits").agg(F.min("fp").alias("low"), F.max("fp").alias("high"))
              .where("low < high").select("start", "bits"))
    return keyed.join(stored(shared, "chains"), ["start", "bits"], "left_semi").select("fp").distinct()


def near_fingerprints(prints: DataFrame, segments: int = 7) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints at two or fewer differing bits.

    Chains with a budget of 0, then those with a budget of 1, leave few candidates. The full check then
    uses that two fingerprints are within two bits exactly if some value is within one bit of both. At
    most 65 fingerprints are within one bit of a value, so each value's group is small however dense the
    data, and linking its members to one of them keeps all links' components.
    """
    exact = (segments - 1) // MAX_BITS
    left = stored(chain_candidates(prints, segments, exact), "candidates")
    left = stored(chain_candidates(left, segments, segments - 1), "candidates")
    around = left.select("fp", F.explode(_flips(range(BITS))).alias("flip"))
    groups = (around.groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"))
              .agg(F.sort_array(F.collect_list("fp")).alias("near")).where(F.size("near") > 1))
    return groups.select(F.col("near")[0].alias("a"), F.explode(F.slice("near", 2, BITS)).alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``: the smallest ``doc_id`` reachable over near fingerprints.

    Documents with one fingerprint are taken together first, so thousands of copies are one row of the
    search. NULL and empty texts share fingerprint 0 and link like any others. Repeated rows are
    returned as often as they occur; a component of rows without ``doc_id`` has none itself.
    """
    rows = stored(fingerprints(docs, width, seed), "fingerprints")
    groups = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "prints")
    roots = connected_components(near_fingerprints(groups.select("fp")))
    rooted = stored(groups.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
                    .select("fp", "first", F.coalesce("root", "fp").alias("root")), "rooted")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = stored(rooted.join(smallest, "root").select("fp", "component_id"), "members")
    return rows.join(members, "fp").select("doc_id", "fp", "component_id")


def simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document as 16 hex digits, and the near-duplicate group it belongs to."""
    found = near_duplicates(source_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
