"""Removing lines that repeat an earlier line up to a few edits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.tables import possible_matches, source_table, stored

MAX_EDITS = 2
MIN_CHARS = 30
#: Bits of a line's mark that come from its hash.
HASH_BITS = 24


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and length of the ``edits + 1`` even segments of a line; the last ones take the rest."""
    size, longer = divmod(length, edits + 1)
    out, at = [], 0
    for i in range(edits + 1):
        n = size + (i > edits - longer)
        out.append((at, n))
        at += n
    return out


@lru_cache(maxsize=20_000)
def key_places(length: int, edits: int = MAX_EDITS) -> list[tuple[int, int, int]]:
    """Where a line of this length has its keys: start, end and seed. Its own ``edits + 1`` segments come first.

    These are the keys under which an equally long or shorter line within ``edits`` edits must be found: one of the
    shorter line's own segments. That many edits leave one of them untouched. It stands where the edits before it and
    those after it could have moved it, which leaves a few starts for each length and segment.
    """
    own = [(a, a + n, length * (edits + 1) + i) for i, (a, n) in enumerate(segments(length, edits))]
    probes = []
    for short in range(length - edits, length + 1):
        moved = length - short
        for i, (a, n) in enumerate(segments(short, edits)):
            first = max(0, a - i, a + moved - (edits - i))
            last = min(length - n, a + i, a + moved + (edits - i))
            probes += [(s, s + n, short * (edits + 1) + i) for s in range(first, last + 1)]
    return own + [place for place in probes if place not in own]


def line_marks(lines: list[str], hashes: np.ndarray) -> np.ndarray:
    """Per line a bit for each of 40 classes of character pairs, whether it has an odd number of them, and 24 bits of its hash.

    An edit adds and removes at most four pairs in all, so it changes at most four of the 40 bits. Equal marks mean
    equal lines among those that share a key. Running parities of all lines together give those of each as a
    difference. Lines have two characters at least.
    """
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "replace"), np.uint32)
    mixed = codes[:-1] * np.uint32(0x9E3779B1)
    mixed += codes[1:]
    mixed *= np.uint32(0x85EBCA6B)
    mixed >>= np.uint32(16)
    mixed *= np.uint32(40)
    mixed >>= np.uint32(16)
    running = np.zeros(len(codes), np.uint64)
    np.take(np.uint64(1) << np.arange(HASH_BITS, 64, dtype=np.uint64), mixed, out=running[1:], mode="clip")
    np.bitwise_xor.accumulate(running, out=running)
    ends = np.cumsum([len(line) for line in lines])
    return (running[ends - 1] ^ running[np.concatenate(([0], ends[:-1]))] | hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)


def key_lists(lines: list[str], edits: int = MAX_EDITS) -> pa.ListArray:
    """The keys of each line."""
    places, hashed = [key_places(len(line), edits) for line in lines], xxhash.xxh64_intdigest
    keys = np.array([hashed(line[a:b], seed) for line, at in zip(lines, places, strict=True) for a, b, seed in at], np.uint64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, places)]), pa.int32()), pa.array(keys.view(np.int64)))


def within_edits(a: str, b: str, edits: int = MAX_EDITS) -> bool:
    """Whether at most ``edits`` insertions, deletions and substitutions turn ``a`` into ``b``.

    Only the ``2 * edits + 1`` diagonals around the main one matter. ``reached[e]`` holds, a bit each, those
    on which e edits get as far as the current character of ``b``; all move on together by bit operations.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    band = (1 << (2 * edits + 1)) - 1
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << (i + edits)
    reached = [1 << edits]
    for _ in range(edits):
        reached.append((reached[-1] | reached[-1] << 1) & band)
    for j, c in enumerate(b):
        same = places.get(c, 0) >> j & band
        before = reached
        reached = [before[0] & same]
        for e in range(1, edits + 1):
            reached.append((before[e] & same | before[e - 1] | before[e - 1] >> 1 | reached[e - 1] << 1) & band)
        if not reached[edits]:
            return False
    return bool(reached[edits] >> (len(a) - len(b) + edits) & 1)


def line_keys(docs: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """``doc_id``, ``line_no``, ``line`` (a hash), ``mark`` and ``keys`` of every line that isn't blank.

    Lines under ``min_chars`` characters have no keys, and of equal lines that a task reads only the first has some,
    unless an earlier one follows or very many others lie between.
    """
    names = ["doc_id", "line_no", "line", "mark", "keys"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple] = {}
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                part = whole.slice(at, 500)
                ids = part["doc_id"].to_pylist()
                found = [(doc, n, line) for doc, text in enumerate(part["text"].to_pylist())
                         for n, line in enumerate((text or "").split("\n")) if line and not line.isspace()]
                if not found:
                    continue
                docs_at, numbers, lines = map(list, zip(*found, strict=True))
                hashes = np.array([xxhash.xxh64_intdigest(x) for x in lines], np.uint64)
                searched = np.zeros(len(lines), bool)
                for i, (doc, n, line) in enumerate(found):
                    if len(line) >= max(min_chars, edits + 2) and ((h := int(hashes[i])) not in seen or (ids[doc], n) < seen[h]):
                        seen[h], searched[i] = (ids[doc], n), True
                if len(seen) > 200_000:
                    seen.clear()
                place = pa.array(np.cumsum(searched) - 1, mask=~searched)
                first = [x for x, s in zip(lines, searched, strict=True) if s]
                keys = [c.take(place) for c in (pa.array(line_marks(first, hashes[searched])), key_lists(first, edits))] if first else [
                    pa.nulls(len(lines), t) for t in (pa.int64(), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(docs_at)), pa.array(numbers, pa.int32()),
                                                  pa.array(hashes.view(np.int64)), *keys], names)

    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, line_no int, line bigint, mark bigint, keys array<bigint>")


def near_in_order(keyed: DataFrame, edits: int, nearest: int) -> DataFrame:
    """Candidate pairs among the ``nearest`` lines before each one with the same key: ``doc_id``, ``line_no``, ``d``, ``n``.

    ``keyed`` has a row for each key of a line. They are dealt and sorted by key and place, so a key with very many
    lines spreads over several tasks. A line with more lines before it gets a row without ``d`` and ``n``. Of equal
    lines only the first counts.
    """
    names = ["doc_id", "line_no", "d", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, before = None, None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if before is None else [before, batch])
            new, key = rows.num_rows - batch.num_rows, rows["key"].to_numpy()
            first = key[0] if first is None else first
            kept, shared = np.ones(len(key), bool), np.flatnonzero(np.append(False, key[1:] == key[:-1]))
            shared = np.union1d(shared, shared - 1).astype(int)
            kept[shared] = ~pd.DataFrame({"key": key[shared], "mark": rows["mark"].to_numpy()[shared]}).duplicated().to_numpy()
            new, rows = kept[:new].sum(), rows.filter(pa.array(kept)).combine_chunks()
            key, mark, own = (rows[c].to_numpy() for c in ("key", "mark", "own"))
            size = len(key)
            late, early = [np.flatnonzero(key[new:] == first) + new], [None]  # lines before these may be in another task
            for step in range(1, min(nearest, size - 1) + 2):
                at = np.arange(max(step, new), size)
                at = at[key[at] == key[at - step]]
                if step <= nearest:
                    apart = np.bitwise_count((mark[at] ^ mark[at - step]).view(np.uint64) >> np.uint64(HASH_BITS))
                    at = at[(own[at] | own[at - step]) & (apart <= 4 * edits)]
                late.append(at)
                early.append(at - step if step <= nearest else None)
            early = pa.concat_arrays([pa.nulls(len(b), pa.int64()) if a is None else pa.array(a, pa.int64())
                                      for a, b in zip(early, late, strict=True)])
            yield pa.RecordBatch.from_arrays([rows[c].combine_chunks().take(i) for i in (pa.array(np.concatenate(late)), early)
                                              for c in ("doc_id", "line_no")], names)
            before = rows.slice(max(0, size - nearest - 1)).to_batches()[0]

    order, kind = ["key", "doc_id", "line_no"], dict(keyed.dtypes)["doc_id"]
    parts = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (keyed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
            .mapInArrow(run, f"doc_id {kind}, line_no int, d {kind}, n int").distinct())


def verified_late(pairs: DataFrame, docs: DataFrame, edits: int) -> DataFrame:
    """``doc_id`` and ``line_no`` of the lines within ``edits`` edits of the line ``d``, ``n`` that they are paired with."""
    wanted = pairs.select("doc_id", "line_no").union(pairs.select("d", "n")).distinct()
    per_doc = wanted.groupBy("doc_id").agg(F.collect_list("line_no").alias("at")).toDF("d", "at")
    read = possible_matches(docs.select("doc_id", "text"), F.col("doc_id"), F.col("d"), per_doc)
    texts = stored(read.join(per_doc, F.col("doc_id") == F.col("d"))
                   .select("doc_id", F.split("text", "\n").alias("lines"), F.explode("at").alias("line_no"))
                   .groupBy("doc_id", "line_no").agg(F.first(F.get("lines", F.col("line_no"))).alias("text")), "line-texts")

    @F.pandas_udf("boolean")
    def near(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([within_edits(a, b, edits) for a, b in zip(x, y, strict=True)], dtype=bool)

    return (pairs.join(texts.toDF("doc_id", "line_no", "later"), ["doc_id", "line_no"])
            .join(texts.toDF("d", "n", "earlier"), ["d", "n"]).where(near("later", "earlier")).select("doc_id", "line_no").distinct())


def late_lines(lines: DataFrame, docs: DataFrame, edits: int, nearest: int) -> DataFrame:
    """``doc_id`` and ``line_no`` of the lines that have an earlier one within ``edits`` edits.

    One such line is enough, and among many similar lines it is usually close. So lines are first compared with the
    nearest ones before them that share a key, and with all of these only if that neither settles them nor
    was all there is. Lines that differ in more parities than the edits can change are never compared.
    """
    place = ["doc_id", "line_no"]
    keyed = (lines.where("keys IS NOT NULL").select(*place, "mark", F.posexplode(F.array_distinct("keys")).alias("pos", "key"))
             .select(*place, "mark", "key", (F.col("pos") <= edits).alias("own")))
    pairs = stored(near_in_order(keyed, edits, nearest), "line-pairs")
    late = stored(verified_late(pairs.where("d IS NOT NULL"), docs, edits), "late-lines")
    unsettled = stored(pairs.where("d IS NULL").select(*place).distinct().join(late, place, "left_anti"), "unsettled-lines")
    if unsettled.isEmpty():
        return late
    apart = F.bit_count(F.shiftrightunsigned(F.col("mark").bitwiseXOR(F.col("m")), HASH_BITS))
    asked = stored(possible_matches(keyed, F.col("doc_id"), F.col("doc_id"), unsettled).join(unsettled, place), "unsettled-keys")
    known = possible_matches(keyed, F.col("key"), F.col("key"), asked).toDF("d", "n", "m", "key", "first")
    every = (asked.join(known, "key")
             .where((F.struct("d", "n") < F.struct(*place)) & (F.col("own") | F.col("first"))
                   & (F.col("mark") != F.col("m")) & (apart <= 4 * edits))
             .select(*place, "d", "n").distinct())
    return late.union(verified_late(stored(every, "line-pairs"), docs, edits))


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS, nearest: int = 8) -> DataFrame:
    """Lines to remove: ``doc_id``, ``line_no`` (from 0) and ``exact``, whether an equal line came first.

    A line goes if an equal one, or one within ``edits`` edits, stands earlier: in a document with a smaller
    ``doc_id``, or further up in the same. Lines under ``min_chars`` characters go only if an equal one does,
    since a few edits make another line of them. Blank lines always stay. NULL texts have no lines, and documents
    without ``doc_id`` are left out. Rows that repeat a document wholly count as one document.
    """
    docs = docs.select("doc_id", "text")
    lines = stored(line_keys(docs, edits, min_chars), "lines")
    place = F.struct("doc_id", "line_no")
    firsts = (lines.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
              .select("line", "first"))
    exact = lines.select("doc_id", "line_no", "line").join(firsts, "line").where(place > F.col("first"))
    late = late_lines(lines, docs, edits, nearest)
    return (exact.select("doc_id", "line_no", F.lit(True).alias("exact"))
            .union(late.select("doc_id", "line_no", F.lit(False)))
            .groupBy("doc_id", "line_no").agg(F.max("exact").alias("exact")))


def without_repeated_lines(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; other columns and all rows stay."""
    gone = stored(repeated_lines(docs, **settings).groupBy("doc_id").agg(F.collect_set("line_no").alias("numbers")), "removed-lines")
    kept = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda line, i: ~F.array_contains(gone["numbers"], i)), "\n")
    text = F.when(gone["numbers"].isNull(), docs["text"]).otherwise(kept).alias("text")
    return (docs.join(gone, docs["doc_id"] == gone["doc_id"], "left")
            .select(*[text if c == "text" else docs[f"`{c}`"] for c in docs.columns]))


def line_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated lines of all documents: per document its number of removed lines and which they are."""
    docs = source_table(spark, source_dir, "documents")
    gone = (repeated_lines(docs).groupBy("doc_id")
            .agg(F.count("*").alias("n_removed"), F.count_if(~F.col("exact")).alias("n_near"),
                 F.sort_array(F.collect_list("line_no")).alias("removed_lines")))
    return (docs.select("doc_id").join(gone, "doc_id", "left")
            .select("doc_id", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("n_near", F.lit(0)).alias("n_near"),
                    F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines")))
