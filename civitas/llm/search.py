"""Ranked lexical search: every item of a query table against all documents."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.llm.tables import source_table, stored

#: What each byte of a text becomes: ASCII letters (small) and digits and all bytes of further characters make terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: A block of documents ends with the one that brings it to this many terms, if not before.
BLOCK_TERMS = 1_000_000
#: Items of a bundle, about.
BUNDLE = 256
#: Size of the bit map of the items' terms, however many there are.
FILTER_BITS = 1 << 22


def text_terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id``, ``term`` and ``count`` of every term in the texts of ``items``; repeated rows count once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, t.decode(), n) for i, text in enumerate(batch["text"].to_pylist())
                     for t, n in Counter(text_terms(text)).items()]
            at, terms, counts = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(at, pa.int32())), pa.array(terms, pa.string()),
                                              pa.array(counts, pa.int64())], ["item_id", "term", "count"])

    rows = items.select("item_id", "text").where("item_id IS NOT NULL").distinct()
    return (rows.mapInArrow(run, f"item_id {dict(items.dtypes)['item_id']}, term string, count bigint")
            .groupBy("item_id", "term").agg(F.sum("count").alias("count")))


def term_filter(terms: DataFrame) -> bytes:
    """A bit map with a bit set for the checksum of each term."""
    bit = F.crc32(F.col("term").cast("binary")) % FILTER_BITS
    octets = terms.select(bit.alias("bit")).selectExpr("int(bit div 8) AS at", "shiftleft(1, int(bit % 8)) AS set")
    found = octets.groupBy("at").agg(F.bit_or("set").alias("set")).toPandas()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    bits[found["at"]] = found["set"]
    return bits.tobytes()


def index_documents(docs: DataFrame, wanted: bytes, block_docs: int) -> DataFrame:
    """An inverted index in blocks of up to ``block_docs`` documents, limited to terms in the bit map ``wanted``.

    A row has a ``block``, a ``term`` and, for the documents there that hold it, their ``places`` in the block, counts
    of the term (``tf``) and ``sizes`` in terms. One more row of each block, without ``term``, has the ``ids`` and
    ``sizes`` of all its documents. Documents without terms are left out.
    """
    names = ["block", "term", "ids", "places", "tf", "sizes"]

    def rows(block: int, ids: list[int], sizes: list[int], postings: dict[bytes, list[int]]) -> pa.RecordBatch:
        flat = np.fromiter((x for p in postings.values() for x in p), np.int64)
        ends = pa.array(np.cumsum([0, 0, *map(len, postings.values())]), pa.int32())
        places, size = flat >> 32, np.array(sizes, np.int32)
        n = len(postings) + 1
        all_sizes = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(ids), *map(len, postings.values())])), pa.int32()),
                                             pa.array(np.concatenate([size, size[places]])))
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(n, block)), pa.array([None, *(t.decode() for t in postings)], pa.string()),
            pa.array([ids] + [None] * (n - 1), pa.list_(pa.int64())), pa.ListArray.from_arrays(ends, pa.array(places, pa.int32())),
            pa.ListArray.from_arrays(ends, pa.array(flat & 0xFFFFFFFF, pa.int32())), all_sizes], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = np.unpackbits(np.frombuffer(wanted, np.uint8), bitorder="little").tobytes()
        block = TaskContext.get().partitionId() << 32
        ids, sizes, n_terms, postings = [], [], 0, defaultdict(list)
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                terms = text_terms(text.as_py())
                if terms:
                    place = len(ids) << 32
                    for term, n in Counter(terms).items():
                        if listed[crc32(term) % FILTER_BITS]:
                            postings[term].append(place | n)
                    ids.append(doc)
                    sizes.append(len(terms))
                    n_terms += len(terms)
                    if len(ids) >= block_docs or n_terms >= BLOCK_TERMS:
                        yield rows(block, ids, sizes, postings)
                        block, ids, sizes, n_terms, postings = block + 1, [], [], 0, defaultdict(list)
        if ids:
            yield rows(block, ids, sizes, postings)

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id IS NOT NULL")
            .mapInArrow(run, "block bigint, term string, ids array<bigint>, places array<int>, tf array<int>, sizes array<int>"))


def flat(table: pa.Table, column: str) -> np.ndarray:
    """All values in the lists of a column, one after another."""
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def term_owner(most: int | None) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """One stage of the pipeline, for a bundle of items and a block of documents: what the bundle carries and the
    owner's postings become the accumulators that it carries on. The last owner is told how many documents are wanted
    and passes on only the best of each item, by id instead of place."""
    def run(key: tuple, carried: pa.Table, postings: pa.Table) -> pa.Table:
        owned = carried["item"].to_numpy()
        items = np.unique(np.concatenate([owned, flat(postings, "items")]).astype(np.int64))
        places = np.concatenate([flat(carried, "places"), flat(postings, "places")])
        scores = np.zeros((len(items), places.max(initial=-1) + 1), np.int64)
        for item, at, own in zip(np.searchsorted(items, owned), carried["places"], carried["scores"], strict=True):
            scores[item, at.values.to_numpy()] = own.values.to_numpy()
        for wanting, counts, at, impacts in zip(*(postings[c] for c in ("items", "counts", "places", "impacts")), strict=True):
            rows = np.searchsorted(items, wanting.values.to_numpy())
            scores[np.ix_(rows, at.values.to_numpy())] += counts.values.to_numpy()[:, None] * impacts.values.to_numpy()
        found = [np.flatnonzero(row) for row in scores]
        values = [row[f] for row, f in zip(scores, found, strict=True)]
        if most is not None:
            ids = flat(postings, "ids")
            best = [np.lexsort((ids[f], -v))[:most] for f, v in zip(found, values, strict=True)]
            found, values = ([x[b] for x, b in zip(every, best, strict=True)] for every in ([ids[f] for f in found], values))
        ends, none = pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), [np.zeros(0, np.int64)]
        return pa.table([pa.array(np.full(len(items), k.as_py())) for k in key] + [pa.array(items)] + [
            pa.ListArray.from_arrays(ends, pa.array(np.concatenate(none + x))) for x in (found, values)],
            ["bundle", "block", "item", "places", "scores"])

    return run


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = 20, owners: int = 3, block_docs: int = 5000) -> DataFrame:
    """The ``most`` best documents of each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case. A term weighs more the
    fewer documents hold it, and counts less and less each further time a document repeats it, the more so in long
    documents. Scores are whole numbers, so no order of adding changes them; equal scores are ranked by id.

    Documents lie in blocks, and the terms are dealt to ``owners`` by weight, rare ones first. A bundle of items visits
    one owner after another. There its accumulators for a block of documents meet the owner's postings of that block
    and move on with their contributions added. The last owner has the most frequent terms, and only the best
    documents leave it, so the longest lists are never carried on. A term in most documents is spread over all blocks.

    Items and documents without terms or without an id are in no result; an item gets fewer rows if fewer documents
    share a term with it. Each row of a repeated document is ranked by itself. Equal rows of ``items`` count once, and
    different texts with one id form one query.
    """
    queries = stored(item_terms(items), "item-terms")
    index = stored(index_documents(docs, term_filter(queries), block_docs), "index")
    blocks, postings = index.where("term IS NULL"), index.where("term IS NOT NULL")
    n_docs, n_terms = blocks.selectExpr("coalesce(sum(size(ids)), 0)",
                                        "coalesce(sum(aggregate(sizes, 0L, (s, x) -> s + x)), 0)").first()

    n_items = queries.select("item_id").distinct().count()
    bundles = -(-n_items // BUNDLE)
    numbers = stored(queries.select("item_id").distinct().select(
        "item_id", F.monotonically_increasing_id().alias("item"),
        F.pmod(F.xxhash64("item_id"), F.lit(max(bundles, 1))).alias("bundle")), "item-numbers")
    frequency = postings.groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    wanted = stored(queries.join(numbers, "item_id").groupBy("term", "bundle")
                    .agg(F.collect_list("item").alias("items"), F.collect_list("count").alias("counts")).join(frequency, "term")
                    .withColumn("weight", F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))))
                    .withColumn("level", F.floor(F.log2("df")).cast("int")), "wanted")

    # Owners take ranges of levels, powers of two of df, with about equal numbers of additions.
    loads = wanted.groupBy("level").agg(F.sum(F.col("df") * F.size("items")).alias("load")).orderBy("level").collect()
    total, done, tops = sum(r.load for r in loads), 0, []
    for r in loads:
        done += r.load
        if len(tops) < owners - 1 and done * owners >= total * (len(tops) + 1):
            tops.append(r.level)
    length_part = f"(25L * x.sizes * {n_docs}L) div {max(n_terms, 1)}L"
    impacts = F.expr(f"""transform(arrays_zip(tf, sizes), x ->
        weight * ((1000000000L * x.tf) div (1000L * x.tf + 12L * (100 - 25 + {length_part}))))""")
    asked = (postings.join(wanted, "term")
             .select("level", "bundle", "block", "items", "counts", "places", impacts.alias("impacts"), "ids"))
    all_ids = blocks.select(F.expr(f"explode(sequence(0L, {max(bundles, 1) - 1}L)) AS bundle"), "block",
                            *[F.array().cast(f"array<{t}>").alias(c) for c, t in
                              (("items", "bigint"), ("counts", "bigint"), ("places", "int"), ("impacts", "bigint"))], "ids")
    kind = "bundle bigint, block bigint, item bigint, places array<bigint>, scores array<bigint>"
    carried = docs.sparkSession.createDataFrame([], kind)
    for low, high in zip([-1, *tops], [*tops, None], strict=True):
        own = asked.where((F.col("level") > low) & (F.col("level") <= high if high is not None else F.lit(True))).drop("level")
        own = own if high is not None else own.unionByName(all_ids)
        carried = (carried.groupBy("bundle", "block").cogroup(own.groupBy("bundle", "block"))
                   .applyInArrow(term_owner(most if high is None else None), kind))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (carried.select("item", F.explode(F.arrays_zip("places", "scores")).alias("x"))
            .select("item", F.col("x.places").alias("doc_id"), F.col("x.scores").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .join(numbers, "item").select("item_id", "rank", "doc_id", "score"))


def item_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_documents(source_table(spark, source_dir, "documents"), source_table(spark, source_dir, "benchmark"))
