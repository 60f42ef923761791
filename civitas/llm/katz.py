"""Scoring documents with a word bigram model that backs off by Katz's method."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.packed import dealt, mixed, pack, pack_keys, unpack, unpack_keys
from civitas.llm.tables import source_table, stored
from civitas.llm.toxicity import held_out

#: Stand before the first word and after the last; no word has these bytes. They have codes 0 and 1.
START, END = b" <", b" >"
#: Good-Turing discounts apply to counts up to this one.
MOST_DISCOUNTED = 5
#: A block of documents is full at so many tokens, a bucket of counts has about so many.
BLOCK_TOKENS, BUCKET_TOKENS = 2_000_000, 500_000
#: Totals that the buckets report: tokens, words, words seen once, twice and so on, and pairs likewise.
TOTALS = 2 + 2 * (MOST_DISCOUNTED + 1)


class Codes(dict):
    """A number for each word, in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def code_documents(docs: DataFrame, held: F.Column) -> DataFrame:
    """Blocks of documents as word codes: ``block``, ``tokens``, ``docs``, ``codes`` and the hash of each code."""
    kind = f"array<struct<doc_id: {dict(docs.dtypes)['doc_id']}, train: boolean, tokens: int>>"
    names = ["block", "tokens", "docs", "codes", "hashes"]

    def block(ids: list, train: list, codes: list[np.ndarray], words: Codes) -> pa.RecordBatch:
        sizes = pa.array([len(c) for c in codes], pa.int32())
        about = pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.array(train, pa.bool_()), sizes],
                                           ["doc_id", "train", "tokens"])
        flat = np.concatenate(codes)
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().hex]), pa.array([len(flat)], pa.int64()), pa.ListArray.from_arrays([0, len(about)], about),
             pa.array([pack(flat)]), pa.array([hashes.tobytes()])], names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, train, codes, words, size = [], [], [], Codes({START: 0, END: 1}), 0
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                tokens = (text.as_py() or b"").lower().split()
                tokens.append(END)
                codes.append(np.fromiter(map(words.__getitem__, tokens), np.int32, len(tokens)))
                ids.append(batch["doc_id"].slice(i, 1))
                train.append(batch["train"][i].as_py())
                size += len(tokens)
                if size >= BLOCK_TOKENS:
                    yield block(ids, train, codes, words)
                    ids, train, codes, words, size = [], [], [], Codes({START: 0, END: 1}), 0
        if codes:
            yield block(ids, train, codes, words)

    return (docs.select("doc_id", F.coalesce(~held, F.lit(False)).alias("train"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(work, f"block string, tokens bigint, docs {kind}, codes binary, hashes binary"))


class Block(NamedTuple):
    """Tokens of a block by document, its distinct pairs of neighbours, and the keys of its words and pairs."""

    begin: np.ndarray  # of each document's tokens
    sizes: np.ndarray
    train: np.ndarray
    code: np.ndarray  # of each token
    pair: np.ndarray  # of each token with the one before it: place in h and w
    h: np.ndarray
    w: np.ndarray
    hashes: np.ndarray  # of each code
    order: np.ndarray  # of the sorted keys; words come first, then pairs
    keys: np.ndarray


def read_block(docs: pa.Array, codes: bytes, hashes: bytes) -> Block:
    code, hashed = unpack(codes, np.int32).astype(np.int64), np.frombuffer(hashes, np.uint64)
    sizes = docs.field("tokens").to_numpy().astype(np.int64)
    begin = np.cumsum(sizes) - sizes
    before = np.concatenate(([0], code[:-1]))
    before[begin] = 0
    pair, kinds = pd.factorize(before * len(hashed) + code)
    h, w = np.divmod(kinds, len(hashed))
    keys = np.concatenate((mixed(hashed) | np.uint64(1),
                           mixed(hashed[h] * np.uint64(0x9E3779B97F4A7C15) + hashed[w]) & ~np.uint64(1)))
    order = np.argsort(keys)
    return Block(begin, sizes, docs.field("train").to_numpy(zero_copy_only=False).astype(bool), code, pair, h, w, hashed,
                 order, keys[order])


def send_counts(blocks: DataFrame, buckets: int) -> DataFrame:
    """Each block's words and pairs, and how often its training documents have them, dealt to buckets."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                b = read_block(batch["docs"][i].values, batch["codes"][i].as_py(), batch["hashes"][i].as_py())
                train = np.repeat(b.train, b.sizes)
                n = np.concatenate((np.bincount(b.code[train], minlength=len(b.hashes)),
                                    np.bincount(b.pair[train], minlength=len(b.h))))[b.order]
                for bucket, part in dealt(b.keys, buckets):
                    yield pa.RecordBatch.from_pydict({"bucket": [bucket], "block": [batch["block"][i].as_py()],
                                                      "keys": [pack_keys(b.keys[part])], "n": [pack(n[part])]})

    return (blocks.select("block", "docs", "codes", "hashes")
            .mapInArrow(work, "bucket bigint, block string, keys binary, n binary"))


def add_up(table: pa.Table) -> pa.Table:
    """Totals of a bucket's keys for every block that asked, with a mark at the one block that answers for the key."""
    keys = [unpack_keys(k.as_py()) for k in table["keys"]]
    code, kinds = pd.factorize(np.concatenate(keys))
    total = np.bincount(code, np.concatenate([unpack(n.as_py(), np.int64) for n in table["n"]])).astype(np.int64)
    place, first = np.arange(len(code)), np.empty(len(kinds), np.int64)
    first[code[::-1]] = place[::-1]
    answer = np.split(total[code] * 2 + (first[code] == place), np.cumsum([len(k) for k in keys])[:-1])
    word = kinds & np.uint64(1) == 1
    seen = [np.bincount(np.minimum(total[of], MOST_DISCOUNTED + 2), minlength=MOST_DISCOUNTED + 3)[1:-1] for of in (word, ~word)]
    totals = [int(total[word].sum()), int((total[word] > 0).sum()), *map(int, np.concatenate(seen))]
    return pa.table({"block": table["block"], "bucket": table["bucket"], "counts": pa.array(map(pack, answer), pa.binary()),
                     "totals": pa.array([totals] + [None] * (len(keys) - 1), pa.list_(pa.int64()))})


def discounts(seen: list[int]) -> list[float]:
    """Share that counts 1 to MOST_DISCOUNTED keep, by Good-Turing, from how many have count 1, 2 and so on.

    Where these are too few for a sound estimate, a count loses half an occurrence.
    """
    common = len(seen) * seen[-1] / seen[0] if seen[0] else 1.0
    kept = []
    for r, (now, above) in enumerate(zip(seen, seen[1:], strict=False), 1):
        ratio = (r + 1) * above / (r * now) if now else 0.0
        share = (ratio - common) / (1 - common) if common < 1 else 0.0
        kept.append(share if 0 < share < 1 else 1 - 0.5 / r)
    return kept


def discounted(count: np.ndarray, kept: list[float]) -> np.ndarray:
    """Counts less their discount; larger ones lose as many occurrences as the last discounted one.

    So every context keeps some probability for words that it hasn't been followed by.
    """
    small = np.array([0.0, *(r * share for r, share in enumerate(kept, 1))])
    return np.where(count < len(small), small[np.minimum(count, len(kept))], count - MOST_DISCOUNTED * (1 - kept[-1]))


class Totals(NamedTuple):
    """What the whole training text has: tokens, distinct words, discounts, and the unknown word's probability."""

    tokens: int
    words: int
    keep_words: list[float]
    keep_pairs: list[float]
    unknown: float


def read_totals(answers: DataFrame) -> Totals:
    n, v, *seen = (x or 0 for x in answers.agg(*(F.sum(F.col("totals")[i]) for i in range(TOTALS))).first())
    words, pairs = seen[:MOST_DISCOUNTED + 1], seen[MOST_DISCOUNTED + 1:]
    keep = discounts(words)
    lost = [r * (1 - share) for r, share in enumerate(keep, 1)]
    small = words[:MOST_DISCOUNTED]
    taken = sum(a * b for a, b in zip(small, lost, strict=True)) + (v - sum(small)) * lost[-1]
    return Totals(n, v, keep, discounts(pairs), taken / n if n else 1.0)


def rate_blocks(blocks: DataFrame, all_of: Totals) -> DataFrame:
    """Scores of all documents but for the backoff weights, which need the sums of whole contexts.

    ``unseen`` has the context of every token that never followed it in training, and ``contexts``, on the first
    row of a block, this block's share of each context's sums: every pair is counted by one block.
    """
    kind = blocks.schema["docs"].dataType.elementType["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_tokens", "n_known", "base_score", "score", "unseen", "contexts"]

    def rate(docs: pa.Array, codes: bytes, hashes: bytes, answers: list[dict]) -> pa.RecordBatch:
        b = read_block(docs, codes, hashes)
        answer = np.empty(len(b.keys), np.int64)
        answer[b.order] = np.concatenate([unpack(a["counts"], np.int64) for a in sorted(answers, key=lambda a: a["bucket"])])
        count, own = answer >> 1, answer & 1 == 1
        word, pair = count[:len(b.hashes)], count[len(b.hashes):]
        size = word.copy()
        size[0] = word[1]  # as many starts as ends
        p = np.where(word > 0, discounted(word, all_of.keep_words) / max(all_of.tokens, 1), all_of.unknown)
        base = np.log10((word + 0.5) / (all_of.tokens + 0.5 * (all_of.words + 1)))
        followed, share = pair > 0, discounted(pair, all_of.keep_pairs)
        logp = np.log10(np.where(followed, share / np.maximum(size[b.h], 1), p[b.w]))
        own = own[len(b.hashes):] & followed
        sums = [np.bincount(b.h[own], x[own], len(b.hashes)).astype(float) for x in (share, p[b.w])]
        used = np.flatnonzero(sums[0])
        contexts = pa.StructArray.from_arrays(
            [pa.array(b.hashes[used].view(np.int64)), pa.array(size[used]), *(pa.array(s[used]) for s in sums)], ["h", "size", "d", "p"])
        new = (~followed & (size[b.h] > 0))[b.pair]
        before = b.hashes[b.h[b.pair[new]]].view(np.int64)
        ends = np.concatenate(([0], np.cumsum(np.add.reduceat(new.astype(np.int64), b.begin)))).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [docs.field("doc_id"), pa.array(b.sizes), pa.array(np.add.reduceat((word[b.code] > 0).astype(np.int64), b.begin)),
             pa.array(np.add.reduceat(base[b.code], b.begin)), pa.array(np.add.reduceat(logp[b.pair], b.begin)),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(before)),
             pa.ListArray.from_arrays(pa.array([0] + [len(used)] * len(docs), pa.int32()), contexts)], names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield rate(batch["docs"][i].values, batch["codes"][i].as_py(), batch["hashes"][i].as_py(), batch["answers"][i].as_py())

    return blocks.select("docs", "codes", "hashes", "answers").mapInArrow(work, (
        f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double, unseen array<bigint>, "
        "contexts array<struct<h: bigint, size: bigint, d: double, p: double>>"))


def backoff_weights(rated: DataFrame, unknown: float) -> DataFrame:
    """``h`` and ``backoff``: the log weight of words that never followed ``h``.

    What the discounts take from a context's followers goes to all other words in proportion to their own
    probability, so that the probabilities after ``h`` sum to exactly 1.
    """
    rest = 1 - F.sum("d") / F.max("size")
    return (rated.select(F.inline("contexts")).groupBy("h")
            .agg(F.log10(rest / F.greatest(1 - F.sum("p"), F.lit(unknown))).alias("backoff")))


def score_documents(docs: DataFrame, held: F.Column) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every document.

    The model learns from the documents that aren't ``held`` and scores all of them: a word that has followed
    the one before it gets its discounted share; any other gets the context's backoff weight times its own
    probability; a word never seen gets that of the unknown word, which has what the discounts take from all
    words. ``base_score`` is the plain unigram score with half an occurrence added to every word. Tokens are
    words in lower case and an end, so a NULL or empty text has one. Rows that share a ``doc_id`` are scored as
    one document. Without any training text only the unknown word is left and has probability 1.

    Counts lie in a table of buckets by key, backoff weights in one by context. Words and pairs are told apart
    by 64-bit hashes.
    """
    blocks = stored(code_documents(docs, held), "coded-documents")
    tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
    answers = stored(send_counts(blocks, tokens // BUCKET_TOKENS + 1).groupBy("bucket").applyInArrow(
        add_up, "block string, bucket bigint, counts binary, totals array<bigint>"), "token-counts")
    all_of = read_totals(answers)
    told = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "counts")).alias("answers"))
    rated = stored(rate_blocks(blocks.join(told, "block"), all_of), "rated-documents")
    weights = stored(backoff_weights(rated, all_of.unknown), "backoff-weights")
    backed = (rated.select("doc_id", F.explode("unseen").alias("h")).join(weights, "h")
              .groupBy("doc_id").agg(F.sum("backoff").alias("score")))
    none = F.lit(0).cast("bigint")
    return (rated.select("doc_id", "n_tokens", "n_known", "base_score", "score")
            .unionByName(backed.select("doc_id", none.alias("n_tokens"), none.alias("n_known"), F.lit(0.0).alias("base_score"), "score"))
            .groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
            .withColumn("train_tokens", F.lit(all_of.tokens).cast("bigint")))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a model of four fifths of them."""
    held = held_out("doc_id", fold=1)
    return (score_documents(source_table(spark, source_dir, "documents"), held)
            .select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
