"""Removing passages that occur earlier in the corpus, byte for byte."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.packed import dealt, mixed, pack, pack_keys, unpack, unpack_keys
from civitas.llm.tables import source_table, stored

LENGTH = 100
#: Length of the strings of which each window's smallest, by a hash, is its anchor.
GRAM = 32
_random = np.random.default_rng(100)
_VALUES = _random.integers(1, 2**63, (2, 256)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = [0x9E3779B97F4A7C15, 0xD1342543DE82EF95]
_PLACE = np.uint64((1 << 31) - 1)
#: A block of documents is full at so many bytes and hashed by pieces; a bucket has the keys of about so many.
BLOCK_BYTES, PIECE_BYTES, BUCKET_BYTES = 16_000_000, 400_000, 3_000_000
#: Further bits of a string's hash, beside the 63 of its key.
CHECK = np.uint64((1 << 40) - 1)
ONE = np.uint64(1)


class Hashes:
    """Hashes of all strings of a buffer, from running sums of each byte's value times a power."""

    def __init__(self, data: np.ndarray, kind: int = 0) -> None:
        factor = _FACTORS[kind]
        powers = np.full(len(data) + 1, factor, np.uint64)
        back = np.full(len(data) + 1, pow(factor, -1, 1 << 64), np.uint64)
        powers[0] = back[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.back = np.multiply.accumulate(back)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[kind][data] * powers[:-1], dtype=np.uint64)))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.back[start]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xFF51AFD7ED558CCD)
        return mixed ^ mixed >> np.uint64(29)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, from running minima of blocks in both directions."""
    pad = -len(values) % width
    blocks = np.concatenate((values, np.full(pad, np.iinfo(np.uint64).max, np.uint64))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


class Runs(NamedTuple):
    """Runs of neighbouring windows with one anchor: start in the block, windows, hashes of anchor and run."""

    start: np.ndarray
    n: np.ndarray
    anchor: np.ndarray
    run: np.ndarray


class Keys(NamedTuple):
    """What a block asks the buckets: distinct keys in order, check bits, documents, and each one's first place."""

    keys: np.ndarray
    check: np.ndarray
    doc: np.ndarray


def window_runs(data: np.ndarray, sizes: np.ndarray, length: int) -> Runs:
    """All windows within the texts that ``data`` joins.

    Equal windows have equal anchors at the same place, so they are in runs with the same anchor hash. A run
    also ends where a piece of the data does.
    """
    bounds, found = np.concatenate(([0], np.cumsum(sizes))), []
    for at in range(0, len(data) - length + 1, PIECE_BYTES):
        part = data[at:at + PIECE_BYTES + length - 1]
        doc = np.repeat(np.arange(len(sizes)), np.diff(np.clip(bounds, at, at + len(part))))
        hashes, place = Hashes(part), np.arange(len(part) - GRAM + 1)
        grams = hashes.of(place, place + GRAM)
        anchor = (sliding_min(grams & ~_PLACE | place.astype(np.uint64), length - GRAM + 1) & _PLACE).astype(np.int64)
        whole = doc[:len(anchor)] == doc[length - 1:]
        first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])
                                               | (doc[1:len(anchor)] != doc[:len(anchor) - 1]))))
        n = np.diff(np.concatenate((first, [len(anchor)])))
        first, n = first[whole[first]], n[whole[first]]
        found.append((first + at, n, grams[anchor[first]], hashes.of(first, first + n + length - 1)))
    none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return Runs(*map(np.concatenate, zip(none, *found, strict=True)))


def window_hashes(data: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each window; the starts are in order."""
    found = [(np.zeros(0, np.uint64),) * 2]
    for at in range(0, len(data), PIECE_BYTES):
        own = start[slice(*np.searchsorted(start, (at, at + PIECE_BYTES)))] - at
        if len(own):
            part = data[at:at + PIECE_BYTES + length - 1]
            found.append(tuple(Hashes(part, kind).of(own, own + length) for kind in (0, 1)))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def first_places(code: np.ndarray, kinds: int) -> np.ndarray:
    """Where each code comes first."""
    first = np.empty(kinds, np.int64)
    first[code[::-1]] = np.arange(len(code))[::-1]
    return first


class Block:
    """Texts in the order of their ids, joined, and what is known of their windows after each round of answers."""

    def __init__(self, docs: pa.Array, text: bytes, length: int) -> None:
        self.data = np.frombuffer(zstandard.ZstdDecompressor().decompress(text), np.uint8)
        self.length, self.sizes = length, docs.field("size").to_numpy().astype(np.int64)
        self.begin = np.cumsum(self.sizes) - self.sizes
        self.ids = docs.field("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
        self.runs = window_runs(self.data, self.sizes, length)

    def place(self, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document id and start within it."""
        doc = np.searchsorted(self.begin, start, "right") - 1
        return self.ids[doc], start - self.begin[doc]

    def later(self, start: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Whether a string starts at a later place than its first copy here; rows of one document share places."""
        (doc, at), (first_doc, first_at) = self.place(start), self.place(first)
        return (doc != first_doc) | (at != first_at)

    def ask_runs(self) -> Keys:
        """Keys of the different runs, and of their anchors with the run if it is the anchor's only one here."""
        r = self.runs
        self.kind, kinds = pd.factorize(mixed(r.anchor * np.uint64(_FACTORS[0]) + r.run))
        self.anchor, anchors = pd.factorize(mixed(r.anchor))
        self.first = first_places(self.kind, len(kinds))
        of, run = self.anchor[self.first], r.run[self.first]
        only = np.where(np.bincount(of, minlength=len(anchors)) == 1, run[first_places(of, len(anchors))] & CHECK | ONE, np.uint64(0))
        keys = np.concatenate((kinds & ~ONE, anchors | ONE))
        self.order = np.argsort(keys)
        check = np.concatenate((mixed(run + r.anchor[self.first]) & CHECK, only))
        doc = np.concatenate((self.place(r.start[self.first])[0], np.zeros(len(anchors), np.int64)))
        return Keys(keys[self.order], check[self.order], doc[self.order])

    def settle_runs(self, answers: list[dict] | None) -> None:
        """Note runs that start earlier, and the windows of those whose anchor also has other runs."""
        self.ask_runs()
        r, told = self.runs, in_order(answers, self.order)
        earlier, other = told[:len(self.first)], told[len(self.first):]
        again = earlier[self.kind] | self.later(r.start, r.start[self.first][self.kind])
        unsure = ~again & other[self.anchor]
        unsure &= np.arange(len(r.start)) == self.first[self.kind]
        self.gone = r.start[again], r.n[again]
        n = r.n[unsure]
        self.windows = np.repeat(r.start[unsure] - np.cumsum(n) + n, n) + np.arange(n.sum())

    def ask_windows(self) -> Keys:
        x, y = window_hashes(self.data, self.windows, self.length)
        self.window, kinds = pd.factorize(x & ~ONE)
        self.first_window = first_places(self.window, len(kinds))
        self.order = np.argsort(kinds)
        first = self.first_window[self.order]
        return Keys(kinds[self.order], y[first] & CHECK, self.place(self.windows[first])[0])

    def spans(self, answers: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
        """Maximal stretches of removed bytes, in order; none reaches over the end of a text."""
        self.ask_windows()
        again = in_order(answers, self.order)[self.window]
        again |= self.later(self.windows, self.windows[self.first_window[self.window]])
        start = np.concatenate((self.gone[0], self.windows[again]))
        end = start + np.concatenate((self.gone[1], np.ones(again.sum(), np.int64))) + self.length - 1
        order = np.argsort(start)
        start, end = start[order], np.maximum.accumulate(end[order])
        doc = np.searchsorted(self.begin, start, "right")
        new = np.flatnonzero(np.concatenate(([True], (start[1:] > end[:-1]) | (doc[1:] != doc[:-1])))[:len(start)])
        return start[new], end[np.concatenate((new[1:], [len(start)])) - 1] if len(new) else end


def in_order(answers: list[dict] | None, order: np.ndarray) -> np.ndarray:
    """Answers of all buckets, in the order that the keys had before they were sorted."""
    told = np.zeros(len(order), bool)
    if answers:
        told[order] = np.concatenate([unpack(a["told"], np.uint8) for a in sorted(answers, key=lambda a: a["bucket"])])
    return told


def text_blocks(docs: DataFrame) -> DataFrame:
    """``block``, ``bytes``, ``docs`` (id and size, by id) and the joined ``text``, compressed."""
    def block(rows: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0))
        about = [{"doc_id": i, "size": len(t)} for i, t in rows]
        text = b"".join(t for _, t in rows)
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().hex]), pa.array([len(text)]),
             pa.array([about], pa.list_(pa.struct([("doc_id", pa.int64()), ("size", pa.int32())]))),
             pa.array([zstandard.ZstdCompressor(3).compress(text)])], ["block", "bytes", "docs", "text"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for i, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                rows.append((i, text.as_py() or b""))
                size += len(rows[-1][1])
                if size >= BLOCK_BYTES:
                    yield block(rows)
                    rows, size = [], 0
        if rows:
            yield block(rows)

    return docs.mapInArrow(work, "block string, bytes bigint, docs array<struct<doc_id: bigint, size: int>>, text binary")


def settle(table: pa.Table) -> pa.Table:
    """Tell every block which of its keys are in an earlier document, and which anchors have different runs.

    A bucket has far fewer than 2**24 different keys, so a key's number and its check bits fit in 64 bits.
    """
    keys = [unpack_keys(k.as_py()) for k in table["keys"]]
    joined = np.concatenate(keys)
    check, doc = (np.concatenate([unpack(x.as_py(), kind) for x in table[c]]) for c, kind in (("check", np.uint64), ("doc", np.int64)))
    key = pd.factorize(joined)[0]
    only = pd.Series(check).groupby(key)
    other = (only.min() != only.max()) | (only.min() == 0)
    string = pd.factorize(key.astype(np.uint64) << np.uint64(40) | check)[0]
    earlier = doc > pd.Series(doc).groupby(string).min().to_numpy()[string]
    told = np.where(joined & ONE == 1, other.to_numpy()[key], earlier).astype(np.uint8)
    parts = np.split(told, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"block": table["block"], "bucket": table["bucket"], "told": pa.array(map(pack, parts), pa.binary())})


def exchange(blocks: DataFrame, length: int, buckets: int, name: str) -> DataFrame:
    """Have the runs of all blocks settled, or their single windows if ``runs`` has the answers to the former."""
    known = "runs" in blocks.columns

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(batch["docs"][i].values, batch["text"][i].as_py(), length)
                if known:
                    block.settle_runs(batch["runs"][i].as_py())
                asked = block.ask_windows() if known else block.ask_runs()
                for bucket, part in dealt(asked.keys, buckets):
                    yield pa.RecordBatch.from_pydict({
                        "bucket": [bucket], "block": [batch["block"][i].as_py()], "keys": [pack_keys(asked.keys[part])],
                        "check": [pack(asked.check[part])], "doc": [pack(asked.doc[part])]})

    told = (blocks.mapInArrow(ask, "bucket bigint, block string, keys binary, check binary, doc binary")
            .groupBy("bucket").applyInArrow(settle, "block string, bucket bigint, told binary"))
    return stored(told, name).groupBy("block").agg(F.collect_list(F.struct("bucket", "told")).alias(name))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row's ``doc_id``, ``n_bytes``, the removed ``spans`` (start, end) and the ``kept`` bytes.

    Texts are UTF-8 bytes. A byte goes if a string of ``length`` bytes over it also starts earlier: in a
    document with a smaller ``doc_id``, or further up in the same. Strings are those of the input, whatever
    is removed.

    Of the windows of ``length`` bytes, neighbours with the same anchor form a run, one for about 35 bytes.
    Runs that are equal as a whole are settled by their first occurrence, however many there are. Only where
    an anchor has different runs, at the edges of repeated passages, are single windows compared. NULL counts
    as an empty text. Documents have different ids; rows that repeat a document wholly count as one. Those
    without an id come before all others.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    blocks = stored(text_blocks(texts), "text-blocks")
    buckets = (blocks.agg(F.sum("bytes")).first()[0] or 0) // BUCKET_BYTES + 1
    blocks = blocks.drop("bytes")
    runs = exchange(blocks, length, buckets, "runs")
    asked = blocks.join(runs, "block", "left")
    windows = exchange(asked, length, buckets, "windows")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for i in range(batch.num_rows):
                about = batch["docs"][i].values
                block = Block(about, batch["text"][i].as_py(), length)
                block.settle_runs(batch["runs"][i].as_py())
                start, end = block.spans(batch["windows"][i].as_py())
                cut = np.searchsorted(start, np.concatenate((block.begin, [len(block.data)])))
                # an empty text begins where the next one does, and has no spans
                cuts, kept = [], []
                for begin, size, a, b in zip(block.begin, block.sizes, cut, cut[1:], strict=False):
                    own = list(zip(start[a:b].tolist(), end[a:b].tolist(), strict=True)) if size else []
                    ends = [begin, *(e for _, e in own)]
                    kept.append(b"".join(block.data[x:y].tobytes() for x, y in zip(ends, [*(s for s, _ in own), begin + size], strict=True)))
                    cuts.append([{"start": s - begin, "end": e - begin} for s, e in own])
                yield pa.RecordBatch.from_arrays([about.field("doc_id"), pa.array(block.sizes), pa.array(cuts, kind),
                                                  pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return (asked.join(windows, "block", "left").select("docs", "text", "runs", "windows")
            .mapInArrow(work, "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"))


def substring_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its bytes, how many were removed in how many spans, and a digest of the rest."""
    return (remove_repeats(source_table(spark, source_dir, "documents"))
            .select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("bigint").alias("n_removed"),
                    F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))
