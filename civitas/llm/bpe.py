"""Byte-pair encoding by dynamic programming over prefixes, and decoding."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.tables import source_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: How a byte-level tokenizer splits text before merging: contractions, words, numbers, signs, spaces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces remembered per worker; when full the memory starts anew. It only saves time.
REMEMBERED = 400_000
#: Stands for the token before the first.
START = -1


def _byte_of_sign() -> dict[str, int]:
    """Vocabulary files write each byte as a printable sign: itself, or one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Suffixes(dict):
    """State of the automaton that reads a text and knows all tokens that end where it stands.

    A state is the longest run of bytes just read that begins some token. Its items are the states after
    one more byte; those not on the way to a longer token are those of the next shorter run, looked up
    on first use. ``ends`` lists the tokens that end here, longest first, as (id, length).
    """

    __slots__ = ("shorter", "ends")

    def __init__(self, shorter: Suffixes | None = None) -> None:
        self.shorter, self.ends = shorter, ()

    def __missing__(self, byte: int) -> Suffixes:
        found = self[byte] = self if self.shorter is None else self.shorter[byte]
        return found

    @classmethod
    def of(cls, tokens: dict[bytes, int]) -> Suffixes:
        start = cls()
        for token, i in tokens.items():
            state = start
            for byte in token:
                if byte not in state:
                    state[byte] = cls(start)
                state = state[byte]
            state.ends = ((i, len(token)),)
        level = list(start.values())
        while level:
            level = [state for parent in level for state in parent._next_level()]
        return start

    def _next_level(self) -> list[Suffixes]:
        """Complete this state from its shorter run and tell the states below theirs."""
        self.ends += self.shorter.ends
        below = list(self.items())
        for byte, state in below:
            state.shorter = self.shorter[byte]
        return [state for _, state in below]


class Apart(dict):
    """Whether two tokens stay two tokens when their bytes are merged; worked out on first use."""

    def __init__(self, coder: BytePairEncoder) -> None:
        self.coder = coder

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) > REMEMBERED:
            self.clear()
        tokens = [self.coder.bytes_of[i] for i in pair if i != START]
        found = self[pair] = self.coder.merged(b"".join(tokens)) == tokens
        return found


class Known(dict):
    """The ids of pieces already met, as the bytes of 32-bit numbers."""

    def __init__(self, coder: BytePairEncoder) -> None:
        self.coder = coder

    def __missing__(self, piece: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        found = self[piece] = array("i", self.coder.encode_piece(piece.encode())).tobytes()
        return found


class BytePairEncoder:
    """Encodes and decodes with the vocabulary, merges and special tokens of a tokenizer's JSON text.

    A prefix of a piece has exactly one token that can end its encoding. The automaton gives the tokens
    that end at a position; the right one is that which the byte-pair merges would keep apart from the
    last token of the prefix before it. Only that last token is stored per prefix, and following it back
    from the end of the piece gives the ids.
    """

    def __init__(self, spec: str) -> None:
        data = json.loads(spec)
        byte = _byte_of_sign()
        raw = lambda s: bytes(byte[c] for c in s)
        self.bytes_of = {i: raw(s) for s, i in data["model"]["vocab"].items()}
        self.id_of = {b: i for i, b in self.bytes_of.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        self.rank = {(raw(a), raw(b)): n for n, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.bytes_of |= {i: s.encode() for s, i in self.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces = regex.compile(PIECES)
        self.suffixes = Suffixes.of(self.id_of)
        self.apart = Apart(self)
        self.known = Known(self)

    def merged(self, data: bytes) -> list[bytes]:
        """The tokens that the merges make of a few bytes, by applying the lowest-ranked merge again and again."""
        parts, rank, none = [bytes([b]) for b in data], self.rank, len(self.rank)
        while len(parts) > 1:
            ranks = [rank.get(pair, none) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == none:
                break
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def encode_piece(self, piece: bytes) -> list[int]:
        last, apart, state = [START], self.apart, self.suffixes
        for end, byte in enumerate(piece, 1):
            state = state[byte]
            for token, length in state.ends:
                if apart[last[end - length], token]:
                    last.append(token)
                    break
        ids, at = [], len(piece)
        while at:
            ids.append(last[at])
            at -= len(self.bytes_of[last[at]])
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text as 32-bit numbers; the strings of special tokens become their ids."""
        out = []
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                out.append(array("i", [self.special[part]]).tobytes())
            else:
                out += map(self.known.__getitem__, self.pieces.findall(part))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: list[int]) -> str:
        """Text of the ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(spec: str) -> BytePairEncoder:
    return BytePairEncoder(spec)


def read_tokenizer(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """Text of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row; a NULL text has no ids.

    The tokenizer file (a few MB, the same for any corpus) is sent to the executors, which then need no
    access to it. Texts are encoded whole and independently, so the work splits like the input.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = [coder.encode(t.as_py() or "") for t in batch["text"]]
                offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>")


def decode_ids(rows: DataFrame, spec: str) -> DataFrame:
    """``rows`` (``doc_id``, ``ids``) with the decoded ``text``; NULL ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = pa.array([coder.decode(i.as_py() or []) for i in batch["ids"]], pa.string())
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], texts], ["doc_id", "ids", "text"])

    return rows.select("doc_id", "ids").mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, ids array<int>, text string")


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document: number of tokens, and digests of the ids and the decoded text."""
    spec = read_tokenizer()
    coded = decode_ids(encode_documents(source_table(spark, source_dir, "documents"), spec), spec)
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
