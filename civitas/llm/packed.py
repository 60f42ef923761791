"""Keys of many texts at once: blocks of documents send sorted, compressed keys to buckets and get answers.

A row per key would shuffle several times what the key itself takes. Instead a block sends each bucket one
array of its keys. The buckets divide the range of the keys, so the answers of all buckets, one after another,
are in the order of the block's sorted keys. Keys are hashes: buckets are equally full however often a word or
passage occurs, as a block sends each key once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over their range."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes: all lowest bytes first, then the next ones, which are often zero."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(1).compress(planes.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    flat = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(flat.reshape(size, len(flat) // size).T).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def dealt(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Each bucket that has some of the sorted keys, and where they are."""
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))) if len(keys) else []
    for a, b in zip(first, [*first[1:], len(keys)], strict=True):
        yield int(bucket[a]), slice(a, b)
