"""Small helpers that the text operators share inside Spark tasks.

Words are the runs between ASCII white space (space and U+0009 to U+000D), which is exactly how
``bytes.split()`` cuts UTF-8, so texts are handled as bytes throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time inside a task; a longer single text is handled alone.
SLICE_BYTES = 6 << 20
#: Bytes of words hashed at a time; each takes dozens of bytes meanwhile.
HASH_BYTES = 1 << 18
MIX = np.uint64(0x9E3779B97F4A7C15)


class Memo(dict):
    """A dictionary that computes missing values and holds at most ``limit`` keys.

    When half of them are new, the older half goes, but for keys used again since.
    """

    def __init__(self, compute: Callable, limit: int = 500_000):
        super().__init__()
        self.compute, self.half, self.older = compute, max(1, limit // 2), {}

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = np.uint64(0xD1342543DE82EF95)


@lru_cache(maxsize=1)
def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.full(size, _BASE, np.uint64))


def find_words(text: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash all words of several texts at once.

    ``text`` holds the texts one after the other, each followed by white space; ``ends`` are the
    positions of that white space. Returns a 64-bit hash, the start and the stop of each word, and
    for each text the number of words up to its end.
    """
    data = np.frombuffer(text, np.uint8)
    solid = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, stops, np.zeros(len(ends), np.int64)
    sizes = stops - starts
    done, powers = np.cumsum(sizes), _powers(1 << max(6, int(sizes.max()).bit_length()))
    h, at = np.empty(len(sizes), np.uint64), 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + HASH_BYTES, side="right")))
        piece = slice(starts[at], stops[to - 1])
        letters, own = data[piece][solid[piece]], sizes[at:to]
        first = np.cumsum(own) - own
        place = np.arange(len(letters)) - np.repeat(first, own)
        h[at:to] = np.add.reduceat(powers[place] * (letters + np.uint64(1)), first)
        at = to
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29)), starts, stops, np.searchsorted(starts, ends)


def join_texts(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The texts in one piece for find_words, and their ends."""
    return b"\n".join(texts) + b"\n", np.cumsum([len(t) + 1 for t in texts]) - 1


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into runs of rows of at most ``size`` bytes of text (null: empty).

    First Arrow gives back what it kept of the worker's earlier tasks.
    """
    pa.default_memory_pool().release_unused()
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary())
        sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(column), 0), dtype=np.int64)
        ends = np.cumsum(sizes)
        at = 0
        while at < len(sizes):
            limit = (ends[at - 1] if at else 0) + size
            stop = max(at + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.slice(at, stop - at), [t or b"" for t in column.slice(at, stop - at).to_pylist()]
            at = stop


def ints(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """An integer column without nulls as a NumPy array."""
    return batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Positions where any of the (equally long) sorted columns changes, 0 included."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    new = np.zeros(len(columns[0]), bool)
    new[0] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def window_hash(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive word hashes, joined from runs of 1, 2, 4, ... words."""
    total, done, run, size = None, 0, words, 1
    while True:
        if width & size:
            part = run[done:]
            total = part if total is None else (total[: len(part)] ^ (total[: len(part)] >> np.uint64(29))) * MIX + part
            done += size
        if size * 2 > width:
            return total[: len(words) - width + 1]
        run = (run[:-size] ^ (run[:-size] >> np.uint64(31))) * MIX + run[size:]
        size *= 2
