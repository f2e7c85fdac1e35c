"""Find benchmark passages inside documents with a prefix-filtered set join.

A window is ``width`` consecutive words of an item, or the whole item if it has fewer. A document
is hit where all words of a window follow each other. As containment must be complete, the join
needs only one word of each window as its prefix: the rarest, by how many documents have it.
A document word that equals such a prefix gives a candidate; the word's position in the window must
fit inside the document (length and position bounds), and the candidate's words are then compared.

The benchmark's windows are handed to tasks in parts of at most ``part_windows`` windows (a fixed
size, whatever the benchmark's), and each part reads the documents once. The documents themselves
are never shuffled. Null texts and texts without words hit nothing. Items that share an id and rows
that share a document id are judged one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.texts import slices

#: Lower-cases A to Z and turns ASCII other than letters and digits into spaces.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_only(text: bytes) -> bytes:
    """The text in lower case with spaces for everything between words."""
    return text.translate(_WORDS)


def words_of(text: bytes) -> list[bytes]:
    return words_only(text).split()


def item_windows(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """All windows of an item; a shorter item is one window, an empty one has none."""
    words = words_of(text)
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _window_parts(benchmark: DataFrame, width: int, part_windows: int) -> Iterator[dict[tuple[bytes, ...], set[str]]]:
    """The benchmark's windows with their item ids, one bounded part at a time on the driver."""
    items = benchmark.where(F.col("text").isNotNull()).select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            for item, text in zip(batch.column(0).to_pylist(), texts):
                windows = [b" ".join(w) for w in item_windows(text, width)]
                yield pa.RecordBatch.from_arrays([pa.array(windows, pa.binary()), pa.array([item] * len(windows), pa.string())], names=["window", "item"])

    windows = items.mapInArrow(run, "window binary, item string")
    parts = max(1, -(-windows.count() // part_windows))
    for part in range(parts):
        found: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for row in windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).toLocalIterator():
            found[tuple(bytes(row["window"]).split(b" "))].add(row["item"])
        yield found


def _document_counts(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many documents each of the given words occurs."""
    wanted = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for _, texts in slices(batches):
            for text in texts:
                counts.update(wanted.value.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    rows = docs.select("text").mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r["word"]): r["n"] for r in rows}


def _search(index: dict[bytes, list[tuple[int, tuple[bytes, ...], tuple[str, ...]]]], words: list[bytes]) -> tuple[list[int], list[int], set[str]]:
    """Word ranges where windows occur, and their items."""
    starts, stops, items = [], [], set()
    for at in [i for i, w in enumerate(words) if w in index]:
        for offset, window, owners in index[words[at]]:
            start = at - offset
            if start >= 0 and start + len(window) <= len(words) and tuple(words[start : start + len(window)]) == window:
                starts.append(start)
                stops.append(start + len(window))
                items.update(owners)
    return starts, stops, items


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, width: int = 13, part_windows: int = 1_000_000) -> DataFrame:
    """``docs`` with n_words, n_hit (words inside a window's occurrence) and items (ids, as strings).

    These three columns follow those of ``docs``, which must not have them yet.
    """
    columns = docs.columns
    found = docs.select("*", F.lit(None).cast("array<int>").alias("_starts"), F.lit(None).cast("array<int>").alias("_stops"), F.lit(None).cast("array<string>").alias("items"))
    for part in _window_parts(benchmark, width, part_windows):
        counts = _document_counts(docs, {w for window in part for w in window})
        index: dict[bytes, list] = defaultdict(list)
        for window, owners in part.items():
            rarest = min(window, key=lambda w: (counts.get(w, 0), w))
            if counts.get(rarest):  # else no document can have the window
                index[rarest].append((window.index(rarest), window, tuple(owners)))
        shared = docs.sparkSession.sparkContext.broadcast(dict(index))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch, texts in slices(batches):
                hits = [_search(shared.value, words_of(text)) for text in texts]
                new = {}
                for k, name in enumerate(("_starts", "_stops", "items")):
                    old = batch.column(batch.schema.get_field_index(name))
                    new[name] = pa.array([[*(o or ()), *h[k]] for o, h in zip(old.to_pylist(), hits)], old.type)
                yield pa.RecordBatch.from_arrays([new.get(n, batch.column(i)) for i, n in enumerate(batch.schema.names)], names=batch.schema.names)

        found = found.mapInArrow(run, found.schema)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            at = {n: i for i, n in enumerate(batch.schema.names)}
            n_words, n_hit = [], []
            for text, starts, stops in zip(texts, batch.column(at["_starts"]).to_pylist(), batch.column(at["_stops"]).to_pylist()):
                n_words.append(len(words_of(text)))
                hit, end = 0, 0
                for a, b in sorted(zip(starts or (), stops or ())):
                    hit += max(0, b - max(a, end))
                    end = max(end, b)
                n_hit.append(hit)
            items = pa.array([sorted(set(x or ())) for x in batch.column(at["items"]).to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch.column(at[c]) for c in columns), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), items], names=[*columns, "n_words", "n_hit", "items"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return found.mapInArrow(measure, f"{types}, n_words bigint, n_hit bigint, items array<string>")


def is_contaminated() -> F.Column:
    """True where benchmark passages cover a twentieth of the words or more."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))
