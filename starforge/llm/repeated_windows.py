"""Remove word passages that an earlier document already has, by super-k-mer partitioning.

A window is ``width`` consecutive words. Each window has a minimiser: the smallest hash among its
runs of three words. Consecutive windows mostly share it, so they travel together as one packed
string (a super-k-mer) to the minimiser's bucket, where all copies of a window meet. Sorting a
bucket's windows finds the smallest document id of each.

- Equal strings in one slice of input are combined before the shuffle: only the smallest document's
  travels; the others already know that an earlier document has these windows. A passage that a
  third of all documents share so costs its bucket one row for each slice.
- Runs of three short words come last in the order of minimisers, so common phrases get few windows.
- A slice sends each bucket one compressed row. Minimisers are dealt to four buckets for each shuffle
  partition; a task holds one bucket at a time.

Rows that share an id don't cover each other's words. A null id counts as the largest. Null and
empty texts have no words. Windows are compared by a 64-bit hash inside their bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.texts import find_words, ints, join_texts, run_starts, slices, window_hash

_RUN = 3  # words in a minimiser
_SHORT = 10  # bytes of three words, without white space, below which they come last
_LONGEST = 64  # windows in one packed string
_GROUP_SCHEMA = "bucket int, packed binary, doc bigint, row int, start int, stop int"
_NAMES = ["bucket", "packed", "doc", "row", "start", "stop"]
_NULL_ID = (1 << 63) - 1
_ONE_LINE = bytes(32 if b in b"\t\n\r\x0b\x0c" else b for b in range(256))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - (width - have)], values[width - have :]) if have < width else values


def _pack(width: int, buckets: int):
    """Cut documents into super-k-mers, combine equal ones and send them to their buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            docs, rows = ints(batch, "doc"), ints(batch, "row")
            order = np.argsort(docs, kind="stable")
            docs, rows = docs[order], rows[order]
            joined, ends = join_texts([texts[i] for i in order])
            h, begins, stops, ends = find_words(joined, ends)
            if len(h) < width:
                continue
            joined = joined.translate(_ONE_LINE)
            runs = window_hash(h, _RUN)
            common = np.convolve(stops - begins, np.ones(_RUN, np.int64), "valid") < _SHORT
            least = _sliding_min(runs >> np.uint64(1) | common.astype(np.uint64) << np.uint64(63), width - _RUN + 1)
            first = np.concatenate([[0], ends[:-1]])
            doc = np.repeat(np.arange(len(ends)), ends - first)
            window = np.flatnonzero(doc[: len(least)] == doc[width - 1 :])
            if not len(window):
                continue
            least, doc = least[window], doc[window]
            start = run_starts(least, doc)
            # Long runs are cut, so a text that repeats one word stays in handy strings.
            size = np.diff(np.append(start, len(window)))
            pieces = -(-size // _LONGEST)
            start = np.repeat(start, pieces) + (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * _LONGEST
            last = np.append(start[1:], len(window)) - 1
            a, b = window[start], window[last] + width  # the string holds words a to b
            doc, least = doc[start], least[start]
            seen: dict[bytes, int] = {}
            strings = [joined[x:y] for x, y in zip(begins[a].tolist(), stops[b - 1].tolist())]
            same = np.fromiter((seen.setdefault(p, k) for k, p in enumerate(strings)), np.int64, len(strings))
            del seen
            place = a - first[doc]
            earlier = docs[doc[same]] < docs[doc]
            # A string's owner is its first occurrence in the row that sends it; repeats there only add a place.
            owner = np.where(doc[same] == doc, same, np.arange(len(same)))
            bucket = least % np.uint64(buckets)
            sent = np.flatnonzero(~earlier)
            sent = sent[np.lexsort((sent, owner[sent], bucket[sent]))]
            cuts = np.append(run_starts(bucket[sent]), len(sent))
            blobs = []
            for x, y in zip(cuts[:-1], cuts[1:]):
                k = sent[x:y]
                own = run_starts(owner[k])
                blobs.append(_to_blob(docs[doc[k[own]]], rows[doc[k[own]]], np.diff(np.append(own, len(k))), place[k], [strings[i] for i in owner[k[own]].tolist()]))
            n = len(blobs)
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[sent[cuts[:-1]]].astype(np.int32)), pa.array(blobs, pa.binary()), pa.nulls(n, pa.int64()), *[pa.nulls(n, pa.int32())] * 3], names=_NAMES
            )
            # What an earlier document of this slice has needs no answer: neighbours are joined into ranges.
            k = np.flatnonzero(earlier)
            if len(k):
                stop = place + (b - a)
                begin = np.ones(len(k), bool)
                begin[1:] = (doc[k][1:] != doc[k][:-1]) | (place[k][1:] > stop[k][:-1])
                begins = np.flatnonzero(begin)
                e = k[np.append(begins[1:], len(k)) - 1]
                k = k[begins]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[k].astype(np.int32)), pa.nulls(len(k), pa.binary()), pa.array(docs[doc[k]]), pa.array(rows[doc[k]]), pa.array(place[k].astype(np.int32)), pa.array(stop[e].astype(np.int32))],
                    names=_NAMES,
                )

    return run


def _to_blob(docs: np.ndarray, rows: np.ndarray, many: np.ndarray, places: np.ndarray, strings: list[bytes]) -> bytes:
    """Strings with the row that sends each and all its places there, compressed."""
    numbers = [np.array([len(docs), len(places)], "<i4"), docs.astype("<i8"), rows.astype("<i4"), many.astype("<i4"), places.astype("<i4")]
    return zstandard.ZstdCompressor(level=1).compress(b"".join([*(n.tobytes() for n in numbers), b"\n".join(strings), b"\n"]))


def _from_blob(blob: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    raw = zstandard.ZstdDecompressor().decompress(blob)
    n, m = np.frombuffer(raw, "<i4", 2).tolist()
    at = [8, 8 + 8 * n, 8 + 12 * n, 8 + 16 * n]
    return np.frombuffer(raw, "<i8", n, at[0]), np.frombuffer(raw, "<i4", n, at[1]), np.frombuffer(raw, "<i4", n, at[2]), np.frombuffer(raw, "<i4", m, at[3]), raw[at[3] + 4 * m :]


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes] | pa.RecordBatch]:
    """All blobs of one bucket after the other, and ranges as they come; rows are sorted by bucket."""
    held: list[bytes] = []
    now = None
    for batch in batches:
        packed = batch.column(1)
        if packed.null_count:
            yield batch.filter(packed.is_null()).select(["doc", "row", "start", "stop"])
        batch = batch.filter(packed.is_valid())
        for bucket, blob in zip(batch.column(0).to_pylist(), batch.column(1)):
            if bucket != now and held:
                yield held
                held = []
            now = bucket
            held.append(blob.as_py())
    if held:
        yield held


def _match(width: int):
    """In each bucket, find the windows that a smaller document id has, as ranges of words."""

    def ranges(blobs: list[bytes]) -> pa.RecordBatch | None:
        *numbers, strings = zip(*map(_from_blob, blobs))
        docs, rows, many, places = map(np.concatenate, numbers)
        text = b"".join(strings)
        h, _, _, ends = find_words(text, np.flatnonzero(np.frombuffer(text, np.uint8) == 10))
        h = window_hash(h, width)
        first = np.concatenate([[0], ends[:-1]])
        row = np.repeat(np.arange(len(ends)), ends - first)
        window = np.flatnonzero(row[: len(h)] == row[width - 1 :])
        h, row = h[window], row[window]
        order = np.argsort(h)
        starts = run_starts(h[order])
        least = np.minimum.reduceat(docs[row[order]], starts)
        covered = np.empty(len(order), bool)
        covered[order] = np.repeat(least, np.diff(np.append(starts, len(order)))) < docs[row[order]]
        hit = np.flatnonzero(covered)
        if not len(hit):
            return None
        begin = np.ones(len(hit), bool)
        begin[1:] = (np.diff(hit) > 1) | (row[hit][1:] != row[hit][:-1])
        begins = np.flatnonzero(begin)
        a = window[hit[begins]]
        b = window[hit[np.append(begins[1:], len(hit)) - 1]] + width
        row = row[hit[begins]]
        a, b = a - first[row], b - first[row]
        n = many[row]  # the string may occur several times in its row
        each = np.repeat(np.arange(len(row)), n)
        place = places[np.repeat((np.cumsum(many) - many)[row], n) + np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)]
        return _ranges(docs[row][each], rows[row][each], place + a[each], place + b[each])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _grouped(batches):
            if isinstance(found, list):
                found = ranges(found)
            if found is not None:
                yield found

    return run


def _ranges(doc, row, start, stop) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(doc), pa.array(row), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))],
        names=["doc", "row", "start", "stop"],
    )


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID)).alias("doc"), F.hash("text").alias("row"), "doc_id", "text")


def repeated_ranges(docs: DataFrame, width: int = 13) -> DataFrame:
    """(doc, row, start, stop): word ranges covered by windows that a smaller doc_id also has.

    ``row`` is a hash of the text, which tells rows with the same id apart. Ranges can overlap.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    packed = _keyed(docs).select("doc", "row", "text").mapInArrow(_pack(width, buckets), _GROUP_SCHEMA)
    grouped = packed.repartition("bucket").sortWithinPartitions("bucket")
    return grouped.mapInArrow(_match(width), "doc bigint, row int, start int, stop int")


def remove_repeated_windows(docs: DataFrame, width: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): every row with the words left, joined by one space."""
    found = repeated_ranges(docs, width).groupBy("doc", "row").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    joined = _keyed(docs).join(found, ["doc", "row"], "left").select("doc_id", "text", F.col("ranges.start").alias("starts"), F.col("ranges.stop").alias("stops"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            total, removed, kept = [], [], []
            for text, starts, stops in zip(texts, batch.column(2), batch.column(3)):
                words = text.split()
                total.append(len(words))
                if starts.is_valid and words:
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, starts.values.to_numpy(), 1)
                    np.add.at(depth, stops.values.to_numpy(), -1)
                    stay = np.flatnonzero(np.cumsum(depth)[:-1] == 0)
                    words = [words[i] for i in stay.tolist()]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    return joined.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_removed bigint, kept string")
