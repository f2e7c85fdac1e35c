"""Exact copies of texts, found with an extendible-hash index on shared files.

1. Every task notes the distinct normalised texts of each slice of its rows in an entry file, with the
   ids that have them. A text that a third of all rows share so travels once a slice.
2. The directory starts with one bucket for all hashes. A bucket that holds too many bytes is split by
   one more bit of the hash, and the directory doubles when it needs that bit for the first time.
3. Each bucket is a range of hashes with one owner task. It chains the texts that share a hash and
   compares their bytes, so equal hashes alone never make a copy.

The directory has at most 2^MAX_BITS cells (8 MB), however large the corpus; buckets grow beyond that.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.texts import slices
from starforge.sources.tables import materialize

BUCKET_BYTES = 32 << 20
MAX_BITS = 20


def normalised(text: bytes) -> bytes:
    """A to Z in lower case, everything else unchanged."""
    return text.lower()


def _entries(id_type: pa.DataType, hashed):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch, texts in slices(batches):
            owners: dict[bytes, list] = {}
            for doc, text in zip(batch.column(0).to_pylist(), texts):
                owners.setdefault(normalised(text), []).append(doc)
            found = list(owners)
            docs = [sorted(d, key=lambda x: (x is not None, x), reverse=True) if len(d) > 1 else d for d in owners.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(number, number + len(found)), pa.int64()), pa.array([hashed(t) - (1 << 63) for t in found], pa.int64()),
                 pa.array([len(t) + 64 for t in found], pa.int64()), pa.array(docs, pa.list_(id_type)), pa.array(found, pa.large_binary()).cast(pa.binary())],
                names=["entry", "hash", "bytes", "docs", "text"],
            )
            number += len(found)

    return run


def split_buckets(load: np.ndarray, limit: int) -> np.ndarray:
    """The directory: the bucket of each cell, numbered in the order of their hashes.

    ``load`` holds the bytes of the finest cells, a power of two of them. A bucket over ``limit`` is halved
    while it has more than one of these cells.
    """
    finest = len(load).bit_length() - 1
    below = np.concatenate([[0], np.cumsum(load)])
    bits, directory, made = 0, np.zeros(1, np.int64), 1
    full = [(0, 0, 0)]  # bucket, its hash prefix, its number of bits
    while full:
        bucket, prefix, depth = full.pop()
        width = finest - depth
        if not width or below[(prefix + 1) << width] - below[prefix << width] <= limit:
            continue
        if depth == bits:
            directory, bits = np.repeat(directory, 2), bits + 1
        upper = 2 * prefix + 1
        directory[upper << (bits - depth - 1) : (upper + 1) << (bits - depth - 1)] = made
        full += [(bucket, 2 * prefix, depth + 1), (made, upper, depth + 1)]
        made += 1
    return np.cumsum(np.diff(directory, prepend=directory[0]) != 0)


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each hash; rows come in the order of the hashes."""
    names = ["entry", "keep_id", "group_size", "best", "text_sha256"]
    last, chain = None, []

    def settle() -> None:
        for text, parts in chain:
            best = max(parts, key=lambda p: (p[1] is not None, p[1], p[0]))
            size, digest = sum(p[2] for p in parts), sha256(text).hexdigest()
            for entry, _, _ in parts:
                done.append((entry, best[1], size, entry == best[0], digest))

    done: list[tuple] = []
    for batch in batches:
        columns = (batch.column(batch.schema.get_field_index(c)) for c in ("hash", "entry", "top", "n", "text"))
        hashes, entries, tops, sizes, texts = columns
        for h, entry, top, n, text in zip(hashes.to_pylist(), entries.to_pylist(), tops.to_pylist(), sizes.to_pylist(), texts):
            if h != last:
                settle()
                last, chain = h, []
            text = text.as_py()
            for known, parts in chain:
                if known == text:
                    parts.append((entry, top, n))
                    break
            else:
                chain.append((text, [(entry, top, n)]))
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], schema=_owned_schema(tops.type))
            done.clear()
    settle()
    if done:
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], schema=_owned_schema(tops.type))


def _owned_schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("entry", pa.int64()), ("keep_id", id_type), ("group_size", pa.int64()), ("best", pa.bool_()), ("text_sha256", pa.string())])


def exact_copies(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, hashed=xxhash.xxh3_64_intdigest) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of (doc_id, text).

    Texts are equal if they are the same but for the case of A to Z; null counts as empty. Of equal texts
    the row with the greatest doc_id is kept, null lowest, and only one of rows that share it. Rows that
    repeat an id are judged each by its own text.
    """
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType
    arrow_type = pa.string() if id_type.typeName() == "string" else pa.int64()
    docs = docs.select(F.col("doc_id") if arrow_type == pa.string() else F.col("doc_id").cast("bigint"), "text")
    name = "string" if arrow_type == pa.string() else "bigint"
    entries = materialize(docs.mapInArrow(_entries(arrow_type, hashed), f"entry bigint, hash bigint, bytes bigint, docs array<{name}>, text binary"))

    total = entries.agg(F.sum("bytes")).first()[0] or 0
    bits = min(MAX_BITS, max(1, (total // bucket_bytes).bit_length() + 4))
    cell = F.shiftright("hash", 64 - bits) + (1 << (bits - 1))  # hashes are signed
    cells = entries.groupBy(cell.cast("int").alias("cell")).agg(F.sum("bytes").alias("bytes")).toArrow()
    load = np.zeros(1 << bits, np.int64)
    load[cells["cell"].to_numpy()] = cells["bytes"].to_numpy()
    directory = split_buckets(load, bucket_bytes)
    shift = bits - (len(directory).bit_length() - 1)
    table = spark.createDataFrame(pa.table({"cell": pa.array(np.arange(len(directory)), pa.int64()), "bucket": pa.array(directory, pa.int32())}))

    owned = (
        entries.select(F.shiftright(cell, shift).alias("cell"), "hash", "entry", F.col("docs")[0].alias("top"), F.size("docs").cast("bigint").alias("n"), "text")
        .join(F.broadcast(table), "cell").drop("cell")
        .repartitionById(int(directory[-1]) + 1, F.col("bucket")).sortWithinPartitions("hash")
        .mapInArrow(_own, f"entry bigint, keep_id {name}, group_size bigint, best boolean, text_sha256 string")
    )
    rows = entries.select("entry", "docs").join(materialize(owned), "entry").select("*", F.posexplode("docs").alias("_at", "doc_id"))
    return rows.select(
        F.col("doc_id").cast(id_type), F.col("keep_id").cast(id_type), "group_size", (F.col("best") & (F.col("_at") == 0)).alias("kept"), "text_sha256"
    )
