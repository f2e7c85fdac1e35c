"""Near-duplicate documents: MinHash candidates, Bayesian pruning, exact confirmation.

A document's set is its distinct shingles of ``words`` lower-cased words. Documents with equal sets
are one node from the start. Nodes that agree on all rows of a MinHash band share a bucket.

1. In each bucket, every node is compared with one hub; links found join nodes into components. Over
   a few rounds with other hubs, only nodes outside their hub's component are compared again. Large
   groups of near copies so need few comparisons.
2. Then nodes that share a bucket but not a component are compared, so no link that joins two components
   is lost among the candidates. Large buckets with the same main component are one group here, and its core
   is the shingles that more than 32 of its nodes have. Two similar sets have so much in common that either
   both lie mostly in the core, or they also share a rarer shingle. So pairs are formed only where the sizes
   of the sets and their parts in the core allow a link, and among the few nodes that have a rare shingle.

A comparison reads the two sketches batch by batch and gives up as soon as the posterior chance of
reaching the threshold falls below ``miss``. What is left is confirmed on the full sets.

With 30 bands of 5 rows, a pair at similarity 0.8 misses all buckets with probability 7e-6.
Null texts and texts without words have empty sets and link with nothing; a text of fewer words than
a shingle has one shingle, the whole of it. Rows that repeat an id are judged each by its own text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.texts import MIX, find_words, join_texts, slices, window_hash
from starforge.operators.components import connected_components
from starforge.operators.keys import global_row_number
from starforge.operators.sets import union_all
from starforge.sources.tables import materialize

BANDS, ROWS = 30, 5
HUB_ROUNDS = 3
SMALL_BUCKET = 8  # nodes; in so few all pairs are compared
CORE = 32  # nodes that may have a shingle before it belongs to the core of their group
CORE_PARTS = 32  # of the core, in each of which two sets share no more than either has
_BATCH = 30  # sketch values compared between two looks at the posterior
_draw = np.random.default_rng(11)
_FACTORS = _draw.integers(0, 1 << 31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _draw.integers(0, 1 << 32, (BANDS * ROWS, 1), dtype=np.uint32)


def shingles(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles."""
    joined, ends = join_texts(texts)
    h, _, _, ends = find_words(joined.lower(), ends)
    start = 0
    for end in ends.tolist():
        own, start = h[start:end], end
        if 0 < len(own) < words:
            yield window_hash(own, len(own)) + np.uint64(len(own))
        else:
            yield np.unique(window_hash(own, words)) if len(own) else own


def signature(found: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each of the hash functions."""
    keys = ((found ^ (found >> np.uint64(32))) * MIX >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(keys), 4096):
        least = np.minimum(least, (keys[at : at + 4096] * _FACTORS + _OFFSETS).min(axis=1))
    return least


@lru_cache
def least_matches(similarity: float, miss: float) -> list[int]:
    """Fewest equal sketch values after each batch for which the pair may still be similar.

    Sketch values are bytes, so unlike sets agree by chance once in 256. The prior is flat.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    agree = grid + (1 - grid) / 256
    out = []
    for n in range(_BATCH, BANDS * ROWS + 1, _BATCH):
        for m in range(n + 1):
            chance = np.exp(m * np.log(agree) + (n - m) * np.log1p(-agree) - (m * np.log(max(m, 1) / n) + (n - m) * np.log(max(n - m, 1) / n)))
            if chance[grid >= similarity].sum() >= miss * chance.sum():
                out.append(m)
                break
    return out


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            sizes, digests, bands, sketches = [], [], [], []
            for found in shingles(texts, words):
                sizes.append(len(found))
                if not len(found):
                    digests.append(None)
                    bands.append([])
                    sketches.append(None)
                    continue
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                values = signature(found)
                sketches.append(values.astype(np.uint8).tobytes())
                raw = values.tobytes()
                bands.append([xxhash.xxh3_64_intdigest(raw[b * ROWS * 4 : (b + 1) * ROWS * 4], b) - (1 << 63) for b in range(BANDS)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["doc_id", "text_key", "n_shingles", "digest", "bands", "sketch"],
            )

    return run


def _may_match(similarity: float, miss: float):
    """Keep pairs (a, b) whose sketches leave a chance of reaching the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = least_matches(similarity, miss)
        for batch in batches:
            if not len(batch):
                continue
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(len(batch), -1) for k in (2, 3))
            left, equal = np.arange(len(batch)), np.zeros(len(batch), np.int64)
            for k, needed in enumerate(least):
                part = slice(k * _BATCH, (k + 1) * _BATCH)
                equal = equal + (a[left, part] == b[left, part]).sum(axis=1)
                left, equal = left[equal >= needed], equal[equal >= needed]
            yield batch.select(["a", "b"]).take(pa.array(left))

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            for at in range(0, len(texts), 256):
                found = [f.view(np.int64) for f in shingles(texts[at : at + 256], words)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, 256), pa.array(found, pa.list_(pa.int64()))], names=["node", "found"])

    return run


def pairs_apart(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with a < b of nodes that share a bucket but no label, at least all that can reach ``percent``.

    ``placed`` holds (bucket, node, size, label) and ``sets`` the shingles of each node (node, found).
    """
    of_label = placed.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"), F.min("size").alias("least"))
    of_bucket = of_label.groupBy("bucket").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), F.sum("n").alias("n"), F.min("least").alias("least"), F.count(F.lit(1)).alias("labels")
    ).where("labels > 1").drop("labels")
    mixed = materialize(placed.join(of_bucket, "bucket"))

    def paired(rows: DataFrame, key: list[str]) -> DataFrame:
        other = rows.select(*key, *[F.col(c).alias(f"other_{c}") for c in rows.columns if c not in key])
        found = rows.join(other, key).where("label <> other_label AND node < other_node")
        return found.select(F.col("node").alias("a"), F.col("other_node").alias("b"))

    small = mixed.where(F.col("n") <= SMALL_BUCKET).select("bucket", "node", "label")
    large = mixed.where(F.col("n") > SMALL_BUCKET)
    having = large.select("main", "node", "size", "label").distinct().join(sets, "node").select("main", "node", "size", "label", F.explode("found").alias("shingle"))
    having = materialize(having)
    counted = materialize(having.join(having.groupBy("main", "shingle").agg(F.count(F.lit(1)).alias("holders")), ["main", "shingle"]))

    # A similar set has at least ``percent`` of this one's shingles, so it also has one of the first of them, the
    # core put last, if it shares more than the core with it.
    rarest = Window.partitionBy("main", "node").orderBy("holders", "shingle")
    first = counted.where(F.col("holders") <= CORE).withColumn("place", F.row_number().over(rarest))
    first = first.where((F.col("place") - 1) * 100 <= F.col("size") * (100 - percent)).where("holders > 1")
    by_shingle = paired(first.select("main", "shingle", "node", "label"), ["main", "shingle"])

    # Two sets share no more of any part of the core than either has. They lack different shingles, so many small parts
    # tell sets apart that have equally much of the whole core.
    parts = [f"part{k}" for k in range(CORE_PARTS)]
    part = F.pmod(F.xxhash64("shingle"), F.lit(CORE_PARTS))
    core = counted.where(F.col("holders") > CORE).groupBy("main", "node").agg(
        F.count(F.lit(1)).alias("held"), *[F.count_if(part == k).cast("int").alias(name) for k, name in enumerate(parts)]
    )
    near = large.join(core, ["main", "node"]).where(F.col("held") * (100 + percent) >= (F.col("size") + F.col("least")) * percent)
    near = near.select("bucket", "node", "size", "label", *parts, "main")
    outside = near.where("label <> main").drop("main")
    other = near.select("bucket", F.col("node").alias("b"), *[F.col(c).alias(f"other_{c}") for c in ("size", "label", *parts)])
    shared = " + ".join(f"least({name}, other_{name})" for name in parts)
    by_core = outside.join(other, "bucket").where(
        f"label <> other_label AND ({shared}) * {100 + percent} >= (size + other_size) * {percent}"
    ).select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b"))
    return union_all(paired(small, ["bucket"]), by_shingle, by_core)


def duplicate_groups(docs: DataFrame, words: int = 5, similarity: float = 0.8, miss: float = 1e-6) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach; ``kept`` marks the row that has it.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    prints = materialize(keyed.mapInArrow(
        _fingerprints(words), f"doc_id {id_type}, text_key bigint, n_shingles bigint, digest binary, bands array<bigint>, sketch binary"
    ))
    distinct = prints.where("digest IS NOT NULL").select("digest", "text_key", "n_shingles", "bands", "sketch").dropDuplicates(["digest"])
    nodes = materialize(global_row_number(distinct, ["digest"], "node"))

    buckets = nodes.select("node", F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = materialize(buckets.join(shared, "bucket"))
    wanted = members.select("node").distinct().join(nodes, "node").select("node", "text_key")
    texts = keyed.select("text_key", "text").join(wanted, "text_key").select("node", "text")
    sets = materialize(texts.mapInArrow(_sets(words), "node bigint, found array<bigint>").dropDuplicates(["node"]))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) that reach the similarity."""
        sketch = nodes.select("node", "sketch")
        pairs = (
            pairs.distinct()
            .join(sketch.toDF("a", "sa"), "a").join(sketch.toDF("b", "sb"), "b").select("a", "b", "sa", "sb")
            .mapInArrow(_may_match(similarity, miss), "a bigint, b bigint")
        )
        common = F.size(F.array_intersect("fa", "fb"))
        return materialize(
            pairs.join(sets.toDF("a", "fa"), "a").join(sets.toDF("b", "fb"), "b")
            .select("a", "b", common.alias("common"), (F.size("fa") + F.size("fb")).alias("both"))
            .where(F.col("common") * 100 >= (F.col("both") - F.col("common")) * round(similarity * 100)).select("a", "b")
        )

    def components(links: DataFrame) -> DataFrame:
        """(node, label) of linked nodes; a link is a group of two."""
        group = F.struct("a", "b")
        return connected_components(union_all(links.select(F.col("a").alias("node"), group.alias("group")), links.select(F.col("b").alias("node"), group.alias("group"))))

    links = labels = None
    placed = members.withColumn("label", F.col("node"))
    for turn in range(HUB_ROUNDS + 1):
        if turn < HUB_ROUNDS:  # each node with its bucket's hub
            order = F.struct(F.xxhash64("node", F.lit(turn)), "node", "label")
            hubs = placed.groupBy("bucket").agg(F.min(order).alias("hub")).select("bucket", F.col("hub.node").alias("b"), F.col("hub.label").alias("other"))
            pairs = placed.join(hubs, "bucket").where("label <> other").select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b"))
        else:
            pairs = pairs_apart(placed, sets, round(similarity * 100))
        new = confirmed(pairs)
        if new.isEmpty():
            continue
        links = new if links is None else union_all(links, new)
        labels = components(links)
        placed = materialize(members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    if labels is None:
        labels = nodes.select("node", F.col("node").alias("label"))

    label = nodes.select("digest", "node").join(labels, "node", "left").select("digest", F.coalesce("label", "node").alias("label"))
    rows = materialize(prints.select("doc_id", "n_shingles", "digest").join(label, "digest", "left"))
    smallest = rows.where("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"),
    )
