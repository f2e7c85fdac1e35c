"""Links between embeddings by a subspace pigeonhole join.

Two unit vectors of cosine c are at squared distance 2 - 2c. Cut into blocks, that distance is the
sum of the blocks' distances, so close vectors are close in at least one block, within its
proportional share. A fixed random rotation first spreads the difference evenly over the blocks.

Each block is range-joined on its own: vectors go to slabs of their first coordinate as wide as the
largest distance that counts, and meet those of the same and the next slab. Slabs are dealt in
tiles of about ``tile`` vectors, so no label or slab fills one task. Inside a tile, pairs within the
block's share are candidates, and their cosine is then computed in double precision. A pair that
several blocks find counts in the first of them.

Tiles return a count of links for each vector and the tile's own components, never pairs. Equal
vectors of a label are one node with a weight. Vectors that are null, zero, or hold null or
non-finite components link with nothing, and neither do those without a label. Vectors of different
lengths don't link.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from starforge.operators.components import connected_components
from starforge.operators.keys import global_row_number
from starforge.sources.tables import materialize

BLOCKS = 4


@lru_cache(maxsize=8)
def rotation(length: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(length).normal(size=(length, length)))[0]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _matrix(column) -> np.ndarray:
    """Equally long arrays of a column as rows of doubles."""
    values = [np.asarray(v, float) for v in column]
    return np.stack(values)


def _block_edges(length: int) -> list[int]:
    blocks = min(BLOCKS, length)  # an empty block would be near for every pair
    return [length * b // blocks for b in range(blocks + 1)]


def _budget(similarity: float, length: int) -> float:
    """A block's share of the squared distance, with room for rounding."""
    return (2 - 2 * similarity) / min(BLOCKS, length) + 1e-9


def _slabs(similarity: float):
    @F.pandas_udf(ArrayType(IntegerType()))
    def slabs(vectors):
        out = [None] * len(vectors)
        lengths = vectors.map(len).to_numpy()
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            first = _unit(_matrix(vectors.iloc[rows])) @ rotation(int(n))[:, _block_edges(int(n))[:-1]]
            for r, s in zip(rows.tolist(), np.floor(first / np.sqrt(_budget(similarity, int(n)))).astype(np.int32)):
                out[r] = s
        return pd.Series(out)

    return slabs


def _tile_links(similarity: float):
    """Links of one tile: rows of side 0 among themselves, or with those of side 1."""
    def run(table: pa.Table) -> pa.Table:
        side = table["side"].to_numpy()
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        block = table["block"][0].as_py()
        vectors = _unit(_matrix(table["embedding"].to_pylist()))
        turned = vectors @ rotation(vectors.shape[1])
        edges, budget = _block_edges(vectors.shape[1]), _budget(similarity, vectors.shape[1])
        inner = table["inner"][0].as_py()
        a = np.flatnonzero(side == 0)
        b = a if inner else np.flatnonzero(side == 1)
        n = len(node)
        links = np.zeros(n, np.int64)
        label = np.arange(n)
        if len(a) and len(b):
            def near(k: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
                p, q = turned[x, edges[k] : edges[k + 1]], turned[y, edges[k] : edges[k + 1]]
                return (p * p).sum(axis=1)[:, None] + (q * q).sum(axis=1) - 2 * p @ q.T <= budget

            close = near(block, a, b)
            x, y = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
            close = close[np.ix_(x, y)]
            a, b = a[x], b[y]
            for k in range(block):
                close &= ~near(k, a, b)
            close &= vectors[a] @ vectors[b].T >= similarity
            if inner:
                close &= a[:, None] != b
            np.add.at(links, a, close @ copies[b])
            if not inner:
                np.add.at(links, b, close.T @ copies[a])
            while close.size:  # smallest label over links until nothing changes
                old = label.copy()
                np.minimum.at(label, a, np.where(close, label[b], n).min(axis=1, initial=n))
                np.minimum.at(label, b, np.where(close.T, label[a], n).min(axis=1, initial=n))
                if (old == label).all():
                    break
        found = np.flatnonzero(links)
        return pa.table({"node": node[found], "links": links[found], "root": node[label[found]]})

    return run


def embedding_links(vectors: DataFrame, similarity: float = 0.93, tile: int = 2048) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Vectors link if their labels are equal and their cosine is ``similarity`` or more.
    """
    values = F.col("embedding")
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("label").isNotNull() & values.isNotNull() & finite & F.exists(values, lambda v: v != 0)
    rows = materialize(vectors.select("vec_id", "label", F.when(F.coalesce(usable, F.lit(False)), values).alias("embedding")).withColumn("key", F.when(F.col("embedding").isNotNull(), F.sha2(F.to_json(F.struct("label", "embedding")), 256))))
    distinct = rows.where("key IS NOT NULL").groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
    nodes = materialize(global_row_number(distinct, ["key"], "node"))

    slabs = materialize(nodes.select("node", "label", F.size("embedding").alias("length"), F.posexplode(_slabs(similarity)("embedding")).alias("block", "slab")))
    place = ["label", "length", "block", "slab"]
    # Each slab is dealt to so many shares; a tile is a pair of shares of one slab or of neighbours.
    shares = slabs.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) * 2 / tile).cast("int").alias("shares"))
    after = shares.select("label", "length", "block", (F.col("slab") - 1).alias("slab"), F.col("shares").alias("after"))
    before = shares.select("label", "length", "block", (F.col("slab") + 1).alias("slab"), F.col("shares").alias("before"))
    counts = shares.join(after, place, "left").join(before, place, "left").na.fill(0, ["after", "before"])
    dealt = slabs.join(counts, place).withColumn("share", F.pmod(F.xxhash64("node"), "shares").cast("int"))

    def tiles(count: str, make) -> F.Column:
        return F.transform(F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(F.array().cast("array<int>")), make)

    def tile_of(slab, next_slab, x, y, side) -> F.Column:
        return F.struct(slab.alias("s"), next_slab.alias("t"), x.cast("int").alias("x"), y.cast("int").alias("y"), side.cast("int").alias("side"))

    slab, share = F.col("slab"), F.col("share")
    everywhere = F.concat(
        tiles("shares", lambda o: tile_of(slab, slab, F.least(share, o), F.greatest(share, o), (share > o).cast("int"))),
        tiles("after", lambda o: tile_of(slab, slab + 1, share, o, F.lit(0))),
        tiles("before", lambda o: tile_of(slab - 1, slab, o, share, F.lit(1))),
    )
    sent = dealt.select("node", "label", "length", "block", F.explode(everywhere).alias("tile")).select(
        "node", "label", "length", "block", "tile.*"
    ).withColumn("inner", F.expr("s = t AND x = y"))
    full = sent.join(nodes.select("node", "copies", "embedding"), "node")
    found = materialize(full.groupBy("label", "length", "block", "s", "t", "x", "y").applyInArrow(_tile_links(similarity), "node bigint, links bigint, root bigint"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    labels = connected_components(found.select("node", F.col("root").alias("group")).union(found.select(F.col("root").alias("node"), F.col("root").alias("group"))))
    known = nodes.select("key", "node", "copies").join(links, "node", "left").join(labels, "node", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("label", "node").alias("component")
    )
    joined = materialize(rows.select("vec_id", "key").join(known, "key", "left"))
    smallest = joined.where("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    component_id = F.coalesce("component_id", "vec_id")
    return joined.join(smallest, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component_id.alias("component_id"), F.col("vec_id").eqNullSafe(component_id).alias("kept")
    )
