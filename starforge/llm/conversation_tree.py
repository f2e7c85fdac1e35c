"""The prefix tree of conversations, measured with an Euler tour.

A node is a distinct sequence of first turns. To find what each subtree holds, the tree is walked once
around: every node gets an arc that enters it and one that leaves it, and each arc knows the next one
(the first child, the next sibling, or the way up). Ranking this list gives all arcs a position, and
with running sums over the positions a subtree's total is the difference between its two arcs.

Turns are compared by 128-bit hashes. A prefix is known by the sums of its turns' hashes with their
places, so even a single conversation of most rows is cut into blocks that tasks share. The same holds
for a prefix that most conversations share and for a node with very many children.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.list_ranking import distances_to_end
from starforge.llm.source_mix import WORDS
from starforge.operators.keys import global_row_number
from starforge.operators.sets import union_all
from starforge.sources.tables import materialize

_BLOCK_BITS = 16  # rows of one key that a task handles together: 65,536
_PIECE = 10_000  # member ids joined into one string before they are hashed
_ROOT = "0"


def _block(number: str) -> F.Column:
    return F.shiftright(number, _BLOCK_BITS)


def join_in_blocks(rows: DataFrame, table: DataFrame, keys: list[str], number: str) -> DataFrame:
    """Inner join with a table of unique ``keys``; rows of one key are spread by blocks of ``number``."""
    rows = rows.withColumn("_block", _block(number))
    return rows.join(rows.select(*keys, "_block").distinct().join(table, keys), [*keys, "_block"]).drop("_block")


def running_sums(rows: DataFrame, keys: list[str], at: str, values: list[str]) -> DataFrame:
    """Add ``sum_<value>``: the sum over the key's rows up to this one, in the order of the dense number ``at``."""
    rows = rows.withColumn("_block", _block(at))
    totals = rows.groupBy(*keys, "_block").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*keys, "_block", *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    inside = Window.partitionBy(*keys, "_block").orderBy(at)
    sums = rows.withColumns({f"sum_{v}": F.sum(v).over(inside) for v in values}).join(before, [*keys, "_block"])
    return sums.withColumns({f"sum_{v}": F.col(f"sum_{v}") + F.col(f"_{v}") for v in values}).drop("_block", *[f"_{v}" for v in values])


def marked_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, at, mark, mark2, words) of every turn: its place from 0, hashes and number of words.

    Turns are ordered by ``turn``, null first, then role and text. Null roles and texts are empty, and
    equal rows are turns of their own. Rows without a conv_id belong to no conversation.
    """
    turns = conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    numbered = global_row_number(turns, ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"], "row")
    numbered = numbered.select(
        "conv_id", "row", F.xxhash64("role", "text").alias("mark"), F.xxhash64("text", F.lit(1), "role").alias("mark2"),
        F.regexp_count("text", F.lit(WORDS)).cast("bigint").alias("words"),
    )
    first = numbered.groupBy("conv_id").agg(F.min("row").alias("_first"))
    return join_in_blocks(numbered, first, ["conv_id"], "row").select("conv_id", (F.col("row") - F.col("_first")).alias("at"), "mark", "mark2", "words")


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, words): the prefix that each turn completes, and the one before."""
    lanes = {}
    for k, h in enumerate((F.xxhash64("at", "mark", "mark2"), F.xxhash64("mark2", "at", "mark"))):
        lanes |= {f"h{k}": h.bitwiseAND(F.lit(0xFFFFFFFF)), f"g{k}": F.shiftrightunsigned(h, 32)}  # 32 bits each: sums stay in range
    sums = running_sums(turns.withColumns(lanes), ["conv_id"], "at", list(lanes))
    own = F.concat_ws("-", F.col("at") + 1, *[F.col(f"sum_{c}") for c in lanes])
    before = F.concat_ws("-", "at", *[F.col(f"sum_{c}") - F.col(c) for c in lanes])
    return sums.select("conv_id", (F.col("at") + 1).alias("depth"), own.alias("node"), F.when(F.col("at") > 0, before).otherwise(_ROOT).alias("parent"), "words")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of sorted (node, conv_id) rows, at most _PIECE at a time."""
    node, ids = None, []

    def piece() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"node": node, "first": ids[0], "ids": ",".join(map(str, ids))}])

    for batch in batches:
        for n, c in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if ids and (n != node or len(ids) == _PIECE):
                yield piece()
                ids = []
            node = n
            ids.append(c)
    if ids:
        yield piece()


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which come in order."""
    node, state = None, None
    for batch in batches:
        for n, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if n == node:
                state.update(b",")
            else:
                if state:
                    yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}])
                node, state = n, hashlib.sha256()
            state.update(ids.encode())
    if state:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}])


def ending_members(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) from (node, conv_id): a digest of the ids in ascending order, joined by commas."""
    pieces = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_pieces, "node string, first bigint, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hashes, "node string, ends_sha256 string")


def euler_tour(nodes: DataFrame, families: DataFrame) -> DataFrame:
    """(item, after, hops): the arcs of the walk around the tree; node ``id`` is entered by 2 id, left by 2 id + 1.

    ``nodes`` has ids that number siblings one after the other, ``families`` (id, first, last) of all parents.
    """
    down = nodes.join(families.select("id", "first"), "id", "left").select(
        (F.col("id") * 2).alias("item"), F.coalesce(F.col("first") * 2, F.col("id") * 2 + 1).alias("after")
    )
    up = nodes.join(families.select(F.col("last").alias("id"), F.col("id").alias("_parent")), "id", "left").select(
        (F.col("id") * 2 + 1).alias("item"),
        F.when(F.col("parent").isNull(), None).otherwise(F.coalesce(F.col("_parent") * 2 + 1, F.col("id") * 2 + 2)).alias("after"),
    )
    return union_all(down, up).withColumn("hops", F.when(F.col("after").isNull(), 0).otherwise(1).cast("bigint"))


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the prefix tree of ``marked_turns`` rows.

    ``conversations`` (conv_id) lists all members once, those without turns included. A node is known by
    its smallest member and its depth; the root has depth 0 and no parent. n_convs counts members,
    n_children children, n_leaves the childless nodes of the subtree. saved_tokens sums, over the subtree,
    the words that need no second reading: a node's words times its members but one. ends_sha256 digests
    the members that end at the node. Without conversations there is no tree and no row.
    """
    prefixes = materialize(_prefixes(turns))
    found = prefixes.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.first("words").alias("words"),
    )
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(_ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("bigint").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("bigint").alias("words"),
    )
    nodes = global_row_number(union_all(found, root), [F.col("parent").asc_nulls_first(), "conv_id"], "id")

    brood = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("n_children")
    )
    families = materialize(brood.join(nodes.select("node", "id", "conv_id"), "node"))
    left = distances_to_end(materialize(euler_tour(nodes, families)))

    gains = nodes.join(families.select("id", "n_children"), "id", "left").select(
        (F.col("id") * 2).alias("item"), F.col("n_children").isNull().cast("bigint").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    arcs = left.join(gains, "item", "left").select(
        "item", (F.lit(2 * nodes.count() - 1) - F.col("left")).alias("position"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("leaves", "saved")]
    )
    sums = running_sums(materialize(arcs), [], "position", ["leaves", "saved"])
    enters = F.col("item") % 2 == 0
    totals = sums.groupBy(F.shiftright("item", 1).alias("id")).agg(*[
        F.sum(F.when(enters, F.col(c) - F.col(f"sum_{c}")).otherwise(F.col(f"sum_{c}"))).alias(out) for c, out in (("leaves", "n_leaves"), ("saved", "saved_tokens"))
    ])

    parents = families.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    last = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = conversations.select("conv_id").join(last, "conv_id", "left").select(F.coalesce("node", F.lit(_ROOT)).alias("node"), "conv_id")
    tree = union_all(
        join_in_blocks(nodes.where("parent IS NOT NULL"), parents, ["parent"], "id"),
        nodes.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("bigint")),
    )
    return (
        tree.join(totals, "id").join(families.select("id", "n_children"), "id", "left").join(ending_members(ends), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
