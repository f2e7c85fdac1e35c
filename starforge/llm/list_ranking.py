"""Positions of the items of linked lists, found by hopping between sampled items.

About one item in ``STRIDE`` is a stop. Every item follows its link, then the link of where it
arrived, so its reach doubles each round, until it meets a stop. The stops form a list of their own,
a sixteenth as long, which is ranked the same way; what fits in ``SMALL`` rows is ranked in one task.
Work so grows with the number of items, not with the number of items times the rounds. An item is the
target of one link only, so no join key is hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.sets import union_all
from starforge.sources.tables import materialize

STRIDE = 16
SMALL = 50_000


def _rank_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances of all rows of one small list table."""
    found = list(batches)
    if not sum(map(len, found)):
        return
    found = pa.Table.from_batches(found)
    items = found["item"].to_numpy()
    order = np.argsort(items)
    ends = np.asarray(found["after"].is_null())
    to = order[np.minimum(np.searchsorted(items, found["after"].fill_null(0).to_numpy(), sorter=order), len(items) - 1)]
    to[ends] = np.flatnonzero(ends)
    hops = found["hops"].to_numpy().copy()
    last = hops * ends  # what an end still has to go counts once
    hops[ends] = 0
    while (to != to[to]).any():
        hops, to = hops + hops[to], to[to]
    left = hops + last[to]
    yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(left)], names=["item", "left"])


def distances_to_end(links: DataFrame, small: int = SMALL, turn: int = 0) -> DataFrame:
    """(item, left) from (item, after, hops): the hops from each item to the end of its list.

    Items are unique bigints; ``after`` is the next item, null at an end, and ``hops`` how far that is.
    Lists have no cycles.
    """
    if links.limit(small + 1).count() <= small:
        return links.select("item", "after", "hops").coalesce(1).mapInArrow(_rank_in_task, "item bigint, left bigint")

    def stop(column: str) -> F.Column:
        return F.pmod(F.xxhash64(column, F.lit(turn)), F.lit(STRIDE)) == 0

    arrived, moving = [], links.select("item", "after", "hops")
    reach = moving
    while True:
        there = F.col("after").isNull() | stop("after")
        arrived.append(moving.where(there))
        moving = moving.where(~there)
        if moving.isEmpty():
            break
        ahead = reach.select(F.col("item").alias("after"), F.col("after").alias("_then"), F.col("hops").alias("_more"))
        moving = materialize(moving.join(ahead, "after").select("item", F.col("_then").alias("after"), (F.col("hops") + F.col("_more")).alias("hops")))
        reach = union_all(*arrived, moving)
    reach = materialize(union_all(*arrived))
    stops = distances_to_end(materialize(reach.where(stop("item"))), small, turn + 1)
    rest = stops.select(F.col("item").alias("after"), F.col("left").alias("_rest"))
    return materialize(reach.join(rest, "after", "left").select("item", (F.col("hops") + F.coalesce("_rest", F.lit(0))).alias("left")))
