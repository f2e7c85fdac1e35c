"""Row concatenation that is safe under adaptive execution."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

# Coalescing to at most this many partitions never merges anything in practice.
_NO_MERGE = 1 << 30


def union_all(*frames: DataFrame) -> DataFrame:
    """unionByName of all frames, as a plain concatenation of their partitions.

    When all inputs report the same hash partitioning, Spark builds a partition-aware union that
    zips their partitions; adaptive execution can change one input's partition count after
    planning, which then fails at run time. Coalescing each input to at most ``_NO_MERGE``
    partitions moves no data and reports unknown partitioning, so the union just concatenates.
    """
    return reduce(lambda a, b: a.unionByName(b), [f.coalesce(_NO_MERGE) for f in frames])
