"""Global numbering and surrogate keys without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead the rows
are range-partitioned on the ordering, sorted within partitions and tagged with
``monotonically_increasing_id`` (partition index in the high bits, position in the low bits).
The result is written once to the shared checkpoint folder (``materialize``) because range
bounds are sampled, so a recomputation could split the data differently. Per-partition row counts (one row per
partition, a proven small size) are turned into offsets and broadcast back. The number a row
gets equals a global ``row_number()`` over the same ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.sources.tables import checkpoint_dir, materialize

_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _ranged(df: DataFrame, order: Sequence[Column | str], partitions: int | None) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    n = _partitions(df, partitions)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    return materialize(ranged).withColumn("_part", F.shiftright("_pos", 33))


def _offsets(ranged: DataFrame, value: Column | None = None) -> DataFrame:
    amount = F.count(F.lit(1)) if value is None else F.sum(value)
    per_part = ranged.groupBy("_part").agg(amount.alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))


def global_row_number(
    df: DataFrame, order: Sequence[Column | str], out: str = "row_number", partitions: int | None = None
) -> DataFrame:
    """Add ``out`` = 1, 2, ... in ``order`` over the whole DataFrame (ties broken arbitrarily)."""
    ranged = _ranged(df, order, partitions)
    offsets = _offsets(ranged)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.col("_pos").bitwiseAND(F.lit(_LOW_BITS)) + 1)
        .drop("_pos", "_part", "_offset")
    )


def exclusive_prefix_sum(
    df: DataFrame, order: Sequence[Column | str], value: str, out: str, partitions: int | None = None
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows before this one in ``order``."""
    ranged = _ranged(df, order, partitions)
    offsets = _offsets(ranged, F.col(value))
    within = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_pos", "_part", "_offset")
    )


def count_below(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` = number of rows whose ``value`` is strictly smaller (a global rank minus one).

    Distinct values are counted first (a partial aggregation, so a value shared by a third of
    the rows costs one row), prefix sums are taken over the distinct values, and the result is
    joined back on the value.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    below = exclusive_prefix_sum(counts, [F.col(value).asc_nulls_first()], "_cnt", out).drop("_cnt")
    return df.join(below, value, "left")


def assign_surrogate_keys(
    new_rows: DataFrame, order: Sequence[Column | str], key: str, start_after: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Give each row a unique BIGINT key: ``start_after`` + its position in ``order``.

    With a unique ordering the keys equal a global numbering whatever the data layout, so a
    rerun on the same input gives the same keys.
    """
    numbered = global_row_number(new_rows, order, "_rn", partitions)
    return numbered.withColumn(key, (F.lit(int(start_after)) + F.col("_rn")).cast("bigint")).drop("_rn")


def max_key(df: DataFrame, key: str) -> int:
    """The largest existing key, or 0 for an empty table (one scalar to the driver)."""
    row = df.agg(F.max(key).alias("m")).collect()[0]
    return int(row["m"]) if row["m"] is not None else 0
