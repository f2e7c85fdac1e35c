"""Keep one whole row per key.

All pickers use ``row_number() == 1`` over a key window. Catalyst turns that filter into a
WindowGroupLimit that runs on both sides of the shuffle, so a hot key is cut to one row per map
partition before it is exchanged, and the choice is always a whole row, never a mix of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPY_KEY = ("file_id", "row_id")


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first in ``order``. NULL keys form one group each, as in GROUP BY."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def latest_copies(
    lines: DataFrame, key: Sequence[str] = COPY_KEY, version: str = "load_id", ties: Sequence[str] = (),
) -> DataFrame:
    """Each workbook row once: its copy from the greatest load.

    Rows written twice in a load and workbooks landed again by a later load share
    (file_id, row_id); the copy with the greatest load_id wins and is kept whole. Among copies of one
    load the greatest values of ``ties`` win, in that order, NULL lowest. Without them any may win; name the
    columns in use to make the choice the same however the rows are laid out.
    """
    return pick_one(lines, key, [F.col(c).desc_nulls_last() for c in (version, *ties) if c in lines.columns])


def first_copies(lines: DataFrame, key: Sequence[str] = COPY_KEY, version: str = "load_id") -> DataFrame:
    """Each workbook row once: its first arrival (smallest load_id)."""
    return pick_one(lines, key, [F.col(version).asc()])
