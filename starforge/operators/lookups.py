"""Star-schema lookups: header joins, surrogate key lookups and point-in-time joins.

Only the calendar is broadcast, because its size is bounded by its date range, which is checked
before the hint is applied. Dimensions and their keys grow with the input and are shuffled: the planner
goes by the size of their compressed files, a small part of what they take in memory, and a broadcast
passes through the driver. A key carrying a large share of rows (one big account) is split by AQE's
skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Calendars up to this many days (about 270 years) are broadcast.
MAX_BROADCAST_CALENDAR_DAYS = 100_000
# Computed key sets of up to this many rows may be broadcast.
MAX_BROADCAST_KEYS = 100_000
# Years that a point-in-time join tells apart.
SPREAD_YEARS = (2010, 2030)


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as one side of a join that shuffles both, however small the planner takes it to be."""
    return df.hint("merge")


def join_keys(keys: DataFrame) -> DataFrame:
    """A computed set of keys as one side of a join: shuffled if it is too large to pass through the driver."""
    return shuffled(keys) if keys.count() > MAX_BROADCAST_KEYS else keys


def lookup_surrogate_key(fact: DataFrame, dim: DataFrame, keys: Sequence[str], key_col: str, how: str = "inner") -> DataFrame:
    """Attach ``key_col`` from a dimension by business key; unmatched rows drop unless how='left'."""
    return fact.join(shuffled(dim.select(*keys, key_col)), list(keys), how)


def _year(day: str) -> Column:
    """The day's year; the first and last of ``SPREAD_YEARS`` also stand for all years beyond."""
    return F.greatest(F.lit(SPREAD_YEARS[0]), F.least(F.year(day), F.lit(SPREAD_YEARS[1])))


def point_in_time_join(
    fact: DataFrame, dim: DataFrame, keys: Sequence[str], at: str, columns: Sequence[str],
    bounds: str = "half_open", how: str = "inner",
) -> DataFrame:
    """Attach the dimension version in force at ``fact[at]``.

    'half_open' matches valid_from <= at < valid_to; 'closed' matches valid_from <= at <= valid_to. Each
    version is listed under every year it covers and the year joins the key. A row so meets only the versions
    of its year, and a key with a third of all rows is spread over as many tasks as it has years. Both sides
    are shuffled, whatever the planner takes the listed versions' size to be.
    """
    if bounds not in ("half_open", "closed"):
        raise ValueError("bounds must be 'half_open' or 'closed'")
    d = dim.select(*[F.col(k).alias(f"_d_{k}") for k in keys], "valid_from", "valid_to", *[F.col(c).alias(f"_d_{c}") for c in columns],
                   F.explode(F.sequence(_year("valid_from"), _year("valid_to"))).alias("_year"))
    eq = reduce(lambda a, b: a & b, [fact[k] == d[f"_d_{k}"] for k in keys], _year(at) == F.col("_year"))
    upper = (F.col(at) < F.col("valid_to")) if bounds == "half_open" else (F.col(at) <= F.col("valid_to"))
    cond = eq & (F.col("valid_from") <= F.col(at)) & upper
    out = fact.join(shuffled(d), cond, how)
    return out.select(*fact.columns, *[F.col(f"_d_{c}").alias(c) for c in columns])


def lookup_date_key(fact: DataFrame, calendar: DataFrame, column: str, calendar_days: int, how: str = "inner") -> DataFrame:
    """Attach ``date_key`` on ``fact[column] = calendar.date``; dates outside the calendar drop.

    Days are compared by number: Spark holds a broadcast with one integer key in about the size of its rows,
    any other takes a whole memory page (up to 64 MB) on the driver and every executor.
    """
    cal = calendar.select(F.unix_date("date").alias("_cal_day"), "date_key")
    if calendar_days <= MAX_BROADCAST_CALENDAR_DAYS:
        cal = F.broadcast(cal)
    return fact.join(cal, F.unix_date(fact[column]) == cal["_cal_day"], how).drop("_cal_day")
