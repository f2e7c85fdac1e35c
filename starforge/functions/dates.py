"""Calendar functions.

Timestamps in the raw tables are UTC instants. Every "date of" a timestamp in this library is
its UTC calendar day, computed from the epoch so that the result does not depend on the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sentinel end date of an open (current) dimension version.
OPEN_END = dt.date(9999, 12, 31)
# Default calendar range of the date dimension.
CALENDAR_START = dt.date(1992, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)

MICROS_PER_DAY = 86_400_000_000

CALENDAR_COLUMNS = [
    "date", "date_key", "year", "month", "day", "week", "quarter", "day_of_week", "is_weekend",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of spark.sql.session.timeZone."""
    ts = _col(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def open_end() -> Column:
    """The open-ended sentinel as a typed DATE literal."""
    return F.lit(OPEN_END)


def date_key(d: Column | str) -> Column:
    """A date as the integer yyyyMMdd."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekend_flag(d: Column | str) -> Column:
    """1 on Saturday or Sunday, 0 on other days, NULL for a NULL date."""
    dow = F.dayofweek(_col(d))
    return F.when(dow.isin(1, 7), F.lit(1)).when(dow.isNotNull(), F.lit(0))


def date_parts(d: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date: calendar year, ISO week, day_of_week with 1 = Sunday."""
    d = _col(d)
    return {
        "date_key": date_key(d),
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "week": F.weekofyear(d),
        "quarter": F.quarter(d),
        "day_of_week": F.dayofweek(d),
        "is_weekend": weekend_flag(d),
    }


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from start to end, both included, generated in parallel by spark.range."""
    days = (end - start).days + 1
    if days <= 0:
        return spark.range(0).select(F.lit(start).alias("date")).limit(0)
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The date dimension: one row per day with its key and calendar attributes."""
    return date_spine(spark, start, end).withColumns(date_parts("date")).select(*CALENDAR_COLUMNS)


def calendar_days(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> int:
    """Row count of a calendar range: a proven bound used before broadcasting it."""
    return (end - start).days + 1
