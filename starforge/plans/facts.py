"""The sales fact at (order, product) grain and its checks.

A fact row is an order line whose header exists, with the header customer's version in force on
the order day (half-open ranges), the product's surrogate key and the calendar key of the order
day. Lines failing any lookup are dropped by inner joins; ``unmatched_fact_lines`` reports them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import CALENDAR_END, CALENDAR_START, calendar_days
from starforge.operators.lookups import lookup_date_key, lookup_surrogate_key, point_in_time_join, shuffled
from starforge.sources.tables import FACT_DDL, TableSpec

FACT_COLUMNS = ["order_id", "product_id", "customer_key", "product_key", "date_key", "quantity", "discount"]
FACT_KEYS = ["order_id", "product_id"]


class FactGrainError(ValueError):
    """(order_id, product_id) is not unique in a fact about to be written."""


def build_fact(
    order_lines: DataFrame, orders: DataFrame, customer_dim: DataFrame, product_dim: DataFrame,
    calendar: DataFrame, calendar_range: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
    run_date: dt.date | None = None, bounds: str = "half_open",
) -> DataFrame:
    """Join order lines to their header, customer version, product key and calendar key.

    ``run_date`` restricts the build to orders dated that day; the filter is applied to the
    headers before any join.
    """
    headers = orders.select("order_id", "order_date", "customer_id")
    if run_date is not None:
        headers = headers.where(F.col("order_date") == F.lit(run_date))
    headers = headers.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    j = order_lines.join(headers, "order_id")
    j = point_in_time_join(j, customer_dim, ["customer_id"], "order_date", ["customer_key"], bounds)
    j = lookup_surrogate_key(j, product_dim.where(F.col("product_id").isNotNull()), ["product_id"], "product_key")
    j = lookup_date_key(j, calendar, "order_date", calendar_days(*calendar_range))
    return j.select(*FACT_COLUMNS)


def check_fact_grain(fact: DataFrame) -> None:
    """Raise FactGrainError if (order_id, product_id) repeats (one small job)."""
    dup = fact.groupBy(*FACT_KEYS).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise FactGrainError(f"repeated fact key: {dup[0]['order_id']}, {dup[0]['product_id']}")


def with_order_month(fact: DataFrame) -> DataFrame:
    """Add order_month, the first day of the order month, derived from date_key."""
    k = F.col("date_key")
    return fact.withColumn("order_month", F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), F.lit(1)))


def unmatched_fact_lines(
    order_lines: DataFrame, orders: DataFrame, customer_dim: DataFrame, product_dim: DataFrame,
    calendar_range: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
) -> DataFrame:
    """Order lines the fact build drops, with what is missing: header, customer, product, date.

    A line without a usable header (none, or NULL order_date or customer_id) lists only 'header'.
    """
    headers = orders.select("order_id", "order_date", "customer_id", F.lit(True).alias("_h"))
    j = order_lines.select("order_id", "product_id").join(headers, "order_id", "left")
    usable = F.col("_h").isNotNull() & F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()
    j = j.withColumn("_usable", usable)
    cust = customer_dim.select(
        F.col("customer_id").alias("_cid"), "valid_from", "valid_to", F.lit(True).alias("_c")
    )
    cond = (
        F.col("_usable") & (F.col("customer_id") == F.col("_cid"))
        & (F.col("valid_from") <= F.col("order_date")) & (F.col("order_date") < F.col("valid_to"))
    )
    with_cust = j.join(cust, cond, "left").select(*j.columns, "_c").dropDuplicates(["order_id", "product_id"])
    prods = product_dim.where(F.col("product_id").isNotNull()).select("product_id", F.lit(True).alias("_p")).distinct()
    k = with_cust.join(prods, "product_id", "left")
    lo, hi = calendar_range
    in_cal = (F.col("order_date") >= F.lit(lo)) & (F.col("order_date") <= F.lit(hi))
    missing = F.when(~F.col("_usable"), F.array(F.lit("header"))).otherwise(F.array_compact(F.array(
        F.when(F.col("_c").isNull(), F.lit("customer")),
        F.when(F.col("_p").isNull(), F.lit("product")),
        F.when(~in_cal, F.lit("date")),
    )))
    return k.select("order_id", "product_id", missing.alias("missing")).where(F.size("missing") > 0)


def fact_units_reconciliation(order_lines: DataFrame, orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Per order month of the line's header: units in the lines, in the fact, and dropped."""
    month = orders.select("order_id", F.trunc("order_date", "month").alias("month"))
    lm = order_lines.join(month, "order_id", "left")
    f = fact.select(*FACT_KEYS, F.col("quantity").alias("_fq"))
    j = lm.join(f, FACT_KEYS, "left")
    out = j.groupBy("month").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("line_units"),
        F.coalesce(F.sum("_fq"), F.lit(0)).cast("bigint").alias("fact_units"),
    )
    return out.withColumn("dropped_units", F.col("line_units") - F.col("fact_units"))


def star_units_by_region_category_year(
    fact: DataFrame, customer_dim: DataFrame, product_dim: DataFrame, calendar: DataFrame,
    calendar_range: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
) -> DataFrame:
    """Units and fact lines by customer region (the version in force), category and year.

    A star join: the fact's surrogate keys select the customer version, the product and the day.
    """
    cal = calendar.select("date_key", "year")
    if calendar_days(*calendar_range) <= 100_000:
        cal = F.broadcast(cal)
    j = (
        fact.join(shuffled(customer_dim.select("customer_key", "region")), "customer_key")
        .join(shuffled(product_dim.select("product_key", "category")), "product_key")
        .join(cal, "date_key")
    )
    return j.groupBy("region", "category", "year").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines")
    )


def order_day(date_key: str = "date_key"):
    """The day that a yyyymmdd calendar key names."""
    return F.to_date(F.col(date_key).cast("string"), "yyyyMMdd")


def customer_version_coverage(fact: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Per order year, how many fact lines use a customer version opened on the order day, and earlier."""
    j = fact.join(shuffled(customer_dim.select("customer_key", "valid_from")), "customer_key").select(order_day().alias("day"), "valid_from")
    out = j.groupBy(F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("valid_from") == F.col("day")).alias("same_day_lines")
    ).withColumn("earlier_lines", F.col("lines") - F.col("same_day_lines"))
    return out.select("*", *[(F.col(f"{c}_lines") / F.col("lines")).alias(f"{c}_share") for c in ("same_day", "earlier")])


CLUSTERED_FACT = TableSpec("fact_sales_clustered", "gold", FACT_DDL, tuple(FACT_KEYS), "Sales fact whose files are cut by day and order.")

SALES_MART = TableSpec(
    "sales_mart", "gold",
    "order_id string, product_id string, order_date date, year int, quarter int, month int, customer_id string, segment string, "
    "country string, region string, state string, city string, product_name string, category string, sub_category string, "
    "quantity int, discount decimal(5,2), total_amount double",
    tuple(FACT_KEYS), "The star schema as one flat table, with sales amounts.",
)


def sales_mart(fact: DataFrame, totals: DataFrame, customer_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Every fact row with its day, customer version, product and sales amount (``order_line_totals``)."""
    day = order_day()
    j = (
        fact.withColumns({"order_date": day, "year": F.year(day), "quarter": F.quarter(day), "month": F.month(day)})
        .join(shuffled(customer_dim.select("customer_key", "customer_id", "segment", "country", "region", "state", "city")), "customer_key", "left")
        .join(shuffled(product_dim.select("product_key", "product_name", "category", "sub_category")), "product_key", "left")
        .join(totals.select(*FACT_KEYS, "total_amount"), FACT_KEYS, "left")
    )
    return j.select(*SALES_MART.columns)
