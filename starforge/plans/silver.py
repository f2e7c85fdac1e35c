"""Entity tables refined from the raw lines: products, order headers, order lines, customers.

Where several raw rows describe one entity, one whole row is chosen (values of different rows are
never mixed): the copy from the newest load, then the latest workbook and row, then the smallest
values, which makes every build deterministic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.dates import utc_date
from starforge.operators.dedupe import latest_copies, pick_one


def newest_first() -> list:
    """Row preference among copies: newest load, then latest workbook and row."""
    return [F.col("load_id").desc(), F.col("file_id").desc(), F.col("row_id").desc()]


# Among copies of a workbook row in one load that differ, the greatest values count.
LINE_TIES = ("order_id", "product_id", "quantity", "discount")
PRODUCT_ATTRS = ["product_name", "category", "sub_category"]
CUSTOMER_ATTRS = ["customer_name", "segment", "country", "city", "state", "postal_code", "region"]


def _values_asc(cols):
    return [F.col(c).asc_nulls_first() for c in cols]


SEEN = ("load_id", "file_id", "row_id")  # the raw row that an entity row was taken from


@dataclass(frozen=True)
class Entity:
    """Rows taken whole from one raw row each: the latest by ``latest``, then the newest, then smallest values.

    A stored entity keeps the ``SEEN`` columns of its row. Rows of a new load so compete with it directly, and
    older raw rows need not be read again.
    """

    keys: tuple[str, ...]
    rows: Callable[[DataFrame], DataFrame]
    latest: tuple[str, ...] = ()

    def best(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*self.keys, *self.latest, *SEEN, "updated_at")]
        return pick_one(rows, self.keys, [*[F.col(c).desc_nulls_last() for c in self.latest], *newest_first(), *_values_asc(values)])

    def of(self, lines: DataFrame) -> DataFrame:
        return self.best(self.rows(lines))


def _product_rows(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("product_id").isNotNull()).select("product_id", *PRODUCT_ATTRS, *SEEN)


def _order_rows(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("order_id").isNotNull()).select(
        "order_id", utc_date("order_date").alias("order_date"), utc_date("ship_date").alias("ship_date"),
        "ship_mode", "returned", "customer_id", F.col("retail_sales_people").alias("sales_person_name"), *SEEN,
    )


def _customer_rows(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("customer_id").isNotNull()).select("customer_id", *CUSTOMER_ATTRS, utc_date("order_date").alias("order_date"), *SEEN)


def _customer_day_rows(lines: DataFrame) -> DataFrame:
    dated = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return dated.select("customer_id", utc_date("order_date").alias("day"), *CUSTOMER_ATTRS, *SEEN)


ENTITIES = {
    "products": Entity(("product_id",), _product_rows),
    "orders": Entity(("order_id",), _order_rows),
    "customers": Entity(("customer_id",), _customer_rows, ("order_date",)),
    "customer_days": Entity(("customer_id", "day"), _customer_day_rows),
}


def silver_products(lines: DataFrame, updated_at: dt.datetime | None = None) -> DataFrame:
    """One row per non-NULL product_id with name, category and sub-category from one row."""
    return ENTITIES["products"].of(lines).drop(*SEEN).withColumn("updated_at", F.lit(updated_at).cast("timestamp"))


def silver_orders(lines: DataFrame) -> DataFrame:
    """One header per non-NULL order_id, all fields from one row; dates are UTC days."""
    return ENTITIES["orders"].of(lines).drop(*SEEN)


def silver_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines at (order, product) grain: keys, quantity and discount (see ``order_line_totals``)."""
    return order_line_totals(lines).drop("total_amount", "load_id")


def line_values(units: Column, weighted: Column, weight: Column) -> tuple[Column, Column]:
    """Quantity and discount of an order line from its sums; the discount is NULL where nothing weighs."""
    return units.cast("int"), F.when(weight != 0, F.round(weighted / weight, 2)).try_cast("decimal(5,2)")


def order_line_totals(lines: DataFrame) -> DataFrame:
    """Quantity, discount and sales amount per (order, product), from the newest load (load_id) carrying each pair.

    Each workbook row counts once (its latest copy). quantity is the sum of non-NULL
    quantities; discount is weighted by quantity over rows with both values, in exact decimal
    arithmetic, rounded half up to two places (NULL when the weight is 0 or absent).
    """
    c = latest_copies(lines, ties=LINE_TIES).where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    pair = Window.partitionBy("order_id", "product_id")
    c = c.withColumn("_newest", F.max("load_id").over(pair)).where(F.col("load_id") == F.col("_newest"))
    q = F.col("quantity").cast("decimal(20,0)")
    d = F.col("discount").cast("decimal(18,10)")
    both = F.col("quantity").isNotNull() & F.col("discount").isNotNull()
    agg = c.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("_q"),
        F.sum(F.when(both, q * d)).alias("_wd"),
        F.sum(F.when(both, q)).alias("_w"),
        F.sum("sales").alias("total_amount"), F.max("load_id").alias("load_id"),
    )
    quantity, discount = line_values(F.col("_q"), F.col("_wd"), F.col("_w"))
    return agg.select(
        "order_id", "product_id", quantity.alias("quantity"), discount.alias("discount"), "total_amount", "load_id",
    )


def silver_customers(lines: DataFrame) -> DataFrame:
    """Each customer's attributes from one row dated on their latest order day.

    Ids compare exactly (a trailing blank makes another id); names are kept as written.
    """
    return ENTITIES["customers"].of(lines).drop(*SEEN)
