"""Reports over the raw order lines.

Most reports count each workbook row once (its copy from the greatest load, see
``latest_copies``), group by UTC calendar attributes and aggregate with built-in functions so
the whole plan stays in whole-stage code generation with map-side partial aggregation.
Ranks inside large groups use global numbering (``starforge.operators.keys``) rather than a
window per group, so a group holding most rows is not sorted in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.dates import utc_date, utc_month_start, utc_year, weekend_flag
from starforge.operators.dedupe import first_copies, latest_copies
from starforge.operators.keys import count_below, global_row_number
from starforge.sources.tables import materialize



def _units() -> F.Column:
    return F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units")


def _lines() -> F.Column:
    return F.count(F.lit(1)).alias("lines")


def units_by_region_category_year(lines: DataFrame) -> DataFrame:
    """Units sold by the customer's region at order time, product category and order year."""
    c = latest_copies(lines)
    return c.groupBy("region", "category", utc_year("order_date").alias("year")).agg(_units(), _lines())


def return_rate_by_ship_mode_year(lines: DataFrame) -> DataFrame:
    """Share of order lines returned ('Yes'), by ship mode and order year."""
    c = latest_copies(lines).where(F.col("returned").isNotNull())
    out = c.groupBy("ship_mode", utc_year("order_date").alias("year")).agg(
        _lines(), F.sum(F.when(F.col("returned") == "Yes", 1).otherwise(0)).cast("bigint").alias("returned_lines")
    )
    return out.withColumn("return_rate", F.col("returned_lines") / F.col("lines"))


def _delays(lines: DataFrame) -> DataFrame:
    c = latest_copies(lines).where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    return c.select("ship_mode", F.datediff(utc_date("ship_date"), utc_date("order_date")).alias("delay"))


def ship_delay_by_mode(lines: DataFrame) -> DataFrame:
    """Order-to-ship days per ship mode (negative when shipped before the order date).

    Delays are whole days in a bounded range, so an exact lower median comes from a histogram
    of (mode, delay) counts with a cumulative count, not from sorting a mode's rows in one task.
    """
    hist = _delays(lines).groupBy("ship_mode", "delay").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("ship_mode").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("ship_mode")
    hist = hist.withColumn("cum", F.sum("n").over(w)).withColumn("total", F.sum("n").over(total))
    median = (
        hist.where(F.col("cum") >= F.ceil(F.col("total") / 2))
        .groupBy("ship_mode").agg(F.min("delay").alias("median_days"))
    )
    stats = hist.groupBy("ship_mode").agg(
        F.sum("n").cast("bigint").alias("lines"),
        (F.sum(F.col("delay") * F.col("n")) / F.sum("n")).cast("double").alias("avg_days"),
        F.min("delay").alias("min_days"),
        F.max("delay").alias("max_days"),
        F.coalesce(F.sum(F.when(F.col("delay") < 0, F.col("n"))), F.lit(0)).cast("bigint").alias("early_lines"),
    )
    return stats.join(median, stats["ship_mode"].eqNullSafe(median["ship_mode"])).select(
        stats["ship_mode"], "lines", "avg_days", "min_days", "max_days", "early_lines",
        F.col("median_days").cast("int").alias("median_days"),
    )


def top_products_by_category_year(lines: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best-selling products by units per category and order year.

    The rank filter on a literal becomes a WindowGroupLimit, so each map task keeps only its
    local top rows per group before the shuffle.
    """
    c = latest_copies(lines).where(
        F.col("product_id").isNotNull() & F.col("category").isNotNull()
        & F.col("order_date").isNotNull() & F.col("quantity").isNotNull()
    )
    units = c.groupBy("category", utc_year("order_date").alias("year"), "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units")
    )
    w = Window.partitionBy("category", "year").orderBy(F.col("units").desc(), F.col("product_id").asc())
    ranked = units.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("category", "year", F.col("rank").cast("int"), "product_id", "units")


def sales_person_year_ranking(lines: DataFrame) -> DataFrame:
    """Sales people ranked by units within each order year; ties share a rank."""
    c = latest_copies(lines).where(
        F.col("retail_sales_people").isNotNull() & F.col("order_date").isNotNull() & F.col("quantity").isNotNull()
    )
    per = c.groupBy(utc_year("order_date").alias("year"), F.col("retail_sales_people").alias("sales_person")).agg(
        F.sum("quantity").cast("bigint").alias("units"), F.countDistinct("order_id").alias("orders")
    )
    w = Window.partitionBy("year").orderBy(F.col("units").desc())
    return per.withColumn("rank", F.rank().over(w).cast("int"))


def customer_lifetime_summary(lines: DataFrame) -> DataFrame:
    """Per customer: first and last order day, distinct orders, lines, units and net sales."""
    c = latest_copies(lines).where(F.col("customer_id").isNotNull())
    d = utc_date("order_date")
    return c.groupBy("customer_id").agg(
        F.min(d).alias("first_order_date"), F.max(d).alias("last_order_date"),
        F.countDistinct("order_id").alias("orders"), _lines(), _units(),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("net_sales"),
    )


def repeat_purchase_cohorts(lines: DataFrame) -> DataFrame:
    """Customers by quarter of first order day, and the share ordering again within 365 days."""
    c = latest_copies(lines).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    days = c.select("customer_id", utc_date("order_date").alias("day")).distinct()
    first = days.groupBy("customer_id").agg(F.min("day").alias("first_day"))
    repeat = (
        days.join(first, "customer_id")
        .where((F.col("day") > F.col("first_day")) & (F.col("day") <= F.date_add("first_day", 365)))
        .select("customer_id").distinct().withColumn("_repeat", F.lit(1))
    )
    per = first.join(repeat, "customer_id", "left").withColumn("cohort", F.trunc("first_day", "quarter"))
    out = per.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("customers"), F.count("_repeat").alias("repeat_customers")
    )
    return out.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def discount_band(discount: F.Column) -> F.Column:
    """none (0 or below), low (to 0.2), mid (to 0.5), high (above 0.5), unknown (NULL)."""
    return (
        F.when(discount.isNull(), "unknown")
        .when(discount <= 0, "none")
        .when(discount <= 0.2, "low")
        .when(discount <= 0.5, "mid")
        .otherwise("high")
    )


def discount_band_summary(lines: DataFrame) -> DataFrame:
    """Lines, units and average discount per discount band."""
    c = latest_copies(lines)
    return c.groupBy(discount_band(F.col("discount")).alias("band")).agg(
        _lines(), F.sum("quantity").cast("bigint").alias("units"), F.avg("discount").alias("avg_discount")
    )


def lines_per_order_histogram(lines: DataFrame) -> DataFrame:
    """Number of orders by their number of lines."""
    c = latest_copies(lines).where(F.col("order_id").isNotNull())
    sizes = c.groupBy("order_id").agg(_lines())
    return sizes.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"))


def product_pairs_in_orders(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders.

    A pair can only reach the threshold if both products do, so the order-product set is first
    reduced to products in at least ``min_orders`` orders (the a-priori rule).
    """
    c = latest_copies(lines).where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    op = materialize(c.select("order_id", "product_id").distinct())
    frequent = op.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    op = op.join(frequent.select("product_id"), "product_id", "left_semi")
    pairs = op.withColumnRenamed("product_id", "product_a").join(op.withColumnRenamed("product_id", "product_b"), "order_id")
    counted = pairs.where(F.col("product_a") < F.col("product_b")).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    return counted.where(F.col("orders") >= min_orders)


def late_arrival_profile(lines: DataFrame) -> DataFrame:
    """Months between the order month and the month a workbook row first arrived."""
    c = first_copies(lines)
    od, ld = utc_date("order_date"), utc_date("loaded_at")
    lag = (F.year(ld) * 12 + F.month(ld)) - (F.year(od) * 12 + F.month(od))
    return c.groupBy(lag.cast("int").alias("lag_months")).agg(_lines())


def weekend_weekday_units(lines: DataFrame) -> DataFrame:
    """Units and lines ordered on weekends versus weekdays, per year."""
    c = latest_copies(lines)
    d = utc_date("order_date")
    return c.groupBy(F.year(d).alias("year"), weekend_flag(d).alias("is_weekend")).agg(_lines(), _units())


def rolling_12_month_units(lines: DataFrame) -> DataFrame:
    """Monthly units per category with a trailing twelve-month total; empty months included."""
    c = latest_copies(lines).where(
        F.col("category").isNotNull() & F.col("order_date").isNotNull() & F.col("quantity").isNotNull()
    )
    monthly = c.groupBy("category", utc_month_start("order_date").alias("month")).agg(
        F.sum("quantity").cast("bigint").alias("units")
    )
    span = monthly.groupBy("category").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select("category", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    full = months.join(monthly, ["category", "month"], "left").withColumn("units", F.coalesce("units", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("category").orderBy("month").rowsBetween(-11, 0)
    return full.withColumn("units_12m", F.sum("units").over(w).cast("bigint"))


def yoy_units_by_region(lines: DataFrame) -> DataFrame:
    """Units per region and year with the previous year's units and growth."""
    c = latest_copies(lines).where(F.col("order_date").isNotNull() & F.col("quantity").isNotNull())
    per = c.groupBy("region", utc_year("order_date").alias("year")).agg(F.sum("quantity").cast("bigint").alias("units"))
    w = Window.partitionBy("region").orderBy("year")
    prev_year, prev_units = F.lag("year").over(w), F.lag("units").over(w)
    out = per.withColumn("prev_units", F.when(prev_year == F.col("year") - 1, prev_units))
    return out.withColumn(
        "growth",
        F.when(F.col("prev_units").isNotNull() & (F.col("prev_units") != 0), F.col("units") / F.col("prev_units") - 1),
    )


def rfm_scores(lines: DataFrame, reference_date: dt.date = dt.date(2027, 1, 9)) -> DataFrame:
    """Recency, frequency and monetary scores (1 to 5) for every customer.

    below(v) is the number of customers with a strictly smaller value, computed by prefix sums
    over the distinct values (``count_below``), so no window spans all customers.
    """
    c = latest_copies(lines).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per = c.groupBy("customer_id").agg(
        F.datediff(F.lit(reference_date), F.max(utc_date("order_date"))).alias("recency_days"),
        F.countDistinct("order_id").alias("frequency"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("monetary"),
    ).cache()
    n = per.count()
    scored = count_below(count_below(count_below(per, "recency_days", "_br"), "frequency", "_bf"), "monetary", "_bm")

    def score(below: str) -> F.Column:
        return F.floor(F.lit(5) * F.col(below) / F.lit(max(n, 1))).cast("int")

    return scored.select(
        "customer_id", F.col("recency_days").cast("int"), "frequency", "monetary",
        (F.lit(5) - score("_br")).alias("r_score"), (F.lit(1) + score("_bf")).alias("f_score"),
        (F.lit(1) + score("_bm")).alias("m_score"),
    )


def account_concentration(lines: DataFrame) -> DataFrame:
    """Share of each year's units bought by its top one percent of customers.

    Customers are numbered globally by (year, units desc, customer_id); a customer's place within
    its year is that number minus the year's first number, so no single task sorts a year.
    """
    c = latest_copies(lines).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & F.col("quantity").isNotNull()
    )
    per = c.groupBy(utc_year("order_date").alias("year"), "customer_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    numbered = global_row_number(
        per, [F.col("year").asc(), F.col("units").desc(), F.col("customer_id").asc()], "_rn"
    )
    years = numbered.groupBy("year").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("units").cast("bigint").alias("total_units"),
        F.min("_rn").alias("_first"),
    ).withColumn("_k", F.ceil(F.col("customers") / 100))
    top = numbered.join(years.select("year", "_first", "_k"), "year").where(
        F.col("_rn") - F.col("_first") < F.col("_k")
    )
    top_agg = top.groupBy("year").agg(
        F.sum("units").cast("bigint").alias("top_units"),
        F.min_by("customer_id", "_rn").alias("top_customer"),
    )
    out = years.join(top_agg, "year")
    return out.select(
        F.col("year").cast("int"), "customers", "total_units", "top_units",
        F.when(F.col("total_units") != 0, F.col("top_units") / F.col("total_units")).alias("top_share"),
        "top_customer",
    )


def monthly_sales_by_category(lines: DataFrame) -> DataFrame:
    """Monthly net sales, profit and units per product category."""
    c = latest_copies(lines).where(F.col("order_date").isNotNull())
    return c.groupBy(utc_month_start("order_date").alias("month"), "category").agg(
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("net_sales"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit"), _units(), _lines(),
    )


def approx_distinct_customers_by_region_month(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per region and month, from mergeable HLL sketches.

    With lgConfigK = 14 the relative standard error is about 0.8 %, and small counts are held
    exactly in the sketch's list and set modes.
    """
    c = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    sk = c.groupBy("region", utc_month_start("order_date").alias("month")).agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch")
    )
    return sk.select("region", "month", F.round(F.hll_sketch_estimate("sketch")).cast("double").alias("customers"))


def approx_ship_delay_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of order-to-ship days per ship mode (Greenwald-Khanna)."""
    d = _delays(lines)
    q = d.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "ship_mode", "lines", F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"),
    )


def approx_heavy_hitter_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Per year, products with at least ``share`` of the year's units.

    Units per (year, product) come from a hash aggregation with map-side combine, which is
    already a compact summary, so the reported units are exact (well within the error bound a
    sketch would need).
    """
    c = latest_copies(lines).where(
        F.col("product_id").isNotNull() & F.col("order_date").isNotNull() & F.col("quantity").isNotNull()
    )
    per = c.groupBy(utc_year("order_date").alias("year"), "product_id").agg(F.sum("quantity").alias("u"))
    totals = per.groupBy("year").agg(F.sum("u").alias("t"))
    return per.join(totals, "year").where(F.col("u") >= F.lit(share) * F.col("t")).select(
        F.col("year").cast("int"), "product_id", F.col("u").cast("double").alias("est_units")
    )


def stratified_line_sample(lines: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each counted row kept independently with probability ``fraction``, alike in every region.

    The draw is a hash of (seed, file_id, row_id), so the sample does not depend on partitioning
    and the same seed and input give the same rows.
    """
    c = latest_copies(lines, ties=lines.columns)
    h = F.xxhash64(F.lit(seed), F.col("file_id"), F.col("row_id"))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))
    return c.where(u < F.lit(fraction))


def units_by_region_as_was_vs_as_is(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Units per region by the row's own region (as was) and by the customer's latest region (as is).

    ``customers`` is the customers entity (one row per customer_id). Each row contributes its
    units twice, once under each region, in a single aggregation.
    """
    c = latest_copies(lines).where(F.col("customer_id").isNotNull() & F.col("quantity").isNotNull())
    cur = customers.select("customer_id", F.col("region").alias("_is_region"))
    j = c.select("customer_id", "region", "quantity").join(cur, "customer_id", "left")
    both = j.select(
        F.explode(F.array(
            F.struct(F.col("region").alias("region"), F.col("quantity").alias("was"), F.lit(0).cast("bigint").alias("is_")),
            F.struct(F.col("_is_region").alias("region"), F.lit(0).cast("bigint").alias("was"), F.col("quantity").alias("is_")),
        )).alias("x")
    ).select("x.*")
    return both.groupBy("region").agg(
        F.sum("was").cast("bigint").alias("units_as_was"), F.sum("is_").cast("bigint").alias("units_as_is")
    )


def column_null_profile(lines: DataFrame) -> DataFrame:
    """Per load: rows, and NULL counts in the columns the warehouse relies on."""
    cols = ["order_id", "order_date", "customer_id", "product_id", "quantity", "discount", "postal_code"]
    return lines.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint").alias(f"null_{c}") for c in cols],
    )


def _version_transitions(versions: DataFrame, column_pairs: dict[str, str]) -> DataFrame:
    """Consecutive versions of each customer with the earlier version's columns alongside."""
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    out = versions.withColumn("_has_prev", F.lag(F.lit(1)).over(w).isNotNull())
    for src, alias in column_pairs.items():
        out = out.withColumn(alias, F.lag(src).over(w))
    return out.where(F.col("_has_prev"))


def segment_migration_matrix(versions: DataFrame) -> DataFrame:
    """Segment changes between consecutive customer versions, per year of the later version."""
    t = _version_transitions(versions, {"segment": "from_segment"})
    t = t.where(~F.col("from_segment").eqNullSafe(F.col("segment")))
    return t.groupBy("from_segment", F.col("segment").alias("to_segment"), F.year("valid_from").alias("year")).agg(
        F.count(F.lit(1)).alias("changes")
    )


def customer_moves_by_region(versions: DataFrame) -> DataFrame:
    """Relocations (city or state changed) between consecutive versions, by regions and year."""
    t = _version_transitions(versions, {"city": "_prev_city", "state": "_prev_state", "region": "from_region"})
    moved = ~F.col("_prev_city").eqNullSafe(F.col("city")) | ~F.col("_prev_state").eqNullSafe(F.col("state"))
    return t.where(moved).groupBy("from_region", F.col("region").alias("to_region"), F.year("valid_from").alias("year")).agg(
        F.count(F.lit(1)).alias("moves")
    )
