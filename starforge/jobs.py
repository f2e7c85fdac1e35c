"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The input folder holds one Parquet file per table (``landed_lines.parquet``,
``customer_history.parquet``, ``product_catalog.parquet``, ``sheet_cells.parquet``,
``landed_files.parquet``). Jobs that store tables write into a fresh warehouse folder (see
``Warehouse.fresh``) so that a run never alters its inputs and can be repeated.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import CALENDAR_END, utc_date
from starforge.operators.dedupe import latest_copies
from starforge.operators.keys import assign_surrogate_keys, global_row_number
from starforge.operators.lookups import point_in_time_join
from starforge.operators.scd import check_upsert_source, scd1_upsert
from starforge.operators.sets import union_all
from starforge.plans import dimensions as dims
from starforge.plans import changes, facts, quality, reports, silver, summaries, upkeep
from starforge.plans.partitions import rewrite_months
from starforge.sources import any_workbooks, workbooks, xlsx
from starforge.sources.tables import Warehouse, materialize, read_source

LINES, HISTORY, CATALOG, CELLS, FILES = "landed_lines", "customer_history", "product_catalog", "sheet_cells", "landed_files"


def _lines(spark: SparkSession, src: str) -> DataFrame:
    return read_source(spark, src, LINES)


def latest_load_time(lines: DataFrame) -> dt.datetime | None:
    """Time of the newest load: the default load timestamp of dimension updates."""
    return lines.agg(F.max("loaded_at").alias("m")).collect()[0]["m"]


# ---------------------------------------------------------------- reports over raw lines

def units_by_region_category_year(spark: SparkSession, src: str) -> DataFrame:
    return reports.units_by_region_category_year(_lines(spark, src))


def return_rate_by_ship_mode_year(spark: SparkSession, src: str) -> DataFrame:
    return reports.return_rate_by_ship_mode_year(_lines(spark, src))


def ship_delay_by_mode(spark: SparkSession, src: str) -> DataFrame:
    return reports.ship_delay_by_mode(_lines(spark, src))


def top_products_by_category_year(spark: SparkSession, src: str) -> DataFrame:
    return reports.top_products_by_category_year(_lines(spark, src))


def sales_person_year_ranking(spark: SparkSession, src: str) -> DataFrame:
    return reports.sales_person_year_ranking(_lines(spark, src))


def customer_lifetime_summary(spark: SparkSession, src: str) -> DataFrame:
    return reports.customer_lifetime_summary(_lines(spark, src))


def repeat_purchase_cohorts(spark: SparkSession, src: str) -> DataFrame:
    return reports.repeat_purchase_cohorts(_lines(spark, src))


def discount_band_summary(spark: SparkSession, src: str) -> DataFrame:
    return reports.discount_band_summary(_lines(spark, src))


def lines_per_order_histogram(spark: SparkSession, src: str) -> DataFrame:
    return reports.lines_per_order_histogram(_lines(spark, src))


def product_pairs_in_orders(spark: SparkSession, src: str, min_orders: int = 5) -> DataFrame:
    return reports.product_pairs_in_orders(_lines(spark, src), min_orders)


def segment_migration_matrix(spark: SparkSession, src: str) -> DataFrame:
    return reports.segment_migration_matrix(dims.customer_versions(_lines(spark, src)))


def customer_moves_by_region(spark: SparkSession, src: str) -> DataFrame:
    return reports.customer_moves_by_region(dims.customer_versions(_lines(spark, src)))


def late_arrival_profile(spark: SparkSession, src: str) -> DataFrame:
    return reports.late_arrival_profile(_lines(spark, src))


def column_null_profile(spark: SparkSession, src: str) -> DataFrame:
    return reports.column_null_profile(_lines(spark, src))


def weekend_weekday_units(spark: SparkSession, src: str) -> DataFrame:
    return reports.weekend_weekday_units(_lines(spark, src))


def rolling_12_month_units(spark: SparkSession, src: str) -> DataFrame:
    return reports.rolling_12_month_units(_lines(spark, src))


def yoy_units_by_region(spark: SparkSession, src: str) -> DataFrame:
    return reports.yoy_units_by_region(_lines(spark, src))


def rfm_scores(spark: SparkSession, src: str, reference_date: dt.date = dt.date(2027, 1, 9)) -> DataFrame:
    return reports.rfm_scores(_lines(spark, src), reference_date)


def account_concentration(spark: SparkSession, src: str) -> DataFrame:
    return reports.account_concentration(_lines(spark, src))


def monthly_sales_by_category(spark: SparkSession, src: str) -> DataFrame:
    return reports.monthly_sales_by_category(_lines(spark, src))


def approx_distinct_customers_by_region_month(spark: SparkSession, src: str) -> DataFrame:
    return reports.approx_distinct_customers_by_region_month(_lines(spark, src))


def approx_ship_delay_quantiles(spark: SparkSession, src: str) -> DataFrame:
    return reports.approx_ship_delay_quantiles(_lines(spark, src))


def approx_heavy_hitter_products(spark: SparkSession, src: str) -> DataFrame:
    return reports.approx_heavy_hitter_products(_lines(spark, src))


def stratified_line_sample(spark: SparkSession, src: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    return reports.stratified_line_sample(_lines(spark, src), fraction, seed)


def units_by_region_as_was_vs_as_is(spark: SparkSession, src: str) -> DataFrame:
    lines = _lines(spark, src)
    return reports.units_by_region_as_was_vs_as_is(lines, silver.silver_customers(lines))


# ---------------------------------------------------------------- quality

def order_header_conflicts(spark: SparkSession, src: str) -> DataFrame:
    return quality.order_header_conflicts(_lines(spark, src))


def repeated_order_products(spark: SparkSession, src: str) -> DataFrame:
    return quality.repeated_order_products(_lines(spark, src))


def customer_name_variants(spark: SparkSession, src: str) -> DataFrame:
    return quality.customer_name_variants(_lines(spark, src))


def customer_identity_clusters(spark: SparkSession, src: str) -> DataFrame:
    return quality.customer_identity_clusters(_lines(spark, src))


def dedupe_landed_lines(spark: SparkSession, src: str) -> DataFrame:
    return latest_copies(_lines(spark, src))


def quarantine_invalid_lines(spark: SparkSession, src: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Split the latest copies into the clean table and the quarantine; return the quarantine."""
    wh = warehouse or Warehouse.fresh(spark)
    clean, bad = quality.split_quarantine(_lines(spark, src))
    wh.replace("clean_lines", clean)
    wh.replace("quarantine", bad.withColumn("reasons", F.to_json("reasons")))
    stored = wh.read("quarantine")
    return stored.withColumn("reasons", F.from_json("reasons", "array<string>"))


def reconcile_file_counts(spark: SparkSession, src: str) -> DataFrame:
    return quality.reconcile_file_counts(read_source(spark, src, FILES), _lines(spark, src), read_source(spark, src, CELLS))


def audit_customer_history(spark: SparkSession, src: str) -> DataFrame:
    return dims.audit_customer_history(read_source(spark, src, HISTORY))


# ---------------------------------------------------------------- customer dimension

def current_customer_versions(spark: SparkSession, src: str) -> DataFrame:
    return dims.current_customer_versions(read_source(spark, src, HISTORY))


def detect_customer_changes(spark: SparkSession, src: str, since: dt.datetime = dims.DEFAULT_SINCE) -> DataFrame:
    return dims.detect_customer_changes(read_source(spark, src, HISTORY), _lines(spark, src), since)


def new_customer_ids(spark: SparkSession, src: str) -> DataFrame:
    return dims.new_customer_ids(read_source(spark, src, HISTORY), _lines(spark, src))


def customers_as_of_date(spark: SparkSession, src: str, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    return dims.customers_as_of(_lines(spark, src), as_of)


def point_in_time_customer_lookup(spark: SparkSession, src: str, bounds: str = "half_open") -> DataFrame:
    """Each counted raw line with the customer version(s) in force on its order day."""
    c = latest_copies(_lines(spark, src)).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    c = c.select("file_id", "row_id", "order_id", "customer_id", utc_date("order_date").alias("order_date"))
    hist = read_source(spark, src, HISTORY)
    return point_in_time_join(c, hist, ["customer_id"], "order_date", ["customer_key"], bounds)


def repair_validity_overlaps(spark: SparkSession, src: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse.fresh(spark)
    wh.replace("dim_customer", dims.repair_validity_overlaps(read_source(spark, src, HISTORY)))
    return wh.read("dim_customer")


def dim_customer_rebuild(spark: SparkSession, src: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse.fresh(spark)
    wh.replace("dim_customer", dims.dim_customer_rebuild(_lines(spark, src)))
    return wh.read("dim_customer")


def dim_customer_incremental(
    spark: SparkSession, src: str, since: dt.datetime = dims.DEFAULT_SINCE, warehouse: Warehouse | None = None
) -> DataFrame:
    """Next customer dimension after the new loads; late customers go to their own table."""
    wh = warehouse or Warehouse.fresh(spark)
    nxt, late = dims.dim_customer_incremental(read_source(spark, src, HISTORY), _lines(spark, src), since)
    late = materialize(late)
    wh.replace("dim_customer", nxt)
    wh.append("late_customers", late.withColumn("reported_at", F.current_timestamp()))
    return wh.read("dim_customer")


def late_customer_repair(
    spark: SparkSession, src: str, since: dt.datetime = dims.DEFAULT_SINCE, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild late customers' history, store the repaired dimension and reload their facts."""
    wh = warehouse or Warehouse.fresh(spark)
    lines = _lines(spark, src)
    hist = materialize(wh.read("dim_customer") if wh.exists("dim_customer") else read_source(spark, src, HISTORY))
    repaired = materialize(dims.late_customer_repair(hist, lines, since))
    late_ids = repaired.select("customer_id").distinct()
    orders = silver.silver_orders(lines).join(late_ids, "customer_id", "left_semi").select("order_id")
    load_fact(wh, lines, read_source(spark, src, CATALOG), orders, dims.replace_customers(hist, repaired))
    return wh.read("dim_customer").join(late_ids, "customer_id", "left_semi").select(*dims.DIM_CUSTOMER_COLUMNS)


def adopt_customer_history(spark: SparkSession, src: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace a customer dimension filled by other jobs with the true history, and map its keys to the new ones.

    The key map is stored first: it is made from the old dimension, so a stopped run can be repeated.
    """
    wh = warehouse or Warehouse.fresh(spark)
    wh.define(dims.CUSTOMER_KEY_MAP)
    history = read_source(spark, src, HISTORY)
    versions = materialize(dims.rekey_versions(history, dims.versions_of_days(dims.smallest_observations(_lines(spark, src)))))
    wh.replace("customer_key_map", dims.customer_key_map(history, versions))
    wh.replace("dim_customer", versions)
    return wh.read("customer_key_map")


def dim_customer_reference_mode(
    spark: SparkSession, src: str, run_date: dt.date | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """The original two-step merge, closing at ``run_date`` (default: the newest load's day)."""
    wh = warehouse or Warehouse.fresh(spark)
    lines = _lines(spark, src)
    run_date = run_date or latest_load_time(lines).astimezone(dt.timezone.utc).date()
    wh.replace("dim_customer", dims.dim_customer_reference_mode(read_source(spark, src, HISTORY), lines, run_date))
    return wh.read("dim_customer")


# ---------------------------------------------------------------- products and calendar

def assign_product_keys(spark: SparkSession, src: str) -> DataFrame:
    return dims.assign_product_keys(_lines(spark, src), read_source(spark, src, CATALOG))


def product_attribute_changes(spark: SparkSession, src: str, since: dt.datetime = dims.DEFAULT_SINCE) -> DataFrame:
    return dims.product_attribute_changes(read_source(spark, src, CATALOG), _lines(spark, src), since)


def dim_product(spark: SparkSession, src: str, updated_at: dt.datetime | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Type 1 upsert of the raw lines' products into the catalog, written once per run."""
    wh = warehouse or Warehouse.fresh(spark)
    lines = _lines(spark, src)
    u = updated_at or latest_load_time(lines)
    wh.replace("dim_product", dims.dim_product(read_source(spark, src, CATALOG), dims.product_source(lines), u))
    return wh.read("dim_product")


def extend_dim_date(spark: SparkSession, src: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append calendar days up to the latest order day in the raw lines and pending workbooks."""
    wh = warehouse or Warehouse.fresh(spark)
    if not wh.entries("dim_date"):
        wh.append("dim_date", dims.dim_date(spark))
    decoded = workbooks.workbook_rows(read_source(spark, src, CELLS))
    latest = dims.latest_order_day(_lines(spark, src), decoded)
    cal_end = wh.read("dim_date").agg(F.max("date").alias("m")).collect()[0]["m"] or CALENDAR_END
    days = dims.extend_dim_date(spark, latest, cal_end).cache()
    wh.append("dim_date", days)
    return days


# ---------------------------------------------------------------- entity tables

def _upsert_entity(wh: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Upsert entity rows into their stored table; returns the rows, computed once."""
    rows = materialize(rows)
    upsert_table(wh, name, rows)
    return rows


def silver_products(spark: SparkSession, src: str, updated_at: dt.datetime | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse.fresh(spark)
    rows = silver.silver_products(_lines(spark, src), updated_at)
    return _upsert_entity(wh, "products", rows)


def silver_orders(spark: SparkSession, src: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse.fresh(spark)
    rows = silver.silver_orders(_lines(spark, src))
    return _upsert_entity(wh, "orders", rows)


def silver_order_lines(spark: SparkSession, src: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse.fresh(spark)
    rows = silver.silver_order_lines(_lines(spark, src))
    return _upsert_entity(wh, "order_lines", rows)


def order_line_changes(spark: SparkSession, src: str, after: int | None = None) -> DataFrame:
    """What each load inserted, changed or removed among the order lines; ``after`` leaves out loads up to that id."""
    found = changes.order_line_changes(_lines(spark, src))
    return found if after is None else found.where(F.col("load_id") > after)


def silver_customers(spark: SparkSession, src: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse.fresh(spark)
    rows = silver.silver_customers(_lines(spark, src))
    return _upsert_entity(wh, "customers", rows)


# ---------------------------------------------------------------- fact

def fact_inputs(spark: SparkSession, lines: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The fact build's inputs derived from raw lines and the product catalog."""
    return {
        "order_lines": silver.silver_order_lines(lines),
        "orders": silver.silver_orders(lines),
        "customer_dim": dims.dim_customer_rebuild(lines),
        "product_dim": dims.dim_product(catalog, dims.product_source(lines), latest_load_time(lines)),
        "calendar": dims.dim_date(spark),
    }


def load_fact(
    wh: Warehouse, lines: DataFrame, catalog: DataFrame, orders: DataFrame | None = None, customers: DataFrame | None = None,
) -> None:
    """Rebuild the fact rows of ``orders`` (order_id; default: all) and the dimensions they point to.

    Customer versions and products keep the surrogate keys the warehouse gave them. ``customers`` is the
    next customer dimension; without it the history of the orders' customers is rebuilt, and stored orders
    whose customer version changed are rebuilt too. Only the order months of rebuilt rows are rewritten.
    """
    stamp = latest_load_time(lines)
    if orders is None and customers is None and not wh.exists("dim_customer"):
        known = wh.read("dim_product") if wh.exists("dim_product") else catalog
        wh.replace("dim_product", dims.dim_product(known, dims.product_source(lines), stamp))
        wh.replace("dim_customer", dims.dim_customer_rebuild(lines))
        fact = facts.build_fact(
            silver.silver_order_lines(lines), silver.silver_orders(lines), wh.read("dim_customer"), wh.read("dim_product"), dims.dim_date(wh.spark)
        )
        wh.replace("fact_sales_by_month", facts.with_order_month(fact), facts.check_fact_grain)
        return

    old = materialize(wh.read("dim_customer")) if wh.exists("dim_customer") else None
    if orders is not None:
        orders = materialize(orders.distinct())
    rows = lines if orders is None else lines.join(orders, "order_id", "left_semi")

    def with_same(key: str) -> DataFrame:
        return lines if orders is None else lines.join(rows.select(key).distinct(), key, "left_semi")

    if customers is None:
        stored = wh.conform("dim_customer", wh.spark.createDataFrame([], wh.spec("dim_customer").schema)) if old is None else old
        versions = materialize(dims.rekey_versions(stored, dims.customer_versions(with_same("customer_id"))))
        customers = dims.replace_customers(stored, versions)
        if orders is not None and old is not None and wh.exists("fact_sales_by_month"):
            moved = old.select("customer_key", "customer_id").join(dims.changed_from(old, versions), "customer_id")
            stale = wh.read("fact_sales_by_month").join(moved, "customer_key").where(facts.order_day() >= F.col("changed_from"))
            orders = materialize(union_all(orders, stale.select("order_id")).distinct())
            rows = lines.join(orders, "order_id", "left_semi")
    customers = materialize(customers)
    known = materialize(wh.read("dim_product")) if wh.exists("dim_product") else catalog
    products = materialize(dims.dim_product(known, dims.product_source(with_same("product_id")), stamp))
    order_lines = silver.silver_order_lines(lines) if orders is None else upkeep.order_lines_of(lines, orders).drop("total_amount", "load_id")
    fact = materialize(facts.with_order_month(facts.build_fact(order_lines, silver.silver_orders(rows), customers, products, dims.dim_date(wh.spark))))
    facts.check_fact_grain(fact)
    # The fact goes first: a run stopped in between finds the old dimensions again and gives the same keys.
    rewrite_months(wh, "fact_sales_by_month", fact, fact.select("order_id").distinct() if orders is None else orders)
    wh.replace("dim_product", products)
    wh.replace("dim_customer", customers)


def fact_sales(spark: SparkSession, src: str, warehouse: Warehouse | None = None) -> DataFrame:
    return fact_sales_for_run_date(spark, src, None, warehouse)


def fact_sales_for_run_date(
    spark: SparkSession, src: str, run_date: dt.date | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Daily fact load for orders dated ``run_date`` (every date when None)."""
    wh = warehouse or Warehouse.fresh(spark)
    lines = _lines(spark, src)
    orders = None if run_date is None else silver.silver_orders(lines).where(F.col("order_date") == F.lit(run_date)).select("order_id")
    load_fact(wh, lines, read_source(spark, src, CATALOG), orders)
    stored = wh.read("fact_sales_by_month").drop("order_month")
    return stored if run_date is None else stored.where(facts.order_day() == F.lit(run_date))


def fact_sales_month_partitions(
    spark: SparkSession, src: str, load_ids: list[int] | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """The fact stored by order month, rewriting only months with rows that the given loads change.

    The first run of a warehouse writes every month; later ones take ``load_ids`` (default: the newest load).
    """
    wh = warehouse or Warehouse.fresh(spark)
    lines, orders = _lines(spark, src), None
    if wh.exists("fact_sales_by_month"):
        newest = [lines.agg(F.max("load_id")).collect()[0][0]] if load_ids is None else load_ids
        changed = upkeep.all_copies(lines, lines.where(F.col("load_id").isin(newest)))  # a replaced copy may name another order
        orders = changed.where(F.col("order_id").isNotNull()).select("order_id")
    load_fact(wh, lines, read_source(spark, src, CATALOG), orders)
    return wh.read("fact_sales_by_month")


def sales_mart(spark: SparkSession, src: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One flat table of the star schema for reporting tools, replaced in one step."""
    wh = warehouse or Warehouse.fresh(spark)
    wh.define(facts.SALES_MART)
    inputs = stored_inputs(spark, src)
    totals = inputs["order_lines"] = materialize(silver.order_line_totals(_lines(spark, src)))
    wh.replace("sales_mart", facts.sales_mart(facts.build_fact(**inputs), totals, inputs["customer_dim"], inputs["product_dim"]))
    return wh.read("sales_mart")


def customer_version_coverage(spark: SparkSession, src: str) -> DataFrame:
    inputs = stored_inputs(spark, src)
    return facts.customer_version_coverage(facts.build_fact(**inputs), inputs["customer_dim"])


def fact_sales_reference_mode(spark: SparkSession, src: str, run_date: dt.date = dt.date(2027, 1, 9)) -> DataFrame:
    """The fact over the original two-step customer merge, with both ends of a version included."""
    lines = _lines(spark, src)
    inputs = fact_inputs(spark, lines, read_source(spark, src, CATALOG))
    inputs["customer_dim"] = dims.dim_customer_reference_mode(read_source(spark, src, HISTORY), lines, run_date)
    return facts.build_fact(**inputs, bounds="closed")


def stored_inputs(spark: SparkSession, src: str) -> dict[str, DataFrame]:
    """The fact build's inputs, with both dimensions computed once so that their keys can be looked up again."""
    inputs = fact_inputs(spark, _lines(spark, src), read_source(spark, src, CATALOG))
    return inputs | {name: materialize(inputs[name]) for name in ("customer_dim", "product_dim")}


def star_units_by_region_category_year(spark: SparkSession, src: str) -> DataFrame:
    """Units by customer region at order time, category and year, read through the star schema."""
    inputs = stored_inputs(spark, src)
    fact = facts.build_fact(**inputs)
    return facts.star_units_by_region_category_year(fact, inputs["customer_dim"], inputs["product_dim"], inputs["calendar"])


def fact_units_reconciliation(spark: SparkSession, src: str) -> DataFrame:
    inputs = fact_inputs(spark, _lines(spark, src), read_source(spark, src, CATALOG))
    fact = facts.build_fact(**inputs)
    return facts.fact_units_reconciliation(inputs["order_lines"], inputs["orders"], fact)


def unmatched_fact_lines(spark: SparkSession, src: str) -> DataFrame:
    inputs = fact_inputs(spark, _lines(spark, src), read_source(spark, src, CATALOG))
    return facts.unmatched_fact_lines(inputs["order_lines"], inputs["orders"], inputs["customer_dim"], inputs["product_dim"])


# ---------------------------------------------------------------- tables kept load by load

def upsert_table(wh: Warehouse, name: str, rows: DataFrame, keys: Sequence[str] | None = None) -> None:
    """Type 1 upsert of ``rows`` into any table of the warehouse, the caller's own included (``Warehouse.define``).

    ``keys`` defaults to the table's. Repeated or NULL keys raise UpsertError and leave the table unchanged.
    In a table with ``bucket_by`` only the buckets of the rows' keys are rewritten, if those columns are among the keys.
    """
    wh.create(name)
    keys = list(keys or wh.spec(name).keys)
    check_upsert_source(rows, keys)
    if set(wh.spec(name).bucket_by) <= set(keys):
        wh.rewrite(name, rows, lambda stored: scd1_upsert(stored, rows, keys, check=False))
    else:
        wh.replace(name, scd1_upsert(wh.read_state(name), rows, keys, check=False))


def customer_month_upsert(
    spark: SparkSession, src: str, since: dt.datetime = dims.DEFAULT_SINCE, warehouse: Warehouse | None = None
) -> DataFrame:
    """Keep a monthly summary per customer current: fill it from loads before ``since``, then upsert what later ones change."""
    wh = warehouse or Warehouse.fresh(spark)
    wh.define(summaries.CUSTOMER_MONTHS)
    lines, later = _lines(spark, src), F.col("loaded_at") >= F.lit(since)
    if not wh.exists("customer_months"):
        upsert_table(wh, "customer_months", summaries.customer_months(lines.where(~later)))
    upsert_table(wh, "customer_months", summaries.customer_months(lines, lines.where(later)))
    return wh.read("customer_months")


def dim_product_history(
    spark: SparkSession, src: str, since: dt.datetime = dims.DEFAULT_SINCE, warehouse: Warehouse | None = None
) -> DataFrame:
    """Keep renamed and recategorized products as dated versions, starting from the catalog."""
    wh = warehouse or Warehouse.fresh(spark)
    wh.define(dims.PRODUCT_HISTORY)
    if not wh.exists("product_history"):
        wh.replace("product_history", dims.catalog_versions(read_source(spark, src, CATALOG), since))
    wh.replace("product_history", dims.product_history(wh.read("product_history"), _lines(spark, src), since))
    return wh.read("product_history")


def reported_units_revisions(spark: SparkSession, src: str) -> DataFrame:
    return summaries.reported_units_revisions(_lines(spark, src))


def resent_workbooks(spark: SparkSession, src: str, share: float = 0.5) -> DataFrame:
    return summaries.resent_workbooks(_lines(spark, src), workbooks.workbook_rows(read_source(spark, src, CELLS)), share)


# ---------------------------------------------------------------- workbooks and tables

def normalize_headers(spark: SparkSession, src: str) -> DataFrame:
    return workbooks.header_map(read_source(spark, src, CELLS))


def workbook_rows(spark: SparkSession, src: str) -> DataFrame:
    return workbooks.workbook_rows(read_source(spark, src, CELLS))


def land_pending(
    wh: Warehouse, cells: DataFrame, run_time: dt.datetime, load_id: int | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Append every not-yet-landed workbook's first sheet to the raw table; return its rows.

    The load id defaults to one above the newest in the raw table. With ``arrivals``
    (file_id, landed_at) each workbook becomes its own load, numbered in landing order, so the
    newest-load rules pick the same rows however the pending workbooks are split across runs.
    A workbook is landed once: rerunning after a complete or interrupted run lands only what is
    still missing. Values that don't fit their column's type land as NULL and go to ``rejected_values``.
    """
    wh.create("raw_lines")
    raw = wh.read("raw_lines")
    pending = materialize(workbooks.pending_cells(cells, raw))
    workbooks.check_headers(pending)
    base = load_id if load_id is not None else (raw.agg(F.max("load_id")).collect()[0][0] or 0) + 1
    if arrivals is None:
        ids: int | DataFrame = base
    else:
        files = pending.select("file_id").distinct().join(arrivals.select("file_id", "landed_at"), "file_id", "left")
        ids = assign_surrogate_keys(
            files, [F.col("landed_at").asc_nulls_last(), F.col("file_id").asc()], "load_id", base - 1
        ).select("file_id", "load_id")
        ids = materialize(ids)
    wh.create("rejected_values")
    noted = wh.read("rejected_values").select("file_id").distinct()  # by runs that were stopped before their rows landed
    rows = materialize(workbooks.rows_with_misfits(pending))
    wh.append("rejected_values", workbooks.rejected_values(rows).join(noted, "file_id", "left_anti"))
    wh.append("raw_lines", workbooks.stamped(rows, ids, run_time))
    if isinstance(ids, int):
        return wh.read("raw_lines").where(F.col("load_id") == ids)
    return wh.read("raw_lines").join(ids, ["file_id", "load_id"], "left_semi")


def land_workbooks(
    spark: SparkSession, src: str, load_id: int | None = None, run_time: dt.datetime | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Land pending workbooks from the stored cells into a raw table seeded with the landed lines."""
    wh = warehouse or Warehouse.fresh(spark)
    if not wh.exists("raw_lines"):
        wh.append("raw_lines", _lines(spark, src))
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    return land_pending(wh, read_source(spark, src, CELLS), run_time, load_id)


def land_workbook_folder(wh: Warehouse, folder: str, load_id: int, loaded_at: dt.datetime) -> DataFrame:
    """Append every .xlsx file of a shared folder that has not landed to the raw table; return its rows.

    A file's name is its workbook id, as in ``4711.xlsx``. Only files that are not in the raw table are decoded.
    """
    wh.create("raw_lines")
    landed = wh.read("raw_lines").select("file_id").distinct()
    return land_pending(wh, xlsx.numbered_workbook_cells(wh.spark, folder, landed), loaded_at, load_id)


def compact_table(wh: Warehouse, name: str, target_file_bytes: int = 128 * 1024 * 1024, cluster_by: str | None = "order_date") -> DataFrame:
    """Rewrite a table into files near ``target_file_bytes``, optionally clustered by a column.

    The new files are written to staging and swapped in only when complete, so readers see the
    old or the new table, never a mix.
    """
    files = max(1, math.ceil(wh.size(name) / target_file_bytes))
    df = wh.read(name)
    if cluster_by:  # the row key splits a value that alone exceeds a file
        order = list(dict.fromkeys([cluster_by, *wh.spec(name).keys]))
        df = df.repartitionByRange(files, *order).sortWithinPartitions(*order)
    else:
        df = df.repartition(files)
    wh.replace(name, df)
    return wh.read(name)


def land_any_workbooks(spark: SparkSession, src: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Land every workbook of the stored cells with all columns it has, and return the landed table's cells."""
    wh = warehouse or Warehouse.fresh(spark)
    any_workbooks.land_any_workbooks(wh, read_source(spark, src, CELLS))
    return any_workbooks.any_workbook_cells(wh)


def cluster_table(wh: Warehouse, name: str, first: str, second: str, files: int = 64) -> DataFrame:
    """Rewrite a table so that filters on either of two columns need only a small share of its files.

    The rows are cut into slabs of equal size by ``first``, and each slab into files by ``second``. A value of
    ``first`` so lies in the files of one slab or two, one of ``second`` in about one file of each slab.
    Returns one row per file: its name, its rows, and the smallest and largest value of both columns.
    """
    slabs = max(1, round(math.sqrt(files)))
    cuts = slabs * max(1, round(files / slabs))
    rows = wh.read_state(name)
    total = rows.count()

    def part(parts: int) -> Column:
        return F.floor((F.col("_at") - 1) * parts / F.lit(max(total, 1))).cast("int")

    by_first = global_row_number(rows, [first, second], "_at").withColumn("_slab", part(slabs)).drop("_at")
    by_second = global_row_number(by_first, ["_slab", second, first], "_at").withColumn("_file", part(cuts))
    wh.replace(name, by_second.repartitionById(cuts, F.col("_file")))
    return wh.read(name).groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), *[f(c).alias(f"{n}_{c}") for c in (first, second) for n, f in (("first", F.min), ("last", F.max))]
    )


def cluster_fact_sales(spark: SparkSession, src: str, files: int = 64, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the fact as one table clustered by day and order, and list its files."""
    wh = warehouse or Warehouse.fresh(spark)
    wh.define(facts.CLUSTERED_FACT)
    if not wh.exists("fact_sales_clustered"):
        wh.replace("fact_sales_clustered", facts.build_fact(**fact_inputs(spark, _lines(spark, src), read_source(spark, src, CATALOG))), facts.check_fact_grain)
    return cluster_table(wh, "fact_sales_clustered", "date_key", "order_id", files)


def compact_landed_lines(spark: SparkSession, src: str, target_file_bytes: int = 128 * 1024 * 1024, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse.fresh(spark)
    if not wh.exists("raw_lines"):
        wh.append("raw_lines", _lines(spark, src))
    return compact_table(wh, "raw_lines", target_file_bytes)


NAMED_TABLES = {
    "bronze.sales": "raw_lines", "silver.products": "products", "silver.orders": "orders", "silver.order_lines": "order_lines",
    "silver.customers": "customers", "gold.dim_product": "dim_product", "gold.dim_date": "dim_date", "gold.dim_customer": "dim_customer",
    "gold.fact_sales": "fact_sales_by_month",
}


def warehouse_tables_by_name(spark: SparkSession, src: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rows that plain SQL finds under each table's name before and after the pending workbooks land.

    Of the customer dimension the current versions count. The fact has a name too but is not listed.
    """
    wh = warehouse or Warehouse.fresh(spark)
    _seed(wh, spark, src)
    for table in NAMED_TABLES.values():
        wh.register(table)
    cells, arrivals, run_time = read_source(spark, src, CELLS), read_source(spark, src, FILES), dt.datetime.now(dt.timezone.utc)

    def load(cells: DataFrame) -> list[int]:
        run_full_load(wh, cells, run_time, arrivals)
        return [
            spark.sql(f"SELECT count(*) FROM {name}{' WHERE is_current' if name == 'gold.dim_customer' else ''}").first()[0]
            for name in NAMED_TABLES if name != "gold.fact_sales"
        ]

    before, after = load(cells.limit(0)), load(cells)
    return spark.createDataFrame(list(zip(NAMED_TABLES, before, after)), "table_name string, rows_before bigint, rows_after bigint")


def create_warehouse_tables(
    spark: SparkSession, src: str, warehouse: Warehouse | None = None, database: str | None = None
) -> DataFrame:
    """Create every warehouse table with its fixed schema, comment and properties when absent.

    Catalog names (one database per layer unless ``database`` is given) carry the comment and properties,
    and show every later write. Existing tables are left untouched. Returns one row per table: name, layer,
    location, whether the table and the name were created, comment and columns.
    """
    from starforge.sources.tables import SPECS

    wh = warehouse or Warehouse.fresh(spark)
    rows = []
    for name, spec in SPECS.items():
        created = wh.create(name)
        registered = wh.register(name, database)
        rows.append((name, spec.layer, wh.path(name), created, registered, spec.comment, ", ".join(spec.columns)))
    return spark.createDataFrame(
        rows, "table string, layer string, location string, created boolean, registered boolean, comment string, columns string"
    )


def _seed(wh: Warehouse, spark: SparkSession, src: str) -> None:
    """Start a new warehouse from the landed lines and the product catalog."""
    if not wh.entries("raw_lines"):
        wh.append("raw_lines", _lines(spark, src))
    if not wh.entries("dim_product"):
        wh.replace("dim_product", read_source(spark, src, CATALOG))


def full_warehouse_load(spark: SparkSession, src: str, warehouse: Warehouse | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Land pending workbooks, refresh entities, calendar and dimensions, then upsert the fact.

    Every step is idempotent, so a stopped run is resumed by running again.
    """
    wh = warehouse or Warehouse.fresh(spark)
    _seed(wh, spark, src)
    return run_full_load(
        wh, read_source(spark, src, CELLS), run_time or dt.datetime.now(dt.timezone.utc), read_source(spark, src, FILES)
    )



FULL_LOAD = "full_load"  # name under which the full load records the loads it has processed


def run_full_load(
    wh: Warehouse, cells: DataFrame, run_time: dt.datetime, arrivals: DataFrame | None = None
) -> DataFrame:
    """The whole load over a warehouse whose raw table and product dimension exist.

    Each pending workbook lands as its own load, in landing order (``arrivals``: file_id, landed_at). Loads
    that no complete run has processed are found in ``applied_loads`` and brought into all tables together
    (see ``starforge.plans.upkeep``). A stopped run is resumed by running again: its loads are not marked
    processed until the fact is stored. On an empty warehouse the result equals the one-shot build, keys included.
    """
    land_pending(wh, cells, run_time, arrivals=arrivals if arrivals is not None else cells.select("file_id").distinct()
                 .withColumn("landed_at", F.lit(None).cast("timestamp")))
    wh.create("applied_loads")
    done = wh.read("applied_loads").where(F.col("stream") == FULL_LOAD)
    todo = materialize(wh.read("raw_lines").select("load_id").distinct().join(done, "load_id", "left_anti"))
    if not todo.isEmpty():
        upkeep.add_loads(wh, todo, run_time)
        wh.append("applied_loads", todo.select(F.lit(FULL_LOAD).alias("stream"), "load_id", F.current_timestamp().alias("applied_at")))
    return wh.read("fact_sales_by_month").drop("order_month")


def undo_load(spark: SparkSession, src: str, load_id: int | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Take back a load (default: the newest) and return the fact as if it had never run.

    A warehouse without a fact is first filled from the landed lines, the load included.
    """
    wh = warehouse or Warehouse.fresh(spark)
    _seed(wh, spark, src)
    run_time = latest_load_time(wh.read("raw_lines")) or dt.datetime.now(dt.timezone.utc)
    if not wh.exists("fact_sales_by_month"):
        upkeep.add_loads(wh, materialize(wh.read("raw_lines").select("load_id").distinct()), run_time)
    if load_id is None:
        load_id = wh.read("raw_lines").agg(F.max("load_id")).collect()[0][0]
    remove_load(wh, load_id, read_source(spark, src, CATALOG), run_time)
    return wh.read("fact_sales_by_month").drop("order_month")


def remove_load(wh: Warehouse, load_id: int, catalog: DataFrame, run_time: dt.datetime) -> None:
    """Remove a load's rows and restore every table for the keys they and their other copies carry.

    ``catalog`` holds the products that were there before any load. The raw rows go last, so a stopped
    removal is finished by running it again.
    """
    raw = wh.read("raw_lines")
    gone = F.coalesce(F.col("load_id") == load_id, F.lit(False))
    rest, removed = raw.where(~gone), raw.where(gone)
    if removed.isEmpty():
        return
    touched = materialize(upkeep.all_copies(raw, removed))
    unseen = materialize(touched.select("product_id").distinct().join(rest, "product_id", "left_anti"))
    known = wh.read("dim_product").join(unseen, "product_id", "left_anti")
    wh.replace("dim_product", union_all(known, wh.conform("dim_product", catalog.join(unseen, "product_id", "left_semi"))))
    upkeep.remove_rows(wh, rest, touched, run_time)
    wh.create("applied_loads")
    wh.replace("applied_loads", wh.read("applied_loads").where((F.col("stream") != FULL_LOAD) | (F.col("load_id") != load_id)))
    wh.replace("raw_lines", rest)


# ---------------------------------------------------------------- models

def return_risk_scores(spark: SparkSession, src: str) -> DataFrame:
    from starforge.plans import models

    return models.return_risk_scores(_lines(spark, src))


def category_demand_forecast(spark: SparkSession, src: str) -> DataFrame:
    from starforge.plans import models

    return models.category_demand_forecast(_lines(spark, src))


# ---------------------------------------------------------------- streams

def _stream_checkpoint(wh: Warehouse, name: str) -> str:
    return f"{wh.root}/_streams/{name}"


def stream_daily_units(spark: SparkSession, src: str, warehouse: Warehouse | None = None) -> DataFrame:
    from starforge.streaming import loads

    wh = warehouse or Warehouse.fresh(spark)
    return loads.stream_daily_units(spark, src, wh, _stream_checkpoint(wh, "daily_units"))


def stream_land_workbooks(spark: SparkSession, src: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Land arriving workbooks into a raw table seeded with the landed lines."""
    from starforge.streaming import loads

    wh = warehouse or Warehouse.fresh(spark)
    if not wh.exists("raw_lines"):
        wh.append("raw_lines", _lines(spark, src))
    return loads.stream_land_workbooks(spark, src, read_source(spark, src, CELLS), wh, _stream_checkpoint(wh, "land"))


def stream_product_upsert(spark: SparkSession, src: str, warehouse: Warehouse | None = None) -> DataFrame:
    from starforge.streaming import loads

    wh = warehouse or Warehouse.fresh(spark)
    return loads.stream_product_upsert(spark, src, read_source(spark, src, CATALOG), wh, _stream_checkpoint(wh, "products"))


def stream_customer_scd2(spark: SparkSession, src: str, warehouse: Warehouse | None = None) -> DataFrame:
    from starforge.streaming import loads

    wh = warehouse or Warehouse.fresh(spark)
    return loads.stream_customer_scd2(spark, src, read_source(spark, src, HISTORY), wh, _stream_checkpoint(wh, "customers"))


def stream_fact_upsert(spark: SparkSession, src: str, warehouse: Warehouse | None = None) -> DataFrame:
    from starforge.streaming import loads

    wh = warehouse or Warehouse.fresh(spark)
    return loads.stream_fact_upsert(
        spark, src, read_source(spark, src, CATALOG), read_source(spark, src, HISTORY), wh, _stream_checkpoint(wh, "fact")
    )
