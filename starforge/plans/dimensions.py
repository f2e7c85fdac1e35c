"""Dimension builds: calendar, product (type 1) and customer (type 2) dimensions.

The customer dimension tracks segment, country, region, state, city and postal_code; the name is
carried but not tracked. Observations are one per customer and UTC order day. Versions are
half-open [valid_from, valid_to) ranges: a version closes on the day its successor opens, so
versions abut, never overlap, and exactly one per customer is open (valid_to = 9999-12-31).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.dates import CALENDAR_END, CALENDAR_START, calendar, open_end, utc_date
from starforge.operators.dedupe import pick_one
from starforge.operators.keys import assign_surrogate_keys, max_key
from starforge.operators.lookups import point_in_time_join, shuffled
from starforge.operators.scd import (
    collapse_runs, current_rows, observations_per_day, open_versions, scd2_apply, scd2_expire,
    scd2_history, validity_ranges,
)
from starforge.operators.sets import union_all
from starforge.sources.tables import TableSpec
from starforge.plans.silver import PRODUCT_ATTRS, newest_first, silver_customers, silver_products

TRACKED = ["segment", "country", "region", "state", "city", "postal_code"]
CUSTOMER_KEYS = ["customer_id"]
DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "customer_name", "segment", "country", "city", "state",
    "postal_code", "region", "order_date", "valid_from", "valid_to", "is_current",
]
# Default start of the newly loaded rows an incremental customer load reads (UTC).
DEFAULT_SINCE = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- calendar

def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The calendar: one row per day from start to end."""
    return calendar(spark, start, end)


def latest_order_day(*frames: DataFrame) -> dt.date | None:
    """Latest UTC order day over DataFrames with an order_date timestamp (one scalar each)."""
    best = None
    for df in frames:
        v = df.agg(F.max(utc_date("order_date")).alias("m")).collect()[0]["m"]
        if v is not None and (best is None or v > best):
            best = v
    return best


def extend_dim_date(spark: SparkSession, latest: dt.date | None, calendar_end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar days after ``calendar_end`` up to ``latest``; empty when nothing is missing."""
    if latest is None or latest <= calendar_end:
        return calendar(spark, calendar_end, calendar_end).limit(0)
    return calendar(spark, calendar_end + dt.timedelta(days=1), latest)


# ---------------------------------------------------------------- products

def product_source(lines: DataFrame) -> DataFrame:
    """Current product attributes: one row per product_id, from the newest load carrying it."""
    return silver_products(lines).drop("updated_at")


def dim_product(target: DataFrame, source: DataFrame, updated_at: dt.datetime | None, highest: int | None = None) -> DataFrame:
    """Type 1 upsert of product attributes into the product dimension.

    Matched rows keep their key and take the source's attributes (even NULLs) with
    updated_at = ``updated_at``; unmatched target rows are unchanged; new product ids get keys
    above every existing key, numbered in product_id byte order. ``highest`` is that key where ``target``
    is only a part of the dimension.
    """
    u = F.lit(updated_at).cast("timestamp")
    s = source.select("product_id", *[F.col(c).alias(f"_s_{c}") for c in PRODUCT_ATTRS]).withColumn("_hit", F.lit(True))
    upd = target.join(shuffled(s), "product_id", "left")
    hit = F.col("_hit").isNotNull()
    updated = upd.select(
        "product_key", "product_id",
        *[F.when(hit, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in PRODUCT_ATTRS],
        F.when(hit, u).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    fresh = source.join(shuffled(target.select("product_id").where(F.col("product_id").isNotNull())), "product_id", "left_anti")
    fresh = assign_surrogate_keys(fresh, [F.col("product_id").asc()], "product_key", max_key(target, "product_key") if highest is None else highest)
    fresh = fresh.select("product_key", "product_id", *PRODUCT_ATTRS, u.alias("updated_at"))
    return union_all(updated, fresh)


def assign_product_keys(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """New product ids (in the lines, not in the catalog) with keys above the catalog's maximum."""
    new = (
        lines.where(F.col("product_id").isNotNull()).select("product_id").distinct()
        .join(catalog.select("product_id").where(F.col("product_id").isNotNull()), "product_id", "left_anti")
    )
    keyed = assign_surrogate_keys(new, [F.col("product_id").asc()], "product_key", max_key(catalog, "product_key"))
    return keyed.select("product_id", "product_key")


# ---------------------------------------------------------------- customers

def customer_observations(lines: DataFrame, since: dt.datetime | None = None) -> DataFrame:
    """One observation per (customer_id, UTC order day); ``since`` keeps rows loaded from then on."""
    rows = lines if since is None else lines.where(F.col("loaded_at") >= F.lit(since))
    return observations_per_day(
        rows, CUSTOMER_KEYS, utc_date("order_date"), ["customer_name", *TRACKED], prefer=newest_first()
    )


def smallest_observations(lines: DataFrame) -> DataFrame:
    """One observation per customer and day: the smallest tracked values count, NULL lowest, whatever load brought them."""
    return observations_per_day(lines, CUSTOMER_KEYS, utc_date("order_date"), [*TRACKED, "customer_name"])


def customer_load_observations(lines: DataFrame) -> DataFrame:
    """One observation per load, customer and UTC order day."""
    return observations_per_day(lines, ["load_id", *CUSTOMER_KEYS], utc_date("order_date"), ["customer_name", *TRACKED], prefer=newest_first())


def customer_versions(lines: DataFrame) -> DataFrame:
    """Type 2 versions of every customer from all raw lines, without surrogate keys."""
    return versions_of_days(customer_observations(lines))


def versions_of_days(days: DataFrame) -> DataFrame:
    """Type 2 versions from one observation per customer and day (``_day``), without surrogate keys."""
    v = collapse_runs(days, CUSTOMER_KEYS, TRACKED)
    v = v.withColumn("valid_from", F.col("_day")).withColumn("order_date", F.col("_day")).drop("_day")
    return validity_ranges(v, CUSTOMER_KEYS, "valid_from")


def dim_customer_rebuild(lines: DataFrame) -> DataFrame:
    """Full customer history; customer_key = rank of (customer_id, valid_from) from 1."""
    hist = scd2_history(customer_observations(lines), CUSTOMER_KEYS, TRACKED)
    return hist.select(*DIM_CUSTOMER_COLUMNS)


def dim_customer_incremental(
    history: DataFrame, lines: DataFrame, since: dt.datetime | None = DEFAULT_SINCE
) -> tuple[DataFrame, DataFrame]:
    """Type 2 upsert of rows loaded since ``since`` into the customer dimension.

    Returns (next dimension state, late customers). Late customers have an observation dated on
    or before their open version's valid_from; they are left unchanged.
    """
    obs = customer_observations(lines, since)
    nxt, late = scd2_apply(history.select(*DIM_CUSTOMER_COLUMNS), obs, CUSTOMER_KEYS, TRACKED)
    return nxt, late


def late_customer_repair(history: DataFrame, lines: DataFrame, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Full recomputed history of the late customers, keeping keys of surviving versions.

    A version keeps the smallest existing key with the same (customer_id, valid_from); other
    versions get new keys above every existing key.
    """
    _, late = dim_customer_incremental(history, lines, since)
    late_ids = late.select("customer_id").distinct()
    return rekey_versions(history, customer_versions(lines.join(late_ids, "customer_id", "left_semi")))


def rekey_versions(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Give rebuilt versions keys: the smallest existing key with the same (customer_id,
    valid_from), else a new key above every existing key, numbered by (customer_id, valid_from)."""
    old = history.groupBy("customer_id", "valid_from").agg(F.min("customer_key").alias("_old_key"))
    joined = versions.join(shuffled(old), ["customer_id", "valid_from"], "left")
    kept = joined.where(F.col("_old_key").isNotNull()).withColumn("customer_key", F.col("_old_key"))
    fresh = assign_surrogate_keys(
        joined.where(F.col("_old_key").isNull()), [F.col("customer_id").asc(), F.col("valid_from").asc()],
        "customer_key", max_key(history, "customer_key"),
    )
    return union_all(kept.select(*DIM_CUSTOMER_COLUMNS), fresh.select(*DIM_CUSTOMER_COLUMNS))


def changed_from(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Per customer whose versions differ between two states, the earliest day affected.

    A version that is new, or whose range or attributes changed, affects facts from its
    valid_from on; a version that disappeared affects them from its old valid_from.
    """
    cols = DIM_CUSTOMER_COLUMNS
    ids = versions.select("customer_id").distinct()
    before = history.join(shuffled(ids), "customer_id", "left_semi").select(*cols)
    after = versions.select(*cols)
    diff = union_all(after.exceptAll(before), before.exceptAll(after))
    return diff.groupBy("customer_id").agg(F.min("valid_from").alias("changed_from"))


def replace_customers(history: DataFrame, repaired: DataFrame) -> DataFrame:
    """The dimension with every row of the repaired customers replaced by their new history."""
    ids = repaired.select("customer_id").distinct()
    return union_all(history.join(shuffled(ids), "customer_id", "left_anti").select(*DIM_CUSTOMER_COLUMNS), repaired)


def repair_validity_overlaps(history: DataFrame) -> DataFrame:
    """Make each customer's versions abut: valid_to = next valid_from, the last one open.

    Rows are ordered by valid_from, then customer_key; of two rows starting on one day the one
    with the smaller key gets an empty range. Rows with NULL customer_id or valid_from are kept
    unchanged.
    """
    bad = F.col("customer_id").isNull() | F.col("valid_from").isNull()
    keep = history.where(bad)
    fix = history.where(~bad)
    w = Window.partitionBy("customer_id").orderBy(F.col("valid_from"), F.col("customer_key"))
    nxt = F.lead("valid_from").over(w)
    fixed = fix.withColumn("valid_to", F.coalesce(nxt, open_end())).withColumn("is_current", nxt.isNull())
    return union_all(fixed.select(*DIM_CUSTOMER_COLUMNS), keep.select(*DIM_CUSTOMER_COLUMNS))


def audit_customer_history(history: DataFrame) -> DataFrame:
    """Customers whose stored versions break a type 2 invariant.

    overlaps counts intersecting pairs of non-empty half-open ranges without forming pairs:
    two non-empty ranges are disjoint exactly when one ends on or before the other starts, so
    overlaps = C(m, 2) minus, over all ranges, the number of ranges ending on or before its start,
    which a running count over the sorted start and end points gives.
    """
    h = history.where(F.col("customer_id").isNotNull())
    per = h.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.when(F.col("is_current"), 1).otherwise(0)).cast("bigint").alias("open_versions"),
        F.sum(F.when(F.col("is_current") != (F.col("valid_to") == open_end()), 1).otherwise(0)).cast("bigint").alias("bad_flags"),
    )
    ranges = h.where(F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull() & (F.col("valid_from") < F.col("valid_to")))
    points = union_all(
        ranges.select("customer_id", F.col("valid_to").alias("at"), F.lit(0).alias("kind")),
        ranges.select("customer_id", F.col("valid_from").alias("at"), F.lit(1).alias("kind")),
    )
    w = Window.partitionBy("customer_id").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    ends_before = points.withColumn("_ends", F.sum(F.when(F.col("kind") == 0, 1).otherwise(0)).over(w))
    disjoint = ends_before.where(F.col("kind") == 1).groupBy("customer_id").agg(
        F.sum("_ends").alias("_disjoint"), F.count(F.lit(1)).alias("_m")
    )
    overlaps = disjoint.select(
        "customer_id", (F.col("_m") * (F.col("_m") - 1) / 2 - F.col("_disjoint")).cast("bigint").alias("overlaps")
    )
    wg = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first(), F.col("customer_key"))
    gaps = h.withColumn("_gap", (F.col("valid_from") > F.lag("valid_to").over(wg)).cast("int")).groupBy("customer_id").agg(
        F.coalesce(F.sum("_gap"), F.lit(0)).cast("bigint").alias("gaps")
    )
    out = per.join(overlaps, "customer_id", "left").join(gaps, "customer_id", "left").fillna(0, ["overlaps", "gaps"])
    bad = (F.col("open_versions") != 1) | (F.col("overlaps") > 0) | (F.col("gaps") > 0) | (F.col("bad_flags") > 0)
    return out.where(bad).select("customer_id", "versions", "open_versions", "overlaps", "gaps", "bad_flags")


def current_customer_versions(history: DataFrame) -> DataFrame:
    """Rows with is_current true, unchanged (a customer with two open rows keeps both)."""
    return current_rows(history)


def detect_customer_changes(history: DataFrame, lines: DataFrame, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Customers whose latest new observation differs from their open version, naming the columns."""
    obs = customer_observations(lines, since)
    latest = pick_one(obs, CUSTOMER_KEYS, [F.col("_day").desc()])
    opened = open_versions(history, CUSTOMER_KEYS)
    j = latest.alias("o").join(opened.alias("v"), "customer_id")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"v.{c}")), F.lit(c)) for c in TRACKED
    ]))
    return j.select(
        "customer_id", F.col("v.customer_key").alias("customer_key"), F.col("o._day").alias("observed_on"),
        changed.alias("changed"),
    ).where(F.size("changed") > 0)


def new_customer_ids(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Customer ids in the raw lines with no current version in the dimension."""
    cur = history.where(F.col("is_current") & F.col("customer_id").isNotNull()).select("customer_id").distinct()
    rows = lines.where(F.col("customer_id").isNotNull()).join(cur, "customer_id", "left_anti")
    d = utc_date("order_date")
    return rows.groupBy("customer_id").agg(
        F.min(d).alias("first_order_date"), F.max(d).alias("last_order_date"), F.count(F.lit(1)).alias("lines")
    )


def customers_as_of(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Each customer's tracked attributes as they stood on ``as_of`` (from the rebuilt history)."""
    v = customer_versions(lines)
    a = F.lit(as_of)
    cols = ["segment", "country", "city", "state", "postal_code", "region"]
    return v.where((F.col("valid_from") <= a) & (a < F.col("valid_to"))).select("customer_id", *cols, "valid_from")


def reference_mode_merge(history: DataFrame, source: DataFrame, run_date: dt.date) -> DataFrame:
    """The original two-step type 2 merge, reproduced on purpose.

    Step 1 closes current versions whose tracked values differ from a source row of the same key
    with ``<>`` (changes to or from NULL are missed), at ``run_date``. Step 2 appends the source
    rows whose key has no current version left, each opening at its order_date and closing at the
    next source row's order_date of that key (else 9999-12-31); identical neighbours are not
    collapsed. The result can overlap, which ``point_in_time_join(..., bounds="closed")`` then
    matches twice, as the original did.
    """
    closed = scd2_expire(
        history.select(*DIM_CUSTOMER_COLUMNS), source, CUSTOMER_KEYS, TRACKED, F.lit(run_date), null_safe=False
    )
    still_open = closed.where(F.col("is_current")).select("customer_id").distinct()
    ins = source.join(still_open, "customer_id", "left_anti").withColumn("valid_from", F.col("order_date"))
    ins = validity_ranges(ins, CUSTOMER_KEYS, "valid_from", [F.col("order_date")])
    ins = assign_surrogate_keys(
        ins, [F.col("customer_id").asc(), F.col("valid_from").asc()], "customer_key", max_key(history, "customer_key")
    )
    return union_all(closed, ins.select(*DIM_CUSTOMER_COLUMNS))


def dim_customer_reference_mode(history: DataFrame, lines: DataFrame, run_date: dt.date) -> DataFrame:
    """The original merge fed, as originally, by the customers entity: one snapshot row per
    customer dated by their latest order (see ``reference_mode_merge``)."""
    return reference_mode_merge(history, silver_customers(lines), run_date)


def product_attribute_changes(catalog: DataFrame, lines: DataFrame, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Attribute combinations in rows loaded since ``since`` that differ from the product dimension.

    This is what a type 1 upsert would overwrite; comparisons are exact and NULL-safe.
    """
    rows = lines.where((F.col("loaded_at") >= F.lit(since)) & F.col("product_id").isNotNull())
    cat = catalog.where(F.col("product_id").isNotNull()).select(
        "product_key", "product_id", *[F.col(c).alias(f"_c_{c}") for c in PRODUCT_ATTRS]
    )
    j = rows.select("product_id", *PRODUCT_ATTRS).join(cat, "product_id")
    differs = F.lit(False)
    for c in PRODUCT_ATTRS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_c_{c}"))
    return j.where(differs).groupBy("product_key", "product_id", "_c_product_name", *PRODUCT_ATTRS).agg(
        F.count(F.lit(1)).alias("lines")
    ).select("product_key", "product_id", F.col("_c_product_name").alias("catalog_name"), *PRODUCT_ATTRS, "lines")


PRODUCT_HISTORY = TableSpec(
    "product_history", "gold",
    "product_key bigint, product_id string, product_name string, category string, sub_category string, "
    "valid_from date, valid_to date, is_current boolean",
    ("product_key",), "Products as dated versions (type 2).",
)


def catalog_versions(catalog: DataFrame, since: dt.datetime) -> DataFrame:
    """The product catalog as open versions that start on the day of ``since``."""
    day = F.lit(since.astimezone(dt.timezone.utc).date())
    return catalog.select("product_key", "product_id", *PRODUCT_ATTRS, day.alias("valid_from"), open_end().alias("valid_to"), F.lit(True).alias("is_current"))


def product_history(versions: DataFrame, lines: DataFrame, since: dt.datetime) -> DataFrame:
    """Type 2 upsert of the products seen in rows loaded from ``since`` on; late observations add nothing."""
    rows = lines.where(F.col("loaded_at") >= F.lit(since))
    obs = observations_per_day(rows, ["product_id"], utc_date("order_date"), PRODUCT_ATTRS)
    return scd2_apply(versions, obs, ["product_id"], PRODUCT_ATTRS, key_col="product_key", on_late="skip")[0]


CUSTOMER_KEY_MAP = TableSpec(
    "customer_key_map", "gold", "old_key bigint, version_from date, new_key bigint, kept boolean", ("old_key",),
    "Keys of an adopted customer dimension, and the versions that now stand for them.",
)


def customer_key_map(history: DataFrame, versions: DataFrame) -> DataFrame:
    """For every row of ``history`` the version in force on its first day, or the customer's first if it starts earlier.

    Rows without a customer, a first day or a version map to NULL.
    """
    first = versions.groupBy("customer_id").agg(F.min("valid_from").alias("_first"))
    old = history.select(F.col("customer_key").alias("old_key"), "customer_id", "valid_from").join(shuffled(first), "customer_id", "left")
    old = old.select("old_key", "customer_id", F.when(F.col("valid_from").isNotNull(), F.greatest("valid_from", "_first")).alias("_at"))
    starts = versions.select("customer_id", "valid_from", "valid_to", F.col("valid_from").alias("version_from"), F.col("customer_key").alias("new_key"))
    found = point_in_time_join(old, starts, ["customer_id"], "_at", ["version_from", "new_key"], how="left")
    return found.select("old_key", "version_from", "new_key", F.coalesce(F.col("new_key") == F.col("old_key"), F.lit(False)).alias("kept"))
