"""Updates that touch only what changes give the tables of a full build, in any split of the loads."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.functions.dates import calendar
from starforge.operators import lookups, scd
from starforge.operators.lookups import point_in_time_join
from starforge.plans import dimensions, facts
from starforge.sources import tables
from starforge.sources.tables import TableSpec, Warehouse, materialize

T0 = dt.datetime(2027, 1, 9, tzinfo=dt.timezone.utc)


def _set(df, cols=None):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=repr)


def _tables(wh):
    """All tables with surrogate keys replaced by what they stand for."""
    customers = wh.read("dim_customer")
    fact = wh.read("fact_sales_by_month").join(customers.select("customer_key", "customer_id", "valid_from"), "customer_key")
    fact = fact.join(wh.read("dim_product").select("product_key", F.col("product_id").alias("named")), "product_key").drop("customer_key", "product_key")
    found = {name: _set(wh.read(name).drop("updated_at")) for name in ("products", "orders", "order_lines", "customers", "customer_days")}
    return found | {"dim_customer": _set(customers.drop("customer_key")), "dim_product": _set(wh.read("dim_product").drop("product_key", "updated_at")), "fact": _set(fact)}


@pytest.mark.parametrize("run_date", [dt.date(2023, 7, 2), dt.date(2023, 7, 7)])
def test_fact_of_one_day_is_part_of_the_fact(spark, data_dir, warehouse_base, run_date):
    cols = ["order_id", "product_id", "date_key", "quantity", "discount"]
    whole = jobs.fact_sales(spark, f"{data_dir}/odd", warehouse=Warehouse(spark, f"{warehouse_base}/whole"))
    day = jobs.fact_sales_for_run_date(spark, f"{data_dir}/odd", run_date, Warehouse(spark, f"{warehouse_base}/day"))
    assert _set(day, cols) == _set(whole.where(F.col("date_key") == int(run_date.strftime("%Y%m%d"))), cols)


def test_upsert_keeps_the_files_of_other_buckets(spark, warehouse_base):
    wh = Warehouse(spark, warehouse_base)
    wh.define(TableSpec("stock", "gold", "shop string, item string, units int", ("shop", "item"), bucket_by=("item",), buckets=8))
    rows = spark.createDataFrame([(s, f"i{i}", i) for s in "ab" for i in range(100)], "shop string, item string, units int")
    jobs.upsert_table(wh, "stock", rows)
    before = set(wh.entries("stock"))
    jobs.upsert_table(wh, "stock", spark.createDataFrame([("a", "i7", -1), ("c", "i7", 5)], rows.schema))
    after = set(wh.entries("stock"))
    assert len(before) == len(after) == 8 and len(before - after) == 1
    assert _set(wh.read("stock")) == sorted([(s, f"i{i}", -1 if (s, i) == ("a", 7) else i) for s in "ab" for i in range(100)] + [("c", "i7", 5)], key=repr)


def test_buckets_double_when_they_are_full(spark, warehouse_base, monkeypatch):
    wh = Warehouse(spark, warehouse_base)
    wh.define(TableSpec("stock", "gold", "item string, units int", ("item",), bucket_by=("item",)))
    rows = spark.createDataFrame([(f"i{i}", i) for i in range(50)], "item string, units int")
    jobs.upsert_table(wh, "stock", rows)
    jobs.upsert_table(wh, "stock", rows.limit(1))
    assert len(wh.entries("stock")) == 1
    monkeypatch.setattr(tables, "BUCKET_BYTES", 1)
    for buckets in (2, 4):
        jobs.upsert_table(wh, "stock", spark.createDataFrame([("i7", -buckets)], rows.schema))
        assert len(wh.entries("stock")) == buckets
        assert _set(wh.read("stock")) == sorted([(f"i{i}", -buckets if i == 7 else i) for i in range(50)], key=repr)


def test_names_follow_every_write(spark, warehouse_base):
    wh = Warehouse(spark, warehouse_base)
    one = spark.createDataFrame([("P1", "Pen")], "product_id string, product_name string")
    assert wh.register("products", "named_tables") and not wh.register("products", "named_tables")
    assert wh.register("fact_sales_by_month", "named_tables")
    seen = lambda: spark.table("NAMED_tables.Products")
    assert seen().count() == 0 and seen().columns == wh.spec("products").columns
    wh.append("products", one)
    assert _set(seen()) == _set(wh.read("products")) != []
    jobs.upsert_table(Warehouse(spark, warehouse_base), "products", one.withColumn("product_id", F.lit("P2")))
    assert _set(seen()) == _set(wh.read("products")) and seen().count() == 2
    wh.replace("products", one.limit(0))
    assert seen().count() == 0
    months = [dt.date(2020, m, 1) for m in (1, 2, 3)]
    wh.replace("fact_sales_by_month", spark.createDataFrame([(f"O{m}", m) for m in months], "order_id string, order_month date"))
    wh.replace_partitions("fact_sales_by_month", wh.read("fact_sales_by_month").limit(0), ["order_month=2020-02-01"])
    assert {r["order_month"] for r in spark.table("named_tables.fact_sales").collect()} == {months[0], months[2]}
    other = Warehouse(spark, f"{warehouse_base}/other")
    other.register("products", "named_tables")
    other.append("products", one)
    wh.replace("products", one.limit(0))
    assert seen().count() == 1


def test_loads_folded_together_equal_loads_in_turn(spark):
    """Random customers, some with late loads, values that come back, nulls, two open versions or no version."""
    draw = random.Random(4)
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    schema = spark.createDataFrame([], "customer_key bigint, customer_id string, customer_name string, segment string, order_date date, valid_from date, valid_to date, is_current boolean").schema
    target = [(k, f"C{draw.randrange(30)}", "n", draw.choice("ab"), day(5), day(draw.randrange(12)), dt.date(9999, 12, 31), draw.random() < 0.9) for k in range(1, 40)]
    obs = {(load, f"C{draw.randrange(40)}", day(draw.randrange(40))): (f"n{i}", draw.choice(["a", "b", None])) for i in range(400) for load in [draw.randrange(1, 7)]}
    state = dim = spark.createDataFrame([*target, (50, None, "n", "a", None, day(1), dt.date(9999, 12, 31), True)], schema)
    rows = spark.createDataFrame([(*k, *v) for k, v in obs.items()], "load_id bigint, customer_id string, _day date, customer_name string, segment string")
    reported = []
    for load in range(1, 7):
        state, late = scd.scd2_apply(state, rows.where(F.col("load_id") == load).drop("load_id"), ["customer_id"], ["segment"])
        reported += [(load, *r) for r in late.select("customer_id", "first_late_day", "open_valid_from").collect()]
        state = materialize(state)
    found, late = scd.scd2_apply_loads(dim, rows, ["customer_id"], ["segment"])
    assert _set(found) == _set(state)
    assert sorted(map(tuple, late.collect()), key=repr) == sorted(reported, key=repr)


@pytest.mark.parametrize("bounds", ["half_open", "closed"])
def test_versions_spread_over_years_match_once(spark, bounds):
    days = [dt.date(y, 6, 30) for y in (1990, 2009, 2010, 2015, 2030, 2031, 2050)] + [dt.date(2016, 1, 1), None]
    versions = [(1, dt.date(1980, 1, 1), dt.date(2010, 6, 30)), (2, dt.date(2010, 6, 30), dt.date(2016, 1, 1)), (3, dt.date(2016, 1, 1), dt.date(9999, 12, 31)), (4, dt.date(2015, 1, 1), dt.date(2014, 1, 1)), (5, None, None)]
    fact = spark.createDataFrame([("c", d) for d in days], "id string, at date")
    dim = spark.createDataFrame([("c", *v) for v in versions], "id string, key int, valid_from date, valid_to date")
    found = point_in_time_join(fact, dim, ["id"], "at", ["key"], bounds)
    want = [("c", d, k) for d in days for k, a, b in versions if d and a and a <= d and (d < b or bounds == "closed" and d == b)]
    assert _set(found) == sorted(want, key=repr)


def test_versions_listed_by_year_stay_out_of_the_driver(spark):
    fact = spark.createDataFrame([("c", dt.date(2015, 1, 1))], "id string, at date")
    dim = spark.createDataFrame([("c", 1, dt.date(2010, 1, 1), dt.date(9999, 12, 31))], "id string, key int, valid_from date, valid_to date")
    plan = point_in_time_join(fact, dim, ["id"], "at", ["key"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimensions_stay_out_of_the_driver(spark):
    day = dt.date(2015, 1, 1)
    fact = spark.createDataFrame([("o", "p", 1, 2, 20150101, 3, None)], tables.schema_of(tables.FACT_DDL))
    customers = spark.createDataFrame([(1, "c", *["x"] * 7, day, day, dt.date(9999, 12, 31), True)], tables.schema_of(tables.CUSTOMER_DIM_DDL))
    products = spark.createDataFrame([(2, "p", "x", "x", "x", None)], tables.schema_of(tables.PRODUCT_DIM_DDL))
    totals = spark.createDataFrame([("o", "p", 1.5)], "order_id string, product_id string, total_amount double")
    customers, products, totals = map(materialize, (customers, products, totals))  # small files, which the planner would broadcast
    coverage = facts.customer_version_coverage(fact, customers)
    assert [tuple(r)[:4] for r in coverage.collect()] == [(2015, 1, 1, 0)]
    key_map = dimensions.customer_key_map(customers, customers)
    assert [tuple(r) for r in key_map.collect()] == [(1, day, 1, True)]
    lookup = lookups.lookup_surrogate_key(fact.drop("product_key"), products, ["product_id"], "product_key")
    for found in (coverage, key_map, lookup):
        assert "SortMergeJoin" in _plan(found) and "Broadcast" not in _plan(found)
    assert "[customer_key" not in "".join(x for x in _plan(facts.sales_mart(fact, totals, customers, products)).splitlines() if "BroadcastHashJoin" in x)


def test_large_key_sets_stay_out_of_the_driver(spark, monkeypatch):
    rows, keys = materialize(spark.range(50)), materialize(spark.range(3))
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 3)
    assert "Broadcast" in _plan(rows.join(lookups.join_keys(keys), "id", "left_semi"))
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 2)
    found = rows.join(lookups.join_keys(keys), "id", "left_semi")
    assert "Broadcast" not in _plan(found) and found.count() == 3


def test_calendar_lookup_takes_little_memory(spark):
    """A broadcast with one integer key takes about the size of its rows; with another key it takes a whole memory page."""
    days = [dt.date(1969, 12, 31), dt.date(2015, 1, 1), dt.date(2050, 1, 1), None]
    fact = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "id int, day date")
    found = lookups.lookup_date_key(fact, calendar(spark, days[0], days[1]), "day", 16_438)
    assert _set(found) == [(0, days[0], 19691231), (1, days[1], 20150101)]
    line = next(x for x in _plan(found).splitlines() if "BroadcastExchange" in x)
    assert "as bigint" in line and "date" not in line.split("HashedRelationBroadcastMode")[1]
