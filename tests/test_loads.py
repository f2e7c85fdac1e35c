"""Writes, reruns and streams: idempotence, exactly-once landing, partition-scoped rewrites."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.functions.dates import utc_date
from starforge.operators.dedupe import first_copies
from starforge.sources.tables import Warehouse

T0 = dt.datetime(2027, 1, 9, tzinfo=dt.timezone.utc)
RAW = [
    "file_id", "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "city", "state", "postal_code", "region", "retail_sales_people", "product_id", "category",
    "sub_category", "product_name", "sales", "quantity", "discount", "profit", "returned",
]


@pytest.fixture()
def small(data_dir):
    return f"{data_dir}/sf0.001"


def _set(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_full_load_is_idempotent(spark, small, warehouse_base):
    wh = Warehouse(spark, warehouse_base)
    once = _set(jobs.full_warehouse_load(spark, small, warehouse=wh, run_time=T0), jobs.facts.FACT_COLUMNS)
    twice = _set(jobs.full_warehouse_load(spark, small, warehouse=wh, run_time=T0), jobs.facts.FACT_COLUMNS)
    assert once == twice
    assert wh.read("dim_customer").where("is_current").groupBy("customer_id").count().where("count <> 1").count() == 0


def test_month_partitions_rewrite_only_touched(spark, small, warehouse_base):
    wh = Warehouse(spark, warehouse_base)
    full = jobs.fact_sales_month_partitions(spark, small, load_ids=[], warehouse=wh)
    cols = full.columns
    full_rows = _set(full, cols)
    before = {e.split("/")[1]: e for e in wh.entries("fact_sales_by_month")}
    newest = spark.read.parquet(f"{small}/landed_lines.parquet").agg(F.max("load_id")).collect()[0][0]
    jobs.fact_sales_month_partitions(spark, small, load_ids=[newest], warehouse=wh)
    after = {e.split("/")[1]: e for e in wh.entries("fact_sales_by_month")}
    changed = [d for d in before if before[d] != after.get(d)]
    assert 0 < len(changed) < len(before)
    assert _set(wh.read("fact_sales_by_month"), cols) == full_rows


def test_stream_daily_units_counts_first_arrivals(spark, small, warehouse_base):
    wh = Warehouse(spark, warehouse_base)
    got = _set(jobs.stream_daily_units(spark, small, warehouse=wh), ["day", "region", "units", "lines"])
    c = first_copies(spark.read.parquet(f"{small}/landed_lines.parquet")).where("order_date is not null")
    want = c.groupBy(utc_date("order_date").alias("day"), "region").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"), F.count("*").alias("lines")
    )
    assert got == _set(want, ["day", "region", "units", "lines"])


def test_stream_customer_dimension_replay_changes_nothing(spark, small, warehouse_base):
    wh = Warehouse(spark, warehouse_base)
    cols = ["customer_key", "customer_id", "valid_from", "valid_to", "is_current"]
    once = _set(jobs.stream_customer_scd2(spark, small, warehouse=wh), cols)
    twice = _set(jobs.stream_customer_scd2(spark, small, warehouse=wh), cols)
    assert once == twice
    batch = _set(jobs.dim_customer_incremental(spark, small, warehouse=Warehouse(spark, warehouse_base + "/b")), cols)
    assert once == batch


def test_stream_product_upsert_matches_batch(spark, small, warehouse_base):
    cols = ["product_key", "product_id", "product_name", "category", "sub_category"]
    streamed = _set(jobs.stream_product_upsert(spark, small, warehouse=Warehouse(spark, warehouse_base)), cols)
    batch = _set(jobs.dim_product(spark, small, warehouse=Warehouse(spark, warehouse_base + "/b")), cols)
    assert streamed == batch


def test_stream_landing_matches_batch_landing(spark, small, warehouse_base):
    streamed = _set(jobs.stream_land_workbooks(spark, small, warehouse=Warehouse(spark, warehouse_base)), RAW)
    restarted = _set(jobs.stream_land_workbooks(spark, small, warehouse=Warehouse(spark, warehouse_base)), RAW)
    assert restarted == streamed
    batch = _set(jobs.land_workbooks(spark, small, warehouse=Warehouse(spark, warehouse_base + "/b")), RAW)
    assert streamed == batch and streamed


def test_stream_fact_matches_batch_fact(spark, small, warehouse_base):
    cols = ["order_id", "product_id", "quantity", "discount", "date_key"]
    streamed = jobs.stream_fact_upsert(spark, small, warehouse=Warehouse(spark, warehouse_base))
    assert streamed.groupBy("order_id", "product_id").count().where("count > 1").count() == 0
    batch = jobs.fact_sales(spark, small, warehouse=Warehouse(spark, warehouse_base + "/b"))
    assert _set(streamed, cols) == _set(batch, cols)


def _natural_fact(wh):
    """Fact rows with surrogate keys replaced by the business keys they stand for."""
    f = wh.read("fact_sales_by_month").drop("order_month")
    c = wh.read("dim_customer").select("customer_key", "customer_id", "valid_from")
    p = wh.read("dim_product").select("product_key", F.col("product_id").alias("dim_product_id"))
    j = f.join(c, "customer_key").join(p, "product_key")
    return _set(j, ["order_id", "product_id", "customer_id", "valid_from", "dim_product_id", "date_key", "quantity", "discount"])


def test_full_load_equals_one_shot_build(spark, small, warehouse_base):
    from starforge.plans import facts

    wh = Warehouse(spark, warehouse_base)
    loaded = _set(jobs.full_warehouse_load(spark, small, warehouse=wh, run_time=T0), facts.FACT_COLUMNS)
    catalog = spark.read.parquet(f"{small}/product_catalog.parquet")
    inputs = jobs.fact_inputs(spark, wh.read("raw_lines"), catalog)
    inputs["product_dim"] = wh.read("dim_product")
    inputs["calendar"] = wh.read("dim_date")
    cal_end = wh.read("dim_date").agg(F.max("date")).collect()[0][0]
    rows = facts.build_fact(**inputs, calendar_range=(dt.date(1992, 1, 1), cal_end))
    assert loaded == _set(rows, facts.FACT_COLUMNS)


def test_full_load_in_two_runs_matches_one_run(spark, small, warehouse_base):
    cells = spark.read.parquet(f"{small}/sheet_cells.parquet")
    files = spark.read.parquet(f"{small}/landed_files.parquet")
    pending = [r.file_id for r in files.join(cells.select("file_id").distinct(), "file_id", "left_semi").orderBy("landed_at").collect()]
    first_half = pending[: len(pending) // 2]

    def fresh(base):
        wh = Warehouse(spark, base)
        wh.append("raw_lines", spark.read.parquet(f"{small}/landed_lines.parquet"))
        wh.replace("dim_product", spark.read.parquet(f"{small}/product_catalog.parquet"))
        return wh

    one = fresh(warehouse_base + "/one")
    jobs.run_full_load(one, cells, T0, files)
    two = fresh(warehouse_base + "/two")
    jobs.run_full_load(two, cells.where(F.col("file_id").isin(first_half)), T0, files)
    jobs.run_full_load(two, cells, T0 + dt.timedelta(hours=1), files)
    hist = ["customer_id", "segment", "country", "region", "state", "city", "postal_code", "valid_from", "valid_to", "is_current"]
    assert _set(one.read("dim_customer"), hist) == _set(two.read("dim_customer"), hist)
    assert _natural_fact(one) == _natural_fact(two)


def test_late_customer_repair_rebuilds_and_keeps_keys(spark, data_dir, warehouse_base):
    folder = f"{data_dir}/sf0.1"
    repaired = jobs.late_customer_repair(spark, folder, warehouse=Warehouse(spark, warehouse_base))
    ids = [r.customer_id for r in repaired.select("customer_id").distinct().collect()]
    assert ids, "the sf0.1 tables hold late customers"
    cols = ["customer_id", "segment", "country", "region", "state", "city", "postal_code", "valid_from", "valid_to", "is_current"]
    rebuilt = jobs.dims.dim_customer_rebuild(spark.read.parquet(f"{folder}/landed_lines.parquet")).where(F.col("customer_id").isin(ids))
    assert _set(repaired, cols) == _set(rebuilt, cols)
    hist = spark.read.parquet(f"{folder}/customer_history.parquet")
    old = {(r.customer_id, r.valid_from): r.k for r in hist.groupBy("customer_id", "valid_from").agg(F.min("customer_key").alias("k")).collect()}
    top = max(r.customer_key for r in hist.select("customer_key").collect())
    for r in repaired.collect():
        if (r.customer_id, r.valid_from) in old:
            assert r.customer_key == old[(r.customer_id, r.valid_from)]
        else:
            assert r.customer_key > top


def test_quarantine_splits_every_counted_row_once(spark, data_dir, warehouse_base):
    folder = f"{data_dir}/odd"
    wh = Warehouse(spark, warehouse_base)
    bad = jobs.quarantine_invalid_lines(spark, folder, warehouse=wh)
    clean = wh.read("clean_lines")
    counted = jobs.dedupe_landed_lines(spark, folder)
    keys = ["file_id", "row_id"]
    assert clean.count() + bad.count() == counted.count()
    assert clean.join(bad, keys, "inner").count() == 0
    assert clean.where("order_id is null or quantity < 1 or discount > 1").count() == 0


def test_compaction_keeps_the_multiset_of_rows(spark, data_dir, warehouse_base):
    folder = f"{data_dir}/odd"
    before = spark.read.parquet(f"{folder}/landed_lines.parquet")
    wh = Warehouse(spark, warehouse_base)
    after = jobs.compact_landed_lines(spark, folder, target_file_bytes=64 * 1024, warehouse=wh)
    assert after.schema == before.schema
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0
    files = [f for f in os.listdir(os.path.join(warehouse_base, "bronze", "raw_lines", "data", *wh.entries("raw_lines"))) if f.endswith(".parquet")]
    assert len(files) > 1


@pytest.mark.parametrize("writes", [3, 9])
def test_stopped_load_resumes(spark, small, warehouse_base, monkeypatch, writes):
    """A full load that stops before one of its commits gives the same tables when run again."""
    commit = Warehouse._commit
    left = [writes]

    def stopping(self, name, entries):
        if not left[0]:
            raise RuntimeError("stopped")
        left[0] -= 1
        commit(self, name, entries)

    monkeypatch.setattr(Warehouse, "_commit", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.full_warehouse_load(spark, small, warehouse=Warehouse(spark, warehouse_base), run_time=T0)
    monkeypatch.setattr(Warehouse, "_commit", commit)
    resumed = jobs.full_warehouse_load(spark, small, warehouse=Warehouse(spark, warehouse_base), run_time=T0)
    whole = jobs.full_warehouse_load(spark, small, warehouse=Warehouse(spark, warehouse_base + "/whole"), run_time=T0)
    assert _set(resumed, whole.columns) == _set(whole, whole.columns)
    keys = Warehouse(spark, warehouse_base).read("dim_customer").select("customer_key")
    assert resumed.join(keys, "customer_key", "left_anti").count() == 0


def test_streams_read_tables_of_many_files(spark, small, warehouse_base, tmp_path):
    lines = spark.read.parquet(f"{small}/landed_lines.parquet")
    lines.repartition(4).write.parquet(f"{tmp_path}/landed_lines.parquet")
    many = jobs.stream_daily_units(spark, str(tmp_path), warehouse=Warehouse(spark, warehouse_base))
    one = jobs.stream_daily_units(spark, small, warehouse=Warehouse(spark, warehouse_base + "/one"))
    assert _set(many, ["day", "region", "lines"]) == _set(one, ["day", "region", "lines"])
