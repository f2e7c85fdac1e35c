"""Load-by-load summaries, the product history, the sales mart and taking back a load."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.operators.scd import UpsertError, scd2_apply
from starforge.plans import facts
from starforge.sources.tables import TableSpec, Warehouse

D = dt.date
OPEN = D(9999, 12, 31)


def _lines(spark, folder):
    return spark.read.parquet(f"{folder}/landed_lines.parquet")


def _rows(df, cols=None):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def _least(value):
    return (value is not None, value)


def test_reported_units_match_a_recount_after_every_load(spark, folder):
    rows = [r for r in _lines(spark, folder).select("file_id", "row_id", "load_id", "order_date", "quantity").collect() if r.load_id is not None]
    expected, before, best = set(), defaultdict(int), {}
    for load in sorted({r.load_id for r in rows}):
        for r in (r for r in rows if r.load_id == load):
            rank = (load, _least(r.order_date), _least(r.quantity))
            if (r.file_id, r.row_id) not in best or rank > best[r.file_id, r.row_id][0]:
                best[r.file_id, r.row_id] = (rank, r)
        now = defaultdict(int)
        for _, r in best.values():
            if r.order_date is not None:
                now[r.order_date.date().replace(day=1)] += r.quantity or 0
        expected |= {(m, load, now[m], before[m], now[m] - before[m]) for m in {*now, *before} if now[m] != before[m]}
        before = now
    assert {tuple(r) for r in jobs.reported_units_revisions(spark, folder).collect()} == expected


def test_upsert_into_own_table_rejects_repeated_keys(spark, warehouse_base):
    wh = Warehouse(spark, warehouse_base)
    wh.define(TableSpec("stock", "gold", "shop string, item string, n int, note string", ("shop", "item")))
    jobs.upsert_table(wh, "stock", spark.createDataFrame([("a", "x", 1, "old"), ("a", "y", 2, None)], "shop string, item string, n int, note string"))
    jobs.upsert_table(wh, "stock", spark.createDataFrame([("a", "x", None), ("b", "x", 5)], "shop string, item string, n int"))
    state = [("a", "x", None, "old"), ("a", "y", 2, None), ("b", "x", 5, None)]
    assert _rows(wh.read("stock")) == state
    with pytest.raises(UpsertError):
        jobs.upsert_table(wh, "stock", spark.createDataFrame([("a", "x", 1), ("a", "x", 2)], "shop string, item string, n int"))
    assert _rows(wh.read("stock")) == state


def test_versions_of_another_dimension(spark):
    """Closed versions take given values; a guard and late observations leave the rest alone."""
    target = spark.createDataFrame(
        [(7, "p", "Pen", "hot", "a", D(2020, 1, 1), OPEN, True), (8, None, "Odd", None, None, D(2020, 1, 1), OPEN, True)],
        "k bigint, id string, name string, badge string, owner string, since date, valid_to date, is_current boolean",
    )
    obs = spark.createDataFrame(
        [("p", "Pencil", D(2019, 1, 1)), ("p", "Quill", D(2020, 5, 1)), ("p", "", D(2020, 6, 1)), ("q", "Ink", D(2020, 2, 1))], "id string, name string, seen date"
    )
    def run(state):
        return scd2_apply(state, obs, ["id"], ["name"], key_col="k", day="seen", start="since", on_late="skip",
                          guard=F.col("name") != "", set_null=["badge"], custom={"owner": F.lit("archive")})[0]
    state = spark.createDataFrame(run(target).collect(), target.schema)
    assert _rows(state) == sorted([
        (7, "p", "Pen", None, "archive", D(2020, 1, 1), D(2020, 5, 1), False), (8, None, "Odd", None, None, D(2020, 1, 1), OPEN, True),
        (9, "p", "Quill", None, None, D(2020, 5, 1), OPEN, True), (10, "q", "Ink", None, None, D(2020, 2, 1), OPEN, True),
    ], key=repr)
    assert _rows(run(state)) == _rows(state)


def test_product_history_is_repeatable(spark, folder, warehouse_base):
    wh = Warehouse(spark, warehouse_base)
    once = _rows(jobs.dim_product_history(spark, folder, warehouse=wh))
    assert once == _rows(jobs.dim_product_history(spark, folder, warehouse=wh))


def test_sales_mart_keeps_every_fact_row(spark, folder, warehouse_base):
    mart = jobs.sales_mart(spark, folder, warehouse=Warehouse(spark, warehouse_base))
    fact = jobs.fact_sales(spark, folder, warehouse=Warehouse(spark, warehouse_base + "/f"))
    assert _rows(mart, ["order_id", "product_id", "quantity", "discount"]) == _rows(fact, ["order_id", "product_id", "quantity", "discount"])
    cover = jobs.customer_version_coverage(spark, folder).agg(F.sum("lines"), F.sum(F.col("same_day_lines") + F.col("earlier_lines"))).collect()[0]
    assert tuple(cover) == (fact.count(), fact.count())


def _by_business_key(wh):
    """Fact rows with the customer version and product that their keys name."""
    c = wh.read("dim_customer").select("customer_key", "customer_id", "valid_from", "city", "segment")
    p = wh.read("dim_product").select("product_key", F.col("product_id").alias("named"))
    return _rows(wh.read("fact_sales_by_month").join(c, "customer_key", "left").join(p, "product_key", "left").drop("customer_key", "product_key"))


def _without_load(spark, folder, path, load):
    """The tables as they were before a load."""
    _lines(spark, folder).where(F.col("load_id") != load).write.parquet(f"{path}/landed_lines.parquet")
    spark.read.parquet(f"{folder}/product_catalog.parquet").write.parquet(f"{path}/product_catalog.parquet")
    return str(path)


def test_undone_load_leaves_no_trace_and_resumes(spark, small, warehouse_base, tmp_path, monkeypatch):
    newest = _lines(spark, small).agg(F.max("load_id")).collect()[0][0]
    before = Warehouse(spark, warehouse_base + "/before")
    jobs.fact_sales(spark, _without_load(spark, small, tmp_path, newest), warehouse=before)
    wh = Warehouse(spark, warehouse_base)
    commit, table = Warehouse._commit, []

    def stopping(self, name, entries):
        table.append(name)
        if table.count("dim_customer") == 3:  # created, filled, then restored
            raise RuntimeError("stopped")
        commit(self, name, entries)

    monkeypatch.setattr(Warehouse, "_commit", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.undo_load(spark, small, newest, wh)
    monkeypatch.setattr(Warehouse, "_commit", commit)
    jobs.undo_load(spark, small, newest, wh)
    assert _by_business_key(wh) == _by_business_key(before)
    assert wh.read("raw_lines").where(F.col("load_id") == newest).isEmpty()


def test_fact_keys_stay_right_after_a_new_load(spark, small, warehouse_base, tmp_path):
    newest = _lines(spark, small).agg(F.max("load_id")).collect()[0][0]
    wh, fresh = Warehouse(spark, warehouse_base), Warehouse(spark, warehouse_base + "/fresh")
    jobs.fact_sales_month_partitions(spark, _without_load(spark, small, tmp_path, newest), warehouse=wh)
    jobs.fact_sales_month_partitions(spark, small, [newest], wh)
    jobs.fact_sales(spark, small, warehouse=fresh)
    assert _by_business_key(wh) == _by_business_key(fresh)


def test_run_dates_load_side_by_side(spark, small, warehouse_base):
    whole = jobs.fact_sales(spark, small, warehouse=Warehouse(spark, warehouse_base + "/all"))
    days = [r.day for r in whole.groupBy(facts.order_day().alias("day")).count().orderBy(F.desc("count"), "day").limit(2).collect()]
    wh, cols = Warehouse(spark, warehouse_base), ["order_id", "product_id", "date_key", "quantity", "discount"]
    for day in days:
        loaded = jobs.fact_sales_for_run_date(spark, small, day, wh)
        assert _rows(loaded, cols) == _rows(whole.where(facts.order_day() == F.lit(day)), cols)
    stored = wh.read("fact_sales_by_month")
    assert stored.where(facts.order_day().isin(days)).count() == stored.count() == whole.where(facts.order_day().isin(days)).count()
