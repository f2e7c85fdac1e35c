"""Queries without reference SQL, checked against brute force, bounds or held-out labels."""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starforge import jobs
from starforge.functions.dates import utc_date
from starforge.operators.dedupe import latest_copies


def _lines(spark, folder):
    return spark.read.parquet(f"{folder}/landed_lines.parquet")


def _canon(name: str) -> str:
    return " ".join(unicodedata.normalize("NFC", name).strip().split()).casefold()


def test_identity_clusters_match_union_find(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in jobs.customer_identity_clusters(spark, folder).collect()}
    pdf = _lines(spark, folder).select("customer_id", "customer_name", "postal_code").where("customer_id is not null").toPandas()
    parent = {c: c for c in pdf["customer_id"].unique()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups: dict = {}
    for cid, name, postal in pdf.itertuples(index=False):
        if name is None or postal is None or pd.isna(name) or pd.isna(postal):
            continue
        groups.setdefault((_canon(name), postal), []).append(cid)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp: dict = {}
    for c in parent:
        comp.setdefault(find(c), []).append(c)
    want = {c: (min(ms), len(ms)) for ms in comp.values() for c in ms}
    assert got == want


def test_name_variants_match_python(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {r.customer_id: (r.spellings, r.canonical_names) for r in jobs.customer_name_variants(spark, folder).collect()}
    pdf = _lines(spark, folder).select("customer_id", "customer_name").dropna().distinct().toPandas()
    want = {}
    for cid, grp in pdf.groupby("customer_id"):
        names = set(grp["customer_name"])
        if len(names) > 1:
            want[cid] = (len(names), len({_canon(n) for n in names}))
    assert got == want


def test_approx_distinct_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    est = {(r.region, r.month): r.customers for r in jobs.approx_distinct_customers_by_region_month(spark, folder).collect()}
    lines = _lines(spark, folder).where("customer_id is not null and order_date is not null")
    exact = lines.groupBy("region", F.trunc(utc_date("order_date"), "month").alias("month")).agg(
        F.countDistinct("customer_id").alias("n")
    )
    ex = {(r.region, r.month): r.n for r in exact.collect()}
    assert set(est) == set(ex)
    for k, n in ex.items():
        if n < 100:
            assert est[k] == n, k
        assert abs(est[k] - n) <= 0.05 * n, k


def test_approx_quantiles_rank_condition(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.ship_mode: r for r in jobs.approx_ship_delay_quantiles(spark, folder).collect()}
    c = latest_copies(_lines(spark, folder)).where("order_date is not null and ship_date is not null")
    d = c.select("ship_mode", F.datediff(utc_date("ship_date"), utc_date("order_date")).alias("d")).toPandas()
    for mode, grp in d.groupby("ship_mode", dropna=False):
        vals = sorted(grp["d"])
        n = len(vals)
        r = got[None if (isinstance(mode, float) and math.isnan(mode)) else mode]
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_stratified_sample_bounds_and_reproducible(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    a = jobs.stratified_line_sample(spark, folder, fraction=0.05, seed=3)
    b = jobs.stratified_line_sample(spark, folder, fraction=0.05, seed=3)
    assert sorted(map(tuple, a.select("file_id", "row_id").collect())) == sorted(map(tuple, b.select("file_id", "row_id").collect()))
    kept = {r.region: r.k for r in a.groupBy("region").agg(F.count("*").alias("k")).collect()}
    total = {r.region: r.n for r in latest_copies(_lines(spark, folder)).groupBy("region").agg(F.count("*").alias("n")).collect()}
    for region, n in total.items():
        k = kept.get(region, 0)
        assert abs(k - 0.05 * n) <= 4 * math.sqrt(0.05 * n) + 1
    assert a.select("file_id", "row_id").distinct().count() == a.count()


def test_return_risk_auc_on_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scores = jobs.return_risk_scores(spark, folder)
    labels = latest_copies(_lines(spark, folder)).select("file_id", "row_id", "returned")
    j = scores.join(labels, ["file_id", "row_id"]).where(F.col("returned").isin("Yes", "No"))
    j = j.withColumn("label", (F.col("returned") == "Yes").cast("double"))
    assert j.where((F.col("p_return") < 0) | (F.col("p_return") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_return", labelCol="label").evaluate(j)
    assert auc >= 0.62


def test_demand_forecast_error_at_scale(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    f = jobs.category_demand_forecast(spark, folder)
    lines = latest_copies(_lines(spark, folder)).where("category is not null")
    act = lines.groupBy("category", F.trunc(utc_date("order_date"), "month").alias("month")).agg(F.sum("quantity").alias("actual"))
    rows = f.join(act, ["category", "month"], "left").collect()
    assert len(rows) == 30 and all(r.forecast_units >= 0 for r in rows)
    if all(r.actual is not None and r.actual >= 1000 for r in rows):
        assert sum(abs(r.forecast_units - r.actual) / r.actual for r in rows) / len(rows) <= 0.15
