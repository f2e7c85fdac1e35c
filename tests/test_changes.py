"""Changes by load, and the adopted customer dimension, on the odd tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from starforge import jobs
from starforge.plans import silver
from starforge.sources.tables import Warehouse


def test_changes_replay_to_the_order_lines(spark, data_dir):
    folder = f"{data_dir}/odd"
    lines = spark.read.parquet(f"{folder}/landed_lines.parquet")
    found = sorted(jobs.order_line_changes(spark, folder).collect(), key=lambda r: r["load_id"])
    assert {r["change"] for r in found} == {"insert", "update", "delete"}
    loads = sorted({r["load_id"] for r in found})
    table, done = {}, 0
    for stop in (loads[len(loads) // 3], loads[-3], loads[-1]):
        while done < len(found) and found[done]["load_id"] <= stop:
            r = found[done]
            key, values = (r["order_id"], r["product_id"]), (r["quantity"], r["discount"])
            assert table.get(key) == (None if r["change"] == "insert" else (r["previous_quantity"], r["previous_discount"]))
            assert r["change"] != "update" or values != table[key]
            if r["change"] == "delete":
                del table[key]
            else:
                table[key] = values
            done += 1
        state = silver.silver_order_lines(lines.where(F.col("load_id") <= stop)).collect()
        assert table == {(r["order_id"], r["product_id"]): (r["quantity"], r["discount"]) for r in state}


def test_adopted_history_maps_every_old_key(spark, data_dir, warehouse_base):
    wh = Warehouse(spark, warehouse_base)
    mapped = {r["old_key"]: r for r in jobs.adopt_customer_history(spark, f"{data_dir}/odd", wh).collect()}
    versions = {}
    for v in wh.read("dim_customer").collect():
        versions.setdefault(v["customer_id"], []).append((v["valid_from"], v["customer_key"]))
    history = spark.read.parquet(f"{data_dir}/odd/customer_history.parquet").collect()
    assert len(mapped) == len(history) and len({k for v in versions.values() for _, k in v}) == sum(map(len, versions.values()))
    smallest: dict = {}
    for h in history:
        key = (h["customer_id"], h["valid_from"])
        smallest[key] = min(smallest.get(key, h["customer_key"]), h["customer_key"])
    for h in history:
        own, m = sorted(versions.get(h["customer_id"], [])), mapped[h["customer_key"]]
        want = (None, None)
        if own and h["customer_id"] is not None and h["valid_from"] is not None:
            want = max([v for v in own if v[0] <= h["valid_from"]], default=own[0])
        assert (m["version_from"], m["new_key"]) == want and m["kept"] == (want[1] == h["customer_key"])
    for customer, own in versions.items():
        for start, key in own:
            assert key == smallest.get((customer, start), key) and ((customer, start) in smallest or key > max(mapped))
