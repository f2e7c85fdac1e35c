"""The incremental type 2 load against a plain-Python replay of its rules at sf0.01."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from starforge import jobs
from starforge.sources.tables import Warehouse

TRACKED = ["segment", "country", "region", "state", "city", "postal_code"]
OPEN = dt.date(9999, 12, 31)
SINCE = pd.Timestamp("2026-02-01")  # the session time zone is UTC, so pandas gets naive UTC values


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v


def _observations(lines: pd.DataFrame) -> dict:
    rows = lines[(lines["loaded_at"] >= SINCE) & lines["customer_id"].notna() & lines["order_date"].notna()].copy()
    rows["day"] = rows["order_date"].dt.date
    out: dict = {}
    for (cid, day), grp in rows.groupby(["customer_id", "day"]):
        recs = [
            (-r.load_id, -r.file_id, -r.row_id, tuple((v is not None, v or "") for v in
             [_none(getattr(r, c)) for c in ["customer_name", *TRACKED]]), r)
            for r in grp.itertuples(index=False)
        ]
        best = min(recs, key=lambda x: x[:4])[4]
        out.setdefault(cid, []).append((day, best))
    return {k: sorted(v, key=lambda x: x[0]) for k, v in out.items()}


def _replay(history: pd.DataFrame, obs: dict) -> tuple[set, set]:
    versions = set()
    late = set()
    cur = history[history["is_current"] & history["customer_id"].notna()]
    opened = {}
    for r in cur.sort_values(["valid_from", "customer_key"]).itertuples(index=False):
        opened[r.customer_id] = r
    touched = set()
    for cid, seq in obs.items():
        o = opened.get(cid)
        if o is not None and o.valid_from is not None and seq[0][0] <= o.valid_from:
            late.add(cid)
            continue
        state = tuple(_none(getattr(o, c)) for c in TRACKED) if o is not None else None
        chain = []
        for day, r in seq:
            vals = tuple(_none(getattr(r, c)) for c in TRACKED)
            if state is None or vals != state:
                chain.append((day, vals))
                state = vals
        if not chain:
            continue
        touched.add(cid)
        if o is not None:
            versions.add((cid, o.valid_from, chain[0][0], False) + tuple(_none(getattr(o, c)) for c in TRACKED))
        for i, (day, vals) in enumerate(chain):
            end = chain[i + 1][0] if i + 1 < len(chain) else OPEN
            versions.add((cid, day, end, end == OPEN) + vals)
    for r in history.itertuples(index=False):
        o = opened.get(r.customer_id)
        is_open_touched = r.customer_id in touched and o is not None and o.customer_key == r.customer_key
        if not is_open_touched:
            versions.add((r.customer_id, r.valid_from, r.valid_to, bool(r.is_current)) + tuple(_none(getattr(r, c)) for c in TRACKED))
    return versions, late


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incremental_matches_replay(spark, data_dir, warehouse_base, scale):
    folder = f"{data_dir}/{scale}"
    lines = spark.read.parquet(f"{folder}/landed_lines.parquet").toPandas()
    history = spark.read.parquet(f"{folder}/customer_history.parquet").toPandas()
    history = history.astype(object).where(history.notna(), None)
    want, _ = _replay(history, _observations(lines))
    wh = Warehouse(spark, warehouse_base)
    got_df = jobs.dim_customer_incremental(spark, folder, warehouse=wh)
    got = {
        (r.customer_id, r.valid_from, r.valid_to, r.is_current) + tuple(getattr(r, c) for c in TRACKED)
        for r in got_df.collect()
    }
    assert got == want
    old_keys = set(history["customer_key"])
    new_keys = [r.customer_key for r in got_df.collect() if r.customer_key not in old_keys]
    assert len(new_keys) == len(set(new_keys)) and all(k > max(old_keys) for k in new_keys)
