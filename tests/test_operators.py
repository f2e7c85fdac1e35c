"""Edge cases of the generic operators on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.functions.dates import calendar, date_spine
from starforge.operators.keys import assign_surrogate_keys, count_below, global_row_number
from starforge.operators.lookups import point_in_time_join
from starforge.operators.scd import UpsertError, scd1_upsert, scd2_apply
from starforge.plans.silver import silver_order_lines
from starforge.sources.tables import RAW_LINES_DDL, schema_of

D = dt.date
DIM = (
    "customer_key bigint, customer_id string, customer_name string, segment string, country string, "
    "city string, state string, postal_code string, region string, order_date date, valid_from date, "
    "valid_to date, is_current boolean"
)


def rows(df, order=None):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


# ---------------------------------------------------------------- type 1

@pytest.fixture()
def target(spark):
    return spark.createDataFrame([("a", "old", "keep")], "id string, value string, note string")


@pytest.mark.parametrize(
    "source, expected",
    [
        ([("a", "new")], [("a", "new", "keep")]),
        ([("a", None)], [("a", None, "keep")]),
        ([("b", "x")], [("a", "old", "keep"), ("b", "x", None)]),
        ([], [("a", "old", "keep")]),
    ],
)
def test_scd1_cases(spark, target, source, expected):
    src = spark.createDataFrame(source, "id string, value string")
    assert rows(scd1_upsert(target, src, ["id"]), ["id"]) == expected


@pytest.mark.parametrize("source", [[("a", "x"), ("a", "y")], [(None, "x")]])
def test_scd1_rejects_bad_keys(spark, target, source):
    src = spark.createDataFrame(source, "id string, value string")
    with pytest.raises(UpsertError):
        scd1_upsert(target, src, ["id"])


def test_scd1_null_safe_keys_match_null(spark):
    t = spark.createDataFrame([(None, 1)], "k string, v int")
    s = spark.createDataFrame([(None, 2)], "k string, v int")
    assert rows(scd1_upsert(t, s, ["k"], null_safe=True)) == [(None, 2)]


# ---------------------------------------------------------------- type 2

def _dim(spark):
    return spark.createDataFrame(
        [(1, "a", "Sam", None, None, "Oslo", None, None, None, D(2020, 1, 1), D(2020, 1, 1), D(9999, 12, 31), True)], DIM
    )


def _obs(spark, data):
    return spark.createDataFrame(
        [(i, n, None, None, None, None, c, day) for i, n, c, day in data],
        "customer_id string, customer_name string, segment string, country string, region string, state string, "
        "city string, _day date",
    )


TRACK = ["segment", "country", "region", "state", "city", "postal_code"]


def _apply(spark, data):
    obs = _obs(spark, data).withColumn("postal_code", F.lit(None).cast("string"))
    nxt, late = scd2_apply(_dim(spark), obs, ["customer_id"], TRACK)
    got = rows(nxt.select("customer_key", "customer_id", "city", "valid_from", "valid_to", "is_current"), ["customer_id", "valid_from"])
    return got, [r[0] for r in late.collect()]


def test_scd2_no_change_or_untracked_change(spark):
    base = [(1, "a", "Oslo", D(2020, 1, 1), D(9999, 12, 31), True)]
    assert _apply(spark, [("a", "Sam", "Oslo", D(2020, 3, 1))]) == (base, [])
    assert _apply(spark, [("a", "Sammy", "Oslo", D(2020, 3, 1))]) == (base, [])


def test_scd2_change_closes_on_observation_day(spark):
    got, late = _apply(spark, [("a", "Sam", "Rome", D(2020, 3, 1))])
    assert got == [
        (1, "a", "Oslo", D(2020, 1, 1), D(2020, 3, 1), False),
        (2, "a", "Rome", D(2020, 3, 1), D(9999, 12, 31), True),
    ]
    assert late == []


def test_scd2_change_to_null_is_a_change(spark):
    got, _ = _apply(spark, [("a", "Sam", None, D(2020, 3, 1))])
    assert got[-1] == (2, "a", None, D(2020, 3, 1), D(9999, 12, 31), True)


def test_scd2_new_key_chains_and_collapses(spark):
    got, _ = _apply(spark, [("b", "B", "Oslo", D(2020, 2, 1)), ("b", "B", "Rome", D(2020, 3, 1)), ("b", "B", "Oslo", D(2020, 4, 1))])
    assert [g[2:] for g in got if g[1] == "b"] == [
        ("Oslo", D(2020, 2, 1), D(2020, 3, 1), False),
        ("Rome", D(2020, 3, 1), D(2020, 4, 1), False),
        ("Oslo", D(2020, 4, 1), D(9999, 12, 31), True),
    ]
    got, _ = _apply(spark, [("b", "B", "Oslo", D(2020, 2, 1)), ("b", "B", "Oslo", D(2020, 3, 1))])
    assert [g[2:] for g in got if g[1] == "b"] == [("Oslo", D(2020, 2, 1), D(9999, 12, 31), True)]


def test_scd2_late_observation_is_reported_not_applied(spark):
    got, late = _apply(spark, [("a", "Sam", "Rome", D(2020, 1, 1))])
    assert got == [(1, "a", "Oslo", D(2020, 1, 1), D(9999, 12, 31), True)]
    assert late == ["a"]


def test_scd2_replay_changes_nothing(spark):
    obs = _obs(spark, [("a", "Sam", "Rome", D(2020, 3, 1))]).withColumn("postal_code", F.lit(None).cast("string"))
    once, _ = scd2_apply(_dim(spark), obs, ["customer_id"], TRACK)
    once = spark.createDataFrame(once.collect(), DIM)
    twice, late = scd2_apply(once, obs, ["customer_id"], TRACK)
    assert rows(twice, ["customer_key"]) == rows(once, ["customer_key"])


# ---------------------------------------------------------------- point in time

@pytest.mark.parametrize(
    "day, half_open, closed",
    [(D(2019, 12, 31), [], []), (None, [], []), (D(2020, 2, 29), [1], [1]), (D(2020, 3, 1), [2], [1, 2])],
)
def test_point_in_time_bounds(spark, day, half_open, closed):
    dim = spark.createDataFrame(
        [("c", 1, D(2020, 1, 1), D(2020, 3, 1)), ("c", 2, D(2020, 3, 1), D(9999, 12, 31))],
        "customer_id string, customer_key bigint, valid_from date, valid_to date",
    )
    fact = spark.createDataFrame([("c", day)], "customer_id string, d date")
    for bounds, want in (("half_open", half_open), ("closed", closed)):
        got = sorted(r.customer_key for r in point_in_time_join(fact, dim, ["customer_id"], "d", ["customer_key"], bounds).collect())
        assert got == want


# ---------------------------------------------------------------- order lines

def _raw(spark, data):
    schema = schema_of(RAW_LINES_DDL)
    full = []
    for load, row, q, d in data:
        r = {f.name: None for f in schema.fields}
        r.update(load_id=load, file_id=1, row_id=row, order_id="O-1", product_id="P-1", quantity=q, discount=d)
        full.append(tuple(r[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def test_order_lines_weighted_discount_and_newest_load(spark):
    one = silver_order_lines(_raw(spark, [(1, 2, 1, 0.10), (1, 3, 3, 0.20)]))
    assert [(r.quantity, float(r.discount)) for r in one.collect()] == [(4, 0.18)]
    later = silver_order_lines(_raw(spark, [(1, 2, 1, 0.10), (1, 3, 3, 0.20), (2, 4, 2, 0.0)]))
    assert [(r.quantity, float(r.discount)) for r in later.collect()] == [(2, 0.0)]


# ---------------------------------------------------------------- calendar and headers

def test_calendar_rows(spark):
    cal = calendar(spark)
    assert cal.count() == 12784
    assert cal.where("is_weekend = 1").count() == 3652
    got = {r.date: tuple(r)[1:] for r in cal.where(F.col("date").isin(
        D(1992, 1, 1), D(1995, 1, 1), D(1996, 12, 30), D(2000, 2, 29), D(2021, 1, 2), D(2026, 12, 31))).collect()}
    assert got[D(1992, 1, 1)] == (19920101, 1992, 1, 1, 1, 1, 4, 0)
    assert got[D(1995, 1, 1)] == (19950101, 1995, 1, 1, 52, 1, 1, 1)
    assert got[D(1996, 12, 30)] == (19961230, 1996, 12, 30, 1, 4, 2, 0)
    assert got[D(2000, 2, 29)] == (20000229, 2000, 2, 29, 9, 1, 3, 0)
    assert got[D(2021, 1, 2)] == (20210102, 2021, 1, 2, 53, 1, 7, 1)
    assert got[D(2026, 12, 31)] == (20261231, 2026, 12, 31, 53, 4, 5, 0)


def test_date_spine_empty_range(spark):
    assert date_spine(spark, D(2020, 1, 2), D(2020, 1, 1)).count() == 0


# ---------------------------------------------------------------- numbering

def test_global_row_number_matches_sorted_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"))
    got = global_row_number(df, [F.col("v").desc()], "rn", partitions=7)
    pairs = sorted((r.rn, r.v) for r in got.collect())
    assert [p[0] for p in pairs] == list(range(1, 1001))
    assert [p[1] for p in pairs] == sorted(range(1000), reverse=True)


def test_count_below_counts_strictly_smaller(spark):
    values = [5, 1, 5, 3, 1, 9]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    got = {r.i: r.b for r in count_below(df, "v", "b").collect()}
    assert got == {i: sum(1 for w in values if w < v) for i, v in enumerate(values)}


def test_surrogate_keys_start_above_existing_and_are_stable(spark):
    df = spark.createDataFrame([("p3",), ("p1",), ("p2",)], "product_id string")
    a = {r.product_id: r.k for r in assign_surrogate_keys(df, [F.col("product_id")], "k", 100, partitions=2).collect()}
    b = {r.product_id: r.k for r in assign_surrogate_keys(df.repartition(3), [F.col("product_id")], "k", 100).collect()}
    assert a == b == {"p1": 101, "p2": 102, "p3": 103}


# ---------------------------------------------------------------- original two-step merge

def _ref(spark, data):
    from starforge.plans.dimensions import reference_mode_merge

    src = spark.createDataFrame(
        [(i, n, None, None, c, None, None, None, day) for i, n, c, day in data],
        "customer_id string, customer_name string, segment string, country string, city string, state string, "
        "postal_code string, region string, order_date date",
    )
    out = reference_mode_merge(_dim(spark), src, D(2020, 12, 1))
    return rows(out.select("customer_id", "city", "valid_from", "valid_to", "is_current"), ["customer_id", "valid_from", "city"])


OSLO_OPEN = ("a", "Oslo", D(2020, 1, 1), D(9999, 12, 31), True)


def test_reference_merge_keeps_unchanged_and_misses_nulls(spark):
    assert _ref(spark, [("a", "Sam", "Oslo", D(2020, 3, 1))]) == [OSLO_OPEN]
    assert _ref(spark, [("a", "Sammy", "Oslo", D(2020, 3, 1))]) == [OSLO_OPEN]
    assert _ref(spark, [("a", "Sam", None, D(2020, 3, 1))]) == [OSLO_OPEN]


def test_reference_merge_closes_at_run_date(spark):
    for day in (D(2020, 3, 1), D(2020, 1, 1)):
        assert _ref(spark, [("a", "Sam", "Rome", day)]) == sorted([
            ("a", "Oslo", D(2020, 1, 1), D(2020, 12, 1), False),
            ("a", "Rome", day, D(9999, 12, 31), True),
        ], key=lambda r: (r[2], r[1]))


def test_reference_merge_chains_new_keys_without_collapsing(spark):
    got = _ref(spark, [("b", "B", "Oslo", D(2020, 2, 1)), ("b", "B", "Oslo", D(2020, 3, 1))])
    assert [g for g in got if g[0] == "b"] == [
        ("b", "Oslo", D(2020, 2, 1), D(2020, 3, 1), False),
        ("b", "Oslo", D(2020, 3, 1), D(9999, 12, 31), True),
    ]
    got = _ref(spark, [("b", "B", "Oslo", D(2020, 2, 1)), ("b", "B", "Rome", D(2020, 3, 1)), ("b", "B", "Oslo", D(2020, 4, 1))])
    assert len([g for g in got if g[0] == "b"]) == 3
