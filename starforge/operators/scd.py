"""Slowly changing dimensions: type 1 upserts and type 2 history.

Every function returns the next state of a table as a DataFrame; storing it is a separate step
(see ``starforge.sources.tables.Warehouse.replace``), so a whole type 2 change (closing old
versions and opening new ones) is written at once and no key is ever left without its current
version.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.dates import open_end
from starforge.operators.keys import assign_surrogate_keys, max_key
from starforge.operators.lookups import shuffled
from starforge.operators.sets import union_all
from starforge.sources.tables import materialize


class UpsertError(ValueError):
    """The source of an upsert breaks its key rules (NULL or repeated keys)."""


class LateDataError(ValueError):
    """An observation predates the open version it would change."""


# ---------------------------------------------------------------- predicates and small pieces

def current_rows(dim: DataFrame, flag: str = "is_current") -> DataFrame:
    """The open versions of a type 2 dimension."""
    return dim.where(F.col(flag))


def values_differ(left: str, right: str, tracked: Sequence[str], null_safe: bool = True) -> Column:
    """True when any tracked column differs between two aliased sides.

    ``null_safe=False`` compares with ``<>``, so a change to or from NULL is missed.
    """
    if not tracked:
        return F.lit(True)
    if null_safe:
        parts = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in tracked]
    else:
        parts = [F.col(f"{left}.{c}") != F.col(f"{right}.{c}") for c in tracked]
    return reduce(lambda a, b: a | b, parts)


def change_condition(
    keys: Sequence[str], tracked: Sequence[str] | None = None, extra: Column | None = None,
    null_safe: bool = True, target: str = "t", source: str = "s",
) -> Column:
    """Match condition of a change: all keys equal AND any tracked column differs AND ``extra``."""
    cond = reduce(lambda a, b: a & b, [F.col(f"{target}.{k}") == F.col(f"{source}.{k}") for k in keys])
    if tracked:
        differs = values_differ(target, source, tracked, null_safe)
        if null_safe is False:
            differs = F.coalesce(differs, F.lit(False))
        cond = cond & differs
    if extra is not None:
        cond = cond & extra
    return cond


def same_as_previous(tracked: Sequence[str], window: Window) -> Column:
    """True when every tracked value equals the previous row's (NULL equals NULL)."""
    if not tracked:
        return F.lit(False)
    parts = [F.lag(c).over(window).eqNullSafe(F.col(c)) for c in tracked]
    has_prev = F.lag(F.lit(1)).over(window).isNotNull()
    return has_prev & reduce(lambda a, b: a & b, parts)


def validity_ranges(
    df: DataFrame, keys: Sequence[str], start: str = "valid_from", order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """valid_to = the next version's start, else 9999-12-31; is_current when open-ended."""
    w = Window.partitionBy(*keys).orderBy(*(order or [start]))
    return df.withColumn("valid_to", F.coalesce(F.lead(start).over(w), open_end())).withColumn(
        "is_current", F.col("valid_to") == open_end()
    )


# ---------------------------------------------------------------- type 1

def check_upsert_source(source: DataFrame, keys: Sequence[str], allow_null: bool = False) -> None:
    """Raise UpsertError if a key is NULL or repeated in the source (one small job)."""
    null_key = F.lit(False) if allow_null else reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    bad = (
        source.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where((F.col("_n") > 1) | null_key)
        .limit(1)
        .collect()
    )
    if bad:
        row = bad[0].asDict()
        kind = "NULL" if not allow_null and any(row[k] is None for k in keys) else "repeated"
        raise UpsertError(f"{kind} key in upsert source: {[row[k] for k in keys]}")


def scd1_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], check: bool = True, null_safe: bool = False,
) -> DataFrame:
    """Type 1 upsert: matched rows take every non-key source column (even NULL), new keys are
    inserted, target-only rows stay. Target-only columns keep their values on update and are
    NULL on insert. Keys compare with ``=`` (a NULL key never matches and the check rejects it);
    ``null_safe=True`` makes NULL a key value like any other. Returns rows in the target's schema.
    """
    keys = list(keys)
    if check:
        check_upsert_source(source, keys, allow_null=null_safe)
    src_cols = set(source.columns)
    s = source.withColumn("_in_source", F.lit(True)).alias("s")
    t = target.alias("t")
    if null_safe:
        cond = reduce(lambda a, b: a & b, [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys])
    else:
        cond = reduce(lambda a, b: a & b, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys])
    joined = t.join(s, cond, "full_outer")
    hit = F.col("s._in_source").isNotNull()
    out = []
    for f in target.schema.fields:
        c = f.name
        if c in keys:
            out.append(F.when(hit, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in src_cols:
            out.append(F.when(hit, F.col(f"s.{c}").cast(f.dataType)).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


# ---------------------------------------------------------------- type 2

def observations_per_day(
    rows: DataFrame, keys: Sequence[str], day: Column, columns: Sequence[str],
    prefer: Sequence[Column | str] = (),
) -> DataFrame:
    """One observation per (key, day): the whole row first in ``prefer``, then the smallest values.

    Rows with a NULL key or day are not observations.
    """
    from starforge.operators.dedupe import pick_one

    base = rows.withColumn("_day", day)
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    base = base.where(F.col("_day").isNotNull())
    order = [*prefer, *[F.col(c).asc_nulls_first() for c in columns]]
    return pick_one(base, [*keys, "_day"], order).select(*keys, "_day", *columns)


def collapse_runs(obs: DataFrame, keys: Sequence[str], tracked: Sequence[str], day: str = "_day") -> DataFrame:
    """Drop observations whose tracked values equal the previous observation's (A, B, A stays)."""
    w = Window.partitionBy(*keys).orderBy(day)
    return obs.withColumn("_same", same_as_previous(tracked, w)).where(~F.col("_same")).drop("_same")


def scd2_history(
    obs: DataFrame, keys: Sequence[str], tracked: Sequence[str], day: str = "_day",
    key_col: str = "customer_key", key_start_after: int = 0,
) -> DataFrame:
    """Full type 2 history from observations (one per key and day).

    Each run of unchanged tracked values is one version from its first day; valid_to is the next
    version's valid_from (half-open ranges, no gaps or overlaps), else 9999-12-31. Surrogate keys
    number the versions by (keys, valid_from) over the whole output.
    """
    versions = collapse_runs(obs, keys, tracked, day)
    versions = versions.withColumn("valid_from", F.col(day)).withColumn("order_date", F.col(day)).drop(day)
    versions = validity_ranges(versions, keys, "valid_from")
    return assign_surrogate_keys(
        versions, [*[F.col(k).asc() for k in keys], F.col("valid_from").asc()], key_col, key_start_after
    )


def mark_open(
    target: DataFrame, keys: Sequence[str], key_col: str = "customer_key", start: str = "valid_from",
) -> DataFrame:
    """Add ``_open``: true for each key's open version, one row at most.

    That is its current row with the latest start, then the greatest surrogate key. Rows with a NULL
    key are never marked.
    """
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]) & F.coalesce("is_current", F.lit(False))
    w = Window.partitionBy(*keys).orderBy(known.desc(), F.col(start).desc_nulls_last(), F.col(key_col).desc_nulls_last())
    return target.withColumn("_open", known & (F.row_number().over(w) == 1))


def open_versions(target: DataFrame, keys: Sequence[str], key_col: str = "customer_key", start: str = "valid_from") -> DataFrame:
    """Each key's open version (see ``mark_open``)."""
    return mark_open(current_rows(target), keys, key_col, start).where("_open").drop("_open")


def scd2_apply(
    target: DataFrame, obs: DataFrame, keys: Sequence[str], tracked: Sequence[str],
    key_col: str = "customer_key", day: str = "_day", on_late: str = "report", start: str = "valid_from",
    guard: Column | None = None, set_null: Sequence[str] = (), custom: dict[str, Column] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Type 2 upsert of observations into any dimension with ``start``, valid_to and is_current.

    Per key in the order of ``day``, an observation equal to the open state adds nothing; a differing
    one closes the open version on its day and opens a new version from that day. New keys get chained
    versions, and new versions surrogate keys above every existing one. Only observations for which
    ``guard`` holds take part. Versions that close get NULL in the ``set_null`` columns, then the
    ``custom`` values.

    An observation dated on or before its key's open version is late. ``on_late`` decides:
    "report" leaves all of the key unchanged and returns it in the second DataFrame, "raise" raises
    LateDataError, "skip" ignores just the late observations.

    Returns (next state, late keys with their first observation day and open start).
    """
    if on_late not in ("report", "raise", "skip"):
        raise ValueError("on_late must be 'report', 'raise' or 'skip'")
    keys = list(keys)
    if guard is not None:
        obs = obs.where(guard)
    obs = materialize(obs)
    marked = mark_open(target, keys, key_col, start)
    opened = marked.where("_open")
    since = opened.select(*keys, F.col(start).alias("open_valid_from"))
    first_obs = obs.groupBy(*keys).agg(F.min(day).alias("first_late_day"))
    late = first_obs.join(shuffled(since), keys).where(F.col("first_late_day") <= F.col("open_valid_from"))
    if on_late == "raise" and (found := late.limit(5).collect()):
        raise LateDataError(f"observations predate the open version: {found}")
    if on_late == "skip":
        good = obs.join(shuffled(since), keys, "left").where(F.col("open_valid_from").isNull() | (F.col(day) > F.col("open_valid_from"))).select(obs.columns)
    else:
        good = obs.join(late.select(*keys), keys, "left_anti")

    carried = [f for f in obs.schema.fields if f.name in target.columns and f.name not in (*keys, *tracked, day)]
    chain = union_all(
        opened.join(shuffled(good.select(*keys).distinct()), keys, "left_semi").select(
            *keys, *tracked, F.col(start).alias(day), F.lit(True).alias("_old"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in carried]
        ),
        good.select(*keys, *tracked, day, F.lit(False).alias("_old"), *[f.name for f in carried]),
    )
    w = Window.partitionBy(*keys).orderBy(F.col(day), F.col("_old").desc())
    kept = chain.withColumn("_same", same_as_previous(tracked, w)).where(~F.col("_same")).drop("_same")
    kept = materialize(kept.withColumn("_next", F.lead(day).over(w)))

    closes = kept.where(F.col("_old") & F.col("_next").isNotNull()).select(*keys, F.col("_next").alias("_close_at"))
    updates = {c: F.lit(None) for c in set_null} | {"valid_to": F.col("_close_at"), "is_current": F.lit(False)} | (custom or {})
    hit = F.col("_open") & F.col("_close_at").isNotNull()
    nxt = marked.join(shuffled(closes), keys, "left").select(*[
        F.when(hit, updates[f.name].cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name) if f.name in updates else F.col(f.name)
        for f in target.schema.fields
    ])

    fresh = kept.where(~F.col("_old")).withColumn(start, F.col(day))
    if "order_date" in target.columns and "order_date" not in fresh.columns:
        fresh = fresh.withColumn("order_date", F.col(day))
    fresh = fresh.withColumn("valid_to", F.coalesce(F.col("_next"), open_end())).withColumn("is_current", F.col("_next").isNull())
    fresh = assign_surrogate_keys(fresh, [*[F.col(k).asc() for k in keys], F.col(start).asc()], key_col, max_key(target, key_col))
    fresh = fresh.select(*[(F.col(f.name) if f.name in fresh.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in target.schema.fields])
    return union_all(nxt, fresh), late


def _fold_loads(keys: list[str], tracked: list[str], load: str, day: str, start: str):
    """Fold each key's observations, sorted by load and day, into its open version."""
    def same(a: dict, b: dict) -> bool:
        return all(a[c] == b[c] for c in tracked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = opened = current = None  # ``current`` is the load being read, and whether it comes late
        out: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if [row[k] for k in keys] != key:
                    if opened:
                        out.append(opened)
                    key, opened, current = [row[k] for k in keys], None, None
                if row["_old"]:
                    opened = row | {"_next": None, "_late": False}
                    continue
                if current is None or current[0] != row[load]:  # a load's first row has its first day
                    late = opened is not None and row[day] <= opened[start]
                    current = (row[load], late)
                    if late:
                        out.append(row | {"_next": opened[start], "_late": True})
                if current[1] or opened and same(opened, row):
                    continue
                if opened:
                    out.append(opened | {"_next": row[day]})
                opened = row | {start: row[day], "_next": None, "_late": False}
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=batch.schema.append(pa.field("_next", pa.date32())).append(pa.field("_late", pa.bool_())))
                out = []
            schema = batch.schema
        if opened:
            yield pa.RecordBatch.from_pylist([opened], schema=schema.append(pa.field("_next", pa.date32())).append(pa.field("_late", pa.bool_())))

    return run


def scd2_apply_loads(
    target: DataFrame, obs: DataFrame, keys: Sequence[str], tracked: Sequence[str], load: str = "load_id",
    key_col: str = "customer_key", day: str = "_day", start: str = "valid_from", highest: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The state after ``scd2_apply`` with each load's observations in turn, in one pass.

    ``obs`` has one row per load, key and day. A key's observations are read once, in the order of load and
    day, while only its open version is held, so a key with a third of all rows needs no more memory. A load
    that has a key on or before the start of its open version is late for this key and ignored. ``highest`` is
    the greatest surrogate key where ``target`` is only a part of the dimension.

    Returns (next state, late keys per load with their first observation day and open start).
    """
    keys, tracked = list(keys), list(tracked)
    marked = materialize(mark_open(target, keys, key_col, start))
    carried = [c for c in obs.columns if c in target.columns and c not in (*keys, *tracked)]
    columns = [*keys, *tracked, *carried]
    opened = marked.where("_open").select(*columns, start, key_col, F.lit(None).cast(obs.schema[load].dataType).alias(load), F.col(start).alias(day), F.lit(True).alias("_old"))
    seen = obs.select(*columns, F.lit(None).cast("date").alias(start), F.lit(None).cast("bigint").alias(key_col), load, day, F.lit(False).alias("_old"))
    rows = union_all(opened, seen)
    schema = T.StructType([*rows.schema.fields, T.StructField("_next", T.DateType()), T.StructField("_late", T.BooleanType())])
    folded = materialize(
        rows.repartition(*keys).sortWithinPartitions(*keys, F.col("_old").desc(), load, day).mapInArrow(_fold_loads(keys, tracked, load, day, start), schema)
    )

    closes = folded.where("_old AND NOT _late AND _next IS NOT NULL").select(key_col, F.col("_next").alias("_close_at"))
    hit = F.col("_open") & F.col("_close_at").isNotNull()
    updates = {"valid_to": F.when(hit, F.col("_close_at")).otherwise(F.col("valid_to")), "is_current": ~hit & F.col("is_current")}
    kept = marked.join(shuffled(closes), key_col, "left").select(*[updates.get(c, F.col(c)).alias(c) for c in target.columns])
    fresh = folded.where("NOT _old AND NOT _late").drop(key_col).withColumns({
        "order_date": F.col(start), "valid_to": F.coalesce("_next", open_end()), "is_current": F.col("_next").isNull(),
    })
    after = max_key(target, key_col) if highest is None else highest
    fresh = assign_surrogate_keys(fresh, [F.col(c).asc() for c in (load, *keys, start)], key_col, after)
    late = folded.where("_late").select(load, *keys, F.col(day).alias("first_late_day"), F.col("_next").alias("open_valid_from"))
    return union_all(kept, fresh.select(*target.columns)), late


def scd2_expire(
    target: DataFrame, source: DataFrame, keys: Sequence[str], tracked: Sequence[str] | None,
    close_at: Column, extra: Column | None = None, null_safe: bool = False,
    set_null: Sequence[str] = (), custom: dict[str, Column] | None = None,
) -> DataFrame:
    """Update-only merge that closes matched versions of any dimension.

    A target row matches when its keys equal a source row's, a tracked column differs, and
    ``extra`` holds (over aliases t and s; default: the target row is current). Matched rows get,
    in order, ``set_null`` columns set to NULL, valid_to = ``close_at`` and is_current = false,
    then ``custom`` assignments; later ones win.
    """
    cond = change_condition(list(keys), tracked, extra if extra is not None else F.col("t.is_current"), null_safe)
    t, s = target.alias("t"), source.alias("s")
    updates = {c: F.lit(None) for c in set_null} | {"valid_to": close_at, "is_current": F.lit(False)} | (custom or {})
    closed = t.join(s, cond, "left_semi").select(*[
        updates[f.name].cast(f.dataType).alias(f.name) if f.name in updates else F.col(f.name) for f in target.schema.fields
    ])
    return union_all(t.join(s, cond, "left_anti").select(*target.columns), closed)
