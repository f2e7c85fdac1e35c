"""Mix sources to target shares with pivotal dependent rounding, in DataFrame operations only.

A source's target divided by its size gives every document the same expected number of copies, at
most ``limit``. Its whole part is certain; the fraction is rounded by the pivotal method: two
documents exchange mass (words times fraction) until one of them reaches 0 or 1, and the other
meets the next one. Which way the mass goes is drawn so that each document's expectation stays, and
a source's total never changes, and the last document left is rounded to the nearer side, so a source ends within half a document of
its target.

The documents of a source are rounded in chunks of about 128, each of which leaves one fractional
document; these residuals are rounded in chunks again, up to a single one: a reduction tree.
All draws are hashes of the documents' keys, so reruns agree. Null texts have no words. Rows equal
in doc_id, source and text are one unit: each of them gets the same number of copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import global_row_number
from starforge.operators.sets import union_all
from starforge.sources.tables import materialize

WORDS = r"[^\x20\x09-\x0D]+"
CHUNK = 128

#: One step of the pivotal method: ``a`` is the fractional document so far, ``b`` the next one. Either may have
#: reached 0 or 1 exactly, as documents of equal size do; it is then settled without an exchange.
_STEP = """
CASE WHEN a.unit IS NULL THEN named_struct('unit', b.unit, 'mass', b.mass, 'p', b.p, 'done', a.done)
     WHEN a.p <= 0 OR a.p >= 1
     THEN named_struct('unit', b.unit, 'mass', b.mass, 'p', b.p,
                       'done', array_append(a.done, named_struct('unit', a.unit, 'extra', CAST(a.p >= 1 AS INT))))
     WHEN b.p <= 0 OR b.p >= 1
     THEN named_struct('unit', a.unit, 'mass', a.mass, 'p', a.p,
                       'done', array_append(a.done, named_struct('unit', b.unit, 'extra', CAST(b.p >= 1 AS INT))))
     WHEN pmod(xxhash64(a.unit, b.unit, {seed}), 1000003) / 1000003D
          < least(a.mass * a.p, b.mass * (1 - b.p))
            / (least(a.mass * a.p, b.mass * (1 - b.p)) + least(a.mass * (1 - a.p), b.mass * b.p))
     THEN CASE WHEN a.mass * (1 - a.p) <= b.mass * b.p
               THEN named_struct('unit', b.unit, 'mass', b.mass, 'p', b.p - a.mass * (1 - a.p) / b.mass,
                                 'done', array_append(a.done, named_struct('unit', a.unit, 'extra', 1)))
               ELSE named_struct('unit', a.unit, 'mass', a.mass, 'p', a.p + b.mass * b.p / a.mass,
                                 'done', array_append(a.done, named_struct('unit', b.unit, 'extra', 0))) END
     ELSE CASE WHEN a.mass * a.p <= b.mass * (1 - b.p)
               THEN named_struct('unit', b.unit, 'mass', b.mass, 'p', b.p + a.mass * a.p / b.mass,
                                 'done', array_append(a.done, named_struct('unit', a.unit, 'extra', 0)))
               ELSE named_struct('unit', a.unit, 'mass', a.mass, 'p', a.p - b.mass * (1 - b.p) / a.mass,
                                 'done', array_append(a.done, named_struct('unit', b.unit, 'extra', 1))) END
END"""
_START = """named_struct('unit', CAST(NULL AS BIGINT), 'mass', 0D, 'p', 0D,
                        'done', CAST(array() AS ARRAY<STRUCT<unit: BIGINT, extra: INT>>))"""


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: float = 2.0) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code-point order, null last, take the weights in turn and split ``share`` times all
    sizes by them. A target stops at ``limit`` times its source's size; the excess goes to the
    others by weight until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        global_row_number(totals, [F.col("source").asc_nulls_last()], "_at")
        .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("_at") - 1) % len(weights) + 1).cast("int")))
        .withColumn("_most", F.col("source_size") * limit)
    )
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    rate = capped = 0.0
    while True:  # each turn caps at least one more source, or is the last
        full = F.col("_most") <= F.col("_weight") * rate
        row = sources.agg(F.sum(F.when(full, F.col("_most"))).alias("taken"), F.sum(F.when(~full, F.col("_weight"))).alias("weight"), F.count_if(full).alias("n")).first()
        if rate and row["n"] == capped or not row["weight"]:
            break
        rate, capped = (total - (row["taken"] or 0.0)) / row["weight"], row["n"]
    return sources.select("source", "source_size", F.least("_most", F.col("_weight") * rate).alias("target"))


def _round(units: DataFrame, seed: int) -> DataFrame:
    """(unit, extra 0 or 1) from (source, unit, mass, p) with 0 < p < 1 and unique units."""
    counts = units.groupBy("source").agg(F.count(F.lit(1)).alias("_n"))
    left = units.alias("u").join(counts.alias("c"), F.col("u.source").eqNullSafe(F.col("c.source"))).select(
        "u.source", "unit", "mass", "p", F.ceil(F.col("_n") / CHUNK).alias("chunks")
    )
    decided = []
    while True:
        chunks = left.groupBy("source", "chunks", F.pmod(F.xxhash64("unit", F.lit(seed)), "chunks").alias("_chunk")).agg(
            F.array_sort(F.collect_list(F.struct((-F.col("mass")).alias("order"), "unit", "mass", "p"))).alias("docs")  # large ones first: small ones even out the rest
        )
        folded = materialize(chunks.select("source", "chunks", F.expr(f"aggregate(docs, {_START}, (a, b) -> {_STEP.format(seed=seed)})").alias("state")))
        decided.append(folded.select(F.explode("state.done").alias("d")).select("d.unit", "d.extra"))
        left = folded.select("source", "state.unit", "state.mass", "state.p", F.ceil(F.col("chunks") / CHUNK).alias("chunks"), (F.col("chunks") > 1).alias("more"))
        last = left.where(~F.col("more"))
        decided.append(last.select("unit", (F.col("p") >= 0.5).cast("int").alias("extra")))
        left = left.where("more").drop("more")
        if left.isEmpty():
            return reduce(union_all, decided)
        seed += 1


def mix_sources(docs: DataFrame, seed: int = 17, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: float = 2.0) -> DataFrame:
    """(unit, doc_id, size, source_size, target, copies) for every row of (doc_id, source, text).

    ``unit`` is ``mix_unit()`` of the row; ``copies`` says how often the mix takes it.
    """
    sized = materialize(docs.select(mix_unit().alias("unit"), "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("bigint").alias("size")))
    targets = source_targets(sized, weights, share, limit)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "unit", "doc_id", "d.source", "size", "source_size", "target", F.floor(expected).alias("_sure"), (expected - F.floor(expected)).alias("p")
    )
    units = rows.where("size > 0 AND p > 0").groupBy("source", "unit").agg(F.sum("size").cast("double").alias("mass"), F.first("p").alias("p"))
    extra = _round(materialize(units), seed)
    copies = F.when(F.col("size") > 0, F.col("_sure") + F.coalesce("extra", F.lit(0))).otherwise(0).cast("bigint")
    return rows.join(extra, "unit", "left").select("unit", "doc_id", "size", "source_size", "target", copies.alias("copies"))


def mix_unit() -> F.Column:
    return F.xxhash64("doc_id", "source", "text")
