"""From raw documents to training tokens: quality, near-duplicates, benchmark passages, mix, tokens.

Each stage is a function of (spark, docs, folder of input tables). All but the last return rows with
the columns of ``docs``. Columns that the stages don't need pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.benchmark_overlap import benchmark_overlap, is_contaminated
from starforge.llm.grammar_tokens import token_blocks
from starforge.llm.near_duplicates import duplicate_groups
from starforge.llm.pairwise_quality import features, train_on
from starforge.llm.queries import tokenizer_file
from starforge.llm.source_mix import mix_sources, mix_unit
from starforge.sources.tables import materialize, read_source


def drop_poor_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the ranking learned from labelled ones scores below its threshold."""
    _, ranker = train_on(docs, read_source(spark, source_dir, "labels"))
    return docs.where(ranker.column(features("text")) >= ranker.threshold)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one of equal rows."""
    key = F.xxhash64("doc_id", "text")
    groups = duplicate_groups(docs.select(F.struct("doc_id", key.alias("key")).alias("doc_id"), "text"))
    kept = groups.where("kept").select("doc_id.key").distinct()
    return docs.select(F.struct("*").alias("row"), key.alias("key")).join(kept, "key").dropDuplicates(["key"]).select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    others = [c for c in docs.columns if c != "text"]
    found = benchmark_overlap(docs.select("text", F.struct(*others).alias("rest")), read_source(spark, source_dir, "benchmark"))
    return found.where(~is_contaminated()).select("text", "rest.*").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each source near its target: a document appears 0, 1 or 2 times."""
    copies = mix_sources(docs).select("unit", "copies").where("copies > 0").distinct()
    taken = docs.select(F.struct("*").alias("row"), mix_unit().alias("unit")).join(copies, "unit")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Grammar-compressed blocks of token ids, the file format of the training corpus."""
    return token_blocks(docs, tokenizer_file())


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix),
    ("token blocks", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result is stored before the next."""
    docs = read_source(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir))
    return docs
