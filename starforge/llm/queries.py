"""Corpus-preparation queries: each applies one operator to whole tables of an input folder."""

from __future__ import annotations

import os
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import benchmark_overlap, grammar_tokens, hash_index, lexical_search, merge_counts, near_duplicates as duplicates, pairwise_quality, repeated_windows, restaurant_model, source_mix, url_verdicts as verdicts, vector_links
from starforge.operators.keys import exclusive_prefix_sum
from starforge.sources.tables import checkpoint_dir, read_source


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def grammar_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as grammar-compressed token blocks, read them back and digest each.

    One row per document: its first token's position in the whole corpus (in doc_id order), its
    number of tokens with the end id, and a checksum of the decoded ids.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/starforge-tokens/{uuid.uuid4().hex}"
    grammar_tokens.token_blocks(read_source(spark, source_dir, "documents"), tokenizer_file()).write.parquet(path)
    blocks = spark.read.parquet(path)

    def digest(number: int, block: grammar_tokens.Block) -> pa.RecordBatch:
        rows = [(number, doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for doc, start, ids in block.documents()]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["block", "doc_id", "at", "n_tokens", "ids_crc32"])

    digests = grammar_tokens.read_token_blocks(blocks, digest, "block bigint, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint")
    before = exclusive_prefix_sum(blocks.select("block", F.col("n_tokens").alias("_n")), ["block"], "_n", "_before").select("block", "_before")
    return digests.join(before, "block").select(
        F.when(F.col("doc_id") != grammar_tokens.NULL_ID, F.col("doc_id")).alias("doc_id"),
        (F.col("_before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32",
    )


def merge_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document by counting byte-pair merges, and whether it exceeds 2,048."""
    return merge_counts.count_tokens(read_source(spark, source_dir, "documents"), tokenizer_file())


def repeated_window_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document left after removing 13-word passages that an earlier one has."""
    kept = repeated_windows.remove_repeated_windows(read_source(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document consists of passages of the benchmark, and which items they are of."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap.benchmark_overlap(docs, read_source(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        benchmark_overlap.is_contaminated().alias("contaminated"),
    )


def source_mix_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often a mix of all sources in the proportions 5, 2, 1 takes each document."""
    mixed = source_mix.mix_sources(read_source(spark, source_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for each document, learned from pairs of labelled ones outside the held-out fold."""
    found, ranker = pairwise_quality.train_on(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels"))
    scored = found.select("doc_id", (~pairwise_quality.in_training()).alias("held_out"), ranker.column("features").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ranker.threshold).cast("int"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least four fifths the same."""
    return duplicates.duplicate_groups(read_source(spark, source_dir, "documents"), words=2)


def embedding_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings of equal label with a cosine of 0.93 or more, as link counts and components."""
    return vector_links.embedding_links(read_source(spark, source_dir, "embeddings"))


URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rule or else by trees that learned from the rules' URLs."""
    return verdicts.judge_urls(read_source(spark, source_dir, "pages"), URL_RULES)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of each document under a model that has not seen the held-out ones."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    scored = restaurant_model.score_texts(docs, ~restaurant_model.held_out())
    return scored.select("doc_id", restaurant_model.held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its terms."""
    return lexical_search.ranked_search(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with the same text but for the case of A to Z."""
    return hash_index.exact_copies(read_source(spark, source_dir, "documents"))
