"""Ranked search for many queries at once, pruned with hashed max-sketches.

A document's sketch has ``WIDTH`` places. Each of its terms hashes to one, where the largest impact
stays. Looking up a query's terms in the sketch and adding the weighted impacts can only overrate the
document, never underrate it. A task looks up all queries in a batch of sketches with one matrix product,
scores the documents of each query exactly in descending order of these bounds, and stops where the
bound falls below the query's worst hit so far.

Queries are handled in blocks of at most ``BLOCK_TERMS`` terms, so what tasks are sent is bounded. Each
block reads the documents twice: once for the statistics of its terms, once to search.
Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.benchmark_overlap import words_only
from starforge.llm.texts import find_words, join_texts, run_starts, slices
from starforge.operators.sets import union_all
from starforge.sources.tables import materialize

WIDTH = 1024
BLOCK_TERMS = 200_000
_DOCS = 1024  # documents whose sketches are in memory together
_STEP = 32  # documents scored between two looks at the worst hit
_NO_ID = np.iinfo(np.int64).max  # stands for a null doc_id, which ranks last


@dataclass
class Queries:
    """A block of queries: the sorted hashes of all their terms, and each one's terms with their counts."""

    terms: np.ndarray
    places: list[np.ndarray]
    counts: list[np.ndarray]
    weights: np.ndarray | None = None
    documents: int = 0
    words: int = 0

    @classmethod
    def of(cls, texts: list[bytes]) -> "Queries":
        hashes, counts = zip(*[np.unique(_terms([t])[0], return_counts=True) for t in texts])
        terms = np.unique(np.concatenate(hashes))
        return cls(terms, [np.searchsorted(terms, h) for h in hashes], list(counts))


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of the texts, and each text's number of terms."""
    joined, ends = join_texts([words_only(t) for t in texts])
    found, _, _, ends = find_words(joined, ends)
    return found, np.diff(ends, prepend=0)


def _known(terms: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the hashes are among the terms, and where."""
    place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
    hit = np.flatnonzero(terms[place] == found)
    return hit, place[hit]


def add_statistics(docs: DataFrame, queries: Queries) -> None:
    """Count documents and words, and from how many documents have a term weigh it."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        seen = np.zeros(len(terms) + 2, np.int64)
        for _, texts in slices(batches):
            found, sizes = _terms(texts)
            seen[-2:] += np.count_nonzero(sizes), len(found)
            hit, place = _known(terms, found)
            doc = np.repeat(np.arange(len(sizes)), sizes)[hit]
            seen[:-2] += np.bincount(np.unique(doc * len(terms) + place) % len(terms), minlength=len(terms))
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], names=["place", "n"])

    rows = docs.select("text").mapInArrow(run, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(queries.terms) + 2, np.int64)
    counts[rows["place"].to_numpy()] = rows["n"].to_numpy()
    queries.documents, queries.words = (int(n) for n in counts[-2:])
    most = 2 * queries.documents + 2
    queries.weights = np.array([math.floor(1000 * math.log(most / (2 * int(n) + 1))) for n in counts[:-2]], np.int64)


class _Hits:
    """The best documents of one query so far."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids, self.worst = top, np.zeros(0, np.int64), np.zeros(0, np.int64), 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.worst
        if not good.any():
            return
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        best = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[best], ids[best]
        if len(best) == self.top:
            self.worst = int(self.scores[-1])


def _search(queries: Queries, texts: list[bytes], ids: np.ndarray, hits: list[_Hits], lookup: np.ndarray) -> None:
    """Add the documents' best scores to the queries' hits."""
    found, sizes = _terms(texts)
    doc = np.repeat(np.arange(len(texts)), sizes)
    order = np.lexsort((found, doc))
    found, doc = found[order], doc[order]
    first = run_starts(doc, found)
    if not len(first):
        return
    count = np.diff(first, append=len(found))
    found, doc = found[first], doc[first]
    length = 75 + 25 * sizes * queries.documents // queries.words
    impact = 1_000_000_000 * count // (1000 * count + 12 * length[doc])

    place = (found >> np.uint64(54)).astype(np.int64)  # WIDTH places; sorted within a document, as the hashes are
    fold = run_starts(doc, place)
    sketch = np.zeros((len(texts), WIDTH))
    sketch[doc[fold], place[fold]] = np.maximum.reduceat(impact, fold)
    bounds = sketch @ lookup

    hit, term = _known(queries.terms, found)
    n = len(queries.terms)
    keys, impact = np.append(doc[hit] * n + term, -1), np.append(impact[hit], 0)  # sorted, then a place for misses
    for q, best in enumerate(hits):
        bound = bounds[:, q]
        left = np.flatnonzero(bound >= best.worst)
        left = left[np.argsort(-bound[left], kind="stable")]
        value = queries.counts[q] * queries.weights[queries.places[q]]
        for at in range(0, len(left), _STEP):
            some = left[at : at + _STEP]
            if bound[some[0]] < best.worst:
                break
            wanted = some[:, None] * n + queries.places[q]
            where = np.searchsorted(keys[:-1], wanted)
            best.add((np.where(keys[where] == wanted, impact[where], 0) * value).sum(axis=1), ids[some])


def _lookup(queries: Queries) -> np.ndarray:
    """For each sketch place and query, the summed weights of the query's terms that hash there."""
    table = np.zeros((WIDTH, len(queries.places)))
    for q, (places, counts) in enumerate(zip(queries.places, queries.counts)):
        np.add.at(table[:, q], (queries.terms[places] >> np.uint64(54)).astype(np.int64), counts * queries.weights[places])
    return table


def search_block(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """(query, doc_id, score): each task's best documents for every query of a block."""
    add_statistics(docs, queries)
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        hits, lookup = [_Hits(top) for _ in queries.places], _lookup(queries)
        for batch, texts in slices(batches):
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            for at in range(0, len(texts), _DOCS):
                _search(queries, texts[at : at + _DOCS], ids[at : at + _DOCS], hits, lookup)
        for q, best in enumerate(hits):
            yield pa.RecordBatch.from_arrays([pa.array([q] * len(best.ids), pa.int64()), pa.array(best.ids), pa.array(best.scores)], names=["query", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "query bigint, doc_id bigint, score bigint")


def _blocks(items: DataFrame) -> Iterator[tuple[list, list[bytes]]]:
    """The items that have terms, in blocks: their ids and texts."""
    ids, texts, size = [], [], 0
    for row in items.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        text = row["text"].encode()
        n = len(Counter(words_only(text).split()))
        if n:
            if ids and size + n > BLOCK_TERMS:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(row["item_id"])
            texts.append(text)
            size += n
    if ids:
        yield ids, texts


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents (doc_id, text) for each item (item_id, text).

    A term is a run of letters and digits, A to Z in lower case. It adds its weight, which falls with the
    number of documents that have it, times its impact, which grows with its count in the document and falls
    with the document's length. Only scores above 0 count; equal ones rank by ascending doc_id, null last.
    Items that share an id are ranked each for itself, and so are rows that repeat a document. Items and
    documents without terms have no hits.
    """
    spark, found = docs.sparkSession, []
    id_type = items.schema["item_id"].dataType.simpleString()
    for ids, texts in _blocks(items):
        names = spark.createDataFrame(list(enumerate(ids)), f"query bigint, item_id {id_type}")
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
        best = search_block(docs, Queries.of(texts), top).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        found.append(materialize(best.join(names, "query").select(
            "item_id", "rank", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "score"
        )))
    return union_all(*found) if found else spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id bigint, score bigint")
