"""A hierarchical Pitman-Yor language model, counted, sampled and applied by Spark.

Text is lower-cased (A to Z) words and an end mark. Every token is a customer who orders its word in
the restaurant of the word before it (or of the text's start). There are 65,536 restaurants, dealt by
the hash of that word, so rare words share one and what all tasks must know of them stays small. All
restaurants share a parent, whose customers are their tables and whose base is uniform over the
training words and one more, "a word never seen".

1. Word pairs and words that make up at least 1/65,536 of all tokens are found; by that definition
   there are few of them, however large the corpus.
2. All tokens are dealt to shards by their word, those of common words by word and context. A shard
   so holds every customer of its pairs, and the places in documents where they occur. A common pair
   travels as one number from each slice of text instead, so no pair floods a shard.
3. Gibbs sampling: in every sweep the customers of each dish leave and are seated again, given all
   other tables. Shards work in parallel and exchange the tables of each restaurant and of common
   words between rounds. Predictions are averaged over the last round's later sweeps.
4. Each shard adds up its tokens' log probabilities by document; those of common pairs are looked up.

Between two exchanges the totals are slightly stale, so a context's probabilities add up to one only
nearly. Null texts count as empty: just an end mark. Rows are scored one by one, equal ones too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.texts import MIX, find_words, ints, join_texts, run_starts, slices
from starforge.operators.sets import union_all
from starforge.sources.tables import materialize

RESTAURANTS = 1 << 16
COMMON = 1 << 16
SHARD_TOKENS = 2_000_000
DEAL_BYTES = 3 << 20  # of text dealt at a time; a worker takes about 60 times as much meanwhile
STRENGTH = 1.0
_END = 0  # stands for the end mark among word hashes


def held_out(folds: int = 7, fold: int = 2, doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training, by crc32 of its id as text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == fold


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hash and context of every token (words and end marks), and the position after each text."""
    joined, ends = join_texts(texts)
    words, _, _, ends = find_words(joined.lower(), ends)
    words = np.insert(words.view(np.int64), ends, _END)
    before = np.concatenate([[_END], words[:-1]])
    return words, (before.view(np.uint64) >> np.uint64(48)).astype(np.uint16), ends + np.arange(1, len(ends) + 1)


def _pair(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """One key for each (word, context)."""
    return words ^ ((contexts.astype(np.uint64) + np.uint64(1)) * MIX).view(np.int64)


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is listed, and where."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return sorted_keys[at] == keys, at


def _pack(values: np.ndarray, kind: type) -> bytes:
    """Numbers as bytes, all first bytes before all second ones, which compresses well."""
    return values.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _count_common(common: int):
    """Words (kind 0) and pairs (kind 1) that may be common, and the number of tokens (kind 2).

    What is below half the share in a slice is left out there, so a common key keeps half its count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches):
            words, contexts, _ = _tokens(texts)
            for kind, keys in enumerate((words, _pair(words, contexts))):
                found, n = np.unique(keys, return_counts=True)
                often = n * 2 * common >= len(words)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(often.sum(), kind)), pa.array(found[often]), pa.array(n[often])], names=["kind", "key", "n"])
            yield pa.RecordBatch.from_arrays([pa.array([2]), pa.array([0]), pa.array([len(words)])], names=["kind", "key", "n"])

    return run


_DEALT = {"words": np.int64, "runs": np.uint32, "contexts": np.uint16, "docs": np.uint32, "keys": np.int64, "train": np.uint8,
          "often": np.int64, "often_contexts": np.uint16, "often_n": np.int64}
_SHARD = {"words": np.int64, "runs": np.uint32, "contexts": np.uint16, "n": np.int64, "places": np.uint32, "often": np.uint8,
          "docs": np.uint32, "keys": np.int64}


def _row(shard: int, kinds: dict[str, type], arrays: dict[str, np.ndarray]) -> dict:
    return {"shard": shard} | {name: _pack(arrays[name], kind) for name, kind in kinds.items()}


def _schema(kinds: dict[str, type]) -> str:
    return "shard bigint, " + ", ".join(f"{name} binary" for name in kinds)


def _arrow_schema(kinds: dict[str, type]) -> pa.Schema:
    return pa.schema([("shard", pa.int64()), *((name, pa.binary()) for name in kinds)])


def _deal(shards: int, shared):
    """Each slice's tokens, one row for each shard that gets any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_words, common_pairs = shared.value
        for batch, texts in slices(batches, size=DEAL_BYTES):
            keys, train = ints(batch, "key"), ints(batch, "train").astype(np.int64)
            words, contexts, ends = _tokens(texts)
            doc = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
            pairs = _pair(words, contexts)
            spread = np.where(_find(split_words, words)[0], pairs, words).view(np.uint64) * MIX
            shard = ((spread >> np.uint64(33)) % np.uint64(shards)).astype(np.int64)
            often, at = _find(common_pairs, pairs)
            _, first, same = np.unique(at[often], return_index=True, return_inverse=True)
            counted = np.flatnonzero(often)[first]
            counts = np.bincount(same, weights=train[doc[often]], minlength=len(first)).astype(np.int64)
            rest = np.flatnonzero(~often)
            rest = rest[np.lexsort((words[rest], shard[rest]))]
            bounds = np.searchsorted(shard[rest], np.arange(shards + 1))
            rows = []
            for s in np.unique(np.concatenate([shard[rest][run_starts(shard[rest])], shard[counted]])).tolist():
                own, here = rest[bounds[s] : bounds[s + 1]], shard[counted] == s
                starts = run_starts(words[own])
                present = np.zeros(len(texts), bool)
                present[doc[own]] = True
                rows.append(_row(s, _DEALT, {
                    "words": words[own][starts], "runs": np.diff(starts, append=len(own)), "contexts": contexts[own],
                    "docs": (np.cumsum(present) - 1)[doc[own]], "keys": keys[present], "train": train[present],
                    "often": words[counted][here], "often_contexts": contexts[counted][here], "often_n": counts[here],
                }))
            yield pa.RecordBatch.from_pylist(rows, schema=_arrow_schema(_DEALT))

    return run


def _stored(rows: pa.RecordBatch | pa.Table) -> Iterator[dict]:
    """Each row with its packed arrays where Arrow holds them, not copied."""
    for at in range(len(rows)):
        yield {name: value.as_buffer() if isinstance(value := rows[name][at], pa.BinaryScalar) else value.as_py() for name in rows.schema.names}


def _gather(table: pa.Table) -> pa.Table:
    """All that slices dealt to one shard, as its pairs with their counts and places."""
    words, contexts, n, docs, keys, seen = [], [], [], [], [], 0
    for row in _stored(table):
        r = {name: _unpack(row[name], kind) for name, kind in _DEALT.items()}
        words += [np.repeat(r["words"], r["runs"]), r["often"]]
        contexts += [r["contexts"], r["often_contexts"]]
        n += [r["train"][r["docs"]].astype(np.int32), r["often_n"]]
        docs += [r["docs"].astype(np.int32) + np.int32(seen), np.full(len(r["often"]), -1, np.int32)]
        keys.append(r["keys"])
        seen += len(r["keys"])
    words, contexts = np.concatenate(words), np.concatenate(contexts)
    order = np.lexsort((contexts, words))
    words, contexts, n, docs = words[order], contexts[order], np.concatenate(n)[order], np.concatenate(docs)[order]
    pairs = run_starts(words, contexts)
    starts = run_starts(words[pairs])
    places = np.add.reduceat((docs >= 0).astype(np.int64), pairs)
    return pa.Table.from_pylist([_row(table["shard"][0].as_py(), _SHARD, {
        "words": words[pairs][starts], "runs": np.diff(starts, append=len(pairs)), "contexts": contexts[pairs], "n": np.add.reduceat(n, pairs),
        "places": places, "often": places < np.diff(pairs, append=len(words)), "docs": docs[docs >= 0], "keys": np.concatenate(keys),
    })], schema=_arrow_schema(_SHARD))


@dataclass
class Totals:
    """What shards know of each other: sums over all of them."""

    customers: np.ndarray  # by restaurant
    tables: np.ndarray
    words: np.ndarray  # common words, sorted, with their tokens and tables
    word_tokens: np.ndarray
    word_tables: np.ndarray
    guests: int = 0  # tables of all restaurants, the parent's customers
    upper: int = 0  # the parent's tables
    tokens: int = 0
    distinct: int = 0
    discount: float = 0.5
    upper_discount: float = 0.5


def seat(draw: np.random.Generator, customers: np.ndarray, discount: float, others: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Seat each dish's customers anew and count its tables.

    ``others`` is strength + discount * the restaurant's tables of other dishes, ``chance`` the
    parent's probability of the dish. The first 32 customers come one by one, later ones in groups of
    up to an eighth of those already seated.
    """
    tables = np.minimum(customers, 1)
    seated, waiting = 1, np.flatnonzero(customers > 1)
    while len(waiting):
        now = tables[waiting]
        opens = (others[waiting] + discount * now) * chance[waiting]
        group = np.minimum(customers[waiting] - seated, 1 if seated < 32 else seated // 8)
        tables[waiting] = now + draw.binomial(group, opens / (seated - discount * now + opens))
        seated += 1 if seated < 32 else seated // 8
        waiting = waiting[customers[waiting] > seated]
    return tables


class Shard:
    """One shard's pairs (restaurant and dish), sampled given the totals of all shards."""

    def __init__(self, row: dict, totals: Totals):
        self.data = {name: _unpack(row[name], kind) for name, kind in _SHARD.items() if name in row}
        self.totals, self.draw = totals, np.random.default_rng([5, row["shard"]])
        self.n, self.contexts = self.data["n"], self.data["contexts"]
        self.dish = np.repeat(np.arange(len(self.data["words"])), self.data["runs"])
        self.split, self.at = _find(totals.words, self.data["words"])
        self.tables = np.minimum(self.n, 1)
        self.upper = np.minimum(self.guests(), 1)

    def _by_dish(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.dish, weights=values, minlength=len(self.split)).astype(np.int64)

    def _everywhere(self, own: np.ndarray, common: np.ndarray) -> np.ndarray:
        """A sum by dish, taken from the totals where the dish is spread over shards."""
        return np.where(self.split, common[self.at], own) if len(common) else own

    def tokens(self) -> np.ndarray:
        return self._everywhere(self._by_dish(self.n), self.totals.word_tokens)

    def guests(self) -> np.ndarray:
        return self._everywhere(self._by_dish(self.tables), self.totals.word_tables)

    def parent(self) -> np.ndarray:
        """The parent's probability of each dish."""
        t = self.totals
        new = (STRENGTH + t.upper_discount * t.upper) / (t.distinct + 1)
        return (np.maximum(self.guests() - t.upper_discount * self.upper, 0) + new) / (STRENGTH + t.guests)

    def sweep(self) -> None:
        t = self.totals
        others = STRENGTH + t.discount * np.maximum(t.tables[self.contexts] - self.tables, 0)
        self.tables = seat(self.draw, self.n, t.discount, others, self.parent()[self.dish])
        rest = STRENGTH + t.upper_discount * np.maximum(t.upper - self.upper, 0)
        self.upper = seat(self.draw, self.guests(), t.upper_discount, rest, np.full(len(self.upper), 1 / (t.distinct + 1)))

    def chance(self) -> np.ndarray:
        """Probability of each pair's dish in its restaurant, as seated now."""
        t = self.totals
        more = STRENGTH + t.discount * t.tables[self.contexts]
        return (np.maximum(self.n - t.discount * self.tables, 0) + more * self.parent()[self.dish]) / (STRENGTH + t.customers[self.contexts])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from _stored(batch)


def _sums(shared, sweeps: int):
    """Sums by restaurant (kind 0) and common word (1), and of all else (2), after some sweeps."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            shard = Shard(row, shared.value)
            for _ in range(sweeps):
                shard.sweep()
            own = ~shard.split
            tokens, guests = shard._by_dish(shard.n), shard._by_dish(shard.tables)
            customers, tables = (np.bincount(shard.contexts, weights=v, minlength=RESTAURANTS).astype(np.int64) for v in (shard.n, shard.tables))
            used = np.flatnonzero(customers)
            other = [(guests[own].sum(), shard.upper[own].sum()), (tokens.sum(), (tokens[own] > 0).sum()),
                     ((shard.n == 1).sum(), (shard.n == 2).sum()), ((guests[own] == 1).sum(), (guests[own] == 2).sum())]
            for kind, key, a, b in ((0, used, customers[used], tables[used]), (1, shard.data["words"][~own], tokens[~own], guests[~own]),
                                    (2, np.arange(len(other)), *np.array(other, np.int64).T)):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), kind)), pa.array(key), pa.array(a), pa.array(b)], names=["kind", "key", "a", "b"])

    return run


def _exchange(shards: DataFrame, totals: Totals, sweeps: int) -> Totals:
    """Sample all shards and add up what they must know of each other."""
    shared = shards.sparkSession.sparkContext.broadcast(totals)
    found = shards.select("shard", "words", "runs", "contexts", "n").mapInArrow(_sums(shared, sweeps), "kind bigint, key bigint, a bigint, b bigint")
    found = found.groupBy("kind", "key").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).toArrow()
    kind, key, a, b = (found[c].to_numpy() for c in ("kind", "key", "a", "b"))
    new = Totals(np.zeros(RESTAURANTS, np.int64), np.zeros(RESTAURANTS, np.int64), totals.words, np.zeros_like(totals.words), np.zeros_like(totals.words))
    new.customers[key[kind == 0]], new.tables[key[kind == 0]] = a[kind == 0], b[kind == 0]
    at = np.searchsorted(totals.words, key[kind == 1])
    new.word_tokens[at], new.word_tables[at] = a[kind == 1], b[kind == 1]
    other = {int(k): (int(x), int(y)) for k, x, y in zip(key[kind == 2], a[kind == 2], b[kind == 2])}
    (guests, upper), (new.tokens, own_words), once, upper_once = (other.get(k, (0, 0)) for k in range(4))
    new.distinct = own_words + int((new.word_tokens > 0).sum())
    new.guests = guests + int(new.word_tables.sum())
    new.discount, new.upper_discount = (min(0.95, max(0.05, x / max(1, x + 2 * y))) for x, y in (once, upper_once))
    more = np.full(len(new.words), STRENGTH + new.upper_discount * upper)
    new.upper = upper + int(seat(np.random.default_rng(7), new.word_tables, new.upper_discount, more, np.full(len(more), 1 / (new.distinct + 1))).sum())
    return new


def _score(shared, sweeps: int, burn_in: int, pairs: bool):
    """Sums over a shard's tokens for each document; or the values of its common ``pairs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            shard, mean = Shard(row, shared.value), 0.0
            for turn in range(sweeps):
                shard.sweep()
                if turn >= burn_in:
                    mean = mean + shard.chance() / (sweeps - burn_in)
            tokens, d = shard.tokens()[shard.dish], shard.data
            values = (tokens > 0).astype(np.float64), np.log10((tokens + 1) / (shared.value.tokens + shared.value.distinct + 1)), np.log10(mean)
            if pairs:
                often = d["often"] > 0
                keys, found = _pair(d["words"][shard.dish[often]], shard.contexts[often]), [v[often] for v in values]
            else:
                keys, found = d["keys"], [np.bincount(d["docs"], weights=np.repeat(v, d["places"]), minlength=len(d["keys"])) for v in values]
            known, base, score = found
            # Single precision halves what is shuffled; the sums over shards are doubles again.
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(known.astype(np.int64)), pa.array(base.astype(np.float32)), pa.array(score.astype(np.float32))],
                                             names=["key", "known", "base", "score"])

    return run


def _finish(shared):
    """One row for each document, with its length and the sums over its common pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, *values = shared.value
        for batch, texts in slices(batches, size=1 << 21):
            words, contexts, ends = _tokens(texts)
            often, at = _find(pairs, _pair(words, contexts))
            doc = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[often]
            known, base, score = (np.bincount(doc, weights=v[at[often]], minlength=len(texts)) for v in values)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends, prepend=0)), pa.array(known.astype(np.int64)), pa.array(base, pa.float64()), pa.array(score, pa.float64())],
                names=["key", "doc_id", "n_tokens", "known", "base", "score"],
            )

    return run


def score_texts(docs: DataFrame, train: Column, common: int = COMMON, shard_tokens: int = SHARD_TOKENS, rounds: int = 2, sweeps: int = 8, burn_in: int = 3) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of (doc_id, text).

    The model learns from the rows where ``train`` holds. Both scores are log10 probabilities of the
    whole text; the base is the add-one model of single words.
    """
    context = docs.sparkSession.sparkContext
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", F.coalesce(train, F.lit(False)).cast("int").alias("train"), "text")
    counts = keyed.select("text").mapInArrow(_count_common(common), "kind bigint, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n"))
    counts = materialize(counts)
    total = counts.where("kind = 2").agg(F.sum("n")).first()[0] or 0
    listed = counts.where((F.col("kind") < 2) & (F.col("n") * (2 * common) >= total)).toArrow()
    words, pairs = (np.sort(listed["key"].to_numpy()[listed["kind"].to_numpy() == kind]) for kind in (0, 1))

    dealt = keyed.select("key", "train", "text").mapInArrow(_deal(total // shard_tokens + 1, context.broadcast((words, pairs))), _schema(_DEALT))
    shards = materialize(dealt.groupBy("shard").applyInArrow(_gather, _schema(_SHARD)))
    totals = Totals(np.zeros(RESTAURANTS, np.int64), np.zeros(RESTAURANTS, np.int64), words, np.zeros_like(words), np.zeros_like(words))
    for turn in range(rounds):
        totals = _exchange(shards, totals, sweeps if turn else 0)
    shared, values = context.broadcast(totals), "key bigint, known bigint, base float, score float"
    table = shards.drop("docs", "keys", "places").mapInArrow(_score(shared, sweeps, burn_in, pairs=True), values).toArrow().sort_by("key")
    lookup = [table[c].to_numpy() for c in ("key", "known", "base", "score")]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    whole = keyed.select("key", "doc_id", "text").mapInArrow(
        _finish(context.broadcast(lookup)), f"key bigint, doc_id {id_type}, n_tokens bigint, known bigint, base double, score double"
    )
    parts = shards.drop("often").mapInArrow(_score(shared, sweeps, burn_in, pairs=False), values).select("key", F.lit(None).cast(id_type).alias("doc_id"), F.lit(None).cast("bigint").alias("n_tokens"), "known", "base", "score")
    # Equal rows share a key: their sums are divided among them.
    copies = F.count("n_tokens")
    summed = union_all(whole, parts).groupBy("key").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), (F.sum("known") / copies).cast("bigint").alias("n_known"),
        F.lit(totals.tokens).cast("bigint").alias("train_tokens"), (F.sum("base") / copies).alias("base_score"), (F.sum("score") / copies).alias("score"),
        copies.cast("int").alias("copies"),
    )
    return summed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("key", "copies", "copy")
