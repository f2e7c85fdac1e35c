"""Corpus operators against brute force on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm import (
    benchmark_overlap, grammar_tokens, merge_counts, near_duplicates, pairwise_quality, repeated_windows, restaurant_model, source_mix, texts, url_verdicts, vector_links,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_rows() -> list[tuple]:
    """Random word salad with copies, shared passages, white space of all kinds, nulls and repeated ids."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeéñ", k=draw.randint(1, 7))) for _ in range(150)] + ["The", "THE", "don't", "x1,2", "<|endoftext|>"]
    passage = " ".join(draw.choices(words, k=20))
    rows = []
    for i in range(60):
        text = " ".join(draw.choices(words, k=draw.randint(0, 60)))
        if i % 4 == 0:
            text += "\n" + passage + "\t " + text[:30]
        rows.append([i, text, "en", draw.choice(["a", "b", "c", None]), "x"])
    for i in range(60, 80):  # near copies of one document
        copy = rows[4][1].split()
        copy[draw.randrange(len(copy))] = "changed"
        rows.append([i, " ".join(copy), "en", "a", "x"])
    rows += [[80, None, None, None, None], [81, "", "en", "a", "x"], [82, " \n\t", "en", "a", "x"], [83, "one", "en", "b", "x"], [84, "one", "en", "b", "x"]]
    rows += [[85, "ab " * 30_000, "en", "b", "x"], [None, rows[0][1], "en", "b", "x"], [5, "same id other text", "en", "b", "x"], rows[7], rows[7]]
    draw.shuffle(rows)
    return [tuple(r) for r in rows]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ordered(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=str)


def data(text: str | None) -> bytes:
    return (text or "").encode()


def test_merge_counts_equal_the_library(docs, rows):
    library = Tokenizer.from_file(TOKENIZER)
    want = []
    for doc, text, *_ in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want.append((doc, len(data(text)), n, n > 2048))
    assert ordered(merge_counts.count_tokens(docs, TOKENIZER).collect()) == ordered(want)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_blocks_round_trip(docs, rows, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    blocks = grammar_tokens.token_blocks(docs, path, end_id=1, block_tokens=500).orderBy("block").collect()
    found = []
    for row in blocks:
        block = grammar_tokens.Block(row.asDict())
        for doc, start, ids in block.documents():
            found.append((doc, tuple(ids.tolist())))
            middle = start + len(ids) // 2
            assert block.tokens(middle, start + len(ids)).tolist() == ids[len(ids) // 2 :].tolist()
    want = [(grammar_tokens.NULL_ID if d is None else d, (*library.encode(t or "", add_special_tokens=False).ids, 1)) for d, t, *_ in rows]
    assert [d for d, _ in found] == sorted(d for d, _ in want)
    assert sorted(found) == sorted(want)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_library(name):
    """Made-up strings of letters, marks, combining signs and parts of special tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, draw = Tokenizer.from_file(path), random.Random(3)
    alphabet = [chr(c) for c in range(33, 0x300)] + list("'.,;!stdrevlmAB $%<|>\n") * 20 + ["\u0301", "\u03a3", "<|endoftext|>", "\u00a0", "\ufb01", "\u4e2d"]
    for _ in range(20_000):
        text = "".join(draw.choices(alphabet, k=draw.randrange(9)))
        found = np.frombuffer(grammar_tokens.encode([text.encode()], path, 1)[0], "<u4").tolist()
        assert found == [*library.encode(text, add_special_tokens=False).ids, 1], text


def test_grammar_replaces_repeated_pairs():
    ids = np.array([7] * 1000 + [1, 2, 3] * 500, np.uint32)
    base, rules, symbols = grammar_tokens.compress(ids)
    assert len(symbols) + len(rules) < 100
    assert base == 8


def test_repeated_windows(docs, rows):
    width, last = 13, 1 << 63
    first: dict[tuple, int] = {}
    for doc, text, *_ in rows:
        words = data(text).split()
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            first[window] = min(first.get(window, last), last if doc is None else doc)
    want = []
    for doc, text, *_ in rows:
        words = data(text).split()
        stay = [True] * len(words)
        for i in range(len(words) - width + 1):
            if first[tuple(words[i : i + width])] < (last if doc is None else doc):
                stay[i : i + width] = [False] * width
        kept = [w for w, s in zip(words, stay) if s]
        want.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode()))
    assert ordered(repeated_windows.remove_repeated_windows(docs, width).collect()) == ordered(want)


def test_repeated_windows_with_other_white_space(spark):
    """Made-up passages of just one window, each repeated with wider gaps."""
    draw = random.Random(4)
    passages = [["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(13)] for _ in range(200)]
    gaps = ["  ", "\r\n", "\n\n\n"]
    rows = [(i, " ".join(p)) for i, p in enumerate(passages)] + [(200 + i, gaps[i % 3].join(p)) for i, p in enumerate(passages)]
    found = repeated_windows.remove_repeated_windows(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {i: 13 * (i >= 200) for i in range(400)}


@pytest.mark.parametrize("part_windows", [1_000_000, 10])
def test_benchmark_overlap(spark, docs, rows, part_windows):
    passage = next(t for d, t, *_ in rows if d == 4)
    items = [(1, passage), (2, "ONE"), (3, None), (4, " ?! "), (None, "one"), (2, "same, id")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    split = lambda text: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", data(text).lower())
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i : i + 13])].add(str(item) if item is not None else "")
    want = []
    for doc, text, *_ in rows:
        words = split(text)
        hit, owners = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (w := tuple(words[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    owners |= windows[w]
        want.append((doc, len(words), len(hit), sorted(owners)))
    found = benchmark_overlap.benchmark_overlap(docs.select("doc_id", "text"), benchmark, part_windows=part_windows)
    assert ordered(found.select("doc_id", "n_words", "n_hit", "items").collect()) == ordered(want)


def groups(n: int, linked) -> list[int]:
    """Root of each of n things under links (x, y)."""
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for x, y in linked:
        root[find(x)] = find(y)
    return [find(x) for x in range(n)]


def with_components(ids: list, roots: list[int]) -> list[tuple]:
    least: dict[int, int] = {}
    for i, r in zip(ids, roots):
        if i is not None:
            least[r] = min(least.get(r, i), i)
    return [(i, least.get(r), i == least.get(r)) for i, r in zip(ids, roots)]


def test_near_duplicates(docs, rows):
    sets = []
    for _, text, *_ in rows:
        words = data(text).lower().split()
        sets.append({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    pairs = [(x, y) for x in range(len(sets)) for y in range(x) if sets[x] and 100 * len(sets[x] & sets[y]) >= 80 * len(sets[x] | sets[y])]
    want = [(i, len(s), c, k) for s, (i, c, k) in zip(sets, with_components([r[0] for r in rows], groups(len(rows), pairs)))]
    assert ordered(near_duplicates.duplicate_groups(docs, words=2).collect()) == ordered(want)


def test_sketch_pruning_keeps_similar_pairs():
    least = near_duplicates.least_matches(0.8, 1e-6)
    assert all(n * 0.4 < m < n * 0.8 for n, m in zip(range(60, 151, 30), least[1:]))


def test_embedding_links(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 16))
    vectors = [(i, (centres[i % 12] + draw.normal(size=16) * 0.2).tolist(), i % 3) for i in range(240)]
    vectors += [(240, vectors[0][1], 0), (241, None, 0), (242, [0.0] * 16, 0), (243, [float("nan")] * 16, 0), (244, [1.0, None] * 8, 0), (245, vectors[0][1], None), (246, [1.0, 2.0], 0), (None, vectors[0][1], 0)]
    frame = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>, label int")
    usable = [v is not None and label is not None and None not in v and bool(np.isfinite(v).all()) and any(v) for _, v, label in vectors]
    pairs = []
    for x, (_, v, label) in enumerate(vectors):
        for y, (_, w, other) in enumerate(vectors[:x]):
            if usable[x] and usable[y] and label == other and len(v) == len(w) and np.dot(v, w) / np.sqrt(np.dot(v, v) * np.dot(w, w)) >= 0.93:
                pairs.append((x, y))
    links = Counter(i for p in pairs for i in p)
    want = [(i, links[x], c, k) for x, (i, c, k) in enumerate(with_components([v[0] for v in vectors], groups(len(vectors), pairs)))]
    assert len(pairs) > 300
    assert ordered(vector_links.embedding_links(frame, tile=16).collect()) == ordered(want)


@pytest.mark.parametrize("length", [1, 2, 3])
def test_short_embeddings_lose_no_links(spark, length):
    vectors = np.random.default_rng(length).normal(size=(200, length))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label int")
    found = {r["vec_id"]: r["n_links"] for r in vector_links.embedding_links(frame, tile=64).collect()}
    assert [found[i] for i in range(200)] == want.tolist()


def test_mix_meets_targets(spark):
    draw = random.Random(5)
    rows = [(i, "w " * draw.randint(0, 40), None if s == "null" else s) for i, s in enumerate(draw.choices(["a", "b", "c", "d", "null"], [50, 20, 20, 5, 5], k=3000))]
    docs = spark.createDataFrame([*rows, rows[3], (None, None, "e")], "doc_id bigint, text string, source string")
    found = source_mix.mix_sources(docs).toPandas()
    assert len(found) == 3002 and found["copies"].between(0, 2).all()
    again = source_mix.mix_sources(docs.repartition(5)).toPandas()
    assert ordered(found.astype(str).values) == ordered(again.astype(str).values)
    sizes: Counter = Counter()
    for _, text, source in [*rows, rows[3], (None, None, "e")]:
        sizes[source] += len((text or "").split())
    names = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full: set = set()
    while True:
        rate = (1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)) / sum(weights[s] for s in names if s not in full)
        more = {s for s in names if s not in full and rate * weights[s] > 2 * sizes[s]}
        if not more:
            break
        full |= more
    targets = sorted(2 * sizes[s] if s in full else rate * weights[s] for s in names)
    by = found.assign(taken=found["copies"] * found["size"]).groupby(["source_size", "target"])["taken"].sum()
    assert np.allclose(sorted(t for _, t in by.index), targets)
    assert all(abs(taken - target) <= 20 for (_, target), taken in by.items())


def test_quality_ranking_on_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    found, ranker = pairwise_quality.train_on(docs, labels)
    test = found.where(~pairwise_quality.in_training()).join(labels, "doc_id").select((ranker.column("features") >= ranker.threshold).cast("int").alias("p"), "quality").toPandas()
    assert (test["p"] == test["quality"]).mean() > 0.95
    assert 0 <= ranker.score(np.array([pairwise_quality.text_features(b"")]))[0] <= 1


def test_quality_is_learned_from_all_pairs_of_all_rows(spark):
    """Features are random numbers made up for the test."""
    draw = np.random.default_rng(3)
    x, label = draw.normal(size=(600, 12)), np.arange(600) % 3 // 2
    x[label == 1, :3] += 0.7
    good, bad = x[label == 1], x[label == 0]
    ranker = pairwise_quality.fit_pairs(good, bad)
    apart = (good[:, None] - bad[None]).reshape(-1, 12) / x.std(axis=0)
    w = ranker.weights * x.std(axis=0)
    slope = -(apart / (1 + np.exp(apart @ w))[:, None]).mean(axis=0) + 1e-3 * w
    assert np.abs(slope).max() < 2e-4  # no direction makes all pairs together likelier

    # Every row counts, however many there are: most of these are equal, the few others decide.
    many = spark.range(60_000).select(F.array(*[F.lit(0.0)] * 11, (F.col("id") % 1000 == 7).cast("double")).alias("features"), (F.col("id") % 1000 == 7).cast("int").alias("label"))
    rows = np.array(many.toPandas()["features"].tolist())
    fitted, local = pairwise_quality.fit_ranker(many), pairwise_quality.fit_pairs(rows[rows[:, 11] == 1], rows[rows[:, 11] == 0])
    assert np.allclose(fitted.weights, local.weights) and np.isclose(fitted.cut, local.cut)


def test_quality_without_both_labels():
    one = np.ones((3, 12))
    assert pairwise_quality.fit_pairs(one, one[:0]).score(one).min() > 0.3 > pairwise_quality.fit_pairs(one[:0], one).score(one).max()


@pytest.mark.parametrize("common", [4, 100, restaurant_model.COMMON])
def test_language_model(docs, rows, common):
    """Counts are exact however tokens are dealt: by word, by word and context, or as common pairs."""
    split = lambda text: [*data(text).lower().split(), b"\n"]
    train = lambda doc_id: doc_id is not None and doc_id % 3 > 0
    counts = Counter(w for i, t, *_ in rows if train(i) for w in split(t))
    total = sum(counts.values())
    want = sorted(
        (str(i), len(split(t)), sum(w in counts for w in split(t)), total, round(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in split(t)), 3))
        for i, t, *_ in rows
    )
    found = restaurant_model.score_texts(docs, F.col("doc_id") % 3 > 0, common=common, shard_tokens=9000).collect()
    got = sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 3)) for r in found)
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert np.allclose([g[4] for g in got], [w[4] for w in want], atol=0.01)
    assert all(r["score"] < 0 for r in found)


def test_hashing_words_takes_memory_for_a_piece_at_a_time():
    words = [b"w%d" % (i % 1000) for i in range(400_000)] + [b"x" * 300_000]
    text, ends = texts.join_texts([b" ".join(words)])
    tracemalloc.start()
    hashes = texts.find_words(text, ends)[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * len(text)
    assert len(set(hashes.tolist())) == 1001 and (hashes[:1000] == hashes[399_000:400_000]).all()


def test_language_model_predicts_every_word_from_the_one_before(spark):
    """In text where each word fixes the next one, rare words too are near certain, and chances add up."""
    follow = {f"w{k}": f"w{(k * 7 + 1) % 500}" for k in range(500)}
    draw, texts = random.Random(2), []
    for _ in range(400):
        words = [f"w{draw.randrange(500)}"]
        while len(words) < 60:
            words.append(follow[words[-1]])
        texts.append(" ".join(words))
    chances = [f"w3 {w}" for w in follow] + ["w3", "w3 never"]
    docs = spark.createDataFrame(list(enumerate(texts + chances)), "doc_id int, text string")
    found = {r["doc_id"]: r for r in restaurant_model.score_texts(docs, F.col("doc_id") < 350, common=1000, shard_tokens=9000).collect()}
    fresh = [found[i] for i in range(350, 400)]
    assert sum(r["score"] for r in fresh) > 0.2 * sum(r["base_score"] for r in fresh)
    best = max(range(400, 900), key=lambda i: found[i]["score"])
    assert chances[best - 400] == f"w3 {follow['w3']}"


def test_language_model_beats_counts_on_held_out_text(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    scored = restaurant_model.score_texts(docs, ~restaurant_model.held_out()).where(restaurant_model.held_out())
    total = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]


def test_url_rules(spark):
    rules = {"org/": "allow", "a.org/x": "block", "com/": "block"}
    urls = ["http://B.a.ORG/x1?q", "http://a.org", "http://a.org/y#z", "http://aa.org/x", "https://shop.com/?", None, "no scheme", "", "http://é.net/1"]
    found = {r["page_id"]: tuple(r)[1:] for r in url_verdicts.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules).collect()}
    assert found[0] == ("b.a.org", "/x1", "a.org/x", "block")
    assert found[1][:3] == ("a.org", "", None)
    assert found[2] == ("a.org", "/y", "org/", "allow")
    assert found[3] == ("aa.org", "/x", "org/", "allow")
    assert found[4] == ("shop.com", "/", "com/", "block")
    assert found[5][:3] == found[6][:3] == found[7][:3] == ("", "", None)
    assert {v[3] for v in found.values()} <= {"allow", "block"}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert merge_counts.count_tokens(none, TOKENIZER).count() == 0
    assert grammar_tokens.token_blocks(none, TOKENIZER).count() == 0
    assert repeated_windows.remove_repeated_windows(none).count() == 0
    assert benchmark_overlap.benchmark_overlap(none.select("doc_id", "text"), none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert near_duplicates.duplicate_groups(none).count() == 0
    assert source_mix.mix_sources(none).count() == 0
    assert restaurant_model.score_texts(none, ~restaurant_model.held_out()).count() == 0
    assert url_verdicts.judge_urls(none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url")), {"org/": "allow"}).count() == 0
    assert vector_links.embedding_links(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0


def test_pipeline_stages(spark, data_dir):
    import corpus_pipeline

    source = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{source}/documents.parquet").withColumns({"copies": F.lit(1), "n_words": F.lit("x")})
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.materialize(stage(spark, docs, source))
        assert after.columns == docs.columns, name
        assert name == "source mix" or 0.8 * before < after.count() < before
        docs, before = after, after.count()
    blocks = corpus_pipeline.STAGES[-1][1](spark, docs, source).collect()
    assert sum(len(grammar_tokens.Block(b.asDict()).doc_ids) for b in blocks) == before


def test_dealing_tokens_takes_bounded_memory():
    """8 MB of made-up words in one batch: dealt 6 MB at a time they would take 86 MB."""
    draw = np.random.default_rng(3)
    texts = [" ".join(f"w{n}" for n in draw.integers(0, 50_000, 2_000)) for _ in range(600)]
    batch = pa.record_batch({"key": np.arange(600), "train": np.ones(600, np.int64), "text": texts})
    shared = SimpleNamespace(value=(np.zeros(0, np.int64), np.zeros(0, np.int64)))
    tracemalloc.start()
    dealt = sum(len(rows) for rows in restaurant_model._deal(4, shared)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert dealt >= 4 and peak < 78e6, peak
