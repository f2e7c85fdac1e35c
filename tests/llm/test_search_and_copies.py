"""Ranked search and exact copies against plain versions, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from starforge.llm import hash_index, lexical_search

SCHEMA = "doc_id bigint, text string, score string, entry string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Random word salad with copies, null and empty texts, repeated ids and one very long text."""
    draw = random.Random(9)
    words = ["".join(draw.choices("abcé9", k=draw.randint(1, 4))) for _ in range(200)]
    rows = [(i, " ".join(draw.choices(words, weights=range(1, 201), k=draw.randint(0, 50))), "x", "x") for i in range(700)]
    rows += [(1000 + i, rows[3][1].upper() if i % 2 else rows[3][1], "x", "x") for i in range(300)]
    rows += [(2000, None, None, None), (2001, "", "x", "x"), (None, rows[3][1], "x", "x"), (None, "only null", "x", "x"), (5, "ab, AB-ab", "x", "x"), (2002, "ab é9 " * 30_000, "x", "x"), (2003, "É", "x", "x"), (2004, "é", "x", "x")]
    rows += rows[5:8] + rows[5:6]
    draw.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]+", lambda m: m.group().lower(), t) for t in found]


@pytest.mark.parametrize("block", [3, 200_000])
def test_search_equals_scoring_everything(spark, docs, rows, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    items = [(i, rows[i * 3][1]) for i in range(12)] + [(50, "ab AB ab, 9"), (51, None), (52, "?!"), (53, "nowhere"), (None, "b"), (50, "a")]
    found = [(d, Counter(terms(t))) for d, t, *_ in rows]
    n_docs, n_words = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    having = Counter(t for _, c in found for t in c)
    want = []
    for item, text in items:
        scored = []
        for doc, count in found:
            m = 75 + 25 * sum(count.values()) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scored.append((-score, doc is None, doc))
        scored.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        want += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(scored[:20], 1)]
    result = lexical_search.ranked_search(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(map(tuple, result.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("hashed", [None, lambda text: len(text) % 7 << 61])
def test_exact_copies(docs, rows, hashed):
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[(text or "").encode().lower()].append(doc)
    kept = {text: max(ids, key=lambda d: (d is not None, d or 0)) for text, ids in groups.items()}
    want = sorted(((d, kept[t], len(ids), sha256(t).hexdigest()) for t, ids in groups.items() for d in ids), key=str)
    options = {} if hashed is None else {"hashed": hashed}
    found = hash_index.exact_copies(docs, bucket_bytes=5000, **options).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found), key=str) == want
    staying = [(r["text_sha256"], r["doc_id"]) for r in found if r["kept"]]
    assert sorted(staying, key=str) == sorted(((sha256(t).hexdigest(), d) for t, d in kept.items()), key=str)


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "ab")], "item_id bigint, text string")
    assert hash_index.exact_copies(none).count() == 0
    assert lexical_search.ranked_search(none, items).count() == 0
    assert lexical_search.ranked_search(docs, items.limit(0)).count() == 0


def test_full_buckets_are_split():
    load = np.array([5, 5, 0, 0, 90, 1, 1, 1])
    assert hash_index.split_buckets(load, 10).tolist() == [0, 0, 0, 0, 1, 2, 3, 3]
    assert hash_index.split_buckets(load, 200).tolist() == [0]
