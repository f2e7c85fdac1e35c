"""Groups of near copies around the threshold, where most pairs are close to linked, against brute force."""

from __future__ import annotations

import random

import pytest

from starforge.llm import near_duplicates
from tests.llm.test_corpus_operators import groups, ordered, with_components


def edited_copies(seed: int, new_words: int, copies: int = 250) -> list[tuple[int, str]]:
    """Made-up copies of one text: words exchanged for one of ``new_words`` others, some texts shortened."""
    draw = random.Random(seed)
    text = [f"w{i}" for i in range(80)]
    rows = []
    for i in range(copies):
        copy = list(text)
        for place in draw.sample(range(80), draw.randint(2, 8)):
            copy[place] = f"n{draw.randrange(new_words)}"
        rows.append((i, " ".join(copy[: draw.choice([80, 80, 80, 75, 70, 66])])))
    return rows


@pytest.mark.parametrize("seed, new_words", [(1, 2), (2, 10_000)])
def test_no_link_is_lost_in_a_large_group(spark, seed, new_words):
    rows = edited_copies(seed, new_words)
    sets = [{tuple(pair) for pair in zip(t.split(), t.split()[1:])} for _, t in rows]
    pairs = [(x, y) for x in range(len(sets)) for y in range(x) if 100 * len(sets[x] & sets[y]) >= 80 * len(sets[x] | sets[y])]
    found = with_components([i for i, _ in rows], groups(len(rows), pairs))
    assert len({component for _, component, _ in found}) > 1
    want = [(i, len(s), component, kept) for s, (i, component, kept) in zip(sets, found)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert ordered(near_duplicates.duplicate_groups(docs, words=2).collect()) == ordered(want)


def test_core_tells_sets_apart_that_lack_different_shingles(spark):
    """Made-up sets in one bucket: each lacks another 60 of 200 common shingles, and the last 20 are near copies of others."""
    draw = random.Random(3)
    sets = [draw.sample(range(200), 140) for _ in range(100)]
    sets += [[*found[5:], *range(1000, 1005)] for found in sets[:20]]
    placed = spark.createDataFrame([(1, node, 140, node) for node in range(120)], "bucket bigint, node bigint, size bigint, label bigint")
    shingles = spark.createDataFrame(list(enumerate(sets)), "node bigint, found array<bigint>")
    pairs = {tuple(pair) for pair in near_duplicates.pairs_apart(placed, shingles, 80).collect()}
    similar = {(a, b) for b in range(120) for a in range(b) if 100 * len({*sets[a]} & {*sets[b]}) >= 80 * len({*sets[a]} | {*sets[b]})}
    assert len(similar) >= 20 and similar <= pairs
    assert len(pairs) < 120 * 119 / 2 / 4
