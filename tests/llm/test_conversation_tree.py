"""The prefix tree and list ranking against plain single-process versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from starforge.llm import conversation_tree
from starforge.llm.list_ranking import distances_to_end

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """The tree's rows from a dictionary of turns by conversation."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) if children[node] else 1
        words = len(node[-1][1].encode().split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[k] for k in children[node])
    return sorted([
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, m in members.items()
    ], key=str)


def made_up_turns() -> list[tuple]:
    """Invented chat turns: shared openings, equal conversations, null and repeated turns, a long conversation."""
    draw, rows = random.Random(5), []
    for c in range(120):
        for t in range(draw.randint(1, 6)):
            rows.append((c * 7, t, draw.choice(["user", None]), draw.choice(["a b", "c", "", None, "d  e\tf"]), "x"))
    rows += [(c, t, "user", "same words", "x") for c in range(1000, 1040) for t in range(3)]
    rows += [(2000, None, "user", f"turn {t % 5}", "x") for t in range(300)]
    rows += rows[5:9] + [(None, 1, "user", "nobody's", "x")]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("bits", [2, 16])
def test_tree_equals_plain_tree(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_tree, "_BLOCK_BITS", bits)
    monkeypatch.setattr(conversation_tree, "_PIECE", 3 if bits == 2 else 10_000)
    rows = made_up_turns()
    plain = defaultdict(list)
    for c, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            plain[c].append((role or "", text or ""))
    plain[5000] = []
    turns = conversation_tree.marked_turns(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = conversation_tree.prefix_tree(turns, spark.createDataFrame([(c,) for c in plain], "conv_id bigint"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_tree(plain)


def test_no_conversations_give_no_tree(spark):
    turns = conversation_tree.marked_turns(spark.createDataFrame([], SCHEMA))
    assert conversation_tree.prefix_tree(turns, turns.select("conv_id")).count() == 0


@pytest.mark.parametrize("small", [0, 40, 10_000])
def test_distances_in_several_lists(spark, small):
    order = list(range(2000))
    random.Random(2).shuffle(order)
    rows, want = [], {}
    for part in (order[:1], order[1:700], order[700:]):
        for i, item in enumerate(part):
            last = i == len(part) - 1
            rows.append((item, None if last else part[i + 1], 0 if last else 1))
            want[item] = len(part) - 1 - i
    found = distances_to_end(spark.createDataFrame(rows, "item bigint, after bigint, hops bigint"), small=max(small, 1))
    assert dict(map(tuple, found.collect())) == want
