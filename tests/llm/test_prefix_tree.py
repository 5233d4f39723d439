"""The tree of conversation beginnings against one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tessera.llm import prefix_tree as module
from tessera.llm.prefix_tree import prefix_tree, subtree_sums

TURN = "conv_id long, turn int, role string, text string, depth string, key string"


def test_sums_over_subtrees():
    rng = random.Random(1)
    for size in [0, 1, 2, 3, 9, 400] * 15:
        reach = rng.choice([1, 3, size])
        parents = [-1 if not i or rng.random() < .05 else rng.randrange(max(0, i - reach), i)
                   for i in range(size)]
        values = [rng.randrange(9) for _ in parents]
        want = values[:]
        for i in reversed(range(size)):
            if parents[i] >= 0:
                want[parents[i]] += want[i]
        assert subtree_sums(parents, values, [2 * v for v in values]) == [want, [2 * w for w in want]]


def _tree(turns: list[tuple], others: list[int]) -> set[tuple]:
    """All nodes, with totals by comparing every beginning with every node."""
    conversations = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text, *_ in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv is not None:
            conversations[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv, own in conversations.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv)
    under = lambda node: [m for m in members if m[:len(node)] == node]
    childless = {m for m in members if not any(len(o) == len(m) + 1 and o[:-1] == m for o in members)}
    saved = lambda node: (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
    return {(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
             sum(len(m) == len(node) + 1 for m in under(node)), len(childless & set(under(node))),
             sum(map(saved, under(node))), hashlib.sha256(",".join(
                 str(c) for c in sorted(convs) if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, convs in members.items()}


def _turns() -> list[tuple]:
    """Made-up chats: shared beginnings, whole copies, a long one and odd rows."""
    rng = random.Random(4)
    turns = [(conv, turn, rng.choice(["user", "tool"]) if turn > 2 else "user",
              rng.choice(["yes", "no", "naïve " * 9]), "x", "y")
             for conv in range(60) for turn in range(rng.randint(1, 7))]
    turns += [(conv, turn, "user", "same", None, None) for conv in range(9000, 9040) for turn in range(4)]
    turns += [(70, turn, "user", f"long {turn}", None, None) for turn in range(150)]
    return turns + [(80, None, "user", "first", None, None), (80, 0, None, None, None, None),
                    (80, 1, "user", "", None, None), (81, 3, "a", "b", None, None),
                    (82, 0, "ab", "", None, None), (82, 1, "ab", "", None, None), (None, 0, "a", "b", None, None)]


@pytest.mark.parametrize("piece_turns", [5, 10_000])
def test_equals_a_tree_in_memory(spark, monkeypatch, piece_turns):
    monkeypatch.setattr(module, "isqrt", lambda n: 1)
    monkeypatch.setattr(module, "_STRETCH", 16)
    turns, others = _turns(), [3, 500, 501]
    got = prefix_tree(spark.createDataFrame(turns, TURN),
                      spark.createDataFrame([(i,) for i in [*others, None]], "conv_id long"), piece_turns)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _tree(turns, others)


def test_repeated_turns_and_no_conversation(spark):
    twice = spark.createDataFrame([(1, 0, "user", "a", None, None)] * 2, TURN)
    assert sorted((r["depth"], r["n_children"]) for r in prefix_tree(twice).collect()) == [(0, 1), (1, 1), (2, 0)]
    assert prefix_tree(spark.createDataFrame([], TURN)).count() == 0
