"""Word search against scores of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from tessera.llm import lexical_search as module
from tessera.llm.lexical_search import best_documents, lexical_search

_SMALL = {c: c + 32 for c in range(65, 91)}


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_SMALL))


def _all_scores(documents: list, items: list, k: int) -> list[tuple]:
    """The best documents of each item, from the scores of all."""
    texts = [(doc, Counter(words), len(words)) for doc, text in documents for words in [_words(text)]]
    count, total = sum(n > 0 for *_, n in texts), sum(n for *_, n in texts)
    rows = []
    for item, text in items:
        scored = []
        for doc, own, n in texts:
            score = 0
            for word in _words(text):
                holders = sum(word in other for _, other, _ in texts)
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holders + 1)))
                size = 25 + 75 * n * count // total
                score += weight * (1_000_000_000 * own[word] // (1000 * own[word] + 8 * size))
            if score:
                scored.append((-score, doc is None, doc or 0))
        rows += [(item, rank, None if nameless else doc, -score)
                 for rank, (score, nameless, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=repr)


def _found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _tables():
    """Made-up texts with common and rare words, ties, copies and odd rows."""
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(150)]
    documents = [*enumerate(texts), (150, texts[3]), (150, texts[3]), (None, texts[4]), (151, None),
                 (152, ""), (153, "?!"), (154, "Ünï w1 W1"), (155, "w1 " * 30_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(30)]
    return documents, [*items, (30, "nowhere"), (31, None), (32, "ünï Ünï W1 w1"), (33, "w1"), (None, "w2")]


def test_equals_scores_of_all_documents(spark, monkeypatch):
    documents, items = _tables()
    rows = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int")
    queries = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string")
    want = _all_scores(documents, items, 5)
    assert _found(lexical_search(rows, queries, 5)) == want
    # Small parts of the index and several passes over it give the same.
    monkeypatch.setattr(module, "_QUERY_BYTES", 400)
    assert _found(lexical_search(rows.repartition(7), queries, 5)) == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search(none, some).count() == 0
    assert lexical_search(some.withColumnRenamed("item_id", "doc_id"), nothing).count() == 0


def test_late_documents_are_left_out_only_when_they_cannot_win():
    rng = np.random.default_rng(1)
    for _ in range(300):
        rows = int(rng.integers(1, 40))
        lists = [(np.flatnonzero(held := rng.random(rows) < rng.random()),
                  rng.integers(1, 9, held.sum()) * int(rng.integers(1, 50))) for _ in range(6)]
        score = np.zeros(rows, np.int64)
        for place, share in lists:
            score[place] += share
        k = int(rng.integers(1, 8))
        best, got = best_documents(lists, rows, k)
        assert (score[best] == got).all()
        least = max(np.sort(score)[::-1][:k].min(), 1)
        assert set(np.flatnonzero(score >= least)) <= set(best.tolist())
