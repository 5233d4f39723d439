"""Parts that run without Spark, against plain versions of themselves.

All texts and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tessera.llm.licenses import TemplateAutomaton
from tessera.llm.ngram_join import _FRAGMENTS, _global_order
from tessera.llm.packing import fill_closest
from tessera.llm.personal_data import KINDS, all_spans, pattern_spans, train_tagger
from tessera.llm.small_world import SmallWorld
from tessera.llm.suffix_array import suffix_array
from tessera.llm.textblocks import text_blocks


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(2)
    for _ in range(3000):
        s = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(0, 24))]
        assert suffix_array(np.array(s, np.int64)).tolist() == sorted(range(len(s)), key=lambda i: s[i:])


def test_text_blocks_cover_every_row():
    texts = ["a" * 5, None, "", "é" * 40, "b"]
    for limit in (1, 8, 1000):
        seen = []
        for first, end, data, offsets in text_blocks(pa.array(texts), limit):
            assert first == len(seen)
            seen += [bytes(data[a:b]).decode() for a, b in zip(offsets[:-1], offsets[1:])]
        assert seen == [t or "" for t in texts]


def test_fragments_are_equal_ranges_of_the_global_order():
    counts = np.random.default_rng(5).zipf(1.5, 4000).clip(max=50)
    ranks, pivots = _global_order(counts)
    assert sorted(ranks.tolist()) == list(range(4000))
    assert (np.diff(counts[np.argsort(ranks)]) >= 0).all()
    fragment = np.searchsorted(pivots, ranks, side="right")
    held = np.bincount(fragment, weights=counts, minlength=_FRAGMENTS)
    assert len(held) == _FRAGMENTS and np.ptp(held) <= 2 * counts.max()
    assert _global_order(np.zeros(8, np.int64))[0].tolist() == list(range(8))


def test_fill_closest_leaves_the_least_padding():
    rng = random.Random(4)
    for _ in range(300):
        counts = Counter(rng.randint(1, 40) for _ in range(rng.randint(1, 9)))
        chosen = fill_closest(counts, 40)
        assert not Counter(chosen) - counts and max(counts) in chosen
        rest = list((counts - Counter([max(counts)])).elements())
        sums = {max(counts)}
        for n in rest:
            sums |= {s + n for s in sums if s + n <= 40}
        padding = lambda s: 0 if s & (s - 1) == 0 else 40 - s
        assert padding(sum(chosen)) == min(map(padding, sums))


def test_patterns_match_plain_expressions():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, part):
        digits = [int(c) for c in part if c in "0123456789"]
        if kind == "ip":
            return all(int(p) <= 255 for p in part.split("."))
        if kind == "card":
            check = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
            return 12 <= len(digits) <= 19 and check % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    rng = random.Random(1)
    for _ in range(20000):
        text = "".join(rng.choice("a1.@-+ 0(9b_é5") for _ in range(rng.randint(0, 40)))
        want = sorted([(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text)
                       if holds(k, m[0])], key=lambda s: (s[1], KINDS.index(s[0])))
        assert pattern_spans(text) == want


def _card(rng: random.Random) -> str:
    """16 made-up digits with a right check digit."""
    first = [rng.randrange(10) for _ in range(15)]
    total = sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(first))
    return "".join(map(str, first)) + str(-total % 10)


def test_tagger_finds_what_the_patterns_miss():
    """Addresses and numbers in spellings no pattern allows, in texts not trained on."""
    rng = random.Random(8)
    words = ["the", "house", "Was", "old,", "and", "quiet.", "über", "call"]
    n = lambda size: "".join(str(rng.randrange(10)) for _ in range(size))
    prose = lambda: " ".join(rng.choices(words, k=rng.randint(3, 12)))
    plain = {"email": lambda: f"ann.{rng.choice(['lee', 'fox'])}{n(2)}@mail{n(1)}.example.com",
             "ip": lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
             "card": lambda: _card(rng), "phone": lambda: f"+1 (555) {n(3)}-{n(4)}"}
    tagger = train_tagger([f"{prose()} {plain[kind]()} {prose()}" for kind in KINDS for _ in range(150)])
    changed = {"email": lambda s: s.replace("@", " @ "), "ip": lambda s: s.replace(".", "[.]"),
               "card": lambda s: "/".join([s[:4], s[4:8], s[8:12], s[12:]]),
               "phone": lambda s: f"001/555/{s[9:12]}/{s[13:]}"}
    for kind in KINDS:
        found = 0
        for _ in range(50):
            before, part = prose() + " ", changed[kind](plain[kind]())
            text = f"{before}{part} {prose()}"
            assert not pattern_spans(text)
            found += (kind, len(before), len(before) + len(part), False) in all_spans([text], tagger)[0]
        assert found >= 40, (kind, found)
    harmless = ["on 2024-01-31 at 10:15:00 we paid 1,250.00", "version 3.12.4 of 17 May", "key 9f86d081884c7d659a2feaa0c55ad015",
                "rooms 12, 14 and 16", "page 100 of 2500", "@home and 5 @ 3 each"]
    assert all(not spans for spans in all_spans(harmless, tagger))


def test_automaton_finds_longest_passages():
    rng = random.Random(7)
    for _ in range(200):
        templates = [np.array([rng.randrange(4) for _ in range(12)]) for _ in range(3)]
        automaton = TemplateAutomaton([("x", t) for t in templates])
        words = [rng.randrange(4) for _ in range(30)]
        parts = {tuple(t[i:j]) for t in templates for i in range(12) for j in range(i + 1, 13)}
        for end, length, state in automaton.passages(words):
            own = tuple(words[end - length:end])
            assert own in parts and tuple(words[max(end - length - 1, 0):end]) not in parts - {own}
            assert all(tuple(templates[t][e - length:e]) == own for t, e in automaton.ends[state])


def test_small_world_finds_close_vectors():
    rng = np.random.default_rng(0)
    base = rng.normal(size=(600, 32))
    near = base[:200] + rng.normal(scale=0.05, size=(200, 32))
    vectors = np.concatenate([base, near])
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    graph = SmallWorld(vectors)
    a, b = graph.within(vectors, 0.93, graph.audited_width(0.93))
    found = {(i, j) for i, j in zip(a.tolist(), b.tolist()) if i != j}
    want = {(i, j) for i, j in np.argwhere(vectors @ vectors.T >= 0.93).tolist() if i != j}
    assert found <= want and len(found) >= 0.95 * len(want)
