"""Licence scans: fixed phrases, and passages of known licence texts.

The words of all templates form one generalised suffix automaton. A document's
words are streamed through it, which gives at each word the longest passage
ending there that occurs in some template. Long passages that follow each other
in a document and in one template are chained into a covered span, across words
that no template has.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.textblocks import LOWER, SpanHashes, mix, text_blocks, word_spans

IS_WORD = np.zeros(256, bool)
IS_WORD[48:58] = IS_WORD[97:123] = IS_WORD[65:91] = IS_WORD[128:] = True

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening grants and notices of common public licences. With them go the whole
# licence texts, see ``license_texts``.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
               "file except in compliance with the License. You may obtain a copy of the License at"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms "
            "of the GNU General Public License as published by the Free Software Foundation, either "
            "version 3 of the License, or (at your option) any later version."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
]

# Labels of the whole texts in the folder ``license_texts``.
WHOLE = ["mit", "apache", "gpl", "bsd"]

_LEAST_MATCH = 4       # words of a passage that can start or continue a chain
_GAP = 12              # words of the document a chain may skip
_LEAST_COVER = 0.6     # part of a template that makes a span,
_LONG_COVER = 20       # or so many words of it
_SLOTS = 1 << 20       # for hashes of the templates' shortest matches

SCAN = ("doc_id long, n_words long, places array<struct<label:string,start:long>>, "
        "spans array<struct<label:string,start:long,end:long,cover:double>>")


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z as small letters, and the documents' offsets among them."""
    start, end, doc = word_spans(data, offsets, IS_WORD)
    return (SpanHashes(LOWER[data]).of(start, end),
            np.searchsorted(doc, np.arange(len(offsets))))


def _hashes_of(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]))[0]


@cache
def license_texts() -> list[tuple[str, str]]:
    """(label, text) of the notices and of the whole licences."""
    folder = files("tessera.llm") / "license_texts"
    return NOTICES + [(label, (folder / f"{label}.txt").read_text("utf-8")) for label in WHOLE]


def _match_slots(words: np.ndarray) -> np.ndarray:
    """A slot for every ``_LEAST_MATCH`` words in a row."""
    count = max(len(words) - _LEAST_MATCH + 1, 0)
    grams = np.zeros(count, np.uint64)
    for i in range(_LEAST_MATCH):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    return (mix(grams) % np.uint64(_SLOTS)).astype(np.int64)


class TemplateAutomaton:
    """Generalised suffix automaton over the word sequences of the templates."""

    def __init__(self, templates: list[tuple[str, np.ndarray]]):
        self.templates = templates
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        for number, (_, words) in enumerate(templates):
            last = 0
            for at, word in enumerate(words.tolist()):
                last = self._append(last, word)
            state = 0
            for at, word in enumerate(words.tolist()):
                state = self.next[state][word]
                holder = state
                while holder > 0:
                    self.ends[holder].append((number, at + 1))
                    holder = self.link[holder]

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The target of ``word`` from ``state``, holding no longer strings than that."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _append(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def passages(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of each longest passage that the next word ends."""
        state = length = 0
        for at, word in enumerate(words):
            before = (at, length, state)
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            moved = self.next[state].get(word)
            if before[1] >= _LEAST_MATCH and (moved is None or length < before[1]):
                yield before
            state, length = (moved, length + 1) if moved is not None else (0, 0)
        if length >= _LEAST_MATCH:
            yield len(words), length, state

    def spans(self, runs: list[tuple[int, list[int]]]) -> Iterator[tuple[int, int, int, int]]:
        """(template, start, end, covered words) of chained passages of one document.

        ``runs`` has (first word, words) of the parts of the document that may
        match. A passage continues the chain that covers most among those that
        end up to ``_GAP`` words before it and earlier in the template. Words
        that two passages share count once.
        """
        near: dict[int, list[tuple[int, int, int, int]]] = {}
        chains: dict[int, list[tuple[int, int, int, int]]] = {}
        for first, words in runs:
            for stop, length, state in self.passages(words):
                end = first + stop
                start = end - length
                found: dict[int, list[tuple[int, int, int, int]]] = {}
                for template, place in self.ends[state]:
                    if template not in found:
                        found[template] = []
                        near[template] = [c for c in near.get(template, ())
                                          if c[1] + _GAP >= start]
                    best = (length, -start)
                    for since, until, covered, before in near[template]:
                        both = max(until - start, 0)
                        if both < length and place - length + both >= before:
                            best = max(best, (covered + length - both, -since))
                    # A later place in the template is of use only if it covers more.
                    if not found[template] or best[0] > found[template][-1][2]:
                        found[template].append((-best[1], end, best[0], place))
                for template, own in found.items():
                    near[template] += own
                    chains.setdefault(template, []).extend(own)
        for template, all_ in chains.items():
            taken: list[tuple[int, int]] = []
            for start, end, covered, _ in sorted(all_, key=lambda c: (-c[2], c[0], c[1])):
                at = bisect_left(taken, (end, 0))
                if not at or taken[at - 1][1] <= start:
                    insort(taken, (start, end))
                    yield template, start, end, covered


def _scan(phrases: dict[str, str], templates: list[tuple[str, str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = [(label, _hashes_of(p)) for p, label in phrases.items()]
        automaton = TemplateAutomaton([(label, _hashes_of(t)) for label, t in templates])
        may_match = np.zeros(_SLOTS, bool)
        for _, template in automaton.templates:
            may_match[_match_slots(template)] = True
        place = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
        span = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()),
                                   ("end", pa.int64()), ("cover", pa.float64())]))
        for batch in batches:
            sizes, places, spans = [], [], []
            for first, stop, data, offsets in text_blocks(batch.column(1)):
                words, bounds = word_hashes(data, offsets)
                sizes.append(np.diff(bounds))
                own_places = [[] for _ in range(stop - first)]
                own_spans = [[] for _ in range(stop - first)]
                doc_of = lambda at: int(np.searchsorted(bounds, at, "right")) - 1
                for label, phrase in wanted:
                    for at in np.flatnonzero(words[:len(words) - len(phrase) + 1] == phrase[0]):
                        doc = doc_of(at)
                        if (at + len(phrase) <= bounds[doc + 1]
                                and (words[at:at + len(phrase)] == phrase).all()):
                            own_places[doc].append({"label": label, "start": int(at - bounds[doc])})
                # Every passage lies in a run of places at which a match can start.
                hits = np.flatnonzero(may_match[_match_slots(words)])
                holder = np.searchsorted(bounds, hits, "right") - 1
                inside = hits + _LEAST_MATCH <= bounds[holder + 1]
                hits, holder = hits[inside], holder[inside]
                opens = np.flatnonzero((np.diff(hits, prepend=-2) != 1)
                                       | (np.diff(holder, prepend=-1) != 0))
                closes = np.append(opens[1:], len(hits))[:len(opens)] - 1
                runs: dict[int, list[tuple[int, list[int]]]] = {}
                for doc, start, end in zip(holder[opens].tolist(), hits[opens].tolist(),
                                           (hits[closes] + _LEAST_MATCH).tolist()):
                    runs.setdefault(doc, []).append((start - int(bounds[doc]),
                                                     words[start:end].tolist()))
                for doc, own in runs.items():
                    for number, a, b, covered in automaton.spans(own):
                        label, template = automaton.templates[number]
                        if covered >= min(_LEAST_COVER * len(template), _LONG_COVER):
                            own_spans[doc].append({"label": label, "start": a, "end": b,
                                                   "cover": covered / len(template)})
                places += own_places
                spans += own_spans
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()),
                 pa.array(np.concatenate([*sizes, np.empty(0, np.int64)]), pa.int64()),
                 pa.array(places, place), pa.array(spans, span)],
                ["doc_id", "n_words", "places", "spans"])
    return run


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None,
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licence phrases and template passages in every whole text.

    ``documents`` has ``doc_id`` and ``text``. Returns one row per input row:
    ``doc_id``, ``n_words``, ``places`` (label and first word of each phrase)
    and ``spans`` (label, word range and covered part of each template
    passage). Words count from 0; a null or empty text has none.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _scan(phrases or PHRASES, templates or license_texts()), SCAN)
