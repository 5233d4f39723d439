"""Packing of tokenized documents into training sequences of fixed length.

Documents are cut into pieces of at most one sequence. The pieces of a task form
blocks of bounded size, and each block fills its sequences one after the other
with minimum slack: the longest piece left goes in first, then a subset-sum
over the remaining lengths, held as the bits of one integer, finds the
multiset that comes closest to the capacity.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tessera.llm.textblocks import text_blocks

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"
_MARK = "<|startoftext|>"
_MOST_WORDS = 1_000_000
_WORDS_A_CALL = 200
_TEXT_BYTES = 1 << 19
_KINDS = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]


class WordIds:
    """Token ids of texts, encoding each distinct word of a task once.

    The tokenizer drops white space and never joins across it, so a text's ids
    are those of its words in a row. Words are encoded many at a time with a
    marker token between them. The store is emptied when it holds
    ``_MOST_WORDS`` words, which bounds memory.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.mark = self.tokenizer.token_to_id(_MARK)
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.lengths = self.starts = np.empty(0, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if "<|" not in w]
        odd = [w for w in words if "<|" in w]
        joined = [_MARK.join(plain[i:i + _WORDS_A_CALL])
                  for i in range(0, len(plain), _WORDS_A_CALL)]
        stop = np.array([self.mark], np.uint32)
        ids = np.concatenate([x for e in self._encode(joined) for x in (e, stop)] or [stop[:0]])
        ends = np.flatnonzero(ids == self.mark)
        own = self._encode(odd)
        self.ids = np.concatenate([self.ids, ids[ids != self.mark], *own])
        self.lengths = np.concatenate([self.lengths, np.diff(ends, prepend=-1) - 1,
                                       np.array([len(x) for x in own], np.int64)])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.places.update(zip(plain + odd, range(len(self.places), len(self.lengths))))

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the offsets of the texts among them."""
        # The tokenizer ignores case; only its markers in a text must stay as they are.
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.places) > _MOST_WORDS:
            self.clear()
        known = list(map(self.places.get, distinct))
        if None in known:
            self._learn([w for w, place in zip(distinct, known) if place is None])
            known = list(map(self.places.get, distinct))
        place = np.array(known, np.int64)[coded.indices.to_numpy()]
        length = self.lengths[place]
        before = np.concatenate([[0], np.cumsum(length)])
        first = self.starts[place]
        ids = self.ids[np.repeat(first - before[:-1], length) + np.arange(before[-1])]
        bounds = split.offsets.to_numpy()
        return ids, before[bounds - bounds[0]]


def _pieces(documents: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int
            ) -> Iterator[tuple]:
    """Every piece: document, start, length, ids and the document's length."""
    words = WordIds(tokenizer)
    end = np.array([end_id], np.uint32)
    for batch in documents:
        texts = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
        names = batch.column(0).cast(pa.int64()).to_pylist()
        for first, stop, _, _ in text_blocks(texts, _TEXT_BYTES):
            ids, bounds = words.of(texts[first:stop])
            bounds = bounds.tolist()
            for name, at, to in zip(names[first:stop], bounds, bounds[1:]):
                own = np.concatenate([ids[at:to], end]).astype("<u4", copy=False)
                for start in range(0, len(own), capacity):
                    piece = own[start:start + capacity]
                    yield name, start, len(piece), piece.tobytes(), len(own)


def fill_closest(counts: Counter, capacity: int) -> list[int]:
    """Lengths from ``counts`` for one sequence, with the least padding.

    The longest piece left is always taken. A sequence needs no padding when it
    is full or when its length is a power of two.
    """
    longest = max(counts)
    room = capacity - longest
    reach, steps = 1, []
    limit = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        times = 1
        while left > 0 and not reach >> room & 1:  # 1, 2, 4, ... pieces at once
            times = min(times, left)
            steps.append((reach, length, times))
            reach |= reach << length * times & limit
            left -= times
            times *= 2
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    if total < room:
        exact = [p - longest for p in (1 << i for i in range(capacity.bit_length()))
                 if longest <= p <= capacity and reach >> (p - longest) & 1]
        total = max(exact, default=total)
    chosen = [longest]
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * times
            total -= length * times
    return chosen


def deal(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece of a block, and the number of sequences."""
    waiting = {int(n): np.flatnonzero(lengths == n).tolist() for n in np.unique(lengths)}
    counts = Counter({n: len(rows) for n, rows in waiting.items()})
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while counts:
        chosen = Counter(fill_closest(counts, capacity))
        for _ in range(min(counts[n] // k for n, k in chosen.items())):
            at = 0
            for n, k in chosen.items():
                for _ in range(k):
                    row = waiting[n].pop()
                    sequence[row], offset[row] = number, at
                    at += n
                counts[n] -= k
            number += 1
        counts = +counts
    return sequence, offset, number


def pack(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
         block_pieces: int = 4096) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``documents`` has ``doc_id`` and ``text``; ``tokenizer`` is the content of
    a ``tokenizers`` JSON file whose vocabulary has a start marker and drops
    white space. A document is its ids followed by ``end_id``; a null text is
    empty. Returns one row per piece: ``doc_id``, ``start``, ``length``,
    ``ids`` (its token ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. The ids of a sequence's
    pieces, in the order of ``offset``, are the training sequence. Repeated rows
    are packed as often as they occur, an empty table gives no pieces, and other
    columns are ignored.

    Each task packs the documents that it tokenizes, ``block_pieces`` pieces at a
    time, so no token is stored or moved between tasks. Only the last sequence
    of a block may be far from full.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(batches, tokenizer, capacity, end_id)
        # A task that runs again numbers its sequences as before.
        number = TaskContext.get().partitionId() << 32
        while block := list(islice(pieces, block_pieces)):
            columns = list(zip(*block))
            sequence, offset, count = deal(np.array(columns[2]), capacity)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in
                 zip([*columns, sequence + number, offset], [*_KINDS, pa.int64(), pa.int64()])],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            number += count

    return documents.select("doc_id", "text").mapInArrow(
        run, PIECES + ", sequence_id long, offset long")
