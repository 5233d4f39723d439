"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

The vocabulary is the content of a ``tokenizers`` JSON file for byte-level BPE.
Texts are split into words as that file says, and each distinct word of a task
is encoded once. The parts of a word lie side by side, and beside them the ranks
of neighbouring pairs: the lowest rank is joined, its boundary deleted, and only
the ranks next to it change. Words of similar length do this in step.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tessera.llm.textblocks import text_blocks

# Above this many bytes a word keeps its ranks in a heap: scanning them all for
# every join would take time in the square of its length.
_SHORT = 256
_MOST_WORDS = 1_000_000
_NEVER = 1 << 40
# Texts are encoded in blocks of so many bytes, and decoded in blocks of so many ids.
_BLOCK = 1 << 19
_OTHER, _LETTER, _DIGIT, _SPACE = range(4)
# Planes above these hold no letters, digits or white space.
_CHARACTERS = 0x40000

_NEEDED = {
    "normalizer": None,
    "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    "model": {"type": "BPE", "dropout": None, "continuing_subword_prefix": None,
              "end_of_word_suffix": None, "ignore_merges": False},
}


def character_kinds() -> np.ndarray:
    """Whether each character is a letter, a digit, white space or another one.

    Asks the tokenizer's own pattern engine, whose Unicode version differs from
    Python's.
    """
    codes = np.array([c for c in range(_CHARACTERS) if not 0xD800 <= c < 0xE000])
    text = "".join(map(chr, codes))
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_DIGIT, r"\p{N}+"), (_SPACE, r"\s+")):
        member = np.ones(len(codes), bool)
        for _, (start, end) in Split(Regex(pattern), "removed").pre_tokenize_str(text):
            member[start:end] = False
        kinds[codes[member]] = kind
    return kinds


def word_starts(codes: np.ndarray, kinds: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Which characters begin a word of the byte-level splitting rule.

    ``edge`` marks the first character of each text. A word is a run of one kind
    with a blank before it, if there is one; the white space before that blank
    stands alone, as do the endings 's, 't, 'm, 'd, 're, 've and 'll.
    """
    kind = kinds[codes]
    start = edge.copy()
    start[1:] |= kind[1:] != kind[:-1]
    after = np.flatnonzero(start[1:] & ~edge[1:] & (kind[:-1] == _SPACE)) + 1
    start[after - 1] = True
    start[after[codes[after - 1] == ord(" ")]] = False
    # Past the end there is an edge, so that no ending reaches beyond its text.
    codes, ends = np.append(codes, [0] * 3), np.append(edge, [True] * 3)
    quote = np.flatnonzero(start & (codes[:-3] == ord("'")))
    quote = quote[~ends[quote + 1]]
    one = np.isin(codes[quote + 1], [ord(c) for c in "stmd"])
    two = ~ends[quote + 2] & np.isin(codes[quote + 1] << 8 | codes[quote + 2],
                                     [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])
    start[quote[one | two] + 1] = False
    rest = np.concatenate([quote[one] + 2, quote[two] + 3])
    start[rest[rest < len(start)]] = True
    return start


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _gather(values: np.ndarray, start: np.ndarray, length: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of ``values`` in a row, and where each starts and the last ends."""
    before = np.concatenate([[0], np.cumsum(length)])
    return values[np.repeat(start - before[:-1], length) + np.arange(before[-1])], before


class BytePairs:
    """Encoder and decoder of one vocabulary.

    Encoded words are remembered; the store is emptied when it holds
    ``_MOST_WORDS`` words, which bounds memory.
    """

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        for name, needed in _NEEDED.items():
            given = spec[name]
            if needed is not None and given is not None:
                given = {k: given.get(k) for k in needed}
            if given != needed:
                raise ValueError(f"not a plain byte-level BPE vocabulary: {name}")
        added = spec["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added):
            raise ValueError("added tokens must match their exact text only")
        self.added = {t["content"].encode(): t["id"] for t in added}
        ids = spec["model"]["vocab"]
        letters = _byte_letters()
        self.first = np.zeros(256, np.int64)
        self.first[list(letters.values())] = [ids[letter] for letter in letters]
        pairs = [p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"]]
        key = np.array([ids[a] << 32 | ids[b] for a, b in pairs])
        self.rank = np.argsort(key)
        self.pairs = key[self.rank]
        self.joined = np.array([ids[a + b] for a, b in pairs])
        content = dict.fromkeys(range(max([*ids.values(), *self.added.values()]) + 2), b"")
        content |= {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        content |= {i: token for token, i in self.added.items()}
        self.content = np.frombuffer(b"".join(content.values()), np.uint8)
        self.content_length = np.array([len(b) for b in content.values()])
        self.content_start = np.cumsum(self.content_length) - self.content_length
        self.clear()

    def clear(self) -> None:
        self.places = dict(zip(self.added, range(len(self.added))))
        self.ids = np.array(list(self.added.values()), np.int32)
        self.lengths = np.ones(len(self.added), np.int64)
        self.starts = np.arange(len(self.added))

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of parts; no part (-1) joins with none."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (right >= 0), self.rank[at], _NEVER)

    def join_short(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of words, all joined in step, one pair a round."""
        width = max(map(len, words)) + 1
        data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8)
        column = np.arange(width)
        length = np.array([len(w) for w in words])
        parts = np.where(column < length[:, None], self.first[data].reshape(-1, width), -1)
        ranks = np.full(parts.shape, _NEVER)
        ranks[:, :-1] = self._rank_of(parts[:, :-1], parts[:, 1:])
        rows = np.arange(len(words))
        while True:
            at = ranks[rows].argmin(1)
            lowest = ranks[rows, at]
            going = lowest < _NEVER
            rows, at, lowest = rows[going], at[going], lowest[going]
            if not len(rows):
                return [p[:n] for p, n in zip(parts.astype(np.int32), length)]
            behind = np.minimum(column + (column > at[:, None]), width - 1)
            parts[rows] = np.take_along_axis(parts[rows], behind, 1)
            parts[rows, at] = self.joined[lowest]
            behind = np.minimum(column + (column >= at[:, None]), width - 1)
            ranks[rows] = np.take_along_axis(ranks[rows], behind, 1)
            length[rows] -= 1
            ranks[rows, at] = self._rank_of(parts[rows, at], parts[rows, at + 1])
            inner = at > 0
            rows_in, at_in = rows[inner], at[inner]
            ranks[rows_in, at_in - 1] = self._rank_of(parts[rows_in, at_in - 1], parts[rows_in, at_in])

    def join_long(self, word: bytes) -> np.ndarray:
        """The same joins in the same order, with a heap and links between parts."""
        data = self.first[np.frombuffer(word, np.uint8)]
        ranks = self._rank_of(data[:-1], data[1:]).tolist()
        parts, end = data.tolist(), len(data)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        known = {}
        waiting = [(rank, i) for i, rank in enumerate(ranks) if rank < _NEVER]
        heapq.heapify(waiting)
        ranks.append(_NEVER)
        while waiting:
            lowest, at = heapq.heappop(waiting)
            if ranks[at] != lowest:
                continue  # one of the two has been joined since
            other = after[at]
            parts[at], parts[other], ranks[other] = int(self.joined[lowest]), -1, _NEVER
            after[at] = after[other]
            if after[at] < end:
                before[after[at]] = at
            ranks[at] = _NEVER
            for left in (before[at], at):
                if left >= 0 and after[left] < end:
                    pair = parts[left], parts[after[left]]
                    if pair not in known:
                        known[pair] = int(self._rank_of(*np.array(pair)))
                    ranks[left] = known[pair]
                    if known[pair] < _NEVER:
                        heapq.heappush(waiting, (known[pair], left))
        return np.array([p for p in parts if p >= 0], np.int32)

    def _learn(self, words: list[bytes]) -> None:
        words.sort(key=len)
        ids = []
        while len(ids) < len(words):
            first = len(words[len(ids)])
            if first > _SHORT:
                ids.append(self.join_long(words[len(ids)]))
                continue
            # Words of one group differ by at most half in length.
            group = [w for w in words[len(ids):len(ids) + 20_000]
                     if len(w) <= min(first + first // 2 + 1, _SHORT)]
            ids += self.join_short(group)
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.ids = np.concatenate([self.ids, *ids])
        self.lengths = np.append(self.lengths, [len(i) for i in ids])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _word_offsets(self, data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Where the words of some texts start, in bytes, and the end of the last."""
        whole = data.tobytes()
        edges, inside = [offsets], []
        for token in self.added:
            at = whole.find(token)
            while at >= 0:
                end = at + len(token)
                # The rule sees a text cut at special tokens, never one across two texts.
                if offsets[np.searchsorted(offsets, at, "right")] >= end:
                    edges.append([at, end])
                    inside.append(np.arange(at + 1, end))
                at = whole.find(token, end)
        codes = np.frombuffer(whole.decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.int64)
        first = np.flatnonzero((data & 0xC0) != 0x80)  # bytes that begin a character
        edge = np.zeros(len(data) + 1, bool)
        edge[np.concatenate(edges)] = True
        start = np.zeros(len(data) + 1, bool)
        start[first] = word_starts(codes, kinds, edge[first])
        start[np.concatenate([[], *inside]).astype(int)] = False
        start[-1] = True
        return np.flatnonzero(start)

    def encode(self, data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts in a row, and the offsets of the texts among them.

        The texts lie in ``data``, as UTF-8 bytes, between ``offsets``.
        """
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
        cuts = self._word_offsets(data, offsets, kinds)
        words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1,
                                      [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.places) > _MOST_WORDS:
            self.clear()
        new = [w for w in distinct if w not in self.places]
        if new:
            self._learn(new)
        place = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))
        place = place[coded.indices.to_numpy()]
        ids, before = _gather(self.ids, self.starts[place], self.lengths[place])
        return ids, before[np.searchsorted(cuts, offsets)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts whose ids lie between ``bounds``; unknown ids give nothing."""
        none = len(self.content_length) - 1
        ids = np.where((ids < 0) | (ids > none), none, ids)
        data, before = _gather(self.content, self.content_start[ids], self.content_length[ids])
        data, cuts = data.tobytes(), before[bounds].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in pairwise(cuts)]


def encode_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every whole text.

    ``documents`` has ``doc_id`` and ``text``; ``tokenizer`` is the content of a
    byte-level BPE file. Returns ``doc_id`` and ``ids`` for every row, repeated
    rows included, and no rows for an empty table; a null or empty text has no
    ids. The text of a special token is that token. Other columns are ignored.
    Memory follows the longest single text.
    """
    kinds = character_kinds()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(tokenizer)
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1), _BLOCK):
                ids, bounds = coder.encode(data, offsets, kinds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end],
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))],
                    ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
                    .mapInArrow(run, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The text of every row of token ids, special tokens included.

    ``encoded`` has ``doc_id`` and ``ids``; both are returned with ``text``. Null
    ids give an empty text, and bytes that are no UTF-8 the replacement character.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(tokenizer)
        for batch in batches:
            lengths = pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy()
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            ids = pc.fill_null(batch.column(1).flatten(), -1).to_numpy()
            first = 0
            while first < batch.num_rows:
                end = max(int(np.searchsorted(bounds, bounds[first] + _BLOCK, "right")) - 1, first + 1)
                texts = coder.decode(ids[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first])
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, end - first).columns, pa.array(texts, pa.string())],
                    ["doc_id", "ids", "text"])
                first = end

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, ids array<int>, text string")
