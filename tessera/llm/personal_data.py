"""Personal data in whole texts: fixed patterns, and a tagger that adds to them.

The patterns find e-mail addresses, IP addresses, card numbers and phone
numbers. A character tagger learns from their spans on a sample, both as they
stand and respelled with other marks and spaces, and finds further ones written
in ways the patterns do not allow. All four kinds hold a digit or an ``@``, so the tagger reads every stretch of text near one, in
overlapping windows; each character takes its tag from the window in which it
lies most central.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.char_tagger import PAD, CharTagger, encode
from tessera.llm.storage import drawn

KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<kind:string,start:long,end:long,pattern:boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")

_WINDOW, _STEP, _MARGIN = 64, 32, 16
_TEXT_WINDOWS = 100
_NAME = _LOCAL - frozenset("._%+-")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then kind."""
    if not _SIGN.search(text):
        return []
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and symbols of the windows that cover all text near a digit or ``@``."""
    signs = np.array([m.start() for m in _SIGN.finditer(text)], np.int64)
    cells = np.unique(np.concatenate([(signs - _MARGIN) // _STEP, signs // _STEP,
                                      (signs + _MARGIN) // _STEP]))
    # A window starts a quarter before its cell, which is thus its centre.
    starts = cells * _STEP - (_WINDOW - _STEP) // 2
    symbols = np.concatenate([np.full(_WINDOW, PAD, np.int16), encode(text),
                              np.full(2 * _WINDOW, PAD, np.int16)])
    return starts, symbols[starts[:, None] + np.arange(_WINDOW) + _WINDOW]


def _respell(kind: str, part: str, rng: random.Random) -> str:
    """The same address or number in a way that people write but no pattern allows."""
    if kind == "email":
        return part.replace("@", rng.choice([" @ ", "@ ", " @", "[@]", "(@)"]))
    if kind == "ip":
        return part.replace(".", rng.choice([" . ", "[.]", "(.)", ". "]))
    digits = re.sub("[^0-9]", "", part)
    if kind == "card":
        return rng.choice([".", "/", "  ", "_", " - "]).join(re.findall("[0-9]{1,4}", digits))
    mark = rng.choice(["/", " / ", " ", "-", "."])
    groups = mark.join([digits[:-10] or "1", digits[-10:-7], digits[-7:-4], digits[-4:]])
    return rng.choice(["+", "00", "00", "+ "]) + groups


def respelled(text: str, spans: list[tuple[str, int, int]], rng: random.Random
              ) -> tuple[str, list[tuple[str, int, int]]]:
    """``text`` with every span written in another way, and where the spans are then."""
    parts, moved, done, length = [], [], 0, 0
    for kind, start, end in spans:
        if start < done:
            continue
        new = _respell(kind, text[start:end], rng)
        length += start - done
        moved.append((kind, length, length + len(new)))
        parts += [text[done:start], new]
        length, done = length + len(new), end
    return "".join([*parts, text[done:]]), moved


def _tag_row(text: str, spans: list[tuple[str, int, int]], starts: np.ndarray) -> np.ndarray:
    tags = np.zeros(len(text) + 3 * _WINDOW, np.int8)
    for kind, start, end in spans:
        tags[start + _WINDOW:end + _WINDOW] = KINDS.index(kind) + 1
    return tags[starts[:, None] + np.arange(_WINDOW) + _WINDOW]


def learn_tagger(documents: DataFrame, sample_rows: int = 1500) -> CharTagger | None:
    """Train on the pattern spans of at most ``sample_rows`` texts, also respelled.

    Texts are drawn by hash among those with a digit or ``@``; each gives at most
    ``_TEXT_WINDOWS`` windows, evenly spread over its length, and as many again
    with its spans written in other ways. Without any span there is nothing to
    learn and the result is None.
    """
    signed = documents.select("text").where(F.col("text").rlike("[0-9@]"))
    return train_tagger(row["text"] for row in drawn(signed, "text", sample_rows).toLocalIterator())


def train_tagger(texts: Iterable[str]) -> CharTagger | None:
    """The tagger that ``learn_tagger`` gets from these texts."""
    pairs, rng = [], random.Random(11)
    for text in texts:
        spans = pattern_spans(text)
        for written, places in [(text, spans), respelled(text, spans, rng)][:2 if spans else 1]:
            starts, windows = _windows(written)
            some = np.unique(np.linspace(0, len(starts) - 1, min(len(starts), _TEXT_WINDOWS)).astype(int))
            pairs.append((windows[some], _tag_row(written, places, starts[some])))
    if not any(tags.any() for _, tags in pairs):
        return None
    return CharTagger(np.concatenate([w for w, _ in pairs]),
                      np.concatenate([t for _, t in pairs]), len(KINDS) + 1)


def _plausible(kind: str, part: str) -> bool:
    """Whether a tagged part can be what it is taken for."""
    digits = re.sub("[^0-9]", "", part)
    if kind == "email":
        return re.search(r"[^\W_].*@.*[^\W_]\.[^\W_]", part) is not None
    if re.search(r"[^\W\d_]", part):
        return False
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn(digits)
    if kind == "phone":  # without a sign of a country it may be any number
        return 9 <= len(digits) <= 15 and part.startswith(("+", "00"))
    numbers = re.findall("[0-9]+", part)
    return len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers)


def _tagged_spans(text: str, starts: np.ndarray, tags: np.ndarray) -> list[tuple[str, int, int]]:
    """Runs of one tag over the centres of all windows, where they are plausible."""
    edge = (_WINDOW - _STEP) // 2
    places = (starts[:, None] + np.arange(edge, edge + _STEP)).ravel()
    tags = tags[:, edge:edge + _STEP].ravel()
    inside = (places >= 0) & (places < len(text)) & (tags > 0)
    places, tags = places[inside], tags[inside]
    if not len(places):
        return []
    cuts = np.flatnonzero((np.diff(places) != 1) | (np.diff(tags) != 0)) + 1
    found = []
    for run, tag in zip(np.split(places, cuts), np.split(tags, cuts)):
        start, end = int(run[0]), int(run[-1]) + 1
        while start and text[start - 1] in _NAME:  # never part of a word or number
            start -= 1
        while end < len(text) and text[end] in _NAME:
            end += 1
        kind = KINDS[tag[0] - 1]
        if _plausible(kind, text[start:end]) and (not found or start >= found[-1][2]):
            found.append((kind, start, end))
    return found


def all_spans(texts: list[str], tagger: CharTagger | None, batch: int = 512
              ) -> list[list[tuple[str, int, int, bool]]]:
    """Per text the pattern spans, and the tagger's where no pattern span is."""
    result = [[(*s, True) for s in pattern_spans(t)] for t in texts]
    if tagger is None:
        return result
    for i, text in enumerate(texts):
        if not _SIGN.search(text):
            continue
        starts, windows = _windows(text)
        tags = np.concatenate([tagger.decode(windows[j:j + batch])
                               for j in range(0, len(windows), batch)])
        taken = np.zeros(len(text) + 1, bool)
        for _, start, end, _ in result[i]:
            taken[start:end] = True
        more = [(*s, False) for s in _tagged_spans(text, starts, tags)
                if not taken[s[1]:s[2]].any()]
        result[i] = sorted(result[i] + more, key=lambda s: (s[1], KINDS.index(s[0])))
    return result


def _texts(column: pa.Array) -> list[str]:
    return [t or "" for t in column.to_pylist()]


def find_personal_data(documents: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """(doc_id, spans) for every row of ``documents``.

    Spans are in code points, end exclusive, ordered by start and kind;
    ``pattern`` tells whether a pattern or the tagger found it. A null or empty
    text has none; repeated rows each get a row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                   ("end", pa.int64()), ("pattern", pa.bool_())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "pattern"), s)) for s in row]
                     for row in all_spans(_texts(batch.column(1)), tagger)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()),
                                              pa.array(spans, kind)], ["doc_id", "spans"])
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id long, spans {SPANS}")


def redact(documents: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """``documents`` with each span in ``text`` replaced by its kind, as ``[EMAIL]``.

    All columns stay; a null text stays null. Of overlapping spans the first
    gives the name and the whole overlap goes.
    """
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for i, spans in enumerate(all_spans([t or "" for t in texts], tagger)):
                parts, done = [], 0
                for kind, start, end, _ in spans:
                    if start >= done:
                        parts += [texts[i][done:start], f"[{kind.upper()}]"]
                    done = max(done, end)
                if parts:
                    texts[i] = "".join([*parts, texts[i][done:]])
            yield batch.set_column(place, batch.schema.field(place),
                                   pa.array(texts, batch.schema.field(place).type))
    return documents.mapInArrow(run, documents.schema)
