"""Removal of repeated passages, decided on the bytes of whole texts.

A passage is a string of ``LENGTH`` bytes. Each one has an anchor, the
``ANCHOR`` bytes inside it with the smallest hash, so equal passages have equal
anchors at equal places, wherever they occur. Neighbouring passages with the
same anchor form a piece of text. Pieces meet by anchor:

* a piece that occurs whole more than once is kept where it comes first;
* first pieces that share an anchor but differ go into a suffix array over
  their words, which brings equal passages next to each other;
* where very many different pieces share an anchor, as around a common line,
  they are dealt out by the hashes of their passages instead, so no task holds
  them all.

Only anchors and such pieces are shuffled, never all passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import saved
from tessera.llm.suffix_array import suffix_array
from tessera.llm.textblocks import SpanHashes, mix, text_blocks

LENGTH = 100
ANCHOR = 40
_WINDOW = LENGTH - ANCHOR + 1
_SHARD_BYTES = 1 << 20
_NO_ID = -(1 << 63)
# An anchor is crowded if one block has more than _BLOCK_PIECES different pieces
# for it, or all blocks together more than _MOST_PIECES.
_BLOCK_PIECES = 16
_MOST_PIECES = 1 << 13
_CROWDED = -(1 << 62)   # as a content: tells that the anchor is crowded
_APART = -(1 << 61)     # up to this: a piece of a crowded anchor, sent by itself
_U = np.uint64


def _anchors(data: np.ndarray, offsets: np.ndarray, hashes: SpanHashes):
    """Start, end and anchor of each piece: all passages that share one anchor."""
    spots = np.arange(max(len(data) - ANCHOR + 1, 0))
    grams = hashes.of(spots, spots + ANCHOR)
    # The smallest hash of a window wins, the last one among equals.
    bits = _U(int(len(data)).bit_length())
    low = (_U(1) << bits) - _U(1)
    least, width = (grams >> bits << bits) | (low - spots.astype(np.uint64)), 1
    while width < _WINDOW:
        step = min(width, _WINDOW - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = np.zeros(len(data) + 1, np.int64)
    long = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside) > 0)
    anchor = (low - (least[starts] & low)).astype(np.int64)
    first = np.ones(len(starts), bool)
    first[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(starts) != 1)
    at = np.flatnonzero(first)
    return (starts[at], starts[np.append(at[1:], len(starts)) - 1] + LENGTH if len(at) else at,
            anchor[at], grams)


def _later_copies(gram, content, doc, tag, start) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by anchor and content; in it, where a content begins and what repeats it."""
    order = np.lexsort((start, tag, doc, content, gram))
    gram, content, doc, tag, start = (c[order] for c in (gram, content, doc, tag, start))
    begins = np.ones(len(order), bool)
    begins[1:] = (gram[1:] != gram[:-1]) | (content[1:] != content[:-1])
    first = np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))
    return order, begins, (doc != doc[first]) | (tag != tag[first]) | (start != start[first])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, content, doc_id, tag, start) of every piece.

    ``content`` identifies the piece's bytes and holds its length and the place
    of its anchor in the low 12 bits. What surely repeats is settled before the
    shuffle: ranges covered by later copies of a piece of the same block, and
    texts that the task has already sent under a smaller id. They give one row
    each, with minus their length. Of a crowded anchor's pieces only the first
    few are sent under the anchor, with a row that says so; the others are dealt
    out by content.
    """
    seen: dict[tuple[int, int], int] = {}
    for batch in batches:
        ids, tags = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for row, stop, data, offsets in text_blocks(batch.column(2)):
            hashes = SpanHashes(data)
            start, end, anchor, grams = _anchors(data, offsets, hashes)
            doc = np.searchsorted(offsets, start, "right") - 1
            content = mix(hashes.of(start, end) + (anchor - start).astype(np.uint64))
            content = ((content >> _U(13) << _U(12)).astype(np.int64)
                       | (end - start - LENGTH) * 64 + anchor - start)
            whole = hashes.of(offsets[:-1], offsets[1:]).tolist()
            sizes = np.diff(offsets)
            copy = np.zeros(stop - row, bool)
            for i in np.flatnonzero(sizes >= LENGTH):
                key, own = (whole[i], int(sizes[i])), int(ids[row + i])
                if seen.get(key, own + 1) < own:
                    copy[i] = True
                else:
                    seen[key] = own
            copies = np.flatnonzero(copy)
            fresh = ~copy[doc]
            doc, start, end, content = doc[fresh], start[fresh], end[fresh], content[fresh]
            gram = grams[anchor[fresh]].view(np.int64)
            order, begins, later = _later_copies(gram, content, ids[doc + row], tags[doc + row],
                                                 start - offsets[doc])
            number = np.cumsum(begins)
            opens = np.ones(len(order), bool)
            opens[1:] = gram[order[1:]] != gram[order[:-1]]
            number -= number[np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))]
            crowded = order[begins & (number == _BLOCK_PIECES)]
            marked = gram[crowded]
            apart = order[number >= _BLOCK_PIECES]
            gram[apart] = mix((gram[apart] ^ content[apart]).view(_U)).view(np.int64)
            content[apart] = _APART - (content[apart] & 4095)
            repeats = np.sort(order[later])
            opens = np.ones(len(repeats), bool)
            opens[1:] = ((doc[repeats[1:]] != doc[repeats[:-1]])
                         | (start[repeats[1:]] > end[repeats[:-1]]))
            opens = np.flatnonzero(opens)
            from_, to = repeats[opens], repeats[np.append(opens[1:], len(repeats)) - 1] \
                if len(opens) else repeats
            sent = np.sort(order[~later])
            holder = np.concatenate([doc[sent], doc[from_], copies, doc[crowded]]) + row
            settled = np.concatenate([end[to] - start[from_], sizes[copies]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([gram[sent], mix(start[from_].astype(np.uint64)).view(np.int64),
                                          ids[copies + row], marked])),
                 pa.array(np.concatenate([content[sent], -settled,
                                          np.full(len(crowded), _CROWDED)])),
                 pa.array(ids[holder]), pa.array(tags[holder]),
                 pa.array(np.concatenate([(start - offsets[doc])[sent], (start - offsets[doc])[from_],
                                          np.zeros(len(copies) + len(crowded), np.int64)]))],
                ["gram", "content", "doc_id", "tag", "start"])


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of all pieces with one anchor: later copies go, differing first ones stay open.

    Works on one shuffle partition, which holds every piece of its anchors but
    those sent apart. ``gram`` is null for what is decided, ``anchor`` is -1 for
    open pieces of a crowded anchor.
    """
    table = [b for b in batches if b.num_rows]
    if not table:
        return
    gram, content, doc, tag, start = (
        np.concatenate([b.column(i).to_numpy() for b in table]) for i in range(5))
    order, new_content, later = _later_copies(gram, content, doc, tag, start)
    gram, content, doc, tag, start = (c[order] for c in (gram, content, doc, tag, start))
    new_gram = np.ones(len(gram), bool)
    new_gram[1:] = gram[1:] != gram[:-1]
    mark, apart = content == _CROWDED, (content <= _APART) & (content > _CROWDED)
    later = (later | (content < 0)) & ~mark & ~apart
    group = np.cumsum(new_gram) - 1
    first = new_content & (content >= 0)
    count = np.bincount(group, first)[group]
    crowded = (np.bincount(group, mark)[group] > 0) | (count > _MOST_PIECES)
    pick = np.flatnonzero(later | apart | first & (crowded | (count > 1)))
    code = np.where(apart, _APART - content, content & 4095)
    size = np.where(later & (content < 0), -content, LENGTH + (code >> 6))
    anchor = np.where(apart | crowded, -1, code & 63)
    yield pa.RecordBatch.from_arrays(
        [pa.array(gram[pick], mask=later[pick]), pa.array(doc[pick]), pa.array(tag[pick]),
         pa.array(start[pick]), pa.array((start + size)[pick]),
         pa.array(anchor[pick].astype(np.int32))],
        ["gram", "doc_id", "tag", "start", "end", "anchor"])


def _passages(pieces: list[tuple]) -> list[np.ndarray]:
    """Hash, doc_id, tag and start of each distinct passage of (doc_id, tag, start, bytes).

    Of passages that repeat in these pieces all copies stay out but the first;
    they follow with a start of minus one less than their own.
    """
    doc, tag, start, texts = zip(*pieces)
    sizes = np.array([len(t) for t in texts])
    passages = sizes - LENGTH + 1
    piece = np.repeat(np.arange(len(texts)), passages)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(passages) - passages, passages)
    at = (np.cumsum(sizes) - sizes)[piece] + within
    key = SpanHashes(np.frombuffer(b"".join(texts), np.uint8)).of(at, at + LENGTH).view(np.int64)
    doc, tag, start = (np.array(c, np.int64)[piece] for c in (doc, tag, start))
    start += within
    order, begins, later = _later_copies(key, np.zeros(len(key), np.int64), doc, tag, start)
    keep = order[begins | later]
    start[order[later]] = -1 - start[order[later]]
    # What is decided needs no company, so it is dealt out evenly.
    key[order[later]] = mix((key ^ doc ^ start).view(_U)).view(np.int64)[order[later]]
    return [c[keep] for c in (key, doc, tag, start)]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each open piece; for crowded anchors the hashes of its passages."""
    names = ["gram", "doc_id", "tag", "start", "anchor", "bytes"]

    def hashed(pieces: list[tuple]) -> pa.RecordBatch:
        found = _passages(pieces)
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, found), pa.array(np.full(len(found[0]), -1)),
             pa.nulls(len(found[0]), pa.binary())], names)

    for batch in batches:
        rows, crowded = [], []
        for doc, tag, text, open_ in zip(*(c.to_pylist() for c in batch.columns)):
            for p in open_:
                piece = text[p["start"]:p["end"]]
                if p["anchor"] < 0:
                    crowded.append((doc, tag, p["start"], piece))
                else:
                    rows.append((p["gram"], doc, tag, p["start"], p["anchor"], piece))
            if len(crowded) > _MOST_PIECES:
                yield hashed(crowded)
                crowded = []
        if crowded:
            yield hashed(crowded)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6,
                                            [pa.int64()] * 5 + [pa.binary()])], names)


def repeated_starts(pieces: list[bytes], anchors: np.ndarray, rank: np.ndarray) -> list[np.ndarray]:
    """Per piece the starts of passages that also occur in a piece of lower rank.

    ``anchors`` are the pieces' anchor places; ``rank`` orders the pieces.
    Pieces are joined by a byte that no text has and cut into words, at their
    anchors too. The suffix array sorts all words by what follows. A passage
    that starts inside a word is told by the bytes up to the next word and by
    the run of suffixes that agree with it on the rest.
    """
    blob = b"\xff".join([*pieces, b"\xff" * LENGTH])
    data = np.frombuffer(blob, np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes + 1) - sizes - 1
    spots = begins + anchors
    cuts = np.unique(np.concatenate([
        begins, spots, begins + sizes, np.flatnonzero((data == 32) | (data == 10)) + 1]))
    ends = np.append(cuts[1:], len(data))
    words = [blob[a:b] for a, b in zip(cuts.tolist(), ends.tolist())]
    names = {w: i for i, w in enumerate(sorted(set(words)))}
    order = suffix_array(np.array([names[w] for w in words]))
    hashes = SpanHashes(np.concatenate([data, np.full(LENGTH, 255, np.uint8)]))
    a, b = cuts[order[:-1]], cuts[order[1:]]
    common = np.zeros(len(a), np.int64)
    for step in (64, 32, 16, 8, 4, 2, 1):
        longer = np.minimum(common + step, LENGTH)
        common = np.where(hashes.of(a, a + longer) == hashes.of(b, b + longer), longer, common)
    common = np.append(0, common)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))

    passages = sizes - LENGTH + 1
    piece = np.repeat(np.arange(len(pieces)), passages)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(passages) - passages, passages)
    start = begins[piece] + within
    word = np.searchsorted(cuts, start, "right") - (start == spots[piece])
    before = cuts[word] - start
    run = np.empty(len(start), np.int64)
    for length in np.unique(before):
        runs = np.cumsum(common < LENGTH - length)
        own = before == length
        run[own] = runs[place[word[own]]]
    key = mix(hashes.of(start, cuts[word]) + mix((run * 128 + before).astype(np.uint64)))
    sort = np.lexsort((rank[piece], key))
    again = np.zeros(len(start), bool)
    again[sort[1:]] = key[sort][1:] == key[sort][:-1]
    return np.split(np.where(again, within, -1), np.cumsum(passages)[:-1])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated byte ranges among open pieces and passages.

    Rows arrive sorted by anchor or passage, then by document and start.
    """
    rows: list[tuple] = []
    first = np.empty((4, 0), np.int64)  # of the passage that the last batch ended with

    def decided(part: list[tuple]) -> pa.RecordBatch:
        _, doc, tag, start, anchor, pieces = zip(*part)
        rank = np.empty(len(part), np.int64)
        rank[np.lexsort((start, tag, doc))] = np.arange(len(part))
        found = []
        for i, starts in enumerate(repeated_starts(list(pieces), np.array(anchor), rank)):
            starts = starts[starts >= 0]
            for run in np.split(starts, np.flatnonzero(np.diff(starts) != 1) + 1):
                if len(run):
                    found.append((doc[i], tag[i], start[i] + int(run[0]),
                                  start[i] + int(run[-1]) + LENGTH))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 4)],
            ["doc_id", "tag", "start", "end"])

    size = 0
    for batch in batches:
        single = pc.less(batch.column(4), 0)
        alone = batch.filter(single)
        if alone.num_rows:
            table = np.concatenate([first, [alone.column(i).to_numpy() for i in range(4)]], axis=1)
            begins = np.ones(table.shape[1], bool)
            begins[1:] = table[0, 1:] != table[0, :-1]
            lead = table[:, np.maximum.accumulate(np.where(begins, np.arange(len(begins)), 0))]
            settled = table[3] < 0
            again = settled | (table[1:] != lead[1:]).any(axis=0)
            again[:first.shape[1]] = False
            first = lead[:, -1:]
            _, doc, tag, start = table[:, again]
            start = np.where(start < 0, -1 - start, start)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (doc, tag, start, start + LENGTH))],
                                             ["doc_id", "tag", "start", "end"])
        for row in zip(*(c.to_pylist() for c in batch.filter(pc.invert(single)).columns)):
            if rows and row[:4] == rows[-1][:4]:
                continue  # a row repeated whole is one document
            if size > _SHARD_BYTES and row[0] != rows[-1][0]:
                yield decided(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[5])
    if rows:
        yield decided(rows)


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, starts, ends in zip(*(c.to_pylist() for c in batch.columns[1:])):
            text, kept, done, removed, spans = text or b"", [], 0, 0, 0
            open_from = None
            for start, end in sorted(zip(starts or [], ends or [])):
                if open_from is None or start > done:
                    kept.append(text[done:start])
                    spans += 1
                    open_from, done = start, start
                removed += max(end - done, 0)
                done = max(done, end)
            kept.append(text[done:])
            rows.append((len(text), removed, spans, b"".join(kept)))
        kinds = [pa.int64()] * 3 + [pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """(doc_id, tag, start, end): byte ranges covered by repeated passages.

    ``documents`` has ``doc_id``, ``tag`` (checksum of the text, which tells
    rows with one id apart) and ``text`` as binary.
    """
    judged = saved(
        documents.select("doc_id", "tag", "text")
                 .mapInArrow(_pieces, "gram long, content long, doc_id long, tag long, start long")
                 .repartition("gram")
                 .mapInArrow(_judge, "gram long, doc_id long, tag long, start long, end long, anchor int"),
        "judged")
    open_ = (judged.where("gram is not null").groupBy("doc_id", "tag")
                   .agg(F.collect_list(F.struct("gram", "start", "end", "anchor")).alias("open")))
    again = (documents.join(open_, ["doc_id", "tag"]).select("doc_id", "tag", "text", "open")
                      .mapInArrow(_cut, "gram long, doc_id long, tag long, start long, anchor long, "
                                        "bytes binary")
                      .repartition("gram").sortWithinPartitions("gram", "doc_id", "tag", "start")
                      .mapInArrow(_compare, "doc_id long, tag long, start long, end long"))
    return judged.where("gram is null").select("doc_id", "tag", "start", "end").union(again)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove every byte covered by a passage that also starts earlier.

    ``documents`` has ``doc_id`` and ``text``. Earlier means in a document with
    a smaller id, or sooner in the same one; passages never cross documents and
    are judged on the input. Returns one row per input row: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the
    UTF-8 bytes that stay (a removed run can begin or end inside a character).
    A null text is empty, a null id comes first. A row repeated
    whole is one document and gets the same result each time; different texts
    under one id are ordered by checksum.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"),
                            F.crc32(text).alias("tag"), text.alias("text"))
    ranges = (repeated_ranges(rows).groupBy("doc_id", "tag")
              .agg(F.collect_list(F.struct("start", "end")).alias("ranges")))
    return (rows.join(ranges, ["doc_id", "tag"], "left")
                .select(F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "text",
                        F.col("ranges.start").alias("starts"), F.col("ranges.end").alias("ends"))
                .mapInArrow(_keep_rest, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                        "kept binary"))
