"""Ranked word search: the best documents for each of many queries.

Documents are turned into inverted lists of the words that any query holds. A
query then works through its words, rarest first, and adds each word's share to
the scores of the documents that hold it. Once a document without any score
could no longer reach the k-th best, no further ones are taken up; those that
have a score still get every share, so all scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import saved
from tessera.llm.textblocks import LOWER, SpanHashes, text_blocks, word_spans

# Digits, letters and every byte of a character beyond ASCII.
_WORD = np.zeros(256, bool)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    _WORD[_first:_last + 1] = True

# A part of the index holds about so many entries; it fits a task many times over.
_ENTRIES = 2_000_000
# Query text that is answered in one pass over the documents.
_QUERY_BYTES = 1 << 25

_INDEX = ("doc_ids array<long>, lengths array<long>, words array<int>, bounds array<long>, "
          "places array<int>, counts array<long>")


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word; capitals A-Z count as small letters."""
    start, end, text = word_spans(data, offsets, _WORD)
    return SpanHashes(LOWER[data]).of(start, end), text


def _query_words(texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct words of all queries, sorted, and each query's as places among them."""
    per_query = [np.empty(0, np.uint64)] * len(texts)
    for first, end, data, offsets in text_blocks(pa.array(texts, pa.large_string())):
        words, text = _words(data, offsets)
        for i in range(end - first):
            per_query[first + i] = words[text == i]
    known = np.unique(np.concatenate(per_query)) if per_query else np.empty(0, np.uint64)
    return known, [np.searchsorted(known, own) for own in per_query]


def _inverted(known: np.ndarray):
    """Parts of the index, each over some thousand whole documents."""
    def part(ids: list, lengths: list, found: list) -> pa.RecordBatch:
        doc = np.concatenate([f[0] for f in found])
        word = np.concatenate([f[1] for f in found])
        count = np.concatenate([f[2] for f in found])
        order = np.argsort(word, kind="stable")
        words, bounds = np.unique(word[order], return_index=True)
        columns = [pa.concat_arrays(ids), np.concatenate(lengths), words.astype(np.int32),
                   np.append(bounds, len(word)), doc[order].astype(np.int32), count[order]]
        names = ["doc_ids", "lengths", "words", "bounds", "places", "counts"]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns],
            names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, found, rows = [], [], [], 0
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                words, text = _words(data, offsets)
                ids.append(batch.column(0)[first:end])
                lengths.append(np.bincount(text, minlength=end - first))
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                asked = known[at] == words
                entry, count = np.unique(text[asked] * len(known) + at[asked], return_counts=True)
                found.append((rows + entry // len(known), entry % len(known), count))
                rows += end - first
                if sum(len(f[0]) for f in found) >= _ENTRIES:
                    yield part(ids, lengths, found)
                    ids, lengths, found, rows = [], [], [], 0
        if rows:
            yield part(ids, lengths, found)
    return run


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], rows: int, k: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Rows with the ``k`` highest sums over ``lists``, rarest word first, and their scores.

    Each list holds the rows that a word is in, and its share of their scores.
    Rows that tie with the last of the best are all returned.
    """
    most = np.array([share.max(initial=0) for _, share in lists] + [0])
    beyond = most[::-1].cumsum()[::-1]  # what a row can still get from this list on
    score = np.zeros(rows, np.int64)
    open_ = True
    for (place, share), rest in zip(lists, beyond):
        if open_ and np.count_nonzero(score) >= k:
            # A row that only ties with the k-th best may still win by its id.
            open_ = rest >= np.partition(score, rows - k)[rows - k]
        if not open_:
            kept = score[place] > 0
            place, share = place[kept], share[kept]
        score[place] += share
    scored = np.flatnonzero(score)
    if len(scored) > k:
        least = np.partition(score, rows - k)[rows - k]
        scored = np.flatnonzero(score >= least)
    return scored, score[scored]


def _search(queries: list[np.ndarray], weight: np.ndarray, documents: int, total: int, k: int):
    """The best documents of each part of the index, by query number."""
    # Weights fall with the number of documents that hold a word.
    asked = [(number, *np.unique(own, return_counts=True)) for number, own in enumerate(queries)]
    asked = [(number, words[order := np.argsort(-weight[words], kind="stable")], times[order])
             for number, words, times in asked if len(words)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, length, words, bounds, place, count = (
                    column[row].values.to_numpy(zero_copy_only=False) if i else column[row].values
                    for i, column in enumerate(batch.columns))
                size = 25 + 75 * length * documents // total
                share = (1_000_000_000 * count) // (1000 * count + 8 * size[place])
                share *= np.repeat(weight[words], np.diff(bounds))
                where = np.full(len(weight), -1)
                where[words] = np.arange(len(words))
                found = []
                for number, own, times in asked:
                    at = where[own]
                    lists = [(place[bounds[i]:bounds[i + 1]], share[bounds[i]:bounds[i + 1]] * n)
                             for i, n in zip(at[at >= 0], times[at >= 0])]
                    best, score = best_documents(lists, len(length), k)
                    found.append((np.full(len(best), number), best, score))
                number, best, score = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number, pa.int32()), ids.take(pa.array(best)), pa.array(score)],
                    ["query", "doc_id", "score"])
    return run


def lexical_search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest word scores for each query.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``. A word is a run of letters, digits and characters beyond ASCII.
    A word held by few documents weighs more, further occurrences in a document
    add less and less, and long documents count their words for less; a word
    that a query repeats counts each time. Returns ``item_id``, ``rank`` (from
    1), ``doc_id`` and ``score``, a whole number above 0; ties go to the smaller
    ``doc_id``, null last. Each row of ``queries`` is answered on its own, also
    when its id repeats, and repeated documents are ranked one after the other.
    Null and empty texts have no words: they are never found and find nothing.
    Other columns are ignored.

    The index and the scores are split over the documents. Queries go to every
    task, about 32 MB of their text in one pass, so a larger query set means more
    passes, not more memory.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    queries = queries.select("item_id", "text")
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // _QUERY_BYTES + 1
    which = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = [_one_pass(documents, queries.where(which == i).collect(), queries.schema["item_id"], k)
             for i in range(passes)]
    result = spark.createDataFrame(
        [], f"item_id {dict(queries.dtypes)['item_id']}, rank int, doc_id long, score long")
    for part in found:
        result = result.unionByName(part) if part is not None else result
    return result


def _one_pass(documents: DataFrame, queries: list, item_id, k: int) -> DataFrame | None:
    spark = documents.sparkSession
    known, asked = _query_words([q["text"] for q in queries])
    if not len(known):
        return None
    index = saved(documents.mapInArrow(_inverted(known), _INDEX), "words")
    with_words = F.filter("lengths", lambda n: n > 0)
    documents_, total = index.select(
        F.size(with_words).alias("n"),
        F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("total")) \
        .agg(F.sum("n"), F.sum("total")).first()
    if not total:
        return None
    held = index.select(F.posexplode("words").alias("at", "word"), "bounds").groupBy("word").agg(
        F.sum(F.get("bounds", F.col("at") + 1) - F.get("bounds", "at")).alias("n")).collect()
    holders = np.zeros(len(known), np.int64)
    holders[[r["word"] for r in held]] = [r["n"] for r in held]
    weight = np.floor(1000 * np.log((2 * documents_ + 2) / (2 * holders + 1))).astype(np.int64)
    best = index.mapInArrow(_search(asked, weight, documents_, total, k),
                            "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame([(i, q["item_id"]) for i, q in enumerate(queries)],
                                  f"query int, item_id {item_id.dataType.simpleString()}")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
