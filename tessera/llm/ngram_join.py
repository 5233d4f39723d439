"""Exact Jaccard join of documents on word shingles, by vertical partitioning.

All shingles have one global order, rare ones first. Documents with equal
shingle sets form one class. Two classes can only be similar enough if they
share a shingle among the first few of both (their prefixes), and only if
enough of both sets comes after the first one they share, so prefixes alone find
the candidate pairs. The global order is cut at pivots into fragments that hold
equally many shingles of all documents: each fragment counts the overlap of its
part of both sets on its own, and the partial overlaps are summed per pair.

A large group of near copies is not expanded into all pairs: each class is
compared with a few leaders among those it shares prefix shingles with, and
only classes that are still in different components are compared pair by pair.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.storage import saved
from tessera.llm.textblocks import mix, shingle_sets, text_blocks

# Words are what stands between ASCII white space.
IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False

# The global order ranks shingles by how many documents have them, counted in
# this many slots by hash; ranks are those of the slots. Fixed at any input size:
# 4 MB, sent to every task.
ORDER_SLOTS = 1 << 20
_CHUNKS = 32
_FRAGMENTS = 2
_FRAGMENT_COLUMNS = [f"fragment_{i}" for i in range(_FRAGMENTS)]
_LEADERS = 8
_SIGNATURE = ["doc_id", "text_key", "class", "n_shingles", "chunk", "counts"]


def _class_of(grams: np.ndarray) -> int:
    """Signed 64-bit identity of a shingle set."""
    total = np.add.reduce(mix(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5)), dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def _signatures(width: int):
    """Per document its class and set size; per task the counts of the order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ORDER_SLOTS, np.int64)
        for batch in batches:
            ids, sizes, classes = batch.column(0), [], []
            for _, _, data, offsets in text_blocks(batch.column(2)):
                sets = list(shingle_sets(data, offsets, IS_WORD, width))
                sizes += [len(s) for s in sets]
                classes += [_class_of(s) if len(s) else None for s in sets]
                grams = np.concatenate(sets)
                counts += np.bincount((grams % np.uint64(ORDER_SLOTS)).astype(np.int64),
                                      minlength=ORDER_SLOTS)
            none = pa.nulls(len(ids))
            yield pa.RecordBatch.from_arrays(
                [ids, batch.column(1), pa.array(classes, pa.int64()), pa.array(sizes, pa.int64()),
                 none.cast(pa.int32()), none.cast(pa.binary())], _SIGNATURE)
        parts = [zlib.compress(c.tobytes(), 1) for c in np.split(counts, _CHUNKS)]
        none = pa.nulls(_CHUNKS, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, none, pa.array(range(_CHUNKS), pa.int32()),
             pa.array(parts, pa.binary())], _SIGNATURE)
    return run


def _add_counts(chunk: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(zlib.decompress(c), np.int64) for c in chunk["counts"])
    return pd.DataFrame({"chunk": chunk["chunk"][:1], "counts": [total.tobytes()]})


def _global_order(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each slot, rare ones first, and the ranks at which fragments begin."""
    slots = np.argsort(counts, kind="stable")
    ranks = np.empty(len(counts), np.int32)
    ranks[slots] = np.arange(len(counts), dtype=np.int32)
    held = np.cumsum(counts[slots])
    return ranks, np.searchsorted(held, held[-1] * np.arange(1, _FRAGMENTS) / _FRAGMENTS)


def _prefixes(width: int, percent: int, order):
    """(gram, class, n, rest) for the first shingles of each distinct set of a task.

    ``rest`` counts the shingles of the set from this one on. Sets that a task has already sent are not sent again, which combines
    copies before the shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, seen = order.value[0], set()
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                grams, classes, sizes = [np.empty(0, np.uint64)], [], []
                rest = [np.empty(0, np.int64)]
                for s in shingle_sets(data, offsets, IS_WORD, width):
                    if not len(s) or (c := _class_of(s)) in seen:
                        continue
                    seen.add(c)
                    rank = ranks[(s % np.uint64(ORDER_SLOTS)).astype(np.int64)]
                    keep = len(s) - (percent * len(s) + 99) // 100 + 1
                    grams.append(s[np.argsort(rank, kind="stable")[:keep]])
                    rest.append(len(s) - np.arange(keep))
                    classes.append(c)
                    sizes.append(len(s))
                lengths = [len(g) for g in grams[1:]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(grams).view(np.int64)),
                     pa.array(np.repeat(np.array(classes, np.int64), lengths)),
                     pa.array(np.repeat(np.array(sizes, np.int64), lengths)),
                     pa.array(np.concatenate(rest))],
                    ["gram", "class", "n", "rest"])
    return run


def _segments(width: int, order):
    """Each set cut at the pivots of the global order, a column for each fragment."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, pivots = order.value
        fragment = np.searchsorted(pivots, ranks, side="right").astype(np.int8)
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                sets = list(shingle_sets(data, offsets, IS_WORD, width))
                columns = [batch.column(0)[first:end]]
                cuts = [fragment[(s % np.uint64(ORDER_SLOTS)).astype(np.int64)] for s in sets]
                for f in range(_FRAGMENTS):
                    parts = [s[cut == f].view(np.int64) for s, cut in zip(sets, cuts)]
                    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                                            pa.array(np.concatenate(parts))))
                yield pa.RecordBatch.from_arrays(columns, ["class", *_FRAGMENT_COLUMNS])
    return run


def _linked(segments: DataFrame, classes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` whose classes a and b have whole sets similar enough.

    Fragments are compared one after the other, so that only one of them is in
    the shuffle at a time.
    """
    overlaps = []
    for name in _FRAGMENT_COLUMNS:
        part = segments.select("class", name)
        overlaps.append(saved(
            pairs.join(part.toDF("a", "grams_a"), "a").join(part.toDF("b", "grams_b"), "b")
                 .select(*pairs.columns,
                         F.size(F.array_intersect("grams_a", "grams_b")).alias("both")), "overlaps"))
    size = classes.select("class", "n")
    return (reduce(DataFrame.union, overlaps).groupBy(*pairs.columns).agg(F.sum("both").alias("both"))
            .join(size.toDF("a", "n_a"), "a").join(size.toDF("b", "n_b"), "b")
            .where(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both")))
            .select(*pairs.columns))


def ngram_join(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are similar.

    ``documents`` has ``doc_id`` (long) and ``text``; other columns are not
    used. Two documents link when the shared part of their shingle sets is at
    least ``percent`` hundredths of the union. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (size of the set), ``component_id``, the
    smallest ``doc_id`` reachable by links, its own included, ``text_key``
    (xxhash64 of the text) and ``group``, which tells groups apart even where
    their smallest ids are equal; it is null for texts without shingles. Null or
    wordless texts have no shingles and link with nothing. Rows that repeat a
    ``doc_id`` each get their own row; a null ``doc_id`` is never a smallest
    one unless all of the group are null.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.xxhash64("text").alias("text_key"), "text")
    found = saved(texts.mapInArrow(
        _signatures(width), "doc_id long, text_key long, class long, n_shingles long, "
                            "chunk int, counts binary"), "signatures")
    counts = np.zeros(ORDER_SLOTS, np.int64)
    for row in (found.where("chunk is not null").select("chunk", "counts").groupBy("chunk")
                     .applyInPandas(_add_counts, "chunk int, counts binary").toLocalIterator()):
        step = ORDER_SLOTS // _CHUNKS
        counts[row["chunk"] * step:(row["chunk"] + 1) * step] = np.frombuffer(row["counts"], np.int64)
    order = spark.sparkContext.broadcast(_global_order(counts))

    signatures = found.where("chunk is null").drop("chunk", "counts")
    classes = saved(signatures.where("class is not null").groupBy("class")
                              .agg(F.min("doc_id").alias("holder"), F.max("n_shingles").alias("n"),
                                   F.min(F.struct("text_key", "doc_id")).alias("text")),
                    "classes")
    together = Window.partitionBy("gram")
    shared = saved(
        texts.select("text").mapInArrow(_prefixes(width, percent, order),
                                        "gram long, class long, n long, rest long")
             .withColumns({"least": F.min("class").over(together),
                           "most": F.max("class").over(together)})
             .where("least <> most").select("gram", "class", "n", "rest").distinct(), "shared")

    # The sets of all classes that may link, cut once for every comparison. Ids
    # may repeat or be null, so a class finds its text by the text's hash too.
    wanted = classes.join(shared.select("class").distinct(), "class") \
                    .select("class", F.col("text.text_key").alias("key"),
                            F.col("text.doc_id").alias("id"))
    segments = saved(
        texts.join(wanted, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")))
             .dropDuplicates(["class"]).select("class", "text")
             .mapInArrow(_segments(width, order), ", ".join(
                 ["class long", *[f"{c} array<long>" for c in _FRAGMENT_COLUMNS]])),
        "segments")

    # Two sets whose first common shingle this is share at most what follows it.
    enough = lambda rest, both: (100 + percent) * rest >= percent * both
    split = (F.col("part_a") != F.col("part_b")) \
        & enough(F.least("rest_a", "rest_b"), F.col("n_a") + F.col("n_b"))

    def apart(part: DataFrame) -> DataFrame:
        """Shared shingles whose classes are not all in one component yet."""
        return saved(
            shared.join(part, "class", "left").withColumn("part", F.coalesce("part", "class"))
                  .withColumns({"least": F.min("part").over(together),
                                "most": F.max("part").over(together)})
                  .where("least <> most").select("gram", "class", "n", "rest", "part"), "apart")

    def with_leader(rows: DataFrame, leader) -> DataFrame:
        """Each class beside the leader of each of its shingles."""
        leaders = rows.groupBy("gram").agg(leader.alias("c")).select(
            "gram", F.col("c.class").alias("a"), F.col("c.n").alias("n_a"),
            F.col("c.rest").alias("rest_a"), F.col("c.part").alias("part_a"))
        return rows.toDF("gram", "b", "n_b", "rest_b", "part_b", *rows.columns[5:]) \
                   .join(leaders, "gram").where(split)

    # First one comparison a class, with the most central class it meets: the
    # one whose prefix is shared most (an edited copy has shingles of its own).
    weight = shared.groupBy("class").agg((F.count("*") / F.max("n")).alias("weight"))
    rows = shared.withColumn("part", F.col("class")).join(weight, "class") \
                 .select("gram", "class", "n", "rest", "part", "weight")
    pairs = (with_leader(rows, F.max(F.struct("weight", "class", "n", "rest", "part")))
             .groupBy("a", "b").agg(F.count("*").alias("common"))
             .groupBy("b").agg(F.max_by("a", F.struct("common", "a")).alias("a")).select("a", "b"))
    tried = saved(pairs, "pairs")
    links = saved(_linked(segments, classes, tried, percent), "links")

    # Then with a few leaders drawn at random, which joins up groups in which
    # no class is close to all others.
    rows = apart(links.select(F.col("b").alias("class"), F.col("a").alias("part")))
    draw = F.struct(F.xxhash64("class", F.col("gram") % _LEADERS), "class", "n", "rest", "part")
    pairs = saved(with_leader(rows, F.min(draw))
                  .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .distinct(), "pairs")
    links = links.union(saved(_linked(segments, classes, pairs, percent), "links"))
    tried = tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).union(pairs)

    # Last, all pairs that share a shingle and are still in different components.
    # The smaller set of a pair must have the shingle so early that even a set of
    # its own size could be similar. That leaves out a passage that fills most of
    # many short texts, which would otherwise pair them all.
    parts = saved(components(links).toDF("class", "part"), "parts")
    rows = apart(parts)
    smaller = rows.where(enough(F.col("rest"), 2 * F.col("n"))) \
                  .toDF("gram", "a", "n_a", "rest_a", "part_a")
    larger = rows.toDF("gram", "b", "n_b", "rest_b", "part_b")
    pairs = saved(smaller.join(larger, "gram")
                         .where(split & (F.struct("n_a", "a") < F.struct("n_b", "b")))
                         .select("a", "b", "part_a", "part_b").distinct()
                         .join(tried.union(tried.select("b", "a")), ["a", "b"], "left_anti"), "pairs")
    # Only whole components are left to join up, not their members.
    more = _linked(segments, classes, pairs, percent)
    group = components(more.select(F.col("part_a").alias("a"), F.col("part_b").alias("b")))
    grouped = (classes.join(parts, "class", "left")
                      .withColumn("part", F.coalesce("part", "class"))
                      .join(group.toDF("part", "group"), "part", "left")
                      .withColumn("group", F.coalesce("group", "part")))
    smallest = grouped.groupBy("group").agg(F.min("holder").alias("component_id"))
    named = grouped.join(smallest, "group").select("class", "component_id", "group")
    return (signatures.join(named, "class", "left")
                      .select("doc_id", "n_shingles",
                              F.coalesce("component_id", "doc_id").alias("component_id"),
                              "text_key", "group"))
