"""The tree of all conversation beginnings, with totals over every subtree.

Conversations that start with the same turns share nodes. To sum over subtrees,
the tree is cut into pieces of bounded size at few nodes. Each piece is summed by
centroid decomposition: the node that halves a piece passes the total below it
to all nodes above it, then the parts left are treated alike. The cut nodes
form a small tree, which is summed first in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import saved
from tessera.operators.ordered import sequence_window

_HASHES = range(4)
# Ids of conversations that end at one node are hashed in stretches of this span.
_STRETCH = 4096


def subtree_sums(parents: list[int], *values: list[int]) -> list[list[int]]:
    """For each node of a forest, each column of ``values`` summed over its subtree.

    Parents come before their children; -1 marks a top.
    """
    sums = [[0] * len(parents) for _ in values]
    size, part_of = [0] * len(parents), [-1] * len(parents)
    parts: list[list[int]] = []
    for node, parent in enumerate(parents):
        if parent < 0:
            part_of[node] = len(parts)
            parts.append([node])
        else:
            part_of[node] = part_of[parent]
            parts[part_of[node]].append(node)
    while parts:
        part = parts.pop()
        top = part[0]
        for node in part:
            size[node] = 1
        for node in reversed(part[1:]):
            size[parents[node]] += size[node]
        # Nodes with at least half of the part below them lie on one path.
        centroid = max((i for i, node in enumerate(part) if 2 * size[node] >= len(part)))
        above, below, centroid = part[:centroid], [part[centroid]], part[centroid]
        # A child of the centroid starts a part of its own.
        own: dict[int, list[int]] = {centroid: below}
        for node in part[len(above) + 1:]:
            parent = parents[node]
            if parent == centroid:
                own[node] = [node]
            elif parent in own:
                own[node] = own[parent]
                own[node].append(node)
            else:
                above.append(node)
                continue
            below.append(node)
        for column, result in zip(values, sums):
            total = sum(column[node] for node in below)
            node = centroid
            while node != top:
                result[node] += total
                node = parents[node]
            result[top] += total
        parts += [nodes for node, nodes in own.items() if nodes[0] == node and node != centroid]
        if above:
            parts.append(above)
    return sums


def _sum_forest(table: pa.Table) -> pa.Table:
    """Sums of ``leaves`` and ``saved`` over the subtrees of some whole pieces."""
    table = table.sort_by("depth")
    keys, pieces = table["key"].to_pylist(), table["piece"].to_pylist()
    place = {key: i for i, key in enumerate(keys)}
    parents = [-1 if key == piece else place[parent]
               for key, piece, parent in zip(keys, pieces, table["parent"].to_pylist())]
    leaves, bytes_ = subtree_sums(parents, table["leaves"].to_pylist(), table["saved"].to_pylist())
    # The parent of a piece's top is a cut node, whose id the row brings along.
    ids = table["conv_id"].to_pylist()
    above = [ids[p] if p >= 0 else cut for p, cut in zip(parents, table["cut_id"].to_pylist())]
    return pa.table({**{c: table[c] for c in ("key", "conv_id", "depth", "n_convs", "n_children")},
                     "parent_conv_id": pa.array(above, pa.int64()),
                     "n_leaves": pa.array(leaves, pa.int64()), "saved": pa.array(bytes_, pa.int64())})


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key from its stretches of ids, which follow each other."""
    key, digest = None, None
    for batch in batches:
        done = []
        for now, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if now != key:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = now, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digests(done)
    if digest:
        yield _digests([(key, digest.hexdigest())])


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()),
                                       pa.array([r[1] for r in rows], pa.string())],
                                      ["key", "ends_sha256"])


def _key(depth, sums) -> F.Column:
    return F.unhex(F.md5(F.concat_ws(",", depth, *sums)))


def _steps(turns: DataFrame) -> DataFrame:
    """Every turn with the keys of the beginnings up to it and up to the one before.

    A key is made of running sums of hashes of (position, role, text), so a very
    long conversation can be split like any other sequence.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.xxhash64(F.lit(1), role, text).alias("mark_a"),
        F.xxhash64(F.lit(2), text, role).alias("mark_b"),
        F.octet_length(text).cast("long").alias("bytes"))
    rows = sequence_window(rows, ["conv_id"], ["turn", "mark_a", "mark_b"], split_on="turn",
                           number="depth", number_from_end="left")
    hashes = [F.xxhash64("depth", "mark_a", "mark_b"), F.xxhash64("mark_b", "mark_a", "depth")]
    parts = [F.shiftrightunsigned(h, 32 * half).bitwiseAND(0xFFFFFFFF)
             for h in hashes for half in range(2)]
    rows = rows.withColumns({f"part{i}": parts[i] for i in _HASHES})
    rows = sequence_window(rows, ["conv_id"], ["depth"], split_on="depth",
                           running_sum={f"sum{i}": f"part{i}" for i in _HASHES})
    return rows.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.col("left").cast("long").alias("left"),
        "bytes", _key("depth", [F.col(f"sum{i}") for i in _HASHES]).alias("key"),
        _key(F.col("depth") - 1, [F.col(f"sum{i}") - F.col(f"part{i}") for i in _HASHES]).alias("parent"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None,
                piece_turns: int = 10_000) -> DataFrame:
    """One node for each distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; conversations are
    read by ``turn``, null first, equal turns in an order that depends on their
    content only. ``conversations`` may list further ``conv_id`` without turns. A
    null role or text is empty, rows without ``conv_id`` are left out, repeated
    rows are turns of their own, and other columns are ignored.

    Returns per node: ``conv_id`` (smallest conversation that starts so),
    ``depth`` (its number of turns; the root has 0), ``parent_conv_id``
    (``conv_id`` of the node one turn shorter), ``n_convs`` (conversations that
    start so), ``n_children``, ``n_leaves`` (childless nodes in its subtree),
    ``saved_bytes`` (text bytes that sharing saves in its subtree) and
    ``ends_sha256`` (digest of the ascending ids of conversations that end here).
    Without any conversation there is no node.

    Pieces hold about ``piece_turns`` turns, or the square root of all turns if
    that is more; so neither a piece nor the tree of cut nodes outgrows a task.
    """
    spark = turns.sparkSession
    steps = saved(_steps(turns), "turns")
    root = spark.range(1).select(_key(F.lit(0), [F.lit(0)] * 4).alias("k")).first()["k"]
    root = F.lit(bytes(root))
    everyone = steps.where("depth = 1").select("conv_id")
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
        everyone = everyone.union(listed.where("conv_id is not null")).distinct()

    nodes = steps.groupBy("key", "parent", "depth").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.min("bytes").alias("bytes"), F.sum("left").alias("weight"))
    top = everyone.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0") \
        .select(root.alias("key"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
                "n_convs", "conv_id", F.lit(0).cast("long").alias("bytes"), F.lit(0).cast("long").alias("weight"))
    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children"), F.max("weight").alias("heaviest")) \
                    .withColumnRenamed("parent", "key")
    nodes = saved(nodes.unionByName(top).join(children, "key", "left")
                       .withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")

    # A node is cut off where its weight, counted in pieces, exceeds that of each
    # child. There are at most two such nodes for each piece_turns turns.
    count = steps.count()
    piece_turns = max(piece_turns, isqrt(count))
    pieces = lambda weight: F.ceil(F.col(weight) / piece_turns)
    cut = nodes.where((F.col("depth") == 0) | (pieces("weight") > F.greatest(F.lit(1), pieces("heaviest")))
                      & F.col("heaviest").isNotNull())
    cut = saved(cut.select("key", F.col("conv_id").alias("cut_id")), "cuts")

    # A piece is named by its top, the first node on a conversation's way after a cut.
    below = F.broadcast(cut.select(F.col("key").alias("parent"), F.lit(True).alias("after_cut")))
    tops = steps.select("conv_id", "depth", "key", "parent").join(below, "parent", "left").withColumns({
        "top": F.when(F.col("after_cut"), F.col("key")), "over": F.when(F.col("after_cut"), F.col("parent"))})
    placed = sequence_window(tops, ["conv_id"], ["depth"], split_on="depth",
                             latest_non_null={"piece": "top", "anchor": "over"}) \
        .groupBy("key").agg(F.min("piece").alias("piece"), F.min("anchor").alias("anchor"))
    values = {"leaves": (F.col("n_children") == 0).cast("long"),
              "saved": (F.col("n_convs") - 1) * F.col("bytes"),
              "piece": F.coalesce("piece", "key")}
    placed = saved(nodes.join(placed, "key", "left").withColumns(values).drop("weight", "heaviest"), "placed")

    # First the tree of cut nodes, each with the total of the pieces that hang from it.
    hanging = placed.where("anchor is not null").groupBy("anchor").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).withColumnRenamed("anchor", "key")
    small = (placed.join(F.broadcast(cut), "key").select("key", "anchor", "depth", "conv_id", "n_convs", "n_children")
                   .join(hanging, "key", "left").fillna(0, ["leaves", "saved"])
                   .withColumns({"parent": F.col("anchor"), "cut_id": F.lit(None).cast("long"),
                                 "piece": F.when(F.col("anchor").isNull(), F.col("key"))}))
    result = ("key binary, conv_id long, depth long, n_convs long, n_children long, "
              "parent_conv_id long, n_leaves long, saved long")
    under = small.groupBy(F.lit("all")).applyInArrow(_sum_forest, result) \
                 .select("key", F.col("n_leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
    under = F.broadcast(saved(under, "under"))

    # Then every piece, with what lies under the cut nodes in it.
    groups = F.lit(count // piece_turns + 1)
    whole = (placed.join(under, "key", "left")
                   .join(F.broadcast(cut.withColumnRenamed("key", "parent")), "parent", "left")
                   .withColumns({"leaves": F.col("leaves") + F.coalesce("more_leaves", F.lit(0)),
                                 "saved": F.col("saved") + F.coalesce("more_saved", F.lit(0))})
                   .select("key", "parent", "piece", "depth", "conv_id", "n_convs", "n_children",
                           "leaves", "saved", "cut_id")
                   .groupBy(F.pmod(F.xxhash64("piece"), groups)).applyInArrow(_sum_forest, result))

    ends = steps.where("left = 1").select("key", "conv_id")
    if conversations is not None:
        ends = ends.union(everyone.join(steps.where("depth = 1"), "conv_id", "left_anti")
                                  .select(root.alias("key"), "conv_id"))
    stretch = F.floor(F.col("conv_id") / _STRETCH).alias("stretch")
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    ends = (ends.groupBy("key", stretch).agg(F.array_join(ids, ",").alias("ids"))
                .repartition("key").sortWithinPartitions("key", "stretch").select("key", "ids")
                .mapInArrow(_hash_lists, "key binary, ends_sha256 string"))
    return whole.join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_bytes"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
