"""Connected components of a distributed edge list, in DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node on an edge of ``edges`` (columns a, b).

    ``component`` is the smallest node it can reach. Each round every node
    moves onto the node at most two steps away that comes first in a random
    order drawn anew for the round, and the edges move along. A star collapses
    in one round, and any graph, long chains included, shrinks by a constant
    factor a round on average. Only minima per node are aggregated, so a
    node with very many edges is combined before the shuffle. Edges with a
    null end or equal ends are ignored; an empty list gives an empty result.
    """
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")) \
                 .where("a <> b").distinct()
    moves = []
    while True:
        edges = saved(edges, "edges")
        if edges.isEmpty():
            break
        turn = F.lit(len(moves))
        rank = lambda c: F.struct(F.xxhash64(F.col(c), turn).alias("h"), F.col(c).alias("id"))
        ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = ways.groupBy("a").agg(F.min(rank("b")).alias("best")) \
                      .select(F.col("a").alias("b"), F.least("best", rank("a")).alias("best"))
        move = saved(
            ways.join(nearest, "b").groupBy("a").agg(F.min("best").alias("best"))
                .select(F.col("a").alias("node"), F.col("best.id").alias("to")), "moves")
        moves.append(move)
        edges = (edges.join(move.toDF("a", "to_a"), "a").join(move.toDF("b", "to_b"), "b")
                      .where("to_a <> to_b")
                      .select(F.least("to_a", "to_b").alias("a"),
                              F.greatest("to_a", "to_b").alias("b"))
                      .distinct())
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    root = moves[-1]
    for move in reversed(moves[:-1]):
        root = (move.join(root.toDF("to", "root"), "to", "left")
                    .select("node", F.coalesce("root", "to").alias("to")))
    root = saved(root, "roots")
    smallest = root.groupBy("to").agg(F.min("node").alias("component"))
    return root.join(smallest, "to").select("node", "component")
