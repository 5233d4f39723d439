"""Near-duplicate vectors, found with one small-world graph per shard."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.small_world import SmallWorld
from tessera.llm.storage import saved
from tessera.llm.vector_tiles import usable

_QUERIES = 256
# Single precision decides which pairs are looked at in double precision.
_SLACK = 1e-4
_PAIRS = 1 << 16


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable, non-zero vectors at length 1, as bytes in double precision."""
    for batch in batches:
        rows, matrix = usable(batch.column(2))
        top = np.abs(matrix).max(1, initial=0)
        keep = top > 0
        matrix = matrix[keep] / top[keep, None]
        matrix /= np.sqrt((matrix * matrix).sum(1))[:, None]
        picked = batch.select([0, 1]).take(pa.array(rows[keep]))
        yield pa.RecordBatch.from_arrays(
            [*picked.columns, pa.array([m.tobytes() for m in matrix], pa.binary())],
            ["vec_id", "label", "unit"])


def _matrix(units) -> np.ndarray:
    width = max(map(len, units), default=0)
    return np.frombuffer(b"".join(u.ljust(width, b"\0") for u in units),
                         np.float64).reshape(len(units), width // 8)


def _build(least: float):
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("vec_id")
        vectors = _matrix(shard["unit"])
        graph = SmallWorld(vectors)
        width = graph.audited_width(least - _SLACK)
        content = pickle.dumps((shard["vec_id"].to_numpy(), shard["n"].to_numpy(), vectors,
                                vars(graph), width))
        return pd.DataFrame({"label": shard["label"][:1], "shard": shard["shard"][:1], "graph": [content]})
    return run


def _ask(least: float):
    """How many rows each query links with in a shard, and links that join the same groups.

    A dense group has far more pairs than members. So each vector found is linked
    with the first query that found it, and every other query with that first one.
    """
    def run(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        links = [np.empty((0, 3), np.int64)]
        if len(queries) and len(shard):
            ids, copies, vectors, state, width = pickle.loads(shard["graph"].iloc[0])
            graph = SmallWorld.restored(state)
            finder = np.full(len(ids), -1)
            for first in range(0, len(queries), _QUERIES):
                block = queries[first:first + _QUERIES]
                own, units = block["vec_id"].to_numpy(), _matrix(block["unit"])
                both = min(units.shape[1], vectors.shape[1])
                asked = np.zeros((len(units), vectors.shape[1]))
                asked[:, :both] = units[:, :both]
                q, v = graph.within(asked, least - _SLACK, width)
                near = np.concatenate([np.einsum("pd,pd->p", asked[q[i:i + _PAIRS]], vectors[v[i:i + _PAIRS]])
                                       >= least for i in range(0, len(q), _PAIRS)] or [q > 0])
                near &= own[q] != ids[v]
                q, v = q[near], v[near]
                count = np.bincount(q, copies[v], len(own)).astype(np.int64)
                links.append(np.column_stack([own, np.full(len(own), -1), count])[count > 0])
                new, at = np.unique(v, return_index=True)
                at = at[finder[new] < 0]
                finder[v[at]] = own[q[at]]
                pairs = np.unique(np.column_stack([own[q], finder[v]]), axis=0)
                pairs = np.concatenate([pairs, np.column_stack([ids[v[at]], finder[v[at]]])])
                links.append(np.column_stack([pairs, np.zeros(len(pairs), np.int64)])[pairs[:, 0] != pairs[:, 1]])
        return pd.DataFrame(np.concatenate(links), columns=["a", "b", "n"])
    return run


def near_vectors(vectors: DataFrame, least: float = 0.93, shard_rows: int = 16_384,
                 part_rows: int = 2048) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Equal vectors are
    searched once. Returns one row per input row: ``vec_id``, ``n_links``
    (other rows linked directly), ``component_id`` (smallest ``vec_id``
    reachable) and ``kept`` (whether it is that one). A row links with nothing
    if its id, label or vector is null, or the vector is zero or has a null or
    non-finite component. Shorter vectors count as filled up with zeros. Rows
    with one ``vec_id`` but different vectors share all their links. Each shard
    widens its search until it finds 97% of the links of a sample; pairs below
    ``least`` never link.

    Every ``part_rows`` vectors of a label ask every shard of the label in a task
    of their own, so a label that holds most rows is spread like any other.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    units = saved(rows.where("vec_id is not null and label is not null")
                      .mapInArrow(_units, rows.select("vec_id", "label").schema
                                  .add("unit", "binary")), "units")
    copies = saved(units.groupBy("label", "unit").agg(F.min("vec_id").alias("first"),
                                                      F.count("*").alias("n")), "copies")
    single = copies.select(F.col("first").alias("vec_id"), "label", "unit", "n")
    pieces = lambda size: F.ceil(F.col("rows") / size).cast("int")
    sizes = single.groupBy("label").agg(F.count("*").alias("rows")) \
                  .select("label", pieces(shard_rows).alias("shards"), pieces(part_rows).alias("parts"))
    dealt = single.join(sizes, "label")
    among = lambda count: F.pmod(F.xxhash64("vec_id", F.lit(count)), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    kind = dict(rows.dtypes)["label"]
    graphs = saved(dealt.select("label", among("shards").alias("shard"), "vec_id", "unit", "n")
                        .groupBy("label", "shard")
                        .applyInPandas(_build(least), f"label {kind}, shard int, graph binary"), "graphs")
    task = ["label", "shard", "part"]
    asking = dealt.select("label", each("shards").alias("shard"), among("parts").alias("part"), "vec_id", "unit")
    asked = graphs.join(sizes, "label").select("label", "shard", each("parts").alias("part"), "graph")
    found = saved(asking.groupBy(*task).cogroup(asked.groupBy(*task))
                        .applyInPandas(_ask(least), "a long, b long, n long"), "links")
    beyond = found.where("n > 0").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("beyond"))
    group = components(found.where("n = 0").select("a", "b")).toDF("first", "component")
    named = (copies.join(beyond, "first", "left").join(group, "first", "left")
                   .select("label", "unit",
                           (F.col("n") - 1 + F.coalesce("beyond", F.lit(0))).alias("n_links"),
                           F.coalesce("component", "first").alias("component_id")))
    found = units.join(named, ["label", "unit"]).groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return (rows.select("vec_id").join(found, "vec_id", "left")
                .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"),
                        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
