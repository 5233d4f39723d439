"""Exact nearest vectors by inner product, from tiled matrix products.

Queries and vectors are packed into tiles. Every query tile meets every vector
tile once: one matrix product, of which each query keeps its best k. The short
lists are then merged in two levels, first within groups of tiles, then per
query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import saved
from tessera.llm.vector_tiles import TILE_SCHEMA, pack_tiles, unpack

_MERGE_GROUPS = 64
_NEVER = np.iinfo(np.int64).max


def _best_of_tile(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q_ids, q = unpack(row["q_ids"], row["q_width"], row["q_vectors"])
                v_ids, v = unpack(row["ids"], row["width"], row["vectors"])
                width = min(q.shape[1], v.shape[1])
                scores = (q[:, :width] @ v[:, :width].T).astype(np.int64)
                # One key orders by score, then by the smaller id (tiles are sorted by id).
                key = scores * len(v_ids) + np.arange(len(v_ids))[::-1]
                key[q_ids[:, None] == v_ids[None, :]] = -_NEVER
                best = np.argpartition(-key, min(k, len(v_ids)) - 1, axis=1)[:, :k]
                query = np.repeat(np.arange(len(q_ids)), best.shape[1])
                best = best.ravel()
                other = key[query, best] != -_NEVER
                query, best = query[other], best[other]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_ids[query]), pa.array(v_ids[best]),
                     pa.array(scores[query, best])], ["query_id", "vec_id", "score"])
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
          tile_rows: int = 2048) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the query
    rows by ``vec_id``. Components are turned into floor(``scale`` * x), so
    scores are whole numbers and exact while they stay below 2**53. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``, and a query is not its own neighbour. Rows take no
    part if the id or vector is null or a component is null or not finite;
    shorter vectors count as filled up with zeros.
    """
    whole = lambda m: np.floor(m * float(scale))
    rows = vectors.select("vec_id", "embedding")
    tiles = rows.mapInArrow(pack_tiles(tile_rows, whole), TILE_SCHEMA)
    queries = saved(
        rows.where(is_query).repartitionByRange("vec_id")
            .mapInArrow(pack_tiles(tile_rows, whole), TILE_SCHEMA), "queries") \
        .select(F.col("tile").alias("q_tile"), F.col("ids").alias("q_ids"),
                F.col("width").alias("q_width"), F.col("vectors").alias("q_vectors"))
    # Each vector tile is sent to every query tile; this is the all-against-all
    # comparison of the query set, in blocks.
    names = queries.agg(F.collect_set("q_tile").alias("q_tiles"))
    pairs = (tiles.withColumn("q_tile", F.explode(F.lit(names.first()["q_tiles"]).cast("array<long>")))
                  .join(queries, "q_tile"))
    found = pairs.select("q_ids", "q_width", "q_vectors", "ids", "width", "vectors") \
                 .mapInArrow(_best_of_tile(k), "query_id long, vec_id long, score long")
    best = [F.desc("score"), F.asc("vec_id")]
    group = F.pmod(F.xxhash64("vec_id"), F.lit(_MERGE_GROUPS))
    some = found.withColumn("group", group).withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id", "group").orderBy(*best)))
    return (some.where(F.col("rank") <= k)
                .withColumn("rank", F.row_number().over(
                    Window.partitionBy("query_id").orderBy(*best)))
                .where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))
