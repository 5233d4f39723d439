"""Vectors packed into matrices, one row per tile."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

TILE_SCHEMA = "tile long, ids binary, width int, vectors binary"


def usable(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vector is not null and has only finite components, as a matrix.

    Shorter vectors are filled up with zeros.
    """
    rows, vectors = [], []
    for i, value in enumerate(column):
        if value.is_valid:
            values = value.values
            if not values.null_count:
                vector = values.to_numpy(zero_copy_only=False).astype(np.float64)
                if np.isfinite(vector).all():
                    rows.append(i)
                    vectors.append(vector)
    width = max(map(len, vectors), default=0)
    matrix = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        matrix[i, :len(vector)] = vector
    return np.array(rows, np.int64), matrix


def pack_tiles(rows_per_tile: int, change=lambda m: m):
    """mapInArrow function: (id, vector) rows to tiles of usable vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, matrix = usable(batch.column(1))
            ids = batch.column(0).cast(pa.int64()).take(pa.array(rows))
            named = np.flatnonzero(ids.is_valid())
            ids, matrix = ids.drop_null().to_numpy(), change(matrix[named])
            order = np.argsort(ids, kind="stable")
            for i in range(0, len(order), rows_per_tile):
                part = order[i:i + rows_per_tile]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(ids[part[0]])]), pa.array([ids[part].tobytes()]),
                     pa.array([matrix.shape[1]], pa.int32()), pa.array([matrix[part].tobytes()])],
                    ["tile", "ids", "width", "vectors"])
    return run


def unpack(ids: bytes, width: int, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(vectors, np.float64).reshape(len(ids), width)
