"""Size-checked broadcast of a derived side of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

# A side this small (in rows) is shipped to every executor instead of
# shuffling the large side of the join.
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialise a derived side of a join and broadcast it if it is small.

    The side is written to the checkpoint folder once (so it is computed
    once, and its lineage is cut), counted, and marked for broadcast only
    when it has at most ``max_rows`` rows. Beyond that it joins by shuffle,
    with adaptive execution splitting skewed partitions.
    """
    saved = materialize(df)
    return F.broadcast(saved) if saved.count() <= max_rows else saved
