"""Ranks of a value within groups, computed from value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.operators.aggregates import value_counts
from tessera.operators.ordered import sequence_window


def value_ranks(df: DataFrame, keys: Sequence[str], value: str,
                descending: bool = False, rank: str | None = "rank",
                dense_rank: str | None = None,
                rows_per_slice: int = 4_000_000) -> DataFrame:
    """``rank`` and ``dense_rank`` of ``value`` within each group.

    Rows with a null value are dropped. Instead of sorting all rows of a
    group in one task (or, with no group, the whole table), rows are first
    reduced to (group, value, count) by a partial aggregation. Over those,
    ``rank`` is one plus the running count of rows before the value and
    ``dense_rank`` the value's position; ``sequence_window`` computes both
    and splits a group with too many distinct values. The ranks are joined
    back to the rows, broadcast when the value table is small.
    """
    counts = value_counts(df, keys, value)
    o = F.col(value).desc() if descending else F.col(value).asc()
    ordered = sequence_window(counts, keys, [o], running_sum={"_upto": "_c"},
                              number="_pos", split_on=value,
                              descending=descending, rows_per_slice=rows_per_slice)
    cols = [*keys, value]
    if rank:
        cols.append((F.col("_upto") - F.col("_c") + 1).cast("int").alias(rank))
    if dense_rank:
        cols.append(F.col("_pos").cast("int").alias(dense_rank))
    renamed = {c: f"_rk_{i}" for i, c in enumerate([*keys, value])}
    ranks = broadcast_if_small(ordered.select(*cols).withColumnsRenamed(renamed))
    cond = F.col(value) == F.col(renamed[value])
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(renamed[k]))
    return df.join(ranks, on=cond).drop(*renamed.values())
