"""Gaps and islands, prefix matching and generated sequence numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordered import sequence_window


def _step(col: Column, days: int | Column, is_date: bool) -> Column:
    return F.date_add(col, days) if is_date else col + days


def _present(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    return df.where(F.col(value).isNotNull()).select(*keys, value)


def find_gaps(df: DataFrame, keys: Sequence[str], value: str,
              start: str = "gap_start", end: str = "gap_end",
              rows_per_slice: int | None = None) -> DataFrame:
    """Inclusive ranges missing between present values of each group.

    ``value`` is an integer or date column; nulls and repeats are ignored.
    Only ranges strictly between the group's smallest and largest value are
    gaps. One ``lead`` per group; with ``rows_per_slice`` the groups go
    through ``sequence_window``, which splits groups larger than that.
    """
    is_date = dict(df.dtypes)[value] == "date"
    if rows_per_slice is None:
        present = _present(df, keys, value).distinct()
        w = Window.partitionBy(*keys).orderBy(value)
        with_next = present.withColumn("_next", F.lead(value).over(w))
    else:
        with_next = sequence_window(_present(df, keys, value), keys, [value],
                                    following={"_next": value}, split_on=value,
                                    drop_copies_by=[*keys, value],
                                    rows_per_slice=rows_per_slice)
    diff = (F.datediff("_next", value) if is_date
            else F.col("_next") - F.col(value))
    return (with_next.where(diff > 1)
                     .select(*keys,
                             _step(F.col(value), 1, is_date).alias(start),
                             _step(F.col("_next"), -1, is_date).alias(end)))


def find_islands(df: DataFrame, keys: Sequence[str], value: str,
                 start: str = "run_start", end: str = "run_end",
                 length: str = "days", rows_per_slice: int | None = None
                 ) -> DataFrame:
    """Maximal runs of consecutive values per group, with their length.

    Consecutive values minus their position in the group are constant along
    a run, so one ``row_number`` and one aggregation find every run; with
    ``rows_per_slice`` the numbering is split for large groups.
    """
    is_date = dict(df.dtypes)[value] == "date"
    if rows_per_slice is None:
        present = _present(df, keys, value).distinct()
        w = Window.partitionBy(*keys).orderBy(value)
        numbered = present.withColumn("_rn", F.row_number().over(w))
    else:
        numbered = sequence_window(_present(df, keys, value), keys, [value],
                                   number="_rn", split_on=value,
                                   drop_copies_by=[*keys, value],
                                   rows_per_slice=rows_per_slice)
    rn = F.col("_rn").cast("int")
    grp = F.date_sub(F.col(value), rn) if is_date else F.col(value) - rn
    runs = (numbered.withColumn("_grp", grp)
                    .groupBy(*keys, "_grp")
                    .agg(F.min(value).alias(start), F.max(value).alias(end)))
    span = (F.datediff(end, start) if is_date else F.col(end) - F.col(start)) + 1
    return runs.select(*keys, start, end, span.cast("int").alias(length))


def prefix_rank(c: Column | str, target: str) -> Column:
    """``len(target) - k`` where k >= 1 leading characters match ``target``.

    Null when not even the first character matches. Built as one CASE over
    the prefixes of ``target``, longest first, so it stays a plain expression.
    """
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for k in range(len(target), 0, -1):
        cond = F.left(col, F.lit(k)) == F.lit(target[:k])
        rank = F.lit(len(target) - k)
        expr = F.when(cond, rank) if expr is None else expr.when(cond, rank)
    return expr.cast("int")


def cycle_value(position: Column, start: int = 1, step: int = 1,
                minimum: int = 1, maximum: int = 2**31 - 1,
                cycle: bool = True) -> Column:
    """Value a sequence object hands out at ``position`` (1-based).

    Ascending sequences only: the first pass runs from ``start`` up to
    ``maximum``; with ``cycle`` each later pass restarts at ``minimum``.
    Without ``cycle`` positions past the end give null.
    """
    if step <= 0:
        raise ValueError("only ascending sequences are supported")
    first_pass = (maximum - start) // step + 1
    later_pass = (maximum - minimum) // step + 1
    p = position.cast("bigint")
    in_first = start + (p - 1) * step
    later = minimum + F.pmod(p - first_pass - 1, F.lit(later_pass)) * step
    return F.when(p <= first_pass, in_first).otherwise(
        later if cycle else F.lit(None))
