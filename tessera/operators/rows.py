"""Picking rows within groups: first row, latest version, rows tying a minimum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def _cols(cols: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_row(df: DataFrame, keys: Sequence[str],
              order: Sequence[ColumnLike]) -> DataFrame:
    """The whole first row of each group under ``order``.

    ``row_number() == 1`` lets Spark plan a WindowGroupLimit: every map task
    keeps only its own first row per key before the shuffle, so a key that
    holds a large share of the rows still ships one row per task.
    ``order`` must be a total order within each group.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))


def latest_version(df: DataFrame, keys: Sequence[str],
                   version: str) -> DataFrame:
    """Per key, the row with the greatest ``version`` (a change-feed merge)."""
    return first_row(df, keys, [F.col(version).desc()])


def rows_at_min(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the minimum of their group; ties all kept.

    The minima are combined before their shuffle and joined back, so a group
    with very many ties is not gathered in one task: Spark can split it.
    """
    least = df.groupBy(*[F.col(k).alias(f"_min_{k}") for k in keys]) \
              .agg(F.min(value).alias("_min"))
    same = F.col(value) == F.col("_min")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_min_{k}"))
    return df.join(least, same).select(*df.columns)
