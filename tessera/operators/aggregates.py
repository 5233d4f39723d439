"""Grouped aggregates: pivots, labels by count, typed-row folding, medians."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordered import sequence_window
from tessera.session import materialize


def pivot_sum(df: DataFrame, keys: Sequence[str], category: Column | str,
              values: Mapping[str, object], measure: Column | str | None = None,
              fill: object = 0) -> DataFrame:
    """One column per category value, summing ``measure`` (or counting rows).

    ``values`` maps output column names to category values. Every column is
    a conditional sum in one aggregation, so the input is scanned once and
    partially aggregated before any shuffle. A category with no row gives
    ``fill`` (``None`` keeps it null). With no ``keys`` the result is exactly
    one row, even for empty input.
    """
    cat = F.col(category) if isinstance(category, str) else category
    m = F.lit(1) if measure is None else (
        F.col(measure) if isinstance(measure, str) else measure)
    aggs = []
    for out, value in values.items():
        total = F.sum(F.when(cat == F.lit(value), m))
        if measure is None:
            total = F.coalesce(total, F.lit(0))
        elif fill is not None:
            total = F.coalesce(total, F.lit(fill))
        aggs.append(total.cast("bigint").alias(out))
    grouped = df.groupBy(*keys) if keys else df
    return grouped.agg(*aggs)


def label_by_count(df: DataFrame, key: str, value: str, out: str,
                   two_label: str, many_label: str) -> DataFrame:
    """The sole distinct ``value`` of a group, or a label for two or more."""
    n = F.count_distinct(F.col(value))
    return (df.groupBy(key)
              .agg(n.alias("_n"), F.min(value).alias("_v"))
              .select(key, F.when(F.col("_n") == 1, F.col("_v"))
                             .when(F.col("_n") == 2, F.lit(two_label))
                             .otherwise(F.lit(many_label)).alias(out)))


def collapse_typed_rows(df: DataFrame, key: str, type_col: Column | str,
                        spec: Mapping[str, tuple[object, str]]) -> DataFrame:
    """Fold a group's typed rows into one row.

    ``spec`` maps each output column to (row type, source column): the column
    comes from the group's row of that type, null when it has none. There must
    be at most one row per key and type.
    """
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    return df.groupBy(key).agg(*[
        F.max(F.when(t == F.lit(kind), F.col(src))).alias(out)
        for out, (kind, src) in spec.items()])


def value_counts(df: DataFrame, keys: Sequence[str], value: str,
                 count: str = "_c") -> DataFrame:
    """Rows reduced to (group, value, count), nulls dropped, saved once.

    A partial aggregation, then a checkpoint: the table is read both to find
    large groups and by the running counts, and is far smaller than the rows.
    """
    return materialize(df.where(F.col(value).isNotNull())
                         .groupBy(*keys, value).agg(F.count(F.lit(1)).alias(count)))


def median_from_counts(counts: DataFrame, keys: Sequence[str], value: str,
                       count: str = "_c", out: str = "median", count_out: str = "n",
                       rows_per_slice: int = 4_000_000) -> DataFrame:
    """Exact median per group from (group, value, count) rows.

    The middle positions are found by running counts over the values with
    ``sequence_window``, which also splits a group (or, with no keys, the
    whole table) whose distinct values would not fit one task.
    """
    v = F.col(value)
    ranked = sequence_window(counts, keys, [value], running_sum={"_upto": count},
                             group_sum={"_total": count}, split_on=value,
                             rows_per_slice=rows_per_slice)
    before = F.col("_upto") - F.col(count)
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.ceil((F.col("_total") + 1) / 2)
    covers = lambda p: (before < p) & (p <= F.col("_upto"))
    middle = ranked.where(covers(lo) | covers(hi))
    grouped = middle.groupBy(*keys) if keys else middle
    return grouped.agg(
        F.max("_total").alias(count_out),
        ((F.max(F.when(covers(lo), v)) + F.max(F.when(covers(hi), v))) / 2.0)
        .cast("double").alias(out))


def exact_median(df: DataFrame, keys: Sequence[str], value: str,
                 out: str = "median", count_out: str = "n",
                 rows_per_slice: int = 4_000_000) -> DataFrame:
    """Exact median of ``value`` per group, ignoring nulls, as a double.

    The mean of the two middle values for an even count. Rows are first
    reduced to (group, value, count), so a group holding a third of the rows
    costs only its number of distinct values; see ``median_from_counts``.
    """
    return median_from_counts(value_counts(df, keys, value), keys, value,
                              out=out, count_out=count_out,
                              rows_per_slice=rows_per_slice)
