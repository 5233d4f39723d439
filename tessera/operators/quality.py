"""Table profiling and constraint checks as single-pass aggregations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(c: Column, dtype: T.DataType) -> Column:
    """Render a value as text: plain integers, ISO dates and times."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"),
                        F.regexp_replace(F.date_format(c, ".SSSSSS"), r"\.?0+$", ""))
    return c.cast("string")


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows, nulls, distinct values, minimum and maximum of every column.

    All figures come from one aggregation over the table (Spark expands the
    distinct counts internally), then one small row is unpivoted into one
    output row per column. Minimum and maximum use each column's own order
    and are rendered as text.
    """
    columns = list(columns or df.columns)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs += [F.count(col).alias(f"_nn{i}"),
                 F.count_distinct(col).alias(f"_d{i}"),
                 _as_text(F.min(col), types[c]).alias(f"_lo{i}"),
                 _as_text(F.max(col), types[c]).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col("_rows").alias("row_count"),
                 (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
                 F.col(f"_d{i}").alias("distinct_count"),
                 F.col(f"_lo{i}").alias("min_value"),
                 F.col(f"_hi{i}").alias("max_value"))
        for i, c in enumerate(columns)])
    return one.select(F.inline(rows))


def violations(df: DataFrame, key: str, rules: Mapping[str, tuple[Column, Column]]
               ) -> DataFrame:
    """Rows breaking named row rules, one output row per rule and row.

    ``rules`` maps a rule name to (broken, detail): ``broken`` is true on an
    offending row (a null result passes), ``detail`` the text to report.
    All rules are checked in one pass; the result is exploded from an array
    of the broken rules per row.
    """
    hits = F.filter(
        F.array(*[F.struct(F.lit(name).alias("rule"),
                           F.coalesce(broken, F.lit(False)).alias("_broken"),
                           detail.cast("string").alias("detail"))
                  for name, (broken, detail) in rules.items()]),
        lambda r: r["_broken"])
    return (df.select(F.col(key), F.explode(hits).alias("_v"))
              .select(key, "_v.rule", "_v.detail"))


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per key value held by several rows; detail is the row count."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1)
              .select(key, F.lit("duplicate_key").alias("rule"),
                      F.col("_n").cast("string").alias("detail")))
