"""Bulk updates as pure functions: each returns the table's next version.

Every right-hand side reads the rows as they were before the update, because
all assignments are evaluated in one projection. Writing the new version is
a separate step (see ``tessera.sources.versions``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, condition: Column,
                 assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE t SET a = x, ... WHERE p``; rows where ``p`` is null stay."""
    return df.withColumns({
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in assignments.items()})


def update_each(df: DataFrame,
                rules: Sequence[tuple[Column, str, Column]]) -> DataFrame:
    """Several independent ``(condition, column, value)`` updates at once.

    All conditions and values see the pre-update rows.
    """
    cols: dict[str, Column] = {}
    for condition, name, value in rules:
        current = cols.get(name, F.col(name))
        cols[name] = F.when(condition, value).otherwise(current)
    return df.withColumns(cols)


def delete_where(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """``DELETE FROM t [WHERE p]``; rows where ``p`` is null are kept."""
    if condition is None:
        return df.limit(0)
    return df.where(~F.coalesce(condition, F.lit(False)))


def update_wide(target: DataFrame, source: DataFrame, key: str,
                columns: Sequence[str], default: object = None,
                matched_only: bool = False) -> DataFrame:
    """Refresh ``columns`` of a wide table from a source keyed the same way.

    With ``matched_only`` only target rows whose key is in the source change;
    otherwise every row takes the source value, null when the source lacks
    it. ``default`` replaces a missing or null source value in updated rows.
    """
    src = source.select(key, *[F.col(c).alias(f"_src_{c}") for c in columns],
                        F.lit(True).alias("_matched"))
    joined = target.join(src, on=key, how="left")
    cols = {}
    for c in columns:
        value = F.col(f"_src_{c}")
        if default is not None:
            value = F.coalesce(value, F.lit(default))
        if matched_only:
            value = F.when(F.col("_matched"), value).otherwise(F.col(c))
        cols[c] = value.cast(target.schema[c].dataType)
    return (joined.withColumns(cols)
                  .drop("_matched", *[f"_src_{c}" for c in columns])
                  .select(*target.columns))


def update_long(target: DataFrame, source_wide: DataFrame, key: str,
                name_col: str, value_col: str, columns: Sequence[str],
                default: object = None, inside: bool = False) -> DataFrame:
    """Refresh a long (key, name, value) table from a wide one.

    Each target value becomes the wide column named by its row; names the
    wide table does not have, and keys it lacks, give ``default``. With
    ``inside`` the default is applied inside the lookup: it replaces a missing
    value, while a key that the wide table lacks gives null. No row is added
    or removed.
    """
    dtype = target.schema[value_col].dataType
    long = (source_wide.unpivot(key, list(columns), name_col, "_src_value")
                       .select(key, name_col, "_src_value"))
    value = F.col("_src_value")
    if default is not None and inside:
        long = long.withColumn("_src_value", F.coalesce(value, F.lit(default)))
    elif default is not None:
        value = F.coalesce(value, F.lit(default))
    return (target.join(long, on=[key, name_col], how="left")
                  .withColumn(value_col, value.cast(dtype))
                  .select(*target.columns))


def merge_update(target: DataFrame, source: DataFrame, key: str,
                 columns: Mapping[str, str], changed: str | None = None
                 ) -> DataFrame:
    """``MERGE INTO t USING s ON key WHEN MATCHED THEN UPDATE``.

    ``columns`` maps target columns to source columns. The source must hold
    at most one row per key (check it with ``duplicate_keys`` first). Rows
    without a match are unchanged; no row is inserted. ``changed`` names an
    optional flag column: true where a matched value differs (null-safe).
    """
    src = source.select(key, *[F.col(s).alias(f"_src_{t}")
                               for t, s in columns.items()],
                        F.lit(True).alias("_matched"))
    joined = target.join(src, on=key, how="left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    cols = {t: F.when(matched, F.col(f"_src_{t}")).otherwise(F.col(t))
            for t in columns}
    out = joined
    if changed:
        diff = F.lit(False)
        for t in columns:
            diff = diff | ~F.col(t).eqNullSafe(F.col(f"_src_{t}"))
        out = out.withColumn(changed, matched & diff)
    out = out.withColumns(cols)
    keep = [*target.columns, *([changed] if changed else [])]
    return out.select(*keep)


def duplicate_keys(source: DataFrame, key: str) -> DataFrame:
    """Keys that occur on more than one row, with their row count."""
    return (source.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
                  .where(F.col("rows") > 1))
