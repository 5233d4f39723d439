"""Walking linked rows (each row names the next one) within an entity.

A row links to its parent when its ``link`` column equals the parent's
``node`` column within the same entity; roots have a null ``link``. An entity has
few rows (a resident moves a dozen times), so they are brought together in one
shuffle and all paths are followed there with array functions: the number of
shuffles does not depend on the depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _walk(df: DataFrame, entity: str, node: str, link: str, depth: str) -> DataFrame:
    """(row, depth) for every row at the end of a simple path from a root."""
    types = dict(df.dtypes)
    row = f"struct<node:{types[node]},link:{types[link]}>"
    state = f"struct<paths:array<array<{row}>>,found:array<struct<row:{row},depth:int>>>"
    both = lambda paths, found: F.struct(paths.alias("paths"), found.alias("found")).cast(state)
    ends = lambda paths, level: F.transform(
        paths, lambda path: F.struct(F.element_at(path, -1).alias("row"), level.alias("depth")))

    rows = F.col("_rows")
    roots = F.transform(F.filter(rows, lambda r: r["link"].isNull()), lambda r: F.array(r))

    def longer(done, level):
        paths = F.flatten(F.transform(done["paths"], lambda path: F.transform(
            F.filter(rows, lambda r: (r["link"] == F.element_at(path, -1)["node"])
                     & ~F.array_contains(path, r)),
            lambda r: F.concat(path, F.array(r)))))
        return both(paths, F.concat(done["found"], ends(paths, level)))

    together = df.groupBy(entity).agg(F.collect_set(
        F.struct(F.col(node).alias("node"), F.col(link).alias("link"))).alias("_rows"))
    # A path holds each row once, so it is never longer than their number.
    levels = F.slice(F.sequence(F.lit(1), F.size(rows)), 2, F.size(rows))
    found = F.aggregate(levels, both(roots, ends(roots, F.lit(1))), longer, lambda done: done["found"])
    return (together.select(entity, F.explode(F.array_distinct(found)).alias("_end"))
                    .select(entity, F.col("_end.row.node").alias(node),
                            F.col("_end.row.link").alias(link), F.col("_end.depth").alias(depth)))


def chain_levels(df: DataFrame, entity: str, node: str, link: str,
                 level: str = "level") -> DataFrame:
    """Every row reachable from a root, with the smallest level reaching it.

    Roots (null ``link``) are level 1. Rows that no root reaches, loops
    included, do not appear.
    """
    walked = _walk(df, entity, node, link, level)
    return walked.groupBy(entity, node, link).agg(F.min(level).alias(level))


def chain_paths(df: DataFrame, entity: str, node: str, link: str,
                depth: str = "depth") -> DataFrame:
    """Every (row, depth) pair on a simple path starting at a root.

    A path never revisits a row already on it, so loops end. A row reached
    by paths of different lengths appears once per distinct length.
    """
    return _walk(df, entity, node, link, depth)
