"""Checks of the links between tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize, new_run_dir
from tessera.sources.tables import load
from tessera.sources.versions import write_version

# Parent table by child table and column; its key is its first column.
LINKS = {
    "shops": {"co_cd": "companies"},
    "reservations": {"shop_id": "shops"},
    "receipts": {"shop_id": "shops", "cust_id": "residents"},
    "daily_visits": {"shop_id": "shops"},
    "visit_sheets": {"shop_id": "shops"},
    "delivery_orders": {"order_shop": "shops"},
    "address_moves": {"resident_id": "residents", "pcode": "postal_codes", "new_pcode": "postal_codes"},
    "residents": {"pcode": "postal_codes"},
    "delivery_receipts": {"order_id": "delivery_orders"},
}


def check_links(tables: dict[str, DataFrame], links: dict[str, dict[str, str]]) -> DataFrame:
    """Every key that a child column holds, with its rows and whether a parent has it.

    All links are checked in one join with one table of parent keys. A child table
    is read once for all its columns, and its rows are counted per key before the
    shuffle, so a key that most rows share is one row there. Returns ``child``,
    ``parent``, ``key`` (as text), ``rows`` and ``known`` (null for a null key).
    """
    held = reduce(DataFrame.unionByName, [
        tables[child].select(F.explode(F.array(*[
            F.struct(F.lit(f"{child}.{column}").alias("child"), F.lit(parent).alias("parent"),
                     F.col(column).cast("string").alias("key")) for column, parent in columns.items()])).alias("link"))
        .groupBy("link.child", "link.parent", "link.key").agg(F.count("*").alias("rows"))
        for child, columns in links.items()])
    parents = sorted({parent for columns in links.values() for parent in columns.values()})
    keys = reduce(DataFrame.unionByName, [
        tables[parent].select(F.lit(parent).alias("parent"),
                              F.col(tables[parent].columns[0]).cast("string").alias("key")) for parent in parents])
    keys = keys.where("key is not null").distinct().withColumn("found", F.lit(True))
    return held.join(keys, ["parent", "key"], "left").select(
        "child", "parent", "key", "rows",
        F.when(F.col("key").isNotNull(), F.coalesce("found", F.lit(False))).alias("known"))


def broken_references(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per link between tables: how many rows and keys name no parent.

    Every broken key is written to ``<out_dir>/broken_keys`` with its link and
    number of rows.
    """
    names = {*LINKS, *(parent for columns in LINKS.values() for parent in columns.values())}
    checked = materialize(check_links({name: load(spark, root, name) for name in names}, LINKS))
    broken = ~F.col("known")
    out_dir = out_dir or new_run_dir(spark, "broken_references")
    write_version(checked.where(broken).select("child", "parent", "key", "rows"), f"{out_dir}/broken_keys")
    every = spark.createDataFrame([(f"{child}.{column}", parent) for child, columns in LINKS.items()
                                   for column, parent in columns.items()], "child string, parent string")
    rows = lambda which: F.coalesce(F.sum(F.when(which, F.col("rows"))), F.lit(0))
    return every.join(checked.drop("parent"), "child", "left").groupBy("child", "parent").agg(
        rows(F.lit(True)).alias("total_rows"), rows(F.col("key").isNull()).alias("null_rows"),
        rows(broken).alias("broken_rows"), F.count_if(broken).alias("broken_keys"))


_LINK_SQL = """
SELECT '{child}.{column}' AS child, '{parent}' AS parent, count(*) AS total_rows,
       count(*) FILTER (WHERE {column} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS broken_rows,
       count(DISTINCT {column}) FILTER (
         WHERE {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS broken_keys
FROM {child}
"""
_KEYS = {"companies": "co_cd", "shops": "shop_id", "residents": "resident_id", "postal_codes": "pcode",
         "delivery_orders": "order_id"}
BROKEN_REFERENCES_SQL = "UNION ALL".join(
    _LINK_SQL.format(child=child, column=column, parent=parent, key=_KEYS[parent])
    for child, columns in LINKS.items() for column, parent in columns.items())
