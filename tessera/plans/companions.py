"""Shops that share customers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import materialize
from tessera.sources.tables import load

# Customers known by one bit of a shop's pattern each, instead of by pairs of shops.
WIDEST = 8
# Pairs of shops that one task counts: a few hundred MB of its memory.
PAIRS_PER_TASK = 1_000_000

_SHOP = ["shop_id", "customers", "pattern"]
_OTHER = ["companion_id", "others", "other_pattern"]


def _renamed(df: DataFrame, names: list[str], new: list[str]) -> DataFrame:
    renamed = dict(zip(names, new))
    return df.select(*[F.col(c).alias(renamed.get(c, c)) for c in df.columns])


def companions(visits: DataFrame, places: int = 5, widest: int = WIDEST,
               pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """The ``places`` shops that share most customers with each shop, as a part of both's customers.

    ``visits`` holds distinct ``cust_id`` and ``shop_id``. Pairs of shops are
    counted per customer, except for the ``widest`` customers, who may buy at
    every shop: each of them is a bit in a shop's pattern, and two shops share as
    many of them as their patterns share bits. Of shops that share no other
    customer, only the smallest of each pattern can come first, so only those are
    compared; every customer counts in the result.

    There are many more pairs than visits, so their number, not the session's
    setting, decides how many tasks share them. Each pair carries the sizes and
    patterns of its shops, which saves joining them to it later.
    """
    shop, other = F.col("shop_id"), F.col("companion_id")
    bought = visits.groupBy("cust_id").count()
    wide = [r["cust_id"] for r in bought.orderBy(F.desc("count"), "cust_id").limit(widest).collect()]
    bits = F.lit(0)
    for i, customer in enumerate(wide):
        bits = F.when(F.col("cust_id") == customer, 1 << i).otherwise(bits)
    shops = materialize(visits.groupBy("shop_id").agg(F.count("*").alias("customers"), F.sum(bits).alias("pattern")))
    is_narrow = ~F.col("cust_id").isin(wide) if wide else F.lit(True)
    work = bought.where(is_narrow).agg(F.sum(F.expr("count * (count + 1) div 2"))).first()[0] or 0
    tasks = max(visits.sparkSession.sparkContext.defaultParallelism, math.ceil(work / pairs_per_task))

    # Hashing the shops, not sorting the visits, keeps a shop that most customers know cheap.
    narrow = visits.where(is_narrow).join(shops.hint("shuffle_hash"), "shop_id").repartition(tasks, "cust_id")
    pairs = (narrow.join(_renamed(narrow, _SHOP, _OTHER), "cust_id").where(shop < other)
             .select(*_SHOP, *_OTHER, F.lit(1).alias("shared")))

    # Patterns meet when they have two bits in common; there are at most 2 ** widest of them.
    two = F.explode(F.array(*[F.when(F.col("pattern").bitwiseAND(both) == both, both)
                              for both in ((1 << i) + (1 << j) for j in range(widest) for i in range(j))]))
    smallest = Window.partitionBy("pattern").orderBy("customers", "shop_id")
    first = (shops.where(F.bit_count("pattern") >= 2).withColumn("place", F.row_number().over(smallest))
             .where(F.col("place") <= places + 1))
    met = (shops.select("pattern").distinct().select("pattern", two.alias("both")).where("both is not null")
           .join(_renamed(first.select(*_SHOP, two.alias("both")), _SHOP, _OTHER).where("both is not null"), "both")
           .select("pattern", *_OTHER).distinct())
    by_pattern = shops.join(met, "pattern").select(*_SHOP, *_OTHER, F.lit(0).alias("shared"))
    turned = _renamed(by_pattern.where(shop > other), _SHOP + _OTHER, _OTHER + _SHOP)

    common = F.sum("shared") + F.bit_count(F.col("pattern").bitwiseAND(F.col("other_pattern")))
    counted = (pairs.unionByName(by_pattern.where(shop < other)).unionByName(turned)
               .repartition(tasks, "shop_id", "companion_id")
               .groupBy(*_SHOP, *_OTHER).agg(common.alias("common_customers")).where("common_customers >= 2")
               .withColumn("overlap", F.expr("common_customers / (customers + others - common_customers)")))
    both_ways = counted.select(F.explode(F.array(
        F.struct("shop_id", "companion_id"), F.struct(other.alias("shop_id"), shop.alias("companion_id")))).alias("pair"),
        "common_customers", "overlap").select("pair.*", "common_customers", "overlap")
    ranked = Window.partitionBy("shop_id").orderBy(F.desc("overlap"), "companion_id")
    return (both_ways.repartition(tasks, "shop_id")
            .withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= places)
            .select("shop_id", "place", "companion_id", "common_customers", "overlap"))


def shop_companions(spark: SparkSession, root: str) -> DataFrame:
    """For joint offers: the five shops whose customers overlap most with each shop's own."""
    return companions(materialize(load(spark, root, "receipts").select("cust_id", "shop_id").distinct()))


SHOP_COMPANIONS_SQL = """
WITH v AS (SELECT DISTINCT cust_id, shop_id FROM receipts),
n AS (SELECT shop_id, count(*) AS n FROM v GROUP BY 1),
p AS (SELECT a.shop_id, b.shop_id AS companion_id, count(*) AS common_customers
      FROM v a JOIN v b ON a.cust_id = b.cust_id AND a.shop_id <> b.shop_id GROUP BY 1, 2 HAVING count(*) >= 2),
o AS (SELECT p.*, common_customers / (x.n + y.n - common_customers) AS overlap
      FROM p JOIN n x ON x.shop_id = p.shop_id JOIN n y ON y.shop_id = companion_id)
SELECT shop_id, CAST(row_number() OVER w AS INTEGER) AS place, companion_id, common_customers, overlap
FROM o WINDOW w AS (PARTITION BY shop_id ORDER BY overlap DESC, companion_id) QUALIFY place <= 5
"""
