"""Delivery order jobs: date parsing, late lines, slots, counts, the mart.

Order dates are text in two layouts, delivery dates in one; unreadable text
becomes a null date, never an error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import parse_order_date, parse_slash_date
from tessera.session import new_run_dir
from tessera.sources.tables import load
from tessera.sources.versions import write_version

# Slots of an order: its receipts numbered 1, 2 and 3.
SLOTS = (1, 2, 3)


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "delivery_orders")


def _receipts(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "delivery_receipts")


def delivery_lines(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Receipts joined to their order with both dates parsed and the delay."""
    o = orders.select("order_id", "order_shop", "order_name",
                      parse_order_date("order_date").alias("_ordered"))
    r = receipts.select("order_id", "order_receipt_id",
                        parse_slash_date("delivery_date").alias("_delivered"))
    return (o.join(r, "order_id")
            .withColumn("diff_days", F.datediff("_delivered", "_ordered")))


def late_lines(orders: DataFrame, receipts: DataFrame, days: int) -> DataFrame:
    return delivery_lines(orders, receipts).where(F.col("diff_days") >= days)


def late_delivery_lines(spark: SparkSession, root: str, days: int = 3
                        ) -> DataFrame:
    """Delivery receipts at least ``days`` days after their order date."""
    return (late_lines(_orders(spark, root), _receipts(spark, root), days)
            .select("order_id", "order_name", "order_receipt_id", "diff_days"))


_PARSED = r"""
WITH o AS (
  SELECT order_id, order_shop, order_name, order_date,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
           THEN try_strptime(order_date, '%Y/%m/%d')::DATE
         WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS ordered
  FROM delivery_orders),
r AS (
  SELECT order_id, order_receipt_id, item_group,
    CASE WHEN regexp_full_match(delivery_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
           THEN try_strptime(delivery_date, '%Y/%m/%d')::DATE END AS delivered
  FROM delivery_receipts),
l AS (SELECT o.order_id, o.order_shop, o.order_name, r.order_receipt_id,
             CAST(r.delivered - o.ordered AS INTEGER) AS diff_days
      FROM o JOIN r USING (order_id))
"""

LATE_DELIVERY_LINES_SQL = _PARSED + """
SELECT order_id, order_name, order_receipt_id, diff_days FROM l WHERE diff_days >= 3
"""


def max_delivery_delay(spark: SparkSession, root: str, days: int = 3
                       ) -> DataFrame:
    """Worst delay per order among its late delivery lines."""
    return (late_lines(_orders(spark, root), _receipts(spark, root), days)
            .groupBy("order_id", "order_name")
            .agg(F.max("diff_days").alias("max_diff_days")))


MAX_DELIVERY_DELAY_SQL = _PARSED + """
SELECT order_id, order_name, max(diff_days) AS max_diff_days FROM l
WHERE diff_days >= 3 GROUP BY order_id, order_name
"""


def shop_delivery_days(spark: SparkSession, root: str, at_least: int = 10
                       ) -> DataFrame:
    """Order-to-delivery days summed per shop, shops with at least ``at_least``."""
    lines = delivery_lines(_orders(spark, root), _receipts(spark, root))
    return (lines.where(F.col("diff_days") >= 0)
            .groupBy("order_shop")
            .agg(F.sum("diff_days").cast("bigint").alias("total_days"))
            .where(F.col("total_days") >= at_least))


SHOP_DELIVERY_DAYS_SQL = _PARSED + """
SELECT order_shop, CAST(sum(diff_days) AS BIGINT) AS total_days FROM l
WHERE diff_days >= 0 GROUP BY order_shop HAVING sum(diff_days) >= 10
"""


def orders_without_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Delivery orders with no delivery receipt at all."""
    return (_orders(spark, root).select("order_id", "order_shop", "order_name")
            .join(_receipts(spark, root).select("order_id"), "order_id",
                  "left_anti"))


ORDERS_WITHOUT_RECEIPTS_SQL = """
SELECT order_id, order_shop, order_name FROM delivery_orders o
WHERE NOT EXISTS (SELECT 1 FROM delivery_receipts r WHERE r.order_id = o.order_id)
"""


def order_receipt_count(spark: SparkSession, root: str) -> DataFrame:
    """Order headers with their number of receipts; orders without drop out.

    Receipts are counted per order first, then joined to the headers.
    """
    counts = (_receipts(spark, root).groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("receipt_count")))
    return (_orders(spark, root).join(counts, "order_id")
            .select("order_id", "order_shop", "order_name", "order_date",
                    "receipt_count"))


ORDER_RECEIPT_COUNT_SQL = """
SELECT o.order_id, o.order_shop, o.order_name, o.order_date, count(*) AS receipt_count
FROM delivery_orders o JOIN delivery_receipts r USING (order_id)
GROUP BY o.order_id, o.order_shop, o.order_name, o.order_date
"""


def _slots_on(receipts: DataFrame, day: str) -> DataFrame:
    """Receipts 1, 2 and 3 of any order that were delivered on ``day``."""
    return receipts.where(F.col("order_receipt_id").isin(*SLOTS)
                          & (parse_slash_date("delivery_date")
                             == F.lit(dt.date.fromisoformat(day))))


# Delivery day and goods group used by the default runs of the slot matches.
SLOT_DAY, SLOT_GROUP = "2025-01-19", "書籍"


def order_slot_match_any(spark: SparkSession, root: str, day: str = SLOT_DAY,
                         group: str = SLOT_GROUP) -> DataFrame:
    """Orders where any of slots 1-3 has delivery day ``day`` and group ``group``."""
    return (_slots_on(_receipts(spark, root), day)
            .where(F.col("item_group") == group).select("order_id").distinct())


_SLOTS = r"""
WITH r AS (
  SELECT order_id, order_receipt_id, item_group,
    CASE WHEN regexp_full_match(delivery_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
           THEN try_strptime(delivery_date, '%Y/%m/%d')::DATE END AS d
  FROM delivery_receipts WHERE order_receipt_id IN (1, 2, 3))
"""

ORDER_SLOT_MATCH_ANY_SQL = _SLOTS + """
SELECT DISTINCT order_id FROM r WHERE d = DATE '2025-01-19' AND item_group = '書籍'
"""


def order_slot_match_first(spark: SparkSession, root: str, day: str = SLOT_DAY,
                           group: str = SLOT_GROUP) -> DataFrame:
    """Orders whose lowest slot delivered on ``day`` carries group ``group``."""
    return (_slots_on(_receipts(spark, root), day).groupBy("order_id")
            .agg(F.min(F.struct("order_receipt_id", "item_group")).alias("first"))
            .where(F.col("first.item_group") == group).select("order_id"))


ORDER_SLOT_MATCH_FIRST_SQL = _SLOTS + """
SELECT order_id FROM (
  SELECT order_id, item_group,
         row_number() OVER (PARTITION BY order_id ORDER BY order_receipt_id) AS rn
  FROM r WHERE d = DATE '2025-01-19')
WHERE rn = 1 AND item_group = '書籍'
"""


def delivery_order_mart(spark: SparkSession, root: str,
                        out_dir: str | None = None) -> DataFrame:
    """A narrow mart of orders with parsed dates, written as its own table.

    Alongside, a one-row report table records how many order dates could
    not be parsed.
    """
    mart = _orders(spark, root).select(
        "order_id", "order_shop", parse_order_date("order_date").alias("order_date"))
    out_dir = out_dir or new_run_dir(spark, "delivery_order_mart")
    path = write_version(mart, f"{out_dir}/delivery_order_mart")
    saved = spark.read.parquet(path)
    write_version(saved.agg(F.count(F.lit(1)).alias("orders"),
                            F.count_if(F.col("order_date").isNull())
                            .alias("unparsed_dates")),
                  f"{out_dir}/delivery_order_mart_report")
    return saved


DELIVERY_ORDER_MART_SQL = _PARSED + "SELECT order_id, order_shop, ordered FROM o"


def delivery_sla_report(spark: SparkSession, root: str, days: int = 3
                        ) -> DataFrame:
    """Per shop: orders, undelivered, late lines, worst delay, unreadable dates.

    Receipts are reduced to one row per order (any receipt, late lines,
    worst delay) in the aggregation right after the join, so the final
    aggregation per shop sees one row per order.
    """
    orders = _orders(spark, root).select(
        "order_id", "order_shop", parse_order_date("order_date").alias("_ordered"))
    receipts = _receipts(spark, root).select(
        "order_id", parse_slash_date("delivery_date").alias("_delivered"),
        F.lit(True).alias("_receipt"))
    per_order = (orders.join(receipts, "order_id", "left")
                 .withColumn("_diff", F.datediff("_delivered", "_ordered"))
                 .groupBy("order_id", "order_shop", "_ordered")
                 .agg(F.count("_receipt").alias("_receipts"),
                      F.count_if(F.col("_diff") >= days).alias("_late"),
                      F.max("_diff").alias("_max")))
    return (per_order.groupBy("order_shop")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("_receipts") == 0).alias("undelivered"),
                 F.sum("_late").cast("bigint").alias("late_lines"),
                 F.max("_max").cast("int").alias("max_diff_days"),
                 F.count_if(F.col("_ordered").isNull()).alias("bad_dates")))


DELIVERY_SLA_REPORT_SQL = _PARSED + """,
per AS (
  SELECT o.order_id, o.order_shop, o.ordered,
         count(r.order_id) AS n_receipts,
         count(*) FILTER (WHERE CAST(r.delivered - o.ordered AS INTEGER) >= 3) AS late,
         max(CAST(r.delivered - o.ordered AS INTEGER)) AS mx
  FROM o LEFT JOIN r USING (order_id)
  GROUP BY o.order_id, o.order_shop, o.ordered)
SELECT order_shop, count(*) AS orders,
       count(*) FILTER (WHERE n_receipts = 0) AS undelivered,
       CAST(sum(late) AS BIGINT) AS late_lines, max(mx) AS max_diff_days,
       count(*) FILTER (WHERE ordered IS NULL) AS bad_dates
FROM per GROUP BY order_shop
"""
