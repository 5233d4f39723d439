"""Customer jobs: retention of monthly cohorts, value scores, sales with subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import value_ranks
from tessera.session import materialize
from tessera.sources.tables import load, load_distinct


def _month(time: str) -> Column:
    return F.to_date(F.date_trunc("month", time))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of each month's new customers buy in each later month.

    Receipts are reduced to the months in which a customer bought before
    anything else, so a customer with very many receipts is a few rows.
    """
    months = load(spark, root, "receipts").select("cust_id", _month("issued_at").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("cust_id"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    active = (months.withColumn("cohort", first)
                    .groupBy("cohort", since.cast("int").alias("months_since"))
                    .agg(F.count("*").alias("active")))
    # Everyone in a cohort bought in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return active.select("cohort", "months_since", size.alias("cohort_size"), "active",
                         (F.col("active") / size).alias("share"))


CUSTOMER_RETENTION_SQL = """
WITH first AS (SELECT cust_id, date_trunc('month', min(issued_at)) AS cohort FROM receipts GROUP BY 1),
size AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY 1),
active AS (SELECT cohort, date_diff('month', cohort, date_trunc('month', issued_at)) AS months_since,
                  count(DISTINCT cust_id) AS active
           FROM receipts JOIN first USING (cust_id) GROUP BY 1, 2)
SELECT CAST(cohort AS DATE) AS cohort, CAST(months_since AS INTEGER) AS months_since, cohort_size, active,
       active / cohort_size AS share
FROM active JOIN size USING (cohort)
"""


def customer_value_segments(spark: SparkSession, root: str) -> DataFrame:
    """Each customer scored from 1 to 5 on latest purchase, number and amount.

    A score tells in which fifth of all customers the customer lies, by the
    number of those with a lower value; equal values have equal scores.
    """
    totals = materialize(
        load_distinct(spark, root, "receipts", ["receipt_id", "cust_id", "price", "issued_at"])
        .groupBy("cust_id").agg(F.max("issued_at").alias("last_issued"), F.count("*").alias("receipts"),
                                F.sum("price").alias("spend")))
    customers, scored = totals.count(), totals
    for value, score in (("last_issued", "recency"), ("receipts", "frequency"), ("spend", "monetary")):
        lower = F.col("rank").cast("long") - 1
        scored = value_ranks(scored, [], value).withColumn(
            score, (F.floor(5 * lower / F.lit(max(customers, 1))) + 1).cast("int")).drop("rank")
    return scored.select("cust_id", "last_issued", "receipts", "spend", "recency", "frequency", "monetary")


CUSTOMER_VALUE_SEGMENTS_SQL = """
WITH c AS (SELECT cust_id, max(issued_at) AS last_issued, count(*) AS receipts, CAST(sum(price) AS BIGINT) AS spend
           FROM (SELECT DISTINCT receipt_id, cust_id, price, issued_at FROM receipts) GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_issued) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY receipts) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM c
"""


def company_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly receipts, sales and customers per shop, company, district and in total.

    Receipts are first summed per month, shop and customer. Each of these rows
    then counts in its shop, company, district and the total; customers are
    counted once in each, as their rows are merged before counting. Receipts of
    unknown shops or companies count in the total only.
    """
    bought = (load_distinct(spark, root, "receipts", ["receipt_id", "cust_id", "shop_id", "price", "issued_at"])
              .groupBy(_month("issued_at").alias("month"), "shop_id", "cust_id")
              .agg(F.count("*").alias("receipts"), F.sum("price").alias("sales")))
    shops = (load(spark, root, "shops").select("shop_id", "co_cd")
             .join(load(spark, root, "companies").select("co_cd", "district"), "co_cd")
             .dropDuplicates(["shop_id"]))
    named = ["district", "co_cd", "shop_id"]
    level = lambda name, filled: F.struct(F.lit(name).alias("level"), *[
        (F.col(c) if i < filled else F.lit(None).cast("string")).alias(c) for i, c in enumerate(named)])
    total = F.array(level("total", 0))
    levels = F.when(F.col("district").isNull(), total).otherwise(
        F.concat(total, F.array(level("district", 1), level("company", 2), level("shop", 3))))
    group = ["level", "month", *named]
    return (bought.join(shops, "shop_id", "left")
                  .select("month", "cust_id", "receipts", "sales", F.explode(levels).alias("group"))
                  .select("month", "cust_id", "receipts", "sales", "group.*")
                  .groupBy(*group, "cust_id").agg(F.sum("receipts").alias("receipts"), F.sum("sales").alias("sales"))
                  .groupBy(*group).agg(F.sum("receipts").alias("receipts"), F.sum("sales").alias("sales"),
                                       F.count("cust_id").alias("customers")))


COMPANY_SALES_ROLLUP_SQL = """
WITH r AS (SELECT DISTINCT receipt_id, cust_id, shop_id, price, CAST(date_trunc('month', issued_at) AS DATE) AS month
           FROM receipts),
k AS (SELECT r.*, s.co_cd, c.district FROM r JOIN shops s USING (shop_id) JOIN companies c ON c.co_cd = s.co_cd)
SELECT CASE WHEN grouping(shop_id) = 0 THEN 'shop' WHEN grouping(co_cd) = 0 THEN 'company' ELSE 'district' END AS level,
       month, district, co_cd, shop_id, count(*) AS receipts, CAST(sum(price) AS BIGINT) AS sales,
       count(DISTINCT cust_id) AS customers
FROM k GROUP BY GROUPING SETS ((month, district), (month, district, co_cd), (month, district, co_cd, shop_id))
UNION ALL
SELECT 'total', month, NULL, NULL, NULL, count(*), CAST(sum(price) AS BIGINT), count(DISTINCT cust_id)
FROM r GROUP BY month
"""
