"""Item price history jobs: bands, trends, tax switch, running minimum."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.labels import trend
from tessera.functions.text import code_points
from tessera.session import new_run_dir
from tessera.sources.tables import load, load_distinct
from tessera.sources.versions import write_version


def _prices(spark: SparkSession, root: str) -> DataFrame:
    return load_distinct(spark, root, "price_history")


def price_band_coverage(spark: SparkSession, root: str, total: int = 8
                        ) -> DataFrame:
    """Items whose per-price year bands add up to exactly ``total`` years.

    A band runs from the first to the last year at one price, so bands of a
    price that returns overlap and are counted twice, as the formula says.
    """
    bands = (_prices(spark, root).groupBy("item_id", "price_tax_ex")
             .agg((F.max("year") - F.min("year") + 1).alias("_len")))
    return (bands.groupBy("item_id").agg(F.sum("_len").alias("_years"))
            .where(F.col("_years") == total).select("item_id"))


PRICE_BAND_COVERAGE_SQL = """
SELECT item_id FROM (
  SELECT item_id, price_tax_ex, max(year) - min(year) + 1 AS len
  FROM (SELECT DISTINCT * FROM price_history) GROUP BY item_id, price_tax_ex)
GROUP BY item_id HAVING sum(len) = 8
"""


def price_trends(prices: DataFrame) -> DataFrame:
    """Each item-year flagged up, flat or down against the item's previous year."""
    w = Window.partitionBy("item_id").orderBy("year")
    return prices.select(
        "item_id", "year", "item_name", "price_tax_ex",
        trend(F.col("price_tax_ex"), F.lag("price_tax_ex").over(w)).alias("trend"))


def price_trend_table(spark: SparkSession, root: str,
                      table_dir: str | None = None) -> DataFrame:
    """Price trends written as the next version of a trend table."""
    table_dir = table_dir or f"{new_run_dir(spark, 'price_trend_table')}/trend"
    return spark.read.parquet(
        write_version(price_trends(_prices(spark, root)), table_dir))


PRICE_TREND_TABLE_SQL = """
SELECT item_id, year, item_name, price_tax_ex,
  CASE WHEN price_tax_ex > lag(price_tax_ex) OVER w THEN '↑'
       WHEN price_tax_ex = lag(price_tax_ex) OVER w THEN '→'
       WHEN price_tax_ex < lag(price_tax_ex) OVER w THEN '↓' END AS trend
FROM (SELECT DISTINCT * FROM price_history)
WINDOW w AS (PARTITION BY item_id ORDER BY year)
"""


def cheapest_items_in_year(spark: SparkSession, root: str, year: int = 2020
                           ) -> DataFrame:
    """Items whose price in ``year`` equals that year's lowest price; ties kept.

    The year filter reaches the scan; the minimum is a scalar subquery,
    computed once and compared on every row of the year.
    """
    in_year = _prices(spark, root).where(F.col("year") == year)
    low = in_year.agg(F.min("price_tax_ex")).scalar()
    return (in_year.where(F.col("price_tax_ex") == low)
            .select("item_id", "item_name", "price_tax_ex"))


CHEAPEST_ITEMS_IN_YEAR_SQL = """
SELECT DISTINCT item_id, item_name, price_tax_ex FROM price_history
WHERE year = 2020
  AND price_tax_ex = (SELECT min(price_tax_ex) FROM price_history WHERE year = 2020)
"""


def price_with_tax_switch(spark: SparkSession, root: str,
                          switch_year: int = 2019) -> DataFrame:
    """Pre-tax price before ``switch_year``, price with tax from then on."""
    return _prices(spark, root).select(
        "item_id", "year", "item_name",
        F.when(F.col("year") < switch_year, F.col("price_tax_ex"))
        .otherwise(F.col("price_tax_in")).alias("price"))


PRICE_WITH_TAX_SWITCH_SQL = """
SELECT DISTINCT item_id, year, item_name,
       CASE WHEN year < 2019 THEN price_tax_ex ELSE price_tax_in END AS price
FROM price_history
"""


def taxed_price_filter(spark: SparkSession, root: str, rate: str = "1.1",
                       threshold: int = 1000, name_length: int = 10
                       ) -> DataFrame:
    """Item-years priced above ``threshold`` after markup, or with a name length.

    The markup is exact decimal arithmetic; the name length counts code
    points of the stored name, trailing spaces included.
    """
    marked_up = F.col("price_tax_ex").cast("decimal(20,0)") * F.lit(Decimal(rate))
    keep = (marked_up > F.lit(threshold)) | (code_points("item_name") == name_length)
    return (_prices(spark, root).where(keep)
            .select("item_id", "year", "price_tax_ex", "item_name"))


TAXED_PRICE_FILTER_SQL = """
SELECT DISTINCT item_id, year, price_tax_ex, item_name FROM price_history
WHERE CAST(price_tax_ex AS DECIMAL(20, 0)) * 1.1 > 1000 OR length(item_name) = 10
"""


def item_running_min(spark: SparkSession, root: str) -> DataFrame:
    """Each item's lowest pre-tax price up to and including each year."""
    w = Window.partitionBy("item_id").orderBy("year").rowsBetween(
        Window.unboundedPreceding, 0)
    return _prices(spark, root).select(
        "item_id", "year", "price_tax_ex",
        F.min("price_tax_ex").over(w).alias("running_min"))


ITEM_RUNNING_MIN_SQL = """
SELECT item_id, year, price_tax_ex,
       min(price_tax_ex) OVER (PARTITION BY item_id ORDER BY year) AS running_min
FROM (SELECT DISTINCT * FROM price_history)
"""


def price_index_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The general price level per year, chained over the items priced in both of two years.

    The change of a year is the geometric mean of its items' price changes. A year
    without such items starts a new chain at 100.
    """
    prices = load(spark, root, "price_history").where("price_tax_ex > 0") \
        .groupBy("item_id", "year").agg(F.min("price_tax_ex").alias("price"))
    by_year = Window.partitionBy("item_id").orderBy("year")
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("price").over(by_year))
    years = (prices.withColumn("growth", F.log(F.col("price") / before)).groupBy("year")
                   .agg(F.count("growth").alias("items"), F.avg("growth").alias("growth")))
    # From here on there is one row per calendar year.
    order = Window.partitionBy(F.lit(0)).orderBy("year")
    chains = years.withColumn("chain", F.sum((F.col("items") == 0).cast("int")).over(order))
    grown = F.sum(F.coalesce("growth", F.lit(0.0))).over(Window.partitionBy("chain").orderBy("year"))
    return chains.select("year", "items", F.exp("growth").alias("change"), (100 * F.exp(grown)).alias("price_index"))


PRICE_INDEX_BY_YEAR_SQL = """
WITH p AS (SELECT DISTINCT item_id, year, price_tax_ex AS price FROM price_history WHERE price_tax_ex > 0),
y AS (SELECT p.year, count(b.price) AS items, avg(ln(p.price / b.price)) AS growth
      FROM p LEFT JOIN p b ON b.item_id = p.item_id AND b.year = p.year - 1 GROUP BY 1),
c AS (SELECT *, sum(CASE WHEN items = 0 THEN 1 ELSE 0 END) OVER (ORDER BY year) AS chain FROM y)
SELECT year, items, exp(growth) AS change,
       100 * exp(sum(coalesce(growth, 0)) OVER (PARTITION BY chain ORDER BY year)) AS price_index FROM c
"""
