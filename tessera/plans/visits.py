"""Daily visitor jobs: weekday pivots and refreshes, gaps and islands, trends.

A shop has at most one row per calendar day, so a shop's series is bounded
by the number of days covered; per-shop windows cannot grow without bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import WEEKDAYS, weekday_label
from tessera.operators.aggregates import pivot_sum
from tessera.operators.mutate import update_long, update_wide
from tessera.operators.sequences import find_gaps, find_islands
from tessera.functions.text import strip_white
from tessera.sources.tables import load, load_distinct, table_path

# Value a freshly built weekday table holds before it is refreshed.
STALE = -1
# Trend symbols for more, equal and fewer visitors.
MORE, SAME, FEWER = "+", "=", "-"


def _visits(spark: SparkSession, root: str) -> DataFrame:
    return load_distinct(spark, root, "daily_visits")


def weekday_visit_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Visitors over all shops per calendar weekday, as one row."""
    return pivot_sum(_visits(spark, root), [], weekday_label("record_date"),
                     {d: d for d in WEEKDAYS}, measure="customers", fill=0)


WEEKDAY_VISIT_PIVOT_SQL = """
WITH v AS (SELECT DISTINCT * FROM daily_visits)
SELECT """ + ",\n       ".join(
    f"CAST(coalesce(sum(customers) FILTER (WHERE isodow(record_date) = {i + 1}), 0)"
    f" AS BIGINT) AS {d}" for i, d in enumerate(WEEKDAYS)) + """
FROM v
"""


def weekday_source(visits: DataFrame) -> DataFrame:
    """Per shop, visitors summed per calendar weekday (null when none counted)."""
    return pivot_sum(visits, ["shop_id"], weekday_label("record_date"),
                     {d: d for d in WEEKDAYS}, measure="customers", fill=None)


def stale_wide_table(shops: DataFrame) -> DataFrame:
    """One row per shop with every weekday column set to the stale marker."""
    return shops.select("shop_id", *[F.lit(STALE).cast("bigint").alias(d)
                                     for d in WEEKDAYS])


def stale_long_table(shops: DataFrame) -> DataFrame:
    """One row per shop and weekday label, holding the stale marker."""
    labels = F.array(*[F.lit(d) for d in WEEKDAYS])
    return shops.select("shop_id", F.explode(labels).alias("weekday"),
                        F.lit(STALE).cast("bigint").alias("value"))


def weekday_wide_update(spark: SparkSession, root: str) -> DataFrame:
    """Every shop's weekday columns replaced from visits, null where none."""
    target = stale_wide_table(load(spark, root, "shops"))
    return update_wide(target, weekday_source(_visits(spark, root)), "shop_id",
                       WEEKDAYS)


_SOURCE = """
WITH v AS (SELECT DISTINCT * FROM daily_visits),
src AS (SELECT shop_id, """ + ", ".join(
    f"CAST(sum(customers) FILTER (WHERE isodow(record_date) = {i + 1}) AS BIGINT) AS {d}"
    for i, d in enumerate(WEEKDAYS)) + """ FROM v GROUP BY shop_id)
"""

WEEKDAY_WIDE_UPDATE_SQL = _SOURCE + """
SELECT s.shop_id, """ + ", ".join(f"src.{d}" for d in WEEKDAYS) + """
FROM shops s LEFT JOIN src ON src.shop_id = s.shop_id
"""


def weekday_wide_update_default(spark: SparkSession, root: str) -> DataFrame:
    """Only shops found in visits are refreshed, with 0 for a missing weekday."""
    target = stale_wide_table(load(spark, root, "shops"))
    return update_wide(target, weekday_source(_visits(spark, root)), "shop_id",
                       WEEKDAYS, default=0, matched_only=True)


WEEKDAY_WIDE_UPDATE_DEFAULT_SQL = _SOURCE + """
SELECT s.shop_id, """ + ", ".join(
    f"CASE WHEN src.shop_id IS NULL THEN -1 ELSE coalesce(src.{d}, 0) END AS {d}"
    for d in WEEKDAYS) + """
FROM shops s LEFT JOIN src ON src.shop_id = s.shop_id
"""


def weekday_long_update(spark: SparkSession, root: str) -> DataFrame:
    """A long per-shop weekday table refreshed from the wide visit source."""
    target = stale_long_table(load(spark, root, "shops"))
    return update_long(target, weekday_source(_visits(spark, root)), "shop_id",
                       "weekday", "value", WEEKDAYS)


_LONG = _SOURCE + """,
tgt AS (SELECT s.shop_id, d.weekday FROM shops s,
        (VALUES """ + ", ".join(f"('{d}')" for d in WEEKDAYS) + """) d(weekday)),
val AS (SELECT t.shop_id, t.weekday,
        CASE t.weekday """ + " ".join(f"WHEN '{d}' THEN src.{d}" for d in WEEKDAYS) + """
        END AS value
        FROM tgt t LEFT JOIN src ON src.shop_id = t.shop_id)
"""

WEEKDAY_LONG_UPDATE_SQL = _LONG + "SELECT shop_id, weekday, value FROM val"


def weekday_long_update_default(spark: SparkSession, root: str) -> DataFrame:
    """As the long refresh, with 0 for anything the wide source lacks."""
    target = stale_long_table(load(spark, root, "shops"))
    return update_long(target, weekday_source(_visits(spark, root)), "shop_id",
                       "weekday", "value", WEEKDAYS, default=0)


WEEKDAY_LONG_UPDATE_DEFAULT_SQL = _LONG + \
    "SELECT shop_id, weekday, coalesce(value, 0) AS value FROM val"


def weekday_long_update_inner_default(spark: SparkSession, root: str) -> DataFrame:
    """As the long refresh from the visit sheets: 0 for a missing weekday, null
    for a shop without any sheet."""
    target = stale_long_table(load(spark, root, "shops"))
    sheets = spark.read.parquet(table_path(root, "visit_sheets")).distinct()
    return update_long(target, weekday_source(sheets), "shop_id", "weekday", "value",
                       WEEKDAYS, default=0, inside=True)


WEEKDAY_LONG_UPDATE_INNER_DEFAULT_SQL = \
    _LONG.replace("daily_visits", "visit_sheets") + """
SELECT val.shop_id, weekday,
       CASE WHEN src.shop_id IS NOT NULL THEN coalesce(value, 0) END AS value
FROM val LEFT JOIN src ON src.shop_id = val.shop_id
"""


def visit_weekday_label_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the visit tables whose typed weekday is not that of their date."""
    days = [d.capitalize() for d in WEEKDAYS]
    right = F.element_at(F.array(*map(F.lit, days)), F.weekday("record_date") + 1)
    typed = F.lower(strip_white("dow"))
    typed = F.when(typed == "thr", "thu").otherwise(typed)
    found = None
    for name in ("daily_visits", "visit_sheets"):
        rows = (spark.read.parquet(table_path(root, name)).distinct()
                .where((typed != "") & (typed != F.lower(right)))
                .select(F.lit(name).alias("source"), "shop_id", "record_date", "dow",
                        right.alias("calendar_dow")))
        found = rows if found is None else found.unionByName(rows)
    return found


VISIT_WEEKDAY_LABEL_CHECK_SQL = r"""
WITH v AS (SELECT DISTINCT 'daily_visits' AS source, * FROM daily_visits
           UNION ALL SELECT DISTINCT 'visit_sheets', * FROM visit_sheets),
t AS (SELECT *, lower(regexp_replace(dow, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS typed,
             ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][isodow(record_date)]
               AS calendar_dow FROM v)
SELECT source, shop_id, record_date, dow, calendar_dow FROM t
WHERE typed <> '' AND replace(typed, 'thr', 'thu') <> lower(calendar_dow)
"""


def visit_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days missing between each shop's reported days."""
    return find_gaps(load(spark, root, "daily_visits"), ["shop_id"], "record_date")


VISIT_DAY_GAPS_SQL = """
SELECT shop_id, gap_start, gap_end FROM (
  SELECT shop_id, record_date + 1 AS gap_start,
         lead(record_date) OVER (PARTITION BY shop_id ORDER BY record_date) - 1 AS gap_end
  FROM (SELECT DISTINCT shop_id, record_date FROM daily_visits))
WHERE gap_end >= gap_start
"""


def visit_day_islands(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of consecutive reported days per shop."""
    return find_islands(load(spark, root, "daily_visits"), ["shop_id"],
                        "record_date")


VISIT_DAY_ISLANDS_SQL = """
WITH d AS (SELECT DISTINCT shop_id, record_date FROM daily_visits),
g AS (SELECT shop_id, record_date,
        record_date - CAST(row_number() OVER (PARTITION BY shop_id ORDER BY record_date)
                           AS INTEGER) AS grp FROM d)
SELECT shop_id, min(record_date) AS run_start, max(record_date) AS run_end,
       CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY shop_id, grp
"""


def visit_trend_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each reported day flagged +, = or - against the shop's previous day."""
    w = Window.partitionBy("shop_id").orderBy("record_date")
    prev = F.lag("customers").over(w)
    cur = F.col("customers")
    flag = (F.when(cur > prev, F.lit(MORE)).when(cur == prev, F.lit(SAME))
            .when(cur < prev, F.lit(FEWER)))
    return _visits(spark, root).select("shop_id", "record_date", "customers",
                                       flag.alias("var"))


VISIT_TREND_FLAGS_SQL = """
SELECT shop_id, record_date, customers,
  CASE WHEN customers > lag(customers) OVER w THEN '+'
       WHEN customers = lag(customers) OVER w THEN '='
       WHEN customers < lag(customers) OVER w THEN '-' END AS var
FROM (SELECT DISTINCT * FROM daily_visits)
WINDOW w AS (PARTITION BY shop_id ORDER BY record_date)
"""


def visit_previous_day(spark: SparkSession, root: str) -> DataFrame:
    """Each reported day beside the shop's previous reported day and count."""
    w = Window.partitionBy("shop_id").orderBy("record_date")
    return _visits(spark, root).select(
        "shop_id", "record_date", "customers",
        F.lag("record_date").over(w).alias("prev_date"),
        F.lag("customers").over(w).alias("prev_customers"))


VISIT_PREVIOUS_DAY_SQL = """
SELECT shop_id, record_date, customers,
       lag(record_date) OVER w AS prev_date, lag(customers) OVER w AS prev_customers
FROM (SELECT DISTINCT * FROM daily_visits)
WINDOW w AS (PARTITION BY shop_id ORDER BY record_date)
"""


def shop_day_grid(spark: SparkSession, root: str,
                  start_date: str = "2025-01-01", end_date: str = "2025-01-31"
                  ) -> DataFrame:
    """Every shop times every day of the period, with reported visitor counts.

    Each shop row generates its own days (no cross join); visits are read
    for the period only, so the date filter reaches the scan.
    """
    lo, hi = dt.date.fromisoformat(start_date), dt.date.fromisoformat(end_date)
    days = F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))
    grid = load(spark, root, "shops").select(
        "shop_id", F.explode(days).alias("record_date"))
    visits = (_visits(spark, root)
              .where(F.col("record_date").between(F.lit(lo), F.lit(hi)))
              .select("shop_id", "record_date", "customers",
                      F.lit(True).alias("reported")))
    return (grid.join(visits, ["shop_id", "record_date"], "left")
            .select("shop_id", "record_date",
                    F.coalesce("reported", F.lit(False)).alias("reported"),
                    "customers"))


SHOP_DAY_GRID_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS record_date
              FROM generate_series(DATE '2025-01-01', DATE '2025-01-31',
                                   INTERVAL 1 DAY) t(d)),
v AS (SELECT DISTINCT shop_id, record_date, customers FROM daily_visits)
SELECT s.shop_id, d.record_date, v.shop_id IS NOT NULL AS reported, v.customers
FROM shops s CROSS JOIN days d
LEFT JOIN v ON v.shop_id = s.shop_id AND v.record_date = d.record_date
"""


def visit_counts_merged(spark: SparkSession, root: str) -> DataFrame:
    """Daily and paper visitor counts as one series, with the days on which they contradict.

    Both tables are reduced together in one aggregation, so a day is never lost
    or doubled. Paper counts are copied by hand and only fill gaps.
    """
    count = lambda name, column: load(spark, root, name).select(
        "shop_id", "record_date", *[(F.col("customers") if c == column else F.lit(None).cast("int")).alias(c)
                                    for c in ("daily_count", "sheet_count")])
    both = count("daily_visits", "daily_count").unionByName(count("visit_sheets", "sheet_count"))
    daily, sheet = F.col("daily_count"), F.col("sheet_count")
    return (both.groupBy("shop_id", "record_date")
                .agg(F.max("daily_count").alias("daily_count"), F.max("sheet_count").alias("sheet_count"))
                .select("shop_id", "record_date", F.coalesce(daily, sheet).alias("customers"), "daily_count",
                        "sheet_count", F.coalesce(daily != sheet, F.lit(False)).alias("conflict")))


VISIT_COUNTS_MERGED_SQL = """
WITH d AS (SELECT DISTINCT shop_id, record_date, customers FROM daily_visits),
s AS (SELECT DISTINCT shop_id, record_date, customers FROM visit_sheets)
SELECT shop_id, record_date, coalesce(d.customers, s.customers) AS customers, d.customers AS daily_count,
       s.customers AS sheet_count, coalesce(d.customers <> s.customers, false) AS conflict
FROM d FULL JOIN s USING (shop_id, record_date)
"""
