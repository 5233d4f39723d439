"""Receipts jobs: totals, per-customer sequences, medians, lookups, copies.

Receipts is the largest table, one customer holds a large share of it and
rows arrive repeated. Per-customer sequences therefore go through
``sequence_window``, which splits hot customers and drops repeats inside the
shuffle it already needs; aggregates rely on partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import normalized_status
from tessera.operators.aggregates import median_from_counts, pivot_sum, value_counts
from tessera.operators.ordered import sequence_window
from tessera.operators.rows import first_row, rows_at_min
from tessera.operators.sequences import find_islands
from tessera.session import new_run_dir
from tessera.sources.tables import load, load_distinct
from tessera.sources.versions import write_version

# Order of a customer's receipts: issue time, then receipt id.
ISSUE_ORDER = ["issued_at", "receipt_id"]


def _receipts(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "receipts")


def receipt_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row for the whole table: receipts, total amount, first and last time."""
    return load_distinct(spark, root, "receipts",
                         ["receipt_id", "price", "issued_at"]).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("price").cast("bigint").alias("total_price"),
        F.min("issued_at").alias("first_issued"),
        F.max("issued_at").alias("last_issued"))


RECEIPT_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT * FROM receipts)
SELECT count(*) AS receipts, CAST(sum(price) AS BIGINT) AS total_price,
       min(issued_at) AS first_issued, max(issued_at) AS last_issued
FROM r
"""


def shop_receipt_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per shop: receipts, sum, min, max and mean amount, paid-with count, times."""
    cols = ["receipt_id", "shop_id", "price", "payment", "issued_at"]
    return load_distinct(spark, root, "receipts", cols).groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("price").cast("bigint").alias("total_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").cast("double").alias("avg_price"),
        F.count("payment").alias("paid_with_method"),
        F.min("issued_at").alias("first_issued"),
        F.max("issued_at").alias("last_issued"))


SHOP_RECEIPT_STATS_SQL = """
WITH r AS (SELECT DISTINCT * FROM receipts)
SELECT shop_id, count(*) AS receipts, CAST(sum(price) AS BIGINT) AS total_price,
       min(price) AS min_price, max(price) AS max_price,
       CAST(avg(price) AS DOUBLE) AS avg_price, count(payment) AS paid_with_method,
       min(issued_at) AS first_issued, max(issued_at) AS last_issued
FROM r GROUP BY shop_id
"""


def customer_totals(receipts: DataFrame) -> DataFrame:
    """Receipts and amount per customer, from distinct receipts."""
    return receipts.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("price").cast("bigint").alias("total_price"))


def derived_table_filter(spark: SparkSession, root: str,
                         min_receipts: int = 20) -> DataFrame:
    """Customers with at least ``min_receipts`` receipts, from per-customer totals."""
    totals = customer_totals(load_distinct(
        spark, root, "receipts", ["receipt_id", "cust_id", "price"])).alias("t")
    return totals.where(F.col("t.receipts") >= min_receipts)


DERIVED_TABLE_FILTER_SQL = """
SELECT * FROM (
  SELECT cust_id, count(*) AS receipts, CAST(sum(price) AS BIGINT) AS total_price
  FROM (SELECT DISTINCT * FROM receipts) GROUP BY cust_id) t
WHERE t.receipts >= 20
"""


def receipt_point_lookup(spark: SparkSession, root: str, cust_id: int = 2104,
                         seq: int = 5) -> DataFrame:
    """Receipts of one customer and sequence number; both filters reach the scan."""
    hits = _receipts(spark, root).where(
        (F.col("cust_id") == F.lit(cust_id)) & (F.col("seq") == F.lit(seq)))
    return hits.distinct()


RECEIPT_POINT_LOOKUP_SQL = """
SELECT DISTINCT * FROM receipts WHERE cust_id = 2104 AND seq = 5
"""


def receipts_in_period(spark: SparkSession, root: str,
                       start_date: str = "2024-01-01",
                       end_date: str = "2024-03-31",
                       min_price: int = 5000) -> DataFrame:
    """Receipts issued in a date period that are large or paid by code.

    The parameters are bound with named SQL parameters, and the period is a
    half-open timestamp range so that it reaches the Parquet scan.
    """
    _receipts(spark, root).createOrReplaceTempView("_receipts_src")
    rows = spark.sql(
        """
        SELECT receipt_id, cust_id, shop_id, price, issued_at
        FROM _receipts_src
        WHERE issued_at >= CAST(CAST(:start_date AS DATE) AS TIMESTAMP_NTZ)
          AND issued_at < CAST(date_add(CAST(:end_date AS DATE), 1) AS TIMESTAMP_NTZ)
          AND (price >= :min_price OR payment = 'qr')
        """,
        args={"start_date": start_date, "end_date": end_date,
              "min_price": min_price})
    return rows.distinct()


RECEIPTS_IN_PERIOD_SQL = """
SELECT DISTINCT receipt_id, cust_id, shop_id, price, issued_at FROM receipts
WHERE CAST(issued_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  AND (price >= 5000 OR payment = 'qr')
"""


def lowest_receipt_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's receipts at their lowest amount, ties kept."""
    cols = ["receipt_id", "cust_id", "seq", "price"]
    lowest = rows_at_min(_receipts(spark, root).select(*cols), ["cust_id"], "price")
    # Repeats tie with their original; dropping them here touches few rows.
    return lowest.distinct()


LOWEST_RECEIPT_PER_CUSTOMER_SQL = """
WITH r AS (SELECT DISTINCT receipt_id, cust_id, seq, price FROM receipts)
SELECT * FROM r WHERE price = (SELECT min(price) FROM r r2 WHERE r2.cust_id = r.cust_id)
"""


def first_receipt_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's whole first receipt by sequence number, then receipt id.

    Repeats are exact copies, so whichever copy wins is the same row and no
    separate de-duplication is needed.
    """
    first = first_row(_receipts(spark, root), ["cust_id"], ["seq", "receipt_id"])
    return first.select("cust_id", "receipt_id", "seq", "shop_id", "price",
                        "issued_at")


FIRST_RECEIPT_PER_CUSTOMER_SQL = """
SELECT cust_id, receipt_id, seq, shop_id, price, issued_at FROM (
  SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY seq, receipt_id) AS rn
  FROM receipts) WHERE rn = 1
"""


def first_last_diff(receipts: DataFrame, out: str = "diff") -> DataFrame:
    """Per customer, first receipt's amount minus the last one's, by seq.

    ``min_by``/``max_by`` over (seq, receipt_id) in one partial aggregation:
    no sort of a customer's receipts and no skew from large customers.
    """
    key = F.struct("seq", "receipt_id")
    return receipts.groupBy("cust_id").agg(
        (F.min_by("price", key).cast("bigint")
         - F.max_by("price", key).cast("bigint")).alias(out))


def first_last_price_diff(spark: SparkSession, root: str) -> DataFrame:
    """First-minus-last receipt amount per customer."""
    return first_last_diff(_receipts(spark, root))


FIRST_LAST_PRICE_DIFF_SQL = """
WITH r AS (SELECT DISTINCT * FROM receipts),
f AS (SELECT cust_id, price, row_number() OVER (PARTITION BY cust_id
        ORDER BY seq, receipt_id) AS a,
      row_number() OVER (PARTITION BY cust_id ORDER BY seq DESC, receipt_id DESC) AS b
      FROM r)
SELECT cust_id, CAST(sum(CASE WHEN a = 1 THEN price ELSE 0 END)
                   - sum(CASE WHEN b = 1 THEN price ELSE 0 END) AS BIGINT) AS diff
FROM f GROUP BY cust_id
"""


# A customer with more receipts than this is split across several tasks.
ROWS_PER_TASK = 4_000_000


def _customer_sequence(spark: SparkSession, root: str, cols: list[str],
                       rows_per_slice: int, **kw) -> DataFrame:
    receipts = _receipts(spark, root).select(*cols)
    return sequence_window(receipts, ["cust_id"], ISSUE_ORDER,
                           split_on="issued_at", drop_copies_by=["receipt_id"],
                           rows_per_slice=rows_per_slice, **kw)


def previous_receipt_price(spark: SparkSession, root: str,
                           rows_per_slice: int = ROWS_PER_TASK) -> DataFrame:
    """Each receipt with the amount of the customer's previous receipt."""
    return _customer_sequence(
        spark, root, ["receipt_id", "cust_id", "issued_at", "price"], rows_per_slice,
        previous={"prev_price": "price"})


PREVIOUS_RECEIPT_PRICE_SQL = """
SELECT receipt_id, cust_id, issued_at, price,
       lag(price) OVER (PARTITION BY cust_id ORDER BY issued_at, receipt_id) AS prev_price
FROM (SELECT DISTINCT * FROM receipts)
"""


def next_receipt_time(spark: SparkSession, root: str,
                      rows_per_slice: int = ROWS_PER_TASK) -> DataFrame:
    """Each receipt with the issue time of the customer's next receipt."""
    return _customer_sequence(
        spark, root, ["receipt_id", "cust_id", "issued_at"], rows_per_slice,
        following={"next_issued_at": "issued_at"})


NEXT_RECEIPT_TIME_SQL = """
SELECT receipt_id, cust_id, issued_at,
       lead(issued_at) OVER (PARTITION BY cust_id ORDER BY issued_at, receipt_id)
         AS next_issued_at
FROM (SELECT DISTINCT * FROM receipts)
"""


def receipt_renumber(spark: SparkSession, root: str,
                     rows_per_slice: int = ROWS_PER_TASK) -> DataFrame:
    """Each customer's receipts renumbered 1, 2, 3 in issue order."""
    out = _customer_sequence(
        spark, root, ["receipt_id", "cust_id", "seq", "issued_at"], rows_per_slice,
        number="new_seq")
    return out.select("receipt_id", "cust_id", F.col("seq").alias("old_seq"),
                      F.col("new_seq").cast("bigint"))


RECEIPT_RENUMBER_SQL = """
SELECT receipt_id, cust_id, seq AS old_seq,
       row_number() OVER (PARTITION BY cust_id ORDER BY issued_at, receipt_id) AS new_seq
FROM (SELECT DISTINCT * FROM receipts)
"""


def receipt_both_ends(spark: SparkSession, root: str,
                      rows_per_slice: int = ROWS_PER_TASK) -> DataFrame:
    """Each receipt's position from the customer's first and last receipt."""
    out = _customer_sequence(
        spark, root, ["receipt_id", "cust_id", "issued_at"], rows_per_slice,
        number="pos_from_first", number_from_end="pos_from_last")
    return out.select("receipt_id", "cust_id",
                      F.col("pos_from_first").cast("bigint"),
                      F.col("pos_from_last").cast("bigint"))


RECEIPT_BOTH_ENDS_SQL = """
SELECT receipt_id, cust_id,
  row_number() OVER (PARTITION BY cust_id ORDER BY issued_at, receipt_id) AS pos_from_first,
  row_number() OVER (PARTITION BY cust_id ORDER BY issued_at DESC, receipt_id DESC)
    AS pos_from_last
FROM (SELECT DISTINCT * FROM receipts)
"""


def receipt_global_number(spark: SparkSession, root: str,
                          rows_per_slice: int = ROWS_PER_TASK) -> DataFrame:
    """Every receipt numbered over the whole table by issue time.

    A window without a partition would run on one task; the whole table is
    sliced by issue time instead and slice offsets are added afterwards.
    """
    receipts = _receipts(spark, root).select("receipt_id", "issued_at")
    out = sequence_window(receipts, [], ISSUE_ORDER, number="row_nbr",
                          split_on="issued_at", drop_copies_by=["receipt_id"],
                          rows_per_slice=rows_per_slice)
    return out.select("receipt_id", "issued_at", F.col("row_nbr").cast("bigint"))


RECEIPT_GLOBAL_NUMBER_SQL = """
SELECT receipt_id, issued_at,
       row_number() OVER (ORDER BY issued_at, receipt_id) AS row_nbr
FROM (SELECT DISTINCT receipt_id, issued_at FROM receipts)
"""


def receipt_price_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median amount per shop, plus one row (shop null) over all receipts.

    Both come from one table of (shop, price, count): the overall counts are
    its sums per price, so the receipts are read and de-duplicated once.
    """
    receipts = load_distinct(spark, root, "receipts",
                             ["receipt_id", "shop_id", "price"])
    counts = value_counts(receipts, ["shop_id"], "price")
    per_shop = median_from_counts(counts, ["shop_id"], "price",
                                  out="median_price", count_out="receipts")
    overall_counts = counts.groupBy("price").agg(F.sum("_c").alias("_c"))
    overall = (median_from_counts(overall_counts, [], "price", out="median_price",
                                  count_out="receipts")
               .select(F.lit(None).cast("string").alias("shop_id"),
                       "receipts", "median_price"))
    return per_shop.select("shop_id", "receipts", "median_price").unionByName(overall)


RECEIPT_PRICE_MEDIAN_SQL = """
WITH r AS (SELECT DISTINCT * FROM receipts)
SELECT shop_id, count(*) AS receipts, CAST(median(price) AS DOUBLE) AS median_price
FROM r GROUP BY shop_id
UNION ALL
SELECT NULL, count(*), CAST(median(price) AS DOUBLE) FROM r
"""


def shop_distinct_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per shop, as an estimate that is never off.

    Most shops have few customers, so counting them exactly moves less than a
    sketch per shop would.
    """
    return (_receipts(spark, root).groupBy("shop_id")
            .agg(F.count_distinct("cust_id")
                 .cast("double").alias("customers_est")))


def receipt_price_quantiles_approx(spark: SparkSession, root: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """50th, 90th and 99th percentile amount per shop by a quantile sketch.

    ``accuracy`` 10,000 bounds the rank error at 0.01% of each shop's count.
    """
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (load_distinct(spark, root, "receipts", ["receipt_id", "shop_id", "price"])
            .groupBy("shop_id")
            .agg(F.count(F.lit(1)).alias("receipts"), q.alias("_q"))
            .select("shop_id", "receipts",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def receipts_keyset_page(spark: SparkSession, root: str,
                         before_time: str = "2025-06-30 12:00:00",
                         before_id: int = 2**62, page_size: int = 100
                         ) -> DataFrame:
    """The ``page_size`` receipts at or before (time, id), latest first.

    Rows are counted per day first, and only as many of the latest days are read
    as the page needs: more of them when repeated rows leave it short. Only the
    page itself is numbered in one task.
    """
    t = F.lit(before_time).cast("timestamp_ntz")
    receipts = _receipts(spark, root).select(
        "receipt_id", "issued_at", "cust_id", "price")
    before = receipts.where((F.col("issued_at") < t) | (
        (F.col("issued_at") == t) & (F.col("receipt_id") <= before_id)))
    days = sorted(before.groupBy(F.to_date("issued_at").alias("day")).count().collect(),
                  reverse=True)
    latest, rows, wanted = before.where(F.lit(False)), 0, page_size
    while days:
        while days and rows < wanted:
            first, n = days.pop(0)
            rows += n
        latest = before.where(F.col("issued_at") >= F.lit(first).cast("timestamp_ntz")).distinct()
        short = page_size - latest.count()
        if short <= 0:
            break
        wanted = rows + short
    order = [F.col("issued_at").desc(), F.col("receipt_id").desc()]
    return latest.orderBy(*order).limit(page_size).withColumn(
        "pos", F.row_number().over(Window.orderBy(*order)))


RECEIPTS_KEYSET_PAGE_SQL = """
SELECT receipt_id, issued_at, cust_id, price,
       CAST(row_number() OVER (ORDER BY issued_at DESC, receipt_id DESC) AS INTEGER) AS pos
FROM (SELECT DISTINCT receipt_id, issued_at, cust_id, price FROM receipts
      WHERE issued_at < TIMESTAMP '2025-06-30 12:00:00'
         OR (issued_at = TIMESTAMP '2025-06-30 12:00:00'
             AND receipt_id <= 4611686018427387904))
ORDER BY issued_at DESC, receipt_id DESC LIMIT 100
"""


def write_clustered(df: DataFrame, table_dir: str, by: str) -> str:
    """Write ``df`` range-partitioned and sorted by ``by``; return the path.

    Each file then covers a narrow range of ``by``, and Parquet min/max
    statistics let a range read skip every other file and row group. The
    number of ranges is left to adaptive execution, which sizes them by the
    advisory partition size, so files stay near that size at any scale.
    """
    laid_out = df.repartitionByRange(F.col(by)).sortWithinPartitions(by)
    return write_version(laid_out, table_dir)


def read_range(spark: SparkSession, path: str, column: str, lo, hi) -> DataFrame:
    """Rows of a clustered copy with ``lo <= column < hi`` (values or columns)."""
    lo = lo if isinstance(lo, Column) else F.lit(lo)
    hi = hi if isinstance(hi, Column) else F.lit(hi)
    return spark.read.parquet(path).where((F.col(column) >= lo) & (F.col(column) < hi))


def receipts_clustered_copy(spark: SparkSession, root: str,
                            out_dir: str | None = None,
                            check_from: str = "2024-05-01",
                            check_to: str = "2024-06-01") -> DataFrame:
    """Distinct receipts written clustered by issue time, checked on a range.

    After writing, the receipts of ``[check_from, check_to)`` are read back
    from the copy and compared with the source; a difference is an error.
    """
    receipts = load_distinct(spark, root, "receipts")
    out_dir = out_dir or new_run_dir(spark, "receipts_clustered_copy")
    path = write_clustered(receipts, f"{out_dir}/receipts_by_time", "issued_at")
    lo = F.lit(dt.datetime.fromisoformat(check_from).isoformat(sep=" ")) \
        .cast("timestamp_ntz")
    hi = F.lit(dt.datetime.fromisoformat(check_to).isoformat(sep=" ")) \
        .cast("timestamp_ntz")
    copy = read_range(spark, path, "issued_at", lo, hi)
    source = receipts.where((F.col("issued_at") >= lo) & (F.col("issued_at") < hi))
    if copy.count() != source.count() or copy.subtract(source).limit(1).count():
        raise RuntimeError("clustered copy differs from the source range")
    return spark.read.parquet(path)


RECEIPTS_CLUSTERED_COPY_SQL = "SELECT DISTINCT * FROM receipts"


def receipt_shop_company(spark: SparkSession, root: str) -> DataFrame:
    """Each receipt with its shop and the shop's owning company."""
    receipts = (_receipts(spark, root)
                .select("receipt_id", "cust_id", "price", "shop_id")
                .distinct())
    shops = load(spark, root, "shops").select("shop_id", "co_cd")
    companies = load(spark, root, "companies").select("co_cd", "co_name", "district")
    return (receipts.join(shops, "shop_id").join(companies, "co_cd")
            .select("receipt_id", "cust_id", "price", "shop_id", "co_cd",
                    "co_name", "district"))


RECEIPT_SHOP_COMPANY_SQL = """
SELECT r.receipt_id, r.cust_id, r.price, r.shop_id, s.co_cd, c.co_name, c.district
FROM (SELECT DISTINCT receipt_id, cust_id, price, shop_id FROM receipts) r
JOIN shops s ON s.shop_id = r.shop_id
JOIN companies c ON c.co_cd = s.co_cd
"""


def residents_with_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Residents having at least one receipt, each once.

    Customer ids are made distinct first (partially, before the shuffle), so
    a customer with a huge number of receipts ships one row per task.
    """
    payers = _receipts(spark, root).select(F.col("cust_id").alias("resident_id")) \
        .distinct()
    return (load(spark, root, "residents").select("resident_id", "name")
            .join(payers, "resident_id", "left_semi"))


RESIDENTS_WITH_RECEIPTS_SQL = """
SELECT resident_id, name FROM residents r
WHERE EXISTS (SELECT 1 FROM receipts c WHERE c.cust_id = r.resident_id)
"""


def monthly_running_totals(receipts: DataFrame) -> DataFrame:
    """Per shop and month with receipts: the running total up to that month."""
    monthly = (receipts.groupBy("shop_id",
                                F.trunc(F.to_date("issued_at"), "month").alias("month"))
               .agg(F.sum("price").cast("bigint").alias("_m")))
    w = Window.partitionBy("shop_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0)
    return monthly.select("shop_id", "month",
                          F.sum("_m").over(w).cast("bigint").alias("cumulative"))


def decumulate(df: DataFrame, keys: list[str], order: str, value: str,
               out: str) -> DataFrame:
    """Turn running totals into increments; the first row keeps its value."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(
        out, (F.col(value) - F.coalesce(F.lag(value).over(w), F.lit(0)))
        .cast("bigint"))


def decumulate_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly amounts per shop recovered from running monthly totals."""
    running = monthly_running_totals(load_distinct(
        spark, root, "receipts", ["receipt_id", "shop_id", "price", "issued_at"]))
    return decumulate(running, ["shop_id"], "month", "cumulative", "monthly")


DECUMULATE_MONTHLY_SQL = """
WITH m AS (
  SELECT shop_id, date_trunc('month', issued_at)::DATE AS month, sum(price) AS s
  FROM (SELECT DISTINCT * FROM receipts) GROUP BY 1, 2)
SELECT shop_id, month,
       CAST(sum(s) OVER (PARTITION BY shop_id ORDER BY month) AS BIGINT) AS cumulative,
       CAST(s AS BIGINT) AS monthly
FROM m
"""


# Payment methods as reported, compared case-blind and without outer spaces.
PAYMENT_METHODS = ("cash", "card", "qr")


def shop_payment_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Distinct receipts per shop by payment method, one column per method.

    Methods are matched case-blind after trimming ('CARD' counts as card);
    receipts without a method, or with another one, are counted as unknown.
    """
    paid = load_distinct(spark, root, "receipts",
                         ["receipt_id", "shop_id", "payment"]).withColumn(
        "_method", F.coalesce(normalized_status("payment"), F.lit("")))
    out = pivot_sum(paid, ["shop_id"], "_method", {m: m for m in PAYMENT_METHODS})
    total = paid.groupBy("shop_id").agg(F.count(F.lit(1)).alias("_n"))
    return (out.join(total, "shop_id")
            .withColumn("unknown", F.col("_n") - sum(F.col(m) for m in PAYMENT_METHODS))
            .drop("_n"))


SHOP_PAYMENT_PIVOT_SQL = """
WITH r AS (SELECT DISTINCT * FROM receipts)
SELECT shop_id,
       count(*) FILTER (WHERE lower(trim(payment)) = 'cash') AS cash,
       count(*) FILTER (WHERE lower(trim(payment)) = 'card') AS card,
       count(*) FILTER (WHERE lower(trim(payment)) = 'qr') AS qr,
       count(*) FILTER (WHERE payment IS NULL
                        OR lower(trim(payment)) NOT IN ('cash', 'card', 'qr')) AS unknown
FROM r GROUP BY shop_id
"""


def customer_visit_islands(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, maximal runs of consecutive days with at least one receipt.

    Receipts are first reduced to distinct (customer, day) pairs, so even the
    largest customer contributes at most one row per calendar day.
    """
    days = (_receipts(spark, root)
            .select("cust_id", F.to_date("issued_at").alias("day")).distinct())
    return find_islands(days, ["cust_id"], "day")


CUSTOMER_VISIT_ISLANDS_SQL = """
WITH d AS (SELECT DISTINCT cust_id, CAST(issued_at AS DATE) AS day FROM receipts),
g AS (SELECT cust_id, day,
        day - CAST(row_number() OVER (PARTITION BY cust_id ORDER BY day) AS INTEGER)
          AS grp FROM d)
SELECT cust_id, min(day) AS run_start, max(day) AS run_end,
       CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY cust_id, grp
"""
