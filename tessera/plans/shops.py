"""Shops and reservations jobs: listings, joins, change-feed merges, updates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import normalized_status, strip_spaces, strip_white
from tessera.operators.aggregates import label_by_count
from tessera.operators.mutate import delete_where, update_each
from tessera.operators.ordered import sequence_window
from tessera.operators.ranking import value_ranks
from tessera.operators.rows import latest_version
from tessera.operators.sequences import cycle_value
from tessera.session import new_run_dir
from tessera.sources.buckets import merge_batch, read_buckets
from tessera.sources.tables import SCHEMAS, load
from tessera.sources.versions import write_version

# Labels for a booking name used at two, or at three or more, shops.
TWO_SHOPS, MANY_SHOPS = "2つを兼務", "3つ以上を兼務"
# The reservation number sequence: start 1, step 1, from 1 to 100000, cycling.
SEQ_START, SEQ_STEP, SEQ_MIN, SEQ_MAX = 1, 1, 1, 100_000
CANCELLED = "cancelled"


def current_reservations(reservations: DataFrame) -> DataFrame:
    """The latest version (greatest ``loaded_at``) of every reservation."""
    return latest_version(reservations, ["reserve_id"], "loaded_at")


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_reservations(load(spark, root, "reservations"))


_CURRENT = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reserve_id
                   ORDER BY loaded_at DESC) AS rn FROM reservations) WHERE rn = 1)
"""


def shop_listing(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` shops by shop code, all columns, in code order."""
    return load(spark, root, "shops").orderBy("shop_id").limit(n)


SHOP_LISTING_SQL = "SELECT * FROM shops ORDER BY shop_id LIMIT 10"


def shops_outranked_count(spark: SparkSession, root: str) -> DataFrame:
    """Per shop, the shops of its company with strictly more staff.

    That count is the shop's rank by staff (descending) minus one, so no
    pairwise join within a company is needed.
    """
    shops = load(spark, root, "shops").select("shop_id", "co_cd", "emp_nbr")
    ranked = value_ranks(shops, ["co_cd"], "emp_nbr", descending=True,
                         rank="_rank")
    return ranked.select("shop_id", "co_cd", "emp_nbr",
                         (F.col("_rank") - 1).cast("bigint").alias("larger_shops"))


SHOPS_OUTRANKED_COUNT_SQL = """
SELECT a.shop_id, a.co_cd, a.emp_nbr,
       (SELECT count(*) FROM shops b WHERE b.co_cd = a.co_cd AND b.emp_nbr > a.emp_nbr)
         AS larger_shops
FROM shops a
"""


def company_main_staff(spark: SparkSession, root: str) -> DataFrame:
    """Staff of each company's main shops, with the company's district.

    Shops are aggregated per company before the join with companies.
    """
    main = (load(spark, root, "shops")
            .where(F.upper(strip_white("main_flg")) == "Y")
            .groupBy("co_cd").agg(F.sum("emp_nbr").cast("bigint").alias("main_emp")))
    companies = load(spark, root, "companies").select("co_cd", "district")
    return companies.join(main, "co_cd").select("co_cd", "district", "main_emp")


COMPANY_MAIN_STAFF_SQL = """
SELECT c.co_cd, c.district, CAST(sum(s.emp_nbr) AS BIGINT) AS main_emp
FROM companies c JOIN shops s ON s.co_cd = c.co_cd
WHERE upper(trim(s.main_flg)) = 'Y'
GROUP BY c.co_cd, c.district
"""

# Literal rows added by ``append_rows``: values for the listed columns only.
NEW_SHOP_COLUMNS = ["shop_id", "shop_name", "area", "co_cd", "emp_nbr",
                    "main_flg", "opened_on"]
NEW_SHOPS = [
    ("99999991", "新店一", "北浜県", "001", 5, "N", dt.date(2025, 12, 1)),
    ("99999992", "新店二", "北浜県", "001", 7, "N", dt.date(2025, 12, 2)),
    ("99999993", None, "南原県", "002", 1, "Y", dt.date(2025, 12, 3)),
]


def insert_values(spark: SparkSession, table: DataFrame, columns: list[str],
                  rows: list[tuple]) -> DataFrame:
    """``INSERT INTO t (columns) VALUES ...``: unnamed columns become null."""
    schema = table.schema
    typed = spark.createDataFrame(
        rows, schema=type(schema)([schema[c] for c in columns]))
    missing = [F.lit(None).cast(schema[c].dataType).alias(c)
               for c in table.columns if c not in columns]
    return table.unionByName(typed.select(*typed.columns, *missing))


def append_rows(spark: SparkSession, root: str, out_dir: str | None = None
                ) -> DataFrame:
    """Shops plus three literal rows, written as a new version of shops."""
    shops = load(spark, root, "shops")
    appended = insert_values(spark, shops, NEW_SHOP_COLUMNS, NEW_SHOPS)
    out_dir = out_dir or new_run_dir(spark, "append_rows")
    return spark.read.schema(SCHEMAS["shops"]).parquet(
        write_version(appended, f"{out_dir}/shops"))


APPEND_ROWS_SQL = """
SELECT * FROM shops UNION ALL
SELECT * FROM (VALUES
  ('99999991', '新店一', NULL::INTEGER, '北浜県', '001', 5, 'N', DATE '2025-12-01'),
  ('99999992', '新店二', NULL, '北浜県', '001', 7, 'N', DATE '2025-12-02'),
  ('99999993', NULL, NULL, '南原県', '002', 1, 'Y', DATE '2025-12-03'))
"""


def shop_flag_update(spark: SparkSession, root: str, default_rating: int = 3,
                     out_dir: str | None = None) -> DataFrame:
    """Default rating for unrated shops, upper-case 'y' flags; a new version."""
    shops = load(spark, root, "shops")
    updated = update_each(shops, [
        (F.col("rating").isNull(), "rating", F.lit(default_rating)),
        (F.col("main_flg") == "y", "main_flg", F.lit("Y")),
    ])
    out_dir = out_dir or new_run_dir(spark, "shop_flag_update")
    return spark.read.schema(SCHEMAS["shops"]).parquet(
        write_version(updated, f"{out_dir}/shops"))


SHOP_FLAG_UPDATE_SQL = """
SELECT shop_id, shop_name, coalesce(rating, 3) AS rating, area, co_cd, emp_nbr,
       CASE WHEN main_flg = 'y' THEN 'Y' ELSE main_flg END AS main_flg, opened_on
FROM shops
"""


def reserver_shop_label(spark: SparkSession, root: str) -> DataFrame:
    """Per booking name: its only shop, or a label for two or more shops."""
    current = _current(spark, root).where(F.col("shop_id").isNotNull())
    return label_by_count(current, "reserve_name", "shop_id", "label",
                          TWO_SHOPS, MANY_SHOPS)


RESERVER_SHOP_LABEL_SQL = _CURRENT + """
SELECT reserve_name,
       CASE WHEN count(DISTINCT shop_id) = 1 THEN min(shop_id)
            WHEN count(DISTINCT shop_id) = 2 THEN '2つを兼務'
            ELSE '3つ以上を兼務' END AS label
FROM cur WHERE shop_id IS NOT NULL GROUP BY reserve_name
"""

# Areas used by the default run of ``shop_reservation_report``.
REPORT_AREAS = ("川谷県", "森岡府")


def shop_reservation_report(spark: SparkSession, root: str,
                            areas: tuple[str, ...] = REPORT_AREAS) -> DataFrame:
    """Current reservations at shops whose trimmed area is one of ``areas``."""
    shops = (load(spark, root, "shops")
             .select("shop_id", "shop_name", strip_spaces("area").alias("area"))
             .where(F.col("area").isin(*areas)))
    current = _current(spark, root).select("reserve_id", "reserve_name",
                                           "status", "shop_id")
    return (current.join(shops, "shop_id")
            .select("reserve_id", "reserve_name", "status", "shop_id",
                    "shop_name", "area"))


SHOP_RESERVATION_REPORT_SQL = _CURRENT + """
SELECT c.reserve_id, c.reserve_name, c.status, s.shop_id, s.shop_name,
       trim(s.area, ' 　') AS area
FROM cur c JOIN shops s ON s.shop_id = c.shop_id
WHERE trim(s.area, ' 　') IN ('川谷県', '森岡府')
"""


def reservations_left_shops(spark: SparkSession, root: str) -> DataFrame:
    """Every current reservation with its shop's name and area, if any."""
    shops = load(spark, root, "shops").select("shop_id", "shop_name", "area")
    return (_current(spark, root).select("reserve_id", "shop_id")
            .join(shops, "shop_id", "left")
            .select("reserve_id", "shop_id", "shop_name", "area"))


RESERVATIONS_LEFT_SHOPS_SQL = _CURRENT + """
SELECT c.reserve_id, c.shop_id, s.shop_name, s.area
FROM cur c LEFT JOIN shops s ON s.shop_id = c.shop_id
"""


def shops_right_reservations(spark: SparkSession, root: str) -> DataFrame:
    """Every shop with each of its current reservations; shops without any once."""
    current = _current(spark, root).select("shop_id", "reserve_id", "status")
    shops = load(spark, root, "shops").select("shop_id", "shop_name")
    # An inner join lets Spark split a shop with very many reservations, which
    # a right join does not; the shops without any are added.
    booked = current.select("shop_id").distinct()
    empty = shops.join(booked, "shop_id", "left_anti").select(
        "shop_id", "shop_name", *[F.lit(None).cast(current.schema[c].dataType).alias(c)
                                  for c in ("reserve_id", "status")])
    return (current.join(shops, "shop_id")
            .select("shop_id", "shop_name", "reserve_id", "status")
            .unionByName(empty))


SHOPS_RIGHT_RESERVATIONS_SQL = _CURRENT + """
SELECT s.shop_id, s.shop_name, c.reserve_id, c.status
FROM cur c RIGHT JOIN shops s ON s.shop_id = c.shop_id
"""


def shops_with_large_parties(spark: SparkSession, root: str,
                             min_party: int = 8) -> DataFrame:
    """Shops with any current reservation of at least ``min_party`` people."""
    large = _current(spark, root).where(F.col("party_size") >= min_party) \
        .select("shop_id").distinct()
    return (load(spark, root, "shops").select("shop_id", "shop_name")
            .join(large, "shop_id", "left_semi"))


SHOPS_WITH_LARGE_PARTIES_SQL = _CURRENT + """
SELECT shop_id, shop_name FROM shops
WHERE shop_id IN (SELECT shop_id FROM cur WHERE party_size >= 8)
"""


def reservation_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Current reservations numbered by a cycling sequence in booking order."""
    current = _current(spark, root).select("reserve_id", "booked_at")
    numbered = sequence_window(current, [], ["booked_at", "reserve_id"],
                               number="_pos", split_on="booked_at")
    return numbered.select(
        "reserve_id", "booked_at",
        cycle_value(F.col("_pos"), SEQ_START, SEQ_STEP, SEQ_MIN, SEQ_MAX)
        .cast("int").alias("seq_no"))


RESERVATION_SEQUENCE_SQL = _CURRENT + """
SELECT reserve_id, booked_at,
       CAST(1 + (row_number() OVER (ORDER BY booked_at, reserve_id) - 1) % 100000
            AS INTEGER) AS seq_no
FROM cur
"""


def delete_cancelled(spark: SparkSession, root: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Current reservations minus the cancelled ones, as a new table version."""
    remaining = delete_where(_current(spark, root),
                             normalized_status("status") == CANCELLED)
    out_dir = out_dir or new_run_dir(spark, "delete_cancelled")
    path = write_version(remaining, f"{out_dir}/reservations")
    return (spark.read.schema(SCHEMAS["reservations"]).parquet(path)
            .select("reserve_id", "shop_id", "reserve_date", "status"))


DELETE_CANCELLED_SQL = _CURRENT + """
SELECT reserve_id, shop_id, reserve_date, status FROM cur
WHERE status IS NULL OR lower(trim(status)) <> 'cancelled'
"""


def reservation_no_show_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per shop and month of the visit, the share of guests who did not come."""
    status = normalized_status("status")
    finished = (_current(spark, root).withColumn("status", status)
                .where(F.col("status").isin("seated", "no_show")))
    missed = F.count_if(F.col("status") == "no_show")
    return (finished.groupBy("shop_id", F.trunc("reserve_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("finished"), missed.alias("no_shows"),
                 (missed / F.count(F.lit(1))).alias("no_show_rate")))


RESERVATION_NO_SHOW_RATE_SQL = _CURRENT + """
SELECT shop_id, CAST(date_trunc('month', reserve_date) AS DATE) AS month,
       count(*) AS finished, count(*) FILTER (WHERE s = 'no_show') AS no_shows,
       count(*) FILTER (WHERE s = 'no_show') / count(*) AS no_show_rate
FROM (SELECT *, lower(trim(status)) AS s FROM cur)
WHERE s IN ('seated', 'no_show') GROUP BY 1, 2
"""


def upsert_reservations(batch: DataFrame, table_dir: str) -> None:
    """Merge a batch of the reservation feed into the current-state table.

    Stored and new rows are reduced to the newest version per reserve_id, so an
    older version never replaces a newer one, batches may come in any order, and
    re-applying a batch changes nothing. Only the buckets of the batch's
    reservations are read and rewritten.
    """
    incoming = batch.select(*SCHEMAS["reservations"].fieldNames()) \
                    .withColumn("status", normalized_status("status"))
    merge_batch(incoming, table_dir, "reserve_id", current_reservations)


def reservations_upsert(spark: SparkSession, root: str,
                        table_dir: str | None = None) -> DataFrame:
    """Apply the whole reservation feed to a current-state table."""
    table_dir = table_dir or f"{new_run_dir(spark, 'reservations_upsert')}/current"
    upsert_reservations(load(spark, root, "reservations"), table_dir)
    return read_buckets(spark, table_dir, SCHEMAS["reservations"])


RESERVATIONS_UPSERT_SQL = _CURRENT + """
SELECT reserve_id, shop_id, reserve_name, party_size, reserve_date,
       lower(trim(status)) AS status, note, booked_at, loaded_at FROM cur
"""


def shop_rating_rank_in_area(spark: SparkSession, root: str) -> DataFrame:
    """Shops ranked by rating (best first, ties shared) within their area.

    The area is compared after trimming ASCII and ideographic spaces, so
    padded spellings of one area rank together; unrated shops get no rank.
    """
    shops = load(spark, root, "shops").select(
        "shop_id", strip_spaces("area").alias("area"), "rating")
    rated = value_ranks(shops.where(F.col("rating").isNotNull()), ["area"],
                        "rating", descending=True, rank="area_rank")
    unrated = (shops.where(F.col("rating").isNull())
               .withColumn("area_rank", F.lit(None).cast("int")))
    return rated.unionByName(unrated)


SHOP_RATING_RANK_IN_AREA_SQL = """
WITH s AS (SELECT shop_id, trim(area, ' 　') AS area, rating FROM shops)
SELECT shop_id, area, rating,
       CAST(CASE WHEN rating IS NOT NULL THEN
         rank() OVER (PARTITION BY area, rating IS NULL ORDER BY rating DESC) END
         AS INTEGER) AS area_rank
FROM s
"""
