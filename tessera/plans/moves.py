"""Address move history jobs: walking each resident's chain of addresses.

A move row (pcode -> new_pcode) follows the row whose pcode is its
new_pcode; the current row has no new_pcode. Walks start at current rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import code_digits
from tessera.operators.hierarchy import chain_levels, chain_paths
from tessera.sources.tables import load, load_distinct


def _moves(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "address_moves")


def oldest_address(spark: SparkSession, root: str) -> DataFrame:
    """Rows at the greatest depth reached from each resident's current row."""
    paths = chain_paths(_moves(spark, root), "resident_id", "pcode", "new_pcode")
    deepest = F.max("depth").over(Window.partitionBy("resident_id"))
    return (paths.withColumn("_max", deepest)
            .where(F.col("depth") == F.col("_max"))
            .select("resident_id", "pcode", "new_pcode",
                    F.col("depth").cast("int")))


OLDEST_ADDRESS_SQL = """
WITH RECURSIVE rows AS (SELECT DISTINCT resident_id, pcode, new_pcode FROM address_moves),
walk(resident_id, pcode, new_pcode, depth, path) AS (
  SELECT resident_id, pcode, new_pcode, 1, [pcode || '>']
  FROM rows WHERE new_pcode IS NULL
  UNION ALL
  SELECT c.resident_id, c.pcode, c.new_pcode, w.depth + 1,
         list_append(w.path, c.pcode || '>' || c.new_pcode)
  FROM walk w JOIN rows c ON c.resident_id = w.resident_id AND c.new_pcode = w.pcode
  WHERE NOT list_contains(w.path, c.pcode || '>' || c.new_pcode)),
d AS (SELECT DISTINCT resident_id, pcode, new_pcode, depth FROM walk)
SELECT resident_id, pcode, new_pcode, CAST(depth AS INTEGER) AS depth FROM d
WHERE depth = (SELECT max(depth) FROM d d2 WHERE d2.resident_id = d.resident_id)
"""


def address_levels(spark: SparkSession, root: str) -> DataFrame:
    """Every row reachable from a current row, at its smallest level."""
    levels = chain_levels(_moves(spark, root), "resident_id", "pcode", "new_pcode")
    return levels.select("resident_id", "pcode", "new_pcode",
                         F.col("level").cast("int"))


ADDRESS_LEVELS_SQL = """
WITH RECURSIVE rows AS (SELECT DISTINCT resident_id, pcode, new_pcode
                        FROM address_moves),
walk(resident_id, pcode, new_pcode, level) USING KEY (resident_id, pcode, new_pcode) AS (
  SELECT resident_id, pcode, new_pcode, 1 FROM rows WHERE new_pcode IS NULL
  UNION
  SELECT c.resident_id, c.pcode, c.new_pcode, w.level + 1
  FROM walk w JOIN rows c ON c.resident_id = w.resident_id AND c.new_pcode = w.pcode
  LEFT JOIN recurring.walk seen ON seen.resident_id = c.resident_id
    AND seen.pcode = c.pcode AND seen.new_pcode IS NOT DISTINCT FROM c.new_pcode
  WHERE seen.resident_id IS NULL)
SELECT resident_id, pcode, new_pcode, CAST(level AS INTEGER) AS level FROM walk
"""


def resident_address_history(spark: SparkSession, root: str) -> DataFrame:
    """Current and oldest code, number of moves and current district per resident.

    A row that several paths reach counts with its greatest depth.
    """
    paths = chain_paths(_moves(spark, root), "resident_id", "pcode", "new_pcode")
    per_resident = paths.groupBy("resident_id").agg(
        F.min(F.when(F.col("depth") == 1, F.col("pcode"))).alias("current_pcode"),
        F.max("depth").alias("_depth"),
        F.min_by("pcode", F.struct(-F.col("depth"), "pcode")).alias("oldest_pcode"))
    postal = load(spark, root, "postal_codes").select(
        F.col("pcode").alias("current_pcode"),
        F.col("district_name").alias("current_district"))
    return (per_resident.join(postal, "current_pcode", "left")
            .select("resident_id", "current_pcode", "oldest_pcode",
                    (F.col("_depth") - 1).cast("int").alias("moves"),
                    "current_district"))


def address_periods(moves: DataFrame) -> DataFrame:
    """One row per resident: the codes they left, by day of leaving, and the current one.

    A resident lived at the first entry of ``left`` whose day lies after the day
    in question, and otherwise at ``current``. Of several codes the smallest counts.
    """
    gone = F.col("new_pcode").isNotNull() & F.col("moved_on").isNotNull()
    return moves.groupBy("resident_id").agg(
        F.array_sort(F.collect_set(F.when(gone, F.struct("moved_on", "pcode")))).alias("left"),
        F.min(F.when(F.col("new_pcode").isNull(), F.col("pcode"))).alias("current"))


def receipt_home_address(spark: SparkSession, root: str) -> DataFrame:
    """Every receipt with the code and district where its customer lived that day.

    Addresses are looked up once per customer and day and joined back on both, so
    the receipts of a customer with very many are spread over their days.
    """
    receipts = load_distinct(spark, root, "receipts", ["receipt_id", "cust_id", "issued_at"]) \
        .withColumn("day", F.to_date("issued_at"))
    known = load(spark, root, "residents").groupBy("resident_id").agg(
        F.min(code_digits("pcode")).alias("registered"))
    periods = address_periods(_moves(spark, root)).join(known, "resident_id", "full") \
        .withColumnRenamed("resident_id", "cust_id")
    then = F.get(F.filter("left", lambda m: m["moved_on"] > F.col("day")), F.lit(0))["pcode"]
    homes = (receipts.select("cust_id", "day").distinct().join(periods, "cust_id")
                     .select("cust_id", "day", F.coalesce(then, "current", "registered").alias("home_pcode")))
    postal = load(spark, root, "postal_codes").withColumnRenamed("pcode", "home_pcode")
    return (receipts.join(homes, ["cust_id", "day"], "left").join(postal, "home_pcode", "left")
                    .select("receipt_id", "cust_id", "issued_at", "home_pcode", "district_name"))


RECEIPT_HOME_ADDRESS_SQL = """
WITH r AS (SELECT DISTINCT receipt_id, cust_id, issued_at FROM receipts),
gone AS (
  SELECT r.receipt_id, min(struct_pack(d := m.moved_on, p := m.pcode)).p AS pcode
  FROM r JOIN address_moves m ON m.resident_id = r.cust_id AND m.new_pcode IS NOT NULL
    AND m.moved_on > CAST(r.issued_at AS DATE) GROUP BY 1),
here AS (SELECT resident_id, min(pcode) AS pcode FROM address_moves
         WHERE new_pcode IS NULL GROUP BY 1),
given AS (SELECT resident_id, min(regexp_replace(pcode, '[-\\s　]', '', 'g')) AS pcode
          FROM residents GROUP BY 1),
home AS (
  SELECT r.*, coalesce(gone.pcode, here.pcode, given.pcode) AS home_pcode
  FROM r LEFT JOIN gone USING (receipt_id) LEFT JOIN here ON here.resident_id = r.cust_id
  LEFT JOIN given ON given.resident_id = r.cust_id)
SELECT h.receipt_id, h.cust_id, h.issued_at, h.home_pcode, p.district_name
FROM home h LEFT JOIN postal_codes p ON p.pcode = h.home_pcode
"""
