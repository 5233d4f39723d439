"""Residents jobs: counts, pivots, classes, ranks, contact lists, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.labels import age_class, bmi_class
from tessera.functions.text import code_digits, code_points, first_char, match_form
from tessera.operators.aggregates import pivot_sum
from tessera.operators.joins import broadcast_if_small
from tessera.operators.mutate import merge_update
from tessera.operators.quality import duplicate_key_rows, profile, violations
from tessera.operators.ranking import value_ranks
from tessera.session import new_run_dir
from tessera.sources.tables import load
from tessera.sources.versions import write_version

MALE, FEMALE = "男", "女"
# Valid sex values and the largest plausible age, as the residents table
# declares them; text longer than this many code points breaks the layout.
VALID_SEX = (MALE, FEMALE)
MAX_AGE = 120
MAX_TEXT = 32
# Contact list B holds residents registered on or after this day.
RECENT_FROM = "2025-01-01"


def residents_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Residents per sex value exactly as recorded."""
    return (load(spark, root, "residents").groupBy("sex")
            .agg(F.count(F.lit(1)).alias("residents")))


RESIDENTS_BY_SEX_SQL = """
SELECT sex, count(*) AS residents FROM residents GROUP BY sex
"""


def single_resident_areas(spark: SparkSession, root: str) -> DataFrame:
    """Addresses, exactly as stored, held by exactly one resident."""
    return (load(spark, root, "residents").groupBy("address")
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == 1).select("address"))


SINGLE_RESIDENT_AREAS_SQL = """
SELECT address FROM residents GROUP BY address HAVING count(*) = 1
"""


def area_sex_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Men and women per address, 0 when a sex is absent."""
    return pivot_sum(load(spark, root, "residents"), ["address"], "sex",
                     {"male": MALE, "female": FEMALE})


AREA_SEX_PIVOT_SQL = """
SELECT address,
       count(*) FILTER (WHERE sex = '男') AS male,
       count(*) FILTER (WHERE sex = '女') AS female
FROM residents GROUP BY address
"""


def area_name_match(spark: SparkSession, root: str) -> DataFrame:
    """Residents per area, ignoring case, character width and outer spaces.

    Counting per stored spelling first means the normalisation runs once per
    distinct spelling, not once per resident.
    """
    spellings = (load(spark, root, "residents").groupBy("address")
                 .agg(F.count(F.lit(1)).alias("_n")))
    return (spellings.withColumn("area", match_form("address"))
            .groupBy("area").agg(F.sum("_n").alias("residents")))


def view_area_counts(spark: SparkSession, root: str) -> DataFrame:
    """Registers the view ``area_counts(v_area, cnt)`` and queries it."""
    (load(spark, root, "residents").groupBy("address")
     .agg(F.count(F.lit(1)).alias("cnt"))
     .toDF("v_area", "cnt")
     .createOrReplaceTempView("area_counts"))
    return spark.sql("SELECT v_area, cnt FROM area_counts")


VIEW_AREA_COUNTS_SQL = """
SELECT address AS v_area, count(*) AS cnt FROM residents GROUP BY address
"""


def residents_without_phone(spark: SparkSession, root: str) -> DataFrame:
    """Residents whose phone number is null (an empty string is a value)."""
    return (load(spark, root, "residents").where(F.col("phone_nbr").isNull())
            .select("resident_id", "name"))


RESIDENTS_WITHOUT_PHONE_SQL = """
SELECT resident_id, name FROM residents WHERE phone_nbr IS NULL
"""


def residents_by_initial(spark: SparkSession, root: str) -> DataFrame:
    """Residents per first character of the stored name."""
    return (load(spark, root, "residents")
            .groupBy(first_char("name").alias("initial"))
            .agg(F.count(F.lit(1)).alias("residents")))


RESIDENTS_BY_INITIAL_SQL = """
SELECT substring(name, 1, 1) AS initial, count(*) AS residents
FROM residents GROUP BY 1
"""


def age_class_count(spark: SparkSession, root: str) -> DataFrame:
    """Residents per age class (child, adult, elderly, or null)."""
    return (load(spark, root, "residents")
            .groupBy(age_class("age").alias("age_class"))
            .agg(F.count(F.lit(1)).alias("residents")))


AGE_CLASS_COUNT_SQL = """
SELECT CASE WHEN age < 20 THEN '子供' WHEN age <= 69 THEN '成人'
            WHEN age >= 70 THEN '老人' END AS age_class,
       count(*) AS residents
FROM residents GROUP BY 1
"""


def bmi_class_count(spark: SparkSession, root: str) -> DataFrame:
    """Residents per body-mass class; lower bounds are inclusive."""
    return (load(spark, root, "residents")
            .groupBy(bmi_class("height", "weight").alias("bmi_class"))
            .agg(F.count(F.lit(1)).alias("residents")))


BMI_CLASS_COUNT_SQL = """
WITH b AS (
  SELECT CASE WHEN height > 0 THEN weight / power(height / 100.0, 2) END AS bmi
  FROM residents)
SELECT CASE WHEN bmi < 18.5 THEN 'やせ' WHEN bmi < 25 THEN '標準'
            WHEN bmi >= 25 THEN '肥満' END AS bmi_class,
       count(*) AS residents
FROM b GROUP BY 1
"""


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls, distinct values, minimum and maximum per residents column."""
    return profile(load(spark, root, "residents"))


def resident_rules():
    """Row rules of the residents table: name -> (broken, detail)."""
    text_rules = {
        f"length:{c}": (code_points(c) > MAX_TEXT, F.col(c))
        for c in ("name", "address", "phone_nbr")}
    return {
        **{f"null:{c}": (F.col(c).isNull(), F.lit(None).cast("string"))
           for c in ("name", "address", "sex", "age")},
        "check:sex": (F.col("sex").isNotNull() & ~F.col("sex").isin(*VALID_SEX),
                      F.col("sex")),
        "check:age": ((F.col("age") < 0) | (F.col("age") > MAX_AGE), F.col("age")),
        **text_rules,
    }


def residents_violations(residents: DataFrame) -> DataFrame:
    """Every key, required-field, check and length violation of residents."""
    # Rows repeating a resident id would repeat its findings; keep each once.
    return (violations(residents, "resident_id", resident_rules()).distinct()
            .unionByName(duplicate_key_rows(residents, "resident_id")))


def constraint_violations(spark: SparkSession, root: str,
                          out_dir: str | None = None) -> DataFrame:
    """Report violations, quarantine the offending rows, refuse duplicate keys.

    Violating residents (with their rules) are written to a quarantine table
    under ``out_dir`` (a fresh folder by default). The load fails when a
    resident id occurs more than once; otherwise the report is returned.
    """
    residents = load(spark, root, "residents")
    report = residents_violations(residents)
    out_dir = out_dir or new_run_dir(spark, "constraint_violations")
    path = write_version(report, f"{out_dir}/violations")
    saved = spark.read.parquet(path)
    quarantine = residents.join(
        saved.groupBy("resident_id").agg(
            F.sort_array(F.collect_set("rule")).alias("rules")),
        on="resident_id")
    write_version(quarantine, f"{out_dir}/quarantine_residents")
    dup = saved.where(F.col("rule") == "duplicate_key").limit(1).count()
    if dup:
        raise ValueError("residents load refused: duplicate resident_id values")
    return saved


CONSTRAINT_VIOLATIONS_SQL = """
SELECT resident_id, 'duplicate_key' AS rule, CAST(count(*) AS VARCHAR) AS detail
FROM residents GROUP BY resident_id HAVING count(*) > 1
UNION ALL SELECT resident_id, 'null:name', NULL FROM residents WHERE name IS NULL
UNION ALL SELECT resident_id, 'null:address', NULL FROM residents WHERE address IS NULL
UNION ALL SELECT resident_id, 'null:sex', NULL FROM residents WHERE sex IS NULL
UNION ALL SELECT resident_id, 'null:age', NULL FROM residents WHERE age IS NULL
UNION ALL SELECT resident_id, 'check:sex', sex FROM residents
  WHERE sex IS NOT NULL AND sex NOT IN ('男', '女')
UNION ALL SELECT resident_id, 'check:age', CAST(age AS VARCHAR) FROM residents
  WHERE age < 0 OR age > 120
UNION ALL SELECT resident_id, 'length:name', name FROM residents WHERE length(name) > 32
UNION ALL SELECT resident_id, 'length:address', address FROM residents
  WHERE length(address) > 32
UNION ALL SELECT resident_id, 'length:phone_nbr', phone_nbr FROM residents
  WHERE length(phone_nbr) > 32
"""


def area_resident_count(spark: SparkSession, root: str) -> DataFrame:
    """Each resident with the size of their area and of the whole table.

    Area sizes come from one aggregation joined back (nulls matching nulls);
    the table size is a scalar subquery over those sizes.
    """
    residents = load(spark, root, "residents").select("resident_id", "address")
    areas = broadcast_if_small(residents.groupBy("address")
                               .agg(F.count(F.lit(1)).alias("area_count")))
    total = areas.agg(F.sum("area_count").cast("bigint")).scalar()
    return (residents.join(areas, residents["address"].eqNullSafe(areas["address"]))
            .select(residents["resident_id"], residents["address"],
                    "area_count", total.alias("total_count")))


AREA_RESIDENT_COUNT_SQL = """
SELECT resident_id, address,
       count(*) OVER (PARTITION BY address) AS area_count,
       count(*) OVER () AS total_count
FROM residents
"""


def resident_age_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank of every resident with an age, oldest first, with and without gaps."""
    residents = load(spark, root, "residents").select("resident_id", "age")
    return value_ranks(residents, [], "age", descending=True,
                       rank="age_rank", dense_rank="age_dense_rank")


RESIDENT_AGE_RANK_SQL = """
SELECT resident_id, age,
       CAST(rank() OVER (ORDER BY age DESC) AS INTEGER) AS age_rank,
       CAST(dense_rank() OVER (ORDER BY age DESC) AS INTEGER) AS age_dense_rank
FROM residents WHERE age IS NOT NULL
"""


def age_rank_in_class(spark: SparkSession, root: str) -> DataFrame:
    """Residents ranked by age (ascending, ties shared) within their age class."""
    residents = (load(spark, root, "residents")
                 .select("resident_id", "age", age_class("age").alias("age_class")))
    ranked = value_ranks(residents.where(F.col("age").isNotNull()),
                         ["age_class"], "age", rank="age_rank_in_class")
    # Residents without an age form the null class, all tied at rank 1.
    unknown = (residents.where(F.col("age").isNull())
               .withColumn("age_rank_in_class", F.lit(1)))
    return ranked.unionByName(unknown)


AGE_RANK_IN_CLASS_SQL = """
WITH c AS (
  SELECT resident_id, age,
         CASE WHEN age < 20 THEN '子供' WHEN age <= 69 THEN '成人'
              WHEN age >= 70 THEN '老人' END AS age_class
  FROM residents)
SELECT resident_id, age, age_class,
       CAST(rank() OVER (PARTITION BY age_class ORDER BY age) AS INTEGER)
         AS age_rank_in_class
FROM c
"""


def _contact_lists(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    residents = load(spark, root, "residents")
    a = residents.where(F.col("phone_nbr").isNotNull()).select("name", "address")
    b = (residents.where(F.col("registered_at") >= F.lit(RECENT_FROM).cast("timestamp_ntz"))
         .select("name", "address"))
    return a, b


def contact_union_all(spark: SparkSession, root: str) -> DataFrame:
    """Both contact lists concatenated, every row kept."""
    a, b = _contact_lists(spark, root)
    return a.unionByName(b)


def contact_union(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (name, address) pairs of either contact list."""
    a, b = _contact_lists(spark, root)
    return a.unionByName(b).distinct()


def contact_intersect(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pairs present in both lists; nulls compare equal."""
    a, b = _contact_lists(spark, root)
    return a.intersect(b)


def contact_except(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pairs of the first list absent from the second."""
    a, b = _contact_lists(spark, root)
    return a.subtract(b)


_CONTACTS = """
WITH a AS (SELECT name, address FROM residents WHERE phone_nbr IS NOT NULL),
     b AS (SELECT name, address FROM residents
           WHERE registered_at >= TIMESTAMP '2025-01-01 00:00:00')
"""
CONTACT_UNION_ALL_SQL = _CONTACTS + "SELECT * FROM a UNION ALL SELECT * FROM b"
CONTACT_UNION_SQL = _CONTACTS + "SELECT * FROM a UNION SELECT * FROM b"
CONTACT_INTERSECT_SQL = _CONTACTS + "SELECT * FROM a INTERSECT SELECT * FROM b"
CONTACT_EXCEPT_SQL = _CONTACTS + "SELECT * FROM a EXCEPT SELECT * FROM b"


def district_lookup(residents: DataFrame, postal: DataFrame) -> DataFrame:
    """Residents with the district of their cleaned postal code.

    Fails when a postal code occurs on several postal rows, rather than
    picking one of them.
    """
    dup = postal.groupBy("pcode").count().where(F.col("count") > 1).limit(1)
    if dup.count():
        raise ValueError("postal_codes has a code on several rows")
    codes = postal.select(F.col("pcode").alias("_code"), "district_name")
    return (residents.withColumn("_code", code_digits("pcode"))
            .join(codes, on="_code", how="left").drop("_code"))


def resident_district_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each resident's district name from their postal code."""
    residents = load(spark, root, "residents").select("resident_id", "pcode")
    return district_lookup(residents, load(spark, root, "postal_codes"))


RESIDENT_DISTRICT_LOOKUP_SQL = r"""
SELECT r.resident_id, r.pcode, p.district_name
FROM residents r LEFT JOIN postal_codes p
  ON p.pcode = regexp_replace(r.pcode, '[\s\p{Z}\x{85}-]', '', 'g')
"""


def current_codes(moves: DataFrame) -> DataFrame:
    """Per resident, the distinct codes of their current rows (no successor)."""
    return (moves.where(F.col("new_pcode").isNull())
            .select("resident_id", "pcode").distinct())


def resident_pcode_merge(spark: SparkSession, root: str,
                         out_dir: str | None = None) -> DataFrame:
    """Set each resident's postal code from their one current move row.

    Residents with several current codes are rejected: they are listed in a
    side table and keep their stored code. The updated residents are written
    as a new table version under ``out_dir``; the result also tells which rows
    changed.
    """
    residents = load(spark, root, "residents")
    codes = current_codes(load(spark, root, "address_moves"))
    per_resident = codes.groupBy("resident_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("pcode").alias("_pcode"))
    single = (per_resident.where(F.col("_n") == 1)
              .select("resident_id", F.col("_pcode").alias("pcode")))
    out_dir = out_dir or new_run_dir(spark, "resident_pcode_merge")
    write_version(per_resident.where(F.col("_n") > 1)
                  .select("resident_id", F.col("_n").alias("current_codes")),
                  f"{out_dir}/rejected_residents")
    merged = merge_update(residents, single, "resident_id", {"pcode": "pcode"},
                          changed="changed")
    write_version(merged.drop("changed"), f"{out_dir}/residents")
    return merged


RESIDENT_PCODE_MERGE_SQL = """
WITH cur AS (SELECT DISTINCT resident_id, pcode FROM address_moves
             WHERE new_pcode IS NULL),
one AS (SELECT resident_id, min(pcode) AS pcode FROM cur GROUP BY resident_id
        HAVING count(*) = 1)
SELECT r.resident_id, r.name, r.phone_nbr, r.address,
       CASE WHEN o.resident_id IS NOT NULL THEN o.pcode ELSE r.pcode END AS pcode,
       r.sex, r.age, r.height, r.weight, r.registered_at,
       (o.resident_id IS NOT NULL AND r.pcode IS DISTINCT FROM o.pcode) AS changed
FROM residents r LEFT JOIN one o USING (resident_id)
"""
