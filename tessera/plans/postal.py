"""Postal code jobs: name search and nearest codes by shared leading digits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.sequences import prefix_rank
from tessera.sources.tables import load

# Target code and search texts used by the default runs.
TARGET_CODE = "4130033"
NAME_PREFIX, NAME_PART = "青島県ト", "ヘギ"


def district_name_search(spark: SparkSession, root: str,
                         prefix: str = NAME_PREFIX, part: str = NAME_PART
                         ) -> DataFrame:
    """Districts whose name starts with ``prefix`` or contains ``part``.

    ``startswith`` and ``contains`` compare literally, so '%' and '_' in the
    parameters are ordinary characters; null names never match.
    """
    name = F.col("district_name")
    return (load(spark, root, "postal_codes")
            .where(name.startswith(F.lit(prefix)) | name.contains(F.lit(part)))
            .select("pcode", "district_name"))


DISTRICT_NAME_SEARCH_SQL = """
SELECT pcode, district_name FROM postal_codes
WHERE starts_with(district_name, '青島県ト') OR contains(district_name, 'ヘギ')
"""


def postal_prefix_rank(spark: SparkSession, root: str,
                       target: str = TARGET_CODE) -> DataFrame:
    """Every postal code ranked by how many leading characters match ``target``."""
    return load(spark, root, "postal_codes").select(
        "pcode", prefix_rank("pcode", target).alias("prefix_rank"))


POSTAL_PREFIX_RANK_SQL = "SELECT pcode, CAST(CASE " + " ".join(
    f"WHEN left(pcode, {k}) = '{TARGET_CODE[:k]}' THEN {len(TARGET_CODE) - k}"
    for k in range(len(TARGET_CODE), 0, -1)) + " END AS INTEGER) AS prefix_rank " \
    "FROM postal_codes"


def nearest_postal_codes(spark: SparkSession, root: str,
                         target: str = TARGET_CODE) -> DataFrame:
    """All codes tied for the best prefix rank against ``target``.

    The best rank is a scalar subquery, computed once.
    """
    ranked = load(spark, root, "postal_codes").select(
        "pcode", "district_name", prefix_rank("pcode", target).alias("prefix_rank"))
    best = ranked.agg(F.min("prefix_rank")).scalar()
    return ranked.where(F.col("prefix_rank") == best)


NEAREST_POSTAL_CODES_SQL = "WITH r AS (SELECT pcode, district_name, CAST(CASE " + \
    " ".join(f"WHEN left(pcode, {k}) = '{TARGET_CODE[:k]}' THEN {len(TARGET_CODE) - k}"
             for k in range(len(TARGET_CODE), 0, -1)) + \
    " END AS INTEGER) AS prefix_rank FROM postal_codes) " \
    "SELECT * FROM r WHERE prefix_rank = (SELECT min(prefix_rank) FROM r)"
