"""History tables: how rows of a change feed stood at any past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import normalized_status
from tessera.session import new_run_dir
from tessera.sources.tables import SCHEMAS, load
from tessera.sources.versions import write_version


def versions_to_periods(feed: DataFrame, key: str, arrived: str) -> DataFrame:
    """One row for each period in which an entity did not change.

    ``feed`` holds versions of the entities that ``key`` names, in any order;
    ``arrived`` is the time from which a version holds. Versions equal in both
    are copies. A version that changes no other column starts no period. Adds
    ``valid_from``, ``valid_to`` (start of the next period, null on the last) and
    ``is_current`` in place of ``arrived``.
    """
    told = [c for c in feed.columns if c not in (key, arrived)]
    content, order = F.struct(*told), Window.partitionBy(key).orderBy(arrived)
    # Copies lie side by side in this order and change nothing, like any equal version.
    before = F.lag(content).over(order)
    changes = feed.withColumn("_new", F.row_number().over(order) == 1) \
                  .withColumn("_same", before.eqNullSafe(content)).where("_new or not _same")
    until = F.lead(arrived).over(order)
    return changes.select(key, *told, F.col(arrived).alias("valid_from"), until.alias("valid_to"),
                          until.isNull().alias("is_current"))


def reservation_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All reservations with the periods in which each stood unchanged, as a written table."""
    feed = load(spark, root, "reservations").select(*SCHEMAS["reservations"].fieldNames())
    periods = versions_to_periods(feed.withColumn("status", normalized_status("status")),
                                  "reserve_id", "loaded_at")
    out_dir = out_dir or new_run_dir(spark, "reservation_history")
    return spark.read.schema(periods.schema).parquet(write_version(periods, f"{out_dir}/history"))


RESERVATION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * REPLACE (lower(trim(status)) AS status) FROM reservations),
w AS (SELECT *, struct_pack(shop_id, reserve_name, party_size, reserve_date, status, note, booked_at) AS content
      FROM v),
c AS (SELECT *, lag(content) OVER o IS NOT DISTINCT FROM content AND row_number() OVER o > 1 AS same
      FROM w WINDOW o AS (PARTITION BY reserve_id ORDER BY loaded_at))
SELECT reserve_id, shop_id, reserve_name, party_size, reserve_date, status, note, booked_at,
       loaded_at AS valid_from, lead(loaded_at) OVER n AS valid_to, lead(loaded_at) OVER n IS NULL AS is_current
FROM c WHERE NOT same WINDOW n AS (PARTITION BY reserve_id ORDER BY loaded_at)
"""
