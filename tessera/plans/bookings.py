"""How bookings for a visit day build up beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import normalized_status
from tessera.sources.tables import load


def reservation_booking_curve(spark: SparkSession, root: str, horizon: int = 60) -> DataFrame:
    """Bookings and guests on the books for each visit day, 0 to ``horizon`` days before it.

    The version that is a reservation's latest at the end of a day adds to its
    visit day from then on, and is taken off again on the day of the next one.
    These changes are summed per visit day and distance before they are added up
    over the days, so that the last step sees one row per day of the result.
    """
    versions = Window.partitionBy("reserve_id").orderBy("loaded_at")
    # Copies and versions of one day are followed by another of that day, except the last.
    stood = (load(spark, root, "reservations")
             .select("reserve_id", "reserve_date", "party_size", "loaded_at",
                     F.coalesce(normalized_status("status") != "cancelled", F.lit(True)).alias("booked"))
             .withColumn("since", F.to_date("loaded_at"))
             .withColumn("until", F.lead("since").over(versions))
             .where("until is null or until > since"))
    change = lambda day, sign: F.struct(
        F.datediff("reserve_date", day).alias("ahead"), F.lit(sign).alias("bookings"),
        (sign * F.coalesce("party_size", F.lit(0))).alias("guests"))
    changes = (stood.where("booked").select(
        "reserve_date", F.explode(F.array(change("since", 1), change("until", -1))).alias("change"))
        .where("change.ahead >= 0")
        .select("reserve_date", F.least("change.ahead", F.lit(horizon)).alias("days_before"),
                "change.bookings", "change.guests"))
    days = (load(spark, root, "reservations").select("reserve_date").distinct()
            .select("reserve_date", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("days_before"),
                    F.lit(0).alias("bookings"), F.lit(0).alias("guests")))
    so_far = Window.partitionBy("reserve_date").orderBy(F.desc("days_before")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (changes.unionByName(days).groupBy("reserve_date", "days_before")
            .agg(F.sum("bookings").alias("bookings"), F.sum("guests").alias("guests"))
            .select(F.col("reserve_date").alias("visit_date"), "days_before",
                    F.sum("bookings").over(so_far).alias("bookings"), F.sum("guests").over(so_far).alias("guests")))


RESERVATION_BOOKING_CURVE_SQL = """
WITH last AS (SELECT reserve_id, CAST(loaded_at AS DATE) AS since, max(loaded_at) AS loaded_at
              FROM reservations GROUP BY 1, 2),
stood AS (SELECT DISTINCT r.*, since FROM reservations r JOIN last USING (reserve_id, loaded_at)),
held AS (SELECT *, lead(since) OVER (PARTITION BY reserve_id ORDER BY since) AS until FROM stood),
days AS (SELECT DISTINCT reserve_date AS visit_date, CAST(k AS INTEGER) AS days_before
         FROM reservations, range(61) t(k))
SELECT visit_date, days_before, count(reserve_id) AS bookings, CAST(coalesce(sum(party_size), 0) AS BIGINT) AS guests
FROM days LEFT JOIN held ON reserve_date = visit_date AND since <= visit_date - days_before
  AND (until IS NULL OR until > visit_date - days_before) AND lower(trim(status, ' \t\n\r　')) <> 'cancelled'
GROUP BY 1, 2
"""
