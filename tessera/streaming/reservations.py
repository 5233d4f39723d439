"""The reservation feed as a stream: bookings counted per shop and hour.

A row is late when it arrives more than ``ON_TIME`` after its booking time;
late rows go to a side table and are not counted. The feed is in arrival
order, so an on-time row is never behind the watermark on ``booked_at``
(delay ``ON_TIME`` plus an hour), which bounds the state safely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.tables import SCHEMAS
from tessera.streaming.changelog import (append_batch, current_state,
                                         wall_clock_instant, wall_clock_value)

ON_TIME = "24 hours"
WATERMARK = "25 hours"


def reservations_stream(spark: SparkSession, landing_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["reservations"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def is_late() -> Column:
    return F.col("loaded_at") > F.col("booked_at") + F.expr(f"INTERVAL {ON_TIME}")


def hourly_bookings(stream: DataFrame) -> DataFrame:
    """Running distinct reservations per shop and booking hour, on-time rows."""
    tz = stream.sparkSession.conf.get("spark.sql.session.timeZone")
    on_time = (stream.where(~is_late())
               .withColumn("_booked_event", wall_clock_instant("booked_at", tz))
               .withColumn("hour_start", wall_clock_value(
                   F.date_trunc("hour", "_booked_event"), tz))
               .withWatermark("_booked_event", WATERMARK)
               .dropDuplicatesWithinWatermark(["shop_id", "hour_start",
                                               "reserve_id"]))
    return (on_time.groupBy("shop_id", F.window("_booked_event", "1 hour").alias("_h"))
            .agg(F.count(F.lit(1)).alias("reservations"))
            .select("shop_id",
                    wall_clock_value(F.col("_h.start"), tz).alias("hour_start"),
                    "reservations"))


def start_counts(stream: DataFrame, out_dir: str,
                 available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the counting query and the late-row side table query."""
    counts = (hourly_bookings(stream).writeStream.outputMode("update")
              .foreachBatch(append_batch(f"{out_dir}/hourly_counts"))
              .option("checkpointLocation", f"{out_dir}/_checkpoint_counts"))
    late = (stream.where(is_late()).writeStream.format("parquet")
            .option("path", f"{out_dir}/late_rows")
            .option("checkpointLocation", f"{out_dir}/_checkpoint_late"))
    if available_now:
        counts, late = counts.trigger(availableNow=True), late.trigger(availableNow=True)
    return counts.start(), late.start()


def read_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_state(spark, f"{out_dir}/hourly_counts",
                         ["shop_id", "hour_start"]).select(
        "shop_id", "hour_start", "reservations")


def count_reservations(spark: SparkSession, landing_dir: str, out_dir: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Run both queries over everything in ``landing_dir``; return the counts."""
    for q in start_counts(reservations_stream(spark, landing_dir, files_per_batch),
                          out_dir):
        q.awaitTermination()
    return read_counts(spark, out_dir)
