"""Forecasts of daily visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import materialize
from tessera.sources.tables import load_distinct

# Days that are forecast, and latest counts that the forecasts are checked on.
DAYS = 7


def visit_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected visitors of each shop on its last counted days and in the week after.

    A forecast is the shop's own level times the weight of the weekday, which all
    shops share. Forecasts of counted days are made from what was counted before
    the last seven counts of every shop, those of coming days from all counts. A
    shop without earlier counts gets the mean of all shops on that weekday.
    """
    latest = Window.partitionBy("shop_id").orderBy(F.desc("record_date"))
    weekday = F.dayofweek("record_date").alias("weekday")
    counts = materialize(load_distinct(spark, root, "daily_visits", ["shop_id", "record_date", "customers"])
                         .where("customers is not null")
                         .withColumn("back", F.row_number().over(latest)))
    checked = F.col("back") <= DAYS
    # Every count tells of the coming days, an early one also of the checked days.
    known = counts.select("shop_id", weekday, "customers", F.explode(
        F.when(checked, F.array(F.lit(True))).otherwise(F.array(F.lit(True), F.lit(False)))).alias("coming"))
    shop_mean = F.avg("customers").over(Window.partitionBy("shop_id", "coming"))
    weights = (known.withColumn("mean", shop_mean).groupBy("coming", "weekday")
               .agg(F.try_divide(F.sum("customers"), F.sum("mean")).alias("weight"),
                    F.avg("customers").alias("usual")))
    weights = F.broadcast(weights)  # 14 rows at most
    levels = (known.join(weights, ["coming", "weekday"]).groupBy("shop_id", "coming")
              .agg(F.try_divide(F.sum("customers"), F.sum("weight")).alias("level")))
    coming = counts.where("back = 1").select(
        "shop_id", F.explode(F.sequence(F.date_add("record_date", 1), F.date_add("record_date", DAYS)))
        .alias("record_date"), F.lit(None).cast("int").alias("customers"), F.lit(True).alias("coming"))
    days = counts.where(checked).select("shop_id", "record_date", "customers", F.lit(False).alias("coming")) \
                 .unionByName(coming).withColumn("weekday", F.dayofweek("record_date"))
    expected = F.coalesce(F.col("level") * F.coalesce("weight", F.lit(1.0)), "usual", F.lit(0.0))
    return (days.join(levels, ["shop_id", "coming"], "left").join(weights, ["coming", "weekday"], "left")
            .select("shop_id", "record_date", "customers", F.greatest(expected, F.lit(0.0)).alias("expected")))
