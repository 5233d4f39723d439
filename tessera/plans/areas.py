"""Comparison of areas by their residents and shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import match_form
from tessera.session import materialize
from tessera.sources.tables import load


def mend_names(names: DataFrame) -> DataFrame:
    """Each distinct ``name`` with the ``area`` it stands for.

    A name is whole if no other name is it plus one more character. A name that
    lost its last character stands for the whole name that it begins, if there is
    exactly one; else, like a null name, for itself.
    """
    begun = names.where("name <> ''").select(
        F.expr("left(name, char_length(name) - 1)").alias("begun"), F.col("name").alias("whole"))
    longer = names.join(begun.select(F.col("begun").alias("name")).distinct(), "name", "left_semi")
    only = (begun.join(longer.select(F.col("name").alias("whole")), "whole", "left_anti")
            .groupBy("begun").agg(F.count("*").alias("n"), F.min("whole").alias("whole")).where("n = 1"))
    return names.join(only.select(F.col("begun").alias("name"), "whole"), "name", "left") \
                .select("name", F.coalesce("whole", "name").alias("area"))


def area_shop_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Residents, shops and residents per shop in each area, damaged names mended.

    Both tables are counted per stored spelling first, so that names are
    normalised and compared once each, not once per resident.
    """
    counted = [load(spark, root, table).groupBy(F.col(column).alias("spelling")).agg(
        F.count("*").alias("n")).select("spelling", *[
            (F.col("n") if table == name else F.lit(0).cast("long")).alias(name) for name in ("residents", "shops")])
        for table, column in (("residents", "address"), ("shops", "area"))]
    names = materialize(counted[0].unionByName(counted[1]).withColumn("name", match_form("spelling"))
                        .groupBy("name").agg(F.sum("residents").alias("residents"), F.sum("shops").alias("shops")))
    areas = mend_names(names.select("name"))
    return (names.join(areas, names["name"].eqNullSafe(areas["name"]))
            .groupBy("area").agg(F.sum("residents").alias("residents"), F.sum("shops").alias("shops"))
            .withColumn("residents_per_shop", F.try_divide("residents", "shops")))
