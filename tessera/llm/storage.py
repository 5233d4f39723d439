"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import new_run_dir

# Shuffle files of a finished query go at once, not when the session next
# collects garbage.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This cuts the lineage: the rows survive lost executors and later steps do
    not compute them again. The shuffle files of the write are of no more use
    and are given up, so disk use follows the largest step, not their sum.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"llm-{label}")
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def drawn(df: DataFrame, by: str, most: int) -> DataFrame:
    """At most ``most`` rows of ``df``, drawn by the hash of column ``by``.

    Only rows whose hash lies below a share that gives about twice as many are
    sorted, so what the last task receives does not grow with the table.
    """
    hashed, span = F.xxhash64(by, F.lit("draw")), 1 << 31
    share = min(1.0, (2 * most + 100) / max(df.count(), 1))
    return df.where(F.pmod(hashed, F.lit(span)) <= int(share * span)).orderBy(hashed).limit(most)
