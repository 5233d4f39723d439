"""Tables in hash buckets, so that a small batch rewrites only what it touches.

Every merge writes a new version that holds the buckets it changed; a bucket's
current rows lie in the latest committed version that has it. The number of
buckets is fixed when a table is first written and is part of its folder names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.versions import committed_versions, subfolders, version_path, write_version

_PREFIX = "bucket_of_"


def _current(spark: SparkSession, table_dir: str) -> tuple[dict[int, str], int | None]:
    """The folder of each bucket's current rows, and the number of buckets."""
    folders, count = {}, None
    for version in committed_versions(spark, table_dir):
        path = version_path(table_dir, version)
        for name in subfolders(spark, path):
            if name.startswith(_PREFIX):
                of, bucket = name[len(_PREFIX):].split("=")
                folders[int(bucket)], count = f"{path}/{name}", int(of)
    return folders, count


def read_buckets(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All current rows of the table; none if it has not been written."""
    folders, _ = _current(spark, table_dir)
    return (spark.read.schema(schema).parquet(*folders.values()) if folders
            else spark.createDataFrame([], schema))


def merge_batch(batch: DataFrame, table_dir: str, key: str,
                merge: Callable[[DataFrame], DataFrame], buckets: int = 32) -> None:
    """Merge ``batch`` into the table: ``merge`` reduces stored and new rows to those that stay.

    ``merge`` must decide each value of ``key`` by its own rows. ``buckets``
    counts for a new table only; choose it so that a bucket is a few files.
    """
    spark = batch.sparkSession
    folders, count = _current(spark, table_dir)
    count = count or buckets
    bucket = F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
    touched = [r[0] for r in batch.select(bucket).distinct().collect()]  # at most one per bucket
    stored = [folders[b] for b in touched if b in folders]
    rows = spark.read.schema(batch.schema).parquet(*stored).unionByName(batch) if stored else batch
    name = f"{_PREFIX}{count}"
    write_version(merge(rows).withColumn(name, bucket).hint("rebalance", name), table_dir, by=name)
