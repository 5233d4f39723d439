"""A change-log table that makes ``foreachBatch`` output exactly-once.

Stateful aggregations in update mode emit, per micro-batch, the full current
value of every key that changed. Each batch appends those rows tagged with
its batch id. A batch that is replayed after a failure emits the same rows
with the same id, so readers take, per key, the row of the highest batch id
and drop identical repeats: the table's current state never double-counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "batch_id"


def append_batch(table_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending a batch to ``table_dir``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")) \
             .write.mode("append").parquet(table_dir)
    return write


def current_state(spark: SparkSession, table_dir: str, keys: Sequence[str],
                  schema=None) -> DataFrame:
    """Per key, the row written by the latest batch."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    log = reader.parquet(table_dir)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return (log.withColumn("_rn", F.row_number().over(w))
               .where(F.col("_rn") == 1).drop("_rn", BATCH))


def wall_clock_instant(c: str, time_zone: str):
    """A zoned timestamp whose UTC reading is the wall-clock value of ``c``.

    Watermarks and windows need zoned timestamps. Reading a wall-clock
    (zone-less) value this way makes day and hour windows line up with the
    calendar of the data whatever the session's time zone is.
    """
    return F.from_utc_timestamp(F.col(c).cast("timestamp"), time_zone)


def wall_clock_value(ts, time_zone: str):
    """The zone-less wall-clock value of an instant from ``wall_clock_instant``."""
    return F.to_utc_timestamp(ts, time_zone).cast("timestamp_ntz")


def _batch_path(table_dir: str, number: int) -> str:
    return f"{table_dir.rstrip('/')}/{BATCH}={number}"


def is_written(spark: SparkSession, table_dir: str, number: int) -> bool:
    """Whether batch ``number`` has been written whole to its folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{_batch_path(table_dir, number)}/_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def write_batch(df: DataFrame, table_dir: str, number: int, *by: str) -> None:
    """Write the rows of batch ``number`` to its own folder, partitioned by ``by``."""
    df.write.mode("append").partitionBy(*by).parquet(_batch_path(table_dir, number))
