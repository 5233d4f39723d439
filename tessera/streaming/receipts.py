"""Receipts arriving as a stream: a de-duplicated table and daily shop totals.

Receipts may be repeated and may arrive in any order, however late. The stored
table itself says which ones are known: each batch looks up only the issue
days that it touches, so no watermark is needed and nothing is ever dropped. Rows
carry the number of their batch. A batch that is replayed after a failure
compares itself with earlier batches only and so adds the same rows under the
same number, which readers count once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.tables import SCHEMAS
from tessera.streaming.changelog import BATCH, is_written, write_batch

_MONTH = "issue_month"
_STORED = f"{BATCH} bigint, {_MONTH} string"


def receipts_stream(spark: SparkSession, landing_dir: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """The landing folder read as a stream with the declared receipts schema."""
    reader = spark.readStream.schema(SCHEMAS["receipts"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _stored(spark: SparkSession, table_dir: str) -> DataFrame:
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["receipts"])
    return spark.read.schema(f"{columns}, {_STORED}").parquet(table_dir)


def _prepare(spark: SparkSession, table_dir: str) -> None:
    """Make sure the table's folder exists before the first batch reads it."""
    spark.createDataFrame([], SCHEMAS["receipts"]).write.mode("append").parquet(table_dir)


def _add_new(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Store the receipts of ``batch`` that no earlier batch has stored."""
    if is_written(batch.sparkSession, table_dir, batch_id):
        return
    rows = (batch.dropDuplicates(["receipt_id"])
                 .withColumn(_MONTH, F.date_format("issued_at", "yyyy-MM")))
    months = [r[0] for r in rows.select(_MONTH).distinct().collect()]  # at most the calendar
    known = _stored(batch.sparkSession, table_dir).where(
        (F.col(_MONTH).isin([m for m in months if m]) | F.col(_MONTH).isNull())
        & (F.col(BATCH) < batch_id))
    new = rows.join(known.select("receipt_id"), "receipt_id", "left_anti")
    # Brings each month together, splits large ones and merges small ones.
    write_batch(new.hint("rebalance", _MONTH), table_dir, batch_id, _MONTH)


def _start(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str,
           available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_ingest(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append each receipt once to a Parquet table partitioned by batch and issue month."""
    _prepare(stream.sparkSession, table_dir)
    return _start(stream, lambda batch, number: _add_new(batch, number, table_dir),
                  checkpoint_dir, available_now)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested receipts, each once."""
    return (_stored(spark, table_dir).dropDuplicates(["receipt_id"])
            .select(*SCHEMAS["receipts"].fieldNames()))


def start_shop_totals(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Log what each batch adds to every shop and issue day."""
    receipts, totals = f"{table_dir}/receipts", f"{table_dir}/totals"
    _prepare(stream.sparkSession, receipts)

    def write(batch: DataFrame, number: int) -> None:
        _add_new(batch, number, receipts)
        if is_written(batch.sparkSession, totals, number):
            return
        added = (_stored(batch.sparkSession, receipts).where(F.col(BATCH) == number)
                 .dropDuplicates(["receipt_id"]))
        write_batch(added.groupBy("shop_id", F.to_date("issued_at").alias("day"))
                         .agg(F.count(F.lit(1)).alias("receipts"),
                              F.sum("price").cast("bigint").alias("total_price")), totals, number)

    return _start(stream, write, checkpoint_dir, available_now)


def read_shop_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current per-shop daily totals: the sum of what all batches added."""
    return (spark.read.parquet(f"{table_dir}/totals").distinct()
            .groupBy("shop_id", "day")
            .agg(F.sum("receipts").alias("receipts"),
                 F.sum("total_price").alias("total_price")))


def ingest_receipts(spark: SparkSession, landing_dir: str, out_dir: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Run the ingest over everything in ``landing_dir``; return the table."""
    query = start_ingest(receipts_stream(spark, landing_dir, files_per_batch),
                         f"{out_dir}/receipts", f"{out_dir}/_checkpoint_ingest")
    query.awaitTermination()
    return read_ingested(spark, f"{out_dir}/receipts")


def shop_totals(spark: SparkSession, landing_dir: str, out_dir: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Run the totals stream over everything in ``landing_dir``; return them."""
    query = start_shop_totals(receipts_stream(spark, landing_dir, files_per_batch),
                              f"{out_dir}/shop_totals",
                              f"{out_dir}/_checkpoint_totals")
    query.awaitTermination()
    return read_shop_totals(spark, f"{out_dir}/shop_totals")
