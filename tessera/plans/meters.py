"""Meter reading jobs: fills of "unchanged" nulls, typed folding, deltas.

A null reading means "unchanged since the previous reading". A meter's
readings are not bounded by the calendar (one meter may hold a large share
of all rows), so every per-meter sequence goes through ``sequence_window``,
which splits large meters into slices of their seq range and drops repeated
rows inside the shuffle it needs anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import collapse_typed_rows
from tessera.operators.ordered import sequence_window
from tessera.operators.sequences import find_gaps
from tessera.sources.tables import load

# A meter with more readings than this is split across several tasks.
ROWS_PER_TASK = 4_000_000
_KEY = ["meter_id", "seq"]


def meter_sequence(readings: DataFrame, rows_per_slice: int = ROWS_PER_TASK,
                   **columns) -> DataFrame:
    """``sequence_window`` per meter in seq order, repeats dropped."""
    return sequence_window(readings, ["meter_id"], ["seq"], split_on="seq",
                           drop_copies_by=_KEY, rows_per_slice=rows_per_slice,
                           **columns)


def _readings(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return load(spark, root, "meter_readings").select(*_KEY, *cols)


def meter_typed_collapse(spark: SparkSession, root: str) -> DataFrame:
    """Readings 1, 2 and 3 (types A, B, C) folded into one row per meter.

    Repeats are exact copies, so taking the maximum per type needs no
    de-duplication.
    """
    return collapse_typed_rows(load(spark, root, "meter_readings"), "meter_id",
                               "seq", {"a_val": (1, "val"),
                                       "b_read_at": (2, "read_at"),
                                       "c_val": (3, "val")})


METER_TYPED_COLLAPSE_SQL = """
SELECT meter_id, max(val) FILTER (WHERE seq = 1) AS a_val,
       max(read_at) FILTER (WHERE seq = 2) AS b_read_at,
       max(val) FILTER (WHERE seq = 3) AS c_val
FROM meter_readings GROUP BY meter_id
"""


def meter_fill_forward(spark: SparkSession, root: str,
                       rows_per_slice: int = ROWS_PER_TASK) -> DataFrame:
    """Missing values filled with the latest earlier value of the meter."""
    filled = meter_sequence(_readings(spark, root, "read_at", "val"), rows_per_slice,
                            latest_non_null={"_filled": "val"})
    return filled.select("meter_id", "seq", "read_at", F.col("_filled").alias("val"))


METER_FILL_FORWARD_SQL = """
SELECT meter_id, seq, read_at,
       last_value(val IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS val
FROM (SELECT DISTINCT * FROM meter_readings)
"""


def meter_fill_from_first(spark: SparkSession, root: str,
                          rows_per_slice: int = ROWS_PER_TASK) -> DataFrame:
    """Missing values filled with the meter's first value so far."""
    out = meter_sequence(_readings(spark, root, "val"), rows_per_slice,
                         first_non_null={"_first": "val"})
    return out.select("meter_id", "seq", F.coalesce("val", "_first").alias("val"))


METER_FILL_FROM_FIRST_SQL = """
SELECT meter_id, seq,
       coalesce(val, first_value(val IGNORE NULLS) OVER (PARTITION BY meter_id
         ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS val
FROM (SELECT DISTINCT * FROM meter_readings)
"""


def meter_first_non_null(spark: SparkSession, root: str,
                         rows_per_slice: int = ROWS_PER_TASK) -> DataFrame:
    """Each reading with the earliest non-null value recorded so far."""
    out = meter_sequence(_readings(spark, root, "val"), rows_per_slice,
                         first_non_null={"first_val": "val"})
    return out.select("meter_id", "seq", "val", "first_val")


METER_FIRST_NON_NULL_SQL = """
SELECT meter_id, seq, val,
       first_value(val IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_val
FROM (SELECT DISTINCT * FROM meter_readings)
"""


def meter_blank_repeats(spark: SparkSession, root: str,
                        rows_per_slice: int = ROWS_PER_TASK) -> DataFrame:
    """The filled series compressed: values equal to the previous one blanked.

    The previous filled value is the latest value before the reading, so a
    missing reading always repeats it and one pass is enough.
    """
    compared = meter_sequence(_readings(spark, root, "val"), rows_per_slice,
                              latest_before={"_prev": "val"})
    return compared.select(
        "meter_id", "seq",
        F.when(F.col("val") == F.col("_prev"), F.lit(None))
        .otherwise(F.col("val")).alias("val"))


METER_BLANK_REPEATS_SQL = """
WITH f AS (
  SELECT meter_id, seq,
         last_value(val IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS val
  FROM (SELECT DISTINCT * FROM meter_readings))
SELECT meter_id, seq,
       CASE WHEN val = lag(val) OVER (PARTITION BY meter_id ORDER BY seq) THEN NULL
            ELSE val END AS val
FROM f
"""


def meter_clean_series(spark: SparkSession, root: str,
                       rows_per_slice: int = ROWS_PER_TASK) -> DataFrame:
    """Filled values with the change and the skipped seq numbers since the last."""
    out = meter_sequence(_readings(spark, root, "val"), rows_per_slice,
                         latest_non_null={"filled_val": "val"},
                         latest_before={"_prev_val": "val"}, previous={"_prev_seq": "seq"})
    return out.select(
        "meter_id", "seq", "filled_val",
        (F.col("filled_val") - F.col("_prev_val")).alias("delta"),
        F.coalesce(F.col("seq") - F.col("_prev_seq") - 1, F.lit(0))
        .alias("missing_before"))


METER_CLEAN_SERIES_SQL = """
WITH f AS (
  SELECT meter_id, seq,
         last_value(val IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_val
  FROM (SELECT DISTINCT * FROM meter_readings))
SELECT meter_id, seq, filled_val,
       filled_val - lag(filled_val) OVER w AS delta,
       coalesce(seq - lag(seq) OVER w - 1, 0) AS missing_before
FROM f WINDOW w AS (PARTITION BY meter_id ORDER BY seq)
"""


def meter_missing_readings(spark: SparkSession, root: str,
                           rows_per_slice: int = ROWS_PER_TASK) -> DataFrame:
    """Runs of sequence numbers missing between a meter's recorded readings.

    A reading that was never delivered leaves a hole in a meter's 1, 2, 3 ...
    numbering; each hole is reported as an inclusive range of seq numbers.
    """
    return find_gaps(load(spark, root, "meter_readings"), ["meter_id"], "seq",
                     start="first_missing", end="last_missing",
                     rows_per_slice=rows_per_slice)


METER_MISSING_READINGS_SQL = """
SELECT meter_id, first_missing, last_missing FROM (
  SELECT meter_id, seq + 1 AS first_missing,
         lead(seq) OVER (PARTITION BY meter_id ORDER BY seq) - 1 AS last_missing
  FROM (SELECT DISTINCT meter_id, seq FROM meter_readings))
WHERE last_missing >= first_missing
"""
