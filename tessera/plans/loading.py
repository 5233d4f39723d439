"""Loading raw sources into typed tables, with a quarantine for bad rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_run_dir
from tessera.sources.tables import REQUIRED, SCHEMAS, check_schema, load
from tessera.sources.versions import write_version


def load_one(spark: SparkSession, root: str, name: str, out_dir: str) -> tuple[str, int, int, int]:
    """Load source ``name``: typed table, quarantine, and its counts.

    Rows are grouped on all columns (nulls equal to nulls) in one shuffle;
    each group is one candidate row with its number of copies. A group with a
    null in a required column is rejected whole; otherwise one row loads and
    its other copies are rejected. Rows are counted while the table is written.
    The groups are cached for the quarantine; a lost part is computed again.
    Returns the name and the numbers of rows read, loaded and rejected.
    """
    check_schema(spark, root, name)
    raw = load(spark, root, name)
    cols = raw.columns
    missing = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in REQUIRED[name]]
    reason = F.coalesce(*missing) if missing else F.lit(None).cast("string")
    groups = (raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
              .withColumn("_reason", reason)).persist()
    good = F.col("_reason").isNull()
    counts = Observation(f"rows of {name}")
    told = groups.observe(counts, F.sum("_copies").alias("read"), F.count_if(good).alias("loaded"))
    try:
        write_version(told.where(good).select(*cols), f"{out_dir}/tables/{name}")
        rejected = (groups.where(~good | (F.col("_copies") > 1))
                    .select(F.lit(name).alias("table_name"),
                            F.coalesce("_reason", F.lit("copy")).alias("reason"),
                            F.when(good, F.col("_copies") - 1)
                             .otherwise(F.col("_copies")).alias("rejected_rows"),
                            F.to_json(F.struct(*cols)).alias("row")))
        write_version(rejected, f"{out_dir}/quarantine/{name}")
    finally:
        groups.unpersist()
    read, loaded = counts.get["read"] or 0, counts.get["loaded"]
    return name, read, loaded, read - loaded


def load_typed_tables(spark: SparkSession, root: str,
                      out_dir: str | None = None, parallel: int = 4) -> DataFrame:
    """Load all twelve sources; one row of counts per table.

    Tables go to ``<out_dir>/tables/<name>``, rejected rows (with table
    name, reason and the row as JSON) to ``<out_dir>/quarantine/<name>``;
    each run writes new versions, so running twice gives the same tables.
    """
    out_dir = out_dir or new_run_dir(spark, "load_typed_tables")
    # The sources are independent; submitting their jobs from a few driver
    # threads lets the cluster work on several tables at once.
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        counts = list(pool.map(lambda n: load_one(spark, root, n, out_dir), SCHEMAS))
    return spark.createDataFrame(
        counts, "table_name string, rows_read long, rows_loaded long, rows_rejected long")


LOAD_TYPED_TABLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}
     WHERE {' AND '.join(f'{c} IS NOT NULL' for c in REQUIRED[name])})) AS rows_loaded,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}
     WHERE {' AND '.join(f'{c} IS NOT NULL' for c in REQUIRED[name])})) AS rows_rejected
FROM {name}""" for name in SCHEMAS)
