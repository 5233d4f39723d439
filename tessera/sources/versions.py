"""Versioned table folders: every write is a new version, never an overwrite.

A table lives at ``<table_dir>/version-000001``, ``version-000002`` and so
on. A version counts once Spark's writer has committed it (``_SUCCESS``), so
a job that dies half-way leaves no visible version, and the next run simply
writes the following number. Readers take the highest committed version.
Nothing is ever deleted; replacing a table means writing its next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            success = status.getPath().suffix("/_SUCCESS")
            if fs.exists(success):
                found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/{_PREFIX}{version:06d}"


def latest_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return version_path(table_dir, versions[-1]) if versions else None


def read_latest(spark: SparkSession, table_dir: str,
                schema=None) -> DataFrame | None:
    path = latest_path(spark, table_dir)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``."""
    fs, root = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]


def write_version(df: DataFrame, table_dir: str, sort_within: list[str] | None = None,
                  by: str | None = None) -> str:
    """Write ``df`` as the next version of ``table_dir``; return its path.

    With ``by``, each value of that column gets a folder of its own.
    """
    spark = df.sparkSession
    fs, root = _fs(spark, table_dir)
    existing = []
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith(_PREFIX):
                existing.append(int(name[len(_PREFIX):]))
    path = version_path(table_dir, max(existing, default=0) + 1)
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("errorifexists").partitionBy(*([by] if by else [])).parquet(path)
    return path
