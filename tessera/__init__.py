"""tessera: relational and ordered-data analytics on Spark DataFrames.

Every operator is a plain function from DataFrames to a DataFrame, built from
Spark's own expressions so that Catalyst plans it and Tungsten runs it. The
``plans`` package holds the retail and residents jobs built from them; the
``streaming`` package holds the incremental versions of the ingest jobs.
"""

from tessera.session import get_spark, work_root

__all__ = ["get_spark", "work_root"]
