"""The retail and residents jobs. Each job is a function of (spark, root)
that reads the source tables under ``root`` and returns a DataFrame; a job
whose result SQL can state keeps that SQL beside its code as ``<JOB>_SQL``."""
