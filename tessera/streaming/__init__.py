"""Structured Streaming versions of the ingest jobs.

Each job reads a folder of arriving Parquet files with a declared schema,
keeps its progress (offsets and operator state) in a checkpoint folder, and
can be stopped and restarted at any point without losing or doubling rows.
"""
