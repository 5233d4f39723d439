"""Reusable DataFrame operators: each takes DataFrames and column names and
returns a DataFrame, built from Spark's own expressions."""
