"""Predefined queries: each takes a session and a folder of Parquet tables and returns a DataFrame.

They run the library with the dates and presets of one worked example. Queries that write data
use a new workspace under `spark.checkpoint.dir`.
"""
