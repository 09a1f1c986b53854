"""Predefined jobs and reports over a directory of the shop's Parquet tables.

Each is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs that write data use a
new directory under `spark.checkpoint.dir`. Where a result can be expressed in plain SQL, a DuckDB
query is defined next to the function as `<NAME>_SQL`. It is a simple, unoptimized reference
implementation that the tests compare the function against.

Throughout, an event is a row with a user ID and a valid timestamp, and duplicates are counted. A new
session starts after five or more minutes of inactivity. Dates use Seoul time and weeks start on Monday.
A department is a category path up to its first dot. `dataset` describes the tables and reporting period.
"""
