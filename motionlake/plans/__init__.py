"""Predefined queries over a directory of tables.

Each query is a function in its subject's ``queries`` module that takes ``(spark, data_dir)`` and
returns a DataFrame. A query that wraps a job runs it in a new directory under
``spark.checkpoint.dir`` and returns the stored output. Queries that can be expressed in SQL have a
DuckDB statement of the same name alongside them, and the tests compare the two results.
"""
