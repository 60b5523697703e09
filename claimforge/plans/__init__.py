"""Predefined queries. Each takes a SparkSession and a raw input directory and returns a DataFrame.

Queries that write output, such as those that run a job or a stream, use a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with equivalent DuckDB queries,
which the tests use as an independent reference.
"""
