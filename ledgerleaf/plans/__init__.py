"""Batch jobs. Each takes a Spark session and the input tables and returns a DataFrame.

Jobs that write output also accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` module next to a job module holds equivalent DuckDB
reference queries, and the tests compare the results of the two.
"""
