"""Runnable jobs and queries, with one package per domain.

In each package, ``jobs`` contains the entry points, which take explicit paths. ``queries`` binds those jobs and
the operators to the standard tables in a data directory, as functions of ``(spark, data_dir)``. Queries that write
output use a new directory under ``spark.checkpoint.dir``. The ``.sql`` files are independent DuckDB reference
implementations used by the tests.
"""
