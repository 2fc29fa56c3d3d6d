"""Predefined queries over a directory of study tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files
accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each query module has a companion ``_sql`` module with reference implementations in plain DuckDB
SQL, written for clarity rather than scale. The tests check that both produce the same results.
"""
