"""Predefined queries over a folder of Parquet tables.

Each takes ``(spark, folder)`` and returns a DataFrame. The ``_SQL`` constant next to a query is an unoptimized
reference implementation in DuckDB SQL; the tests compare their results.

A query that runs a job stores its topics, tables and state in ``work_path``, and resumes where it stopped when called
again with the same path. If no path is given, it uses a new scratch folder under ``spark.checkpoint.dir``.
"""
