"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame without modifying the directory.
Queries that run a job use a scratch directory and return the output published there.
Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL for the tests.
"""
