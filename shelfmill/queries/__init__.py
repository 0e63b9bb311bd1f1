"""Predefined queries over a directory of catalogue tables. Each is a function taking ``(spark, data_dir)``.

Queries that can be expressed in plain SQL have a ``*_SQL`` constant next to the function with the equivalent
DuckDB statement. The tests validate each of these queries against its reference SQL.
"""
