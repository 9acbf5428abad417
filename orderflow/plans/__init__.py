"""End-to-end pipelines over a shop dataset, each a function of `(spark, data_dir)`.

A plan reads the tables in `data_dir`, runs the production jobs on them, and returns the result.
Intermediate tables are written to a scratch lake and kept until the application exits. Where a
plan can be expressed in SQL, the matching `_sql` module provides a DuckDB reference query, and
the tests compare the two results.
"""
