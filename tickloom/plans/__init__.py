"""Predefined plans that run each job against a directory of captured tables.

Each plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write
output use a new directory under ``spark.checkpoint.dir``. Where a result can be expressed in SQL,
the equivalent DuckDB query is defined as a constant next to the plan, and the tests compare the two.
"""
