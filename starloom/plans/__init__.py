"""Batch jobs, with one module per subject area.

Each module defines functions that operate on DataFrames and tables, followed by predefined queries that
take ``(spark, data_dir)`` and run them on a directory of extracts. A companion ``*_sql`` module provides
the equivalent DuckDB SQL, which the tests use as a reference.
"""
