"""Batch jobs and reports.

Each is a function ``(spark, data_dir, ...)`` that returns a DataFrame. Jobs that write tables also
take ``output_dir``, the target warehouse (see ``sources.warehouse``). Each ``NAME_sql`` module
holds the DuckDB reference queries that the tests use to verify module ``NAME``.
"""
