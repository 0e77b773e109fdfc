"""Batch jobs and reports, with one package per domain.

In each package, ``queries`` runs the jobs directly on a directory of raw Parquet tables, and
``expected_sql`` provides the DuckDB reference queries that the tests compare against.
"""
