"""Batch jobs, organized by domain.

In each domain, `queries` runs the jobs on a directory of Parquet tables, and `sql` defines the equivalent
DuckDB reference queries that the tests compare them against.
"""
