"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory is never modified. Queries that run a write job send its output to a scratch
directory; call the job in `townscope.plans` or `townscope.streaming` directly to keep the output.
The `*_sql` modules compute the same results in DuckDB SQL as an independent check.
"""
