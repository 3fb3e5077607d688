"""Predefined snapshot queries. Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

Queries that write data restore the tables they need into a scratch workspace and run the job there,
so the snapshot is never modified. Each module has a companion `_sql` module with the DuckDB reference
queries that the tests compare results against.
"""
