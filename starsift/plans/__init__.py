"""Predefined jobs. Each takes a SparkSession and a database, or a Parquet database path, and returns a DataFrame.

Jobs that write data take an ``output`` directory and write only to named subdirectories of it. The default is the
shared scratch directory. Each module has a companion ``*_sql`` module with a reference implementation in plain DuckDB
SQL; the tests compare the two.
"""
