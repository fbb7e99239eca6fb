"""Predefined queries over a directory of Parquet tables.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Queries that
write output also accept an ``output_dir``, which defaults to a new directory in the cluster's
shared checkpoint location.

Each module has a companion ``_sql`` module with equivalent DuckDB reference queries, written for
clarity rather than scale. The tests compare the two implementations.
"""
