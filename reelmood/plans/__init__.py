"""Predefined queries over a data directory containing one ``NAME.parquet`` per table.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that publish or persist
data write to their own scratch directory and return the written data. The ``*_sql`` modules provide equivalent
DuckDB SQL to verify the results independently.
"""
