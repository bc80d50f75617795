"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any tables it writes go to a new namespace in the
cluster's shared directory. Each module has a matching ``*_sql`` module with reference DuckDB SQL that defines the exact
results expected by the tests.
"""
