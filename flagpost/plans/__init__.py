"""Predefined plans that run each job and report against a directory of input tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains the tables in
:data:`flagpost.schemas.TABLES` as ``<name>.parquet``. Plans that write output use a new directory under
``spark.checkpoint.dir`` and read the result back. Streaming plans run until all available input is processed.

A companion ``<module>_sql`` module defines the expected results in DuckDB SQL, and the tests check that they match.
"""
