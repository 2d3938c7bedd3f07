"""Predefined jobs. Each takes a SparkSession and the source data directory and returns a DataFrame.

Jobs that write output also take ``output_dir`` and overwrite their own previous outputs there. If
``output_dir`` is omitted, they write to a new directory under ``spark.checkpoint.dir``.

A job module's ``*_sql`` counterpart contains the equivalent DuckDB reference queries for the tests.
"""
