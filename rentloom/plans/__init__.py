"""Batch jobs and reports over rental listings.

A job takes ``(spark, data_dir)`` and returns a DataFrame. A job that writes output also takes an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql``
module holds the DuckDB reference queries that the tests compare the corresponding jobs against.
"""
