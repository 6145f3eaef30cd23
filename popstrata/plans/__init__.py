"""Batch jobs.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads input tables from ``data_dir``.
Jobs that write tables also take the data lake ``root``, and return the data they wrote.
"""
