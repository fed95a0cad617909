"""Runnable jobs and reports over a folder of input tables.

Every public function takes ``(spark, data_dir)`` (jobs also take an optional
target database) and returns a DataFrame. ``data_dir`` holds the input tables
as ``<name>.parquet``. Jobs that store results write catalog tables; without a
database they create a fresh one under the session's shared checkpoint folder.
"""
