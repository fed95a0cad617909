"""Readers and writers: text, CSV, JSON Lines and Parquet inputs, catalog tables."""
