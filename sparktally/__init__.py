"""sparktally: word, address and run-history analytics as Spark DataFrame jobs.

The package is layered the way a Spark user composes work:

* ``sparktally.functions`` - Column expressions (text cleaning, address
  matching and classification, positional log fields, run-log parsing).
* ``sparktally.operators`` - lazy ``DataFrame -> DataFrame`` steps built from
  those expressions (word counts, hit counts, run costs, timing statistics).
* ``sparktally.sources`` - readers for text, CSV, JSON Lines and Parquet
  inputs, and catalog tables whose overwrite, upsert and truncate are atomic.
* ``sparktally.plans`` - end-to-end jobs over a folder of input tables.
* ``sparktally.streaming`` - restartable Structured Streaming versions of the
  counting jobs.

Nothing here creates a SparkSession; callers bring their own.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
