"""Input loading and output locations shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.sources.readers import read_folder_table
from sparktally.sources.tables import new_workspace, table_exists, table_overwrite

FILES_PER_TASK = 200


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of the data folder."""
    return read_folder_table(spark, data_dir, name)


def workspace(spark: SparkSession, database: str | None) -> str:
    """The target database, created fresh when none is given."""
    return database or new_workspace(spark)


def output_path(spark: SparkSession, database: str, name: str) -> str:
    """A folder for file outputs (CSV, JSON Lines) beside the database's tables."""
    root = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    return f"{root}/{name}"


def hit_table(spark: SparkSession, data_dir: str, database: str) -> str:
    """The stored hit table of ``database``, first loaded from the folder's export."""
    name = f"{database}.stored_ip_counts"
    if not table_exists(spark, name):
        table_overwrite(load(spark, data_dir, "stored_ip_counts").select("word", F.col("count").cast("bigint")), name)
    return name


def write_csv_per_value(rows: DataFrame, column: str, path: str, order: list[str] | None = None, split: str | None = None, **options) -> None:
    """Overwrite ``path`` with a folder per value of ``column``, holding its rows as CSV in the given order.

    A folder gets one file, or one for each value of ``split``, a column that is
    not written. Making a file takes far longer than writing a few rows, so the
    files are dealt out by their number, not by the size of the rows. The tasks
    also put them in place, which Spark's driver would do one after the other.
    """
    keys = [column, split] if split else [column]
    files = rows.select(*keys).distinct().count()
    dealt = rows.repartition(1 + files // FILES_PER_TASK, *keys).drop(*keys[1:]).sortWithinPartitions(column, *(order or []))
    writer = dealt.write.partitionBy(column).mode("overwrite").option("mapreduce.fileoutputcommitter.algorithm.version", 2)
    writer.options(**{"header": True, **options}).csv(path)
