"""Places of rows inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.llm.storage import stored


def placed_in_groups(frame: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``frame`` with each row's 0-based ``place`` within its ``group``, by ``order``; null is a group too.

    The rows are range-sorted over all tasks, so a group that holds most of
    the rows is spread like any other. Row ids count up inside a task, so a
    place is the distance from the task's first row of the group, plus the
    group's rows in earlier tasks.
    """
    keys = [F.col(group).asc_nulls_last(), *order]
    row = F.monotonically_increasing_id()
    spread = frame.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("__row", row)
    ordered = stored(spread.withColumn("__task", F.shiftright("__row", 33)), "ordered")
    shares = ordered.groupBy(F.col(group).alias("__group"), F.col("__task").alias("__part"))
    shares = shares.agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy("__group").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
    placed = ordered.join(shares, (F.col("__task") == F.col("__part")) & F.col(group).eqNullSafe(F.col("__group")))
    return placed.select(*frame.columns, (F.col("__before") + F.col("__row") - F.col("__first")).alias("place"))
