"""Mixing document sources to target weights by systematic sampling.

Every document of a source expects the same number of copies. With the
documents of a source in order of size, the running sum of expected copies,
shifted by one random offset, crosses whole numbers at even distances, and a
document is taken once for each number that it crosses. As every stretch of
sizes is taken in the same proportion, the words taken come near the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.llm.ranks import placed_in_groups
from sparktally.llm.storage import stored
from sparktally.sources.readers import read_folder_table

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: ``(source, source_size, target)``.

    ``sizes (source, source_size)`` has one row per source. In order of name
    (null last) the sources weigh 3, 1, 2 and again, and share one and a half
    times all words by weight. No target is above twice its source's size:
    what is too much is shared among the others by weight, until none is above.
    """
    weights = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.pmod(F.col("place") - 1, F.lit(len(WEIGHTS))) + 1)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("place", F.row_number().over(by_name)).withColumn("weight", weights.cast("double"))
    weighed = weighed.withColumn("most", F.col("source_size") * float(MOST_COPIES))
    # The sources that reach their bound are those with the least room per weight.
    full = Window.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * TOTAL_SHARE
    level = (total - F.coalesce(F.sum("most").over(full), F.lit(0.0))) / F.sum("weight").over(rest)
    ranked = weighed.withColumn("level", level)
    free = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(Window.partitionBy())
    target = F.least("most", F.coalesce(free, F.lit(0.0)) * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often to take each document: ``(doc_id, size, source_size, target, copies)``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored. Size is the number of words between ASCII white space, 0 for a
    null text. Every row gives one row, repeated rows too. No document is
    taken more than twice. The same rows and seed give the same result.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", words.alias("size")), "sizes")
    placed = placed_in_groups(sized, "source", [F.col("size"), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")])
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    placed = placed.join(targets.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed), F.lit("offset")), F.lit(1024)) / 1024
    copies = F.floor(offset + expected * (F.col("place") + 1)) - F.floor(offset + expected * F.col("place"))
    return placed.select("doc_id", "size", "source_size", "target", copies.alias("copies"))


def take(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns.

    ``docs`` needs a ``doc_id`` for each document. Rows that repeat one share its
    copies, rounded up.
    """
    copies = mix(docs, seed).groupBy("doc_id").agg(F.sum("copies").alias("__copies"), F.count(F.lit(1)).alias("__rows"))
    named = copies.withColumnRenamed("doc_id", "__id")
    share = F.ceil(F.col("__copies") / F.col("__rows")).cast("int")
    taken = docs.join(named, F.col("doc_id").eqNullSafe(F.col("__id"))).where("__copies > 0")
    return taken.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), share)).alias("__copy")).drop("__copy")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's target."""
    mixed = mix(read_folder_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
