"""From raw documents to training sequences, one stage after the other.

Each stage takes the documents that the stage before it kept. ``run`` writes
each stage's result as Parquet in the session's shared folder and reads it
back, so that a lost executor never sends the work further back than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktally.llm import mixing, near_duplicates, packing, pii, quality
from sparktally.llm.storage import stored
from sparktally.llm.tokens import BYTE_VOCABULARY, tokenizer_path
from sparktally.sources.readers import read_folder_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, quality.trained(docs, data_dir))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.redact(docs, pii.learn(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.take(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents, placed in training sequences."""
    return packing.pack(docs, tokenizer_path(BYTE_VOCABULARY))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("personal data", redact),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; returns the packed pieces."""
    docs = read_folder_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
