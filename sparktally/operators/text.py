"""Word counting over text corpora.

Lines arrive as ``(source, line)`` rows. Cleaning, tokenising and stop-word
removal are JVM expressions, and counting is one partial-plus-final
aggregation, so a corpus of any number of files is counted in one scan and one
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions import text as T


def drop_blank_tokens(df: DataFrame, col: str = "word") -> DataFrame:
    """Drop rows with a null in any column or an empty token."""
    return df.na.drop().where(F.col(col) != "")


def default_stop_words() -> list[str]:
    """Spark's English stop list, used when no list is given."""
    from pyspark.ml.feature import StopWordsRemover
    return StopWordsRemover.loadDefaultStopWords("english")


def remove_stop_words(df: DataFrame, stop_words: DataFrame | list[str] | None = None,
                      col: str = "word") -> DataFrame:
    """Drop tokens equal to a stop-list entry.

    A list becomes an ``IN`` set; a table is applied as a left anti join,
    broadcast when its size is proven small. Without a list, Spark's English
    stop list is used.
    """
    if stop_words is None:
        stop_words = default_stop_words()
    if isinstance(stop_words, list):
        return df.where(~F.col(col).isin(stop_words)) if stop_words else df
    stops = stop_words.select(F.col(stop_words.columns[0]).alias("__stop")).where(F.col("__stop").isNotNull())
    return df.join(stops, F.col(col) == F.col("__stop"), "left_anti")


def clean_text(df: DataFrame, col: str = "line") -> DataFrame:
    """Replace ``col`` with its cleaned text (ASCII letters, digits, whitespace)."""
    return df.withColumn(col, T.clean_text(col))


def tokenize(df: DataFrame, col: str = "line", out: str = "word") -> DataFrame:
    """One lower-cased row per space/CR/LF-separated piece of ``col`` (empty pieces kept)."""
    return df.withColumn(out, F.explode(F.split(F.lower(F.col(col)), T.TOKEN_SEPARATORS))).drop(col)


def normalize_source(df: DataFrame, col: str = "source") -> DataFrame:
    """Turn spaces in the source name into ``_`` and lower-case it."""
    return df.withColumn(col, T.source_key(col))


def add_word_key(df: DataFrame) -> DataFrame:
    """Add the row key ``<source>_<word>`` as ``index_wordcount``."""
    return df.withColumn("index_wordcount", F.concat_ws("_", "source", "word"))


def meaningful_words(lines: DataFrame, stop_words: DataFrame | list[str] | None = None) -> DataFrame:
    """``(source, word)`` per cleaned, non-stop token; sources normalised first.

    Normalising before counting lets names that differ only in case or in
    space versus underscore add up under one key.
    """
    pieces = lines.select(
        T.source_key("source").alias("source"),
        F.explode(F.split(F.lower(T.clean_text("line")), T.TOKEN_SEPARATORS)).alias("word"),
    )
    return remove_stop_words(pieces.where(F.col("word") != ""), stop_words)


def word_count_by_source(lines: DataFrame, stop_words: DataFrame | list[str] | None = None) -> DataFrame:
    """Cleaned, non-stop word counts per normalised source.

    Output: ``(word, count, source, index_wordcount)``.
    """
    counts = meaningful_words(lines, stop_words).groupBy("source", "word").agg(F.count(F.lit(1)).alias("count"))
    return add_word_key(counts).select("word", "count", "source", "index_wordcount")


def word_count_total(by_source: DataFrame) -> DataFrame:
    """Corpus totals ``(word, count)`` from per-source counts."""
    return by_source.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))


def word_count_raw(lines: DataFrame) -> DataFrame:
    """Raw token counts per original source: ``(word, count, source)``.

    Tokens are only lower-cased: punctuation, stop words and the original file
    name are kept.
    """
    pieces = lines.select("source", F.explode(F.split("line", T.TOKEN_SEPARATORS)).alias("piece"))
    words = pieces.where(F.col("piece") != "").select("source", F.lower("piece").alias("word"))
    counts = words.groupBy("source", "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("word", "count", "source")


def token_rows(lines: DataFrame) -> DataFrame:
    """``(line_id, position, word)``: cleaned tokens with their 1-based position in the line."""
    pieces = lines.select("line_id", F.posexplode(T.clean_token_pieces("line")).alias("position", "word"))
    return pieces.where(F.col("word") != "").select(
        "line_id", (F.col("position") + 1).cast("bigint").alias("position"), "word"
    )


def source_name_map(lines: DataFrame) -> DataFrame:
    """Raw source name to normalised key, with lines per name and names per key."""
    per_name = lines.groupBy("source").agg(F.count(F.lit(1)).alias("n_lines"))
    per_name = per_name.withColumn("source_key", T.source_key("source"))
    names = per_name.groupBy("source_key").agg(F.count(F.lit(1)).alias("n_names"))
    return per_name.join(names, "source_key").select("source", "source_key", "n_lines", "n_names")


def top_words_per_source(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each source, ties broken by word.

    The rank filter lets Spark cut each source to ``k`` rows per partition
    before the shuffle, so a huge source does not land whole in one task.
    """
    w = Window.partitionBy("source").orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("source", "rank", "word", "count")


def vocabulary_size(counts: DataFrame) -> DataFrame:
    """Tokens and distinct words per source, from per-source word counts."""
    return counts.groupBy("source").agg(
        F.sum("count").cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
    )


def approx_vocabulary_size(words: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Tokens (exact) and an HyperLogLog++ estimate of distinct words per source."""
    return words.groupBy("source").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"),
    )


def word_share(counts: DataFrame) -> DataFrame:
    """Each word's share of its source's occurrences: ``(source, word, count, share)``."""
    totals = counts.groupBy("source").agg(F.sum("count").alias("__total"))
    return counts.join(totals, "source").select(
        "source", "word", "count", (F.col("count") / F.col("__total")).alias("share")
    )
