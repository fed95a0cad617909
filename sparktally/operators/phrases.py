"""Words in the order of their book: a stored index of their places, phrase search, and words that belong together."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.functions import text as T
from sparktally.operators.in_order import in_order

# Lines of a source are put in order in blocks of this many line numbers.
BLOCK_LINES = 5_000

# The index is stored in this many parts by a checksum of the word.
INDEX_PARTS = 64

LEAST_PAIRS = 5
LEAST_RATIO = 10.83  # exceeded once in a thousand by chance


def ordered_lines(lines: DataFrame) -> DataFrame:
    """``(source, line_id, words, before, next_word)`` per line that has words.

    ``before`` counts the words of the source's earlier lines, and
    ``next_word`` is the first one of the next line that has any. Lines follow
    each other by ``line_no``, then ``line_id``.
    """
    rows = lines.select(
        "source", "line_no", "line_id", F.floor(F.col("line_no") / BLOCK_LINES).alias("block"), T.clean_token_pieces("line").alias("words")
    ).where(F.col("words")[0] != "")
    placed = in_order(
        rows, ["source"], "block", ["line_no", "line_id"], before={"before": F.size("words").cast("bigint")}, following={"next_word": F.col("words")[0]}
    )
    return placed.select("source", "line_id", "words", "before", "next_word")


def index_part(word: str) -> int:
    """The part of the index that lists a word's places."""
    return zlib.crc32(word.encode()) % INDEX_PARTS


def word_positions(lines: DataFrame) -> DataFrame:
    """``(word, source, place, line_id, position, part)`` of every word.

    ``place`` counts the source's words from 0, ``position`` those of the line from 1.
    """
    words = ordered_lines(lines).select("source", "before", "line_id", F.posexplode("words").alias("at", "word"))
    return words.select(
        "word", "source", (F.col("before") + F.col("at")).alias("place"), "line_id", (F.col("at") + 1).cast("bigint").alias("position"),
        (F.crc32("word") % INDEX_PARTS).cast("int").alias("part"),
    )


def phrase_words(spark: SparkSession, phrases: list[str]) -> list[tuple[str, int, int, str]]:
    """``(phrase, at, size, word)`` for each word of each distinct phrase, cut as lines are."""
    asked = spark.createDataFrame([(phrase,) for phrase in dict.fromkeys(phrases)], "phrase string")
    cut = asked.select("phrase", T.clean_token_pieces("phrase").alias("words")).collect()
    return [(row.phrase, at, len(row.words), word) for row in cut if row.words[0] for at, word in enumerate(row.words)]


def find_phrases(index: DataFrame, phrases: list[str]) -> DataFrame:
    """Every place ``(phrase, source, line_id, position)`` where a phrase's words directly follow each other.

    Only the lists of the phrases' words are read from the index. A word
    points to the place where its phrase would begin; the phrase stands where
    all its words point to the same place.
    """
    asked = phrase_words(index.sparkSession, phrases)
    names = sorted({word for *_, word in asked})
    lists = index.where(F.col("part").isin(sorted({index_part(word) for word in names})) & F.col("word").isin(names))
    wanted = index.sparkSession.createDataFrame(asked, "phrase string, at int, size int, word string")
    # The few asked words go to the lists, so that a frequent word's list stays spread over all tasks.
    pointed = lists.join(F.broadcast(wanted), "word").withColumn("start", F.col("place") - F.col("at"))
    # Hardly two words of a task point to the same place, so nothing is gained by gathering them before they are dealt out.
    begins = F.col("at") == 0
    found = pointed.select("phrase", "source", "start", "at", "size", "line_id", "position").repartition("phrase", "source", "start")
    found = found.groupBy("phrase", "source", "start").agg(
        F.count(F.lit(1)).alias("n"), F.max("size").alias("size"),
        *[F.max(F.when(begins, F.col(name))).alias(name) for name in ("line_id", "position")],
    )
    return found.where(F.col("n") == F.col("size")).select("phrase", "source", "line_id", "position")


def pair_counts(lines: DataFrame) -> DataFrame:
    """How often each word is directly followed by another in its source: ``(first_word, second_word, pair_count)``."""
    later = F.concat(F.slice("words", F.lit(2), F.size("words")), F.array("next_word"))
    pairs = ordered_lines(lines).select(F.inline(F.arrays_zip(F.col("words").alias("first_word"), later.alias("second_word"))))
    pairs = pairs.where(F.col("second_word").isNotNull())
    return pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("pair_count"))


def associated_pairs(counts: DataFrame, stop_words: DataFrame, least_pairs: int = LEAST_PAIRS, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Word pairs that occur more often than chance explains: ``(first_word, second_word, pair_count, llr)``.

    ``llr`` is the log-likelihood ratio of the pair's two-by-two table: pairs
    with and without the first word in front and the second behind. Stop words
    count in the table but form no pair of the result.
    """
    total = counts.agg(F.sum("pair_count")).scalar()
    fronts = counts.groupBy("first_word").agg(F.sum("pair_count").alias("front"))
    backs = counts.groupBy("second_word").agg(F.sum("pair_count").alias("back"))
    common = counts.where(F.col("pair_count") >= least_pairs)
    for name in ("first_word", "second_word"):
        common = common.join(stop_words.select(F.col("word").alias(name)), name, "left_anti")
    table = common.join(fronts, "first_word").join(backs, "second_word").withColumn("total", total)
    both, front, back, whole = (F.col(name).cast("double") for name in ("pair_count", "front", "back", "total"))

    def part(seen, row, column):
        return F.when(seen > 0, seen * F.ln(seen * whole / (row * column))).otherwise(0.0)

    ratio = 2 * (
        part(both, front, back) + part(front - both, front, whole - back)
        + part(back - both, whole - front, back) + part(whole - front - back + both, whole - front, whole - back)
    )
    strong = (both * whole > front * back) & (F.col("llr") >= least_ratio)
    return table.withColumn("llr", ratio).where(strong).select("first_word", "second_word", "pair_count", "llr")


def distinctive_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each source apart: ``(source, rank, word, count, n_sources, score)``.

    ``counts`` holds ``(source, word, count)``. The score is the count times
    ``ln(sources / sources with the word)``, so a word that every source holds
    scores 0 and is left out. Ties go to the lower word.
    """
    sources = counts.agg(F.count_distinct("source")).scalar()
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_sources"))
    score = F.round(F.col("count") * F.ln(sources / F.col("n_sources")), 6)
    scored = counts.join(holders, "word").withColumn("score", score).where(F.col("score") > 0)
    order = Window.partitionBy("source").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("source", "rank", "word", "count", "n_sources", "score")
