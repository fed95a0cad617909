"""A text quality classifier: logistic regression on hashed word n-grams.

Features are single words, pairs of neighbouring words, and pairs of word
shapes (lower case, capitalised, upper case, with digits, signs). The model is
trained with follow-the-regularised-leader updates (FTRL-proximal), which keep
most weights at zero, and a text's score is a sparse dot product. Many texts are
learned from in parts, whose weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.near_duplicates import likely_in
from sparktally.llm.texts import Chunk, chunks, mix, runs, span_hashes
from sparktally.sources.readers import read_folder_table

BUCKETS = 1 << 18
PART_TEXTS = 6000  # texts that one task learns from
PASSES = 6
RATE, SMOOTHING, SPARSITY, SHRINKAGE = 0.5, 1.0, 0.05, 0.01
SCALE = 8.0
SIGN, LOWER, CAPITAL, UPPER, DIGITS = range(5)


def features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts in order, and where each text's begin."""
    data = chunk.data
    if not len(data):
        return np.empty(0, np.int64), np.zeros(len(chunk.offsets), np.int64)
    upper = (data >= ord("A")) & (data <= ord("Z"))
    digit = (data >= ord("0")) & (data <= ord("9"))
    small = np.where(upper, data + 32, data).astype(np.uint8)
    word = digit | (data >= 128) | ((small >= ord("a")) & (small <= ord("z")))
    starts, ends = runs(np.where(word, 1, np.where(data <= 32, 0, 2)), chunk.offsets)
    kept = (data[starts] > 32) & (ends > starts)
    starts, ends = starts[kept], ends[kept]
    if not len(starts):
        return np.empty(0, np.int64), np.zeros(len(chunk.offsets), np.int64)
    hashes = span_hashes(small, starts, ends)
    uppers = np.r_[0, np.cumsum(upper)]
    digits = np.r_[0, np.cumsum(digit)]
    capitals, numbers = uppers[ends] - uppers[starts], digits[ends] - digits[starts]
    shapes = np.select([~word[starts], numbers > 0, capitals > 1, capitals == 1], [SIGN, DIGITS, UPPER, CAPITAL], LOWER)
    first = np.searchsorted(starts, chunk.offsets)
    before = np.r_[np.uint64(0), hashes[:-1]]
    earlier = np.r_[DIGITS + 1, shapes[:-1]]
    heads = first[:-1][first[:-1] < first[1:]]
    before[heads], earlier[heads] = 0, DIGITS + 1
    pairs = np.where(before == hashes, np.uint64(1), mix(before * np.uint64(3) + hashes))
    forms = mix((earlier * 8 + shapes + 1000).astype(np.uint64))
    grams = np.stack([hashes, pairs, forms], axis=1).reshape(-1) & np.uint64(BUCKETS - 1)
    return grams.astype(np.int64), 3 * first


def sigmoid(value):
    """Logistic function, safe for large values."""
    return 1 / (1 + np.exp(-np.clip(value, -35, 35)))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], passes: int = PASSES) -> np.ndarray:
    """FTRL-proximal over ``(buckets, values, label)``; returns the weights, the last being the bias."""
    slopes, squares, weights = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for _ in range(passes):
        for buckets, values, label in examples:
            own, total = weights[buckets], squares[buckets]
            slope = (sigmoid(own @ values) - label) * values
            grown = total + slope * slope
            pull = slopes[buckets] + slope - (np.sqrt(grown) - np.sqrt(total)) / RATE * own
            slopes[buckets], squares[buckets] = pull, grown
            moved = -(pull - np.sign(pull) * SPARSITY) / ((SMOOTHING + np.sqrt(grown)) / RATE + SHRINKAGE)
            weights[buckets] = np.where(np.abs(pull) <= SPARSITY, 0, moved)
    return weights.astype(np.float32)


def part_weights(docs: DataFrame, marked: DataFrame, parts: int) -> DataFrame:
    """Weights that each of ``parts`` learns from its share of the texts: ``(bucket, weight)``.

    ``marked (doc_id, quality)`` names each labelled document once. Labelled
    texts are moved once, straight to their part, where they meet their labels.
    """
    def dealt(rows: DataFrame) -> DataFrame:
        draw = F.xxhash64("doc_id", F.lit("quality"))
        return rows.select(F.pmod(draw, F.lit(parts)).alias("part"), draw.alias("draw"), *rows.columns)

    def fit(texts: pa.Table, marks: pa.Table) -> pa.Table:
        mark = pc.index_in(texts["doc_id"], marks["doc_id"].combine_chunks(), skip_nulls=True)
        part = texts.append_column("quality", marks["quality"].take(mark)).filter(pc.is_valid(mark))
        part = part.sort_by([("draw", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        labelled, examples = iter(part["quality"].to_pylist()), []
        for batch in part["text"].chunks:
            for chunk in chunks(batch):
                grams, first = features(chunk)
                for start, end in zip(first[:-1], first[1:], strict=True):
                    buckets, counts = np.unique(grams[start:end], return_counts=True)
                    shares = np.r_[SCALE * counts / max(1, end - start), 1.0].astype(np.float32)
                    examples.append((np.r_[buckets, BUCKETS].astype(np.int32), shares, next(labelled)))
        weights = train(examples) if examples else np.zeros(0)
        used = np.flatnonzero(weights)
        return pa.table({"bucket": pa.array(used, pa.int32()), "weight": pa.array(weights[used], pa.float32())})

    # Most texts without a label are left out before any text is moved.
    likely = likely_in(marked.select(F.col("doc_id").alias("id")), "doc_id")
    texts = docs.where("text is not null").where(likely).select("doc_id", "text")
    pairs = dealt(texts).groupBy("part").cogroup(dealt(marked).groupBy("part"))
    return pairs.applyInArrow(fit, "bucket int, weight float")


def learn(docs: DataFrame, labels: DataFrame, size: int = PART_TEXTS) -> np.ndarray:
    """Fit weights on all texts of ``docs (doc_id, text)`` with a ``quality`` of 0 or 1.

    ``labels (doc_id, quality)`` may repeat a document; its lowest quality
    counts. Rows without a label or text are not used. Without any, all scores
    are one half. The texts are dealt into parts of about ``size``, each part
    trains weights of its own, and a bucket's weight is the mean over the parts
    that use it. Only these means come to Spark's driver.
    """
    marked = labels.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "quality")
    marked = marked.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    parts = max(1, -(-marked.count() // size))
    means = part_weights(docs, marked, parts).groupBy("bucket").agg(F.avg("weight").alias("weight")).toArrow()
    weights = np.zeros(BUCKETS + 1, np.float32)
    weights[means["bucket"].to_numpy()] = means["weight"].to_numpy()
    return weights


def good_chance(text, weights: np.ndarray):
    """Column with the chance that each whole text is of good quality.

    Null and empty texts have no features and get the chance of the bias alone.
    """

    @F.arrow_udf("double")
    def chance(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            scores = [np.empty(0)]
            for chunk in chunks(batch):
                grams, first = features(chunk)
                sums = np.r_[0, np.cumsum(weights[grams], dtype=np.float64)]
                scores.append(SCALE * (sums[first[1:]] - sums[first[:-1]]) / np.maximum(1, np.diff(first)))
            yield pa.array(sigmoid(np.concatenate(scores) + weights[BUCKETS]))

    return chance(text)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Quality of each whole text: ``(doc_id, score, predicted)``.

    Every row of ``docs (doc_id, text)`` gives one row; other columns are
    ignored. ``predicted`` is 1 from a score of one half.
    """
    scored = docs.select("doc_id", good_chance("text", weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores one half or more, with all their columns."""
    return docs.where(good_chance("text", weights) >= 0.5)


def held_out():
    """Whether a document never takes part in training: a third of them, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def trained(docs: DataFrame, data_dir: str) -> np.ndarray:
    """Weights learned from the labelled documents that are not held out."""
    labels = read_folder_table(docs.sparkSession, data_dir, "labels")
    return learn(docs, labels.where(~held_out()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was kept out of training."""
    docs = read_folder_table(spark, data_dir, "documents")
    return score(docs, trained(docs, data_dir)).select("doc_id", held_out().alias("held_out"), "score", "predicted")
