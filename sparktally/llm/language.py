"""Language identification with string kernels.

The kernel of two texts is the number of n-grams of one to four bytes that
both contain, however often, divided by the geometric mean of how many each
contains. A bounded sample of labelled texts gives Nyström landmarks and, on
the features they span, one ridge regression per language. As the kernel is
linear in the presence of n-grams, landmarks and regressions fold into one
weight per n-gram and language, and a batch of texts is scored by one matrix
product of its presence matrix with those weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.near_duplicates import likely_in
from sparktally.llm.storage import stored
from sparktally.llm.texts import Chunk, chunks, lowered
from sparktally.sources.readers import read_folder_table

GRAM_SIZES = 4
BUCKETS = 1 << 13
TEXTS_PER_LANGUAGE = 400
LANDMARKS = 256
RIDGE = 0.01
CHUNK_ROWS = 512  # texts whose presence rows are in memory at once
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """Known languages and the weight of each n-gram bucket for each of them."""

    languages: list[str]
    weights: np.ndarray


def gram_presence(chunk: Chunk) -> np.ndarray:
    """A row per text with ones in the buckets of the n-grams that occur in the whole text."""
    letters = np.arange(256, dtype=np.uint32)
    letters[:128][[not chr(i).isalpha() for i in range(128)]] = ord(" ")
    count = len(chunk.offsets) - 1
    rows = np.repeat(np.arange(count), np.diff(chunk.offsets))
    found = np.zeros((count, BUCKETS), np.uint8)
    flat, grams = found.reshape(-1), np.zeros(len(rows), np.uint32)
    codes = letters[chunk.data]
    for size in range(1, min(GRAM_SIZES, len(codes)) + 1):
        reach = len(codes) - size + 1
        grams = grams[:reach] * np.uint32(257) + codes[size - 1 :] + np.uint32(1)
        inside = rows[:reach] == rows[size - 1 :]
        buckets = (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        flat[(rows[:reach] * BUCKETS + buckets)[inside]] = 1
    return found


def normalized(presence: np.ndarray) -> np.ndarray:
    """Presence rows scaled so that each text's kernel with itself is one."""
    rows = presence.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


def fit(presence: np.ndarray, labels: list[str]) -> LanguageModel:
    """Ridge regressions, one language against the rest, on features spanned by landmarks."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    texts = normalized(presence)
    marks = texts[np.linspace(0, len(texts) - 1, min(LANDMARKS, len(texts))).astype(int)]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    spread = vectors[:, kept] / np.sqrt(values[kept])
    features = (texts @ marks.T) @ spread
    targets = np.array([[label == own for own in languages] for label in labels], float)
    solved = np.linalg.solve(features.T @ features + RIDGE * len(texts) * np.eye(kept.sum()) / 10, features.T @ targets)
    return LanguageModel(languages, (marks.T @ (spread @ solved)).astype(np.float32))


def learn(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on about ``per_language`` texts of each language in ``docs (doc_id, text, lang)``.

    Rows without text or language are not used. The sample is drawn before any
    text is moved, and only presence bits of its texts come to Spark's driver:
    1 KiB each.
    """
    texts = docs.where("text is not null and lang is not null")
    labelled = texts.select("doc_id", "lang")
    shares = labelled.groupBy("lang").agg((F.lit(per_language) / F.count(F.lit(1))).alias("share"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / F.lit(1 << 30)

    @F.arrow_udf("binary")
    def bits(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            packed = [np.packbits(gram_presence(chunk), axis=1) for chunk in chunks(lowered(batch), rows=CHUNK_ROWS)]
            yield pa.array([row.tobytes() for rows in packed for row in rows], pa.binary())

    drawn = stored(labelled.join(shares, "lang").where(chance < F.col("share")).select(F.col("doc_id").alias("id")).distinct(), "drawn")
    sample = texts.where(likely_in(drawn, "doc_id")).select("doc_id", "lang", "text").join(drawn, F.col("doc_id") == F.col("id"))
    rows = sorted(sample.select("lang", "doc_id", bits("text").alias("bits")).collect(), key=lambda row: (row.lang, row.doc_id))
    presence = np.frombuffer(b"".join(row.bits for row in rows), np.uint8).reshape(len(rows), BUCKETS // 8)
    return fit(np.unpackbits(presence, axis=1), [row.lang for row in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each whole text: ``(doc_id, lang_pred, score)``.

    Every row of ``docs (doc_id, text)`` gives one row; other columns are
    ignored. A text that is null, empty or has no letter is ``und`` with score
    0, and so is every text if the model knows no language. The score is the
    winning regression's value, between 0 and 1. On a tie the first language
    in alphabetical order wins.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in texts:
            scores = [normalized(gram_presence(chunk)) @ model.weights for chunk in chunks(lowered(batch), rows=CHUNK_ROWS)]
            table = np.concatenate([np.zeros((0, len(model.languages)), np.float32), *scores])
            lettered = np.array(pc.match_substring_regex(batch.fill_null(""), r"\pL").to_pylist(), bool)
            best, top = np.full(len(batch), len(model.languages)), np.zeros(len(batch))
            if model.languages:
                best[lettered] = table.argmax(1)[lettered]
                top[lettered] = np.clip(table.max(1)[lettered], 0, 1)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(top)], ["lang_pred", "score"])

    return docs.select("doc_id", predict("text").alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and whether its own label was kept out of training.

    A quarter of the documents, picked by a checksum of their id, never takes
    part in training, so that accuracy can be measured on them.
    """
    docs = read_folder_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(docs, learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
