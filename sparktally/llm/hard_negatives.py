"""Hard negatives for contrastive training, from exact integer scores.

Scores are whole numbers, so they are computed in a residue number system: the
component matrices are multiplied modulo several small primes in 32-bit floats,
which hold every sum exactly, and the Chinese remainder theorem puts the signed
scores together. A negative is hard if its score lies in a window below that of
a positive.

The anchors are a stated query set that meets all vectors, in blocks. One task
takes one block of anchors through a slice of the vectors and keeps only the
best of what it has seen, so that memory and the rows that leave a task depend
on neither the number of vectors nor their labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.llm.storage import stored
from sparktally.sources.readers import read_folder_table

PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
EXACT_COLUMNS = 1024  # so many products of residues stay below 2 ** 24
CHUNK_VECTORS = 4096
BLOCK_ANCHORS = 2048
STEP_ANCHORS = 256
MOST_SLICES = 64
NONE = -(1 << 62)
CHUNK = "ids binary, labels binary, codes binary"


def residues(codes: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between ``-prime / 2`` and ``prime / 2`` as 32-bit floats."""
    return ((codes + prime // 2) % prime - prime // 2).astype(np.float32)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two whole-number matrices, exact.

    Shorter rows count as filled with zeros. Products that could reach 2 ** 49 raise an error.
    """
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width].astype(np.int64), right[:, :width].astype(np.int64)
    most = width * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    if most >= 1 << 49:
        raise ValueError("vector components are too large for exact scores")
    total, modulus = np.zeros((len(left), len(right)), np.int64), 1
    for prime in PRIMES:
        if modulus > 2 * most:
            break
        found = np.zeros(total.shape, np.int64)
        for start in range(0, width, EXACT_COLUMNS):
            part = slice(start, start + EXACT_COLUMNS)
            found += (residues(left[:, part], prime) @ residues(right[:, part], prime).T).astype(np.int64)
        total += modulus * ((found - total) * pow(modulus, -1, prime) % prime)
        modulus *= prime
    return np.where(total > modulus // 2, total - modulus, total)


def as_matrix(column: pa.Array) -> np.ndarray:
    """Lists of whole numbers as rows, shorter ones filled with zeros."""
    sizes = np.diff(np.asarray(column.offsets))
    rows = np.zeros((len(column), int(sizes.max(initial=0))), np.int32)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = np.asarray(column.flatten())
    return rows


def packed(ids: np.ndarray, labels: np.ndarray, codes: np.ndarray) -> dict:
    """Vectors in ascending order of id as one row of bytes."""
    order = np.argsort(ids, kind="stable")
    return {"ids": ids[order].astype("<i8").tobytes(), "labels": labels[order].astype("<i8").tobytes(), "codes": codes[order].astype("<i4").tobytes()}


def unpacked(ids: bytes, labels: bytes, codes: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The arrays that ``packed`` wrote."""
    found = np.frombuffer(ids, "<i8")
    return found, np.frombuffer(labels, "<i8"), np.frombuffer(codes, "<i4").reshape(len(found), -1)


def chunked(vectors: DataFrame) -> DataFrame:
    """``vectors (vec_id, label, codes)`` packed into rows of at most ``CHUNK_VECTORS``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_VECTORS):
                ids, labels, codes = batch.slice(start, CHUNK_VECTORS).columns
                yield pa.RecordBatch.from_pylist([packed(np.asarray(ids), np.asarray(labels), as_matrix(codes))])

    return vectors.select("vec_id", F.col("label").cast("long"), "codes").mapInArrow(pack, CHUNK)


def best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores along the last axis with their ids, at most ``most``; ties go to smaller ids."""
    order = np.lexsort((ids, -scores), axis=-1)[..., :most]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def ordered_keys(scores: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Each score joined with its column, so that higher keys mean higher scores, then smaller columns."""
    columns = scores.shape[1]
    return np.where(allowed, scores * columns + np.arange(columns - 1, -1, -1), NONE)


def from_keys(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids behind ``ordered_keys``; a missing one has the score ``NONE``."""
    columns, some = len(ids), keys > NONE
    return np.where(some, keys // columns, NONE), np.where(some, ids[columns - 1 - keys % columns], NONE)


def top_positives(scores, same, ids, _, most: int):
    """For each anchor the highest-scoring vectors of its own label, as one group."""
    keys = ordered_keys(scores, same)
    if keys.shape[1] > most:
        keys = np.partition(keys, keys.shape[1] - most, axis=1)[:, -most:]
    found, names = from_keys(keys, ids)
    return found[:, None, :], names[:, None, :]


def top_negatives(scores, same, ids, bounds, most: int):
    """For each anchor and window the highest-scoring vectors of other labels inside the window."""
    columns = scores.shape[1]
    keys = np.sort(ordered_keys(scores, ~same), axis=1)[:, ::-1]
    found = np.full((*bounds.shape[:2], most), NONE)
    for window in range(bounds.shape[1]):
        low, high = bounds[:, window, :1], bounds[:, window, 1:]
        first = (keys >= (high + 1) * columns).sum(axis=1, keepdims=True)
        at = first + np.arange(most)
        taken = np.take_along_axis(keys, np.minimum(at, columns - 1), 1)
        found[:, window] = np.where((at < columns) & (taken >= low * columns), taken, NONE)
    return from_keys(found, ids)


def best_partners(vectors: DataFrame, anchors: DataFrame, slices: int, choose, most: int) -> DataFrame:
    """The partners that ``choose`` finds for each anchor and window: ``(anchor_id, window, score, partner_id)``.

    ``vectors`` are chunks; ``anchors (vec_id, label, codes, bounds)`` have a
    list of windows of scores. Every slice of the vectors gives its own best.
    """
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    if not blocks:
        return anchors.sparkSession.createDataFrame([], "anchor_id long, window int, score long, partner_id long")
    row = F.struct("vec_id", F.col("label").cast("long").alias("label"), "codes", "bounds")
    dealt = anchors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")).agg(F.collect_list(row).alias("anchors"))
    dealt = dealt.select("block", "anchors", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    spread = vectors.select("*", F.pmod(F.xxhash64("ids"), F.lit(slices)).cast("int").alias("slice"))
    spread = spread.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    pairs = spread.join(dealt.hint("merge"), ["block", "slice"])

    def rows(names, scores, ids) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(scores > NONE)
        columns = [names[anchor], window.astype(np.int32), scores[anchor, window, place], ids[anchor, window, place]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "window", "score", "partner_id"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            for at in range(batch.num_rows):
                if batch["block"][at].as_py() != block:
                    if block is not None:
                        yield rows(names, scores, partners)
                    block = batch["block"][at].as_py()
                    members = batch["anchors"][at].values
                    names, labels = np.asarray(members.field("vec_id")), np.asarray(members.field("label"))
                    codes, bounds = as_matrix(members.field("codes")), members.field("bounds")
                    bounds = np.asarray(bounds.flatten().flatten()).reshape(len(names), -1, 2)
                    scores = np.full((len(names), bounds.shape[1], 0), NONE)
                    partners = scores.copy()
                ids, kinds, others = unpacked(*(batch[name][at].as_py() for name in ("ids", "labels", "codes")))
                found = []
                for start in range(0, len(names), STEP_ANCHORS):
                    part = slice(start, start + STEP_ANCHORS)
                    same = labels[part, None] == kinds
                    if choose is top_positives:
                        same &= names[part, None] != ids
                    found.append(choose(exact_products(codes[part], others), same, ids, bounds[part], most))
                new, who = (np.concatenate(column) for column in zip(*found, strict=True))
                scores, partners = best(np.concatenate([scores, new], 2), np.concatenate([partners, who], 2), most)
        if block is not None:
            yield rows(names, scores, partners)

    return pairs.select("block", "anchors", "ids", "labels", "codes").mapInArrow(search, "anchor_id long, window int, score long, partner_id long")


def ranked(found: DataFrame, most: int) -> DataFrame:
    """The best of all slices' partners, with their ``rank`` from 1 on."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "partner_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def score_window(positive: str, low: int, high: int):
    """``[least, greatest]`` whole score between ``low`` and ``high`` percent of a positive's score."""
    floor = f"({high} * {positive} - pmod({high} * {positive}, 100)) div 100"
    ceiling = f"({low} * {positive} + pmod(-{low} * {positive}, 100)) div 100"
    return F.expr(f"array({ceiling}, {floor})")


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and positive, the hardest vectors of other labels within a window of scores.

    Both inputs have ``vec_id``, ``label`` and ``codes``, a list of whole
    numbers; rows with a null in them take no part, and of rows that share an
    id the one with the lowest label, then codes, counts. The anchors are some
    of the vectors. A positive is one of the ``positives`` vectors of the same
    label that score highest with the anchor. Its negatives score between
    ``low`` and ``high`` percent of it. Higher scores come first, then smaller
    ids. An empty table or an anchor without partners gives no row.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.
    """
    def whole(frame: DataFrame) -> DataFrame:
        complete = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~F.exists("codes", F.isnull)
        row = F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("codes").cast("array<int>").alias("codes")))
        return frame.where(complete).groupBy("vec_id").agg(row.alias("row")).select("vec_id", "row.*")

    chunks = stored(chunked(whole(vectors)), "vector-chunks")
    queries = stored(whole(anchors), "anchors")
    slices = max(1, min(MOST_SLICES, chunks.count()))
    any_score = queries.withColumn("bounds", F.expr("array(array(0L, 0L))"))
    near = ranked(best_partners(chunks, any_score, slices, top_positives, positives), positives)
    near = stored(near.select("anchor_id", F.col("rank").alias("window"), F.col("partner_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    windows = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("window", score_window("positive_score", low, high).alias("bounds")))).alias("found"))
    # Every anchor gets as many windows; those beyond its positives are empty.
    bounds = F.concat("found.bounds", F.array_repeat(F.expr("array(1L, 0L)"), F.lit(positives) - F.size("found")))
    asked = queries.join(windows, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "codes", bounds.alias("bounds"))
    far = ranked(best_partners(chunks, asked, slices, top_negatives, negatives), negatives)
    far = far.select("anchor_id", (F.col("window") + 1).alias("window"), "rank", F.col("partner_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return far.join(near, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_codes(vectors: DataFrame, steps: int = 256) -> DataFrame:
    """``(vec_id, label, codes)`` with each component in whole steps of ``1 / steps``, rounded down.

    Rows without a label, or with a missing or non-finite component, are left
    out. Every seventh id gets the next of ten labels, so that some labels are wrong.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("int"))
    whole = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd)
    return whole.select("vec_id", label.alias("label"), codes.alias("codes"))


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector of ``embeddings``, searched among all of them."""
    vectors = embedding_codes(read_folder_table(spark, data_dir, "embeddings"))
    return mine(vectors, vectors.where("vec_id % 100 = 0"))
