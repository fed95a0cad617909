"""Ranked lexical search: the best documents for each item, by weighted shared terms.

Every document is cut down to the items' terms, most frequent first. In that
order, documents share the beginnings of their term lists, so that a shard of
them forms a trie. Each node knows the highest count of every term and the
shortest document below it, which bounds the score of all its documents. An
item is searched depth first, best child first, and a subtree whose bound lies
below the scores already found is never opened. The result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.llm.storage import stored
from sparktally.llm.texts import Chunk, chunks, runs
from sparktally.sources.readers import read_folder_table

BLOCK_ITEMS = 1000
SHARD_DOCUMENTS = 8192
LEAF_DOCUMENTS = 64
RESULTS = 20


def term_runs(chunk: Chunk) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Stretches of term characters and of others, in order: their text, which are terms, and each text's first.

    Terms are made of ASCII letters and digits and of all characters beyond
    ASCII. Only A-Z is lower-cased.
    """
    data = chunk.data
    upper = (data >= ord("A")) & (data <= ord("Z"))
    small = np.where(upper, data + 32, data).astype(np.uint8)
    inside = (data >= 128) | ((small >= ord("a")) & (small <= ord("z"))) | ((data >= ord("0")) & (data <= ord("9")))
    if not len(data):
        return pa.array([], pa.string()), np.zeros(0, bool), np.zeros(len(chunk.offsets), np.int64)
    starts, ends = runs(inside, chunk.offsets)
    offsets = np.r_[starts, ends[-1]].astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(small)])
    return words, inside[starts], np.searchsorted(starts, chunk.offsets)


def terms(text: str | None) -> list[str]:
    """The terms of one text, in order."""
    found = []
    for chunk in chunks(pa.array([text], pa.string())):
        words, inside, _ = term_runs(chunk)
        found += [word.decode() for word in words.filter(pa.array(inside)).to_pylist()]
    return found


def term_vectors(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``(doc_id, n, terms, counts)``: all terms of a document counted, and how often it holds each of the vocabulary's."""
    known = pa.array([word.encode() for word in vocabulary], pa.binary())

    @F.arrow_udf("struct<n: long, terms: array<int>, counts: array<int>>")
    def vector(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [vectors_of(chunk, known) for chunk in chunks(batch)]
            yield pa.concat_arrays(parts) if parts else vectors_of(Chunk(np.zeros(0, np.uint8), np.zeros(1, np.int64)), known)

    return docs.select("doc_id", vector("text").alias("found")).select("doc_id", "found.*")


def vectors_of(chunk: Chunk, known: pa.Array) -> pa.StructArray:
    """The term vector of each text of a chunk."""
    words, inside, first = term_runs(chunk)
    totals = np.r_[0, np.cumsum(inside)]
    size = max(1, len(known))
    place = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy(zero_copy_only=False) if len(words) else np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys, counts = np.unique(text[place >= 0] * size + place[place >= 0], return_counts=True)
    edges = pa.array(np.searchsorted(keys // size, np.arange(len(first))).astype(np.int32))
    columns = [pa.array(totals[first[1:]] - totals[first[:-1]], pa.int64())]
    columns += [pa.ListArray.from_arrays(edges, pa.array(values.astype(np.int32))) for values in (keys % size, counts)]
    return pa.StructArray.from_arrays(columns, ["n", "terms", "counts"])


def share(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a term adds per unit of weight: more for higher counts, less in longer documents."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * lengths)


class TermTree:
    """A trie over the term lists of a shard's documents, with bounds on what a subtree can score.

    Documents are sorted by term list, so a subtree is a stretch of them. A
    path along which nothing branches is one node, and small neighbouring
    branches share a leaf.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, lists: list[np.ndarray], counts: list[np.ndarray], size: int):
        """``lists`` hold term numbers in ascending order, the most frequent term being 0; none is empty."""
        paths = [terms.astype(">u4").tobytes() for terms in lists]
        order = sorted(range(len(paths)), key=paths.__getitem__)
        paths = [paths[i] for i in order]
        self.ids, lengths = ids[order], lengths[order]
        self.starts = np.r_[0, np.cumsum([len(lists[i]) for i in order])]
        self.terms = np.concatenate([lists[i] for i in order])
        found = np.concatenate([counts[i] for i in order]).astype(np.int64)
        self.shares = share(found, np.repeat(lengths, np.diff(self.starts)))
        self.spans, self.children = [(0, len(paths))], [[]]
        self.branch(paths)
        most = np.zeros((len(self.spans), size), np.int32)
        least = np.zeros(len(self.spans), np.int64)
        for node in reversed(range(len(self.spans))):
            start, end = self.spans[node]
            least[node] = lengths[start:end].min()
            if self.children[node]:
                most[node] = most[self.children[node]].max(axis=0)
            else:
                part = slice(self.starts[start], self.starts[end])
                np.maximum.at(most[node], self.terms[part], found[part])
        self.most, self.least = most, least

    def branch(self, paths: list[bytes]) -> None:
        """Split stretches of documents where their paths part, until they are small or all equal."""
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            start, end = self.spans[node]
            if end - start <= LEAF_DOCUMENTS or paths[start] == paths[end - 1]:
                continue
            low, high = paths[start], paths[end - 1]
            depth = next((i for i in range(0, len(low), 4) if low[i : i + 4] != high[i : i + 4]), len(low))
            heads = [i for i in range(start + 1, end) if paths[i][depth : depth + 4] != paths[i - 1][depth : depth + 4]] + [end]
            at = start
            for head, after in zip(heads, heads[1:] + [None], strict=True):
                if after is None or after - at > LEAF_DOCUMENTS:
                    self.children[node].append(len(self.spans))
                    open_nodes.append(len(self.spans))
                    self.spans.append((at, head))
                    self.children.append([])
                    at = head

    def search(self, terms: np.ndarray, weights: np.ndarray, scale: np.ndarray, best: tuple, most: int) -> tuple:
        """``best (scores, ids)`` after all documents of the tree have been scored or ruled out.

        ``scale`` is an array of zeros, one for each term, for the work.
        """
        bounds = share(self.most[:, terms].astype(np.int64), self.least[:, None]) @ weights
        scale[terms] = weights
        scores, ids = best
        stack = [0]
        while stack:
            node = stack.pop()
            if bounds[node] < (scores[-1] if len(scores) == most else 1):
                continue
            if self.children[node]:
                stack += sorted(self.children[node], key=bounds.__getitem__)
                continue
            start, end = self.spans[node]
            part = slice(self.starts[start], self.starts[end])
            found = np.add.reduceat(scale[self.terms[part]] * self.shares[part], self.starts[start:end] - self.starts[start])
            good = found >= (scores[-1] if len(scores) == most else 1)
            if good.any():
                scores, ids = np.r_[scores, found[good]], np.r_[ids, self.ids[start:end][good]]
                order = np.lexsort((ids, -scores))[:most]
                scores, ids = scores[order], ids[order]
        scale[terms] = 0
        return scores, ids


def best_of_block(docs: DataFrame, items: list[tuple[int, list[str]]], most: int) -> DataFrame:
    """Each task's best documents for a block of items: ``(item_id, doc_id, score)``."""
    vocabulary = sorted({term for _, words in items for term in words})
    vectors = stored(term_vectors(docs, vocabulary), "term-vectors")
    texts, total = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    # Terms are renumbered so that the most frequent one comes first in every list.
    order = sorted(range(len(vocabulary)), key=lambda term: (-holders.get(term, 0), term))
    number = np.zeros(len(vocabulary), np.int32)
    number[order] = np.arange(len(order))
    weight = {vocabulary[term]: math.floor(1000 * math.log((2 * texts + 2) / (2 * holders.get(term, 0) + 1))) for term in order}
    places = {vocabulary[term]: place for place, term in enumerate(order)}
    asked = []
    for item, words in items:
        counts = Counter(words)
        asked.append((item, np.array([places[w] for w in counts], np.int64), np.array([n * weight[w] for w, n in counts.items()], np.int64)))

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[TermTree]:
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_DOCUMENTS):
                ids, n, lists, counts = batch.slice(start, SHARD_DOCUMENTS).columns
                edges = np.asarray(lists.offsets) - lists.offsets[0].as_py()
                found, counts = number[np.asarray(lists.flatten())], np.asarray(counts.flatten())
                sorting = np.lexsort((found, np.repeat(np.arange(len(ids)), np.diff(edges))))
                inner = edges[1:-1]
                lengths = 75 + 25 * np.asarray(n) * texts // total
                yield TermTree(np.asarray(ids), lengths, np.split(found[sorting], inner), np.split(counts[sorting], inner), len(vocabulary))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        scale = np.zeros(len(vocabulary), np.int64)
        for tree in trees(batches):
            best = [tree.search(terms, weights, scale, found, most) for (_, terms, weights), found in zip(asked, best, strict=True)]
        names = np.repeat(np.array([item for item, _, _ in asked], np.int64), [len(scores) for scores, _ in best])
        columns = [names, np.concatenate([ids for _, ids in best]), np.concatenate([scores for scores, _ in best])]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["item_id", "doc_id", "score"])

    held = vectors.where(F.size("terms") > 0).select("doc_id", "n", "terms", "counts")
    return held.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = RESULTS) -> DataFrame:
    """The ``most`` highest-scoring documents of each item: ``(item_id, rank, doc_id, score)``.

    ``docs (doc_id, text)`` and ``items (item_id, text)`` may have other
    columns, which are ignored, as are rows without an id. A null text has no
    terms. Only documents that score above 0 are listed; equal scores go by
    smaller id. Repeated documents count and rank once for each row; of items
    that share an id, the one with the lowest text is searched. Without
    documents or items there is no row.

    A term of weight ``w`` found ``tf`` times adds ``w * tf / (tf + 0.012 * m)``
    in whole numbers, where ``m`` is 75 plus 25 times the document's length over
    the mean. Items are searched in blocks of about ``BLOCK_ITEMS``.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = items.where("item_id is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    blocks = -(-items.count() // BLOCK_ITEMS)
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        asked = [(row.item_id, words) for row in sorted(rows) if (words := terms(row.text))]
        if asked:
            found.append(best_of_block(docs, asked, most))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best of all ``documents`` for each item of ``benchmark``."""
    return rank_documents(read_folder_table(spark, data_dir, "documents"), read_folder_table(spark, data_dir, "benchmark"))
