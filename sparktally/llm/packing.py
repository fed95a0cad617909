"""Packing documents into training sequences along a space-filling curve.

Each document becomes a hashed vector of its word hashes, projected to three
dimensions. Its place on the Hilbert curve through that space is its sort key,
so that similar documents become neighbours and share sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.texts import Chunk, chunks, lowered, runs, span_hashes
from sparktally.llm.tokens import BYTE_VOCABULARY, BytePairEncoder, tokenizer_path
from sparktally.sources.readers import read_folder_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
DIMENSIONS, CURVE_BITS = 3, 16
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def projections(chunk: Chunk) -> np.ndarray:
    """Each text's word hashes as signs in a few dimensions, added up and scaled to between 0 and 1."""
    sums = np.zeros((len(chunk.offsets), DIMENSIONS))
    if len(chunk.data):
        starts, ends = runs(chunk.data > 64, chunk.offsets)
        kept = (chunk.data[starts] > 64) & (ends > starts)
        hashes = span_hashes(chunk.data, starts[kept], ends[kept])
        signs = (hashes[:, None] >> np.arange(20, 20 + DIMENSIONS, dtype=np.uint64) & np.uint64(1)).astype(np.int64) * 2 - 1
        totals = np.concatenate([np.zeros((1, DIMENSIONS), np.int64), np.cumsum(signs, axis=0)])
        first = np.searchsorted(starts[kept], chunk.offsets)
        sums = totals[first]
        share = np.diff(sums, axis=0) / np.maximum(1, np.diff(first))[:, None]
        return np.clip(share + 0.5, 0, 1)
    return np.full((len(chunk.offsets) - 1, DIMENSIONS), 0.5)


def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place of each point of the unit cube on the Hilbert curve with ``2 ** bits`` steps a side.

    From the highest bit down, each level of the curve is turned and mirrored
    into its parent's frame; a Gray code then orders the cells of a level.
    """
    cells = np.minimum((points * (1 << bits)).astype(np.int64), (1 << bits) - 1).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(len(cells)):
            flip = cells[axis] >> level & 1 == 1
            swapped = np.where(flip, 0, (cells[0] ^ cells[axis]) & low)
            cells[0] ^= np.where(flip, low, swapped)
            cells[axis] ^= swapped
    for axis in range(1, len(cells)):
        cells[axis] ^= cells[axis - 1]
    turned = np.zeros_like(cells[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(cells[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    cells ^= turned
    keys = np.zeros_like(cells[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(len(cells)):
            keys = keys << 1 | cells[axis] >> level & 1
    return keys


def curve_key(text):
    """Column with each text's place on the curve; null and empty texts lie in the middle of the space."""

    @F.arrow_udf("bigint")
    def key(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            keys = [hilbert_keys(projections(chunk)) for chunk in chunks(lowered(batch))]
            yield pa.array(np.concatenate([np.empty(0, np.int64), *keys]), pa.int64())

    return key(text)


class SequenceWriter:
    """Cuts a stream of documents' ids into sequences; what does not fill one waits for more."""

    def __init__(self, size: int, first_sequence: int) -> None:
        self.size, self.sequence = size, first_sequence
        self.ids = np.empty(0, np.int32)
        self.docs = np.empty((4, 0), np.int64)  # id, tokens, where in self.ids it starts, ids before that

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        """Pieces of all sequences that are full now."""
        more = np.stack([doc_ids, np.diff(offsets), offsets[:-1] + len(self.ids), np.zeros_like(doc_ids)])
        self.docs, self.ids = np.concatenate([self.docs, more], axis=1), np.r_[self.ids, ids]
        return self._cut(np.arange(0, len(self.ids) + 1, self.size))

    def finish(self) -> pa.RecordBatch:
        """Pieces of the rest, in sequences whose lengths are powers of two, which need no padding."""
        sizes = [1 << bit for bit in range(self.size.bit_length() - 1, -1, -1) if len(self.ids) >> bit & 1]
        return self._cut(np.r_[0, np.cumsum(np.array(sizes, np.int64))])

    def _cut(self, edges: np.ndarray) -> pa.RecordBatch:
        end = int(edges[-1])
        own, tokens, first, before = self.docs
        cuts = np.unique(np.r_[edges, first[first < end]])
        starts, ends = cuts[:-1], cuts[1:]
        doc = np.searchsorted(first, starts, "right") - 1
        row = np.searchsorted(edges, starts, "right") - 1
        raw = self.ids[:end].astype("<u4").tobytes()
        sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        columns = [own[doc], starts - first[doc] + before[doc], ends - starts, np.array(sums, np.int64), tokens[doc],
                   self.sequence + row, starts - edges[row]]
        self.sequence += len(edges) - 1
        open_docs = first + tokens - before > end
        passed = np.maximum(0, end - first)
        self.docs = np.stack([own, tokens, np.maximum(0, first - end), before + passed])[:, open_docs]
        self.ids = self.ids[end:]
        names = [field.split()[0] for field in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)


def pack(docs: DataFrame, path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents in sequences of at most ``size`` tokens, a power of two.

    Each row of ``docs (doc_id, text)`` is encoded with the vocabulary at
    ``path`` and ends with id 1; a null text is empty, so it is that id alone.
    A repeated row is packed as often as it occurs. Other columns are ignored.
    A piece says which ids of the document it holds (``start``, ``length``)
    and where (``sequence_id``, ``offset``). Documents are sorted along the
    curve and cut where a sequence is full. The end of each task's share of
    the curve is cut into sequences whose lengths are powers of two, so that
    nothing is padded.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(path)
        writer = SequenceWriter(size, TaskContext.get().partitionId() << 33)
        for batch in batches:
            doc_ids, at = np.asarray(batch.column(0)), 0
            for chunk in chunks(batch.column(1)):
                ids, offsets = encoder.encode(chunk)
                count = len(offsets) - 1
                ids = np.insert(ids, offsets[1:], END_OF_TEXT)
                yield writer.add(doc_ids[at : at + count], ids, offsets + np.arange(count + 1))
                at += count
        yield writer.finish()

    keyed = docs.select("doc_id", "text", curve_key("text").alias("key"))
    # Equal texts share a key; the id splits even a very large group of them over many tasks.
    ordered = keyed.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    return ordered.select("doc_id", "text").mapInArrow(write, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into training sequences of up to 2048 tokens."""
    return pack(read_folder_table(spark, data_dir, "documents"), tokenizer_path(BYTE_VOCABULARY))
