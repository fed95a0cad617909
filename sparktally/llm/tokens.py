"""Token counts of whole texts for byte-level BPE vocabularies.

A text is split into pre-tokens. All distinct pre-tokens of a batch are held
as one ragged array of symbols, and in each step every one of them merges its
lowest-ranked pair, all at the same time. The symbols left are the tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparktally.llm.texts import Chunk, chunks, runs, span_hashes
from sparktally.sources.readers import read_folder_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
KNOWN_TOKENS = 1 << 20  # distinct pre-tokens that a task remembers
SPACE, OTHER_SPACE, LETTER, NUMBER, SIGN, UNSURE = range(6)
# Blocks whose letters and numbers are the same in every Unicode version in use.
# Texts with other characters are split into pre-tokens by the tokenizer's own library.
SETTLED = r"[\u0000-ԯḀ-⁣←-⏿─-⟿ぁ-ゖァ-ヺ一-龥가-힣]"
NO_PAIR = np.int32(2**31 - 1)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_names() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


def character_kinds() -> np.ndarray:
    """The kind of every character of the basic plane, by code point; further characters are unsure."""
    kinds = np.full(0x110000, UNSURE, np.uint8)
    plane = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    for pattern, kind in ((SETTLED, SIGN), (r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\p{White_Space}", OTHER_SPACE)):
        found = np.array([ord(c) for c in regex.findall(pattern, plane)])
        kinds[found[kinds[found] != UNSURE] if kind != SIGN else found] = kind
    kinds[ord(" ")] = SPACE
    return kinds


class BytePairEncoder:
    """Encodes batches of texts with the byte-level BPE vocabulary at ``path``.

    The ids equal those of the ``tokenizers`` library without added special
    tokens. Special strings inside a text become their one token, as is that
    library's default.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"] or {}
        plain = spec["model"]["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
        if not plain or spec["normalizer"] or split.get("add_prefix_space"):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self.library = Tokenizer.from_file(path)
        vocabulary = spec["model"]["vocab"]
        self.special = {token["content"].encode(): token["id"] for token in spec["added_tokens"]}
        self.size = max([*vocabulary.values(), *self.special.values()]) + 1
        names = byte_names()
        self.first_ids = np.array([vocabulary[names[byte]] for byte in range(256)], np.int32)
        merges = [tuple(merge.split(" ")) if isinstance(merge, str) else merge for merge in spec["model"]["merges"]]
        self.merged_ids = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        # A hash table from pairs to ranks; a pair whose slot is taken uses the next free one.
        self.slot_keys = np.full((1 << 20) + len(merges), -1)
        self.slot_ranks = np.full(len(self.slot_keys), NO_PAIR)
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        for rank, (key, slot) in enumerate(zip(keys.tolist(), self._slot(keys).tolist(), strict=True)):
            while self.slot_keys[slot] >= 0:
                slot += 1
            self.slot_keys[slot], self.slot_ranks[slot] = key, rank
        self.kinds = character_kinds()
        self.forget()

    def forget(self) -> None:
        """Drop the pre-tokens known so far."""
        self.known = np.empty(0, np.uint64)
        self.known_spans = np.empty((2, 0), np.int64)
        self.known_ids = np.empty(0, np.int32)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)

    def _ranks(self, owner: np.ndarray, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that begins at each of the places ``at``."""
        ranks = np.full(len(at), NO_PAIR)
        paired = np.flatnonzero(at < len(owner) - 1)
        paired = paired[owner[at[paired]] == owner[at[paired] + 1]]
        keys = symbols[at[paired]].astype(np.int64) * self.size + symbols[at[paired] + 1]
        slots = self._slot(keys)
        while len(paired):
            held = self.slot_keys[slots]
            same = held == keys
            ranks[paired[same]] = self.slot_ranks[slots[same]]
            on = np.flatnonzero(~same & (held >= 0))
            paired, keys, slots = paired[on], keys[on], slots[on] + 1
        return ranks

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of every span of bytes, one after the other, and how many each has."""
        sizes = ends - starts
        owner = np.repeat(np.arange(len(starts), dtype=np.int32), sizes)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        symbols = self.first_ids[data[starts[owner] + within]]
        counts = np.zeros(len(starts), np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        ranks = self._ranks(owner, symbols, np.arange(len(owner)))
        while len(owner):
            heads = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[heads, len(owner)])
            lowest = np.minimum.reduceat(ranks, heads)
            ended = lowest == NO_PAIR
            if ended.any():
                out = np.repeat(ended, lengths)
                done.append((owner[out], symbols[out]))
                counts[owner[heads[ended]]] = lengths[ended]
            at = np.flatnonzero((ranks == np.repeat(lowest, lengths)) & (ranks != NO_PAIR))
            # In a row of equal symbols the pairs overlap: every other one counts, from the left.
            first = np.flatnonzero(np.r_[True, at[1:] != at[:-1] + 1][: len(at)])
            place = np.arange(len(at)) - np.repeat(first, np.diff(np.r_[first, len(at)]))
            at = at[place % 2 == 0]
            symbols[at] = self.merged_ids[ranks[at]]
            keep = np.repeat(~ended, lengths)
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            owner, symbols, ranks = owner[keep], symbols[keep], ranks[keep]
            # Only pairs with a new symbol change their rank.
            for new in (at, at[at > 0] - 1):
                ranks[new] = self._ranks(owner, symbols, new)
        ids = np.empty(int(counts.sum()), np.int32)
        first = np.cumsum(counts) - counts
        for owners, values in done:
            heads = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
            spot = np.arange(len(owners)) - np.repeat(heads, np.diff(np.r_[heads, len(owners)]))
            ids[first[owners] + spot] = values
        return ids, counts

    def look_up(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the ids of each distinct pre-token begin in ``known_ids``, and how many it has."""
        if len(self.known) > KNOWN_TOKENS:
            self.forget()
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] != hashes if len(self.known) else hashes >= 0)
        ids, counts = self.merge(data, starts[new], ends[new])
        spans = np.stack([len(self.known_ids) + np.cumsum(counts) - counts, counts])
        self.known = np.insert(self.known, at[new], hashes[new])
        self.known_spans = np.insert(self.known_spans, at[new], spans, axis=1)
        self.known_ids = np.r_[self.known_ids, ids]
        return self.known_spans[:, np.searchsorted(self.known, hashes)]

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """The kind of the character that each byte belongs to."""
        kinds = self.kinds[data]
        leads = np.flatnonzero(data >= 0xC0)
        if len(leads):
            sizes = 2 + (data[leads] >= 0xE0) + (data[leads] >= 0xF0)
            points = data[leads].astype(np.int64) & (0x7F >> sizes)
            for i in (1, 2, 3):
                more = sizes > i
                points[more] = points[more] << 6 | data[leads[more] + i] & 0x3F
            for i in range(4):
                kinds[leads[sizes > i] + i] = self.kinds[points[sizes > i]]
        return kinds

    def pre_tokens(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Where each pre-token starts, and the id of those that are special strings (else -1)."""
        data, borders = chunk.data, chunk.offsets
        special: dict[int, tuple[int, int]] = {}
        raw = data.tobytes()
        if any(text in raw for text in self.special):
            pattern = regex.compile(b"|".join(regex.escape(text) for text in sorted(self.special, key=len, reverse=True)))
            for a, b in zip(chunk.offsets[:-1], chunk.offsets[1:], strict=True):
                special |= {int(a) + m.start(): (int(a) + m.end(), self.special[m[0]]) for m in pattern.finditer(raw[a:b])}
            borders = np.unique(np.r_[borders, list(special), [end for end, _ in special.values()]])
        kinds = self._byte_kinds(data)
        is_space = kinds <= OTHER_SPACE
        starts, ends = runs(np.where(is_space, SPACE, kinds), borders)
        full = ends > starts
        starts, ends = starts[full], ends[full]
        edge = np.zeros(len(data) + 1, bool)
        edge[borders] = True
        mark = np.zeros(len(data) + 1, bool)
        blank = is_space[starts]
        mark[starts[blank]] = True
        word = starts[~blank]
        led = (word > 0) & ~edge[word] & (data[word - 1] == ord(" "))
        mark[word - led] = True
        # The last character of white space before a word stands alone unless it is a space.
        last = ends[blank & ~edge[ends]] - 1
        last = last[data[last] != ord(" ")]
        while len(inside := np.flatnonzero(data[last] & 0xC0 == 0x80)):
            last[inside] -= 1
        mark[last] = True
        quote = word[~led & (data[word] == ord("'"))]
        for tail in (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"):
            at = quote[quote + len(tail) < len(data)]
            for i, byte in enumerate(tail, 1):
                at = at[(data[at + i] == byte) & ~edge[at + i]]
            mark[at + 1] = False
            mark[at + 1 + len(tail)] = True
        for i in np.unique(np.searchsorted(borders, np.flatnonzero(kinds == UNSURE), "right")):
            a, b = borders[i - 1], borders[i]
            letters = a + np.flatnonzero(data[a:b] & 0xC0 != 0x80)
            found = self.library.pre_tokenizer.pre_tokenize_str(raw[a:b].decode("utf-8", "replace"))
            mark[a:b] = False
            mark[letters[[span[0] for _, span in found]]] = True
        for a, (b, _) in special.items():
            mark[a:b] = False
            mark[a] = True
        at = np.flatnonzero(mark[:-1])
        ids = np.full(len(at), -1)
        if special:
            ids[np.searchsorted(at, list(special))] = [own for _, own in special.values()]
        return at, ids

    def encode(self, chunk: Chunk, counts_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other (none with ``counts_only``), and where each text's begin."""
        if not len(chunk.data):
            return np.empty(0, np.int32), np.zeros(len(chunk.offsets), np.int64)
        starts, own = self.pre_tokens(chunk)
        ends = np.r_[starts[1:], len(chunk.data)]
        hashes, first, which = np.unique(span_hashes(chunk.data, starts, ends), return_index=True, return_inverse=True)
        begin, counts = self.look_up(chunk.data, hashes, starts[first], ends[first])
        sizes = np.where(own < 0, counts[which], 1)
        totals = np.r_[0, np.cumsum(sizes)]
        offsets = totals[np.searchsorted(starts, chunk.offsets)]
        if counts_only:
            return np.empty(0, np.int32), offsets
        flat = self.known_ids[np.repeat(begin[which] - totals[:-1], sizes) + np.arange(totals[-1])]
        flat[totals[:-1][own >= 0]] = own[own >= 0]
        return flat, offsets


def token_counts(texts, path: str):
    """Column with the number of tokens of each text; null and empty texts have none."""

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BytePairEncoder(path)
        for batch in batches:
            found = [np.diff(encoder.encode(chunk, counts_only=True)[1]) for chunk in chunks(batch)]
            yield pa.array(np.concatenate([np.empty(0, np.int64), *found]), pa.int64())

    return count(texts)


def count_tokens(docs: DataFrame, path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Size of each document: ``(doc_id, n_bytes, n_tokens, over_limit)``.

    Every row of ``docs (doc_id, text)`` gives one row, repeated rows too.
    Other columns of ``docs`` are ignored, whatever their names. A null text
    counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_counts(text, path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, to plan context lengths and training budgets."""
    return count_tokens(read_folder_table(spark, data_dir, "documents"), tokenizer_path(BYTE_VOCABULARY))
