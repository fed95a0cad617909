"""Document fingerprints from prefix polynomial hashes.

The running sums of a text's bytes times the powers of a base, modulo a prime,
give the hash of any span from two look-ups. So spans are compared without
reading them, and the longest common extension of two places is found by
binary search. A fingerprint keeps the hash of the whole text, and the hashes
of its beginnings and its ends at lengths that grow by an eighth of an octave.
From the middle it keeps the lowest hashes of short spans that begin behind a
space, wherever they stand. So two fingerprints alone show how much of their
texts agrees, also where both ends differ.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sparktally.llm.texts import chunks, mix

PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (1_000_003, 998_244_353)
PIECE_BYTES = 1 << 16
STEPS = 8
MARK_BYTES = 3
SPAN_BYTES = 24
SPANS = 32  # short spans that a fingerprint keeps


def power_table(base: int, prime: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base`` modulo ``prime``, from 0 on."""
    powers = np.ones(1, np.int64)
    while len(powers) < size:
        powers = np.r_[powers, powers * pow(base, len(powers), prime) % prime]
    return powers[:size]


class Powers:
    """Powers of a base modulo a prime up to 2 ** 31, from two tables of 32,768 and 65,536 entries."""

    def __init__(self, base: int, prime: int) -> None:
        self.prime = prime
        self.low = power_table(base, prime, PIECE_BYTES)
        self.high = power_table(pow(base, PIECE_BYTES, prime), prime, (1 << 31) // PIECE_BYTES)

    def at(self, exponents: np.ndarray) -> np.ndarray:
        """The powers with these exponents."""
        return self.low[exponents % PIECE_BYTES] * self.high[exponents // PIECE_BYTES] % self.prime


def hash_tables() -> list[tuple[Powers, Powers]]:
    """Powers of the bases and of their inverses."""
    return [(Powers(base, prime), Powers(pow(base, -1, prime), prime)) for base, prime in zip(BASES, PRIMES, strict=True)]


class PrefixHashes:
    """Hashes of any span of one array of bytes. It takes 8 bytes of memory for each byte."""

    def __init__(self, data: np.ndarray, tables: list[tuple[Powers, Powers]] | None = None) -> None:
        self.tables = tables or hash_tables()
        self.sums = []
        for powers, _ in self.tables:
            sums = np.zeros(len(data) + 1, np.uint32)
            total = 0
            for piece, start in enumerate(range(0, len(data), PIECE_BYTES)):
                values = data[start : start + PIECE_BYTES] + np.int64(1)
                own = values * powers.low[: len(values)] % powers.prime * powers.high[piece] % powers.prime
                sums[start + 1 : start + 1 + len(own)] = (np.cumsum(own) + total) % powers.prime
                total = int(sums[start + len(own)])
            self.sums.append(sums)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 62-bit hash of each span, the same wherever equal bytes stand."""
        first, second = (
            (sums[ends].astype(np.int64) - sums[starts].astype(np.int64)) % inverse.prime * inverse.at(starts) % inverse.prime
            for sums, (_, inverse) in zip(self.sums, self.tables, strict=True)
        )
        return first << 31 | second

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many bytes from the two places on are equal."""
        most = min(len(self.sums[0]) - start, len(other.sums[0]) - other_start)
        differs = lambda n: self.spans(start, start + n) != other.spans(other_start, other_start + n)
        return bisect_left(range(most), True, key=differs) - 1


def mark_lengths(size: int) -> np.ndarray:
    """Lengths below ``size`` at which a fingerprint keeps hashes: 1 to 15, then 16, 18, ... 30, 32, 36, ..."""
    octaves = max(0, int(size).bit_length() - 3)
    lengths = np.r_[np.arange(1, STEPS), (np.arange(STEPS, 2 * STEPS) << np.arange(octaves)[:, None]).reshape(-1)]
    return lengths[lengths < size]


def short_marks(hashes: np.ndarray) -> np.ndarray:
    """The leading bytes of each hash once it is scrambled, so that no bit depends on few others."""
    return mix(hashes.astype(np.uint64)).astype("<u8").view(np.uint8).reshape(*hashes.shape, 8)[..., :MARK_BYTES]


def lowest_spans(data: np.ndarray, offsets: np.ndarray, hashes: PrefixHashes) -> list[np.ndarray]:
    """For each text the ``SPANS`` lowest short hashes of spans that begin behind a space, as numbers in order."""
    starts = np.flatnonzero(data[: max(0, len(data) - SPAN_BYTES)] == ord(" ")) + 1
    text = np.searchsorted(offsets, starts, "right") - 1
    whole = starts + SPAN_BYTES <= offsets[text + 1]
    starts, text = starts[whole], text[whole]
    marks = short_marks(hashes.spans(starts, starts + SPAN_BYTES)).astype(np.int64) @ (1 << 8 * np.arange(MARK_BYTES)[::-1])
    keys = np.unique(text << 8 * MARK_BYTES | marks)
    first = np.searchsorted(keys >> 8 * MARK_BYTES, np.arange(len(offsets)))
    return [keys[a : min(b, a + SPANS)] & (1 << 8 * MARK_BYTES) - 1 for a, b in zip(first[:-1], first[1:], strict=True)]


def fingerprint(text):
    """Column with each text's fingerprint; null counts as empty. Equal texts have equal fingerprints.

    It reads ``size-hash-marks-spans``: the bytes of the text, the hash of all
    of them, the short hashes of its beginnings and ends, and those of spans
    from anywhere. Rows with the same id need no care, and an empty table gives no row.
    """

    @F.arrow_udf("string")
    def take(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = hash_tables()
        for batch in batches:
            found = []
            for chunk in chunks(batch):
                hashes = PrefixHashes(chunk.data, tables)
                begins, ends = chunk.offsets[:-1], chunk.offsets[1:]
                whole = hashes.spans(begins, ends)
                marks = [mark_lengths(size) for size in (ends - begins).tolist()]
                counts = np.array([len(own) for own in marks])
                lengths = np.concatenate(marks)
                heads, tails = np.repeat(begins, counts), np.repeat(ends, counts)
                both = np.stack([hashes.spans(heads, heads + lengths), hashes.spans(tails - lengths, tails)])
                short = short_marks(both)
                inner = [base64.b64encode(own.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :MARK_BYTES].tobytes()).decode() for own in lowest_spans(chunk.data, chunk.offsets, hashes)]
                edges = np.r_[0, np.cumsum(counts)].tolist()
                for i, (size, value) in enumerate(zip((ends - begins).tolist(), whole.tolist(), strict=True)):
                    packed = base64.b64encode(short[:, edges[i] : edges[i + 1]].tobytes()).decode()
                    found.append(f"{size}-{value:016x}-{packed}-{inner[i]}")
            yield pa.array(found, pa.string())

    return take(text)


def marks_of(packed: str) -> list[bytes]:
    """The short hashes that a part of a fingerprint holds."""
    data = base64.b64decode(packed)
    return [data[i : i + MARK_BYTES] for i in range(0, len(data), MARK_BYTES)]


def agreement(left: str, right: str) -> float:
    """How much of two fingerprinted texts agrees.

    That is the part that their common beginning and end cover, found by
    binary search, or the part of short spans that they share, whichever is greater.
    """
    if left == right:
        return 1.0
    (size, _, marks, spans), (other_size, _, other_marks, other_spans) = left.split("-"), right.split("-")
    size, other_size = int(size), int(other_size)
    lengths = mark_lengths(min(size, other_size))
    own, other, covered = marks_of(marks), marks_of(other_marks), 0
    for side in (0, 1):
        a, b = own[side * len(own) // 2 :], other[side * len(other) // 2 :]
        same = bisect_left(range(len(lengths)), True, key=lambda i, a=a, b=b: a[i] != b[i])
        covered += int(lengths[same - 1]) if same else 0
    own, other = set(marks_of(spans)), set(marks_of(other_spans))
    lowest = sorted(own | other, key=lambda mark: mark[::-1])[: max(len(own), len(other))]
    shared = sum(mark in own and mark in other for mark in lowest) / max(SPANS // 2, len(lowest))
    return max(shared, min(covered, size, other_size) / max(size, other_size))


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Column with the likeness of two fingerprints, from 0 to 1; 1 for equal texts, null beside a null."""
    pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
    return pa.array([None if a is None or b is None else agreement(a, b) for a, b in pairs], pa.float64())
