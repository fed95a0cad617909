"""Vectorised work on the bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
CHUNK_BYTES = 1 << 18


class Chunk(NamedTuple):
    """Neighbouring texts as one array of UTF-8 bytes; text ``i`` lies between offsets ``i`` and ``i + 1``."""

    data: np.ndarray
    offsets: np.ndarray


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES, rows: int = 1 << 30) -> Iterator[Chunk]:
    """The texts in order, about ``limit`` bytes and at most ``rows`` at a time; a longer text is a chunk of its own. Null is empty."""
    values = texts.fill_null("").cast(pa.large_string()).cast(pa.large_binary())
    if not len(values):
        return
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    start = 0
    while start < len(values):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        end = min(end, start + rows, len(values))
        yield Chunk(data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start])
        start = end


def lowered(texts: pa.Array) -> pa.Array:
    """The texts in lower case."""
    return pc.utf8_lower(texts)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on all the others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same wherever equal bytes stand."""
    powers = np.ones(len(data) + 1, np.uint64)
    np.cumprod(np.full(len(data), BASE), out=powers[1:])
    inverse = np.ones(len(data) + 1, np.uint64)
    np.cumprod(np.full(len(data), INVERSE), out=inverse[1:])
    values = mix(np.arange(1, 257, dtype=np.uint64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def runs(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest stretches of one kind; none crosses from one text to the next."""
    fresh = np.empty(len(kinds) + 1, bool)
    fresh[0] = fresh[-1] = True
    np.not_equal(kinds[1:], kinds[:-1], out=fresh[1:-1])
    fresh[offsets] = True
    edges = np.flatnonzero(fresh)
    return edges[:-1], edges[1:]
