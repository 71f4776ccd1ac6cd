"""Splits texts into hashed words, many texts at a time, inside Arrow-based tasks.

Words are runs of bytes outside a separator class. All classes used here contain whole ASCII characters only, so
working on UTF-8 bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 400_000


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Flags the 256 byte values that lie in any of the closed ranges."""
    flags = np.zeros(256, dtype=bool)
    for low, high in ranges:
        flags[low:high + 1] = True
    return flags


SPACES = byte_class((0x09, 0x0D), (0x20, 0x20))
NOT_ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that every input bit affects every output bit."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(256))
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)
POWERS: dict[int, np.ndarray] = {}


def powers(factor: int, n: int) -> np.ndarray:
    """factor**0 to factor**(n - 1) modulo 2**64, kept for the next call."""
    if factor not in POWERS or len(POWERS[factor]) < n:
        steps = np.full(max(n, SLICE_BYTES), factor, dtype=np.uint64)
        steps[0] = 1
        POWERS[factor] = np.multiply.accumulate(steps)
    return POWERS[factor][:n]


@dataclass
class Words:
    """Words of consecutive texts. Text i has the words first[i] to first[i + 1]."""

    data: np.ndarray    # bytes of all texts, lower-cased if asked for
    begin: np.ndarray   # first byte of each text, and the end of the last
    start: np.ndarray   # first byte of each word
    end: np.ndarray     # byte after each word
    first: np.ndarray   # first word of each text, and the number of words

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, equal for equal words in every task."""
        return hash_runs(self.data, self.start, self.end)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def hash_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes the byte runs data[start:end] as polynomials, all from one running sum."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(FACTOR, len(data)), out=total[1:])
    shift = powers(INVERSE, len(data) + 1)[start]
    return mix((total[end] - total[start]) * shift + (end - start).astype(np.uint64))


def split_words(texts: pa.Array, separators: np.ndarray, lower: bool = False) -> Words:
    """Finds the words of each text. A null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = (np.frombuffer(body, dtype=np.uint8) if body else np.zeros(0, dtype=np.uint8))[offsets[0]:offsets[-1]]
    begin = offsets - offsets[0]
    if lower:
        data = LOWER[data]
    inside = ~separators[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    if len(data):
        edges = begin[begin < len(data)]
        before[edges] = False
        after[edges - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, begin, start, end, np.searchsorted(start, begin))


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that each part holds about `size` bytes of text, and one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    row = 0
    while row < batch.num_rows:
        done = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(row, stop - row)
        row = stop
