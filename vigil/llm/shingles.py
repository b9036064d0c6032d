"""Word and shingle hashes of whole texts, computed for many texts at once.

Words are runs of bytes other than the six ASCII white-space characters, with A-Z in lower
case.  All arithmetic is modulo 2**64 on flat arrays, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

SHINGLE_WORDS = 5
BYTES_AT_ONCE = 2_000_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    v = values.astype("uint64")
    v = (v ^ (v >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWERED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], "uint64")
BYTE_VALUES = np.where(IS_SPACE, np.uint64(0), mix(LOWERED + np.uint64(1)))
SHINGLE_FACTORS = mix(np.arange(1, SHINGLE_WORDS + 1)) | np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(count, base % 2**64, "uint64")])


class _Powers:
    """Powers of ``BASE`` and of its inverse, made longer when a longer text comes."""

    up = down = np.ones(1, "uint64")

    @classmethod
    def upto(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            cls.up, cls.down = _powers(BASE, count), _powers(pow(BASE, -1, 2**64), count)
        return cls.up, cls.down


@dataclass(frozen=True)
class Words:
    """Hashes of the words of some texts; text ``i`` has those from ``ends[i]`` to ``ends[i + 1]``."""

    hashes: np.ndarray
    ends: np.ndarray

    def shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all shingles in text order, with their ends.  A shorter text is one shingle, an empty one none."""
        counts = np.diff(self.ends)
        hashes = np.r_[self.hashes, np.zeros(SHINGLE_WORDS, "uint64")]
        sums = np.zeros(len(self.hashes), "uint64")
        left = np.repeat(self.ends[1:], counts) - np.arange(len(sums))  # words up to the end of the text
        short = np.repeat(counts, counts) < SHINGLE_WORDS
        for k, factor in enumerate(SHINGLE_FACTORS):
            part = hashes[k:k + len(sums)] * factor
            sums += np.where(left > k, part, np.uint64(0)) if short.any() else part
        first = np.zeros(len(sums), bool)
        first[self.ends[:-1][counts > 0]] = True
        kept = np.where(short, first, left >= SHINGLE_WORDS)
        sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
        return mix(sums[kept]), np.r_[0, np.cumsum(sizes)]


def words_of(texts: pa.Array) -> Words:
    """The words of every text; a NULL text has none."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], "int32")[texts.offset:texts.offset + len(texts) + 1].astype("int64")
    data = np.frombuffer(texts.buffers()[2] or b"", "uint8")[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~IS_SPACE[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    start[begins] = inside[begins]
    starts = np.flatnonzero(start)
    ends = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, "uint64"), ends)
    up, down = _Powers.upto(len(data) + 1)
    sums = np.add.reduceat(BYTE_VALUES[data] * up[:len(data)], starts)
    return Words(mix(sums * down[starts]), ends)


def in_pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``BYTES_AT_ONCE`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(column)
        sizes = np.array(pa.compute.binary_length(text).fill_null(0), "int64")
        piece = (np.cumsum(sizes) - sizes) // BYTES_AT_ONCE
        cuts = np.r_[0, np.flatnonzero(np.diff(piece)) + 1, batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
