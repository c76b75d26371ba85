"""Hashes of words and word sequences for whole Arrow batches of text.

Everything works on the UTF-8 bytes of many texts at once.  A word is a longest
run of bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are taken together up to about this many bytes.
BLOCK_BYTES = 4_000_000

BYTE_FACTOR = np.uint64(0x9E3779B97F4A7C15)
WORD_FACTOR = np.uint64(0xD1342543DE82EF95)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly; different values stay different."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_blocks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with their texts' bytes and the offsets of each text; null texts have no bytes."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        bytes_ = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
            part = offsets[first : last + 1]
            yield batch.slice(first, last - first), bytes_[part[0] : part[-1]], part - part[0]
            first = last


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n + 1, factor, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _inverse(factor: np.uint64) -> np.uint64:
    return np.uint64(pow(int(factor), -1, 1 << 64))


class RollingSums:
    """Hashes of any ranges of a sequence of 64-bit values, from running sums modulo 2**64."""

    def __init__(self, values: np.ndarray, factor: np.uint64):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _powers(factor, len(values))[:-1], out=self.sums[1:])
        self.shift = _powers(_inverse(factor), len(values))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and for each text the index of its first word (with the total last)."""
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], word[:-1])) if len(word) else word
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    after = np.concatenate((word[1:], [False])) if len(word) else word
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and for each text the index of its first word (with the total last)."""
    starts, ends, first = word_places(data, offsets)
    chars = (_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)
    return RollingSums(chars, BYTE_FACTOR).of(starts, ends), first
