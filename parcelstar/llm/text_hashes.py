"""Hashes of words and of word runs for a whole batch of texts at once.

Texts arrive as Arrow string columns. All words of a batch are hashed with a handful of numpy
passes over its bytes, so the cost is a few nanoseconds a byte and no Python object is made for
a word. A word is a run of bytes other than space, tab and the line-break characters
``\\x0A-\\x0D``; ``A-Z`` count as ``a-z``. Both rules only concern ASCII bytes, so they hold for
UTF-8 text as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_RUN = np.uint64(0xC2B2AE3D27D4EB4F)
_SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LOWER_BYTES = _LOWER.astype(np.uint8)
_LOWER += np.uint64(1)
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False

_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < n:
        table = np.full(max(n, _SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[name] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """All words of some consecutive rows. Row ``row + i`` has the words numbered
    ``bounds[i]`` to ``bounds[i + 1]``, in text order; word ``w`` is ``data[starts[w]:ends[w]]``."""

    row: int
    data: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    _sums: np.ndarray

    def lower(self, at: np.ndarray | slice) -> np.ndarray:
        """Bytes of the text with ``A-Z`` in lower case."""
        return _LOWER_BYTES[self.data[at]]

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges ``data[starts:ends]``; equal text has an equal hash."""
        return mix((self._sums[ends] - self._sums[starts]) * _power_table("down", _INVERSE, len(self.data) + 1)[starts])


def _words(row: int, data: np.ndarray, bounds: np.ndarray) -> Words:
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(row, data, none.astype(np.uint64), np.zeros_like(bounds), none, none, np.zeros(1, np.uint64))
    inside = _IN_WORD[data]
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[data] * _power_table("up", _BASE, len(data)), out=sums[1:])
    words = Words(row, data, starts, np.searchsorted(starts, bounds), starts, ends, sums)
    words.hashes = words.span_hashes(starts, ends)
    return words


def word_slices(texts: pa.Array | pa.ChunkedArray, size: int = _SLICE_BYTES) -> Iterator[Words]:
    """The words of a column, for about ``size`` bytes of text at a time.

    A null text has no words. A text is never cut: one longer than ``size`` is a slice.
    """
    for row, data, bounds in byte_slices(texts, size):
        yield _words(row, data, bounds)


def byte_slices(texts: pa.Array | pa.ChunkedArray, size: int = _SLICE_BYTES) \
        -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, bounds of the rows in them)`` for about ``size`` bytes at a time."""
    chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    row = 0
    for chunk in chunks:
        chunk = chunk.fill_null("").cast(pa.large_string())
        if not len(chunk):
            continue
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        at = 0
        while at < len(chunk):
            end = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
            end = min(max(end, at + 1), len(chunk))
            yield row, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
            row, at = row + end - at, end


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text; fewer words make one run of them all."""
    if not len(words):
        return words
    n = min(size, len(words))
    out = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        out *= _RUN
        out += words[k:k + len(out)]
    return mix(out)
