"""Where tokenizers cut texts into pre-tokens, for whole batches of texts at once.

A tokenizer encodes each pre-token by itself, so equal ones need encoding only once. All cuts of a
batch are found, and all pre-tokens hashed, with a few numpy passes over its bytes.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from parcelstar.llm.text_hashes import byte_slices, mix

MAX_LENGTH = 40  # bytes of a pre-token that has a hash; longer ones seldom return
STRETCH = 1 << 21

_WEIGHTS = np.random.default_rng(7).integers(1, 1 << 63, MAX_LENGTH, dtype=np.uint64) | np.uint64(1)
# Every tokenizer here begins a pre-token at a single space between two visible characters.
_BETWEEN_WORDS = re.compile(rb"[!-~] (?=[!-~])")
_SPACE, _LETTER, _NUMBER, _OTHER, _UNKNOWN = range(5)


@cache
def _classes() -> np.ndarray:
    """Class of each code point. Those that this Unicode version doesn't assign are unknown: the
    tokenizer's version may know them."""
    kinds = {"L": _LETTER, "N": _NUMBER, "C": _OTHER, "M": _OTHER, "P": _OTHER, "S": _OTHER, "Z": _SPACE}
    names = list(map(unicodedata.category, map(chr, range(0x110000))))
    known = {name: kinds[name[0]] for name in set(names)} | {"Cn": _UNKNOWN}
    out = np.array([known[name] for name in names], dtype=np.uint8)
    out[[9, 10, 11, 12, 13, 0x85]] = _SPACE
    return out


def byte_level_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pre-tokens begin, and the rows with unknown characters.

    Runs of letters, of numbers and of other signs take one space before them along. The last
    character of white space before them stands alone unless it is that space. An apostrophe that
    begins a run takes the letters of an English contraction.
    """
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    kind = _classes()[points]
    first = np.zeros(len(at) + 1, dtype=bool)
    first[np.searchsorted(at, bounds)] = True
    last, first = first[1:], first[:-1]
    change = first.copy()
    change[1:] |= kind[1:] != kind[:-1]
    after_blank = np.zeros(len(at), dtype=bool)
    after_blank[1:] = (points[:-1] == 32) & ~first[1:]
    visible = kind != _SPACE
    ends_space = np.zeros(len(at), dtype=bool)
    ends_space[:-1] = visible[1:] & ~last[:-1]
    starts = np.where(visible, change & ~after_blank, change | ends_space)

    marks = np.flatnonzero(starts & (points == 39))
    marks = marks[marks + 1 < len(at)]
    marks = marks[~last[marks]]
    one = np.isin(points[marks + 1], [ord(c) for c in "stmd"])
    padded = np.append(points, 0)
    pairs = np.where(last[marks + 1], 0, padded[marks + 1] * 128 + padded[marks + 2])
    two = np.isin(pairs, [ord(a) * 128 + ord(b) for a, b in ("re", "ve", "ll")])
    for found, size in ((marks[one], 2), (marks[two], 3)):
        starts[found + 1] = False
        rest = found + size
        rest = rest[rest < len(at)]
        starts[rest[kind[rest] == _LETTER]] = True
    unknown = np.searchsorted(bounds, at[kind == _UNKNOWN], side="right") - 1
    return at[starts], np.unique(unknown)


def space_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of spaces begin, which the words after them take along."""
    starts = data == 32
    starts[1:] &= data[:-1] != 32
    starts[bounds[:-1][bounds[:-1] < len(data)]] = True
    return np.flatnonzero(starts), np.zeros(0, dtype=np.int64)


def pretoken_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges up to ``MAX_LENGTH`` bytes, 0 for longer ones."""
    sizes = ends - starts
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    terms = (data.astype(np.uint64) + np.uint64(1)) * _WEIGHTS[np.minimum(place, MAX_LENGTH - 1)]
    return np.where(sizes <= MAX_LENGTH, mix(np.add.reduceat(terms, starts) + sizes.astype(np.uint64)) | np.uint64(1), np.uint64(0))


def stretches(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Bytes of some rows at a time, with their bounds. A very long text comes in several stretches,
    cut between words."""
    for row, data, bounds in byte_slices(texts, STRETCH):
        while len(data) > 2 * STRETCH:
            cut = _BETWEEN_WORDS.search(data, STRETCH)
            if cut is None:
                break
            yield row, data[:cut.start() + 1], np.array([0, cut.start() + 1])
            data = data[cut.start() + 1:]
            bounds = np.array([0, len(data)])
        if len(data):
            yield row, data, bounds
