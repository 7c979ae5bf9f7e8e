"""A hash table over numpy arrays, for millions of lookups at a time."""

from __future__ import annotations

import numpy as np

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Lookup:
    """Maps distinct, nonzero 64-bit keys to numbers; whole arrays are looked up at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, int(np.ceil(np.log2(2 * len(keys) + 2))))
        self._shift = np.uint64(64 - bits)
        self._keys = np.zeros((1 << bits) + len(keys) + 1, dtype=np.uint64)
        self._values = np.zeros(len(self._keys), dtype=values.dtype)
        left = np.arange(len(keys))
        slots = ((keys * _SPREAD) >> self._shift).astype(np.int64)
        while len(left):
            free = left[self._keys[slots[left]] == 0]
            _, first = np.unique(slots[free], return_index=True)
            put = free[first]
            self._keys[slots[put]] = keys[put]
            self._values[slots[put]] = values[put]
            left = left[self._keys[slots[left]] != keys[left]]
            slots[left] += 1

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        slots = ((keys * _SPREAD) >> self._shift).astype(np.int64)
        found = self._keys[slots]
        on = np.flatnonzero((found != keys) & (found != 0))
        while len(on):
            slots[on] += 1
            found = self._keys[slots[on]]
            on = on[(found != keys[on]) & (found != 0)]
        return np.where(self._keys[slots] == keys, self._values[slots], self._values.dtype.type(default))
