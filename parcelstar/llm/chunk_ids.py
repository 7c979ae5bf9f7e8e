"""Token ids of whole texts from the ids of their pieces.

A tokenizer that first cuts a text into pieces encodes equal pieces alike. Each Python worker
therefore remembers the ids of the pieces it has met, up to a fixed number, and only new ones go
through the encoder.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_PIECES = 400_000
MAX_LENGTH = 40  # longer pieces seldom return


class PieceIds:
    """Ids as little-endian unsigned 32-bit bytes, by piece."""

    def __init__(self, encode: Callable[[Sequence[str]], list[bytes]]):
        self._encode = encode
        self._known: dict[str, bytes] = {}

    def texts(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its pieces."""
        new = list(set().union(*texts).difference(self._known))
        made = dict(zip(new, self._encode(new), strict=True)) if new else {}
        room = MAX_PIECES - len(self._known)
        self._known.update(islice(((p, ids) for p, ids in made.items() if len(p) <= MAX_LENGTH), room))
        known = ChainMap(self._known, made) if len(made) > room or any(len(p) > MAX_LENGTH for p in made) else self._known
        return [b"".join(map(known.__getitem__, text)) for text in texts]


def text_groups(texts: pa.Array, size: int = 1 << 22) -> list[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text, one row at least."""
    ends, out, at = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0))), [], 0
    while at < len(texts):
        end = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right"))
        out.append((at, max(end, at + 1)))
        at = out[-1][1]
    return out


def id_lists(ids: list[bytes]) -> pa.Array:
    """An Arrow array of integer lists from packed ids."""
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4")))
